"""Backfill silver from the feed archive and roll back bad feeds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleanse import get_last_delivered_versions
from tillbook.operators.gate import filter_valid_rows
from tillbook.operators.merge import upsert_by_key
from tillbook.plans.incremental import setup_namespace, silver_table
from tillbook.schema import KEY
from tillbook.sources.namespace import Namespace
from tillbook.sources.scratch import materialize

ROLLBACK_LOG = "rollback_log"


def backfill(namespace: Namespace, archive_df: DataFrame) -> None:
    """Backfill silver with a single upsert that is equivalent to running every feed in order."""
    silver = silver_table(setup_namespace(namespace))
    latest_df = get_last_delivered_versions(archive_df).drop("feed_date")
    silver.create_if_absent(like=latest_df)
    silver.upsert(latest_df)


def rollback_actions(
    initial_df: DataFrame, archive_df: DataFrame, bad_feed_date: date
) -> DataFrame:
    """Compute the changes to silver needed to roll back the feed of `bad_feed_date`.

    Only ids last delivered by this feed are affected. Each is `restored` to its state in an earlier
    feed or in `initial_df` (silver before any feeds), or `deleted` if it has no previous state.
    """
    feed_date = F.col("feed_date")
    affected_keys_df = materialize(
        filter_valid_rows(archive_df.filter(feed_date >= bad_feed_date))
        .groupBy(KEY)
        .agg(F.max(feed_date).alias("feed_date"))
        .filter(feed_date == bad_feed_date)
        .select(KEY)
    )
    previous_df = get_last_delivered_versions(
        archive_df.filter(feed_date < bad_feed_date).join(
            affected_keys_df, KEY, "left_semi"
        )
    )
    merged_df = upsert_by_key(
        initial_df.join(affected_keys_df, KEY, "left_semi"),
        previous_df.drop("feed_date"),
        KEY,
    )
    restored_df = merged_df.withColumn("action", F.lit("restored"))
    return affected_keys_df.join(restored_df, KEY, "left").fillna({"action": "deleted"})


def rollback_feed(
    namespace: Namespace,
    initial_df: DataFrame,
    archive_df: DataFrame,
    bad_feed_date: date,
) -> DataFrame:
    """Write `rollback_actions` to the rollback log, apply them to silver and return the log."""
    actions_df = namespace.store(
        ROLLBACK_LOG, rollback_actions(initial_df, archive_df, bad_feed_date)
    )
    restored_df = actions_df.filter(F.col("action") == "restored").drop("action")
    silver_table(namespace).replace(actions_df, restored_df)
    return actions_df
