"""Repair quarantined rows after review and replay them into silver."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import is_negative_number
from tillbook.functions.text import normalize_status
from tillbook.functions.times import audit_timestamp
from tillbook.operators.cleanse import standardize
from tillbook.operators.dedup import latest_per_key, latest_with_count
from tillbook.operators.gate import standard_faults
from tillbook.operators.rules import Rules, has_violation
from tillbook.plans.incremental import refresh_gold, silver_table
from tillbook.quality.quarantine import with_suggested_ids
from tillbook.schema import KEY, TYPED_COLUMNS, VERSION_ORDER
from tillbook.sources.namespace import Namespace
from tillbook.sources.scratch import materialize, scratch_folder

REPLAY_LOG = "replay_log"

# Maps a raw column to an expression for its repaired string value. Expressions may reference the
# original columns and `suggested_id`.
Repairs = Mapping[str, Column | str]


def standard_repairs() -> Repairs:
    """Return repairs that fill missing ids from `suggested_id` and make refund amounts positive."""
    amount = F.col("amount")
    is_refund = is_negative_number(amount) & (
        normalize_status(F.col("status")) == "returned"
    )
    return {
        KEY: F.coalesce("suggested_id", KEY),
        "amount": F.when(is_refund, F.regexp_replace(amount, r"^\s*-", "")).otherwise(
            amount
        ),
    }


def replay_quarantine(
    namespace: Namespace,
    repairs: Repairs,
    run_time: datetime | None = None,
    extra_rules: Rules | None = None,
) -> DataFrame:
    """Repair quarantined rows, release those that now pass validation, and update silver and gold.

    Silver ends up as if the last run's feed had contained the repaired rows, so a later valid
    version in bronze still takes precedence. Rows that fail again stay in errors, unmodified.

    Returns the `replay_log` table: for each id with a released row, the resulting silver row, the
    number of `released_rows`, and the `action` (insert, update or unchanged). The errors table is
    overwritten last, so an interrupted replay can be retried. Replays are idempotent.
    """
    tables = namespace.tables
    silver = silver_table(namespace)
    is_valid = ~has_violation({**standard_faults(), **(extra_rules or {})})
    valid_df = namespace.read(tables.bronze).filter(is_valid)
    errors_df = namespace.read(tables.errors).withColumn("original", F.struct("*"))
    repair_exprs = {
        name: F.expr(r) if isinstance(r, str) else r for name, r in repairs.items()
    }

    with scratch_folder(namespace.spark, "replay") as scratch_dir:
        suggestions_df = with_suggested_ids(errors_df, valid_df, "original")
        flattened_df = suggestions_df.select("original.*", "original", "suggested_id")
        repaired_df = materialize(
            flattened_df.withColumns(repair_exprs), inside=scratch_dir
        )
        latest_df = materialize(
            _get_latest_for_released_ids(repaired_df.filter(is_valid), valid_df),
            inside=scratch_dir,
        )

        processed_at = audit_timestamp(run_time) if run_time else F.col("_ingested_at")
        updates_df = latest_df.select(
            *TYPED_COLUMNS, processed_at.alias("processed_at")
        )
        actions_df = silver.changes(updates_df).select(
            KEY, _merge_action().alias("action")
        )
        log_df = namespace.store(
            REPLAY_LOG, latest_df.drop("_ingested_at").join(actions_df, KEY)
        )
        silver.upsert(updates_df)
        refresh_gold(namespace)
        namespace.overwrite(
            tables.errors, repaired_df.filter(~is_valid).select("original.*")
        )
    return log_df


def _get_latest_for_released_ids(
    released_df: DataFrame, valid_df: DataFrame
) -> DataFrame:
    """Return the latest version of each released id across released and already valid rows."""
    typed_df = standardize(released_df, "_ingested_at")
    latest_released_df = latest_with_count(
        typed_df, [KEY], VERSION_ORDER, "released_rows"
    )
    existing_df = standardize(
        valid_df.join(released_df.select(KEY).distinct(), KEY), "_ingested_at"
    )
    latest_df = latest_per_key(
        latest_released_df.drop("released_rows").union(existing_df),
        [KEY],
        VERSION_ORDER,
    )
    return latest_df.join(latest_released_df.select(KEY, "released_rows"), KEY)


def _merge_action() -> Column:
    value_columns = [name for name in TYPED_COLUMNS if name != KEY]
    old, new = (
        F.struct(*(f"{side}.{name}" for name in value_columns))
        for side in ("old", "new")
    )
    return (
        F.when(F.isnull("old"), "insert")
        .when(old == new, "unchanged")
        .otherwise("update")
    )
