"""Predefined queries for incremental silver and gold updates, each in its own scratch namespace."""

from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import revenue
from tillbook.functions.times import audit_timestamp, utc_midnight
from tillbook.operators.cleanse import (
    get_latest_versions_per_feed,
    validate_then_deduplicate,
    standardize_valid_rows,
)
from tillbook.operators.summaries import category_revenue
from tillbook.plans.drills import (
    CRASH_POINTS,
    run_crash_recovery_drill,
    run_concurrent_read_drill,
    run_source_validation_drill,
)
from tillbook.plans.gold_ledger import GoldLedger, upsert_with_gold
from tillbook.plans.gold_release import stored_gold, write_gold
from tillbook.plans.history import (
    build_change_log,
    extend_history,
    build_initial_history,
    find_restated_months,
    silver_as_of,
)
from tillbook.plans.incremental import silver_table
from tillbook.plans.monthly import month_totals, monthly_silver, upsert_by_month
from tillbook.plans.repair import backfill, rollback_feed
from tillbook.plans.run_queries import namespace_with_silver
from tillbook.runtime import run_concurrently
from tillbook.schema import KEY, SILVER, TYPED_COLUMNS, VERSION_ORDER
from tillbook.sources.dataset import (
    RUN_TIME,
    feed_dates,
    raw_transactions,
    stored_silver,
)
from tillbook.sources.namespace import Namespace, scratch_namespace
from tillbook.sources.scratch import materialize


def _silver_rows_by_feed(archive_df: DataFrame) -> dict[date, DataFrame]:
    """Map each feed date to its silver rows, oldest first. The archive is cleansed only once."""
    versions_df = get_latest_versions_per_feed(archive_df).withColumn(
        "processed_at", utc_midnight("feed_date")
    )
    materialized_df, days = run_concurrently(
        archive_df.sparkSession,
        lambda: materialize(versions_df, "feed_date"),
        lambda: feed_dates(archive_df),
    )
    return {
        day: materialized_df.filter(F.col("feed_date") == day).drop("feed_date")
        for day in days
    }


def _update_gold_per_feed(
    namespace: Namespace, archive_df: DataFrame
) -> Iterator[date | None]:
    """Build gold from silver and yield None. Then upsert each feed, update gold and yield the date.

    The latest feed is applied twice to simulate a retry, which must be a no-op.
    """
    silver = silver_table(namespace)
    ledger = GoldLedger(namespace)
    feeds, _ = run_concurrently(
        namespace.spark,
        lambda: _silver_rows_by_feed(archive_df),
        lambda: ledger.open(silver.read()),
    )
    write_gold(namespace, *ledger.summaries())
    yield None
    for day, feed_df in feeds.items():
        for _ in range(2 if day == max(feeds) else 1):
            upsert_with_gold(silver, feed_df, step=day.toordinal())
        yield day


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty silver table from the full archive, as if every feed had run in order."""
    namespace = scratch_namespace(spark)
    backfill(namespace, raw_transactions(spark, data_dir))
    return namespace.read(SILVER)


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a row-level change log of each feed's upsert, flagging stale overwrites."""
    log_df = build_change_log(
        stored_silver(spark, data_dir), raw_transactions(spark, data_dir)
    )
    return scratch_namespace(spark).store("change_log", log_df)


def upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feeds in order without letting late-arriving stale rows overwrite newer ones."""
    silver = silver_table(namespace_with_silver(spark, data_dir))
    for feed_df in _silver_rows_by_feed(raw_transactions(spark, data_dir)).values():
        silver.upsert(feed_df, precedence=VERSION_ORDER)
    return silver.read()


def upsert_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail an upsert at each crash point, recover, and aggregate silver by category."""
    latest_df = validate_then_deduplicate(raw_transactions(spark, data_dir))
    incoming_df, *namespaces = run_concurrently(
        spark,
        lambda: materialize(
            latest_df.withColumn("processed_at", audit_timestamp(RUN_TIME))
        ),
        *(partial(namespace_with_silver, spark, data_dir) for _ in CRASH_POINTS),
    )

    def run_scenario(namespace: Namespace, crash_point: str) -> DataFrame:
        silver_df = run_crash_recovery_drill(namespace, incoming_df, crash_point)
        return silver_df.groupBy(
            F.lit(crash_point).alias("stop_point"), "category"
        ).agg(
            revenue().alias("total_revenue"),
            F.count("*").alias("transaction_count"),
            F.count_distinct(KEY).alias("distinct_ids"),
        )

    scenarios = (partial(run_scenario, *args) for args in zip(namespaces, CRASH_POINTS))
    return reduce(DataFrame.union, run_concurrently(spark, *scenarios))


def upsert_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try upserting sources with no amount column, duplicate ids or reordered uppercase columns."""
    archive_df = raw_transactions(spark, data_dir)
    processed_at = audit_timestamp(RUN_TIME)
    namespace, latest_df = run_concurrently(
        spark,
        lambda: namespace_with_silver(spark, data_dir),
        lambda: materialize(
            validate_then_deduplicate(archive_df).withColumn(
                "processed_at", processed_at
            )
        ),
    )
    with_duplicates_df = standardize_valid_rows(archive_df).withColumn(
        "processed_at", processed_at
    )
    reversed_columns = latest_df.columns[::-1]
    uppercase_df = latest_df.select(*reversed_columns).toDF(
        *map(str.upper, reversed_columns)
    )
    return run_source_validation_drill(
        namespace, [latest_df.drop("amount"), with_duplicates_df, uppercase_df]
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feeds, compacting silver before the last one, and summarize each phase."""
    silver = silver_table(namespace_with_silver(spark, data_dir))
    feeds = list(_silver_rows_by_feed(raw_transactions(spark, data_dir)).values())

    def summarize_phase(phase: str) -> DataFrame:
        summary_df = (
            silver.read()
            .groupBy(F.lit(phase).alias("phase"), "processed_at")
            .agg(
                F.count("*").alias("transaction_count"),
                F.count_distinct(KEY).alias("distinct_ids"),
                revenue().alias("total_revenue"),
                F.sum("quantity").alias("total_units_sold"),
            )
        )
        return materialize(summary_df)

    for feed_df in feeds[:-1]:
        silver.upsert(feed_df)
    before_df = summarize_phase("before")
    silver.compact(retention=timedelta())
    compacted_df = summarize_phase("compacted")
    for feed_df in feeds[-1:]:
        silver.upsert(feed_df)
    return before_df.union(compacted_df).union(summarize_phase("upserted"))


def silver_partitioned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feeds in order into month-partitioned silver and return totals per partition."""
    table = monthly_silver(scratch_namespace(spark), stored_silver(spark, data_dir))
    for feed_df in _silver_rows_by_feed(raw_transactions(spark, data_dir)).values():
        upsert_by_month(table, feed_df)
    return month_totals(table.read())


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every silver version of each transaction with its validity period (SCD Type 2)."""
    history_df = build_initial_history(stored_silver(spark, data_dir))
    history_df = extend_history(history_df, raw_transactions(spark, data_dir))
    return scratch_namespace(spark).store("silver_history", history_df)


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per category from the history, as of the day before the latest feed."""
    latest_feed_date = (
        raw_transactions(spark, data_dir).agg(F.max("feed_date")).first()[0]
    )
    as_of_date = F.date_sub(F.lit(latest_feed_date).cast("date"), 1)
    return category_revenue(
        silver_as_of(silver_version_history(spark, data_dir), as_of_date)
    )


def silver_rollback_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all feeds, roll back the second-latest, and return the restored or deleted rows."""
    archive_df = raw_transactions(spark, data_dir)
    namespace, days = run_concurrently(
        spark,
        lambda: namespace_with_silver(spark, data_dir),
        lambda: feed_dates(archive_df),
    )
    backfill(namespace, archive_df)
    bad_feed_date = min(days[-2:], default=date.max)
    actions_df = rollback_feed(
        namespace, stored_silver(spark, data_dir), archive_df, bad_feed_date
    )
    return actions_df.select(*TYPED_COLUMNS, "action")


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold incrementally from each feed's changes and return a snapshot per feed."""
    namespace = namespace_with_silver(spark, data_dir)
    snapshots = []
    for day in _update_gold_per_feed(namespace, raw_transactions(spark, data_dir)):
        feed_date = F.lit(day).cast("date").alias("feed_date")
        snapshots.append(stored_gold(namespace).select(feed_date, "*"))
    return reduce(DataFrame.union, snapshots).filter(F.col("feed_date").isNotNull())


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each feed restates previously reported monthly totals."""
    return find_restated_months(
        stored_silver(spark, data_dir), raw_transactions(spark, data_dir)
    )


def gold_publish_under_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold after each feed while concurrent readers query it, and count torn reads.

    Release 0 is built from the initial silver table, and release n follows the n-th feed.
    """
    namespace = namespace_with_silver(spark, data_dir)
    archive_df = raw_transactions(spark, data_dir)
    return run_concurrent_read_drill(
        namespace, _update_gold_per_feed(namespace, archive_df)
    )
