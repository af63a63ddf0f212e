"""Predefined queries that run the batch jobs, each in its own scratch namespace."""

from collections.abc import Iterator
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import revenue, to_cents, to_money
from tillbook.functions.times import delivery_time
from tillbook.plans.drills import reopen_namespace, run_idempotency_drill
from tillbook.plans.full_refresh import (
    refresh_from_files,
    refresh_from_rows,
    table_inventory,
)
from tillbook.plans.gold_release import stored_gold
from tillbook.plans.incremental import (
    RunMetrics,
    read_landed_rows,
    load_bronze,
    refresh_gold,
    run_files,
    run_rows,
    setup_namespace,
    silver_table,
    update_silver,
)
from tillbook.plans.mixed_formats import ingest_formats
from tillbook.plans.replay import replay_quarantine, standard_repairs
from tillbook.runtime import run_concurrently, create_small_dataframe
from tillbook.schema import BRONZE, GOLD_REVENUE, SILVER, TableNames
from tillbook.sources.dataset import (
    RUN_TIME,
    SILVER_SCHEMA,
    archive_path,
    feed_dates,
    feed_files,
    feed_rows,
    raw_transactions,
    stored_silver,
    table_path,
)
from tillbook.sources.folders import Folder
from tillbook.sources.landing import feed_folder, land_files
from tillbook.sources.namespace import Namespace, scratch_namespace
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.statements import sql_literal

_RUN_LOG_COLUMNS = (
    "feed_date date, bronze_rows bigint, error_rows bigint, silver_rows bigint,"
    " revenue_categories bigint, regions bigint, total_revenue double, total_units_sold bigint"
)
_INVENTORY_COLUMNS = (
    "feed_date date, table_name string, quality string, row_count bigint"
)


def namespace_with_silver(spark: SparkSession, data_dir: str) -> Namespace:
    """Create a scratch namespace seeded with a copy of the dataset's silver table."""
    namespace = scratch_namespace(spark)
    silver_table(namespace).overwrite(stored_silver(spark, data_dir))
    return namespace


def namespace_with_bronze(
    spark: SparkSession, data_dir: str, file_format: str
) -> Namespace:
    """Create a scratch namespace and load all of the dataset's `file_format` files into bronze."""
    namespace = scratch_namespace(spark)
    with scratch_folder(spark, "landing") as landing_dir:
        land_files(
            feed_files(spark, data_dir, file_format), landing_dir.path, file_format
        )
        raw_df = read_landed_rows(namespace, landing_dir.path, file_format)
        load_bronze(namespace, raw_df, landing_dir.path, RUN_TIME)
    return namespace


def _namespace_with_silver(spark: SparkSession, data_dir: str) -> Namespace:
    namespace = scratch_namespace(spark)
    archive_df = raw_transactions(spark, data_dir)
    run_concurrently(
        spark,
        lambda: load_bronze(namespace, archive_df, archive_path(data_dir), RUN_TIME),
        lambda: silver_table(namespace).overwrite(stored_silver(spark, data_dir)),
    )
    update_silver(namespace, RUN_TIME)
    return namespace


def _run_file_feeds(
    namespace: Namespace, data_dir: str, file_format: str
) -> Iterator[tuple[date, RunMetrics]]:
    """Seed silver, land the files, then run each feed and yield its date and metrics."""
    spark = namespace.spark
    with scratch_folder(spark, "landing") as landing_dir:
        days, _ = run_concurrently(
            spark,
            lambda: land_files(
                feed_files(spark, data_dir, file_format), landing_dir.path, file_format
            ),
            lambda: silver_table(namespace).overwrite(stored_silver(spark, data_dir)),
        )
        for day in days:
            feed_dir = feed_folder(landing_dir.path, day)
            yield day, run_files(namespace, feed_dir, file_format, delivery_time(day))


def batch_run_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the JSON feeds in order and log row counts and totals after each run."""
    namespace = scratch_namespace(spark)
    run_log = PartitionedTable(namespace, "run_log", "feed_date", "date")
    empty_df = create_small_dataframe(spark, [], _RUN_LOG_COLUMNS)
    run_log.create_if_absent(like=empty_df)
    for day, metrics in _run_file_feeds(namespace, data_dir, "json"):
        log_entry_df = namespace.read(SILVER).select(
            *(
                F.lit(row_count).alias(name)
                for name, row_count in metrics._asdict().items()
            ),
            revenue().alias("total_revenue"),
            F.sum("quantity").alias("total_units_sold"),
        )
        run_log.replace_partition(day, log_entry_df)
    return run_log.read().select(*empty_df.columns)


def batch_run_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV feeds in order and return the final state of both gold tables."""
    namespace = scratch_namespace(spark)
    if not list(_run_file_feeds(namespace, data_dir, "csv")):
        refresh_gold(namespace)
    return stored_gold(namespace)


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archived feeds in order and return the resulting silver table."""
    namespace = namespace_with_silver(spark, data_dir)
    archive_df = raw_transactions(spark, data_dir)
    for day in feed_dates(archive_df):
        run_rows(
            namespace,
            feed_rows(archive_df, day),
            archive_path(data_dir),
            delivery_time(day),
        )
    return namespace.read(SILVER)


def run_on_existing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each feed against externally created tables, keeping their existing names.

    Returns each table's row count before and after, and the silver and gold totals.
    """
    names = TableNames(
        "sales_raw", "sales_rejects", "sales_facts", "sales_revenue", "sales_units"
    )
    namespace = scratch_namespace(spark, names)
    archive_df = raw_transactions(spark, data_dir)
    facts_df = stored_silver(spark, data_dir)

    def save_and_count(table: str, df: DataFrame) -> tuple[str, int]:
        df.write.saveAsTable(namespace.qualified(table), "parquet")
        return table, namespace.read(table).count()

    existing_tables = {
        names.silver: facts_df.select(*reversed(facts_df.columns)),
        names.errors: archive_df,
    }
    counts_before = dict(
        run_concurrently(
            spark, *(partial(save_and_count, *item) for item in existing_tables.items())
        )
    )
    namespace.adopt(*names)
    for day in feed_dates(archive_df) or [RUN_TIME.date()]:
        run_rows(
            namespace,
            feed_rows(archive_df, day),
            archive_path(data_dir),
            delivery_time(day),
        )

    gold_revenue = to_money(F.sum(to_cents(F.col("total_revenue"))))
    revenue_exprs = {names.silver: revenue(), names.revenue: gold_revenue}
    units_exprs = {
        names.silver: F.sum("quantity"),
        names.units: F.sum("total_units_sold"),
    }
    summary_dfs = (
        namespace.read(table).select(
            F.lit(table).alias("table_name"),
            F.lit(counts_before.get(table)).cast("bigint").alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.lit(revenue_exprs.get(table)).cast("double").alias("total_revenue"),
            F.lit(units_exprs.get(table)).cast("bigint").alias("total_units_sold"),
        )
        for table in names
    )
    return reduce(DataFrame.union, summary_dfs)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive as a single feed and return the reported row counts of all five tables."""
    namespace = namespace_with_silver(spark, data_dir)
    archive_df = raw_transactions(spark, data_dir)
    metrics = run_rows(namespace, archive_df, archive_path(data_dir), RUN_TIME)
    return create_small_dataframe(
        spark, [metrics], ", ".join(f"{name} bigint" for name in metrics._fields)
    )


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all five tables from the landed JSON files, and return both gold tables."""
    namespace = scratch_namespace(spark)
    with scratch_folder(spark, "landing") as landing_dir:
        land_files(feed_files(spark, data_dir, "json"), landing_dir.path, "json")
        refresh_from_files(namespace, landing_dir.path, run_time=RUN_TIME)
    return stored_gold(namespace)


def full_refresh_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from each feed in order and record the table inventory after each."""
    namespace = scratch_namespace(spark)
    archive_df = raw_transactions(spark, data_dir)
    inventory = PartitionedTable(namespace, "table_inventory", "feed_date", "date")
    empty_df = create_small_dataframe(spark, [], _INVENTORY_COLUMNS)
    inventory.create_if_absent(like=empty_df)
    for day in feed_dates(archive_df):
        refresh_from_rows(namespace, feed_rows(archive_df, day), delivery_time(day))
        inventory.replace_partition(day, table_inventory(namespace))
    return inventory.read().select(*empty_df.columns)


def staged_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feeds stage by stage, stop the last run before the gold stage, and restart it.

    Returns snapshots of both gold tables before and after the restart.
    """
    namespace = namespace_with_silver(spark, data_dir)
    archive_df = raw_transactions(spark, data_dir)
    days = feed_dates(archive_df)
    for day in days:
        setup_namespace(namespace)
        load_bronze(
            namespace,
            feed_rows(archive_df, day),
            archive_path(data_dir),
            delivery_time(day),
        )
        update_silver(namespace, delivery_time(day))
        if day != days[-1]:
            refresh_gold(namespace)
    stopped_df = stored_gold(namespace) if namespace.exists(GOLD_REVENUE) else None

    namespace = reopen_namespace(namespace)
    if namespace.exists(BRONZE):
        update_silver(namespace)
    refresh_gold(namespace)
    restarted_df = stored_gold(namespace).select(F.lit("restarted").alias("phase"), "*")
    return (
        restarted_df
        if stopped_df is None
        else restarted_df.union(stopped_df.select(F.lit("stopped"), "*"))
    )


def rerun_idempotence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive twice as a single feed and count the changed rows in each table."""
    namespace = namespace_with_silver(spark, data_dir)
    archive_df = raw_transactions(spark, data_dir)
    return run_idempotency_drill(namespace, archive_df, archive_path(data_dir))


def bronze_snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all JSON files into bronze and return it without the `_source_file` column."""
    return (
        namespace_with_bronze(spark, data_dir, "json").read(BRONZE).drop("_source_file")
    )


def bronze_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files into bronze and return it without the `_source_file` column."""
    return (
        namespace_with_bronze(spark, data_dir, "csv").read(BRONZE).drop("_source_file")
    )


def silver_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full archive into bronze, run the silver stage and return silver."""
    return _namespace_with_silver(spark, data_dir).read(SILVER)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined rows with missing ids or negative refunds and return the replay log."""
    return replay_quarantine(
        _namespace_with_silver(spark, data_dir), standard_repairs()
    )


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold stage on the dataset's silver table, and return both gold tables."""
    namespace = scratch_namespace(spark)
    # This stage only reads silver, so an external table over the dataset's files is safe.
    location = Folder(spark, table_path(data_dir, "stored_silver")).qualified()
    spark.sql(
        f"CREATE TABLE {namespace.qualified(SILVER)} ({SILVER_SCHEMA})"
        f" USING parquet LOCATION {sql_literal(location)}"
    )
    refresh_gold(namespace)
    return stored_gold(namespace)


def mixed_format_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the JSON and CSV files into one silver table that records each row's source file."""
    namespace = scratch_namespace(spark)
    with scratch_folder(spark, "landing") as landing_dir:
        format_dirs = {
            file_format: (landing_dir / file_format).path
            for file_format in ("json", "csv")
        }
        landing_tasks = (
            partial(
                land_files,
                feed_files(spark, data_dir, file_format),
                format_dir,
                file_format,
            )
            for file_format, format_dir in format_dirs.items()
        )
        run_concurrently(spark, *landing_tasks)
        ingest_formats(namespace, format_dirs, RUN_TIME)
    return namespace.read(SILVER)
