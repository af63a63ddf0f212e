"""Full refresh: rebuild all five tables from the current feed only.

Silver differs from that of the incremental run because deduplication happens before validation.
An ID whose latest version is negative is dropped rather than falling back to an older version, and
an amount such as -0.004 is written to silver as 0 even though it is also quarantined.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.functions.times import audit_timestamp
from tillbook.operators.cleanse import get_latest_versions, standardize
from tillbook.operators.gate import (
    to_quarantine_rows,
    filter_rejected_rows,
    silver_expectations,
)
from tillbook.operators.rules import Rules, expect_or_drop, expectation_counts_agg
from tillbook.operators.summaries import category_revenue, region_units
from tillbook.plans.gold_release import write_gold
from tillbook.plans.incremental import RunMetrics, read_landed_rows
from tillbook.runtime import run_concurrently, session_defaults, create_small_dataframe
from tillbook.schema import RAW_COLUMNS
from tillbook.sources.feeds import LOAD_SETTINGS
from tillbook.sources.namespace import Namespace
from tillbook.sources.versions import TableOptions

EXPECTATION_RESULTS = "expectation_results"

# Table comments, keyed by the `quality` table property.
_TABLE_COMMENTS = {
    "bronze": "The current feed as text, one row per delivered record.",
    "quarantine": "Records of the current feed that have a fault, and which.",
    "silver": "The latest version of each transaction, if it meets all expectations.",
    "gold": "A summary of silver: revenue by category, or units by region.",
}


def refresh_from_rows(
    namespace: Namespace,
    raw_df: DataFrame,
    run_time: datetime | None = None,
    expectations: Rules | None = None,
) -> RunMetrics:
    """Rebuild all five tables from raw rows and record pass/fail counts for each expectation."""
    spark = namespace.create().spark
    tables = namespace.tables
    expectations = silver_expectations() if expectations is None else expectations

    def overwrite_table(table: str, quality: str, df: DataFrame) -> int:
        options = TableOptions(_TABLE_COMMENTS[quality], {"quality": quality})
        return namespace.overwrite(table, df, options).row_count

    with session_defaults(spark, LOAD_SETTINGS):
        ingested_at = audit_timestamp(run_time).alias("_ingested_at")
        bronze_count = overwrite_table(
            tables.bronze, "bronze", raw_df.select(*RAW_COLUMNS, ingested_at)
        )

    # Collect expectation metrics during the silver write to avoid deduplicating twice.
    bronze_df = namespace.read(tables.bronze)
    observation = Observation()
    expectation_counts = expectation_counts_agg(expectations).alias("tally")
    latest_df = get_latest_versions(standardize(bronze_df)).observe(
        observation, expectation_counts
    )
    error_count, silver_count = run_concurrently(
        spark,
        lambda: overwrite_table(
            tables.errors,
            "quarantine",
            to_quarantine_rows(filter_rejected_rows(bronze_df), run_time),
        ),
        lambda: overwrite_table(
            tables.silver, "silver", expect_or_drop(latest_df, expectations)
        ),
    )

    silver_df = namespace.read(tables.silver)
    results_df = create_small_dataframe(
        spark,
        observation.get["tally"],
        "expectation string, passed_rows bigint, failed_rows bigint",
    )
    summaries = category_revenue(silver_df), region_units(silver_df)
    (category_count, region_count), _ = run_concurrently(
        spark,
        lambda: write_gold(
            namespace, *summaries, _TABLE_COMMENTS["gold"], {"quality": "gold"}
        ),
        lambda: namespace.overwrite(EXPECTATION_RESULTS, results_df),
    )
    return RunMetrics(
        bronze_count, error_count, silver_count, category_count, region_count
    )


def refresh_from_files(
    namespace: Namespace,
    landing_path: str,
    file_format: str = "json",
    run_time: datetime | None = None,
    expectations: Rules | None = None,
    **options: str | bool,
) -> RunMetrics:
    """Rebuild all five tables from every file under `landing_path`, passing `options` to `read_feed`."""
    raw_df = read_landed_rows(namespace, landing_path, file_format, **options)
    return refresh_from_rows(namespace, raw_df, run_time, expectations)


def table_inventory(namespace: Namespace) -> DataFrame:
    """List the five tables with their `quality` property and a row count of the stored data."""

    def describe_table(table: str) -> DataFrame:
        quality = F.lit(namespace.properties(table).get("quality")).cast("string")
        return namespace.read(table).select(
            F.lit(table).alias("table_name"),
            quality.alias("quality"),
            F.count("*").alias("row_count"),
        )

    return reduce(DataFrame.union, map(describe_table, namespace.tables))
