"""Incremental pipeline: upsert into silver, and overwrite bronze, errors and gold.

The four stages are idempotent and share state only through persisted tables. They can run in one
process via `run_files`, or as separate, retryable tasks in a scheduler.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import audit_timestamp
from tillbook.operators.cleanse import get_latest_versions, standardize
from tillbook.operators.gate import standard_faults
from tillbook.operators.rules import Rules, split_by_violations
from tillbook.operators.summaries import category_revenue, region_units, subtotals
from tillbook.plans.gold_release import write_gold
from tillbook.runtime import run_concurrently, session_defaults
from tillbook.schema import KEY, RAW_COLUMNS
from tillbook.sources.feeds import LOAD_SETTINGS, read_feed, stamp_lineage
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.namespace import Namespace
from tillbook.sources.scratch import use_small_splits, materialize

log = logging.getLogger(__name__)


class RunMetrics(NamedTuple):
    """Row counts of the five tables at the end of a run."""

    bronze_rows: int
    error_rows: int
    silver_rows: int
    revenue_categories: int
    regions: int


def silver_table(namespace: Namespace) -> KeyedTable:
    """Return the silver table. `feed_date` is optional because only streaming runs populate it."""
    return KeyedTable(namespace, namespace.tables.silver, KEY, optional=("feed_date",))


def setup_namespace(namespace: Namespace) -> Namespace:
    """Create the namespace if it does not exist, and restore any state persisted by earlier runs."""
    return namespace.open()


def read_landed_rows(
    namespace: Namespace, source_path: str, file_format: str, **options: str | bool
) -> DataFrame:
    """Read landed files, rebalancing partitions to handle small files and skewed file sizes."""
    return read_feed(namespace.spark, source_path, file_format, **options).hint(
        "rebalance"
    )


def load_bronze(
    namespace: Namespace,
    raw_df: DataFrame,
    source: str,
    run_time: datetime | None = None,
) -> int:
    """Overwrite bronze with the raw rows plus lineage columns, and return the row count."""
    bronze_df = stamp_lineage(raw_df.select(*RAW_COLUMNS), source, run_time)
    with session_defaults(namespace.spark, LOAD_SETTINGS), use_small_splits(bronze_df):
        return namespace.overwrite(namespace.tables.bronze, bronze_df).row_count


def update_silver(
    namespace: Namespace,
    run_time: datetime | None = None,
    extra_rejection_rules: Rules | None = None,
) -> tuple[int, int]:
    """Validate bronze, overwrite errors with the rejected rows, and upsert the rest into silver.

    Duplicates are resolved by event time within a feed and by arrival order across feeds, so a
    late-arriving feed overwrites newer events. Without `run_time`, audit timestamps default to the
    bronze ingestion time, so retries produce identical output. Returns the row counts of errors
    and silver.
    """
    return (
        _validate_and_upsert_bronze(namespace, run_time, extra_rejection_rules),
        silver_table(namespace).read().count(),
    )


def refresh_gold(namespace: Namespace) -> tuple[int, int]:
    """Rebuild both gold tables from a single scan of silver and return their row counts."""
    with namespace.work_folder() as work_dir:
        subtotals_df = materialize(
            subtotals(silver_table(namespace).read()), inside=work_dir
        )
        category_df = category_revenue(subtotals_df, from_subtotals=True)
        return write_gold(
            namespace, category_df, region_units(subtotals_df, from_subtotals=True)
        )


def run_rows(
    namespace: Namespace,
    raw_df: DataFrame,
    source: str,
    run_time: datetime | None = None,
    extra_rejection_rules: Rules | None = None,
) -> RunMetrics:
    """Run all four stages on one feed of raw rows. `source` identifies the feed in bronze."""
    bronze_count = load_bronze(setup_namespace(namespace), raw_df, source, run_time)
    error_count = _validate_and_upsert_bronze(
        namespace, run_time, extra_rejection_rules
    )
    gold_counts = refresh_gold(namespace)
    # Reuse the counts just computed for gold: each silver row belongs to exactly one region.
    silver_count = (
        namespace.read(namespace.tables.units)
        .agg(F.sum("transaction_count"))
        .first()[0]
    )
    metrics = RunMetrics(bronze_count, error_count, silver_count or 0, *gold_counts)
    log.info("%s: the run of %s ended with %s", namespace.name, source, metrics)
    return metrics


def run_files(
    namespace: Namespace,
    source_path: str,
    file_format: str = "json",
    run_time: datetime | None = None,
    extra_rejection_rules: Rules | None = None,
    **options: str | bool,
) -> RunMetrics:
    """Run all four stages on one feed of JSON or CSV files.

    Invalid rows and corrupt files are quarantined in the errors table and never fail the run.
    Unsupported formats raise ValueError before anything is written. `extra_rejection_rules` apply
    in addition to the standard rules, and `options` are passed to `read_feed`.
    """
    raw_df = read_landed_rows(namespace, source_path, file_format, **options)
    return run_rows(namespace, raw_df, source_path, run_time, extra_rejection_rules)


def _validate_and_upsert_bronze(
    namespace: Namespace, run_time: datetime | None, extra_rejection_rules: Rules | None
) -> int:
    """Overwrite errors, upsert valid rows into silver, and return the rejected row count."""
    rejection_rules = {**standard_faults(), **(extra_rejection_rules or {})}
    valid_df, rejected_df = split_by_violations(
        namespace.read(namespace.tables.bronze), rejection_rules
    )
    audit_time = audit_timestamp(run_time) if run_time else F.col("_ingested_at")
    errors_df = rejected_df.withColumn("quarantined_at", audit_time)
    timestamped_df = valid_df.withColumn("processed_at", audit_time)
    latest_df = get_latest_versions(standardize(timestamped_df, "processed_at"))
    error_count, upserted_count = run_concurrently(
        namespace.spark,
        lambda: namespace.overwrite(namespace.tables.errors, errors_df).row_count,
        lambda: silver_table(namespace).upsert(latest_df),
    )
    log.info(
        "%s: %d rows rejected, %d upserted", namespace.name, error_count, upserted_count
    )
    return error_count
