"""Predefined data quality queries for the feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleanse import standardize_valid_rows
from tillbook.operators.gate import (
    extended_faults,
    to_quarantine_rows,
    filter_rejected_rows,
)
from tillbook.operators.sampling import stratified_sample
from tillbook.quality.anomalies import find_price_outliers, find_duplicate_baskets
from tillbook.quality.clipping import compute_amount_limits
from tillbook.quality.integrity import audit_silver
from tillbook.quality.profiles import (
    profile_columns,
    delivery_delays,
    compute_distribution_drift,
    find_spelling_variants,
)
from tillbook.quality.quarantine import (
    REJECTED,
    validate_to_tables,
    store_archived_rejections,
    store_rejections,
    quarantine,
    rejection_history,
    rejection_outcomes,
    rejection_rates,
    suggest_missing_ids,
)
from tillbook.quality.reconciliation import (
    describe_duplicates,
    find_diverging_transactions,
    reconcile_feeds,
)
from tillbook.schema import ERRORS, KEY
from tillbook.sources.dataset import (
    RUN_TIME,
    feed_dates,
    feed_files,
    feed_rows,
    raw_transactions,
    stored_silver,
)
from tillbook.sources.feeds import read_feed, stamp_lineage
from tillbook.sources.landing import land_files
from tillbook.sources.namespace import scratch_namespace
from tillbook.sources.scratch import scratch_folder

REVIEW_SAMPLE_SIZE = 20


def gate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's invalid rows to the errors table, with raw values and error reasons."""
    archive = raw_transactions(spark, data_dir)
    return quarantine(scratch_namespace(spark), archive, RUN_TIME).rejected


def gate_extended_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive against six rules instead of the standard two and return rejected rows."""
    namespace = scratch_namespace(spark)
    validate_to_tables(namespace, raw_transactions(spark, data_dir), extended_faults())
    return namespace.read(REJECTED)


def quarantine_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files as one feed and list its quarantined rows for operations staff."""
    with scratch_folder(spark, "landing") as landing:
        land_files(feed_files(spark, data_dir, "csv"), landing.path, "csv")
        bronze = stamp_lineage(
            read_feed(spark, landing.path, "csv"), landing.path, RUN_TIME
        )
        errors = to_quarantine_rows(filter_rejected_rows(bronze), RUN_TIME).hint(
            "rebalance"
        )
        stored_errors = scratch_namespace(spark).store(ERRORS, errors)
    return stored_errors.select(KEY, "amount", "error_reason", "quarantined_at")


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of rejected rows, stratified by feed and reason."""
    rejected = filter_rejected_rows(raw_transactions(spark, data_dir))
    return stratified_sample(
        rejected, ["feed_date", "error_reason"], REVIEW_SAMPLE_SIZE
    )


def quarantine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the rejection history, reload the latest feed and report rejection rates."""
    namespace = scratch_namespace(spark)
    archive = raw_transactions(spark, data_dir)
    store_archived_rejections(namespace, archive)
    for latest_date in feed_dates(archive)[-1:]:
        store_rejections(namespace, feed_rows(archive, latest_date), latest_date)
    return rejection_rates(rejection_history(namespace).read(), archive)


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each transaction rejected for a negative amount has a valid version."""
    return rejection_outcomes(
        raw_transactions(spark, data_dir), stored_silver(spark, data_dir)
    )


def missing_id_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely transaction id for each row that is missing one."""
    return suggest_missing_ids(raw_transactions(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's row counts and amounts by outcome: quarantined, superseded or upserted."""
    return reconcile_feeds(raw_transactions(spark, data_dir))


def variant_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions that differ between the incremental run and the full refresh."""
    return find_diverging_transactions(raw_transactions(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates from conflicting versions of a transaction."""
    return describe_duplicates(raw_transactions(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column per feed, including values that become null when cast."""
    return profile_columns(raw_transactions(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of ids and labels that bypass deduplication or split a gold group."""
    return find_spelling_variants(
        standardize_valid_rows(raw_transactions(spark, data_dir))
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event delivery delays to help determine when a period is complete."""
    return delivery_delays(raw_transactions(spark, data_dir))


def feed_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's region, category and status distribution drift against stored silver."""
    return compute_distribution_drift(
        raw_transactions(spark, data_dir), stored_silver(spark, data_dir)
    )


def silver_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored silver rows that pass and fail each integrity check."""
    return audit_silver(stored_silver(spark, data_dir))


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find baskets that were submitted more than once under different ids."""
    return find_duplicate_baskets(stored_silver(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unit prices far from their category's median, such as cents sent as whole units."""
    return find_price_outliers(stored_silver(spark, data_dir))


def amount_limits_by_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each category's expected amount range, for use in a range validation rule."""
    return compute_amount_limits(stored_silver(spark, data_dir))
