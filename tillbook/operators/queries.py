"""Predefined queries for the individual pipeline steps from raw to gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import times
from tillbook.functions.numbers import parse_amount, parse_int
from tillbook.operators.cleanse import (
    deduplicate_then_validate,
    validate_then_deduplicate,
    standardize,
)
from tillbook.operators.dedup import latest_per_key, latest_with_count
from tillbook.operators.gate import silver_expectations, filter_valid_rows
from tillbook.operators.merge import merge_by_key
from tillbook.operators.rules import expectation_counts
from tillbook.operators.summaries import category_revenue, rank_summary, region_units
from tillbook.schema import KEY, VERSION_ORDER
from tillbook.sources.dataset import RUN_TIME, raw_transactions, stored_silver


def gate_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass validation, unchanged."""
    return filter_valid_rows(raw_transactions(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp with its parsed UTC timestamp and date."""
    return (
        raw_transactions(spark, data_dir)
        .select(KEY, "timestamp")
        .withColumn("event_timestamp", times.parse_timestamp(F.col("timestamp")))
        .withColumn("event_date", times.utc_date("event_timestamp"))
    )


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer ID, quantity and amount with its parsed numeric value."""
    parsers = {"customer_id": parse_int, "quantity": parse_int, "amount": parse_amount}
    return raw_transactions(spark, data_dir).select(
        *(F.col(name).alias(f"raw_{name}") for name in parsers),
        *(parse(F.col(name)).alias(name) for name, parse in parsers.items()),
    )


def standardize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw row to the silver types and normalize its labels."""
    return standardize(raw_transactions(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transaction, valid or not, with its input row count."""
    typed_df = standardize_types(spark, data_dir)
    return latest_with_count(typed_df, [KEY], VERSION_ORDER, "version_count")


def silver_gate_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver rows as in an incremental run: the latest valid version of each ID."""
    return validate_then_deduplicate(raw_transactions(spark, data_dir))


def silver_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver rows as in a full refresh: the latest version of each ID, if it is valid."""
    return deduplicate_then_validate(raw_transactions(spark, data_dir))


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the silver table after upserting the archive as one feed. Nothing is written."""
    incoming_df = silver_gate_first(spark, data_dir)
    incoming_df = incoming_df.withColumn(
        "processed_at", times.audit_timestamp(RUN_TIME)
    )
    return merge_by_key(stored_silver(spark, data_dir), incoming_df, KEY)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest versions that pass and fail each full refresh expectation."""
    # The expectations only read the ID and amount, and only the timestamp precedes the amount in
    # the version order, so the other columns can be pruned.
    precedence = ["event_timestamp", "amount"]
    typed_df = standardize_types(spark, data_dir).select(KEY, *precedence)
    return expectation_counts(
        latest_per_key(typed_df, [KEY], precedence), silver_expectations()
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per category directly from the raw archive, ranked highest first."""
    summary_df = category_revenue(silver_gate_first(spark, data_dir))
    return rank_summary(summary_df, "total_revenue", "revenue_rank")


def units_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold per region directly from the raw archive, ranked highest first."""
    summary_df = region_units(silver_gate_first(spark, data_dir))
    return rank_summary(summary_df, "total_units_sold", "units_rank")
