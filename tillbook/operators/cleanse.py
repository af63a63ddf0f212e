"""Cleansing of raw text rows into typed, deduplicated transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import parse_amount, parse_int
from tillbook.functions.text import normalize_status, trim_label
from tillbook.functions.times import parse_timestamp, utc_date, utc_midnight
from tillbook.operators.dedup import latest_per_key
from tillbook.operators.gate import silver_expectations, filter_valid_rows
from tillbook.operators.rules import Rules, expect_or_drop
from tillbook.runtime import built_once
from tillbook.schema import KEY, TYPED_COLUMNS, VERSION_ORDER


@built_once
def _typed_fields() -> list[Column]:
    return [
        parse_timestamp(F.col("timestamp")).alias("event_timestamp"),
        parse_int(F.col("customer_id")).alias("customer_id"),
        trim_label(F.col("region")).alias("region"),
        parse_amount(F.col("amount")).alias("amount"),
        parse_int(F.col("quantity")).alias("quantity"),
        trim_label(F.col("category")).alias("category"),
        normalize_status(F.col("status")).alias("status"),
    ]


def standardize(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast raw rows to the silver types, dropping any other columns not in `extra_columns`."""
    return (
        raw_df.select(KEY, *_typed_fields(), *extra_columns)
        .withColumn("event_date", utc_date("event_timestamp"))
        .select(*TYPED_COLUMNS, *extra_columns)
    )


def standardize_valid_rows(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Standardize the rows that pass validation, keeping all versions and duplicates."""
    return standardize(filter_valid_rows(raw_df), *extra_columns)


def select_with_pushdown_barrier(typed_df: DataFrame, *columns: str) -> DataFrame:
    """Select typed columns while blocking predicate pushdown from downstream filters and joins.

    Spark pushes a filter below the projection that defines its column, which would re-parse the
    text for every reference. It does not push these filters below a generator.
    """
    return typed_df.select(F.inline(F.array(F.struct(*columns))))


def get_latest_versions(typed_df: DataFrame) -> DataFrame:
    """Return the latest version of each transaction."""
    return latest_per_key(typed_df, [KEY], VERSION_ORDER)


def validate_then_deduplicate(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each transaction, ignoring invalid updates."""
    return get_latest_versions(standardize_valid_rows(raw_df))


def deduplicate_then_validate(
    raw_df: DataFrame, expectations: Rules | None = None
) -> DataFrame:
    """Return each transaction's latest version, dropping the transaction if that one is invalid."""
    rules = silver_expectations() if expectations is None else expectations
    return expect_or_drop(get_latest_versions(standardize(raw_df)), rules)


def get_latest_versions_per_feed(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid version per transaction and `feed_date`."""
    return latest_per_key(
        standardize_valid_rows(raw_df, "feed_date"), [KEY, "feed_date"], VERSION_ORDER
    )


def get_last_delivered_versions(raw_df: DataFrame) -> DataFrame:
    """Compute the result of upserting every feed in order, using a single shuffle.

    The latest feed with a valid version takes precedence, even if that version is older. Rows keep
    their `feed_date`, and `processed_at` is set to midnight UTC on that date.
    """
    latest_df = latest_per_key(
        standardize_valid_rows(raw_df, "feed_date"),
        [KEY],
        ["feed_date", *VERSION_ORDER],
    )
    processed_at = utc_midnight("feed_date").alias("processed_at")
    return latest_df.select(*TYPED_COLUMNS, processed_at, "feed_date")
