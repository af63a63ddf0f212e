"""Data quality rules for transactions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import (
    is_finite,
    is_negative_number,
    parse_double,
    parse_int,
)
from tillbook.functions.text import is_blank
from tillbook.functions.times import audit_timestamp, parse_timestamp, utc_date
from tillbook.operators.rules import Rules, has_violation, split_by_violations
from tillbook.runtime import built_once
from tillbook.schema import KEY


@built_once
def standard_faults() -> Rules:
    """Return the rejection rules for raw rows. Unparsable values pass and become null in silver."""
    return {
        "missing_transaction_id": is_blank(F.col(KEY)),
        "negative_amount": is_negative_number(F.col("amount")),
    }


@built_once
def extended_faults() -> Rules:
    """Return the standard rejection rules plus stricter checks. Requires a `feed_date` column."""
    event_date = utc_date(parse_timestamp(F.col("timestamp")))
    return {
        **standard_faults(),
        "unusable_amount": ~is_finite(parse_double(F.col("amount"))).eqNullSafe(True),
        "unreadable_timestamp": event_date.isNull(),
        "future_event": event_date > F.col("feed_date"),
        "bad_quantity": F.coalesce(parse_int(F.col("quantity")), F.lit(0)) < 1,
    }


@built_once
def silver_expectations() -> Rules:
    """Return the expectations that typed rows must meet in a full refresh of the silver table."""
    amount = F.col("amount")
    return {
        "valid_transaction_id": ~is_blank(F.col(KEY)),
        "non_negative_amount": amount.isNull() | (amount >= 0),
    }


@built_once
def is_valid() -> Column:
    """Return whether a raw row passes standard validation. The result is never null."""
    return ~has_violation(standard_faults())


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that pass standard validation, unchanged."""
    return raw_df.filter(is_valid())


def filter_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail standard validation, with an `error_reason` column added."""
    return split_by_violations(raw_df, standard_faults()).rejected


def to_quarantine_rows(
    rejected_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Prepare rejected rows for an errors table by adding a `quarantined_at` timestamp."""
    return rejected_df.withColumn("quarantined_at", audit_timestamp(run_time))
