"""Integrity checks to run before using a silver table written by other jobs or earlier releases.

Upserts and reports do not revalidate stored rows, so invalid data would persist indefinitely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import is_finite
from tillbook.functions.text import normalize_status, trim_label
from tillbook.functions.times import utc_date
from tillbook.operators.gate import silver_expectations
from tillbook.operators.rules import Rules, expectation_counts
from tillbook.schema import KEY


def stored_row_expectations() -> Rules:
    """Return the row-level expectations for silver. Cleansing guarantees all but the last two."""
    amount = F.col("amount")
    event_time = F.col("event_timestamp")
    region, category, status = map(F.col, ("region", "category", "status"))
    return {
        **silver_expectations(),
        "amount_in_whole_cents": F.equal_null(amount, F.round(amount, 2)),
        "date_matches_timestamp": F.equal_null("event_date", utc_date(event_time)),
        "trimmed_region": F.equal_null(region, trim_label(region)),
        "trimmed_category": F.equal_null(category, trim_label(category)),
        "normalized_status": F.equal_null(status, normalize_status(status)),
        "finite_amount": amount.isNull() | is_finite(amount),
        "processed_after_event": event_time.isNull()
        | (event_time <= F.col("processed_at")),
    }


def audit_silver(silver_df: DataFrame) -> DataFrame:
    """Count the rows that pass and fail each row-level expectation and the id uniqueness check."""
    rows_per_id = F.col("count")
    uniqueness_df = (
        silver_df.groupBy(KEY)
        .count()
        .select(
            F.lit("unique_transaction_id"),
            F.zeroifnull(F.sum(F.when(rows_per_id == 1, rows_per_id))),
            F.zeroifnull(F.sum(F.when(rows_per_id > 1, rows_per_id))),
        )
    )
    return expectation_counts(silver_df, stored_row_expectations()).union(uniqueness_df)
