"""Quarantine rejected rows and track their resolution."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import is_finite
from tillbook.functions.times import MICROS_PER_HOUR
from tillbook.operators.cleanse import (
    select_with_pushdown_barrier,
    standardize,
    standardize_valid_rows,
)
from tillbook.operators.dedup import hash_prefixed_keys
from tillbook.operators.gate import (
    to_quarantine_rows,
    filter_rejected_rows,
    standard_faults,
)
from tillbook.operators.rules import (
    Rules,
    ValidationResult,
    error_reason,
    violation_count,
    split_by_violations,
)
from tillbook.operators.running import (
    ROWS_PER_SLICE,
    next_non_null,
    previous_non_null,
    with_running_measures,
)
from tillbook.runtime import run_concurrently
from tillbook.schema import KEY
from tillbook.sources.namespace import Namespace
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.scratch import materialize

ACCEPTED = "accepted_transactions"
REJECTED = "rejected_transactions"

_BASKET_COLUMNS = ["customer_id", "amount", "quantity", "category"]


def quarantine(
    namespace: Namespace, raw: DataFrame, run_time: datetime | None = None
) -> ValidationResult:
    """Overwrite the errors table with the invalid rows and return the valid rows unchanged.

    The result's rejected DataFrame is the stored table. Each input row is either accepted or
    rejected, never both.
    """
    accepted, rejected = split_by_violations(raw, standard_faults())
    errors = namespace.store(
        namespace.tables.errors, to_quarantine_rows(rejected, run_time)
    )
    return ValidationResult(accepted, errors)


def validate_to_tables(namespace: Namespace, raw: DataFrame, rules: Rules) -> None:
    """Write valid rows to the accepted table, and the rest with their violations to the rejected one.

    Raises RuntimeError if the output row counts do not sum to the input count, which can happen
    with a non-deterministic rule.
    """
    validation_columns = {
        "error_reason": error_reason(rules),
        "fault_count": violation_count(rules),
    }
    validated = select_with_pushdown_barrier(raw.withColumns(validation_columns), "*")
    accepted = validated.filter("fault_count = 0").drop(*validation_columns)
    rejected = validated.filter("fault_count > 0")
    accepted_count, rejected_count, input_count = run_concurrently(
        namespace.spark,
        lambda: namespace.overwrite(ACCEPTED, accepted).row_count,
        lambda: namespace.overwrite(REJECTED, rejected).row_count,
        raw.count,
    )
    if accepted_count + rejected_count != input_count:
        raise RuntimeError(
            f"Of {input_count} rows, {accepted_count} were accepted and {rejected_count} rejected"
        )


def rejection_history(namespace: Namespace) -> PartitionedTable:
    """Return the table of rejected rows from all feeds; the errors table covers only the last feed."""
    return PartitionedTable(namespace, "errors_history", "feed_date", "date")


def store_rejections(namespace: Namespace, feed: DataFrame, feed_date: date) -> None:
    """Overwrite a feed's partition of the rejection history with its rejected rows."""
    rejection_history(namespace).replace_partition(
        feed_date, filter_rejected_rows(feed)
    )


def store_archived_rejections(namespace: Namespace, archive: DataFrame) -> None:
    """Backfill the rejection history for all archived feeds in a single scan."""
    # Rebalancing writes a small feed as one file and splits a large one across many tasks.
    rejected = filter_rejected_rows(archive).hint("rebalance", "feed_date")
    rejection_history(namespace).replace_partitions(rejected)


def rejection_rates(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute the rejected row count, rejection rate and running total per feed and reason."""
    rejected_counts = history.groupBy("feed_date", "error_reason").agg(
        F.count("*").alias("error_rows")
    )
    feed_counts = archive.groupBy("feed_date").count()
    cumulative_window = Window.partitionBy("error_reason").orderBy("feed_date")
    return rejected_counts.join(feed_counts, "feed_date").select(
        *rejected_counts.columns,
        (F.col("error_rows") / F.col("count")).alias("error_share"),
        F.sum("error_rows").over(cumulative_window).alias("errors_to_date"),
    )


def rejection_outcomes(archive: DataFrame, silver: DataFrame) -> DataFrame:
    """Classify the outcome of each transaction that was rejected for a negative amount.

    The outcome is `resent` if a later feed has a valid row for it, `other_version` if a valid
    version exists elsewhere in the archive or in silver, and `absent` otherwise.
    """
    rules = standard_faults()
    feed_date = F.col("feed_date")
    is_negative = F.col("is_negative")
    rows_with_id = archive.filter(~rules["missing_transaction_id"]).select(
        KEY, feed_date, rules["negative_amount"].alias("is_negative")
    )
    rejected = materialize(
        rows_with_id.filter(is_negative)
        .groupBy(KEY)
        .agg(
            F.count("*").alias("rejected_rows"),
            F.max(feed_date).alias("last_rejected_feed"),
        )
    )
    # Deduplicate to one row per id and feed before the join. Silver rows have a null feed date.
    valid_occurrences = (
        rows_with_id.filter(~is_negative)
        .select(KEY, feed_date)
        .union(silver.select(KEY, F.lit(None)))
        .distinct()
        .join(rejected, KEY, "left_semi")
        .withColumn("is_known", F.lit(True))
    )
    resent_feed = F.min(F.when(feed_date > F.col("last_rejected_feed"), feed_date))
    outcome = (
        F.when(resent_feed.isNotNull(), "resent")
        .when(F.count("is_known") > 0, "other_version")
        .otherwise("absent")
    )
    return (
        rejected.join(valid_occurrences, KEY, "left")
        .groupBy(*rejected.columns)
        .agg(resent_feed.alias("resent_feed"), outcome.alias("outcome"))
    )


def suggest_missing_ids(
    archive: DataFrame, max_gap_hours: int = 720, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the timestamp, basket and `with_suggested_ids` match for each row missing an id."""
    missing_id_rows = archive.filter(standard_faults()["missing_transaction_id"])
    limits = {"max_gap_hours": max_gap_hours, "rows_per_slice": rows_per_slice}
    return with_suggested_ids(missing_id_rows, archive, "feed_date", **limits)


def with_suggested_ids(
    raw: DataFrame,
    archive: DataFrame,
    *passthrough_columns: str,
    max_gap_hours: int = 720,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Match each raw row missing an id to the nearest-in-time valid archived row with the same basket.

    Returns every input row with its `passthrough_columns`, timestamp, basket, `suggested_id` and
    `gap_micros`. The last two are null if the row has an id or has no match within `max_gap_hours`.

    A basket is the customer, amount, quantity and category. Ties go to the smallest id. To avoid a
    pairwise join, each basket's events are sorted by time and compared with the adjacent candidates.
    """
    event_keys = [*_BASKET_COLUMNS, "event_timestamp"]
    event_micros = F.unix_micros("event_timestamp")
    flagged = raw.withColumn("lacks_id", standard_faults()["missing_transaction_id"])
    typed = standardize(flagged, *passthrough_columns, "lacks_id")
    input_rows = materialize(
        typed.select(*passthrough_columns, *event_keys, "lacks_id")
    )
    missing_id_events = (
        input_rows.filter("lacks_id")
        .select(*event_keys)
        .dropna()
        .filter(is_finite("amount"))
    )

    # Materialize the baskets: skew join handling requires a plain shuffle on both sides.
    baskets = materialize(missing_id_events.select(*_BASKET_COLUMNS).distinct())
    valid_events = select_with_pushdown_barrier(
        standardize_valid_rows(archive), *event_keys, KEY
    ).dropna()
    events = materialize(
        valid_events.join(baskets, _BASKET_COLUMNS, "left_semi")
        .unionByName(missing_id_events, allowMissingColumns=True)
        .groupBy(*hash_prefixed_keys(*event_keys))
        .agg(F.min(KEY).alias(KEY), F.bool_or(F.isnull(KEY)).alias("is_sought"))
        .select(*event_keys, KEY, "is_sought")
    )

    candidate = F.when(F.isnotnull(KEY), F.struct(event_micros.alias("at"), KEY))
    neighbours = {
        "before": previous_non_null(candidate),
        "after": next_non_null(candidate),
    }

    def score_match(match: Column) -> Column:
        gap = F.abs(F.try_subtract(match["at"], event_micros))
        suggestion = F.struct(gap.alias("gap_micros"), match[KEY].alias("suggested_id"))
        return F.when(gap <= max_gap_hours * MICROS_PER_HOUR, suggestion)

    best_match = F.least(
        *map(score_match, [candidate, F.col("before"), F.col("after")])
    )
    suggestions = (
        with_running_measures(
            events, _BASKET_COLUMNS, ["event_timestamp"], neighbours, rows_per_slice
        )
        .filter("is_sought")
        .select(*event_keys, F.lit(True).alias("lacks_id"), best_match.alias("best"))
    )
    return input_rows.join(suggestions, [*event_keys, "lacks_id"], "left").select(
        *passthrough_columns,
        "event_timestamp",
        *_BASKET_COLUMNS,
        "best.suggested_id",
        "best.gap_micros",
    )
