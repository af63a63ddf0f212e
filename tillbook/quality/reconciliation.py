"""Reconciliation of the rows removed by validation and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import amount_cents, to_money
from tillbook.operators.cleanse import standardize, standardize_valid_rows
from tillbook.operators.dedup import hash_prefixed_keys
from tillbook.operators.gate import is_valid, standard_faults
from tillbook.operators.totals import LARGE_CENTS_THRESHOLD
from tillbook.schema import KEY, VERSION_ORDER
from tillbook.sources.scratch import materialize

_COMPARED_COLUMNS = (
    "event_timestamp",
    "customer_id",
    "region",
    "amount",
    "quantity",
    "category",
    "status",
)


def reconcile_feeds(archive: DataFrame) -> DataFrame:
    """Break down each feed's row counts and amounts by outcome: quarantined, superseded or upserted."""
    valid = F.col("is_valid")
    typed = standardize(
        archive.withColumn("is_valid", is_valid()), "feed_date", "is_valid"
    )
    # Sum very large amounts separately: subtracting one from a shared sum leaves a rounding error.
    is_large = F.abs(amount_cents()) >= LARGE_CENTS_THRESHOLD
    cents_by_size = {
        "usual": F.when(~is_large, amount_cents()),
        "huge": F.when(is_large, amount_cents()),
    }
    # Versions sort by timestamp, then amount, so these two columns determine the latest amount.
    per_id = typed.groupBy(*hash_prefixed_keys(KEY, "feed_date"), valid).agg(
        F.count("*").alias("rows"),
        *(F.sum(cents).alias(size) for size, cents in cents_by_size.items()),
        F.max(F.struct("event_timestamp", "amount"))["amount"].alias("amount"),
    )

    def sum_by_outcome(id_total: Column, latest: Column) -> dict[str, Column]:
        breakdown = {
            "bronze": id_total,
            "error": F.when(~valid, id_total),
            "superseded": F.when(valid, id_total - F.coalesce(latest, F.lit(0))),
            "upserted": F.when(valid, latest),
        }
        return {
            outcome: F.coalesce(F.sum(value), F.lit(0))
            for outcome, value in breakdown.items()
        }

    row_counts = sum_by_outcome(F.col("rows"), F.lit(1))
    normal_cents, large_cents = (
        sum_by_outcome(F.col(size), latest) for size, latest in cents_by_size.items()
    )
    return per_id.groupBy("feed_date").agg(
        *(total.alias(f"{outcome}_rows") for outcome, total in row_counts.items()),
        *(
            to_money(normal_cents[outcome] + large_cents[outcome]).alias(
                f"{outcome}_amount"
            )
            for outcome in row_counts
        ),
    )


def find_diverging_transactions(raw: DataFrame) -> DataFrame:
    """Find transactions whose silver row depends on the order of validation and deduplication.

    `validate_then_deduplicate` and `deduplicate_then_validate` can only differ on an id with a
    negative amount, so only those ids are deduplicated.
    """
    rules = standard_faults()
    rows_with_id = raw.filter(~rules["missing_transaction_id"])
    candidate_ids = materialize(
        rows_with_id.filter(rules["negative_amount"]).select(KEY).distinct()
    )
    candidate_rows = rows_with_id.join(candidate_ids, KEY, "left_semi").withColumn(
        "is_valid", is_valid()
    )

    version = F.struct(*VERSION_ORDER)
    latest = F.max(version)
    # `materialize` enables skew join handling even when the join feeds an aggregation.
    latest_versions = materialize(
        standardize(candidate_rows, "is_valid")
        .groupBy(*hash_prefixed_keys(KEY))
        .agg(
            F.max(F.when(F.col("is_valid"), version)).alias("gate_first"),
            F.when(latest["amount"] < 0, None).otherwise(latest).alias("dedup_first"),
        )
    )
    validated_first = F.col("gate_first")
    deduplicated_first = F.col("dedup_first")
    difference = (
        F.when(deduplicated_first.isNull(), "only_gate_first")
        .when(validated_first.isNull(), "only_dedup_first")
        .otherwise("different_row")
    )
    return latest_versions.filter(
        ~validated_first.eqNullSafe(deduplicated_first)
    ).select(
        KEY,
        difference.alias("difference"),
        validated_first["event_timestamp"].alias("gate_first_timestamp"),
        validated_first["amount"].alias("gate_first_amount"),
        deduplicated_first["event_timestamp"].alias("dedup_first_timestamp"),
        deduplicated_first["amount"].alias("dedup_first_amount"),
    )


def describe_duplicates(archive: DataFrame) -> DataFrame:
    """Report the distinct version count and differing columns for each id with multiple valid rows.

    `tied_latest` flags ids with more than one distinct version at the latest event timestamp.
    """

    def has_multiple_values(name: str) -> Column:
        is_partly_null = (F.count(name) > 0) & (F.count(name) < F.count("*"))
        return is_partly_null | (F.min(name) != F.max(name))

    # Among rows with the latest timestamp, the max and min are equal only if all rows are identical.
    time_asc = F.coalesce(F.unix_micros("event_timestamp"), F.lit(-(2**63)))
    time_desc = F.bitwise_not(time_asc)
    max_latest = F.max(
        F.struct(time_asc.alias("rank"), *_COMPARED_COLUMNS[1:])
    ).dropFields("rank")
    min_latest = F.min(
        F.struct(time_desc.alias("rank"), *_COMPARED_COLUMNS[1:])
    ).dropFields("rank")

    metrics = {
        "row_count": F.sum("rows"),
        "feed_count": F.size(F.array_distinct(F.flatten(F.collect_set("feeds")))).cast(
            "long"
        ),
        "version_count": F.count("*"),
        "differing_columns": F.concat_ws(
            ",", *(F.when(has_multiple_values(c), c) for c in _COMPARED_COLUMNS)
        ),
        "tied_latest": max_latest != min_latest,
    }
    # The collected set is bounded: a version has at most one feed date per calendar day.
    version_aggs = F.count("*").alias("rows"), F.sort_array(
        F.collect_set("feed_date")
    ).alias("feeds")
    return (
        standardize_valid_rows(archive, "feed_date")
        .groupBy(*hash_prefixed_keys(KEY, *_COMPARED_COLUMNS))
        .agg(*version_aggs)
        .groupBy(*hash_prefixed_keys(KEY))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .filter(F.col("row_count") > 1)
        .select(KEY, *metrics)
    )
