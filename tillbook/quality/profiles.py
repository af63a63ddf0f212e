"""Feed profiling: column statistics, spelling variants, delivery delays and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import parse_double, parse_int
from tillbook.functions.text import fold_spelling, is_blank
from tillbook.functions.times import parse_timestamp, utc_date
from tillbook.operators.cleanse import (
    get_latest_versions_per_feed,
    select_with_pushdown_barrier,
    standardize_valid_rows,
)
from tillbook.operators.dedup import hash_prefixed_keys
from tillbook.operators.joins import join_null_safe
from tillbook.runtime import run_concurrently
from tillbook.schema import KEY, RAW_COLUMNS
from tillbook.sources.scratch import materialize

_PARSERS = {
    "timestamp": parse_timestamp,
    "customer_id": parse_int,
    "amount": parse_double,
    "quantity": parse_int,
}


def profile_columns(archive_df: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length per raw column and feed.

    `unreadable_count` counts the values that parsing would silently turn into null. Rows are
    grouped by value first, so that each distinct value is parsed only once.
    """
    name = F.col("column_name")
    value = F.col("value")
    count = F.col("count")
    value_counts_df = (
        archive_df.unpivot("feed_date", list(RAW_COLUMNS), "column_name", "value")
        .groupBy("feed_date", name, value)
        .count()
    )
    parse_failed = F.coalesce(
        *(F.when(name == c, parse(value).isNull()) for c, parse in _PARSERS.items())
    )
    conditions = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "blank_count": value.isNotNull() & is_blank(value),
        "unreadable_count": ~is_blank(value) & parse_failed,
    }
    return value_counts_df.groupBy("feed_date", name).agg(
        *(
            F.sum(F.when(condition, count).otherwise(0)).alias(metric)
            for metric, condition in conditions.items()
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def find_spelling_variants(
    typed_df: DataFrame, columns: Sequence[str] = (KEY, "region", "category")
) -> DataFrame:
    """Find values within a column that differ only in case, whitespace or Unicode form.

    Each variant is returned with its row count and the most frequent spelling in its group.
    """
    group_keys = ["column_name", "folded"]
    spellings_df = (
        typed_df.unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", fold_spelling(F.col("spelling")))
    )
    most_frequent = F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"]
    variant_groups_df = (
        spellings_df.groupBy(*hash_prefixed_keys(*group_keys))
        .agg(F.count("*").alias("spellings"), most_frequent.alias("usual_spelling"))
        .filter(F.col("spellings") > 1)
    )
    return spellings_df.join(variant_groups_df, group_keys).select(
        "column_name", "spelling", "folded", "row_count", "usual_spelling"
    )


def delivery_delays(archive_df: DataFrame) -> DataFrame:
    """Count events by days until first delivery, with the cumulative share delivered."""
    delay = F.datediff(F.min("feed_date"), utc_date("event_timestamp"))
    histogram_df = (
        select_with_pushdown_barrier(
            standardize_valid_rows(archive_df, "feed_date"),
            KEY,
            "event_timestamp",
            "feed_date",
        )
        .dropna()
        .groupBy(KEY, "event_timestamp")
        .agg(delay.alias("delay_days"))
        .groupBy("delay_days")
        .agg(F.count("*").alias("event_count"))
    )
    # An unpartitioned window is safe here: the histogram has only one row per delay in days.
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event_sum = F.sum("event_count")
    return histogram_df.withColumn(
        "arrived_share",
        event_sum.over(cumulative_window) / event_sum.over(total_window),
    )


def compute_distribution_drift(
    archive_df: DataFrame,
    baseline_df: DataFrame,
    dimensions: Sequence[str] = ("region", "category", "status"),
) -> DataFrame:
    """Measure each feed's label distribution drift from the baseline, 0 (equal) to 1 (disjoint).

    The metric is total variation distance. It equals the sum of the positive differences between
    each label's feed share and baseline share, so labels found only in the baseline can be omitted.
    """

    def count_labels(
        df: DataFrame, count_column: str, *group_keys: str
    ) -> tuple[DataFrame, DataFrame]:
        labels_df = df.unpivot(list(group_keys), list(dimensions), "dimension", "label")
        counts_df = labels_df.groupBy(*group_keys, "dimension", "label").agg(
            F.count("*").alias(count_column)
        )
        counts_df = materialize(counts_df)
        return counts_df, counts_df.groupBy(*group_keys, "dimension").agg(
            F.sum(count_column).alias(f"all_{count_column}")
        )

    (feed_counts_df, feed_totals_df), (baseline_counts_df, baseline_totals_df) = (
        run_concurrently(
            archive_df.sparkSession,
            lambda: count_labels(
                get_latest_versions_per_feed(archive_df), "fed", "feed_date"
            ),
            lambda: count_labels(baseline_df, "usual"),
        )
    )
    joined_df = (
        join_null_safe(
            feed_counts_df, baseline_counts_df, ["dimension", "label"], "left"
        )
        .join(feed_totals_df, ["feed_date", "dimension"])
        .join(baseline_totals_df, "dimension", "left")
    )
    is_new = F.col("usual").isNull()
    share_diff = F.col("fed") / F.col("all_fed") - F.zeroifnull("usual") / F.col(
        "all_usual"
    )
    distance = F.sum(F.when(share_diff < 0, 0.0).otherwise(share_diff))
    return joined_df.groupBy("feed_date", "dimension").agg(
        F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        F.count_if(is_new).alias("new_labels"),
        F.sum(F.when(is_new, F.col("fed")).otherwise(0)).alias("new_label_rows"),
    )
