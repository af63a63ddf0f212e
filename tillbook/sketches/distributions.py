"""Approximate quantiles and frequent values, each computed in a single scan."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import is_finite
from tillbook.functions.text import is_blank

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Number of intermediate groups in the two-stage merge of per-task frequency sketches.
_MERGE_GROUPS = 256


def amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the exact count and range and approximate p50, p90 and p99 of finite amounts per category.

    Each quantile is an observed amount, with a relative rank error of at most 1 / `accuracy`.
    """
    quantiles = F.percentile_approx("amount", list(_QUANTILES.values()), accuracy)
    return (
        silver.filter(is_finite("amount"))
        .groupBy("category")
        .agg(
            F.count("*").alias("amount_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the frequent values (heavy hitters) of each string column, with estimated counts.

    Every value with a relative frequency of at least `min_support` is reported, and none below half
    that threshold. The frequency error is less than a tenth of `min_support`. Blank values count
    towards the row total but are not reported.
    """
    # A sketch that tracks k values has an error of at most 2.7 / k of the row count.
    max_items_tracked = F.lit(math.ceil(30 / min_support))
    num_candidates = F.lit(math.ceil(2 / min_support))

    def merge_sketches(sketches: DataFrame, *group_by: str) -> DataFrame:
        return sketches.groupBy(*group_by).agg(
            F.sum("rows").alias("rows"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
        )

    value = F.col("key_value")
    partial_sketches = (
        df.unpivot([], list(columns), "column_name", "key_value")
        .groupBy(
            "column_name", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", value, max_items_tracked).alias(
                "sketch"
            ),
        )
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), num_candidates)
    return (
        merge_sketches(partial_sketches, "column_name")
        .select(
            "column_name", "rows", F.inline(top_k).alias("key_value", "estimated_rows")
        )
        .filter(
            ~is_blank(value)
            & (F.col("estimated_rows") >= F.col("rows") * min_support * 0.75)
        )
        .drop("rows")
    )
