"""Exact quantiles computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.running import (
    ROWS_PER_SLICE,
    remaining_sum,
    running_sum,
    with_running_measures,
)
from tillbook.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    parts: int,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute the quantiles that divide each group into `parts` equal parts; 2 gives the median.

    Returns one row per group and `part`, from 1 to `parts` - 1. Each quantile is the value at rank
    ceil(n * part / parts) among the group's n non-null values in ascending order.
    """
    counts_df = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*group_columns, value_column)
        .count()
    )
    # The running and remaining counts add up to the group size, which avoids a join on the group.
    measures = {
        "reached": running_sum(F.col("count")),
        "beyond": remaining_sum(F.col("count")),
    }
    cumulative_df = with_running_measures(
        materialize(counts_df), group_columns, [value_column], measures, rows_per_slice
    )

    # Scale ranks by `parts` to keep the comparison in integer arithmetic.
    target_rank = (F.col("reached") + F.col("beyond")) * F.col("part")
    upper_bound = F.col("reached") * parts
    lower_bound = (F.col("reached") - F.col("count")) * parts
    return (
        cumulative_df.withColumn("part", F.explode(F.lit(list(range(1, parts)))))
        .filter((lower_bound < target_rank) & (target_rank <= upper_bound))
        .select(*group_columns, "part", value_column)
    )
