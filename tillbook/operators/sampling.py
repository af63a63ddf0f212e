"""Deterministic random sampling, independent of storage layout and row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_null_safe


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per stratum without replacement, keeping smaller strata in full.

    Adds `draw` (1-based) and `stratum_rows`. Every row in a stratum, including each duplicate, is
    equally likely to be selected.

    Each row gets an exponentially distributed arrival time derived from its hash, and the earliest
    are selected. Duplicates share a hash, so they are grouped and counted: with n copies remaining,
    the next interarrival time is exponential with rate n. At most `size` copies are needed.
    """
    copy_count = F.col("_copies")
    copy_index = F.col("_copy")

    def interarrival_time(index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("_row", index), 11) + 1) / float(
            2**53
        )
        return -F.log(uniform) / (copy_count - index)

    arrival_time = F.aggregate(
        F.sequence(F.lit(0), copy_index),
        F.lit(0.0),
        lambda acc, i: acc + interarrival_time(i),
    )
    stratum_window = Window.partitionBy(*strata).orderBy("_arrival", *df.columns)
    sample_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_row", F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
        )
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(0), F.least(copy_count, F.lit(size)) - 1)),
        )
        .withColumn("_arrival", arrival_time)
        .withColumn("draw", F.row_number().over(stratum_window))
        .filter(F.col("draw") <= size)
    )
    counts_df = df.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    other_cols = [name for name in df.columns if name not in strata]
    return join_null_safe(sample_df, counts_df, strata).select(
        *strata, "draw", "stratum_rows", *other_cols
    )
