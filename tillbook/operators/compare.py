"""Table content comparison. Null equals null, and NaN equals NaN."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.runtime import estimate_task_count


def count_row_differences(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Return one row with each table's row count and the size of their symmetric difference.

    Duplicates count once per occurrence. Nearly every row forms its own group, so rows are
    repartitioned before aggregation. Each task then holds a bounded number of rows, rather than a
    whole file split or a bucket of both tables.
    """
    combined_df = first_df.withColumn("_in_first", F.lit(True)).unionByName(
        second_df.withColumn("_in_first", F.lit(False))
    )
    in_first = F.col("_in_first")
    repartitioned_df = combined_df.repartition(
        estimate_task_count(combined_df), *first_df.columns
    )
    counts_df = repartitioned_df.groupBy(*first_df.columns).agg(
        F.count_if(in_first).alias("_first"), F.count_if(~in_first).alias("_second")
    )
    metrics = {
        "rows_first": F.col("_first"),
        "rows_second": F.col("_second"),
        "rows_changed": F.abs(F.col("_first") - F.col("_second")),
    }
    return counts_df.agg(
        *(F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in metrics.items())
    )


def fingerprint(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum. Collisions are possible but unlikely.

    The rows are not shuffled, so this is a cheap way to check a large table against a known state.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.struct(
        F.count("*").alias("rows"), F.sum(row_hash.cast("decimal(20)")).alias("hashes")
    )
