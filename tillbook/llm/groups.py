"""Attach group aggregates to rows, using salted joins to avoid partition skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One salt per bit of a long, so the salts a group uses fit in a bitmask.
_NUM_SALTS = 64


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: Sequence[str] = ("doc_id",),
    having: str = "true",
) -> DataFrame:
    """Add `group_size` and `aggregates`, grouped by `keys`, to each row.

    Works like a window partitioned by `keys`, but handles groups of any size. Rows are partially
    aggregated before the shuffle, and the results are joined back using up to 64 salts derived from
    `spread_by`. Each group tracks the salts it uses, so its aggregates are never replicated more
    times than it has rows.

    Groups that fail the SQL condition `having` or have a null key are dropped. `df` is read twice
    and should be cheap to compute.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(_NUM_SALTS)).cast("int")
    )
    salt_bitmask = F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")
    groups = (
        salted.groupBy(*keys)
        .agg(F.count("*").alias("group_size"), salt_bitmask, *aggregates)
        .filter(having)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))))
        .filter("getbit(salts, salt) = 1")
    )
    return salted.join(groups, [*keys, "salt"]).drop("salt", "salts")


def with_duplicate_key_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply `with_group_aggregates`, keeping only groups with more than one row."""
    return with_group_aggregates(
        df, keys, *aggregates, spread_by=spread_by, having="group_size > 1"
    )
