"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prefix `keys` with their hash, which produces the same groups but sorts faster.

    Spark sorts on the first eight bytes of the first column and compares whole rows on a tie.
    Business keys tend to share that prefix, while their hashes do not.
    """
    return [F.xxhash64(*keys), *keys]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in descending order of the `precedence` columns.

    Null ranks below every value and NaN above every number. The remaining columns break ties, so
    the result never depends on input order. Null keys form one group.

    Spark also applies the one-row limit before the shuffle, so each task shuffles only one row per
    key, even for hot keys.
    """
    sort_order = map(F.desc, _comparison_columns(df, keys, precedence))
    row_number = F.row_number().over(
        Window.partitionBy(*hash_prefixed_keys(*keys)).orderBy(*sort_order)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_with_count(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], count_column: str
) -> DataFrame:
    """Deduplicate like `latest_per_key`, adding each key's input row count as `count_column`.

    Uses an aggregation because a window count would send all rows of a hot key to one task.
    """
    latest = F.max(F.struct(*_comparison_columns(df, keys, precedence))).alias(
        "_latest"
    )
    columns = [name if name in keys else f"_latest.`{name}`" for name in df.columns]
    aggregated_df = df.groupBy(*hash_prefixed_keys(*keys)).agg(
        latest, F.count("*").alias(count_column)
    )
    return aggregated_df.select(*columns, count_column)


def _comparison_columns(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> list[str]:
    return [
        *precedence,
        *(name for name in df.columns if name not in {*keys, *precedence}),
    ]
