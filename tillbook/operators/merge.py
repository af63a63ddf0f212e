"""Key-based merge and upsert operations.

Keys must be unique on both sides, so these joins cannot be skewed. As in SQL's MERGE, a null key
matches nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replace_keys(
    target: DataFrame, keys_df: DataFrame, replacement_df: DataFrame
) -> DataFrame:
    """Remove target rows that match `keys_df` on all its columns, then append `replacement_df`."""
    return (
        target.join(keys_df, keys_df.columns, "left_anti")
        .select(*target.columns)
        .unionByName(replacement_df)
    )


def upsert_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert `source` into `target` by `key`, overwriting every column of matched rows."""
    return replace_keys(target, source.select(key), source)


def merge_by_key(
    target: DataFrame, source: DataFrame, key: str, precedence: Sequence[str] = ()
) -> DataFrame:
    """Upsert like `upsert_by_key`, using a single join suited to co-partitioned inputs.

    With `precedence`, a target row is updated only if the source row is greater in those columns.
    """
    joined_df = _join_target_and_source(target, source, key, precedence, "full")
    select_template = "if(_takes_over, new.`{0}`, old.`{0}`) AS `{0}`"
    return joined_df.selectExpr(*map(select_template.format, target.columns))


def get_rows_to_upsert(
    target: DataFrame, source: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Return source rows that are new or exceed the target row in the `precedence` columns."""
    joined_df = _join_target_and_source(target, source, key, precedence, "right")
    return joined_df.filter("_takes_over").select(
        *(f"new.`{name}`" for name in source.columns)
    )


def compute_merge_changes(
    target: DataFrame, source: DataFrame, key: str, precedence: Sequence[str] = ()
) -> DataFrame:
    """Return the changes that `merge_by_key` would make.

    Each row has the key, an `old` struct (null for inserts) and a `new` struct.
    """
    value_columns = [name for name in target.columns if name != key]
    return (
        _join_target_and_source(target, source, key, precedence, "right")
        .filter("_takes_over")
        .select(
            f"new.`{key}`",
            F.when(F.col("old._present"), _struct_of("old", value_columns)).alias(
                "old"
            ),
            _struct_of("new", value_columns).alias("new"),
        )
    )


def _join_target_and_source(
    target: DataFrame, source: DataFrame, key: str, precedence: Sequence[str], how: str
) -> DataFrame:
    """Join the target (`old`) and source (`new`), flagging rows to upsert with `_takes_over`."""
    old_df = target.withColumn("_present", F.lit(True)).alias("old")
    new_df = source.withColumn("_present", F.lit(True)).alias("new")
    should_upsert = F.isnotnull("new._present")
    if precedence:
        is_greater = _struct_of("new", precedence) > _struct_of("old", precedence)
        should_upsert &= F.isnull("old._present") | is_greater
    join_condition = F.col(f"old.`{key}`") == F.col(f"new.`{key}`")
    return old_df.join(new_df, join_condition, how).withColumn(
        "_takes_over", should_upsert
    )


def _struct_of(table_alias: str, columns: Sequence[str]) -> Column:
    return F.struct(*(f"{table_alias}.`{name}`" for name in columns))
