"""Skew-resistant window calculations over ordered groups.

A plain window sends all rows of a key to one task. Here, sampled boundaries range-partition each
large group into consecutive slices. Each slice is its own window partition, and a small offset
table supplies the contribution of the preceding slices. Small groups are not split. Sampling only
affects partitioning: results are exact, and the rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.dedup import hash_prefixed_keys
from tillbook.operators.joins import join_null_safe
from tillbook.runtime import input_bytes

ROWS_PER_SLICE = 32_768

_SAMPLES_PER_SLICE = 8
# Caps the size of everything collected or broadcast here. Larger inputs get larger slices.
_MAX_SAMPLES = 16_384 * _SAMPLES_PER_SLICE
# Overestimates the stored row size, so large inputs are oversampled rather than undersampled.
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class RunningMeasure:
    """A cumulative aggregate over an ordered group. Built by the factory functions below."""

    value: Column
    # Aggregates values over a window frame.
    fold: Callable[[Column], Column]
    # Aggregates a slice to one value, given each row's value and sort key.
    summarize: Callable[[Column, Column], Column]
    # Combines the result within a slice with the offset from the preceding slices.
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool
    backwards: bool = False


def running_sum(value: Column) -> RunningMeasure:
    """Sum the current and all preceding rows, defaulting to 0 if all are null."""
    return RunningMeasure(
        value,
        fold=F.sum,
        summarize=lambda values, sort_key: F.sum(values),
        combine=lambda local, offset: F.coalesce(local, F.lit(0))
        + F.coalesce(offset, F.lit(0)),
        includes_own_row=True,
    )


def remaining_sum(value: Column) -> RunningMeasure:
    """Sum all following rows, defaulting to 0 if there are no non-null values."""
    return replace(running_sum(value), includes_own_row=False, backwards=True)


def previous_non_null(value: Column) -> RunningMeasure:
    """Take the last non-null value from the preceding rows."""
    return _nearest_non_null(value, F.max_by, backwards=False)


def next_non_null(value: Column) -> RunningMeasure:
    """Take the first non-null value from the following rows."""
    return _nearest_non_null(value, F.min_by, backwards=True)


def _nearest_non_null(
    value: Column, agg_func: Callable[[Column, Column], Column], backwards: bool
) -> RunningMeasure:
    return RunningMeasure(
        value,
        fold=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda values, sort_key: agg_func(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
        includes_own_row=False,
        backwards=backwards,
    )


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningMeasure],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted by `order` ascending.

    The `order` columns must be unique within a group. Null keys are grouped like any other value.
    Sampling runs eagerly, and `df` is scanned up to three times, so materialize it first if it is
    expensive to compute.
    """
    boundaries_df = _compute_slice_boundaries(df, keys, order, rows_per_slice)
    arrow_boundaries = boundaries_df.toArrow()
    if arrow_boundaries.num_rows == 0:
        return df.withColumns(
            {
                name: measure.combine(
                    _accumulate_within_slice(measure, keys, order), F.lit(None)
                )
                for name, measure in measures.items()
            }
        )

    max_boundaries = pc.max(pc.list_value_length(arrow_boundaries["_cuts"])).as_py()
    boundaries_df = df.sparkSession.createDataFrame(
        arrow_boundaries, boundaries_df.schema
    )
    skewed_df = join_null_safe(
        df, F.broadcast(boundaries_df.select(*keys)), keys, "left_semi"
    )
    offsets_df = _compute_slice_offsets(
        _assign_slices(skewed_df, keys, order, boundaries_df, max_boundaries),
        keys,
        order,
        measures,
    )

    slice_keys = [*keys, "_slice"]
    partial_df = _assign_slices(
        df, keys, order, boundaries_df, max_boundaries
    ).withColumns(
        {
            name: _accumulate_within_slice(measure, slice_keys, order)
            for name, measure in measures.items()
        }
    )
    return join_null_safe(
        partial_df, F.broadcast(offsets_df), slice_keys, "left"
    ).select(
        *df.columns,
        *(
            measure.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return `_cuts` for each large group: the ascending sort keys at which new slices start."""
    row_hash = F.xxhash64(*keys, *order)
    estimated_rows = (input_bytes(df) or 0) // _BYTES_PER_ROW
    sample_modulus = max(
        1, rows_per_slice // _SAMPLES_PER_SLICE, estimated_rows // _MAX_SAMPLES
    )
    sample_df = (
        df.select(*keys, *order)
        .filter(F.pmod(row_hash, F.lit(sample_modulus)) == 0)
        .orderBy(row_hash)
        .limit(_MAX_SAMPLES)
    )
    sort_keys = F.sort_array(F.collect_list(F.struct(*order)))
    boundaries = F.filter(
        sort_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    return (
        sample_df.groupBy(*keys)
        .agg(boundaries.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries_df: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Add `_slice`, the number of boundaries at or before each row in its group, by binary search."""
    sort_key = F.struct(*order)
    slice_index = F.col("_slice")
    df = join_null_safe(df, F.broadcast(boundaries_df), keys, "left").withColumn(
        "_slice", F.lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = slice_index + (1 << bit)
        df = df.withColumn(
            "_slice",
            F.when(F.get("_cuts", candidate - 1) <= sort_key, candidate).otherwise(
                slice_index
            ),
        )
    # Spark traces a join key's lineage by inlining each projection into the next, which takes
    # exponential time. The generator (explode) acts as an optimizer barrier.
    return df.drop("_cuts").withColumn("_slice", F.explode(F.array(slice_index)))


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningMeasure],
) -> DataFrame:
    """Return one row of offsets per slice of a split group, at most twice the boundary count."""
    sort_key = F.struct(*order)
    slice_aggs_df = sliced_df.groupBy("_slice", *keys).agg(
        *(
            measure.summarize(measure.value, sort_key).alias(name)
            for name, measure in measures.items()
        )
    )
    return slice_aggs_df.select(
        *keys,
        "_slice",
        *(
            _accumulate_over_window(
                measure, F.col(name), keys, ["_slice"], last_row=-1
            ).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ),
    )


def _accumulate_within_slice(
    measure: RunningMeasure, keys: Sequence[str], order: Sequence[str]
) -> Column:
    last_row = Window.currentRow if measure.includes_own_row else -1
    return _accumulate_over_window(measure, measure.value, keys, order, last_row)


def _accumulate_over_window(
    measure: RunningMeasure,
    values: Column,
    keys: Sequence[str],
    order: Sequence[str],
    last_row: int,
) -> Column:
    direction = F.desc if measure.backwards else F.asc
    window = Window.partitionBy(*hash_prefixed_keys(*keys)).orderBy(
        *map(direction, order)
    )
    return measure.fold(values).over(
        window.rowsBetween(Window.unboundedPreceding, last_row)
    )
