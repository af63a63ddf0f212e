"""Memory-efficient helpers for applying Python functions to Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from importlib.util import find_spec
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillbook.sources.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_size(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size exceeds `limit` by at most one item."""
    sizes = np.asarray(sizes, np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def map_bytes(
    column: Column,
    func: Callable[[list[bytes]], Sequence],
    return_type: str,
    slice_bytes: int = 2**20,
) -> Column:
    """Apply `func` to a column's binary values in slices of about `slice_bytes` bytes.

    Nulls are passed as empty bytes. `func` must return one `return_type` value per input value.
    """
    _prepare_session(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(pc.binary_length(batch), slice_bytes):
                yield pa.array(func(batch[chunk].to_pylist()), arrow_type)

    return F.arrow_udf(convert_batches, spark_type)(
        F.coalesce(column.cast("binary"), F.lit(b""))
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns. Missing columns are null."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if num_rows := len(next(iter(columns.values()))):
                missing_fields = (
                    field for field in arrow_schema if field.name not in columns
                )
                nulls = {
                    field.name: pa.nulls(num_rows, field.type)
                    for field in missing_fields
                }
                yield pa.RecordBatch.from_pydict(columns | nulls, arrow_schema)

    return df.mapInArrow(convert_batches, schema)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def _prepare_session(spark: SparkSession) -> None:
    # A batch sent to Python is copied several times, mostly outside the executor heap.
    # The limit must stay set after this call, since the caller may execute the plan at any time.
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")
    _distribute_package(spark.sparkContext)


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    """Ship this package to the executors if it is installed only on the driver."""

    def check_importable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch({"found": [find_spec("tillbook") is not None]})

    spark = SparkSession.active()
    if (
        spark.range(0, 1, 1, 1)
        .mapInArrow(check_importable, "found boolean")
        .collect()[0]
        .found
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    folder = scratch_folder(spark, "library")
    folder.write_note(f"{folder.name}.zip", buffer.getvalue())
    context.addPyFile((folder / f"{folder.name}.zip").path)
