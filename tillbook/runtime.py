"""Helpers for running jobs on a caller-owned Spark session."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# The size Spark reports for an input with no statistics.
_UNKNOWN_BYTES = 2**63 - 1
# Target stored bytes per task: about 200,000 transactions, or a few seconds of work.
_TASK_BYTES = 4 * 2**20

# Number of active `session_defaults` blocks using each (session, setting) pair.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_ref_counts_lock = threading.Lock()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, without overriding any that are already set on the session.

    Blocks may overlap across threads. A setting is unset when the last block using it exits.
    """
    conf = spark.conf
    with _default_ref_counts_lock:
        for name, value in settings.items():
            if (spark, name) not in _default_ref_counts and conf.get(
                name, None
            ) is None:
                conf.set(name, value)
                _default_ref_counts[spark, name] = 0
        managed_names = [
            name for name in settings if (spark, name) in _default_ref_counts
        ]
        _default_ref_counts.update((spark, name) for name in managed_names)
    try:
        yield
    finally:
        with _default_ref_counts_lock:
            for name in managed_names:
                _default_ref_counts[spark, name] -= 1
                if not _default_ref_counts[spark, name]:
                    del _default_ref_counts[spark, name]
                    conf.unset(name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets one job use the cores left idle by another's final tasks. All actions have finished
    by the time this returns or raises.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def built_once(build: Callable[[], T]) -> Callable[[], T]:
    """Cache static column expressions per application, since each expression node costs a JVM call."""
    cached_build = lru_cache(maxsize=1)(lambda context: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def input_bytes(rows: DataFrame) -> int | None:
    """Return the total size in bytes of the inputs to `rows`, or None if it is unknown.

    Unlike an output size estimate, this is not inflated by joins. It does not trigger a Spark job.
    """
    execution = rows._jdf.queryExecution()
    # The size of a partitioned table is known only after the optimizer has pruned its partitions.
    for plan in (execution.analyzed, execution.optimizedPlan):
        leaves = plan().collectLeaves()
        sizes = [
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        ]
        if _UNKNOWN_BYTES not in sizes:
            return sum(sizes)
    return None


def estimate_task_count(rows: DataFrame) -> int:
    """Return a task count that bounds the input size per task, with at least one task per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil((input_bytes(rows) or 0) / _TASK_BYTES))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], columns: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows and the DDL schema `columns`."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    # An Arrow table becomes a local relation in the plan, whereas a list would start Python workers.
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)
