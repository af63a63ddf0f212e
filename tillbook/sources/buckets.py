"""Bucket sizing for stored tables, and join strategy selection for bucketed joins."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.runtime import input_bytes

# The largest power of two within Spark's default bucket limit.
_MAX_BUCKETS = 65_536
# Maximum on-disk bytes per task for a hash join's build side. Rows are about 8x larger in memory.
_HASH_JOIN_BYTES = 8 * 2**20
# Per-task byte and row limits when the hash table holds only the join keys.
_KEY_JOIN_BYTES = 3 * _HASH_JOIN_BYTES
_KEY_JOIN_ROWS = 1_000_000


@dataclass(frozen=True)
class BucketSize:
    """The target size range of a bucket, in bytes on disk.

    One task reads a bucket together with all its changes, so `most` leaves room for them to grow.
    """

    least: int = 2**19
    most: int = 8 * 2**20

    def count(self, rows: DataFrame, size: int | None) -> int:
        """Return the bucket count for `rows`: one per core, within the limits if `size` is known.

        The count is rounded up to a power of two, so that it rarely changes as the table grows.
        """
        cores = rows.sparkSession.sparkContext.defaultParallelism
        parallelism = (
            cores if size is None else min(cores, math.ceil(size / self.least))
        )
        min_buckets = max(1, parallelism, math.ceil((size or 0) / self.most))
        return min(1 << (min_buckets - 1).bit_length(), _MAX_BUCKETS)


def align_to_buckets(source_df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Repartition rows to match a bucketed table, so that joining them does not shuffle the table.

    A shuffle hash join also avoids sorting the stored rows, but holds each bucket's source rows in
    memory. It is chosen only if they are known to fit.
    """
    size = input_bytes(source_df)
    fits_in_memory = size is not None and size <= buckets * _HASH_JOIN_BYTES
    return source_df.repartition(buckets, key).hint(
        "shuffle_hash" if fits_in_memory else "merge"
    )


def choose_key_join_hint(rows: int, size: int, buckets: int) -> str:
    """Choose shuffle hash if the stored row count and size let the keys fit, else sort-merge."""
    fits_in_memory = (
        rows <= buckets * _KEY_JOIN_ROWS and size <= buckets * _KEY_JOIN_BYTES
    )
    return "shuffle_hash" if fits_in_memory else "merge"
