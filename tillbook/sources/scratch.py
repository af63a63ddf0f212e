"""Folders created and owned by this application. It never deletes any others.

Scratch space lives under `spark.checkpoint.dir`, which is accessible to all executors and survives
executor loss.
"""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tillbook.runtime import session_defaults, estimate_task_count
from tillbook.sources.folders import Folder

# Defaults for every write job. Explicit session settings take precedence.
WRITE_SETTINGS = {
    # A third faster to write than the legacy INT96 type, and supports column statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join keys across tasks, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The 4 MB default caps a task at 32 files, however small, and never splits a 4 MB file.
    "spark.sql.files.openCostInBytes": "512k",
    # Above this many groups (default 128), sketch aggregation sorts the task's remaining rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}


def use_small_splits(feed_df: DataFrame) -> AbstractContextManager[None]:
    """Use small splits and row groups so that writing and then parsing a feed uses all cores.

    Spark sizes splits by total input size, so a feed filtered from an archive spans only a few of
    them. Downstream scans also cannot split a Parquet row group, which defaults to 128 MB.
    """
    settings = {
        "spark.sql.files.minPartitionNum": str(estimate_task_count(feed_df)),
        "parquet.block.size": str(2 * 2**20),
    }
    return session_defaults(feed_df.sparkSession, settings)


class OwnFolder(Folder):
    """A folder with a unique random name, whose contents belong exclusively to its creator.

    When used as a context manager, it is deleted on exit.
    """

    @classmethod
    def inside(cls, parent: Folder, prefix: str) -> "OwnFolder":
        return cls(parent.spark, (parent / f"{prefix}_{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        file_system, path = self._open()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        file_system, path = self._open()
        file_system.deleteOnExit(path)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()


def scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = OwnFolder.inside(
        Folder(spark, _scratch_root(spark)), f"tillbook_{purpose}"
    )
    folder.create()
    folder.remove_at_exit()
    return folder


def materialize(
    df: DataFrame, *partition_by: str, inside: OwnFolder | None = None
) -> DataFrame:
    """Write `df` to scratch space and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics for choosing between broadcast and shuffle joins downstream. Filters on the
    `partition_by` columns benefit from partition pruning.

    The data lasts as long as the `inside` folder if given, otherwise until the application exits.
    """
    spark = df.sparkSession
    folder = (
        OwnFolder.inside(inside, "rows") if inside else scratch_folder(spark, "rows")
    )
    with session_defaults(spark, WRITE_SETTINGS):
        df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


class IterationCheckpointer:
    """Checkpoints the result of each loop iteration and deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._last: OwnFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        folder = scratch_folder(df.sparkSession, "pass")
        checkpointed_df = materialize(df, inside=folder)
        if self._last:
            self._last.remove()
        self._last = folder
        return checkpointed_df


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return Folder(spark, root).qualified()
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_root = OwnFolder(spark, f"file://{tempfile.mkdtemp(prefix='tillbook_')}")
    temp_root.remove_at_exit()
    sc.setCheckpointDir(temp_root.path)
    return sc.getCheckpointDir()
