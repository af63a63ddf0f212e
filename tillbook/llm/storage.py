"""Helpers for reading corpus tables and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.runtime import session_defaults
from tillbook.sources.dataset import table_path
from tillbook.sources.scratch import WRITE_SETTINGS, OwnFolder, scratch_folder

# Shuffle files are never read again once the table is written, so let Spark clean them up.
_STORAGE_SETTINGS = WRITE_SETTINGS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_current_scope: ContextVar[OwnFolder | None] = ContextVar("scope", default=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def create_temp_workspace(df: DataFrame) -> OwnFolder:
    """Create a temporary folder on shared storage that is deleted when its `with` block exits."""
    return scratch_folder(df.sparkSession, "corpus")


@contextmanager
def storage_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this block on exit. Write out any results before then."""
    with scratch_folder(spark, "corpus") as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(df: DataFrame, inside: OwnFolder | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back, giving Spark size statistics for planning.

    The table's lifetime is that of the workspace `inside` if given, otherwise the active
    `storage_scope`, otherwise the application.
    """
    spark = df.sparkSession
    folder = OwnFolder.inside(
        inside or _current_scope.get() or create_temp_workspace(df), "rows"
    )
    with session_defaults(spark, _STORAGE_SETTINGS):
        df.write.parquet(folder.path, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder.path)
