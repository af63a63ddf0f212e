"""Write landing areas, with one `feed_date=<day>` partition directory per feed."""

from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.runtime import session_defaults
from tillbook.schema import RAW_COLUMNS
from tillbook.sources.dataset import ARCHIVE_SCHEMA
from tillbook.sources.feeds import load_files
from tillbook.sources.folders import Folder

OBJECTS_PER_FILE = 10_000

# Maximum bytes a task buffers before flushing partially filled files.
_MAX_BUFFERED_BYTES = 64 * 2**20
# Each task keeps one writer open per feed. Above this limit, Spark sorts the remaining rows.
_EXPORT_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}


def feed_folder(landing: str, feed_date: date) -> str:
    """Return the path of a feed's partition directory in the landing area."""
    return f"{landing.rstrip('/')}/feed_date={feed_date}"


def land_files(files: DataFrame, landing: str, file_format: str) -> list[date]:
    """Write each row's `content`, byte for byte, to `<file_id>.<format>` in its feed's directory.

    Returns the landed feed dates in ascending order. Tasks write through Arrow's file systems
    because Spark's text writer would append a newline to every file. Each file is written to a
    temporary path and renamed once complete, so task retries are idempotent.
    """
    landing_folder = Folder(files.sparkSession, landing)
    landing_folder.create()
    uri = quote(landing_folder.qualified().replace("s3a://", "s3://", 1), safe=":/@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        attempt_id = TaskContext.get().taskAttemptId()
        for batch in batches:
            feed_dates = pc.unique(batch["feed_date"])
            for feed_date in feed_dates:
                fs.create_dir(f"{root}/feed_date={feed_date}")
            for file_id, feed_date, content in zip(*batch.columns):
                feed_dir = f"{root}/feed_date={feed_date}"
                file_name = f"{file_id}.{file_format}"
                temp_path = f"{feed_dir}/.{file_name}.{attempt_id}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{feed_dir}/{file_name}")
            yield pa.record_batch([feed_dates], names=["feed_date"])

    dates_df = files.select("file_id", "feed_date", "content").mapInArrow(
        write_files, "feed_date date"
    )
    return sorted(row.feed_date for row in dates_df.distinct().collect())


def export_feeds(
    archive_df: DataFrame, landing: str, objects_per_file: int = OBJECTS_PER_FILE
) -> None:
    """Write raw rows as JSON array files, overwriting any previous export of the same feeds.

    Each task packs its rows into arrays incrementally, so a large feed is never sorted or shuffled
    to a single partition. Spark's writer commits only the files of successful tasks.
    """
    json_col = F.to_json(F.struct(*RAW_COLUMNS), {"ignoreNullFields": "false"})
    with session_defaults(archive_df.sparkSession, _EXPORT_SETTINGS):
        (
            archive_df.select("feed_date", json_col.alias("value"))
            .mapInArrow(
                partial(_pack_json_arrays, objects_per_file),
                "feed_date date, value string",
            )
            .write.mode("overwrite")
            .options(partitionOverwriteMode="DYNAMIC", maxRecordsPerFile=1)
            .partitionBy("feed_date")
            .text(landing)
        )


def read_exported_feeds(spark: SparkSession, landing: str) -> DataFrame:
    """Read raw rows from a JSON landing area, including the `feed_date` partition column."""
    return load_files(spark.read, landing, "json", ARCHIVE_SCHEMA).drop("file_id")


def _pack_json_arrays(
    per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack JSON objects into arrays grouped by feed date. The input need not be sorted."""
    buffers: dict[int, list[pa.Array]] = defaultdict(list)

    def flush(day: int, keep_remainder: bool = False) -> Iterator[pa.RecordBatch]:
        objects = pa.concat_arrays(buffers.pop(day))
        for start in range(0, len(objects), per_file):
            chunk = objects.slice(start, per_file)
            if keep_remainder and len(chunk) < per_file:
                buffers[day].append(chunk)
                return
            body = pc.binary_join(
                pa.ListArray.from_arrays([0, len(chunk)], chunk), ",\n"
            )
            json_array = pc.binary_join_element_wise("[", body, "]", "\n")
            yield pa.record_batch(
                {"feed_date": pa.array([day], pa.date32()), "value": json_array}
            )

    bytes_read = 0
    for batch in batches:
        days = batch["feed_date"].cast(pa.int32())
        for day in pc.unique(days).drop_null().to_pylist():
            buffers[day].append(batch["value"].filter(pc.equal(days, day)))
            if sum(map(len, buffers[day])) >= per_file:
                yield from flush(day, keep_remainder=True)
        bytes_read += batch.nbytes
        if bytes_read >= _MAX_BUFFERED_BYTES:
            bytes_read = 0
            for day in list(buffers):
                yield from flush(day)
    for day in list(buffers):
        yield from flush(day)
