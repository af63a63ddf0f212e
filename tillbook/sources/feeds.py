"""Read landed feed files into raw rows.

A JSON file contains an array of objects or a single object; fields are matched by name, and content
after the first value is ignored. A malformed file produces one all-null row, which validation then
quarantines. A CSV file's header is skipped without being checked; fields are mapped by position,
and a malformed line never fails the load.
"""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillbook.functions.csv import parse_csv_fields, field_at
from tillbook.functions.times import audit_timestamp
from tillbook.schema import RAW_COLUMNS, RAW_SCHEMA

# To preserve the text of an unquoted number (7.50, not 7.5), Spark rereads it from the file.
# Hadoop's checksumming layer for `file:` paths reopens the file for each such read, which makes a
# load ten times slower. Delivered files have no checksum files, so the layer is bypassed.
_WITHOUT_CHECKSUM_LAYER = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_CORRUPT_RECORD_COLUMN = "_broken_text"
_READER_OPTIONS = {
    "json": {
        "multiLine": "true",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        **_WITHOUT_CHECKSUM_LAYER,
    },
    "csv": {"header": "true"},
}
# Options that only control file selection. Any other option implies a custom CSV dialect.
_FILE_OPTIONS = frozenset(
    "maxfilespertrigger maxbytespertrigger maxfileage latestfirst pathglobfilter modifiedbefore"
    " modifiedafter recursivefilelookup ignoremissingfiles ignorecorruptfiles".split()
)

# Must be set while a feed is loaded. Otherwise Spark tries to recover from some syntax errors,
# and a corrupt file produces a row for each record that it managed to parse.
LOAD_SETTINGS = {"spark.sql.json.enablePartialResults": "false"}


def load_files(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_format: str,
    schema: StructType = RAW_SCHEMA,
    **options: str | int | bool,
) -> DataFrame:
    """Load feed files as a batch or a stream. Raises ValueError for an unknown format.

    `schema` contains the eight raw fields and any partition columns from the directory names. The
    result also includes each row's `file_id`.
    """
    if file_format not in _READER_OPTIONS:
        raise ValueError(
            f"A feed is {' or '.join(_READER_OPTIONS)}, not {file_format!r}"
        )
    if file_format == "csv" and _FILE_OPTIONS.issuperset(map(str.lower, options)):
        return _read_csv_rows(reader.options(**options), path, schema)
    reader = reader.format(file_format).options(
        **(_READER_OPTIONS[file_format] | options)
    )
    if file_format == "csv":
        return reader.schema(schema).load(path).withColumn("file_id", _landed_file_id())

    # Spark keeps the fields parsed before an error. Null them so partial records fail validation.
    rows = reader.schema(
        StructType([*schema]).add(_CORRUPT_RECORD_COLUMN, "string")
    ).load(path)
    null_if_corrupt = {
        name: F.expr(f"if({_CORRUPT_RECORD_COLUMN} IS NULL, `{name}`, NULL)")
        for name in RAW_COLUMNS
    }
    return rows.withColumns(null_if_corrupt | {"file_id": _landed_file_id()}).drop(
        _CORRUPT_RECORD_COLUMN
    )


def read_feed(
    spark: SparkSession, path: str, file_format: str = "json", **options: str | bool
) -> DataFrame:
    """Read the eight raw fields from a file, or from all files under a directory.

    `options` are passed to Spark's reader: `multiLine=False` reads JSON Lines, and
    `enforceSchema=False` rejects a CSV file whose header does not match the schema.
    """
    return read_feed_with_file_ids(spark, path, file_format, **options).drop("file_id")


def read_feed_with_file_ids(
    spark: SparkSession, path: str, file_format: str = "json", **options: str | bool
) -> DataFrame:
    """Read a feed like `read_feed`, including each row's `file_id`."""
    return load_files(
        spark.read.option("recursiveFileLookup", True), path, file_format, **options
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file under a directory as one row with `file_id` and raw `content`."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        _landed_file_id().alias("file_id"), F.col("content").cast("string")
    )


def stamp_lineage(
    rows: DataFrame, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Add lineage columns: the caller-supplied source and the ingestion timestamp."""
    return rows.withColumns(
        {"_source_file": F.lit(source), "_ingested_at": audit_timestamp(run_time)}
    )


def _landed_file_id() -> Column:
    """Parse the file id from a row's source file name; null if the name is not numeric."""
    return F.substring_index("_metadata.file_name", ".", 1).try_cast("bigint")


def _read_csv_rows(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Read CSV with the text reader, which can split even a single file across tasks.

    Spark's CSV reader fails on lines with too many fields, and skips those made up entirely of
    control characters.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No column expression can identify the first line of a file.
        prev_file_hash = pa.nulls(1, pa.int64())
        for batch in filter(len, batches):
            file_hashes = batch["opening"]
            is_same_file = pc.equal(
                file_hashes, pa.concat_arrays([prev_file_hash, file_hashes[:-1]])
            ).fill_null(False)
            yield batch.filter(pc.or_(is_same_file, file_hashes.is_null()))
            prev_file_hash = file_hashes[-1:]

    partition_fields = [field for field in schema if field.name not in RAW_COLUMNS]
    text_df = reader.schema(
        StructType([*partition_fields]).add("value", "string")
    ).text(path)
    first_split_file_hash = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
    )
    lines_df = text_df.withColumns(
        {"opening": first_split_file_hash, "file_id": _landed_file_id()}
    )
    raw_cols = (field_at("fields", i).alias(name) for i, name in enumerate(RAW_COLUMNS))
    return (
        lines_df.filter(F.col("value").rlike(r"\S"))
        .mapInArrow(drop_headers, lines_df.schema)
        .withColumn("fields", F.explode(F.array(parse_csv_fields(F.col("value")))))
        .select(*raw_cols, *(field.name for field in partition_fields), "file_id")
    )
