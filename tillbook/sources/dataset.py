"""The input dataset for the predefined queries: a directory with four Parquet tables.

* `raw_transactions.parquet`: the archive of feed records as received, each with its `feed_date`.
* `stored_silver.parquet`: a snapshot of the silver table before the first of those feeds.
* `json_feed_files.parquet` and `csv_feed_files.parquet`: delivered files, one row per file.
"""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillbook.schema import RAW_COLUMNS, RAW_SCHEMA

ARCHIVE_SCHEMA = StructType([*RAW_SCHEMA, StructField("feed_date", DateType())])
SILVER_SCHEMA = (
    "transaction_id string, event_timestamp timestamp_ltz, event_date date, customer_id int,"
    " region string, amount double, quantity int, category string, status string,"
    " processed_at timestamp_ltz"
)
FILES_SCHEMA = "file_id bigint, feed_date date, content string"

# Fixed timestamp that predefined queries use for a single run, so that results are reproducible.
RUN_TIME = datetime(2026, 7, 2, tzinfo=timezone.utc)


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def archive_path(data_dir: str) -> str:
    return table_path(data_dir, "raw_transactions")


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path(data_dir))


def stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(
        table_path(data_dir, "stored_silver")
    )


def feed_files(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    """Read the delivered files of one format: `file_id`, `feed_date` and the full `content`."""
    path = table_path(data_dir, f"{file_format}_feed_files")
    return spark.read.schema(FILES_SCHEMA).parquet(path)


def feed_dates(archive_df: DataFrame) -> list[date]:
    """Return the distinct feed dates, oldest first. Collects at most one row per calendar day."""
    return sorted(
        row.feed_date for row in archive_df.select("feed_date").distinct().collect()
    )


def feed_rows(archive_df: DataFrame, feed_date: date) -> DataFrame:
    """Select the raw fields for one feed date from the archive."""
    return archive_df.filter(F.col("feed_date") == feed_date).select(*RAW_COLUMNS)
