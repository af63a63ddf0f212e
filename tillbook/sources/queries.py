"""Predefined queries on feed files and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import truncate_to_month
from tillbook.schema import KEY, SILVER
from tillbook.sources.csv_files import parse_rows_by_header
from tillbook.sources.dataset import feed_files, raw_transactions, stored_silver
from tillbook.sources.feeds import read_whole_files
from tillbook.sources.inspection import (
    audit_and_quarantine_files,
    record_deviating_headers,
)
from tillbook.sources.json_files import detect_schema_drift, infer_fields, preview_rows
from tillbook.sources.json_salvage import salvage_records
from tillbook.sources.landing import export_feeds, land_files, read_exported_feeds
from tillbook.sources.namespace import scratch_namespace
from tillbook.sources.scratch import materialize, scratch_folder


def land_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as JSON array files partitioned by feed, and read it back unchanged."""
    landing_path = scratch_folder(spark, "landing").path
    export_feeds(raw_transactions(spark, data_dir), landing_path)
    return read_exported_feeds(spark, landing_path)


def scan_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of landed JSON files and return each field with its type."""
    with scratch_folder(spark, "landing") as landing_folder:
        land_files(feed_files(spark, data_dir, "json"), landing_folder.path, "json")
        return materialize(infer_fields(read_whole_files(spark, landing_folder.path)))


def json_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the records in landed JSON files using the inferred schema."""
    landing_path = scratch_folder(spark, "landing").path
    land_files(feed_files(spark, data_dir, "json"), landing_path, "json")
    return preview_rows(read_whole_files(spark, landing_path))


def overwrite_with_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table, then overwrite it with a different schema."""
    namespace = scratch_namespace(spark)
    projected_df = namespace.store(SILVER, stored_silver(spark, data_dir)).select(
        KEY,
        "event_date",
        "amount",
        F.col("customer_id").cast("bigint"),
        truncate_to_month("event_date").alias("event_month"),
    )
    return namespace.store(SILVER, projected_df)


def json_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every JSON file and quarantine entire files that lose records in the bronze load."""
    return audit_and_quarantine_files(
        scratch_namespace(spark), feed_files(spark, data_dir, "json")
    )


def json_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete records from truncated, corrupt and line-delimited JSON files."""
    return salvage_records(feed_files(spark, data_dir, "json"))


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per feed: JSON fields that are new, missing or have changed type."""
    return detect_schema_drift(feed_files(spark, data_dir, "json"))


def csv_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files by header name and record the files with unexpected headers."""
    files_df = feed_files(spark, data_dir, "csv")
    record_deviating_headers(scratch_namespace(spark), files_df)
    return parse_rows_by_header(files_df)
