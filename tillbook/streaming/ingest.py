"""Append-only streaming jobs: bronze ingestion, the quality gate and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import revenue
from tillbook.operators.cleanse import standardize, standardize_valid_rows
from tillbook.operators.gate import to_quarantine_rows, filter_rejected_rows
from tillbook.schema import RAW_COLUMNS
from tillbook.sources.namespace import Namespace
from tillbook.streaming.runner import StreamRunner, get_batch_log_table

# These tables are append-only, so they are separate from those that batch runs overwrite.
BRONZE_STREAM_TABLE = "bronze_stream"
ERRORS_STREAM_TABLE = "errors_stream"
VALID_TRANSACTIONS_TABLE = "valid_transactions"
FIRST_DELIVERIES_TABLE = "first_deliveries"


def start_bronze(runner: StreamRunner, landed: DataFrame) -> list[StreamingQuery]:
    """Append each incoming row to bronze exactly once, with its ingestion timestamp."""
    bronze_df = landed.withColumn("_ingested_at", F.current_timestamp())
    return [runner.append(bronze_df, BRONZE_STREAM_TABLE)]


def start_quarantine(runner: StreamRunner, raw: DataFrame) -> StreamingQuery:
    """Append each invalid row to the errors table exactly once, as is, with its error reasons."""
    return runner.append(
        to_quarantine_rows(filter_rejected_rows(raw)), ERRORS_STREAM_TABLE
    )


def start_gate(runner: StreamRunner, raw: DataFrame) -> list[StreamingQuery]:
    """Append standardized valid rows to the valid transactions table and quarantine the rest."""
    return [
        runner.append(
            standardize_valid_rows(raw, "feed_date"), VALID_TRANSACTIONS_TABLE
        ),
        start_quarantine(runner, raw),
    ]


def gate_outcomes(namespace: Namespace) -> DataFrame:
    """Return the row count and total amount per feed and outcome (valid or the error reason)."""
    valid_df = namespace.read(VALID_TRANSACTIONS_TABLE).withColumn(
        "outcome", F.lit("valid")
    )
    errors_df = namespace.read(ERRORS_STREAM_TABLE).withColumnRenamed(
        "error_reason", "outcome"
    )
    return (
        valid_df.unionByName(standardize(errors_df, "feed_date", "outcome"))
        .groupBy("feed_date", "outcome")
        .agg(F.count("*").alias("row_count"), revenue().alias("total_amount"))
    )


def start_first_deliveries(
    runner: StreamRunner, raw: DataFrame
) -> list[StreamingQuery]:
    """Append the first occurrence of each record and drop exact duplicates, however late.

    Feeds must arrive in date order. `dropDuplicates` would keep an arbitrary duplicate within a
    batch, so this aggregates to the earliest feed date instead. `current_timestamp` is constant
    within a micro-batch, so a record is new if its minimum and maximum batch times are equal.
    """
    deduplicated_df = (
        raw.withColumn("batch_time", F.current_timestamp())
        .groupBy(*RAW_COLUMNS)
        .agg(
            F.min("feed_date").alias("first_feed_date"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    new_records_df = deduplicated_df.filter("is_new").drop("is_new")
    table = get_batch_log_table(runner.namespace, FIRST_DELIVERIES_TABLE)
    table.create_if_absent(like=new_records_df)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_partition(batch_id, batch_df)

    return [runner.for_each_batch(new_records_df, FIRST_DELIVERIES_TABLE, append_batch)]
