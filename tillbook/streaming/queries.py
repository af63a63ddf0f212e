"""Predefined queries that replay the archive through a streaming job, one feed at a time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.gold_release import stored_gold
from tillbook.plans.run_queries import namespace_with_silver
from tillbook.schema import SILVER
from tillbook.sources.dataset import feed_files, raw_transactions
from tillbook.sources.landing import land_files
from tillbook.sources.namespace import Namespace, scratch_namespace
from tillbook.sources.scratch import scratch_folder
from tillbook.streaming.inbox import (
    landed_stream,
    replay_archive,
    replay_feeds_in_order,
)
from tillbook.streaming.ingest import (
    FIRST_DELIVERIES_TABLE,
    BRONZE_STREAM_TABLE,
    gate_outcomes,
    start_bronze,
    start_first_deliveries,
    start_gate,
)
from tillbook.streaming.layers import start_gold, start_silver
from tillbook.streaming.monitors import (
    DAILY_TRAFFIC_TABLE,
    OPEN_ALERTS_TABLE,
    start_daily_traffic,
    start_open_alerts,
)
from tillbook.streaming.runner import BATCH_ID_COLUMN, StreamJob


def _replay_into_namespace(
    spark: SparkSession, data_dir: str, job: StreamJob
) -> Namespace:
    namespace = scratch_namespace(spark)
    replay_archive(namespace, raw_transactions(spark, data_dir), job)
    return namespace


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a landing folder and append each JSON file to bronze exactly once."""
    namespace = scratch_namespace(spark)
    with scratch_folder(spark, "landing") as landing_dir:
        land_feed = partial(land_files, landing=landing_dir.path, file_format="json")
        create_stream = partial(landed_stream, spark, landing_dir.path)
        replay_feeds_in_order(
            namespace,
            feed_files(spark, data_dir, "json"),
            land_feed,
            start_bronze,
            create_stream,
        )
    return namespace.read(BRONZE_STREAM_TABLE).drop("_ingested_at")


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route a stream to valid and error tables, and summarize both by feed and outcome."""
    return gate_outcomes(_replay_into_namespace(spark, data_dir, start_gate))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream, keeping the first delivery of each distinct record version."""
    return (
        _replay_into_namespace(spark, data_dir, start_first_deliveries)
        .read(FIRST_DELIVERIES_TABLE)
        .drop(BATCH_ID_COLUMN)
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream into the existing silver table and return the final table."""
    namespace = namespace_with_silver(spark, data_dir)
    replay_archive(namespace, raw_transactions(spark, data_dir), start_silver)
    return namespace.read(SILVER).drop("feed_date")


def stream_gold_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain both gold tables from a stream in which new versions supersede earlier ones."""
    return stored_gold(_replay_into_namespace(spark, data_dir, start_gold))


def stream_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a stream's on-time rows per event date and region, routing the rest to a side table."""
    return _replay_into_namespace(spark, data_dir, start_daily_traffic).read(
        DAILY_TRAFFIC_TABLE
    )


def stream_open_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each transaction in a stream that stays open for more than seven days."""
    return _replay_into_namespace(spark, data_dir, start_open_alerts).read(
        OPEN_ALERTS_TABLE
    )
