"""Streaming file sources, and helpers for replaying the archive through them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import RAW_COLUMNS
from tillbook.sources.dataset import ARCHIVE_SCHEMA, feed_dates
from tillbook.sources.feeds import load_files
from tillbook.sources.namespace import Namespace
from tillbook.sources.scratch import use_small_splits, scratch_folder
from tillbook.streaming.runner import StreamRunner, StreamJob


def raw_stream(spark: SparkSession, inbox: str, **options: str | int) -> DataFrame:
    """Stream raw rows, including `feed_date`, from the Parquet files arriving in `inbox`.

    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger` to limit the batch size.
    """
    return spark.readStream.schema(ARCHIVE_SCHEMA).options(**options).parquet(inbox)


def landed_stream(
    spark: SparkSession, landing: str, file_format: str = "json", **options: str | int
) -> DataFrame:
    """Stream raw rows, including `file_id` and `feed_date`, from a landing area."""
    df = load_files(spark.readStream, landing, file_format, ARCHIVE_SCHEMA, **options)
    return df.select("file_id", "feed_date", *RAW_COLUMNS)


def replay_feeds_in_order(
    namespace: Namespace,
    feeds_df: DataFrame,
    write_feed: Callable[[DataFrame], object],
    job: StreamJob,
    read_stream: Callable[[], DataFrame],
) -> None:
    """Write the feeds one at a time in date order, running the streaming job after each.

    The job stops after every feed and restarts from its checkpoint for the next.
    """
    for feed_date in feed_dates(feeds_df) or [None]:
        write_feed(feeds_df.filter(F.col("feed_date") == F.lit(feed_date)))
        StreamRunner(namespace).run(job, read_stream())


def replay_archive(namespace: Namespace, archive_df: DataFrame, job: StreamJob) -> None:
    """Replay archived raw rows through a temporary Parquet inbox with `replay_feeds_in_order`."""
    with scratch_folder(namespace.spark, "inbox") as inbox:

        def write_feed(feed_df: DataFrame) -> None:
            with use_small_splits(feed_df):
                feed_df.write.mode("append").parquet(inbox.path)

        read_stream = partial(raw_stream, namespace.spark, inbox.path)
        replay_feeds_in_order(namespace, archive_df, write_feed, job, read_stream)
