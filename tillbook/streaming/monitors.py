"""Streaming jobs that monitor the feeds for daily traffic and overdue transactions."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import revenue
from tillbook.functions.times import MICROS_PER_HOUR, utc_midnight
from tillbook.operators.cleanse import (
    select_with_pushdown_barrier,
    standardize_valid_rows,
)
from tillbook.operators.dedup import latest_per_key
from tillbook.runtime import run_concurrently, create_small_dataframe
from tillbook.schema import KEY
from tillbook.sources.buckets import BucketSize, align_to_buckets
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.scratch import materialize, scratch_folder
from tillbook.sources.versions import TableOptions
from tillbook.streaming.runner import StreamRunner, get_batch_log_table

DAILY_TRAFFIC_TABLE = "daily_traffic"
UNTIMELY_TRANSACTIONS_TABLE = "untimely_transactions"
OPEN_ALERTS_TABLE = "open_alerts"

_STATUS_LOG_TABLE = "status_log"
_LIFETIMES_TABLE = "transaction_lifetimes"
_STREAM_CLOCK_TABLE = "stream_clock"

_CLOSING_STATUSES = ("settled", "voided", "returned")


def start_daily_traffic(
    runner: StreamRunner, raw: DataFrame, max_delay_days: int = 45
) -> list[StreamingQuery]:
    """Count valid rows and sum their amounts per event date and region, without deduplicating.

    Rows that arrive before their event date, arrive more than `max_delay_days` after it, or have no
    timestamp go to a side table. Feeds must arrive in date order, so that the watermark never drops
    an on-time row and only evicts state for windows that can no longer change.
    """
    namespace = runner.namespace
    valid_df = standardize_valid_rows(raw, "feed_date")
    delay_days = F.datediff("feed_date", "event_date")
    is_on_time = F.coalesce(delay_days.between(0, max_delay_days), F.lit(False))
    daily_df = (
        select_with_pushdown_barrier(
            valid_df, "event_timestamp", "event_date", "region", "amount", "feed_date"
        )
        .filter(is_on_time)
        .withWatermark("event_timestamp", f"{max_delay_days + 2} days")
        .groupBy(F.window("event_timestamp", "1 day"), "region")
        .agg(F.count("*").alias("row_count"), revenue().alias("total_amount"))
        .select(
            F.col("window.start").alias("window_start"),
            "region",
            "row_count",
            "total_amount",
        )
    )
    if not namespace.exists(DAILY_TRAFFIC_TABLE):
        namespace.overwrite(
            DAILY_TRAFFIC_TABLE,
            create_small_dataframe(namespace.spark, [], daily_df.schema.toDDL()),
        )

    def upsert_daily_traffic(batch_df: DataFrame, batch_id: int) -> None:
        # Window counts only increase, so the row with the highest count is the latest.
        combined_df = batch_df.union(namespace.read(DAILY_TRAFFIC_TABLE))
        latest_df = latest_per_key(
            combined_df, ["window_start", "region"], ["row_count"]
        )
        namespace.overwrite(DAILY_TRAFFIC_TABLE, latest_df)

    untimely_df = select_with_pushdown_barrier(valid_df, *valid_df.columns).filter(
        ~is_on_time
    )
    return [
        runner.for_each_batch(daily_df, DAILY_TRAFFIC_TABLE, upsert_daily_traffic),
        runner.append(untimely_df, UNTIMELY_TRANSACTIONS_TABLE),
    ]


def start_open_alerts(
    runner: StreamRunner, raw: DataFrame, max_open_hours: int = 168
) -> list[StreamingQuery]:
    """Maintain an alerts table of transactions that were not closed within `max_open_hours`.

    The latest feed date is used as the current time. A late row can move a transaction's open time
    back, making any earlier close event its first. Close events are therefore stored in a table
    rather than in per-key state, which an endlessly redelivered id would overflow. Each micro-batch
    recomputes only the transactions it contains, and writes alerts only for those and for newly
    overdue ones. The transaction tables are bucketed by id to avoid shuffling stored rows.
    """
    namespace = runner.namespace
    spark = runner.namespace.spark
    status_log = get_batch_log_table(namespace, _STATUS_LOG_TABLE)
    clock_table = get_batch_log_table(namespace, _STREAM_CLOCK_TABLE)
    empty_df = create_small_dataframe(
        spark, [], f"{KEY} string, opened_at timestamp, closed_at timestamp"
    )
    table_options = TableOptions(
        bucket_by=KEY, buckets=BucketSize().count(raw, size=None)
    )
    status_log.create_if_absent(empty_df, table_options)
    num_buckets = status_log.buckets()
    lifetimes, alerts = (
        KeyedTable(namespace, name, KEY, num_buckets)
        for name in (_LIFETIMES_TABLE, OPEN_ALERTS_TABLE)
    )
    run_concurrently(
        spark,
        *(partial(table.create_if_absent, empty_df) for table in (lifetimes, alerts)),
    )
    timeout_micros = max_open_hours * MICROS_PER_HOUR

    def is_overdue(as_of_micros: int | None) -> Column:
        # Compare the column directly so that this predicate can be pushed down to the scan.
        is_past_deadline = F.col("opened_at") < F.timestamp_micros(
            F.lit(as_of_micros).cast("long") - timeout_micros
        )
        closed_in_time = (
            F.unix_micros("closed_at") <= F.unix_micros("opened_at") + timeout_micros
        )
        return is_past_deadline & ~closed_in_time.eqNullSafe(True)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        max_feed_date_df = batch_df.agg(F.max("feed_date").alias("feed_date"))
        run_concurrently(
            spark,
            lambda: status_log.replace_partition(
                batch_id,
                _rebalance_by_bucket(_extract_status_changes(batch_df), num_buckets),
            ),
            lambda: clock_table.replace_partition(batch_id, max_feed_date_df),
        )
        feed_micros = F.unix_micros(utc_midnight("feed_date"))
        prior_feed_micros = F.when(F.col(clock_table.column) < batch_id, feed_micros)
        previous_micros, current_micros = (
            clock_table.read().agg(F.max(prior_feed_micros), F.max(feed_micros)).first()
        )

        with scratch_folder(spark, "batch") as scratch_dir:
            changes_df = status_log.read().filter(F.col(status_log.column) == batch_id)
            opened_df = materialize(
                _get_earliest_openings(changes_df, lifetimes), inside=scratch_dir
            )
            updated_df = _with_first_closing(
                align_to_buckets(opened_df, KEY, num_buckets), status_log.read()
            )
            updated_df = materialize(updated_df, inside=scratch_dir)
            lifetimes.upsert(updated_df)
            overdue_df = updated_df.filter(is_overdue(current_micros))
            if previous_micros is not None and current_micros > previous_micros:
                newly_overdue_df = lifetimes.read().filter(
                    is_overdue(current_micros) & ~is_overdue(previous_micros)
                )
                overdue_df = overdue_df.union(newly_overdue_df).distinct()
            alerts.replace(alerts.read().join(updated_df, KEY, "left_semi"), overdue_df)

    return [runner.for_each_batch(raw, OPEN_ALERTS_TABLE, update_alerts)]


def _rebalance_by_bucket(changes_df: DataFrame, num_buckets: int) -> DataFrame:
    """Rebalance rows by bucket to write fewer files. Spark splits buckets skewed by a hot key."""
    bucket = F.pmod(F.hash(KEY), F.lit(num_buckets))
    return (
        changes_df.withColumn("bucket", bucket)
        .hint("rebalance", "bucket")
        .drop("bucket")
    )


def _extract_status_changes(raw: DataFrame) -> DataFrame:
    """Return valid, timestamped open and close events, with `opened_at` or `closed_at` set."""
    status = F.col("status")
    event_time = F.col("event_timestamp")
    return (
        select_with_pushdown_barrier(
            standardize_valid_rows(raw), KEY, "event_timestamp", "status"
        )
        .select(
            KEY,
            F.when(status == "open", event_time).alias("opened_at"),
            F.when(status.isin(*_CLOSING_STATUSES), event_time).alias("closed_at"),
        )
        .dropna(how="all", subset=["opened_at", "closed_at"])
    )


def _get_earliest_openings(changes_df: DataFrame, lifetimes: KeyedTable) -> DataFrame:
    """Return the earliest open time, incoming or stored, for each transaction in `changes_df`."""
    min_timestamps = (F.min(name).alias(name) for name in ("opened_at", "closed_at"))
    earliest_opened_at = F.least("old.opened_at", "new.opened_at").alias("opened_at")
    return (
        lifetimes.changes(changes_df.groupBy(KEY).agg(*min_timestamps))
        .select(KEY, earliest_opened_at)
        .dropna()
    )


def _with_first_closing(opened_df: DataFrame, status_log_df: DataFrame) -> DataFrame:
    # An inner join lets Spark split skewed partitions. The union restores ids with no close event.
    closings_df = opened_df.join(status_log_df.select(KEY, "closed_at"), KEY)
    return (
        closings_df.filter(F.col("closed_at") >= F.col("opened_at"))
        .unionByName(opened_df, allowMissingColumns=True)
        .groupBy(KEY, "opened_at")
        .agg(F.min("closed_at").alias("closed_at"))
    )
