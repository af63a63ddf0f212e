"""Tests that streaming output is unaffected by micro-batch boundaries and batch replays."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.datasets import FEED_DATES, arrow_table, raw_row, utc_datetime
from tests.helpers import (
    run_sql_with_ctes,
    assert_same_rows,
    collect_rows,
    run_sql,
    get_file_row_counts,
)
from tillbook.definitions import load_sql_definitions
from tillbook.plans.gold_release import stored_gold
from tillbook.plans.run_queries import namespace_with_silver
from tillbook.schema import SILVER
from tillbook.streaming import ingest, layers, monitors
from tillbook.streaming.inbox import raw_stream
from tillbook.streaming.runner import BATCH_ID_COLUMN, StreamRunner

# Maps each SQL definition name to (job, function that reads the job's output from a namespace).
JOBS = {
    "stream_quality_gate": (ingest.start_gate, ingest.gate_outcomes),
    "stream_drop_redeliveries": (
        ingest.start_first_deliveries,
        lambda namespace: namespace.read(ingest.FIRST_DELIVERIES_TABLE).drop(
            BATCH_ID_COLUMN
        ),
    ),
    "stream_silver_upsert": (
        layers.start_silver,
        lambda namespace: namespace.read(SILVER).drop("feed_date"),
    ),
    "stream_gold_summaries": (layers.start_gold, stored_gold),
    "stream_daily_windows": (
        monitors.start_daily_traffic,
        lambda namespace: namespace.read(monitors.DAILY_TRAFFIC_TABLE),
    ),
    "stream_open_timeouts": (
        monitors.start_open_alerts,
        lambda namespace: namespace.read(monitors.OPEN_ALERTS_TABLE),
    ),
}


class CrashingRunner(StreamRunner):
    """Runner that fails after processing the second micro-batch, before its checkpoint commit."""

    def for_each_batch(self, stream_df, name, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("a crash made up for the test")

        return super().for_each_batch(stream_df, name, process_and_crash)


def write_inbox_file(inbox_dir, rows):
    """Write a Parquet file to the inbox with a later modification time than existing files."""
    file_index = len(list(inbox_dir.iterdir()))
    path = inbox_dir / f"{file_index}.parquet"
    mtime = time.time() + file_index
    pq.write_table(arrow_table("raw_transactions", rows), path)
    os.utime(path, (mtime, mtime))


@pytest.fixture(scope="module")
def namespaces(spark, awkward_data, tmp_path_factory):
    """Return a namespace future per job, run over four cross-feed batches with a crash and restart."""
    inbox_dir = tmp_path_factory.mktemp("inbox")
    rows = pq.read_table(f"{awkward_data}/raw_transactions.parquet").to_pylist()
    random.Random(2).shuffle(rows)
    rows.sort(key=lambda row: row["feed_date"])
    for batch_index in range(4):
        write_inbox_file(
            inbox_dir,
            rows[len(rows) * batch_index // 4 : len(rows) * (batch_index + 1) // 4],
        )

    def run_with_restart(job):
        namespace = namespace_with_silver(spark, awkward_data)
        stream_df = raw_stream(spark, str(inbox_dir), maxFilesPerTrigger=1)
        try:
            CrashingRunner(namespace).run(job, stream_df)
        except StreamingQueryException as error:
            assert "made up for the test" in str(error)
        StreamRunner(namespace).run(job, stream_df)
        return namespace

    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(run_with_restart, job) for name, (job, _) in JOBS.items()
        }


@pytest.mark.parametrize("name", ["stream_quality_gate", "stream_silver_upsert"])
def test_invalid_rows_are_quarantined_once(namespaces, awkward_data, name):
    errors_df = (
        namespaces[name]
        .result()
        .read(ingest.ERRORS_STREAM_TABLE)
        .drop("quarantined_at")
    )
    expected = run_sql(load_sql_definitions()["gate_quarantine"], awkward_data)
    assert_same_rows(errors_df, expected.drop_columns("quarantined_at"))


def test_untimely_rows_are_routed_to_separate_table(namespaces, awkward_data):
    untimely_df = (
        namespaces["stream_daily_windows"]
        .result()
        .read(monitors.UNTIMELY_TRANSACTIONS_TABLE)
    )
    is_untimely = "(feed_date - event_date BETWEEN 0 AND 45) IS NOT TRUE"
    query = (
        f"SELECT {', '.join(untimely_df.columns)} FROM valid_rows WHERE {is_untimely}"
    )
    assert_same_rows(untimely_df, run_sql_with_ctes(query, awkward_data))


def test_reader_sees_newly_appended_rows(spark, namespace, tmp_path):
    for expected_count in (1, 2):
        write_inbox_file(tmp_path, [raw_row()])
        StreamRunner(namespace).run(
            ingest.start_bronze, raw_stream(spark, str(tmp_path))
        )
        assert namespace.read(ingest.BRONZE_STREAM_TABLE).count() == expected_count


def test_late_rows_retract_and_reissue_alert(spark, namespace, tmp_path):
    def ingest_and_get_alerts(status, day, feed_date):
        write_inbox_file(
            tmp_path,
            [raw_row(status=status, timestamp=f"2026-01-{day}", feed_date=feed_date)],
        )
        StreamRunner(namespace).run(
            monitors.start_open_alerts, raw_stream(spark, str(tmp_path))
        )
        return collect_rows(
            namespace.read(monitors.OPEN_ALERTS_TABLE), "opened_at", "closed_at"
        )

    assert ingest_and_get_alerts("open", 10, FEED_DATES[0]) == collect_rows(
        [(utc_datetime(2026, 1, 10), None)]
    )
    assert ingest_and_get_alerts("settled", 17, FEED_DATES[1]) == []
    assert ingest_and_get_alerts("open", 9, FEED_DATES[2]) == collect_rows(
        [(utc_datetime(2026, 1, 9), utc_datetime(2026, 1, 17))]
    )


def test_alert_fires_on_timeout_without_new_rows_for_key(spark, namespace, tmp_path):
    def ingest_and_get_alerts(row):
        write_inbox_file(tmp_path, [row])
        StreamRunner(namespace).run(
            monitors.start_open_alerts, raw_stream(spark, str(tmp_path))
        )
        return collect_rows(
            namespace.read(monitors.OPEN_ALERTS_TABLE), "transaction_id"
        )

    assert (
        ingest_and_get_alerts(raw_row("A", status="open", timestamp="2026-01-25")) == []
    )
    assert ingest_and_get_alerts(raw_row("B", feed_date=FEED_DATES[1])) == [("A",)]


@pytest.mark.parametrize(
    "job", [layers.start_silver, layers.start_gold, monitors.start_open_alerts]
)
def test_single_row_batch_does_not_rewrite_existing_state(
    spark, namespace, tmp_path, job
):
    def ingest_and_get_file_row_counts(rows):
        write_inbox_file(tmp_path, rows)
        StreamRunner(namespace).run(job, raw_stream(spark, str(tmp_path)))
        return get_file_row_counts(namespace.folder)

    before = ingest_and_get_file_row_counts(
        [raw_row(str(n), status="open") for n in range(500)]
    )
    after = ingest_and_get_file_row_counts(
        [raw_row("7", timestamp="2026-01-11", feed_date=FEED_DATES[1])]
    )
    assert before.items() < after.items()
    assert (
        sum(before.values()) >= 500 and sum(after.values()) - sum(before.values()) <= 4
    )
