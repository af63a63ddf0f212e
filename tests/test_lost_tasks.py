"""Tests that write jobs give the same result when each task fails near the end and is retried."""

import pytest

from tests.helpers import assert_same_rows, fail_first_task_attempt, collect_rows
from tillbook.plans.incremental import run_rows
from tillbook.sources.dataset import feed_files, raw_transactions
from tillbook.sources.landing import export_feeds, land_files, read_exported_feeds
from tillbook.sources.namespace import scratch_namespace


@pytest.fixture
def session(spark):
    """Return a session with small Arrow batches so tasks emit some rows before failing."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    return session


def test_task_retries_do_not_change_run_metrics(session, small_data):
    raw_df = raw_transactions(session, small_data)
    expected = run_rows(scratch_namespace(session), raw_df, "archive")
    assert (
        run_rows(scratch_namespace(session), fail_first_task_attempt(raw_df), "archive")
        == expected
    )


def test_task_retries_do_not_duplicate_or_corrupt_landed_files(
    session, medium_data, tmp_path
):
    files_df = feed_files(session, medium_data, "csv")
    land_files(fail_first_task_attempt(files_df), str(tmp_path), "csv")
    landed_files = [
        (int(path.stem), path.read_bytes().decode())
        for path in tmp_path.glob("*/*.csv")
    ]
    assert_same_rows(landed_files, collect_rows(files_df, "file_id", "content"))


def test_task_retries_export_each_row_exactly_once(session, small_data, tmp_path):
    raw_df = raw_transactions(session, small_data)
    landing_dir = str(tmp_path / "landing")
    export_feeds(fail_first_task_attempt(raw_df), landing_dir)
    assert_same_rows(read_exported_feeds(session, landing_dir), raw_df)
