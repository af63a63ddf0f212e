"""Scalability tests for the optimizations that limit task memory and job runtime as tables grow."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.datasets import (
    FEED_DATES,
    arrow_table,
    make_raw_df,
    raw_row,
    make_silver_df,
    silver_row,
)
from tests.helpers import assert_same_rows, local, get_physical_plan, collect_rows
from tillbook import runtime
from tillbook.operators.compare import count_row_differences
from tillbook.plans import monthly
from tillbook.plans.gold_release import stored_gold
from tillbook.plans.incremental import load_bronze, run_rows
from tillbook.schema import BRONZE, RAW_COLUMNS
from tillbook.sources import buckets, keyed, landing
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.namespace import Namespace
from tillbook.streaming.inbox import raw_stream, replay_archive
from tillbook.streaming.ingest import FIRST_DELIVERIES_TABLE, start_first_deliveries
from tillbook.streaming.layers import COUNTED_TRANSACTIONS_TABLE, start_gold
from tillbook.streaming.runner import StreamRunner


def test_comparison_repartitions_by_input_size_before_aggregating(
    spark, namespace, monkeypatch
):
    table = KeyedTable(namespace, "t", "id", buckets=2)
    table.overwrite(spark.range(5000))
    table.upsert(spark.range(4990, 5010))
    previous_df = table.read()
    table.upsert(spark.range(5010, 5013))
    size_bytes = runtime.input_bytes(previous_df.union(table.read()))
    assert size_bytes > 20_000

    monkeypatch.setattr(runtime, "_TASK_BYTES", size_bytes / 15.5)
    counts_df = count_row_differences(previous_df, table.read())
    _, pre_shuffle_plan = get_physical_plan(counts_df).split(
        ", 16), REPARTITION_BY_NUM"
    )
    assert "Aggregate" not in pre_shuffle_plan
    assert collect_rows(counts_df) == [(5010, 5013, 3)]


def test_keyed_table_bucket_count_scales_with_size(spark):
    bucket_counts = [
        buckets.BucketSize().count(spark.range(1), mb * 2**20) for mb in (300, 1800)
    ]
    assert bucket_counts == [64, 256]


def capture_executed_plans(spark, action):
    """Run `action` and return the physical plans of the queries it executes."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_id = get_executions().last().executionId()
    action()
    plans = []
    newest_first = get_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())
    return plans


def make_large_feed(spark):
    """Some 10 MB in one partition. The fields are digests, made up for the test."""
    columns = (
        F.sha2(F.expr(f"concat(id, '{name}')"), 256).alias(name) for name in RAW_COLUMNS
    )
    return spark.range(0, 20_000, 1, 1).select(
        *columns, F.lit(FEED_DATES[0]).alias("feed_date")
    )


def test_bronze_written_by_one_task_is_read_in_multiple_partitions(spark, namespace):
    assert load_bronze(namespace, make_large_feed(spark), "feed") == 20_000
    assert namespace.read(BRONZE).select(F.spark_partition_id()).distinct().count() >= 3


def test_incremental_run_merges_silver_changes_once(spark, namespace):
    run_rows(namespace, make_raw_df(spark, raw_row("A"), raw_row("B")), "first")
    feed_df = make_raw_df(spark, raw_row("B", region=None), raw_row("C"))
    metrics = []
    plans = capture_executed_plans(
        spark, lambda: metrics.extend(run_rows(namespace, feed_df, "second"))
    )
    assert sum("LeftAnti" in plan and "Scan parquet" in plan for plan in plans) == 1
    assert metrics == [2, 0, 3, 1, 2]


@pytest.mark.parametrize(
    "changed, join", [(10, "ShuffledHashJoin"), (300, "SortMergeJoin")]
)
def test_read_uses_sort_merge_join_only_when_changed_keys_do_not_fit_in_memory(
    spark, namespace, monkeypatch, changed, join
):
    monkeypatch.setattr(buckets, "_KEY_JOIN_ROWS", 100, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(Namespace(session, namespace.name), "t", "id", buckets=2)
    table.overwrite(session.range(1000).selectExpr("id", "'old' AS note"))
    table.upsert(session.range(changed).selectExpr("id", "'new' AS note"))

    plan = get_physical_plan(table.read())
    assert join in plan and "Exchange" not in plan
    counts = dict(collect_rows(table.read().groupBy("note").count()))
    assert counts == {"old": 1000 - changed, "new": changed}


@pytest.mark.parametrize("megabytes, expected", [(300, 32), (1800, 128)])
def test_monthly_silver_bucket_count_scales_with_size(
    spark, namespace, monkeypatch, megabytes, expected
):
    monkeypatch.setattr(monthly, "input_bytes", lambda df: megabytes * 2**20)
    table = monthly.monthly_silver(namespace, make_silver_df(spark, silver_row()))
    assert (table.buckets(), table.read().count()) == (expected, 1)


def deliver_and_run_job(namespace, source_dir, job, *rows):
    file_name = f"{len(list(source_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table("raw_transactions", rows), source_dir / file_name)
    StreamRunner(namespace).run(job, raw_stream(namespace.spark, str(source_dir)))


def test_scheduled_stream_checkpoints_state_without_changelog(namespace, tmp_path):
    for feed_date in FEED_DATES[:2]:
        deliver_and_run_job(
            namespace, tmp_path, start_first_deliveries, raw_row(feed_date=feed_date)
        )

    suffixes = {path.suffix for path in local(namespace.folder.path).rglob("*")}
    assert ".zip" in suffixes and ".changelog" not in suffixes
    assert collect_rows(namespace.read(FIRST_DELIVERIES_TABLE), "first_feed_date") == [
        (FEED_DATES[0],)
    ]


def test_export_fills_files_from_interleaved_feeds_without_sorting(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = (raw_row(str(i), feed_date=FEED_DATES[i % 3]) for i in range(66))
    raw_df = make_raw_df(session, *rows).coalesce(1)
    landing_dir = str(tmp_path / "landing")

    plans = capture_executed_plans(
        session, lambda: landing.export_feeds(raw_df, landing_dir, objects_per_file=10)
    )
    assert plans and not any("Sort" in plan for plan in plans)
    record_counts = [
        len(json.loads(file.read_bytes())) for file in tmp_path.glob("landing/*/part-*")
    ]
    assert sorted(record_counts) == [2] * 3 + [10] * 6
    assert_same_rows(landing.read_exported_feeds(session, landing_dir), raw_df)


def test_replayed_feed_is_split_into_multiple_partitions(spark, namespace):
    partition_sizes = []

    def record_partition_sizes(batch_df, batch_id):
        partition_sizes.extend(
            n for _, n in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )

    def start_job(runner, raw_df):
        return [runner.for_each_batch(raw_df, "sizes", record_partition_sizes)]

    replay_archive(namespace, make_large_feed(spark), start_job)
    assert len(partition_sizes) >= 3 and sum(partition_sizes) == 20_000


def test_gold_micro_batch_looks_up_ids_once(spark, namespace, tmp_path):
    deliver_and_run_job(namespace, tmp_path, start_gold, raw_row("A"), raw_row("B"))
    newer_row = raw_row("A", timestamp="2026-01-11", amount="3.00")
    older_row = raw_row("B", timestamp="2026-01-09", amount="5.00")
    plans = capture_executed_plans(
        spark,
        lambda: deliver_and_run_job(
            namespace, tmp_path, start_gold, newer_row, older_row
        ),
    )
    assert sum("RightOuter" in plan for plan in plans) == 1
    assert_same_rows(stored_gold(namespace).select("total_revenue"), [(13.0,), (None,)])


def test_first_gold_micro_batch_sets_counted_transactions_bucket_count(
    namespace, tmp_path, monkeypatch
):
    def fake_input_bytes(df):
        return 2**26 if runtime.input_bytes(df) else None

    monkeypatch.setattr(keyed, "input_bytes", fake_input_bytes)
    deliver_and_run_job(namespace, tmp_path, start_gold, raw_row())
    assert namespace.versions(COUNTED_TRANSACTIONS_TABLE).newest().options.buckets == 16
