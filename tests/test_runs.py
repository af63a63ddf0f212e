"""Tests for the table state that batch jobs produce across successive feeds."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.datasets import (
    FEED_DATES,
    make_raw_df,
    raw_row,
    make_silver_df,
    silver_row,
    utc_datetime,
)
from tests.helpers import assert_same_rows, collect_rows
from tillbook.operators.cleanse import validate_then_deduplicate
from tillbook.operators.summaries import union_summaries
from tillbook.plans.drills import (
    run_concurrent_read_drill,
    reopen_namespace,
    simulate_upsert_crash,
)
from tillbook.plans.full_refresh import EXPECTATION_RESULTS, refresh_from_rows
from tillbook.plans.gold_ledger import GoldLedger, compute_gold_deltas, upsert_with_gold
from tillbook.plans.gold_release import stored_gold
from tillbook.plans.history import extend_history, feed_changes, build_initial_history
from tillbook.plans.incremental import (
    refresh_gold,
    run_files,
    run_rows,
    silver_table,
    update_silver,
)
from tillbook.plans.monthly import monthly_silver, upsert_by_month
from tillbook.plans.repair import backfill, rollback_feed
from tillbook.plans.replay import replay_quarantine, standard_repairs
from tillbook.schema import (
    BRONZE,
    ERRORS,
    GOLD_REVENUE,
    GOLD_UNITS,
    KEY,
    RAW_COLUMNS,
    SILVER,
    TableNames,
)
from tillbook.sources.dataset import raw_transactions, stored_silver
from tillbook.sources.landing import export_feeds, read_exported_feeds
from tillbook.sources.namespace import Namespace, scratch_namespace
from tillbook.sources.partitioned import PartitionedTable

TABLE_NAMES = TableNames()


def make_feed_df(spark, *records):
    """Build a raw DataFrame from (transaction ID, day in January, amount) tuples."""
    rows = (
        raw_row(key, timestamp=f"2026-01-0{day}", amount=str(amount))
        for key, day, amount in records
    )
    return make_raw_df(spark, *rows)


def read_silver_amounts(namespace):
    return dict(collect_rows(namespace.read(SILVER), KEY, "amount"))


FIRST_FEED = ("A", 2, 10), ("B", 2, 20), ("C", 2, 30)
SECOND_FEED = ("A", 1, 11), ("B", 3, -5), ("D", 3, 40)


def test_silver_accumulates_and_rerun_with_same_timestamp_is_idempotent(
    spark, namespace
):
    run_rows(
        namespace, make_feed_df(spark, *FIRST_FEED), "first", utc_datetime(2026, 2, 1)
    )
    metrics = run_rows(
        namespace, make_feed_df(spark, *SECOND_FEED), "second", utc_datetime(2026, 3, 1)
    )
    assert metrics == (3, 1, 4, 1, 1)
    assert read_silver_amounts(namespace) == {"A": 11, "B": 20, "C": 30, "D": 40}
    processed_at = dict(collect_rows(namespace.read(SILVER), KEY, "processed_at"))
    assert (processed_at["A"], processed_at["B"]) == (
        datetime(2026, 3, 1),
        datetime(2026, 2, 1),
    )

    snapshots = [namespace.read(table).toArrow() for table in TABLE_NAMES]
    assert (
        run_rows(
            namespace,
            make_feed_df(spark, *SECOND_FEED),
            "second",
            utc_datetime(2026, 3, 1),
        )
        == metrics
    )
    for table, snapshot in zip(TABLE_NAMES, snapshots):
        assert_same_rows(namespace.read(table), snapshot)


def test_full_refresh_overwrites_earlier_feeds_and_sets_table_metadata(
    spark, namespace
):
    refresh_from_rows(namespace, make_feed_df(spark, *FIRST_FEED))
    assert refresh_from_rows(namespace, make_feed_df(spark, *SECOND_FEED)) == (
        3,
        1,
        2,
        1,
        1,
    )
    assert read_silver_amounts(namespace) == {"A": 11, "D": 40}
    expected = [("valid_transaction_id", 3, 0), ("non_negative_amount", 2, 1)]
    assert_same_rows(namespace.read(EXPECTATION_RESULTS), expected)

    quality_tiers = [namespace.properties(table)["quality"] for table in TABLE_NAMES]
    assert quality_tiers == ["bronze", "quarantine", "silver", "gold", "gold"]
    assert all(
        spark.catalog.getTable(namespace.qualified(table)).description
        for table in TABLE_NAMES
    )

    assert refresh_from_rows(namespace, make_feed_df(spark)) == (0, 0, 0, 0, 0)
    assert (
        collect_rows(namespace.read(EXPECTATION_RESULTS).drop("expectation"))
        == [(0, 0)] * 2
    )


def test_bronze_is_snapshot_with_lineage_and_empty_feed_preserves_silver(
    namespace, tmp_path
):
    feed_path = tmp_path / "delivery.json"
    feed_path.write_text('[{"transaction_id": "A", "amount": 7.50}, {"amount": 1}]')
    for _ in range(2):
        assert run_files(namespace, str(feed_path)) == (2, 1, 1, 1, 1)
    bronze_rows = collect_rows(namespace.read(BRONZE), "amount", "_source_file")
    assert sorted(bronze_rows) == [("1", str(feed_path)), ("7.50", str(feed_path))]
    lineage_columns = ["_source_file", "_ingested_at", "error_reason", "quarantined_at"]
    assert namespace.read(ERRORS).columns == [*RAW_COLUMNS, *lineage_columns]

    feed_path.write_text("[]")
    assert run_files(namespace, str(feed_path)) == (0, 0, 1, 1, 1)


def test_unknown_format_is_rejected_before_any_write(spark, tmp_path):
    with pytest.raises(ValueError, match="json or csv"):
        run_files(Namespace(spark, "never_made"), str(tmp_path), "xml")
    assert not spark.catalog.databaseExists("never_made")


def test_export_limits_records_per_file_and_overwrites_only_exported_feeds(
    spark, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    other_feed_row = raw_row("B", feed_date=FEED_DATES[1])
    export_feeds(make_raw_df(spark, raw_row("A"), other_feed_row), landing_dir)
    replacement_rows = [raw_row("", region=None, status='\n"\u2028\\')] * 30
    export_feeds(make_raw_df(spark, *replacement_rows), landing_dir, objects_per_file=4)

    assert_same_rows(
        read_exported_feeds(spark, landing_dir),
        make_raw_df(spark, *replacement_rows, other_feed_row),
    )
    json_arrays = [
        json.loads(file.read_bytes()) for file in tmp_path.glob("landing/*/part-*")
    ]
    assert max(map(len, json_arrays)) == 4


@pytest.mark.parametrize(
    "stop_point, recovered",
    [
        ("during_write", {"A": 10, "B": 10}),
        ("during_commit", {"A": 10, "B": 5, "C": 5}),
    ],
)
def test_interrupted_silver_upsert_is_atomic(spark, namespace, stop_point, recovered):
    silver_table(namespace).overwrite(
        make_silver_df(spark, silver_row("A"), silver_row("B"))
    )
    updates_df = make_silver_df(
        spark, silver_row("B", amount=5.0), silver_row("C", amount=5.0)
    )
    simulate_upsert_crash(namespace, updates_df, stop_point)
    assert read_silver_amounts(reopen_namespace(namespace)) == recovered


def test_gold_ledger_retracts_replaced_rows_and_applies_each_step_once(
    spark, namespace
):
    silver_df = make_silver_df(
        spark,
        silver_row("A", category="Soap", region="South"),
        silver_row("B", amount=4e15),
        silver_row("C", amount=0.01, quantity=None),
    )
    corrections_df = make_raw_df(
        spark, *(raw_row(key, amount="", quantity="") for key in "AB")
    )
    deltas = compute_gold_deltas(feed_changes(silver_df, corrections_df))
    ledger = GoldLedger(namespace)
    ledger.open(silver_df)

    assert [ledger.post(deltas, step=1) for _ in range(2)] == [True, False]
    assert_same_rows(
        union_summaries(*ledger.summaries()).drop("summary"),
        [("Tea", 0.01, None, 3), ("North", None, None, 3)],
    )


def test_incremental_gold_matches_full_refresh_after_silver_upsert(
    spark, namespace, awkward_data
):
    silver = silver_table(namespace)
    silver.overwrite(stored_silver(spark, awkward_data))
    GoldLedger(namespace).open(silver.read())
    updates_df = validate_then_deduplicate(raw_transactions(spark, awkward_data))
    for _ in range(2):
        upsert_with_gold(
            silver,
            updates_df.withColumn("processed_at", F.lit(utc_datetime(2026, 7, 2))),
            step=1,
        )
    incremental_gold = stored_gold(namespace).toArrow()
    refresh_gold(namespace)
    assert_same_rows(incremental_gold, stored_gold(namespace))


def test_gold_snapshot_survives_three_runs_and_new_queries_see_latest_data(
    spark, namespace
):
    writer_namespace = Namespace(spark, namespace.name)
    reader_session = spark.newSession()
    counts_query = (
        f"SELECT (SELECT sum(transaction_count) FROM {writer_namespace.name}.{GOLD_REVENUE}) AS categorized,"
        f" (SELECT sum(transaction_count) FROM {writer_namespace.name}.{GOLD_UNITS})"
    )
    pending_dfs = []
    for n, key in enumerate("ABCD", start=1):
        run_rows(writer_namespace, make_feed_df(spark, (key, 1, 10)), key)
        pending_dfs.append(reader_session.sql(counts_query))
        assert collect_rows(reader_session.sql(counts_query)) == [(n, n)]
    assert collect_rows(pending_dfs[0]) == [(1, 1)]


def test_concurrent_read_drill_sees_every_release_without_torn_reads(spark, namespace):
    releases = (
        run_rows(namespace, make_feed_df(spark, (key, 1, 10)), key) for key in "AB"
    )
    results = collect_rows(
        run_concurrent_read_drill(namespace, releases),
        "total_revenue",
        "torn_reads",
        "was_read",
    )
    assert results == [(10, 0, True), (20, 0, True)]


def test_run_after_full_refresh_adds_processed_at_and_preserves_table_properties(
    spark, namespace
):
    refresh_from_rows(namespace, make_feed_df(spark, *FIRST_FEED))
    run_rows(
        namespace, make_feed_df(spark, *SECOND_FEED), "second", utc_datetime(2026, 3, 1)
    )
    processed_at = datetime(2026, 3, 1)
    expected = [
        ("A", 11, processed_at),
        ("B", 20, None),
        ("C", 30, None),
        ("D", 40, processed_at),
    ]
    assert_same_rows(
        namespace.read(SILVER).select(KEY, "amount", "processed_at"), expected
    )
    quality_tiers = [namespace.properties(table)["quality"] for table in TABLE_NAMES]
    assert quality_tiers == ["bronze", "quarantine", "silver", "gold", "gold"]


def test_silver_stage_retry_preserves_run_timestamp(spark, namespace):
    run_rows(
        namespace, make_feed_df(spark, *SECOND_FEED), "second", utc_datetime(2026, 3, 1)
    )
    assert update_silver(reopen_namespace(namespace)) == (1, 2)
    assert set(collect_rows(namespace.read(SILVER), "processed_at")) == {
        (datetime(2026, 3, 1),)
    }
    assert collect_rows(namespace.read(ERRORS), "quarantined_at") == [
        (datetime(2026, 3, 1),)
    ]


def test_run_on_adopted_tables_uses_only_custom_table_names(spark):
    names = TableNames("raw", "rejects", "facts", "money", "pieces")
    namespace = scratch_namespace(spark, names)
    silver_df = make_silver_df(spark, silver_row("Z"))
    silver_df.select(*reversed(silver_df.columns)).write.saveAsTable(
        namespace.qualified("facts")
    )
    spark.range(9).write.saveAsTable(namespace.qualified("rejects"))
    assert namespace.adopt(*names) == ["rejects", "facts"]

    assert run_rows(namespace, make_feed_df(spark, *SECOND_FEED), "second") == (
        3,
        1,
        3,
        1,
        1,
    )
    assert [namespace.read(table).count() for table in names] == [3, 1, 3, 1, 1]
    assert dict(collect_rows(namespace.read("facts"), KEY, "amount")) == {
        "Z": 10,
        "A": 11,
        "D": 40,
    }
    assert all(
        table.name.startswith(names)
        for table in spark.catalog.listTables(namespace.name)
    )


def test_quarantine_replay_releases_repaired_rows_once_and_updates_gold(
    spark, namespace
):
    refund = {"amount": " -4.00", "status": "Returned"}
    rows = [
        raw_row("A"),
        raw_row(None, timestamp="2026-01-11", status="voided"),
        *[raw_row("B", **refund)] * 2,
        raw_row("C", timestamp="2026-01-09", **refund),
        raw_row("C", amount="7"),
        raw_row("D", amount="-1"),
        raw_row(" ", **refund),
    ]
    run_rows(namespace, make_raw_df(spark, *rows), "feed", utc_datetime(2026, 2, 1))
    replay_log_df = replay_quarantine(namespace, standard_repairs())
    assert_same_rows(
        replay_log_df.select(KEY, "status", "released_rows", "action"),
        [
            ("A", "voided", 1, "update"),
            ("B", "returned", 2, "insert"),
            ("C", "settled", 1, "unchanged"),
        ],
    )
    for _ in range(2):
        assert read_silver_amounts(namespace) == {"A": 10, "B": 4, "C": 7}
        assert set(collect_rows(namespace.read(SILVER), "processed_at")) == {
            (datetime(2026, 2, 1),)
        }
        assert_same_rows(
            namespace.read(ERRORS).select(KEY, "amount"), [("D", "-1"), (" ", " -4.00")]
        )
        assert collect_rows(namespace.read(GOLD_REVENUE)) == [("Tea", 21, 3)]
        assert replay_quarantine(namespace, standard_repairs()).isEmpty()


def test_extend_history_is_idempotent_and_independent_of_batching(spark, awkward_data):
    raw_df = raw_transactions(spark, awkward_data)
    is_first_feed = F.col("feed_date") == FEED_DATES[0]
    initial_history_df = build_initial_history(stored_silver(spark, awkward_data))
    full_history_df = extend_history(initial_history_df, raw_df)
    expected = full_history_df.toArrow()
    assert_same_rows(extend_history(full_history_df, raw_df), expected)
    partial_history_df = extend_history(
        initial_history_df, raw_df.filter(is_first_feed)
    )
    assert_same_rows(
        extend_history(partial_history_df, raw_df.filter(~is_first_feed)), expected
    )


@pytest.mark.parametrize("withdrawn", FEED_DATES[:2])
def test_feed_rollback_matches_backfill_without_that_feed(
    spark, awkward_data, withdrawn
):
    raw_df = raw_transactions(spark, awkward_data)
    initial_silver_df = stored_silver(spark, awkward_data)

    def run_backfill(feeds_df):
        namespace = scratch_namespace(spark)
        silver_table(namespace).overwrite(initial_silver_df)
        backfill(namespace, feeds_df)
        return namespace

    actual = run_backfill(raw_df)
    expected = run_backfill(raw_df.filter(F.col("feed_date") != withdrawn))
    rollback_feed(actual, initial_silver_df, raw_df, withdrawn)
    assert_same_rows(actual.read(SILVER), expected.read(SILVER))


def test_monthly_upsert_moves_rows_without_rewriting_other_partitions(spark, namespace):
    may, june, july = (date(2025, month, 1) for month in (5, 6, 7))
    initial_rows = map(
        silver_row, "ABC", [utc_datetime(2025, 5, 9), utc_datetime(2025, 6, 9), None]
    )
    table = monthly_silver(namespace, make_silver_df(spark, *initial_rows))
    may_files = {path for path in table.read().inputFiles() if str(may) in path}

    updates_df = make_silver_df(
        spark, *(silver_row(key, utc_datetime(2025, 7, 9)) for key in "BC")
    )
    assert upsert_by_month(table, updates_df) == {str(june), str(july), None}
    assert_same_rows(
        table.read().select(KEY, "event_month"), zip("ABC", [may, july, july])
    )
    assert may_files and may_files <= set(table.read().inputFiles())


def test_interrupted_monthly_upsert_recovers_on_retry(spark, namespace, monkeypatch):
    def simulate_crash(*args):
        raise OSError("a crash made up for the test")

    table = monthly_silver(
        namespace, make_silver_df(spark, silver_row("B", utc_datetime(2025, 6, 9)))
    )
    updates_df = make_silver_df(spark, silver_row("B", utc_datetime(2025, 7, 9)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "drop_partition", simulate_crash)
        upsert_by_month(table, updates_df)
    assert table.read().count() == 2
    upsert_by_month(table, updates_df)
    assert collect_rows(table.read(), KEY, "event_month") == [("B", date(2025, 7, 1))]


def test_monthly_table_dropped_from_catalog_preserves_rows_and_buckets(
    spark, namespace
):
    rows = [silver_row(str(n)) for n in range(40)]
    table = monthly_silver(namespace, make_silver_df(spark, *rows[:30]), buckets=3)
    spark.sql(f"DROP TABLE {namespace.qualified(table.name)}")
    table = monthly_silver(
        namespace, make_silver_df(spark, silver_row("ignored")), buckets=5
    )
    upsert_by_month(table, make_silver_df(spark, *rows[20:]))
    assert_same_rows(table.read().drop("event_month"), make_silver_df(spark, *rows))
    assert len(table.read().inputFiles()) == 3


def test_monthly_upsert_handles_mistyped_years(spark, namespace):
    table = monthly_silver(namespace, make_silver_df(spark).drop("processed_at"))
    for years in ((20266, 0), (2026, 20266)):
        rows = (
            raw_row(key, timestamp=f"{year:04}-03-09") for key, year in zip("AB", years)
        )
        upsert_by_month(table, validate_then_deduplicate(make_raw_df(spark, *rows)))
        assert_same_rows(
            table.read().select(KEY, F.year("event_month")), zip("AB", years)
        )
