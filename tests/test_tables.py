"""Tests for table storage: safe overwrites, upserts and version cleanup."""

import threading
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from tests.helpers import (
    assert_same_rows,
    local,
    get_physical_plan,
    collect_rows,
    get_file_row_counts,
)
from tillbook.runtime import run_concurrently, session_defaults, create_small_dataframe
from tillbook.sources.buckets import BucketSize
from tillbook.sources.keyed import KeyedTable, MissingColumnError, DuplicateKeyError
from tillbook.sources.namespace import UnmanagedTableError, Namespace
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.scratch import IterationCheckpointer, materialize, scratch_folder
from tillbook.sources.versions import TableOptions

SMALL_BUCKETS = BucketSize(least=1, most=4000)


def make_prices_df(spark, *rows, columns="id string, amount double"):
    return create_small_dataframe(spark, rows, columns)


def test_overwrite_from_same_table_replaces_schema_and_options(spark, namespace):
    namespace.overwrite(
        "t", spark.range(3), TableOptions("First.", {"quality": "bronze"})
    )
    doubled_df = namespace.read("t").selectExpr("string(id * 2) AS twice")
    version = namespace.overwrite(
        "t", doubled_df, TableOptions("It's new.", {"quality": "gold"})
    )

    assert version.row_count == 3
    assert_same_rows(spark.table(f"{namespace.name}.t"), [("0",), ("2",), ("4",)])
    assert namespace.properties("t")["quality"] == "gold"
    assert spark.catalog.getTable(namespace.qualified("t")).description == "It's new."


def test_failed_write_leaves_table_unchanged(spark, namespace):
    namespace.overwrite("t", spark.range(2))
    with pytest.raises(PySparkException):
        namespace.overwrite(
            "t", spark.range(9).selectExpr("if(id = 8, raise_error('x'), id) id")
        )
    namespace.recover()
    assert_same_rows(namespace.read("t"), [(0,), (1,)])


def test_orphaned_files_from_killed_run_are_never_published(spark, namespace):
    first_dir = namespace.overwrite("t", spark.range(2)).folder
    orphan_dir = namespace.folder / "t" / f"v000000002_{'0' * 32}"
    spark.range(9).write.parquet(orphan_dir.path)

    restarted = Namespace(spark, namespace.name).open()
    assert restarted.read("t").count() == 2
    assert restarted.store("t", spark.range(3)).count() == 3
    assert [folder.path for folder in restarted.superseded("t")] == [
        first_dir.path,
        orphan_dir.path,
    ]


def test_upserts_from_alternating_sessions_are_not_lost(spark, namespace):
    writers = [namespace, Namespace(spark.newSession(), namespace.name)] * 2
    for n, writer in enumerate(writers):
        table = KeyedTable(writer, "t", "id")
        table.upsert(writer.spark.range(n, n + 1))
        assert table.read().count() == n + 1


def test_reader_keeps_its_snapshot_after_publish(spark, namespace):
    snapshot_df = namespace.store("t", spark.range(1))
    staged = namespace.stage("t", spark.range(2))
    assert namespace.read("t").count() == 1
    namespace.publish(staged)
    assert (snapshot_df.count(), namespace.read("t").count()) == (1, 2)


def test_cleanup_only_deletes_versions_from_current_run(spark, namespace):
    inherited = namespace.overwrite("t", spark.range(1)).folder
    later_run = Namespace(spark, namespace.name, retention=timedelta()).open()
    superseded, current = (
        later_run.overwrite("t", spark.range(n)).folder for n in (2, 3)
    )

    assert [folder.exists() for folder in (inherited, superseded, current)] == [
        True,
        False,
        True,
    ]
    assert later_run.expire("t") == [inherited.path] and inherited.exists()
    assert len(spark.catalog.listTables(namespace.name)) == 2


def test_superseded_versions_are_kept_for_retention_period(spark, namespace):
    run = Namespace(spark, namespace.name)
    folders = [run.overwrite("t", spark.range(n)).folder for n in range(4)]
    assert run.expire("t") == [] and all(folder.exists() for folder in folders)
    assert run.expire("t", timedelta()) == []
    assert [folder.exists() for folder in folders] == [False, False, False, True]


def test_tables_are_recovered_after_catalog_entries_are_lost(spark, tmp_path):
    def open_namespace():
        return Namespace(
            spark, "spark_catalog.forgetful", str(tmp_path / "shop's tables")
        ).open()

    KeyedTable(open_namespace(), "t", "id").upsert(spark.range(3))
    ns = open_namespace()

    def drop_catalog_entries():
        for entry in spark.catalog.listTables("forgetful"):
            kind = "VIEW" if entry.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} {ns.qualified(entry.name)}")

    drop_catalog_entries()
    KeyedTable(ns, "t", "id").upsert(spark.range(2, 5))
    assert ns.read("t").count() == 5
    drop_catalog_entries()
    assert open_namespace().read("t").count() == 5


def test_recovery_preserves_view_that_replaced_a_table(spark, namespace):
    namespace.overwrite("part", spark.range(1))
    namespace.overwrite(
        "all", spark.range(5), TableOptions(views={"part": "FROM {table}"})
    )
    assert Namespace(spark, namespace.name).open().read("part").count() == 5


def test_external_table_over_version_folder_can_be_adopted(spark, namespace):
    location = namespace.stage("t", spark.range(3)).folder.path
    spark.sql(
        f"CREATE TABLE {namespace.qualified('t')} USING parquet LOCATION '{location}'"
    )
    namespace.adopt("t")
    KeyedTable(Namespace(spark, namespace.name).open(), "t", "id").upsert(
        spark.range(2, 5)
    )
    assert namespace.read("t").count() == 5


def test_writes_to_unmanaged_table_are_rejected(spark, namespace):
    spark.range(4).write.saveAsTable(namespace.qualified("theirs"))
    with pytest.raises(ValueError, match="left alone"):
        namespace.overwrite("theirs", spark.range(1))
    with pytest.raises(UnmanagedTableError):
        KeyedTable(namespace, "theirs", "id").upsert(spark.range(9))
    assert not (namespace.folder / "theirs").subfolders()
    assert Namespace(spark, namespace.name).open().read("theirs").count() == 4


def test_create_if_absent_is_idempotent(spark, namespace):
    table = KeyedTable(namespace, "t", "id")
    table.create_if_absent(like=spark.range(5))
    assert table.read().count() == 0
    table.upsert(spark.range(5))
    table.create_if_absent(like=spark.range(5))
    assert table.read().count() == 5


@pytest.mark.parametrize("precedence", [(), ["note"]])
def test_upsert_shuffles_only_source_rows_and_writes_one_file_per_bucket(
    spark, namespace, precedence
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(Namespace(session, namespace.name), "t", "id", buckets=3)
    base_version = table.overwrite(
        session.range(1000).selectExpr("id", "'first' AS note")
    )
    table.upsert(session.range(100).selectExpr("id", "'second' AS note"))
    source_df = session.range(900, 1100).selectExpr("id", "'third' AS note")

    assert (
        get_physical_plan(table.upserted(source_df, precedence)).count("Exchange") == 1
    )
    assert table.upsert(source_df, precedence) == 200
    assert len(get_file_row_counts(base_version.folder)) == 3 * 3
    assert "Exchange" not in get_physical_plan(table.read())
    counts = dict(collect_rows(table.read().groupBy("note").count()))
    assert counts == {"first": 800, "second": 100, "third": 200}


def test_single_row_upsert_writes_one_row_and_keeps_existing_files(spark, namespace):
    table = KeyedTable(namespace, "t", "id", SMALL_BUCKETS)
    table.overwrite(spark.range(5000).selectExpr("id", "'old' AS note"))
    before = get_file_row_counts(namespace.folder)
    table.upsert(spark.range(7, 8).selectExpr("id", "'new' AS note"))

    after = get_file_row_counts(namespace.folder)
    assert before.items() <= after.items() and sum(after.values()) == 5001
    assert set(before) <= set(map(local, table.read().inputFiles()))
    assert_same_rows(
        table.read().filter("id IN (7, 4321)"), [(7, "new"), (4321, "old")]
    )


def test_only_compaction_rebuckets_and_table_stays_readable(spark, namespace):
    table = KeyedTable(namespace, "t", "id", SMALL_BUCKETS)
    done = threading.Event()
    initial_buckets = table.overwrite(spark.range(10)).options.buckets

    def upsert_and_compact():
        try:
            table.upsert(spark.range(5, 5000))
            assert namespace.versions("t").newest().options.buckets == initial_buckets
            table.compact()
            assert namespace.versions("t").newest().options.buckets > initial_buckets
            table.upsert(spark.range(10).selectExpr("id", "'a new column' AS note"))
        finally:
            done.set()

    def poll_row_counts():
        session = spark.newSession()
        counts = []
        is_last = False
        while not is_last:
            is_last = done.is_set()
            counts.append(
                session.sql(f"SELECT count(*) FROM {namespace.name}.t").first()[0]
            )
        return counts

    _, counts = run_concurrently(spark, upsert_and_compact, poll_row_counts)
    assert set(counts) <= {10, 5000} and counts == sorted(counts) and counts[-1] == 5000


def test_compaction_drops_superseded_rows_and_preserves_metadata(spark, namespace):
    options = TableOptions("Prices.", {"quality": "silver"})
    namespace.overwrite(
        "t", make_prices_df(spark, ("A", 1.0), ("B", 2.0), ("C", 3.0)), options
    )
    table = KeyedTable(namespace, "t", "id")
    table.upsert(make_prices_df(spark, ("A", None), ("D", 4.0)))
    table.replace(
        make_prices_df(spark, ("B", 0.0), ("D", 0.0)),
        make_prices_df(spark, ("D", float("nan"))),
    )
    expected = [("A", None), ("C", 3.0), ("D", "NaN")]
    assert_same_rows(table.read(), expected)

    assert table.compact(retention=timedelta()) == []
    assert_same_rows(table.read(), expected)
    assert sum(get_file_row_counts(namespace.folder).values()) == 3
    assert namespace.properties("t")["quality"] == "silver"
    assert spark.catalog.getTable(namespace.qualified("t")).description == "Prices."


def test_upsert_matches_columns_by_name_and_adds_new_columns(spark, namespace):
    table = KeyedTable(namespace, "t", "id")
    table.upsert(make_prices_df(spark, ("A", 5.0), ("B", 6.0)))
    table.upsert(make_prices_df(spark, (7, "A"), columns="Amount int, ID string"))
    assert table.read().dtypes == [("id", "string"), ("amount", "double")]
    table.upsert(
        make_prices_df(
            spark, ("x", "C", 8.0), columns="note string, id string, amount double"
        )
    )
    assert_same_rows(
        table.read(), [("A", 7.0, None), ("B", 6.0, None), ("C", 8.0, "x")]
    )


def test_upsert_rejects_invalid_source_and_leaves_no_orphaned_files(spark, namespace):
    table = KeyedTable(namespace, "t", "id")
    table.upsert(make_prices_df(spark, ("A", 5.0)))
    files_before = get_file_row_counts(namespace.folder)
    with pytest.raises(MissingColumnError, match="amount"):
        table.upsert(
            make_prices_df(spark, ("A", 1.0), columns="id string, amuont double")
        )
    with pytest.raises(DuplicateKeyError, match="'B'"):
        table.upsert(make_prices_df(spark, ("A", 1.0), ("B", 2.0), ("B", 2.0)))
    namespace.recover()
    assert (
        collect_rows(table.read()) == [("A", 5.0)]
        and get_file_row_counts(namespace.folder) == files_before
    )


def test_upsert_never_matches_null_keys(spark, namespace):
    table = KeyedTable(namespace, "t", "id")
    for _ in range(2):
        table.upsert(make_prices_df(spark, (None, 1.0), (None, 2.0)))
    assert table.read().count() == 4


def test_adopted_table_accepts_upserts_and_original_is_preserved(spark, namespace):
    make_prices_df(spark, ("A", 1.0), ("B", 2.0)).write.saveAsTable(
        namespace.qualified("theirs")
    )
    spark.sql(
        f"ALTER TABLE {namespace.qualified('theirs')} SET TBLPROPERTIES (team = 'sales')"
    )
    assert [namespace.adopt("theirs", "absent") for _ in range(2)] == [["theirs"], []]
    assert namespace.read("theirs").count() == 2

    KeyedTable(namespace, "theirs", "id").upsert(
        make_prices_df(spark, ("B", 5.0), ("C", 6.0))
    )
    assert_same_rows(namespace.read("theirs"), [("A", 1.0), ("B", 5.0), ("C", 6.0)])
    assert_same_rows(namespace.read("theirs_original"), [("A", 1.0), ("B", 2.0)])
    assert namespace.properties("theirs")["team"] == "sales"


def test_interrupted_adoption_is_not_treated_as_missing_table(spark, namespace):
    make_prices_df(spark, ("A", 1.0)).write.saveAsTable(
        namespace.qualified("theirs_original")
    )
    table = KeyedTable(namespace, "theirs", "id")
    with pytest.raises(UnmanagedTableError):
        table.upsert(make_prices_df(spark, ("B", 2.0)))
    namespace.adopt("theirs")
    table.upsert(make_prices_df(spark, ("B", 2.0)))
    assert_same_rows(table.read(), [("A", 1.0), ("B", 2.0)])


def test_partition_overwrite_preserves_other_partitions(spark, namespace):
    table = PartitionedTable(namespace, "t", "day", "date")
    day1 = date(2026, 1, 1)
    day2 = date(2026, 1, 2)
    columns = "n int, day date"
    table.replace_partitions(
        create_small_dataframe(spark, [(1, day1), (2, day2), (3, None)], columns)
    )
    table.replace_partitions(create_small_dataframe(spark, [(4, day2)], columns))
    table.replace_partition(day1, create_small_dataframe(spark, [[5], [5]], "n int"))
    assert_same_rows(table.read(), [(5, day1), (5, day1), (4, day2), (3, None)])

    table.drop_partition(None)
    spark.sql(f"DROP TABLE {namespace.qualified('t')}")
    table.replace_partition(day1, create_small_dataframe(spark, [], "n int"))
    assert_same_rows(table.read(), [(4, day2)])


def test_scratch_space_uses_configured_checkpoint_dir(spark, checkpoint_dir):
    (checkpoint_dir / "not_ours").touch()
    materialized_df = materialize(spark.range(3))
    assert all(
        local(path).is_relative_to(checkpoint_dir)
        for path in materialized_df.inputFiles()
    )
    with scratch_folder(spark, "trial") as folder:
        assert folder.exists()
    assert not folder.exists()
    assert (checkpoint_dir / "not_ours").exists()


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    old_files = first_df.inputFiles()
    assert checkpointer.store(first_df.filter("id > 0")).count() == 2
    assert not any(local(path).exists() for path in old_files)


def test_session_defaults_respect_existing_config_and_reset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("example.chosen", "theirs")
    with session_defaults(session, {"example.chosen": "ours", "example.open": "ours"}):
        with session_defaults(session, {"example.open": "ours"}):
            assert session.conf.get("example.chosen") == "theirs"
        assert session.conf.get("example.open") == "ours"
    assert session.conf.get("example.chosen") == "theirs"
    assert session.conf.get("example.open", None) is None
