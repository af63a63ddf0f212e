"""Tests for the CLI, run against the shared test SparkSession."""

import json

import pytest

from tests.datasets import make_silver_df, silver_row
from tests.helpers import QUERIES, local, collect_rows
from tillbook.cli import main
from tillbook.schema import RAW_COLUMNS

RECORDS = [
    {
        "transaction_id": "A",
        "amount": 5,
        "quantity": 2,
        "category": "Tea",
        "region": "North",
    },
    {
        "transaction_id": "B",
        "amount": 900,
        "quantity": 1,
        "category": "Soap",
        "region": "North",
    },
    {"transaction_id": "C", "amount": -1},
]


@pytest.fixture
def command(spark, namespace, capsys):
    """Return a function that runs a CLI command in the test's namespace and returns its stdout."""

    def run_command(*args):
        main([*map(str, args), "--namespace", namespace.name])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path):
    partition_dir = tmp_path / "feed_date=2026-02-01"
    partition_dir.mkdir()
    (partition_dir / "1.json").write_text(json.dumps(RECORDS))
    return tmp_path


def test_stages_run_individually(command, landing):
    assert "location" in json.loads(command("setup"))
    assert json.loads(command("bronze", "--source", landing)) == {"bronze_rows": 3}
    assert json.loads(command("silver")) == {"error_rows": 1, "silver_rows": 2}
    assert json.loads(command("gold")) == {"revenue_categories": 2, "regions": 1}
    report = command("report")
    assert report.index("Soap") < report.index("Tea") < report.index("negative_amount")

    assert not command("superseded", "--retention-hours", 0)
    command("gold")
    assert not command("superseded")
    assert len(command("superseded", "--retention-hours", 0).splitlines()) == 1


def test_existing_table_supports_adopt_run_replay_and_compact(
    spark, command, namespace, landing
):
    make_silver_df(spark, silver_row("Z")).write.saveAsTable(
        namespace.qualified("facts")
    )
    table_args = "--silver-table", "facts"
    assert json.loads(command("adopt", *table_args)) == {"adopted": ["facts"]}
    assert (
        json.loads(command("run", "--source", landing, *table_args))["silver_rows"] == 3
    )
    assert json.loads(command("replay", "--repair", "amount='1'", *table_args)) == {
        "insert": 1
    }

    (expired_path,) = json.loads(
        command("compact", "--retention-hours", 0, *table_args)
    )["expired"]
    assert local(expired_path).exists()
    silver_rows = collect_rows(namespace.read("facts"), "transaction_id", "amount")
    assert sorted(silver_rows) == [("A", 5), ("B", 900), ("C", 1), ("Z", 10)]


def test_run_accepts_reader_options_and_custom_reject_rules(
    command, namespace, tmp_path
):
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, RECORDS)))
    rule = "too_large=try_cast(amount AS DOUBLE) >= 500"
    stdout = command(
        "run", "--source", tmp_path, "--option", "multiLine=false", "--reject", rule
    )
    assert list(json.loads(stdout).values()) == [3, 2, 1, 1, 1]
    reasons = dict(
        collect_rows(
            namespace.read("errors_transactions"), "transaction_id", "error_reason"
        )
    )
    assert reasons == {"B": "too_large", "C": "negative_amount"}


def test_refresh_accepts_custom_expectations(command, namespace, landing):
    stdout = command("refresh", "--source", landing, "--expect", "modest=amount < 500")
    assert json.loads(stdout)["silver_rows"] == 1
    assert ("modest", 2, 1) in collect_rows(namespace.read("expectation_results"))


def test_streaming_and_batch_runs_can_be_interleaved(
    command, namespace, landing, tmp_path_factory
):
    command("run", "--source", landing)
    source_dir = tmp_path_factory.mktemp("inbox")
    for feed_count, amount in ((1, 6), (2, 7)):
        partition_dir = source_dir / f"feed_date=2026-03-0{feed_count}"
        partition_dir.mkdir()
        (partition_dir / "sales.csv").write_text(
            f"{','.join(RAW_COLUMNS)}\nA,,,,{amount}\nD,,,,-1\n"
        )
        command("stream", "silver", "--source", source_dir, "--format", "csv")
        silver_rows = collect_rows(
            namespace.read("silver_transactions"), "transaction_id", "amount"
        )
        assert sorted(silver_rows) == [("A", amount), ("B", 900)]
        assert (
            collect_rows(namespace.read("errors_stream"), "transaction_id")
            == [("D",)] * feed_count
        )
    assert collect_rows(namespace.read("errors_transactions"), "transaction_id") == [
        ("C",)
    ]
    command("run", "--source", landing)
    assert ("A", 5) in collect_rows(
        namespace.read("silver_transactions"), "transaction_id", "amount"
    )


def test_lists_queries_and_writes_query_output(spark, small_data, tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(
        [
            "query",
            "expectation_metrics",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
