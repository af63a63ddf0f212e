"""Tests that the JSON and CSV jobs match plain Python reference readers on the same files."""

import json
import random
import re
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import plain_readers as plain
from tests.datasets import SCHEMAS, make_file_rows, make_files_df, write_dataset
from tests.helpers import QUERIES, run_sql_with_ctes, assert_same_rows, collect_rows
from tillbook.plans.mixed_formats import ingest_formats
from tillbook.schema import ERRORS, KEY, RAW_COLUMNS, TYPED_COLUMNS
from tillbook.sources import inspection
from tillbook.sources.feeds import read_feed
from tillbook.sources.json_files import preview_rows

RUN_TIME = datetime(2026, 7, 2)
READERS = {"json": plain.json_rows, "csv": plain.csv_rows}


@pytest.fixture(scope="module")
def mangled_data(tmp_path_factory):
    """Write a dataset of synthetic JSON files, each deliberately corrupted at one random offset."""
    rng = random.Random(5)
    records = [
        {
            "transaction_id": "A",
            "amount": -1.5,
            "tags": [1, {"a": None}],
            "status": 'a"\\}',
        },
        {"transaction_id": "B", "amount": {"value": 2}, "gift": True, "status": "open"},
    ]
    valid_contents = [
        json.dumps(records),
        json.dumps(records, indent=1),
        json.dumps(records[1], indent=1),
    ]
    valid_contents.append("\n".join(map(json.dumps, records)))

    def corrupt(text):
        offset = rng.randrange(len(text))
        tail = rng.choice(
            ["", text[offset + 1 :], rng.choice("\"'\\,:{}[] \nx0") + text[offset:]]
        )
        return text[:offset] + tail

    files = make_file_rows(corrupt(rng.choice(valid_contents)) for _ in range(600))
    return write_dataset(tmp_path_factory.mktemp("mangled"), json_feed_files=files)


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_data", "awkward_data", "mangled_data"])
def json_dir(request):
    return request.getfixturevalue(request.param)


def read_feed_file_rows(data_dir, file_format):
    table = pq.read_table(f"{data_dir}/{file_format}_feed_files.parquet")
    return collect_rows(table, "file_id", "feed_date", "content")


def build_archive_table(data_dir, *formats):
    """Parse the feed files into an archive table, adding each row's source format and file ID."""
    schema = pa.schema(
        [
            *SCHEMAS["raw_transactions"],
            ("source_format", pa.string()),
            ("file_id", pa.int64()),
        ]
    )
    rows = [
        dict(zip(schema.names, (*row, feed_date, file_format, file_id)))
        for file_format in formats
        for file_id, feed_date, content in read_feed_file_rows(data_dir, file_format)
        for row in READERS[file_format](content)
    ]
    return pa.Table.from_pylist(rows, schema)


def test_bronze_contains_all_json_rows(spark, json_dir):
    expected = [
        (*row, RUN_TIME)
        for row in collect_rows(build_archive_table(json_dir, "json"), *RAW_COLUMNS)
    ]
    assert_same_rows(QUERIES["bronze_snapshot_json"](spark, json_dir), expected)


def test_bronze_contains_all_csv_rows(spark, data_dir):
    expected = [
        (*row, RUN_TIME)
        for row in collect_rows(build_archive_table(data_dir, "csv"), *RAW_COLUMNS)
    ]
    assert_same_rows(QUERIES["bronze_snapshot_csv"](spark, data_dir), expected)


def test_bronze_stream_ingests_each_file_exactly_once(spark, data_dir):
    expected = collect_rows(
        build_archive_table(data_dir, "json"), "file_id", "feed_date", *RAW_COLUMNS
    )
    assert_same_rows(QUERIES["stream_bronze_ingest"](spark, data_dir), expected)


def test_json_batch_runs_log_metrics(spark, data_dir):
    expected_sql = """
        SELECT * FROM (
            SELECT feed_date, count(*), count(*) FILTER (error_reason <> '') AS errors
            FROM typed_rows GROUP BY ALL
        ) JOIN (
            SELECT
                as_of AS feed_date, count(*) AS silver, count(DISTINCT [category]),
                count(DISTINCT [region]), round(sum(money), 2)::DOUBLE, sum(quantity)::BIGINT
            FROM silver_by_feed GROUP BY as_of
        ) USING (feed_date)
    """
    expected = run_sql_with_ctes(
        expected_sql, data_dir, raw_transactions=build_archive_table(data_dir, "json")
    )
    assert_same_rows(QUERIES["batch_run_json"](spark, data_dir), expected)


def test_csv_batch_runs_build_gold_from_full_silver_table(spark, data_dir):
    expected_sql = """
        SELECT * EXCLUDE (feed_date) FROM gold_by_feed QUALIFY feed_date = max(feed_date) OVER ()
    """
    expected = run_sql_with_ctes(
        expected_sql, data_dir, raw_transactions=build_archive_table(data_dir, "csv")
    )
    assert_same_rows(QUERIES["batch_run_csv"](spark, data_dir), expected)


def test_full_refresh_builds_gold_from_source_files_only(spark, data_dir):
    expected_sql = """
        WITH kept AS (FROM latest_rows WHERE NOT id_is_missing AND (amount < 0) IS NOT TRUE)
        SELECT 'revenue_by_category', category, round(sum(money), 2)::DOUBLE, NULL, count(*)
        FROM kept GROUP BY category
        UNION ALL
        SELECT 'units_by_region', region, NULL, sum(quantity)::BIGINT, count(*)
        FROM kept GROUP BY region
    """
    expected = run_sql_with_ctes(
        expected_sql, data_dir, raw_transactions=build_archive_table(data_dir, "json")
    )
    assert_same_rows(QUERIES["full_refresh_run"](spark, data_dir), expected)


def test_mixed_format_lineage_points_to_first_file_with_latest_version(spark, data_dir):
    expected_sql = f"""
        SELECT {", ".join(TYPED_COLUMNS)}, raw.source_format, raw.file_id
        FROM parsed_rows WHERE error_reason = ''
        QUALIFY 1 = row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY
                event_timestamp DESC, amount DESC, quantity DESC, customer_id DESC, region DESC,
                category DESC, status DESC, raw.source_format, raw.file_id
        )
    """
    expected = run_sql_with_ctes(
        expected_sql,
        data_dir,
        raw_transactions=build_archive_table(data_dir, "json", "csv"),
    )
    assert_same_rows(QUERIES["mixed_format_ingest"](spark, data_dir), expected)


def test_quarantine_review_lists_rejected_csv_rows(spark, data_dir):
    expected_sql = """
        SELECT transaction_id, raw.amount, error_reason, TIMESTAMP '2026-07-02'
        FROM parsed_rows WHERE error_reason <> ''
    """
    expected = run_sql_with_ctes(
        expected_sql, data_dir, raw_transactions=build_archive_table(data_dir, "csv")
    )
    assert_same_rows(QUERIES["quarantine_review"](spark, data_dir), expected)


def test_csv_columns_are_mapped_by_header(spark, data_dir):
    expected = [
        (file_id, *row)
        for file_id, _, content in read_feed_file_rows(data_dir, "csv")
        for row in plain.parse_csv_by_header(content)
    ]
    assert_same_rows(QUERIES["csv_load_by_header"](spark, data_dir), expected)


def test_audit_classifies_every_file(spark, json_dir):
    error_counts_sql = "SELECT raw.file_id, count(*) FROM parsed_rows WHERE error_reason <> '' GROUP BY 1"
    archive = build_archive_table(json_dir, "json")
    error_counts = dict(
        collect_rows(
            run_sql_with_ctes(error_counts_sql, json_dir, raw_transactions=archive)
        )
    )
    expected = [
        (
            file_id,
            feed_date,
            plain.classify_json(content)[0],
            len(content.encode()),
            len(plain.json_rows(content)),
            error_counts.get(file_id, 0),
        )
        for file_id, feed_date, content in read_feed_file_rows(json_dir, "json")
    ]
    assert_same_rows(QUERIES["json_file_audit"](spark, json_dir), expected)


def test_salvage_recovers_records_up_to_first_error(spark, json_dir):
    expected = [
        (file_id, position, *row)
        for file_id, _, content in read_feed_file_rows(json_dir, "json")
        for position, row in enumerate(plain.recover_json_rows(content), start=1)
    ]
    assert expected
    assert_same_rows(QUERIES["json_salvage"](spark, json_dir), expected)


def test_schema_drift_counts_json_types_per_field(spark, json_dir):
    counts = Counter(
        (feed_date, name, record[name].kind if name in record else "absent")
        for _, feed_date, content in read_feed_file_rows(json_dir, "json")
        for record in plain.classify_json(content)[1]
        for name in {*record, *RAW_COLUMNS}
    )
    expected = [
        (
            *key,
            count,
            key[1] in RAW_COLUMNS,
            min(k[0] for k in counts if k[1:] == key[1:]),
        )
        for key, count in counts.items()
    ]
    assert_same_rows(QUERIES["json_schema_drift"](spark, json_dir), expected)


def test_schema_inference_finds_common_type_per_field(spark, json_dir):
    values_by_field = defaultdict(list)
    for _, _, content in read_feed_file_rows(json_dir, "json"):
        for record in plain.classify_json(content)[1]:
            for name, value in record.items():
                values_by_field[name] += [value] if value.text else []

    def infer_type(values):
        json_types = "/".join({value.kind for value in values})
        if json_types != "number":
            return {"boolean": "boolean", "object": "struct", "array": "array"}.get(
                json_types, "string"
            )
        if not all(re.fullmatch(r"-?\d+", value.text) for value in values):
            return "double"
        return (
            "bigint"
            if all(-(2**63) <= int(v.text) < 2**63 for v in values)
            else "decimal"
        )

    expected = [
        (name, infer_type(values), len(values))
        for name, values in values_by_field.items()
    ]
    assert_same_rows(QUERIES["scan_json_inferred"](spark, json_dir), expected)


def test_malformed_csv_lines_load_without_errors_or_dropped_rows(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    lines = [
        " \t",
        "header",
        "A,t,c,r,1,2,k,s" + "," * 21_000,
        "\x1a",
        "\x0b\x0c",
        '"B,\\"b",,"x"',
    ]
    (tmp_path / "1.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "2.csv").write_bytes(b"\x1a\rheader\nC")
    rows = [tuple("Atcr12ks"), ("\x1a",), ('B,"b', None, "x"), ("header",), ("C",)]
    expected = [row + (None,) * (8 - len(row)) for row in rows]
    assert_same_rows(read_feed(spark, str(tmp_path), "csv"), expected)


def test_csv_split_across_partitions_drops_only_header(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    (tmp_path / "1.csv").write_text("\n".join(map(str, ["header", *range(2000)])))
    df = read_feed(session, str(tmp_path), "csv").selectExpr(
        KEY, "spark_partition_id()"
    )
    ids, partition_ids = zip(*collect_rows(df))
    assert sorted(map(int, ids)) == list(range(2000)) and len(set(partition_ids)) > 3


def test_corrupt_json_files_are_quarantined_in_full(spark, namespace):
    # The second and third files are deliberately corrupt.
    contents = [
        '[{"amount": 1}]',
        '[{"amount": 1}',
        '{"amount": 1}\n{"amount": 2}',
        "[]",
        " ",
    ]
    inspection.audit_and_quarantine_files(namespace, make_files_df(spark, contents))
    quarantined_df = namespace.read(inspection.QUARANTINED_FILES).select(
        "file_id", "content", "verdict"
    )
    assert_same_rows(
        quarantined_df, [(1, contents[1], "broken"), (2, contents[2], "trailing_text")]
    )


def test_mismatched_csv_headers_are_recorded(spark, namespace):
    contents = [",".join(RAW_COLUMNS).upper() + "\nA", "amount,transaction_id\n1,A", ""]
    inspection.record_deviating_headers(namespace, make_files_df(spark, contents))
    assert collect_rows(namespace.read(inspection.DEVIATING_HEADERS)) == [
        (1, ("amount", KEY))
    ]


def test_mixed_format_errors_include_source_file(namespace, tmp_path):
    contents = {
        "json": '[{"transaction_id": "A"}, {"amount": 1}]',
        "csv": "header\nB,,,,-2\nC",
    }
    for file_id, (file_format, content) in enumerate(contents.items()):
        (tmp_path / file_format).mkdir()
        (tmp_path / file_format / f"{file_id}.{file_format}").write_text(content)
    ingest_formats(namespace, {name: str(tmp_path / name) for name in contents})
    assert_same_rows(
        namespace.read(ERRORS).select(KEY, "source_format", "file_id", "error_reason"),
        [
            (None, "json", 0, "missing_transaction_id"),
            ("B", "csv", 1, "negative_amount"),
        ],
    )


def test_preview_infers_typed_column_per_field(spark):
    records = [
        {
            "n": 1,
            "N": "x",
            "price": 2,
            "gift": True,
            "tags": [1, None],
            "a.b": {"c": 1, "d": None},
        },
        {"n": "", "price": 2.5, "mixed": [1], "empty": {}, "huge": 10**20},
    ]
    contents = [
        json.dumps(records),
        '{"mixed": "y", "nothing": null}',
        '[{"broken": 1}',
    ]
    preview_df = preview_rows(make_files_df(spark, contents))
    assert dict(preview_df.dtypes) == {
        "N": "string",
        "a.b": "struct<c:bigint,d:string>",
        "empty": "string",
        "gift": "boolean",
        "huge": "decimal(38,0)",
        "mixed": "string",
        "n_": "bigint",
        "nothing": "string",
        "price": "double",
        "tags": "array<bigint>",
    }
    assert collect_rows(preview_df) == [
        ("x", {"c": 1, "d": None}, None, True, None, None, 1, None, 2.0, (1, None)),
        (None, None, "{}", None, 10**20, "[1]", None, None, 2.5, None),
        (None, None, None, None, None, "y", None, None, None, None),
    ]
    with pytest.raises(ValueError, match="over 3 fields"):
        preview_rows(make_files_df(spark, contents), max_fields=3)


def test_preview_includes_every_record(spark, json_dir):
    contents = [content for _, _, content in read_feed_file_rows(json_dir, "json")]
    records = [
        record for content in contents for record in plain.classify_json(content)[1]
    ]
    preview = QUERIES["json_preview_rows"](spark, json_dir).toArrow()
    assert preview.shape == (
        len(records),
        len({name for record in records for name in record}),
    )
