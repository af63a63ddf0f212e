"""Small test datasets. All data is synthetic, including the malformed files."""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.schema import RAW_COLUMNS

FEED_DATES = [date(2026, 2, 1), date(2026, 3, 1), date(2026, 4, 1)]

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_FILES_SCHEMA = pa.schema(
    [("file_id", pa.int64()), ("feed_date", pa.date32()), ("content", pa.string())]
)
SCHEMAS = {
    "raw_transactions": pa.schema(
        [*((name, pa.string()) for name in RAW_COLUMNS), ("feed_date", pa.date32())]
    ),
    "stored_silver": pa.schema(
        [
            ("transaction_id", pa.string()),
            ("event_timestamp", _UTC_TIMESTAMP),
            ("event_date", pa.date32()),
            ("customer_id", pa.int32()),
            ("region", pa.string()),
            ("amount", pa.float64()),
            ("quantity", pa.int32()),
            ("category", pa.string()),
            ("status", pa.string()),
            ("processed_at", _UTC_TIMESTAMP),
        ]
    ),
    "json_feed_files": _FILES_SCHEMA,
    "csv_feed_files": _FILES_SCHEMA,
}


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def raw_row(transaction_id="A", **fields):
    """Build a raw row from valid defaults, overridden by `fields`."""
    return {
        "transaction_id": transaction_id,
        "timestamp": "2026-01-10T08:00:00Z",
        "customer_id": "1",
        "region": "North",
        "amount": "10.00",
        "quantity": "1",
        "category": "Tea",
        "status": "settled",
        "feed_date": FEED_DATES[0],
        **fields,
    }


def silver_row(transaction_id="A", event_timestamp=utc_datetime(2025, 6, 1), **fields):
    """Build a silver row from valid defaults, overridden by `fields`."""
    return {
        "transaction_id": transaction_id,
        "event_timestamp": event_timestamp,
        "event_date": event_timestamp and event_timestamp.date(),
        "customer_id": 1,
        "region": "North",
        "amount": 10.0,
        "quantity": 1,
        "category": "Tea",
        "status": "settled",
        "processed_at": utc_datetime(2026, 1, 1),
        **fields,
    }


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), SCHEMAS[name])


def make_raw_df(spark, *rows):
    return spark.createDataFrame(arrow_table("raw_transactions", rows))


def make_silver_df(spark, *rows):
    return spark.createDataFrame(arrow_table("stored_silver", rows))


def make_file_rows(contents):
    return [
        {
            "file_id": file_id,
            "feed_date": FEED_DATES[file_id % len(FEED_DATES)],
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def make_files_df(spark, contents):
    return spark.createDataFrame(
        arrow_table("json_feed_files", make_file_rows(contents))
    )


def write_dataset(data_dir, **tables):
    """Write all four tables as Parquet, empty unless provided, and return the directory path."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


_EDGE_CASE_VALUES = {
    "transaction_id": [
        None,
        "",
        "  ",
        "\t",
        "\u00a0",
        " T1",
        "t1",
        "T1 ",
        "NULL",
        "T" * 500,
    ],
    "timestamp": [
        *(
            None,
            "",
            "soon",
            "10:15:30",
            "03/01/2026",
            "1767225600",
            "2026-02-30T00:00:00Z",
        ),
        *("2026", "2026-1-9 7", "2026-01-31T22:30:00-05:00", "2026-03-08 02:30:00"),
        *("1969-12-31T23:59:59.5Z", "2099-12-31", " 2026-01-20 09:00:00 Asia/Tokyo\n"),
        "1500-03-01T00:00:00Z",
    ],
    "customer_id": [
        None,
        "",
        "walk-in",
        " 2 ",
        "3.9",
        "007",
        "-.5",
        "1e2",
        "2147483648",
    ],
    "region": [
        *(None, "", "  ", " North ", "NORTH", "North\t"),
        *("C\u00f4te", "Co\u0302te", "\U0001f600"),
    ],
    "amount": [
        *(
            None,
            "",
            "tbd",
            "$5",
            "1,5",
            "-5",
            "-5",
            "-0.004",
            "-0.005",
            "-0.0",
            "1.005",
            "2.5e1",
        ),
        *("NaN", "Infinity", "-inf", "7d", "0x10p0"),
    ],
    "quantity": [None, "", "a few", "0", "-2.7", "2147483647"],
    "category": [
        *(None, "", " Tea", "tea", "Tea\u00a0"),
        *('Gauze 4" \\ wide, soft', "\uff5e", "x" * 3000),
    ],
    "status": [None, "", " OPEN ", "Settled", "LIVR\u00c9", "open\t"],
}

JSON_EDGE_CASES = [
    "",
    " \r\n\t",
    "[]",
    "[] x",
    "[{}]",
    "{}",
    "null",
    "7",
    '"text"',
    "[[]]",
    '[{"transaction_id": "J1"}, null]',
    '[{"transaction_id": "J1"}, 2, {"transaction_id": "J2"}]',
    '[{"transaction_id": "J1"} {"transaction_id": "J2"}]',
    '[{"transaction_id": "J1"},]',
    '[{"transaction_id": "J1", "amount": 01}]',
    '[{"transaction_id": "J1", "amount": 7.50}, {"transaction_id": "J2", "amou',
    '[{"transaction_id": "J1"}, {"transaction_id": "J2", "status": "open\n}]',
    '{"transaction_id": "J3", "amount": 1E2}\n{"transaction_id": "J4", "note": "} {"}\n',
    '[{"transaction_id": "J3"}]]',
    '[{"transaction_id": "J3"}], "end": 0',
    '[{"transaction_id": "J3"}][{"transaction_id": "J4", "amount": {"value": 1.10}}] 5 {"a": 1}',
    '\ufeff[{"transaction_id": "J5", "amount": 7.50, "region": "C\\u00f4te \\"x\\" \\\\"}]',
    "[{'transaction_id': 'J6', 'region': 'it\\'s \"so\"', 'amount': NaN, 'tags': ['a']}]",
    "{'transaction_id': 'J6', 'amount': {'a': 'b'}} {\"region\": \"it's\", 'status': 'a\\nb'}",
    '[{"transaction_id": "J7", "amount": -Infinity}, {"transaction_id": "J7", "amount": -0.0}]',
    '[{"transaction_id": "J8", "amount": -1, "amount": 2, "Amount": "3", "status": true}]',
    '[{"transaction_id": "J8", "transaction_id": null, "quantity": [1,  2.50], "empty": ""}]',
    '[{"transaction_id": 9, "big": 123456789012345678901234567890, "deep": {"a": 1, "a": {}}}]',
    '[{"_corrupt_record": "x", "a.b": 1, "": false, "big": 4, "ratio": 1.0}, {"ratio": 2}]',
    '[{"transaction_id": "J9", "amount": "\\"-Infinity\\u0022", "status": "\\\\"}]',
    '[{"transaction_id": "J9", "amount": -1e999}]',
]

_CSV_HEADER = ",".join(RAW_COLUMNS)
_CSV_LINE = "C1,2026-01-05,1,North,2.50,3,Tea,open"
CSV_EDGE_CASES = [
    "",
    "\n \n",
    _CSV_HEADER,
    f"\ufeff{_CSV_HEADER.upper()}\r\n{_CSV_LINE}\r\n \t\r\n{_CSV_LINE}",
    f"\n\n{_CSV_HEADER}\r{_CSV_LINE}\rC2,short\r{_CSV_LINE},surplus\r",
    f"{_CSV_HEADER}\n{_CSV_LINE}\n{_CSV_HEADER}\n\ufeff{_CSV_HEADER}\n{_CSV_HEADER.upper()}\n#C3,,,,,,,\n,,,,,,,\n",
    f'{_CSV_HEADER}\n"C4","","  "," North ","-1","1","Cold, Flu \\"4\\" \\\\",a\\b\n   ,x,,,-2\n',
    " Amount ,transaction_id,coupon,amount,,status\n5,C5,SAVE,6,,open\n-5,C6\n",
    f"{_CSV_LINE}\n{_CSV_LINE}\nC7,2026-01-06\n",
]


def make_edge_case_tables(seed):
    """Generate four tables of dirty data with frequent id, timestamp and value collisions."""
    rng = random.Random(seed)

    def make_timestamp(start):
        offset = timedelta(
            days=rng.choice([0, 7, 8, 20, 50, 70]), seconds=rng.choice([0, 300, 601])
        )
        return start + offset

    def make_raw_row():
        row = raw_row(
            rng.choice(["HOT", f"T{rng.randrange(40)}", f"T{rng.randrange(160)}"]),
            timestamp=make_timestamp(utc_datetime(2026, 1, 10)).isoformat(),
            customer_id=rng.choice("112"),
            region=rng.choice(["North", "South"]),
            amount=rng.choice(["10.00", "10.00", "0.1"]),
            category=rng.choice(["Tea", "Tea", "Soap"]),
            status=rng.choice(["open", "open", "settled", "voided"]),
            feed_date=rng.choice(FEED_DATES),
        )
        overrides = {
            name: rng.choice(values) for name, values in _EDGE_CASE_VALUES.items()
        }
        return row | {
            name: value for name, value in overrides.items() if rng.random() < 0.2
        }

    def make_silver_row(transaction_id):
        return silver_row(
            transaction_id,
            rng.choice(
                [
                    None,
                    utc_datetime(1969, 12, 31, 23),
                    *[make_timestamp(utc_datetime(2025, 10, 24))] * 10,
                ]
            ),
            customer_id=rng.choice([None, 1, 1, 1, rng.randrange(-3, 30)]),
            region=rng.choice(
                ["North", "North", "South", *_EDGE_CASE_VALUES["region"][:5]]
            ),
            amount=rng.choice(
                [*[10.0] * 9, None, math.nan, math.inf, -4.0, 0.0, 0.1, 0.0625, 1e3]
            ),
            quantity=rng.choice([*[1] * 6, None, 0, -2, 3]),
            category=rng.choice([*["Tea"] * 6, "Soap", *_EDGE_CASE_VALUES["category"]]),
            status=rng.choice([None, "open", "settled", "voided", "returned"]),
            processed_at=rng.choice(
                [
                    utc_datetime(2026, 1, 1),
                    utc_datetime(2026, 3, 1),
                    utc_datetime(2030, 1, 1),
                ]
            ),
        )

    def make_json_content():
        records = [
            {name: make_raw_row()[name] for name in RAW_COLUMNS}
            for _ in range(rng.randrange(1, 30))
        ]
        return json.dumps(
            records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    def make_csv_content():
        def quote_field(value):
            return (
                '"'
                + (value or "").replace("\\", "\\\\").replace('"', '\\"').strip("\n")
                + '"'
            )

        lines = [
            ",".join(quote_field(make_raw_row()[name]) for name in RAW_COLUMNS)
            for _ in range(20)
        ]
        return "\n".join([_CSV_HEADER, *lines])

    rows = [make_raw_row() for _ in range(700)]
    rows += [
        row | {"feed_date": rng.choice(FEED_DATES)} for row in rng.sample(rows, 150)
    ]
    return {
        "raw_transactions": rows,
        "stored_silver": [
            make_silver_row(key)
            for key in ["", " T1", *(f"T{n}" for n in range(0, 600, 2))]
        ],
        "json_feed_files": make_file_rows(
            [*JSON_EDGE_CASES, *(make_json_content() for _ in range(9))]
        ),
        "csv_feed_files": make_file_rows(
            [*CSV_EDGE_CASES, *(make_csv_content() for _ in range(9))]
        ),
    }
