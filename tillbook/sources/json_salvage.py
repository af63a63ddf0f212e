"""Recover complete records from corrupt JSON files that the bronze load cannot fully read.

Spark's parser is all-or-nothing for each value, so the few corrupt files are scanned in Python.
"""

import json
import re
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.functions.text import strip_byte_order_mark
from tillbook.schema import RAW_COLUMNS
from tillbook.sources.json_files import CORRUPT_VERDICTS, STRING_LITERAL, with_verdict

# Serialize the scanner with the task closure, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORD_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("position", pa.int32()),
        *((c, pa.string()) for c in RAW_COLUMNS),
    ]
)
_RECORDS_PER_BATCH = 10_000
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")


def salvage_records(files_df: DataFrame) -> DataFrame:
    """Recover records from corrupt files up to the first syntax error, numbered by `position`.

    `files_df` has `file_id` and `content` columns. A record is an object at the top level or
    directly inside a top-level array.
    """
    corrupt_df = with_verdict(files_df).where(F.col("verdict").isin(*CORRUPT_VERDICTS))
    content_df = corrupt_df.select(
        "file_id", strip_byte_order_mark(F.col("content")).alias("content")
    )
    return content_df.mapInArrow(_salvage_batches, from_arrow_schema(_RECORD_SCHEMA))


def _salvage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {**record, "file_id": file_id.as_py(), "position": position}
        for batch in batches
        for file_id, content in zip(*batch.columns)
        for position, record in enumerate(
            _JsonScanner(content.as_py()).records(), start=1
        )
    )
    while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)


class _JsonScanner:
    """Scans arrays and records incrementally, delegating each value to Python's JSON decoder."""

    def __init__(self, text: str) -> None:
        self.text = text
        # The decoder does not support single quotes, so it reads a same-length copy without them.
        self.standard = (
            re.sub(STRING_LITERAL, _mask_string_literal, text) if "'" in text else text
        )
        self.decoder = json.JSONDecoder()
        self.at = 0

    def records(self) -> Iterator[dict[str, str | None]]:
        try:
            while True:
                in_array = self._take("[")
                for _ in self._items("]") if in_array else [None]:
                    if self._take("{"):
                        yield dict(self._field() for _ in self._items("}"))
                    else:
                        self._source()
        except (ValueError, RecursionError):
            return

    def _items(self, closing_token: str) -> Iterator[None]:
        """Yield once before each item of an array or object, then consume the closing token."""
        if self._take(closing_token):
            return
        yield
        while self._take(","):
            yield
        if not self._take(closing_token):
            raise ValueError(f"expected {closing_token}")

    def _field(self) -> tuple[str, str | None]:
        name = self._source()
        if name[0] not in "\"'" or not self._take(":"):
            raise ValueError("expected a field name")
        return _as_text(name), _as_text(self._source())

    def _source(self) -> str:
        """Consume one value and return its raw source text."""
        start = _WHITESPACE_PATTERN.match(self.standard, self.at).end()
        _, self.at = self.decoder.raw_decode(self.standard, start)
        return self.text[start : self.at]

    def _take(self, token: str) -> bool:
        self.at = _WHITESPACE_PATTERN.match(self.standard, self.at).end()
        matched = self.standard.startswith(token, self.at)
        self.at += matched
        return matched


def _mask_string_literal(literal: re.Match) -> str:
    return '"' + literal[0][1:-1].replace("'", "/").replace('"', "/") + '"'


def _as_text(raw_value: str) -> str | None:
    """Unquote and unescape a JSON string. Return None for null, and other values unchanged."""
    if raw_value[0] not in "\"'":
        return None if raw_value == "null" else raw_value
    body = raw_value[1:-1]
    if "\\" not in body:
        return body
    body = re.sub(
        r'\\.|"', lambda match: {'"': '\\"', "\\'": "'"}.get(match[0], match[0]), body
    )
    # An escape sequence can produce an unpaired surrogate, which UTF-8 cannot encode.
    return json.loads(f'"{body}"').encode(errors="replace").decode()
