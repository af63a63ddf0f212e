"""Character-by-character JSON and CSV reference parsers for cross-checking the Spark jobs."""

import re
from contextlib import suppress
from typing import NamedTuple

from tillbook.schema import RAW_COLUMNS

_UNQUOTED_LITERAL = re.compile(
    r"true|false|null|NaN|-?Infinity|-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
)
_ESCAPES = dict(zip("\"'\\/bfnrt", "\"'\\/\b\f\n\r\t"))


class JsonValue(NamedTuple):
    kind: str
    text: str | None
    parts: dict | list | None = None


class JsonParser:
    """Recursive descent JSON parser.

    Each object at top level or in a top-level array is added to `records` as soon as it is parsed.
    """

    def __init__(self, content):
        self.text = content.removeprefix("\ufeff")
        self.at = 0
        self.records = []

    def peek(self):
        while self.text[self.at : self.at + 1] in (" ", "\t", "\r", "\n"):
            self.at += 1
        return self.text[self.at : self.at + 1]

    def expect(self, char):
        if self.peek() != char:
            raise ValueError(char)
        self.at += 1

    def value(self, open_brackets=""):
        first_char, start = self.peek(), self.at
        if first_char in ('"', "'"):
            return JsonValue("string", self.string())
        if first_char not in ("{", "["):
            literal = _UNQUOTED_LITERAL.match(self.text, start)
            if not literal or self.text[literal.end() : literal.end() + 1].isalnum():
                raise ValueError("value")
            self.at = literal.end()
            kind = {"true": "boolean", "false": "boolean", "null": "null"}.get(
                literal[0], "number"
            )
            return JsonValue(kind, None if kind == "null" else literal[0])

        self.at += 1
        closing_bracket = {"{": "}", "[": "]"}[first_char]
        members = []
        while self.peek() != closing_bracket:
            if members:
                self.expect(",")
            key = self.string() if first_char == "{" else None
            if first_char == "{":
                self.expect(":")
            members.append((key, self.value(open_brackets + first_char)))
        self.at += 1
        if first_char == "[":
            return JsonValue(
                "array", self.text[start : self.at], [item for _, item in members]
            )
        if open_brackets in ("", "["):
            self.records.append(dict(members))
        return JsonValue("object", self.text[start : self.at], dict(members))

    def string(self):
        quote, chars = self.peek(), []
        self.expect(quote if quote == "'" else '"')
        while (char := self.text[self.at : self.at + 1]) != quote:
            escape = re.compile(r"\\(u[0-9a-fA-F]{4}|[\"'\\/bfnrt])").match(
                self.text, self.at
            )
            if char < " " or char == "\\" and not escape:
                raise ValueError("string")
            if escape:
                char = _ESCAPES.get(escape[1]) or chr(int(escape[1][1:], 16))
            chars.append(char)
            self.at = escape.end() if escape else self.at + 1
        self.at += 1
        return "".join(chars).encode("utf-16", "surrogatepass").decode("utf-16")


def classify_json(content):
    """Return a file's parse status and the records that the bronze load reads from it."""
    parser = JsonParser(content)
    if not parser.peek():
        return "blank", []
    try:
        root = parser.value()
    except ValueError:
        return "broken", []
    if any(
        item.kind != "object"
        for item in (root.parts if root.kind == "array" else [root])
    ):
        return "broken", []
    if parser.peek():
        return "trailing_text", parser.records
    return "sound" if parser.records else "no_records", parser.records


def extract_raw_fields(record):
    return tuple(record[name].text if name in record else None for name in RAW_COLUMNS)


def json_rows(content):
    status, records = classify_json(content)
    return [
        extract_raw_fields(record)
        for record in ([{}] if status == "broken" else records)
    ]


def recover_json_rows(content):
    if classify_json(content)[0] not in ("broken", "trailing_text"):
        return []
    parser = JsonParser(content)
    with suppress(ValueError):
        while True:
            parser.value()
    return [extract_raw_fields(record) for record in parser.records]


def split_csv_lines(content):
    lines = re.split("\r\n|\r|\n", content.removeprefix("\ufeff"))
    return [line for line in lines if line.strip(" \t\v\f")]


def parse_csv_fields(line):
    fields, chars, in_quotes = [""], iter(line), False
    for char in chars:
        if in_quotes and char == "\\":
            escaped = next(chars, "")
            fields[-1] += escaped if escaped in '"\\' else char + escaped
        elif char == '"' and (in_quotes or not fields[-1]):
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
    return [field or None for field in fields]


def csv_rows(content):
    return [
        tuple((parse_csv_fields(line) + [None] * 8)[:8])
        for line in split_csv_lines(content)[1:]
    ]


def parse_csv_by_header(content):
    """Return each row's raw fields, matched by column name, followed by a standard-header flag."""
    header_line, *lines = split_csv_lines(content) or [""]
    header = parse_csv_fields(header_line.removeprefix("\ufeff"))
    columns = [(name or "").strip(" ").lower() for name in header]
    rows = []
    for line in lines:
        if parse_csv_fields(line.removeprefix("\ufeff")) != header:
            record = dict(
                reversed(
                    list(zip(columns, parse_csv_fields(line) + [None] * len(columns)))
                )
            )
            rows.append((*map(record.get, RAW_COLUMNS), columns == list(RAW_COLUMNS)))
    return rows
