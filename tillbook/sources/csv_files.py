"""Parse CSV files by header name, unlike the bronze load, which maps columns by position.

Every function takes one row per file, with a `file_id` and the file's text in `content`. Line
splitting and quoting match the bronze load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.csv import parse_csv_fields, field_at
from tillbook.functions.text import BYTE_ORDER_MARK, strip_byte_order_mark
from tillbook.schema import RAW_COLUMNS

_LINE_PATTERN = r"(?<![^\r\n])[ \t\x0b\f]*+\S[^\r\n]*+"


def check_headers(files_df: DataFrame) -> DataFrame:
    """Return each file's `header` as an array, and whether it is standard. Skips blank files."""
    headers_df = _with_header(files_df).filter(F.col("header_line") != "")
    return headers_df.select("file_id", "header", "header_standard")


def parse_rows_by_header(files_df: DataFrame) -> DataFrame:
    """Parse each line into the raw fields, mapping columns by header name.

    Columns missing from the header or the line are null, unknown columns are ignored, and repeated
    header lines are dropped. `header_standard` indicates whether positional parsing would work too.

    Lines are rebalanced across tasks, so that one large file does not cause skew.
    """
    line, fields = F.col("line"), F.col("fields")
    lines_df = _explode_lines(files_df).hint("rebalance")
    # The generator blocks pushdown of the filter below, which would parse each line twice.
    parsed_df = lines_df.withColumn(
        "fields", F.explode(F.array(parse_csv_fields(line)))
    )
    # In concatenated files, a repeated header can start with its own byte order mark.
    fields_without_bom = F.when(
        line.startswith(BYTE_ORDER_MARK), parse_csv_fields(strip_byte_order_mark(line))
    )
    is_header = F.coalesce(fields_without_bom, fields) == F.col("header")
    raw_cols = (
        field_at(fields, F.get("places", i)).alias(c) for i, c in enumerate(RAW_COLUMNS)
    )
    return parsed_df.filter(~is_header).select("file_id", *raw_cols, "header_standard")


def _explode_lines(files_df: DataFrame) -> DataFrame:
    line = F.explode(F.regexp_extract_all("text", F.lit(_LINE_PATTERN), 0)).alias(
        "line"
    )
    return _with_header(files_df).select(
        "file_id", "header", "places", "header_standard", line
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    """Add `header`, and `places`: each raw field's zero-based header index, or -1 if missing."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = "abcdefghijklmnopqrstuvwxyz"
    normalized_names = F.transform(
        "header", lambda name: F.translate(F.trim(name), upper, lower)
    )
    field_indexes = [
        (F.array_position("names", name) - 1).cast("int") for name in RAW_COLUMNS
    ]
    return (
        files_df.withColumn("text", strip_byte_order_mark(F.col("content")))
        .withColumn("header_line", F.regexp_extract("text", _LINE_PATTERN, 0))
        .withColumn(
            "header", parse_csv_fields(strip_byte_order_mark(F.col("header_line")))
        )
        .withColumn("names", normalized_names)
        .withColumn("places", F.array(*field_indexes))
        .withColumn("header_standard", F.col("names") == F.lit(list(RAW_COLUMNS)))
    )
