"""Parsing of CSV lines with any number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'


def parse_csv_fields(line: Column) -> Column:
    """Split a line into fields. Quoted fields may contain commas and are unquoted and unescaped."""

    def unquote(field: Column) -> Column:
        content = F.substr(field, F.lit(2), F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        return F.when(
            is_quoted, F.regexp_replace(content, r'\\(["\\])', "$1")
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    when_quoted = F.when(line.contains('"'), F.transform(raw_fields, unquote))
    return when_quoted.otherwise(F.split(line, ","))


def field_at(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is missing or empty."""
    return F.nullif(F.get(fields, index), F.lit(""))
