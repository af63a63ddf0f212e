"""Shared helpers for operators built from column expressions."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of the host's locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions, so a value
    referenced in a lambda would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing any with the same name.

    The struct is passed through a generator (`explode`), so Spark evaluates it once per row instead
    of inlining its expression into every downstream filter and projection.
    """
    temp_col = f"record_{uuid.uuid4().hex}"
    exploded = df.select("*", F.explode(F.array(struct)).alias(temp_col))
    field_names = exploded.schema[temp_col].dataType.names
    return exploded.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def interleave(parts: Column, separators: Column) -> Column:
    """Concatenate `parts[0] separators[0] parts[1] ...` to reassemble a split string."""
    return F.concat_ws(
        "", F.zip_with(parts, separators, lambda part, sep: F.concat_ws("", part, sep))
    )
