"""Row-level validation: rejection rules that flag invalid rows, and expectations rows must meet.

Rules are an ordered mapping from a name to a condition, given as a Column or a SQL expression.
"""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column | str]

REASON_SEPARATOR = "; "


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Each input row appears in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def _null_safe_conditions(rules: Rules) -> dict[str, Column]:
    """Coalesce null conditions to false, so every row matches either a rule or its negation."""
    return {
        name: F.coalesce(F.expr(rule) if isinstance(rule, str) else rule, F.lit(False))
        for name, rule in rules.items()
    }


def has_violation(rejection_rules: Rules) -> Column:
    """Return whether any rejection rule matches the row."""
    return reduce(
        operator.or_, _null_safe_conditions(rejection_rules).values(), F.lit(False)
    )


def error_reason(rejection_rules: Rules) -> Column:
    """Concatenate the names of matching rejection rules in rule order; empty if none match."""
    names = [
        F.when(condition, name)
        for name, condition in _null_safe_conditions(rejection_rules).items()
    ]
    return F.concat_ws(REASON_SEPARATOR, *names)


def violation_count(rejection_rules: Rules) -> Column:
    """Count the rejection rules that match the row."""
    return sum(
        (
            condition.cast("int")
            for condition in _null_safe_conditions(rejection_rules).values()
        ),
        F.lit(0),
    )


def split_by_violations(df: DataFrame, rejection_rules: Rules) -> ValidationResult:
    """Split rows into accepted and rejected, adding `error_reason` to the rejected rows."""
    is_invalid = has_violation(rejection_rules)
    return ValidationResult(
        accepted=df.filter(~is_invalid),
        rejected=df.filter(is_invalid).withColumn(
            "error_reason", error_reason(rejection_rules)
        ),
    )


def expect_or_drop(df: DataFrame, expectations: Rules) -> DataFrame:
    """Keep the rows that meet every expectation."""
    return df.filter(
        reduce(operator.and_, _null_safe_conditions(expectations).values(), F.lit(True))
    )


def expectation_counts_agg(expectations: Rules) -> Column:
    """Aggregate into an array of (expectation, passed_rows, failed_rows), for `agg` or `observe`.

    Every expectation is evaluated on every row, so a row may count as failed more than once.
    """
    return F.array(
        *(
            F.struct(F.lit(name), F.count_if(condition), F.count_if(~condition))
            for name, condition in _null_safe_conditions(expectations).items()
        )
    ).cast(
        "array<struct<expectation: string, passed_rows: bigint, failed_rows: bigint>>"
    )


def expectation_counts(df: DataFrame, expectations: Rules) -> DataFrame:
    """Return one row per expectation with its pass and fail counts, computed in a single scan."""
    return df.agg(expectation_counts_agg(expectations).alias("tally")).select(
        F.inline("tally")
    )
