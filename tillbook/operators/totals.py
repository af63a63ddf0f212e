"""Aggregates that support retraction, so changes can be applied without a full rescan.

Each sum is paired with a non-null count to distinguish a zero sum from an empty one. Outlier
amounts, such as a card number typed into the amount field, are summed separately. Otherwise they
would leave a rounding error in the total after being corrected.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import CENT, amount_cents, to_money
from tillbook.runtime import built_once

TOTAL_COLUMNS = (
    "transactions",
    "amounts",
    "money",
    "huge_amounts",
    "huge_money",
    "quantities",
    "units",
)

LARGE_CENTS_THRESHOLD = 1e11 * CENT


def to_signed_rows(changes_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each change's `new` and `old` structs into rows with a `sign` of 1 and -1."""
    signed_states = F.explode(F.create_map(F.lit(1), "new", F.lit(-1), "old")).alias(
        "sign", "state"
    )
    return (
        changes_df.select(*passthrough_cols, signed_states)
        .filter(F.col("state").isNotNull())
        .select(*passthrough_cols, "sign", "state.*")
    )


@built_once
def _signed_sums() -> list[Column]:
    cents = amount_cents()
    quantity = F.col("quantity")
    sign = F.col("sign").cast("long")
    is_outlier = F.abs(cents) >= LARGE_CENTS_THRESHOLD
    terms = {
        "transactions": F.lit(1),
        "amounts": F.when(cents.isNotNull(), 1),
        "money": F.when(~is_outlier, cents),
        "huge_amounts": F.when(is_outlier, 1),
        "huge_money": F.when(is_outlier, cents),
        "quantities": F.when(quantity.isNotNull(), 1),
        "units": quantity,
    }
    return [
        F.coalesce(F.sum(sign * terms[name]), F.lit(0)).alias(name)
        for name in TOTAL_COLUMNS
    ]


def signed_totals(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate transactions by group, weighting each row by its `sign`."""
    return df.groupBy(*group_cols).agg(*_signed_sums())


def merge_totals(totals_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial totals into one row per group."""
    return totals_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def revenue_from_totals(get_total: Callable[[str], Column] = F.col) -> Column:
    """Compute revenue from totals. `get_total` maps a total's name to its column expression."""
    outlier_cents = F.when(
        get_total("huge_amounts") > 0, get_total("huge_money")
    ).otherwise(0)
    return F.when(
        get_total("amounts") > 0, to_money(get_total("money") + outlier_cents)
    )


def units_from_totals(get_total: Callable[[str], Column] = F.col) -> Column:
    """Compute units sold from totals. `get_total` maps a total's name to its column expression."""
    return F.when(get_total("quantities") > 0, get_total("units"))
