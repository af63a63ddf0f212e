"""Order-independent sums of monetary amounts.

Amounts are summed as whole cents stored in doubles. This is exact up to 2**53 cents, beyond which a
double result cannot represent cents anyway, and it stays on Spark's fast path for primitive types.
Cents are scaled by 1/128. The scaling loses no precision and keeps the stored value smaller than
the amount, so even the largest finite amount does not overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.numbers import is_finite
from tillbook.runtime import built_once

CENT = 2.0**-7


def to_cents(amount: Column) -> Column:
    """Convert an amount to scaled cents, keeping fractional cents; null if it is not finite."""
    whole_cents = F.rint(amount * 100)
    cents = F.when(whole_cents / 100 == amount, whole_cents * CENT).otherwise(
        amount * (100 * CENT)
    )
    return F.when(is_finite(amount), cents)


def to_money(cents: Column) -> Column:
    """Convert scaled cents to an amount rounded to two decimal places."""
    return F.round(cents / (100 * CENT), 2)


@built_once
def amount_cents() -> Column:
    """Return the `amount` column in scaled cents."""
    return to_cents(F.col("amount"))


@built_once
def revenue() -> Column:
    """Return an aggregate that sums the finite values of `amount`; null if there are none."""
    return to_money(F.sum(amount_cents()))
