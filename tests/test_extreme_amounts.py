"""Amounts far beyond any real price spoil no other figure. All are made up for the tests."""

import sys

import pytest

from tests.datasets import make_raw_df, raw_row, make_silver_df, silver_row
from tests.helpers import collect_rows
from tillbook.operators.summaries import category_revenue
from tillbook.quality.clipping import compute_amount_limits
from tillbook.quality.reconciliation import reconcile_feeds


def make_silver_from_amounts(spark, amounts):
    return make_silver_df(
        spark, *(silver_row(str(i), amount=amount) for i, amount in enumerate(amounts))
    )


def test_amount_superseded_by_card_number_keeps_cent_precision(spark):
    mistyped_row = raw_row(amount="4111111111111111", timestamp="2026-01-11")
    reconciliation_df = reconcile_feeds(
        make_raw_df(spark, raw_row(amount="10.01"), mistyped_row)
    )
    assert collect_rows(reconciliation_df, "superseded_amount", "upserted_amount") == [
        (10.01, 4111111111111111)
    ]


@pytest.mark.parametrize("amount", [1e307, sys.float_info.max])
def test_large_finite_amount_does_not_overflow_revenue(spark, amount):
    revenue = (
        category_revenue(make_silver_from_amounts(spark, [amount, 5.0]))
        .first()
        .total_revenue
    )
    assert revenue == pytest.approx(amount, rel=1e-15)


def test_extreme_outliers_are_clipped_iteratively(spark):
    limits_df = compute_amount_limits(
        make_silver_from_amounts(spark, [9.0, 11.0] * 20 + [1e200, sys.float_info.max])
    )
    assert collect_rows(limits_df) == [("Tea", 2, 40, 2, 9.0, 11.0, 10.0)]
