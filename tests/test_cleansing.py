"""Tests for validation, deduplication, merges and aggregations, with targeted rows per rule."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.datasets import make_raw_df, raw_row, make_silver_df, silver_row
from tests.helpers import assert_same_rows, collect_rows
from tillbook.operators.cleanse import (
    deduplicate_then_validate,
    validate_then_deduplicate,
)
from tillbook.operators.compare import count_row_differences
from tillbook.operators.dedup import latest_per_key, latest_with_count
from tillbook.operators.gate import filter_rejected_rows, filter_valid_rows
from tillbook.operators.merge import merge_by_key, compute_merge_changes, upsert_by_key
from tillbook.operators.rules import (
    expect_or_drop,
    expectation_counts,
    split_by_violations,
)
from tillbook.operators.summaries import category_revenue, rank_summary, region_units
from tillbook.runtime import create_small_dataframe
from tillbook.schema import KEY

EARLIER = "2026-01-01T00:00:00Z"
LATER = "2026-01-02T00:00:00Z"

colliding_rows = st.lists(
    st.builds(
        raw_row,
        st.sampled_from([None, " ", "A", " A", "B"]),
        timestamp=st.sampled_from([None, EARLIER, LATER, "2026-01-02T01:00:00+01:00"]),
        amount=st.sampled_from([None, "-1", "-0.004", "5", "9", "NaN"]),
        category=st.sampled_from([None, "Tea", "Soap"]),
    ),
    max_size=25,
)


def test_validation_lists_all_error_reasons_in_order(spark):
    raw_df = make_raw_df(
        spark,
        raw_row(None),
        raw_row("  ", amount="-1"),
        raw_row("B", amount="-0.004"),
        raw_row("\t", amount="junk", timestamp="junk", quantity="-1"),
    )
    assert collect_rows(
        filter_rejected_rows(raw_df), KEY, "amount", "error_reason"
    ) == [
        (None, "10.00", "missing_transaction_id"),
        ("  ", "-1", "missing_transaction_id; negative_amount"),
        ("B", "-0.004", "negative_amount"),
    ]
    assert collect_rows(filter_valid_rows(raw_df), KEY) == [("\t",)]


def test_null_condition_is_not_a_violation_but_fails_expectations(spark):
    df = create_small_dataframe(spark, [[1], [5], [None]], "n int")
    valid_df, rejected_df = split_by_violations(df, {"large": "n > 3"})
    assert (collect_rows(valid_df), collect_rows(rejected_df)) == (
        [(1,), (None,)],
        [(5, "large")],
    )
    expectations = {"small": "n < 3", "positive": "n > 0"}
    assert collect_rows(expect_or_drop(df, expectations)) == [(1,)]
    assert collect_rows(expectation_counts(df, expectations)) == [
        ("small", 1, 2),
        ("positive", 2, 1),
    ]


@pytest.mark.parametrize(
    "winner, loser",
    [
        ({"timestamp": LATER, "amount": "1"}, {"timestamp": EARLIER, "amount": "9"}),
        ({"timestamp": EARLIER}, {"timestamp": "junk"}),
        ({"amount": "9", "quantity": "1"}, {"amount": "5", "quantity": "2"}),
        ({"amount": "NaN"}, {"amount": "Infinity"}),
        ({"amount": "0"}, {"amount": None}),
        ({"region": "\U0001f600"}, {"region": "\uff5e"}),
    ],
)
def test_deduplication_orders_by_timestamp_then_tiebreakers(spark, winner, loser):
    raw_df = make_raw_df(spark, raw_row(**loser), raw_row(**winner), raw_row(**loser))
    assert collect_rows(validate_then_deduplicate(raw_df)) == collect_rows(
        validate_then_deduplicate(make_raw_df(spark, raw_row(**winner)))
    )


def test_validation_and_deduplication_order_matters_for_negative_amounts(spark):
    raw_df = make_raw_df(
        spark,
        raw_row("A", timestamp=EARLIER, amount="5"),
        raw_row("A", timestamp=LATER, amount="-5"),
        raw_row("B", amount="-0.004"),
    )
    assert collect_rows(validate_then_deduplicate(raw_df), KEY, "amount") == [("A", 5)]
    assert collect_rows(deduplicate_then_validate(raw_df), KEY, "amount") == [("B", 0)]


def test_null_keys_form_one_group(spark):
    df = create_small_dataframe(
        spark, [(None, 1), (None, 2), ("", 1), ("", 1)], "key string, n int"
    )
    assert_same_rows(latest_per_key(df, ["key"], ["n"]), [(None, 2), ("", 1)])
    assert_same_rows(
        latest_with_count(df, ["key"], ["n"], "rows"), [(None, 2, 2), ("", 1, 2)]
    )


@settings(max_examples=6, deadline=None, database=None)
@given(colliding_rows)
def test_cleansing_accounts_for_all_rows_and_ignores_order_and_duplicates(spark, rows):
    raw_df = make_raw_df(spark, *rows)
    assert_same_rows(
        filter_valid_rows(raw_df).union(
            filter_rejected_rows(raw_df).drop("error_reason")
        ),
        raw_df,
    )

    silver = validate_then_deduplicate(raw_df).toArrow()
    assert sorted(collect_rows(silver, KEY)) == sorted(
        set(collect_rows(filter_valid_rows(raw_df), KEY))
    )
    assert_same_rows(
        validate_then_deduplicate(
            make_raw_df(spark, *reversed(rows), *rows).repartition(3)
        ),
        silver,
    )


@pytest.fixture
def target_and_source(spark):
    schema = "key string, version int, note string"
    target_rows = [
        ("kept", 1, "old"),
        ("newer", 1, "old"),
        ("older", 5, "old"),
        ("tied", 1, "old"),
    ]
    source_rows = [
        ("added", None, "new"),
        ("newer", 2, None),
        ("older", 4, "new"),
        ("tied", 1, "new"),
    ]
    null_key_rows = [(None, 1, "same")]
    return [
        create_small_dataframe(spark, rows + null_key_rows, schema)
        for rows in (target_rows, source_rows)
    ]


@pytest.mark.parametrize("upsert", [upsert_by_key, merge_by_key])
def test_upsert_replaces_whole_rows_and_never_matches_null_keys(
    target_and_source, upsert
):
    target_df, source_df = target_and_source
    unchanged_rows = [("kept", 1, "old"), (None, 1, "same")]
    assert_same_rows(
        upsert(target_df, source_df, "key"), unchanged_rows + collect_rows(source_df)
    )


def test_merge_updates_only_when_source_has_strictly_higher_precedence(
    target_and_source,
):
    merged_df = merge_by_key(*target_and_source, "key", ["version"]).filter(
        "key IS NOT NULL"
    )
    expected_notes = {
        "kept": "old",
        "added": "new",
        "newer": None,
        "older": "old",
        "tied": "old",
    }
    assert dict(collect_rows(merged_df, "key", "note")) == expected_notes
    changes_df = compute_merge_changes(*target_and_source, "key", ["version"])
    assert_same_rows(
        changes_df.selectExpr("key", "old IS NULL", "new.version"),
        [("added", True, None), ("newer", False, 2), (None, True, 1)],
    )


def test_summaries_count_null_and_nan_rows_and_rank_nulls_last(spark):
    silver_df = make_silver_df(
        spark,
        silver_row("A", category="Tea", amount=2.0, quantity=3, status="voided"),
        silver_row("B", category="Tea", amount=math.nan, quantity=-1),
        silver_row("C", category=None, amount=7.0, region=None, quantity=None),
        silver_row("D", category="", amount=None),
        silver_row("E", category="Soap", amount=2.0),
    )
    assert collect_rows(
        rank_summary(category_revenue(silver_df), "total_revenue", "rank")
    ) == [
        (None, 7, 1, 1),
        ("Soap", 2, 1, 2),
        ("Tea", 2, 2, 2),
        ("", None, 1, 4),
    ]
    assert_same_rows(region_units(silver_df), [("North", 4, 4), (None, None, 1)])


def test_tables_are_compared_as_multisets(spark):
    left_df = create_small_dataframe(
        spark, [[1.0], [1.0], [None], [math.nan]], "x double"
    )
    right_df = create_small_dataframe(
        spark, [[1.0], [None], [math.nan], [2.0], [2.0]], "x double"
    )
    assert collect_rows(count_row_differences(left_df, right_df)) == [(4, 5, 3)]
