"""Tests for query plan properties that determine performance at scale."""

import re

import pytest

from tests.helpers import QUERIES, assert_same_rows, get_physical_plan, run_sql
from tillbook.definitions import load_sql_definitions
from tillbook.operators.summaries import category_revenue
from tillbook.plans.history import extend_history, feed_changes, build_initial_history
from tillbook.sources.dataset import (
    feed_dates,
    feed_rows,
    raw_transactions,
    stored_silver,
)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("gate_valid", 0),
        ("standardize_types", 0),
        ("dedup_latest", 1),
        ("silver_gate_first", 1),
        ("silver_dedup_first", 1),
        ("feed_reconciliation", 2),
        ("duplicate_conflicts", 2),
        ("csv_load_by_header", 1),
    ],
)
@pytest.mark.parametrize("dataset", ["small_data", "large_data"])
def test_cleansing_runs_in_jvm_with_expected_shuffle_count(
    spark, request, dataset, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, request.getfixturevalue(dataset)))
    assert plan.count("Exchange") == shuffles
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "silver_gate_first",
        "silver_dedup_first",
        "expectation_metrics",
        "revenue_restatements",
        "top_customers_by_region",
        "quarantine_review_sample",
    ],
)
def test_partial_window_group_limit_runs_before_shuffle(spark, small_data, name):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data):
    gold_plan = get_physical_plan(category_revenue(stored_silver(spark, small_data)))
    assert "ReadSchema: struct<amount:double,category:string>" in gold_plan
    raw_df = raw_transactions(spark, small_data)
    assert "EqualTo(feed_date," in get_physical_plan(
        feed_rows(raw_df, feed_dates(raw_df)[0])
    )


@pytest.mark.parametrize("step", [feed_changes, extend_history])
def test_stored_rows_are_filtered_by_semi_join_before_window(spark, small_data, step):
    def count_unfiltered_scans(node, in_window=False):
        in_window = in_window or node.nodeName() == "Window"
        if "LeftSemi" in node.simpleString(9):
            return 0
        children = [node.children().apply(n) for n in range(node.children().size())]
        is_silver_scan = not children and "event_date" in node.schema().fieldNames()
        return (in_window and is_silver_scan) + sum(
            count_unfiltered_scans(child, in_window) for child in children
        )

    history_df = build_initial_history(stored_silver(spark, small_data))
    plan = (
        step(history_df, raw_transactions(spark, small_data))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert "LeftSemi" in plan.toString() and count_unfiltered_scans(plan) == 0


def test_revenue_matches_sql_definition_on_large_dataset(spark, large_data):
    expected = run_sql(load_sql_definitions()["revenue_by_category"], large_data)
    assert_same_rows(QUERIES["revenue_by_category"](spark, large_data), expected)
