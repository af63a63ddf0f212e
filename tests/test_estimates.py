"""Tests that approximate queries and samples stay within their stated bounds of exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import QUERIES, assert_same_rows, collect_rows, run_sql
from tillbook.definitions import load_sql_definitions
from tillbook.operators.sampling import stratified_sample
from tillbook.schema import RAW_COLUMNS


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_by_key(result, num_key_columns):
    rows = collect_rows(result)
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_counts_are_close(estimates, exact):
    """Assert that each group's row count is exact and its distinct counts are within 5% or 2."""
    assert estimates.keys() == exact.keys()
    for group, (row_count, *distinct_counts) in exact.items():
        assert estimates[group] == (
            row_count,
            *(pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts),
        )


def test_approx_distinct_customers(spark, data_dir):
    exact_sql = """
        SELECT ['region_category', 'region', 'category', 'all'][grouping(region, category) + 1],
            region, category, count(*), count(DISTINCT customer_id)
        FROM stored_silver WHERE customer_id IS NOT NULL GROUP BY CUBE (region, category)
    """
    estimates_df = QUERIES["approx_distinct_customers"](spark, data_dir)
    assert_counts_are_close(
        collect_by_key(estimates_df, 3), collect_by_key(run_sql(exact_sql, data_dir), 3)
    )


def test_approx_rolling_customers(spark, data_dir):
    exact_sql = """
        WITH sales AS (FROM stored_silver WHERE customer_id IS NOT NULL)
        SELECT day, count(*) FILTER (event_date = day) AS n,
            count(DISTINCT customer_id) FILTER (event_date = day), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT event_date AS day FROM sales)
        JOIN sales ON event_date BETWEEN day - 27 AND day GROUP BY day
    """
    estimates_df = QUERIES["approx_rolling_customers"](spark, data_dir)
    assert_counts_are_close(
        collect_by_key(estimates_df, 1), collect_by_key(run_sql(exact_sql, data_dir), 1)
    )


def test_approx_amount_quantiles(spark, data_dir):
    sorted_amounts_sql = """
        SELECT category, list_sort(list(amount))
        FROM stored_silver WHERE isfinite(amount) GROUP BY 1
    """
    exact = collect_by_key(run_sql(sorted_amounts_sql, data_dir), 1)
    estimates = collect_by_key(QUERIES["approx_amount_quantiles"](spark, data_dir), 1)
    assert estimates.keys() == exact.keys()
    for category, (amounts,) in exact.items():
        n, min_amount, max_amount, *quantiles = estimates[category]
        assert (n, min_amount, max_amount) == (len(amounts), amounts[0], amounts[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.001 * n - 1 <= probability * n <= max_rank + 0.001 * n + 1
            )


def test_approx_hot_keys(spark, data_dir):
    raw = run_sql("FROM raw_transactions", data_dir)
    columns = ("transaction_id", "customer_id")
    column_values = (
        (name, value) for name in columns for value in raw[name].to_pylist()
    )
    exact = Counter(pair for pair in column_values if (pair[1] or "").strip(" "))
    estimates = collect_by_key(QUERIES["approx_hot_keys"](spark, data_dir), 2)

    hot_keys = {key for key, count in exact.items() if count >= 0.01 * raw.num_rows}
    assert hot_keys and hot_keys <= estimates.keys()
    for key, (estimated_count,) in estimates.items():
        assert exact[key] >= 0.005 * raw.num_rows
        assert abs(estimated_count - exact[key]) <= math.ceil(0.001 * raw.num_rows)


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    exact_sql = """
        SELECT DISTINCT transaction_id, transaction_id IN (SELECT transaction_id FROM stored_silver)
        FROM raw_transactions WHERE trim(transaction_id, ' ') <> ''
    """
    is_stored = dict(collect_rows(run_sql(exact_sql, data_dir)))
    filter_results = collect_rows(QUERIES["approx_known_id_filter"](spark, data_dir))
    assert sorted(key for key, _ in filter_results) == sorted(is_stored)
    confusion_matrix = Counter(
        (is_stored[key], might_contain) for key, might_contain in filter_results
    )
    assert confusion_matrix.keys() <= {(True, True), (False, True), (False, False)}
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 5


def test_review_sample_is_drawn_from_each_stratum(spark, data_dir):
    stratum_columns = ("feed_date", "error_reason")
    rejected = run_sql(load_sql_definitions()["gate_quarantine"], data_dir)
    sample = QUERIES["quarantine_review_sample"](spark, data_dir).toArrow()
    expected_draws = [
        (*stratum, draw, size)
        for stratum, size in Counter(collect_rows(rejected, *stratum_columns)).items()
        for draw in range(1, min(size, 20) + 1)
    ]
    assert_same_rows(
        collect_rows(sample, *stratum_columns, "draw", "stratum_rows"), expected_draws
    )
    columns = (*stratum_columns, *RAW_COLUMNS)
    assert Counter(collect_rows(sample, *columns)) <= Counter(
        collect_rows(rejected, *columns)
    )


def test_stratified_sample_is_uniform_with_duplicates_and_ignores_row_order(spark):
    # In each of the 500 strata, 30 of the 100 rows are identical.
    df = spark.range(50_000).selectExpr(
        "id div 100 AS stratum", "greatest(id % 100, 29) AS n"
    )
    sample = stratified_sample(df, ["stratum"], size=10).toArrow()
    value_counts = Counter(sample["n"].to_pylist())
    assert value_counts.pop(29) / sample.num_rows == pytest.approx(0.3, abs=0.025)
    assert (
        len(value_counts) == 70
        and 25 < min(value_counts.values())
        and max(value_counts.values()) < 80
    )
    assert_same_rows(
        stratified_sample(df.orderBy(F.rand(1)), ["stratum"], size=10), sample
    )
