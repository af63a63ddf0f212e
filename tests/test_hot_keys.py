"""Tests that skew-resistant operators match plain Python reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.datasets import make_files_df
from tests.helpers import (
    QUERIES,
    run_sql_with_ctes,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tillbook.definitions import load_sql_definitions
from tillbook.operators.cleanse import standardize_valid_rows
from tillbook.operators.components import connected_components
from tillbook.operators.quantiles import exact_quantiles
from tillbook.operators.running import (
    next_non_null,
    previous_non_null,
    running_sum,
    with_running_measures,
)
from tillbook.quality.clipping import SigmaClippingConfig, compute_amount_limits
from tillbook.quality.quarantine import suggest_missing_ids
from tillbook.reports.customers import purchase_history
from tillbook.reports.lifecycle import summarize_status_transitions
from tillbook.runtime import create_small_dataframe
from tillbook.sources.csv_files import parse_rows_by_header
from tillbook.sources.dataset import raw_transactions, stored_silver


@pytest.fixture(scope="module")
def lopsided():
    """Skewed (key, position, sparse value) rows: about 50% share a key and 25% have a null key."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", "hot", None, str(n % 90)]),
            n,
            rng.choice([None] * 20 + [n % 7]),
        )
        for n in rng.sample(range(-2000, 2000), 4000)
    ]


def make_skewed_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "key string, at int, value int"
    ).repartition(3)


@pytest.mark.parametrize("rows_per_slice", [8, 200, 10**6])
def test_running_measures_are_independent_of_slice_size(
    spark, lopsided, rows_per_slice
):
    groups = defaultdict(list)
    for key, position, value in sorted(lopsided, key=lambda row: row[1]):
        groups[key].append((position, value))
    expected = []
    for key, group in groups.items():
        non_null = [(position, value) for position, value in group if value is not None]
        for position, value in group:
            before = [v for p, v in non_null if p < position]
            after = [v for p, v in non_null if p > position]
            nearest = (before or [None])[-1], (after or [None])[0]
            expected.append(
                (key, position, value, sum(before) + (value or 0), *nearest)
            )

    value = F.col("value")
    measures = {
        "sum": running_sum(value),
        "before": previous_non_null(value),
        "after": next_non_null(value),
    }
    df = make_skewed_df(spark, lopsided)
    assert_same_rows(
        with_running_measures(df, ["key"], ["at"], measures, rows_per_slice), expected
    )


def test_hot_key_window_is_distributed_across_tasks(spark, lopsided):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    measures = {"n": running_sum(F.lit(1))}
    numbered_df = with_running_measures(
        make_skewed_df(session, lopsided), ["key"], ["at"], measures, 32
    )
    rows_per_task = Counter(
        collect_rows(numbered_df.withColumn("task", F.spark_partition_id()), "task")
    )
    assert max(rows_per_task.values()) < len(lopsided) / 5


def test_running_measures_scale_to_many_slices_per_group(spark):
    df = spark.range(1, 150_000).withColumn("key", F.col("id") > 0)
    numbered_df = with_running_measures(
        df, ["key"], ["id"], {"n": running_sum(F.lit(1))}, rows_per_slice=8
    )
    assert numbered_df.filter("n = id").count() == df.count()


def test_quantiles_are_exact(spark, lopsided):
    groups = defaultdict(list)
    for key, position, _ in lopsided:
        groups[key].append(position // 3)
    expected = [
        (key, quartile, sorted(values)[-(-len(values) * quartile // 4) - 1])
        for key, values in groups.items()
        for quartile in (1, 2, 3)
    ]
    df = make_skewed_df(spark, lopsided).selectExpr("key", "floor(at / 3) AS third")
    assert_same_rows(
        exact_quantiles(df, ["key"], "third", parts=4, rows_per_slice=16), expected
    )


def test_single_group_quantiles_are_distributed_across_tasks_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(1, 4001).withColumn("key", F.col("id") > 0)
    quantiles_df = exact_quantiles(df, ["key"], "id", parts=40, rows_per_slice=64)
    values, partition_ids = zip(
        *collect_rows(quantiles_df.select("id", F.spark_partition_id()))
    )
    assert sorted(values) == list(range(100, 4000, 100)) and len(set(partition_ids)) > 1


SMALL_SLICE_QUERIES = {
    "customer_running_spend": lambda *args: purchase_history(stored_silver(*args), 8),
    "status_transitions": lambda *args: summarize_status_transitions(
        standardize_valid_rows(raw_transactions(*args)), 8
    ),
    "missing_id_matching": lambda *args: suggest_missing_ids(
        raw_transactions(*args), rows_per_slice=8
    ),
}


@pytest.mark.parametrize("name", SMALL_SLICE_QUERIES)
def test_reports_match_sql_definitions_with_small_slices(spark, awkward_data, name):
    expected = run_sql(load_sql_definitions()[name], awkward_data)
    assert_same_rows(SMALL_SLICE_QUERIES[name](spark, awkward_data), expected)


def test_large_csv_file_is_parsed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    content = "\n".join(["amount,transaction_id", *(f"1,{n}" for n in range(999))])
    parsed_df = parse_rows_by_header(make_files_df(session, [content]))
    ids, partition_ids = zip(
        *collect_rows(parsed_df.selectExpr("transaction_id", "spark_partition_id()"))
    )
    assert sorted(map(int, ids)) == list(range(999)) and len(set(partition_ids)) > 1


def reference_components(edges):
    """Return (node, smallest node in its component, component size) for each node."""
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain_edges = [(n, n + 1) for n in range(-400, -1)]
    star_edges = [(5000, n) for n in range(3000, 4000)]
    random_edges = [tuple(rng.sample(range(1000), 2)) for _ in range(500)]
    edges = chain_edges + star_edges + random_edges
    edges_df = create_small_dataframe(
        spark, [*edges, *edges[:9], (7000, 7000), (None, 7001)], "a int, b int"
    )
    assert_same_rows(connected_components(edges_df), reference_components(edges))


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data"])
def test_accounts_sharing_transaction_id_form_one_component(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    first_customer = {}
    id_pairs = "SELECT transaction_id, customer_id FROM valid_rows WHERE customer_id IS NOT NULL"
    id_pairs = collect_rows(run_sql_with_ctes(id_pairs, data_dir))
    edges = [
        (first_customer.setdefault(key, customer), customer)
        for key, customer in id_pairs
    ]
    assert_same_rows(
        QUERIES["linked_customer_accounts"](spark, data_dir),
        reference_components(edges),
    )


@pytest.mark.parametrize("max_passes", [20, 1])
def test_sigma_clipping_matches_numpy(spark, medium_data, max_passes):
    groups = defaultdict(list)
    for row in pq.read_table(f"{medium_data}/stored_silver.parquet").to_pylist():
        if row["amount"] is not None and np.isfinite(row["amount"]):
            groups[row["category"]].append(row["amount"])

    def compute_clipped_stats(amounts):
        inliers, passes = np.array(amounts), 0
        for _ in range(max_passes):
            is_outlier = abs(inliers - inliers.mean()) > 4 * inliers.std() + 0.001
            inliers = inliers[~is_outlier]
            passes = passes + int(is_outlier.any())
        return (
            passes,
            len(inliers),
            len(amounts) - len(inliers),
            inliers.min(),
            inliers.max(),
            inliers.mean(),
        )

    silver_df = stored_silver(spark, medium_data)
    config = SigmaClippingConfig(max_passes=max_passes)
    assert_same_rows(
        compute_amount_limits(silver_df, config),
        [
            (category, *compute_clipped_stats(amounts))
            for category, amounts in groups.items()
        ],
    )
