import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tillbook.llm.definitions import NEAR_DEDUP_SQL
from tillbook.llm.hashing import GOLDEN, mix64
from tillbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_copies,
)
from tillbook.llm.queries import near_copy_groups
from tillbook.llm.storage import create_temp_workspace
from tillbook.llm.superminhash import compute_signatures
from tillbook.llm.union_find import find_roots
from tillbook.runtime import create_small_dataframe


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(texts):
    sets = dict(enumerate(map(shingles, texts)))
    pairs = combinations((n for n in sets if sets[n]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    roots = reference_components(sets, edges)
    return {n: (len(sets[n]), roots[n], roots[n] == n) for n in sets}


def make_near_duplicate_texts():
    """Build near-threshold edits, a similarity chain, texts sharing a passage, and edge cases."""
    base = generate_text(1, 120)
    passage = generate_text(2, 60)
    words = generate_text(3, 400).split()
    texts = [apply_random_edits(base, seed, seed % 8) for seed in range(160)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{passage} {generate_text(100 + n, 5 + n % 40)}" for n in range(120)]
    unique_words = [f"w{n}" for n in range(200)]
    texts += [
        " ".join(unique_words[a:b])
        for a, b in ((0, 44), (0, 34), (100, 145), (100, 134))
    ]
    texts += EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("block_shingles", [250_000, 900])
def test_groups_match_brute_force(spark, block_shingles):
    texts = make_near_duplicate_texts()
    groups = group_near_copies(
        make_docs_df(spark, texts), SimilarityConfig(block_shingles=block_shingles)
    )
    assert collect_by_id(
        groups, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts)


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        near_copy_groups(spark, medium_data), run_sql(NEAR_DEDUP_SQL, medium_data)
    )


def test_handles_long_texts_duplicate_rows_null_ids_and_conflicting_columns(spark):
    prefix = generate_text(1, 50_000)
    long_text = generate_text(2, 100_000)
    texts = [
        prefix + long_text,
        prefix + generate_text(3, 100_000),
        apply_random_edits(prefix + long_text, 1, 50),
        *["a b"] * 4,
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, texts, [1, 2, 3, 5, 5, 6, None])
    )
    assert Counter(
        collect_rows(group_near_copies(docs), "doc_id", "component_id", "kept")
    ) == Counter(
        [
            (1, 1, True),
            (2, 2, True),
            (3, 1, False),
            (5, 5, True),
            (5, 5, True),
            (6, 5, False),
        ]
        + [(None, None, True)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id"), [(1,), (2,), (5,), (5,), (None,)])


def test_handles_empty_input(spark):
    assert group_near_copies(make_docs_df(spark, [])).count() == 0


def test_early_termination_does_not_change_signatures():
    def reference_signature(elements, size):
        signature = [2**64] * size
        for element in elements:
            draws = mix64(
                element + GOLDEN * np.arange(1, size + 1, dtype=np.uint64)
            ).tolist()
            perm = list(range(size))
            for rank, draw in enumerate(draws):
                swap_index = rank + ((draw >> 48) * (size - rank) >> 16)
                perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
                signature[perm[rank]] = min(
                    signature[perm[rank]], rank << 48 | draw % 2**48
                )
        return signature

    rng = np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, n, np.uint64) for n in (1, 2, 7, 40, 600)]
    assert compute_signatures(sets, 32).tolist() == [
        reference_signature(elements, 32) for elements in sets
    ]


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (1000, 80), np.uint64)
    estimates = (
        compute_signatures(unions[:, :70], 128)
        == compute_signatures(unions[:, 10:], 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.7 * (0.75 * 0.25 / 128)


def test_find_roots_handles_long_chains_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(1000), 600)
    edges = [*zip(nodes, nodes[1:]), (7000, 7000)]
    edges += [(5000, n) for n in range(2000, 2300)] + [
        (-5, n) for n in range(3000, 3300)
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges_df = create_small_dataframe(
        session, edges, "one long, other long"
    ).repartition(5)
    with create_temp_workspace(edges_df) as workspace:
        assert_same_rows(
            find_roots(edges_df, workspace),
            [(n, r) for n, r in expected.items() if n != r],
        )
