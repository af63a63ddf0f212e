"""Counts and calibrated cutoffs. The junk texts are made up for the tests."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    uses_python_udf,
    read_column_by_id,
    with_conflicting_columns,
)
from tillbook.llm.quality_rules import (
    Rule,
    max_allowed_failures,
    apply_quality_rules,
    calibrate_cutoffs,
    apply_cutoffs,
    compute_text_metrics,
)
from tillbook.llm.queries import quality_verdicts
from tillbook.runtime import create_small_dataframe

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LEVEL_RULE = Rule("level", "level", tuple(n / 100 for n in range(100)), risk=0.1)
METRICS_SCHEMA = (
    "doc_id long, lang string, level double, base_failed boolean, quality int"
)


def plain_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_metrics_df(spark, rows):
    """Build a DataFrame from (stratum, level, quality) rows, usable as both metrics and labels."""
    records = [
        (n, lang, level, False, label) for n, (lang, level, label) in enumerate(rows)
    ]
    return create_small_dataframe(spark, records, METRICS_SCHEMA)


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(0)
    nine_words = "a b c d e f g h i"
    texts = [" ".join(rng.choices("ab#", k=n)) for n in range(0, 200, 3)]
    texts += [
        f"{nine_words} {' '.join(map(str, range(n)))} {nine_words}" for n in (41, 42)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "<b>$1 & 2%|*#",
        generate_text(1, 60_000) * 2,
    ]
    metrics_df = compute_text_metrics(
        with_conflicting_columns(make_docs_df(spark, texts))
    )
    assert collect_by_id(metrics_df, *COUNT_COLUMNS) == dict(
        enumerate(map(plain_counts, texts))
    )
    assert not uses_python_udf(metrics_df)


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(n, risk):
        tails = accumulate(
            comb(n, k) * risk**k * (1 - risk) ** (n - k) for k in range(n // 2 + 1)
        )
        return sum(tail <= Fraction(1, 100) for tail in tails) - 1

    cases = [
        (n, risk)
        for n in (0, 1, 43, 44, 89, 90, 500, 1500)
        for risk in ("0.05", "0.1", "0.4")
    ]
    cases_df = create_small_dataframe(
        spark, [(n, float(risk)) for n, risk in cases], "n long, risk double"
    )
    actual = collect_rows(
        cases_df.select(max_allowed_failures(F.col("n"), F.col("risk"), 0.01))
    )
    assert [k for (k,) in actual] == [
        compute_exact_bound(n, Fraction(risk)) for n, risk in cases
    ]


def test_false_rejection_rate_is_within_risk_limit_per_stratum(spark):
    # Good documents have uniform levels, so cutoff c has a true false rejection rate of 1 - c.
    # Bad documents have levels in [0.5, 1], which pushes calibration toward a cutoff of 0.5.
    rng = random.Random(1)
    strata = [f"s{n}" for n in range(40)]
    rows = [(lang, rng.random(), 1) for lang in strata for _ in range(400)]
    rows += [(lang, rng.uniform(0.5, 1), 0) for lang in strata for _ in range(400)]
    metrics_df = make_metrics_df(spark, rows)
    cutoffs_df = calibrate_cutoffs(
        metrics_df, metrics_df, rules=[LEVEL_RULE], false_rejection_cost=0
    )
    cutoffs = collect_rows(cutoffs_df, "cutoff")
    assert (
        len(cutoffs) == 40 and min(cutoffs) >= (0.9,) and sorted(cutoffs)[20] < (0.97,)
    )


def test_more_strata_require_more_labels_per_stratum(spark):
    def count_cutoffs(strata):
        stratum_rows = [(0.0, 1)] * 30 + [(0.9, 0)] * 5
        metrics_df = make_metrics_df(
            spark, [(lang, *row) for lang in strata for row in stratum_rows]
        )
        return calibrate_cutoffs(metrics_df, metrics_df, rules=[LEVEL_RULE]).count()

    # The p-value 0.9 ** 30 = 0.042 is significant at 5%, but not after correcting for two tests.
    assert (count_cutoffs(["a"]), count_cutoffs(["a", "b"])) == (1, 0)


def test_calibrates_cutoff_for_each_stratum_with_enough_labels(spark):
    rows = (
        [("low", 0.1, 1)] * 60
        + [("low", 0.405, 0)] * 9
        + [("rare", 0.1, 1), ("rare", 0.9, 0)]
    )
    rows += (
        [(None, 0.5, 1)] * 60
        + [(None, 0.805, 0)] * 9
        + [("low", 0.2, None), ("low", 0.2, 7)]
    )
    metrics_df = make_metrics_df(spark, rows)
    cutoffs_df = calibrate_cutoffs(
        metrics_df.union(metrics_df), metrics_df.union(metrics_df), rules=[LEVEL_RULE]
    )
    assert_same_rows(
        cutoffs_df.select("stratum", "cutoff", "n_good"),
        [("low", 0.4, 60), (None, 0.8, 60)],
    )

    unlabeled_rows = [
        ("low", 0.4),
        ("low", 0.41),
        (None, 0.7),
        (None, 0.9),
        ("rare", 1.0),
        ("low", None),
    ]
    result = apply_cutoffs(
        make_metrics_df(spark, [(*row, None) for row in unlabeled_rows]),
        cutoffs_df,
        rules=[LEVEL_RULE],
    )
    assert collect_by_id(result, "kept") == dict(
        enumerate([True, False, True, False, True, True])
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    labels = create_small_dataframe(spark, [], "doc_id long, quality int")
    docs = make_docs_df(
        spark, [generate_text(1, 50)] * 3 + [None], [1, 1, None, 2]
    ).selectExpr("*", "'en' lang")
    result = apply_quality_rules(
        compute_text_metrics(with_conflicting_columns(docs)), labels
    )
    assert_same_rows(
        result.select("doc_id", "kept"),
        [(1, True), (1, True), (None, True), (2, False)],
    )
    assert apply_quality_rules(compute_text_metrics(docs.limit(0)), labels).count() == 0


def test_query_rejects_low_quality_and_keeps_good_documents(spark, large_data):
    actual = collect_by_id(quality_verdicts(spark, large_data), *COUNT_COLUMNS, "kept")
    for doc_id, text in read_column_by_id(large_data, "documents", "text").items():
        assert actual[doc_id][:-1] == plain_counts(text)
    labels = read_column_by_id(large_data, "labels", "quality")
    confusion_matrix = Counter(
        (label, actual[n][-1]) for n, label in labels.items() if not actual[n][-2]
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
