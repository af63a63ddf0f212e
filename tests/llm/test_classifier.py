"""The subword classifier. The junk texts are made up for the tests."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    read_column_by_id,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm.classifier import SubwordFeaturizer, TrainingConfig, train_classifier
from tillbook.llm.queries import quality_scores
from tillbook.runtime import create_small_dataframe


def generate_low_quality_text(seed, n_words=60):
    return " ".join(f"{word}{seed}$$$" for word in generate_text(seed, n_words).split())


TEXTS = [
    generate_text(n, 60) if n % 2 else generate_low_quality_text(n) for n in range(60)
]
QUALITY_LABELS = [n % 2 for n in range(60)]


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(
        make_docs_df(spark, TEXTS), make_labels_df(spark, enumerate(QUALITY_LABELS))
    )


def test_features_are_unigrams_bigrams_and_char_ngrams():
    def count_reference_features(text):
        words = text.encode().split()
        padded_words = [f" {word.decode()} " for word in words]
        char_ngrams = [
            w[n : n + k]
            for w in padded_words
            for k in (3, 4, 5)
            for n in range(len(w) - k + 1)
        ]
        return Counter([*words, *zip(words, words[1:]), *char_ngrams])

    for text in [*filter(None, EDGE_CASE_TEXTS), generate_text(1, 30_000)]:
        buckets = np.concatenate([*SubwordFeaturizer(bits=60).features(text.encode())])
        bucket_counts = Counter(buckets[buckets >= 64].tolist())
        assert sorted(bucket_counts.values()) == sorted(
            count_reference_features(text).values()
        )


def test_features_include_bias_and_bigram_recency():
    buckets = np.concatenate([*SubwordFeaturizer(bits=60).features(b"a a a b c d a a")])
    assert buckets[buckets < 64].tolist() == [0, 1, 2, 1, 1, 1, 1, 4]


def test_subwords_generalize_to_unseen_words(spark, model):
    unseen = [
        generate_text(100, 60),
        generate_low_quality_text(101),
        generate_text(102, 50) + " " + generate_low_quality_text(103, 100_000),
    ]
    assert collect_by_id(model.score(make_docs_df(spark, unseen)), "predicted") == {
        0: 1,
        1: 0,
        2: 0,
    }


def test_score_is_softmax_of_projected_mean_embedding(spark, model):
    actual = collect_by_id(
        model.score(with_conflicting_columns(make_docs_df(spark, EDGE_CASE_TEXTS))),
        "score",
        "predicted",
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        buckets, weights = model.subwords.bag((text or "").encode())
        exp_logits = np.exp(weights @ model.embeddings[buckets] @ model.output)
        score, predicted = actual[doc_id]
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)
        assert predicted == (score >= 0.5)


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(spark, model):
    docs = with_conflicting_columns(
        make_docs_df(spark, [*TEXTS * 2, "x"], [*range(60), *range(60), None], 7)
    )
    labels = make_labels_df(
        spark, [*enumerate(QUALITY_LABELS), (1, 1), (2, None), (3, 5), (None, 0)]
    )
    retrained_model = train_classifier(docs, labels)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_respects_max_examples(spark):
    docs = make_docs_df(spark, [f"{n}" for n in range(10)])
    labels = make_labels_df(spark, enumerate([1] * 10))
    model = train_classifier(
        docs, labels, training=TrainingConfig(max_examples=3, rounds=1)
    )
    # Each example has one unigram and one character n-gram, and all share the bias feature.
    assert model.embeddings.any(axis=1).sum() == 3 * 2 + 1


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_classifier(make_docs_df(spark, []), make_labels_df(spark, []))
    scored_df = model.score(make_docs_df(spark, ["a", "a", None], [1, 1, None]))
    assert collect_rows(scored_df, "score", "predicted") == [(0.5, 1)] * 3
    assert model.score(make_docs_df(spark, [])).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(60)]
    flipped_labels = [
        quality ^ is_held_out for quality, is_held_out in zip(QUALITY_LABELS, held_out)
    ]
    corpora = (
        write_corpus(tmp_path_factory.mktemp("corpus"), TEXTS, q)
        for q in (QUALITY_LABELS, flipped_labels)
    )
    baseline_scores, flipped_scores = (
        collect_by_id(quality_scores(spark, corpus), "held_out", "score")
        for corpus in corpora
    )
    assert (
        baseline_scores == flipped_scores
        and [baseline_scores[n][0] for n in range(60)] == held_out
    )


def test_held_out_accuracy(spark, large_data):
    predicted = collect_by_id(
        quality_scores(spark, large_data).filter(F.col("held_out")), "predicted"
    )
    labels = read_column_by_id(large_data, "labels", "quality")
    pairs = [(quality, predicted[n]) for n, quality in labels.items() if n in predicted]
    errors = sum(a != b for a, b in pairs)
    baseline_errors = sum(a != 1 for a, _ in pairs)
    assert errors < 0.01 * len(pairs) and errors < baseline_errors / 10
