import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    generate_text,
    read_column_by_id,
    with_conflicting_columns,
)
from tillbook.llm.queries import repeated_passages
from tillbook.llm.substring_dedup import remove_repeats
from tillbook.llm.suffix_array import (
    build_lcp_array,
    build_suffix_array,
    compute_suffix_lengths,
)


def brute_force_substring_dedup(texts, window):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (len(data), spans, kept_bytes)
    return results


byte_fragments = st.sampled_from([b"\0", b"a", b"\xff", b"ab", b"a" * 11, b"\0" * 7])
byte_strings = st.lists(byte_fragments, min_size=1, max_size=12).map(b"".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(byte_strings, min_size=1, max_size=6))
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    data = b"".join(parts)
    lengths = compute_suffix_lengths(np.array([len(part) for part in parts]))
    expected = sorted((data[n : n + length], n) for n, length in enumerate(lengths))
    suffix_array = build_suffix_array(data, lengths)
    assert suffix_array.tolist() == [position for _, position in expected]
    expected_lcp = [
        len(commonprefix([a, b])) for (a, _), (b, _) in zip(expected, expected[1:])
    ]
    assert build_lcp_array(data, lengths, suffix_array).tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    "window, shard_bytes", [(100, 2**18), (100, 700), (8, 300), (37, 5000)]
)
def test_matches_brute_force_regardless_of_shard_boundaries(spark, window, shard_bytes):
    base = generate_text(1, 300)
    passage = generate_text(2, 40)
    line = generate_text(3, 12)
    digits = "".join(random.Random(4).choices("0123456789", k=400))
    texts = [apply_random_edits(base, seed, seed % 5) for seed in range(12)]
    texts += [
        f"{generate_text(n, 30)} {passage if n % 2 else line} {generate_text(-n, n % 7)}"
        for n in range(10, 70)
    ]
    texts += [
        digits,
        f"<{digits[:99]}>",
        f"[{digits[200:300]}]",
        digits[300:],
        digits[:60],
    ]
    texts += [digits[60:120], "é" * 70 + "a", "ê" + "é" * 69 + "è", *EDGE_CASE_TEXTS]
    ids = random.Random(5).sample(range(-500, 500), len(texts))
    result = remove_repeats(make_docs_df(spark, texts, ids), window, shard_bytes)
    expected = brute_force_substring_dedup(dict(zip(ids, texts)), window)
    assert collect_by_id(result, "n_bytes", "removed_spans", "kept_bytes") == expected


def test_handles_self_overlapping_repeats_in_short_texts(spark):
    texts = [f"{n}{'x' * (n % 60)} " * 60 for n in range(150)]
    texts = [text[: 100 + n] for n, text in enumerate(texts)] + ["q" * 100, "r" * 101]
    result = collect_by_id(
        remove_repeats(make_docs_df(spark, texts)),
        "n_bytes",
        "removed_spans",
        "kept_bytes",
    )
    assert result == brute_force_substring_dedup(dict(enumerate(texts)), 100)


def test_handles_long_texts(spark):
    long_text = generate_text(1, 30_000)
    texts = [
        long_text + generate_text(2, 100) + long_text[50_000:120_000],
        "ab" * 100_000,
        long_text[-70_000:],
    ]
    result = collect_by_id(
        remove_repeats(make_docs_df(spark, texts)),
        "n_bytes",
        "removed_spans",
        "kept_bytes",
    )
    assert result == brute_force_substring_dedup(dict(enumerate(texts)), 100)


def test_handles_duplicate_rows_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    docs = with_conflicting_columns(
        make_docs_df(spark, [text_a, text_a, text_b, text_a], [7, 7, 7, None])
    )
    expected = [
        (7, text_a.encode()),
        (7, text_a.encode()),
        (7, text_b.encode()),
        (None, b""),
    ]
    assert_same_rows(remove_repeats(docs).select("doc_id", "kept_bytes"), expected)


def test_handles_empty_input(spark):
    assert remove_repeats(make_docs_df(spark, [])).count() == 0


def test_query_reports_removal_statistics(spark, medium_data):
    expected = brute_force_substring_dedup(
        read_column_by_id(medium_data, "documents", "text"), 100
    )
    assert_same_rows(
        repeated_passages(spark, medium_data),
        [
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
            for doc_id, (size, spans, kept_bytes) in expected.items()
        ],
    )
