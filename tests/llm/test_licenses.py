import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    read_column_by_id,
    with_conflicting_columns,
)
from tillbook.llm import licenses
from tillbook.llm.license_texts import get_standard_templates, load_templates
from tillbook.llm.licenses import align, scan_licenses, winnow
from tillbook.llm.queries import license_findings

LICENSE_TEXTS = [
    (name, re.sub(r"[][]", "", text).strip(" \n./"))
    for name, text in get_standard_templates()
]
MIT_TEXT = LICENSE_TEXTS[0][1]


def collect_license_matches(spark, texts, **options):
    """Return a list of (license, coverage, matched substring) tuples for each text."""
    matches_by_id = collect_by_id(
        scan_licenses(make_docs_df(spark, texts), **options), "licenses"
    )
    return [
        [
            (m["license"], m["coverage"], text[m["start"] : m["end"]])
            for m in matches_by_id[n]
        ]
        for n, text in enumerate(texts)
    ]


def test_identifies_and_locates_every_template(spark):
    texts = [
        f"{generate_text(n, 30)} 😀 {license_text}. {generate_text(-n, 9)}"
        for n, (_, license_text) in enumerate(LICENSE_TEXTS)
    ]
    assert collect_license_matches(spark, texts) == [
        [(name, 1.0, license_text)] for name, license_text in LICENSE_TEXTS
    ]


def test_modified_text_lowers_coverage(spark):
    # The license is deliberately garbled for this test.
    words = re.findall(r"\w+", MIT_TEXT.upper())
    garbled = [*words[:40], "zzz", *words[41:80], *"xyz", *words[80:120], *words[124:]]
    texts = ["\n * ".join(garbled), " ".join(words[:60])]
    assert collect_license_matches(spark, texts) == [
        [("MIT", (len(words) - 5) / len(words), texts[0])],
        [],
    ]
    assert collect_license_matches(spark, texts[1:], min_coverage=0.3) == [
        [("MIT", 60 / len(words), texts[1])]
    ]


def test_notice_for_unknown_license_does_not_match(spark):
    texts = [
        "Released under the Zebra License",
        "Licensed under the Apache License, Version 1.1",
    ]
    assert collect_license_matches(
        spark, [*texts, "all rights of way", *EDGE_CASE_TEXTS]
    ) == [[]] * (3 + len(EDGE_CASE_TEXTS))


def test_detects_every_notice_in_long_text(spark):
    text = (
        "All rights reserved. " * 300
        + generate_text(1, 200_000)
        + " Released under the MIT License" * 2
    )
    (matches,) = collect_license_matches(spark, [text])
    expected = ["LicenseRef-All-Rights-Reserved"] * 300 + ["MIT"] * 2
    assert [name for name, _, _ in matches] == expected


def test_custom_templates_and_tie_breaking(spark):
    templates = [("B", "free for all"), ("A", "free for all")]
    actual = collect_license_matches(spark, ["Free, for ALL!"], templates=templates)
    assert actual == [[("A", 1.0, "Free, for ALL")]]
    assert collect_license_matches(spark, ["free for all"], templates=[]) == [[]]
    with pytest.raises(ValueError):
        scan_licenses(make_docs_df(spark, []), [("A", "too short")])


def test_full_text_templates_from_directory_match_despite_edits(spark, tmp_path):
    # These licenses are synthetic.
    words = generate_text(1, 5000).replace("é", "e").replace("ü", "u").split()
    (tmp_path / "Long-1.0.txt").write_text(
        " ".join([*words[:9], "[year]", *words[10:]])
    )
    (tmp_path / "Other-2.1.txt").write_text(generate_text(2, 3000), encoding="utf-8")
    modified_text = " ".join(
        "zzz" if n % 6 == 3 else word for n, word in enumerate(words)
    )
    texts = [
        f"{generate_text(3, 50)} {modified_text} {generate_text(4, 50)}",
        generate_text(5, 6000),
    ]
    coverage = 1 - modified_text.count("zzz") / len(words)
    actual = collect_license_matches(
        spark, texts, templates=load_templates(str(tmp_path))
    )
    assert actual == [[("Long-1.0", pytest.approx(coverage), modified_text)], []]
    with pytest.raises(FileNotFoundError):
        load_templates(str(tmp_path), "*.md")


def test_skips_alignment_for_scattered_fragments_of_long_template(monkeypatch):
    scanner = licenses._LicenseScanner(
        [licenses._Template.parse("MIT", MIT_TEXT)], 0.8, 16
    )
    align_calls = []
    monkeypatch.setattr(
        licenses, "align", lambda *args: align_calls.append(args) or align(*args)
    )
    words = MIT_TEXT.split()
    fragmented_text = " ".join(
        f"{' '.join(words[n : n + 6])} {generate_text(n, 40)}" for n in range(150)
    )
    assert scanner.scan(fragmented_text.encode()) == align_calls == []
    assert scanner.scan(f"{fragmented_text} {MIT_TEXT}".encode()) and align_calls


def test_winnowing_selects_minimum_hash_in_every_window():
    hashes = np.array(random.Random(0).choices(range(50), k=500), np.uint64)
    selected_indices = winnow(hashes, 4).tolist()
    assert len(selected_indices) < 250
    for start in range(497):
        window_min = hashes[start : start + 4].min()
        assert any(
            hashes[n] == window_min for n in selected_indices if 0 <= n - start < 4
        )


sequences = st.lists(st.integers(0, 3), min_size=1, max_size=14)


@settings(max_examples=300, deadline=None)
@given(sequences, sequences, st.integers(-14, 5), st.integers(0, 28))
def test_banded_alignment_matches_naive_smith_waterman(
    template, words, min_diagonal, band_width
):
    scores = {}
    for i, template_word in enumerate(template):
        for j, word in enumerate(words):
            if min_diagonal <= j - i <= min_diagonal + band_width:
                diagonal_score = scores.get((i - 1, j - 1), 0) + (
                    2 if template_word == word else -1
                )
                gap_score = (
                    max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - 1
                )
                scores[i, j] = max(0, diagonal_score, gap_score)
    score, pairs = align(
        np.array(template), np.array(words), min_diagonal, min_diagonal + band_width
    )
    assert score == max(scores.values(), default=0) <= 2 * len(pairs)
    assert all(template[i] == words[j] for i, j in pairs)


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_docs_df(spark, ["CC0 1.0 Universal"] * 3, [1, 1, None])
    )
    scanned_df = scan_licenses(docs).select("licenses.license", "kept")
    assert collect_rows(scanned_df) == [(("CC0-1.0",), "extra")] * 3
    assert scan_licenses(make_docs_df(spark, [])).count() == 0


def test_query_detects_license_notices_in_corpus(spark, large_data):
    license_by_phrase = {
        "gnu general": "GPL-3.0-only",
        "rights reserved": "LicenseRef-All-Rights-Reserved",
        "by nc": "CC-BY-NC-4.0",
        "mit license": "MIT",
        "apache license": "Apache-2.0",
    }
    actual = collect_by_id(license_findings(spark, large_data), "license")
    expected = {}
    for doc_id, text in read_column_by_id(large_data, "documents", "text").items():
        normalized_text = re.sub(r"\W+", " ", text.lower())
        expected[doc_id] = next(
            (
                name
                for phrase, name in license_by_phrase.items()
                if phrase in normalized_text
            ),
            None,
        )
    assert all(actual[n] in (None, name) for n, name in expected.items())
    assert (
        sum(map(bool, actual.values())) >= 0.97 * sum(map(bool, expected.values())) > 0
    )
