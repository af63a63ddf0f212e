import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    read_column_by_id,
    with_conflicting_columns,
)
from tillbook.llm.bins import best_fit_decreasing, improve_packing
from tillbook.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tillbook.llm.queries import packed_pieces
from tillbook.llm.wordwise import get_tokenizer_path
from tillbook.runtime import create_small_dataframe


def reference_chunks(texts, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in texts:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def check_sequence_lengths(packed_df, capacity):
    """Assert chunks are contiguous from offset 0 and within capacity; return sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(n_tokens <= capacity for n_tokens in sequence_lengths.values())
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (62, 63, 64, 127)),
        generate_text(1, 60_000),
    ]
    chunks = tokenize_and_chunk(
        make_docs_df(spark, texts), get_tokenizer_path(name), end_id=1, capacity=64
    )
    assert_same_rows(chunks, list(reference_chunks(enumerate(texts), name, 64)))


@pytest.mark.parametrize(
    "bins, capacity",
    [
        pytest.param([[6], [4]], 10, id="move"),
        pytest.param([[4, 4], [3, 3, 3], [3]], 10, id="one for one"),
        pytest.param([[12, 6], [11, 4, 4], [3]], 20, id="two for one"),
    ],
)
def test_improve_packing_eliminates_a_bin(bins, capacity):
    assert [sum(contents) for contents in improve_packing(bins, capacity)] == [
        capacity
    ] * (len(bins) - 1)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_improve_packing_preserves_items_and_never_worsens_objective(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    bins = improve_packing(initial_bins, 30)
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        0 < sum(b) <= 30 for b in bins
    )
    assert sum(sum(b) ** 2 for b in bins) >= sum(sum(b) ** 2 for b in initial_bins)


@pytest.mark.parametrize("seed", range(3))
def test_improve_packing_uses_fewer_bins_than_best_fit(seed):
    sizes = random.Random(seed).choices(range(200, 500), k=3000)
    initial_bins = best_fit_decreasing(sizes, 1000)
    lower_bound = math.ceil(sum(sizes) / 1000)
    assert len(initial_bins) - len(improve_packing(initial_bins, 1000)) > 0.5 * (
        len(initial_bins) - lower_bound
    )


def test_each_pool_adds_at_most_one_extra_sequence(spark):
    lengths = random.Random(0).choices(range(1, 200), k=4000)
    rows = [(None if n % 3 else n, 0, length) for n, length in enumerate(lengths)]
    chunks = create_small_dataframe(
        spark, rows, "doc_id long, piece int, length long"
    ).repartition(3)
    sequence_lengths = check_sequence_lengths(
        pack_chunks(chunks, 512, pool_size=500), 512
    )
    assert (
        sum(sequence_lengths) == sum(lengths)
        and len(sequence_lengths) <= sum(lengths) / 512 + 8
    )


def test_assembles_sequences_with_duplicate_rows_and_conflicting_columns(spark):
    texts = [generate_text(1, 40), generate_text(1, 40), generate_text(2, 9), None, ""]
    ids = [1, 1, None, 3, 4]
    docs = with_conflicting_columns(make_docs_df(spark, texts, ids))
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=64
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks), 64)
    expected = list(reference_chunks(zip(ids, texts), "word_bpe_49k.json", 64))
    assert_same_rows(packed_df.select(*chunks.columns), expected)

    sequences = dict(
        collect_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    assert sorted(
        len(token_bytes) // 4 for token_bytes in sequences.values()
    ) == sorted(check_sequence_lengths(packed_df, 64))
    for sequence_id, offset, token_bytes in collect_rows(
        packed_df, "sequence_id", "offset", "token_ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)


def test_handles_invalid_chunk_lengths_and_empty_input(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)]
    chunks = create_small_dataframe(spark, rows, "doc_id long, piece int, length long")
    offsets_df = pack_chunks(chunks, 10).select("doc_id", "offset")
    assert_same_rows(offsets_df, [(1, None), (2, None), (3, None), (4, 0)])
    assert pack_chunks(chunks.limit(0), 10).count() == 0


def test_query_uses_minimum_number_of_sequences(spark, medium_data):
    packed_df = packed_pieces(spark, medium_data)
    texts = read_column_by_id(medium_data, "documents", "text").items()
    chunks = reference_chunks(texts, "word_bpe_49k.json", 4096)
    expected = [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = check_sequence_lengths(packed_df, 4096)
    assert len(sequence_lengths) == math.ceil(sum(sequence_lengths) / 4096)
