import base64
import hashlib
import random
import sys

import numpy as np
import pytest
import tiktoken

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    read_column_by_id,
    with_conflicting_columns,
)
from tillbook.llm import wordwise
from tillbook.llm.byte_bpe import BYTE_TO_CHAR, Vocabulary, decode, encode
from tillbook.llm.queries import token_round_trip
from tillbook.llm.wordwise import CachedWordEncoder, get_tokenizer_path
from tillbook.runtime import create_small_dataframe


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def make_reference_encoder(vocabulary):
    lines = (line.split() for line in vocabulary.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_edge_case_texts():
    """Generate synthetic texts mixing all whitespace types, contractions, digits and scripts."""
    rng = random.Random(0)
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *[" "] * 20,
        *"'s 're ' t the The 0 12 . - == é ß 語 😀 ¿ € ᠎ ​".split(),
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 120_000),
        "-" * 5000,
        " " * 5000,
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    vocabulary = Vocabulary.from_file(get_tokenizer_path(name))
    texts = make_edge_case_texts()
    result = decode(
        encode(make_docs_df(spark, texts), vocabulary, offsets=False), vocabulary
    )
    actual = collect_by_id(result, "token_ids", "decoded_text")
    reference_encode = make_reference_encoder(vocabulary)
    assert actual == {
        n: (pack_token_ids(reference_encode(text or "")), text or "")
        for n, text in enumerate(texts)
    }


def test_custom_split_pattern(spark, vocabulary):
    custom_vocabulary = Vocabulary(vocabulary.ranks, r"\S+ ?|\s")
    text = "to be  or not"
    actual = encode(make_docs_df(spark, [text]), custom_vocabulary).first().token_ids
    assert actual == pack_token_ids(make_reference_encoder(custom_vocabulary)(text))


def test_offsets_match_tokenizer(spark, vocabulary):
    actual = collect_by_id(
        encode(make_docs_df(spark, EDGE_CASE_TEXTS), vocabulary),
        "token_starts",
        "token_ends",
    )
    tokenizer = vocabulary.tokenizer()
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert list(zip(*actual[doc_id])) == tokenizer.encode(text or "").offsets


def test_decode_handles_truncated_utf8_unknown_ids_and_null(spark, vocabulary):
    ids = make_reference_encoder(vocabulary)("a😀")
    sequences = [
        pack_token_ids(ids),
        pack_token_ids(ids[:-1]),
        pack_token_ids([ids[0], 999_999]),
        None,
    ]
    df = create_small_dataframe(
        spark, list(enumerate(sequences)), "doc_id long, token_ids binary"
    )
    actual = collect_by_id(decode(df, vocabulary), "decoded_bytes", "decoded_text")
    assert [actual[n][1] for n in range(4)] == ["a😀", "a�", "a�", ""]
    assert actual[1][0] == "a😀".encode()[:-1]


def test_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(wordwise, "_REMEMBERED_BYTES", 3000)
    encoder = CachedWordEncoder(vocabulary.tokenizer())
    reference_encode = make_reference_encoder(vocabulary)
    for text in (generate_text(seed, 80) for seed in range(10)):
        assert encoder.encode([b"", text.encode()]) == [
            b"",
            pack_token_ids(reference_encode(text)),
        ]


def test_each_byte_maps_to_unique_printable_character():
    assert len(set(BYTE_TO_CHAR)) == 256 and BYTE_TO_CHAR.isprintable()
    assert (BYTE_TO_CHAR[ord("a")], BYTE_TO_CHAR[ord(" ")]) == ("a", "Ġ")


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, vocabulary
):
    docs = with_conflicting_columns(make_docs_df(spark, ["to be"] * 3, [1, 1, None]))
    result = decode(encode(docs, vocabulary), vocabulary)
    assert (
        collect_rows(result, "n_tokens", "decoded_text", "kept")
        == [(2, "to be", "extra")] * 3
    )
    assert decode(encode(make_docs_df(spark, []), vocabulary), vocabulary).count() == 0


def test_round_trip_query_reports_digests(spark, medium_data, vocabulary):
    def sha256(data):
        return hashlib.sha256(data).hexdigest()

    texts = read_column_by_id(medium_data, "documents", "text")
    reference_encode = make_reference_encoder(vocabulary)
    expected = [
        (
            n,
            len(ids := reference_encode(text)),
            sha256(pack_token_ids(ids)),
            sha256(text.encode()),
            len(text),
        )
        for n, text in texts.items()
    ]
    assert_same_rows(token_round_trip(spark, medium_data), expected)
