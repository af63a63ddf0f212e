"""Packing of tokenized documents into fixed-length training sequences."""

import math
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.batches import map_batches, map_bytes, iter_rows
from tillbook.llm.bins import assign_bins
from tillbook.llm.columns import bind, with_struct_fields
from tillbook.llm.storage import materialize
from tillbook.llm.wordwise import (
    ENCODER_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    CachedWordEncoder,
    split_into_words,
)

_CHUNK_COLUMNS = ("doc_id", "piece", "start", "length", "token_ids")
# If a tokenizer encodes this sample the same whole and word by word, assume it does so for any text.
_WHITE_SPACE_SAMPLE = " It's 42,\tof  the\nday \r\n's\x0b(a)\x0cé "


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `token_ids` (little-endian uint32 values). Null or empty text produces one chunk
    containing only `end_id`. Duplicate rows and rows with null IDs are chunked like any other row.

    The tokenizer's JSON file is read on the driver; executors do not need access to it.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    job = uuid.uuid4()

    def tokenize(texts: list[bytes]) -> list[bytes]:
        encoder = _get_encoder(definition, job)
        eos_bytes = end_id.to_bytes(bytes_per_token, "little")
        return [token_ids + eos_bytes for token_ids in encoder.encode(texts)]

    def split_into_chunks(token_ids: Column) -> Column:
        def build_chunk(start: Column, chunk_idx: Column) -> Column:
            chunk_tokens = F.substring(
                token_ids,
                (start * bytes_per_token + 1).cast("int"),
                capacity * bytes_per_token,
            )
            return F.struct(
                chunk_idx,
                start,
                F.least(n_tokens - start, F.lit(capacity)),
                chunk_tokens,
            )

        n_tokens = (F.octet_length(token_ids) / bytes_per_token).cast("long")
        return F.transform(
            F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity)), build_chunk
        )

    tokenized = map_bytes(F.col("text"), tokenize, "binary", ENCODER_SLICE_BYTES)
    return docs.select("doc_id", F.inline(bind(tokenized, split_into_chunks))).toDF(
        *_CHUNK_COLUMNS
    )


def pack_chunks(chunks: DataFrame, capacity: int, pool_size: int = 50_000) -> DataFrame:
    """Add `sequence_id` and `offset` to every chunk (`doc_id`, `piece`, `length`).

    Chunks are contiguous within a sequence, starting at offset 0. They are hash-partitioned into
    pools of about `pool_size`, so each pool reflects the length distribution of the corpus. A task
    packs each pool using best fit followed by swaps (`bins.improve_packing`). Each pool may leave
    one sequence nearly empty, about 1 in 15,000 with the default size. Packing needs only the
    lengths, so the payload columns stay in storage and are joined back afterwards.

    Duplicate rows and rows with null IDs are packed too. Chunks of equal length are placed in
    `doc_id`, `piece` order. A chunk whose length is null or not between 1 and `capacity` cannot be
    packed and gets a null `sequence_id` and `offset`.
    """
    # Materialize the row IDs so they stay stable across task retries.
    indexed = materialize(
        chunks.withColumn("sequence_id", F.monotonically_increasing_id())
    )
    n_pools = max(math.ceil(indexed.count() / pool_size), 1)
    pooled = (
        indexed.filter(F.col("length").between(1, capacity))
        .select("doc_id", "piece", "length", F.col("sequence_id").alias("row"))
        .withColumn("pool", F.pmod(F.xxhash64("row"), F.lit(n_pools)))
        .repartition(n_pools, "pool")
        .sortWithinPartitions("pool", "doc_id", "piece", "row")
        .select("pool", "row", "length")
    )
    pack = partial(_pack_pools, capacity=capacity, n_pools=n_pools)
    assignments = materialize(
        map_batches(pooled, pack, "row long, sequence_id long, offset long")
    )
    # There is one assignment per chunk, so use a sort-merge join instead of a broadcast.
    assignment_structs = assignments.select(F.struct("*").alias("offset")).hint("merge")
    join_condition = F.col("sequence_id") == F.col("offset.row")
    joined = indexed.drop("offset").join(assignment_structs, join_condition, "left")
    return with_struct_fields(joined, F.struct("offset.sequence_id", "offset.offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `token_ids`, `doc_ids` and `offsets`.

    The offsets let a trainer mask attention across document boundaries.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, job: object) -> Encoder:
    """Return an encoder cached per worker and `job`, since vocabulary may differ between jobs."""
    tokenizer = Tokenizer.from_str(definition)
    sample = _WHITE_SPACE_SAMPLE.encode()
    text_encoder = Encoder(tokenizer)
    words = split_into_words([sample])[0].as_py()
    can_encode_by_word = text_encoder.encode([sample]) == [
        b"".join(text_encoder.encode(words))
    ]
    return CachedWordEncoder(tokenizer) if can_encode_by_word else text_encoder


def _pack_pools(
    batches: Iterator[pa.RecordBatch], capacity: int, n_pools: int
) -> Iterator[dict]:
    for pool_id, rows in groupby(iter_rows(batches), itemgetter(0)):
        _, row_ids, lengths = zip(*rows)
        bin_ids, offsets = zip(*assign_bins(lengths, capacity))
        yield {
            "row": row_ids,
            "sequence_id": [n * n_pools + pool_id for n in bin_ids],
            "offset": offsets,
        }
