"""A blocked Bloom filter, built and probed with column expressions."""

import math
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.storage import materialize

# A block is one cache line (eight longs). Each key sets one bit in each long of its block.
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set that allows false positives but no false negatives."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys: DataFrame, bits_per_key: float = 16, max_blocks: int = 2**19
    ) -> "BlockedBloomFilter":
        """Build a filter from the single-column DataFrame `keys`.

        The defaults give a false positive rate of about 0.1% for up to 16 million keys. The filter
        is capped at `max_blocks` blocks of 64 bytes, so it is safe to broadcast; additional keys
        only raise the false positive rate.
        """
        n_blocks = min(
            max(math.ceil(keys.count() * bits_per_key / _BLOCK_BITS), 1), max_blocks
        )
        key = keys[0]
        one = F.lit(1).cast("long")
        words = (
            F.bit_or(F.call_function("shiftleft", one, bit))
            for bit in _bit_positions(key)
        )
        by_block = keys.groupBy(_block_index(key, n_blocks).alias("block"))
        return cls(materialize(by_block.agg(F.array(*words).alias("words"))), n_blocks)

    def probe(self, rows: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean `output_col`, true if `key` may be in the set, without shuffling `rows`."""
        block_col, words_col = (
            f"{name}_{uuid.uuid4().hex}" for name in self.blocks.columns
        )
        blocks = F.broadcast(self.blocks.toDF(block_col, words_col))
        bit_checks = (
            F.getbit(F.col(words_col)[i], bit) == 1
            for i, bit in enumerate(_bit_positions(key))
        )
        return (
            rows.join(
                blocks, _block_index(key, self.n_blocks) == F.col(block_col), "left"
            )
            .withColumn(
                output_col,
                key.isNotNull() & F.isnotnull(words_col) & reduce(and_, bit_checks),
            )
            .drop(block_col, words_col)
        )

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches on `key`."""
        flag_col = f"maybe_{uuid.uuid4().hex}"
        probed = self.probe(rows, key, flag_col)
        return probed.filter(flag_col).drop(flag_col), probed.filter(
            f"NOT {flag_col}"
        ).drop(flag_col)


def rows_with_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Semi-join with the single-column `keys`, prefiltering so few unmatched rows are shuffled."""
    candidates, _ = BlockedBloomFilter.of(keys).split(rows, key)
    return _filter_by_membership(candidates, key, keys, True)


def rows_without_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti-join with `keys`. Scans `rows` twice, which is cheaper than shuffling them once."""
    candidates, unmatched = BlockedBloomFilter.of(keys).split(rows, key)
    return unmatched.union(_filter_by_membership(candidates, key, keys, False))


def _filter_by_membership(
    rows: DataFrame, key: Column, keys: DataFrame, is_member: bool
) -> DataFrame:
    """Filter `rows` by exact membership of `key` in `keys`.

    Uses an outer join because Spark would push a semi-join or anti-join below the Bloom filter.
    """
    key_col = f"key_{uuid.uuid4().hex}"
    joined = rows.join(keys.distinct().toDF(key_col), key == F.col(key_col), "left")
    return joined.filter(F.isnotnull(key_col) == is_member).drop(key_col)


def _block_index(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_positions(key: Column) -> list[Column]:
    second_hash = F.xxhash64(F.xxhash64(key))
    return [
        F.shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    ]
