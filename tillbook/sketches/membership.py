"""A Bloom filter stored as a table, so that it scales with the number of keys.

Each key sets a few bits in one 64-bit word. Building the filter is then an aggregation by word,
and a lookup is a join on the word index, which Spark broadcasts while the filter is small. Nothing
has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.namespace import Namespace, TableOptions

# Sixteen bits per key, five of them set: the false positive rate is about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5

_WORDS_PROPERTY = "filter.words"


def store_bloom_filter(
    namespace: Namespace, table: str, df: DataFrame, key: str
) -> None:
    """Overwrite `table` with a Bloom filter of the `key` column, using a few bytes per value."""
    num_words = df.count() // _KEYS_PER_WORD + 1
    filter_df = df.groupBy(_word_index(key, num_words).alias("word")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )
    namespace.overwrite(
        table, filter_df, TableOptions(properties={_WORDS_PROPERTY: str(num_words)})
    )


def with_maybe_stored(
    namespace: Namespace, table: str, df: DataFrame, key: str
) -> DataFrame:
    """Add `maybe_stored` using only the Bloom filter. If false, the key is definitely new."""
    num_words = int(namespace.properties(table)[_WORDS_PROPERTY])
    mask = _bit_mask(key)
    filter_df = namespace.read(table).toDF("_word", "_bits")
    missing_bits = mask.bitwiseAND(F.bitwise_not(F.zeroifnull("_bits")))
    joined_df = df.join(
        filter_df, _word_index(key, num_words) == F.col("_word"), "left"
    )
    return joined_df.select(*df.columns, (missing_bits == 0).alias("maybe_stored"))


def _word_index(key: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_words))


def _bit_mask(key: str) -> Column:
    """Build the key's bit mask. Each position is six bits of a hash independent of the word index."""
    bit_hash = F.xxhash64(F.lit("bits"), key)
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_position = F.shiftrightunsigned(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return mask
