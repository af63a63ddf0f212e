"""64-bit word and n-gram hashes that are deterministic across processes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per sliding window of `length` consecutive hashes."""
    count = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, length):
        ngram_hashes = ngram_hashes * GOLDEN + hashes[offset : offset + count]
    return mix64(ngram_hashes)
