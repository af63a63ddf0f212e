"""Word shingles and their SuperMinHash signatures (Ertl, 2017)."""

from collections.abc import Sequence

import numpy as np

from tillbook.llm.hashing import GOLDEN, hash_ngrams, hash_words, mix64

_EMPTY_SLOT = np.iinfo(np.uint64).max


def build_shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the word shingles, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    word_hashes = hash_words(text.lower().split())
    if not len(word_hashes):
        return word_hashes
    shingles = np.sort(hash_ngrams(word_hashes, min(shingle_size, len(word_hashes))))
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def compute_signatures(shingle_sets: Sequence[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute a signature per set. The fraction of matching slots estimates Jaccard similarity.

    Each element seeds a PRNG that permutes the slots, and generates the candidate value j plus a
    random fraction for the slot at rank j. Each slot keeps its minimum. Because an element ranks
    only one slot first, the minima come from more distinct elements than with independent hashes,
    which lowers the variance.

    Each rank is processed for all elements at once. Later ranks always produce larger values, so a
    set stops as soon as all its slots are filled, which for a large set is after the first rank.
    """
    signatures = np.full((len(shingle_sets), n_slots), _EMPTY_SLOT)
    rng_states = np.concatenate([*shingle_sets, np.empty(0, np.uint64)])
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    for rank in range(n_slots):
        rng_states = rng_states + GOLDEN
        random_bits = mix64(rng_states)
        swap_indices = rank + (
            (random_bits >> 48) * np.uint64(n_slots - rank) >> 16
        ).astype(np.intp)
        if rank:
            target_slots = permutations[permutation_ids, swap_indices]
            permutations[permutation_ids, swap_indices] = permutations[
                permutation_ids, rank
            ]
        else:
            target_slots = swap_indices
        candidates = np.uint64(rank << 48) | random_bits & np.uint64(2**48 - 1)
        np.minimum.at(
            signatures.reshape(-1), set_ids * n_slots + target_slots, candidates
        )

        active_indices = np.flatnonzero(
            (signatures == _EMPTY_SLOT).any(axis=1)[set_ids]
        )
        if not len(active_indices):
            break
        rng_states = rng_states[active_indices]
        set_ids = set_ids[active_indices]
        if rank:
            permutation_ids = permutation_ids[active_indices]
        else:
            # To save memory, only allocate permutations for elements of sets with empty slots.
            permutation_ids = np.arange(len(active_indices))
            identity = np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1))
            permutations = np.tile(identity, (len(active_indices), 1))
            permutations[permutation_ids, swap_indices[active_indices]] = 0
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and hash each to a signed 64-bit key."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for slot in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, slot])
    return keys.view(np.int64)
