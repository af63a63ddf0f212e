"""Generalized suffix arrays over concatenated byte strings. Suffixes end at string boundaries."""

import numpy as np

# A sort key packs two ranks and a position into 64 bits, which makes sorting several times faster.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 2**_POSITION_BITS - 1
_INITIAL_DEPTH = 5


def compute_suffix_lengths(string_lengths: np.ndarray) -> np.ndarray:
    """Return the number of bytes from each position in the shard to the end of its string."""
    ends = np.repeat(np.cumsum(string_lengths), string_lengths)
    return ends - np.arange(len(ends))


def read_uint64_windows(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=1).astype(
        np.uint64
    )


def build_suffix_array(data: bytes, suffix_lengths: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes in lexicographic order, breaking ties by position.

    Uses Larsson-Sadakane prefix doubling. Suffixes that share their first `depth` bytes form a
    group, whose rank is its index in the array. Sorting a group by the ranks of the suffixes
    `depth` bytes ahead doubles the depth. Singleton groups are skipped in later iterations.
    """
    if len(data) > MAX_SHARD_BYTES:
        raise ValueError(f"A shard may have {MAX_SHARD_BYTES} bytes at most")
    order = np.empty(len(data), np.int64)
    ranks = np.empty(len(data), np.int64)
    active_indices = suffixes = np.arange(len(data))

    prefix_lengths = np.minimum(suffix_lengths, _INITIAL_DEPTH).astype(np.uint64)
    prefixes = (
        read_uint64_windows(data, ">")
        >> (64 - 8 * prefix_lengths)
        << (8 * (_INITIAL_DEPTH - prefix_lengths))
    )
    keys = (prefixes << 3 | prefix_lengths).view(np.int64)
    depth = _INITIAL_DEPTH
    while len(active_indices):
        packed = (keys << _POSITION_BITS | suffixes).view(np.uint64)
        packed.sort()
        keys = (packed >> _POSITION_BITS).view(np.int64)
        suffixes = packed.view(np.int64) & MAX_SHARD_BYTES
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        if depth > _INITIAL_DEPTH:
            # Identical suffixes with no bytes left to compare are already in their final order.
            is_group_start[:-1] |= keys & MAX_SHARD_BYTES == 0
        order[active_indices] = suffixes
        group_ranks = np.maximum.accumulate(active_indices * is_group_start[:-1])
        ranks[suffixes] = group_ranks

        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        active_indices = active_indices[tied]
        suffixes = suffixes[tied]
        next_ranks = (ranks.take(suffixes + depth, mode="clip") + 1) * (
            suffix_lengths[suffixes] > depth
        )
        keys = group_ranks[tied] << _POSITION_BITS | next_ranks
        depth *= 2
    return order


def build_lcp_array(
    data: bytes, suffix_lengths: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in `order`.

    As in Kasai's algorithm, suffixes are processed in text order, where the LCP drops by at most
    one per position. If the predecessor also advances by one position, it drops by exactly one.
    Only the remaining suffixes are compared directly, using vectorized operations.
    """
    positions = np.arange(len(data))
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    max_lcp = np.minimum(suffix_lengths, suffix_lengths[predecessors])
    max_lcp[order[:1]] = 0

    text = np.frombuffer(data, np.uint8)
    first_byte_matches = (max_lcp > 1) & (text == text[predecessors])
    is_reducible = np.zeros(len(data), bool)
    is_reducible[1:] = first_byte_matches[:-1] & (
        predecessors[1:] == predecessors[:-1] + 1
    )

    lcp = np.zeros(len(data), np.int64)
    words = read_uint64_windows(data)
    active_positions = np.flatnonzero(~is_reducible)
    depth = 0
    while len(active_positions):
        diff_bits = (
            words[active_positions + depth]
            ^ words[predecessors[active_positions] + depth]
        )
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        lcp[active_positions] = equal_bytes.astype(np.int64) + depth
        depth += 8
        active_positions = active_positions[
            (diff_bits == 0) & (max_lcp[active_positions] > depth)
        ]

    last_irreducible = np.maximum.accumulate(positions * ~is_reducible)
    return (
        np.minimum(lcp, max_lcp)[last_irreducible] - (positions - last_irreducible)
    )[order]
