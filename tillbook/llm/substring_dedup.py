"""Exact substring deduplication across a corpus using suffix arrays.

A *window* is a fixed-length byte string, and its *anchor* is its minimizer: the smallest hash of
any n-gram inside it. Identical windows have the same anchor, and adjacent windows usually do. Texts
are therefore split into overlapping *segments*, one per run of windows with the same anchor, and
the segments are sharded by anchor. This co-locates the occurrences of a window and avoids an
all-pairs comparison of shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_batches, iter_rows, slice_by_size
from tillbook.llm.columns import bind, text_or_empty, with_struct_fields
from tillbook.llm.groups import with_duplicate_key_aggregates
from tillbook.llm.hashing import GOLDEN, mix64
from tillbook.llm.storage import materialize, create_temp_workspace
from tillbook.llm.suffix_array import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    read_uint64_windows,
    build_suffix_array,
    compute_suffix_lengths,
)

_DOCUMENT_KEY_COLUMNS = ["doc", "variant"]
_POSITION_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "start"]
_REPEATS_SCHEMA = "doc long, variant int, start int, windows int"
_WINDOWS_PER_SEGMENT = 128
_WINDOWS_PER_BLOCK = 2**15
_BYTES_PER_BATCH = 2**20


@dataclass(frozen=True)
class _SizeConfig:
    window: int
    shard_bytes: int

    @property
    def segments_per_shard(self) -> int:
        return max(self.shard_bytes // (self.window + _WINDOWS_PER_SEGMENT), 1)

    @property
    def entry(self) -> np.dtype:
        """The dtype used to serialize a window and its position for the cross-shard merge."""
        position_fields = [("doc", "<i8"), ("variant", "<i4"), ("start", "<i4")]
        return np.dtype([("window", f"S{self.window}"), *position_fields])


def remove_repeats(
    docs: DataFrame, window: int = 100, shard_bytes: int = 2**18
) -> DataFrame:
    """Deduplicate substrings, adding `n_bytes`, `removed_spans` and `kept_bytes` to every row.

    A byte of UTF-8 text is removed if it is in a `window`-byte substring that also starts earlier,
    either in a document with a smaller id or at a lower offset in the same one. Substrings are
    matched against the original input and never cross documents. `removed_spans` lists the maximal
    removed ranges as `start` (zero-based) and `end` (exclusive). A span may split a multi-byte
    character, so the remaining text is returned as bytes.

    1. Segments with a unique anchor cannot contain duplicates and are skipped.
    2. The rest are sorted into shards of about `shard_bytes`. In each shard, suffix and LCP arrays
       identify identical windows, and all but the first occurrence are marked as duplicates.
    3. An anchor may span several shards, and frequent anchors are salted to avoid skew. Each shard
       emits the remaining windows of such anchors as sorted runs, merged using binary search.

    Hashes are only used for partitioning and the bytes are compared directly, so the result is
    exact. Null text is treated as empty, and null ids sort last. Duplicate rows count as one
    document and get the same result; different texts with the same id are processed in an arbitrary
    but deterministic order.
    """
    if (
        window < 8
        or not 0 < shard_bytes <= MAX_SHARD_BYTES - window - _WINDOWS_PER_SEGMENT
    ):
        raise ValueError(
            "A window needs 8 bytes or more, and a shard must stay below 2 MiB"
        )
    sizes = _SizeConfig(window, shard_bytes)
    texts = docs.select(*_document_key(), text_or_empty().cast("binary").alias("data"))
    with create_temp_workspace(docs) as workspace:
        with create_temp_workspace(docs) as segment_workspace:
            split_fn = partial(_split_into_segments, window=window)
            segments = materialize(
                map_batches(texts, split_fn, f"{_REPEATS_SCHEMA}, anchor long"),
                segment_workspace,
            )
            candidates = with_duplicate_key_aggregates(
                segments, ["anchor"], spread_by=["doc", "start"]
            )
            segment_set = F.collect_set(
                F.struct("anchor", "group_size", "start", "windows")
            )
            candidates_by_doc = materialize(
                candidates.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
                    segment_set.alias("segments")
                ),
                workspace,
            )
        shard_results = materialize(
            _search_shards(texts, candidates_by_doc, sizes), workspace
        )
        local_duplicates = shard_results.filter("run IS NULL").select(
            *_POSITION_COLUMNS, "windows"
        )
        cross_shard_duplicates = _merge_shards(
            shard_results.filter("run IS NOT NULL"), sizes
        )
        spans = materialize(
            _merge_duplicate_spans(
                local_duplicates.union(cross_shard_duplicates), window
            )
        )
    return _remove_spans(docs, spans)


def _document_key() -> list[Column]:
    max_id = F.lit(np.iinfo(np.int64).max)
    doc_id = F.coalesce(F.col("doc_id").cast("long"), max_id)
    return [doc_id.alias("doc"), F.hash(text_or_empty()).alias("variant")]


def _find_anchors(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor, and the indices of windows where the previous anchor recurs.

    An anchor recurs when the n-gram entering the window has the same hash. N-grams are a quarter to
    half of the window length, and at least eight bytes.
    """
    hashes = mix64(read_uint64_windows(data)[: len(data) - 7])
    ngram_size = 8
    while 4 * ngram_size <= window:
        hashes = hashes[:-ngram_size] * GOLDEN + (
            hashes[ngram_size:] ^ hashes[ngram_size:] >> 29
        )
        ngram_size *= 2
    anchors = hashes
    n_covered = 1
    ngrams_per_window = window - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered += step
    return anchors, np.flatnonzero(hashes[ngrams_per_window:] == anchors[:-1]) + 1


def _iter_segments(
    data: bytes, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the start offsets, window counts and anchors of a text's segments, block by block."""
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BLOCK):
        block = data[offset : offset + _WINDOWS_PER_BLOCK + window - 1]
        anchors, recurrences = _find_anchors(block, window)
        bounds = _find_run_boundaries(anchors[1:] != anchors[:-1])
        if len(recurrences):
            # A run whose anchor recurs may contain duplicates itself. Split it in two so that the
            # anchor is no longer unique and the run is not skipped.
            _, first_per_run = np.unique(
                np.searchsorted(bounds, recurrences), return_index=True
            )
            bounds = np.union1d(bounds, recurrences[first_per_run])
        if (bounds[1:] - bounds[:-1]).max() > _WINDOWS_PER_SEGMENT:
            bounds = np.union1d(
                bounds, np.arange(0, len(anchors), _WINDOWS_PER_SEGMENT)
            )
        starts = bounds[:-1]
        yield starts + offset, bounds[1:] - starts, anchors[starts].view(np.int64)


def _find_run_boundaries(differs_from_previous: np.ndarray) -> np.ndarray:
    """Return each run's start and the last run's end, given flags for all items but the first."""
    return np.flatnonzero(np.concatenate(([True], differs_from_previous, [True])))


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[dict]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["data"]), _BYTES_PER_BATCH
        ):
            texts = enumerate(batch["data"][row_slice].to_pylist(), row_slice.start)
            blocks = [
                (i, *block)
                for i, data in texts
                for block in _iter_segments(data, window)
            ]
            if blocks:
                block_rows, *columns = zip(*blocks)
                row_indices = np.repeat(
                    block_rows, [len(starts) for starts in columns[0]]
                )
                segments = dict(
                    zip(("start", "windows", "anchor"), map(np.concatenate, columns))
                )
                yield segments | {
                    name: batch[name].take(row_indices)
                    for name in _DOCUMENT_KEY_COLUMNS
                }


def _search_shards(
    texts: DataFrame, candidates_by_doc: DataFrame, sizes: _SizeConfig
) -> DataFrame:
    """Return duplicates within each shard (null `run`) and sorted runs to merge across shards."""

    def attach_segment_data(data: Column) -> Column:
        def add_data_field(segment: Column) -> Column:
            length = segment["windows"] + sizes.window - 1
            return segment.withField(
                "data", F.substring(data, segment["start"] + 1, length)
            )

        return F.transform("segments", add_data_field)

    shards_per_anchor = F.ceil(F.col("group_size") / sizes.segments_per_shard)
    segments = (
        texts.join(candidates_by_doc, _DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(_DOCUMENT_KEY_COLUMNS)
        .select(
            *_DOCUMENT_KEY_COLUMNS, F.inline(bind(F.col("data"), attach_segment_data))
        )
        .repartition("anchor", F.pmod(F.xxhash64("doc", "start"), shards_per_anchor))
        .sortWithinPartitions("anchor", *_POSITION_COLUMNS)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["data"]), sizes.shard_bytes
            ):
                yield from _Shard(batch[row_slice], sizes).findings()

    return map_batches(
        segments,
        search_partition,
        f"{_REPEATS_SCHEMA}, anchor long, lane long, run binary",
    )


class _Shard:
    """Concatenated segments, ordered by anchor and then by corpus position.

    Only the first of any byte-identical segments is indexed, which avoids the worst case for suffix
    array construction.
    """

    def __init__(self, segments: pa.RecordBatch, sizes: _SizeConfig) -> None:
        anchors = segments["anchor"].to_numpy()
        local_counts = np.diff(_find_run_boundaries(anchors[1:] != anchors[:-1]))
        is_cross_shard = (
            np.repeat(local_counts, local_counts) < segments["group_size"].to_numpy()
        )
        content_ids = segments["data"].dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(content_ids), prepend=-1) > 0

        self._sizes = sizes
        self._also_elsewhere = is_cross_shard[is_first]
        self._later_copies = segments.select([*_POSITION_COLUMNS, "windows"]).filter(
            ~is_first
        )
        segments = segments.filter(is_first)
        self._data = b"".join(segments["data"].to_pylist())
        metadata = segments.drop_columns("data")
        self._segments = {
            name: metadata[name].to_numpy() for name in metadata.column_names
        }
        lengths = self._segments["windows"] + sizes.window - 1
        self._offsets = np.cumsum(lengths) - lengths
        self._segment_at = np.repeat(np.arange(len(lengths)), lengths)
        self._suffix_lengths = compute_suffix_lengths(lengths)

    def findings(self) -> Iterator[dict]:
        window = self._sizes.window
        suffix_lengths = self._suffix_lengths
        order = build_suffix_array(self._data, suffix_lengths)
        lcp = build_lcp_array(self._data, suffix_lengths, order)
        is_window = suffix_lengths[order] >= window
        # Identical windows share an anchor, so their order in the shard matches their corpus order.
        earliest = np.minimum.reduceat(
            order[is_window], np.flatnonzero(lcp[is_window] < window)
        )
        is_duplicate = suffix_lengths >= window
        is_duplicate[earliest] = False
        bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        yield self._places(bounds[::2]) | {"windows": bounds[1::2] - bounds[::2]}
        yield dict(zip(self._later_copies.column_names, self._later_copies.columns))
        if self._also_elsewhere.any():
            yield self._sorted_runs(
                earliest[self._also_elsewhere[self._segment_at[earliest]]]
            )

    def _places(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        segment_ids = self._segment_at[positions]
        segment_positions = {
            name: self._segments[name][segment_ids] for name in _POSITION_COLUMNS
        }
        return segment_positions | {
            "start": segment_positions["start"] + positions - self._offsets[segment_ids]
        }

    def _sorted_runs(self, positions: np.ndarray) -> dict:
        """Hash-partition windows, in suffix order, into as many buckets as their anchor has shards.

        A window maps to the same bucket (the `lane` column) in every shard, so each bucket can be
        merged independently.
        """
        window = self._sizes.window
        segment_ids = self._segment_at[positions]
        entries = np.empty(len(positions), self._sizes.entry)
        all_windows = sliding_window_view(np.frombuffer(self._data, np.uint8), window)
        entries["window"] = all_windows[positions].view(entries.dtype["window"]).ravel()
        for name, values in self._places(positions).items():
            entries[name] = values

        words = read_uint64_windows(self._data)
        hashes = np.zeros(len(positions), np.uint64)
        for offset in [*range(0, window - 8, 8), window - 8]:
            hashes = mix64(hashes + words[positions + offset])
        n_buckets = -(
            -self._segments["group_size"][segment_ids] // self._sizes.segments_per_shard
        )
        anchors = self._segments["anchor"][segment_ids]
        buckets = hashes.view(np.int64) % n_buckets
        sort_order = np.lexsort((buckets, anchors))
        anchors = anchors[sort_order]
        buckets = buckets[sort_order]
        starts = _find_run_boundaries(
            (anchors[1:] != anchors[:-1]) | (buckets[1:] != buckets[:-1])
        )[:-1]
        runs = [run.tobytes() for run in np.split(entries[sort_order], starts[1:])]
        return {"anchor": anchors[starts], "lane": buckets[starts], "run": runs}


def _merge_shards(runs: DataFrame, sizes: _SizeConfig) -> DataFrame:
    """Find cross-shard duplicates: windows that occur first in their shard but not the corpus."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, bucket in groupby(iter_rows(batches), itemgetter(0, 1)):
            if duplicates := list(
                _merge_partition_runs(
                    np.frombuffer(run, sizes.entry) for *_, run in bucket
                )
            ):
                positions = {
                    name: np.concatenate([entries[name] for entries in duplicates])
                    for name in _POSITION_COLUMNS
                }
                yield positions | {"windows": np.ones(len(positions["doc"]), np.int32)}

    partitioned = runs.select("anchor", "lane", "run").repartition("anchor", "lane")
    return map_batches(
        partitioned.sortWithinPartitions("anchor", "lane"),
        merge_partition,
        _REPEATS_SCHEMA,
    )


def _merge_partition_runs(runs: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge sorted runs of similar length until one remains, yielding the duplicate entries."""
    pending: list[np.ndarray] = []
    for run in runs:
        while pending and len(pending[-1]) <= 2 * len(run):
            run, duplicates = _merge_runs(pending.pop(), run)
            yield duplicates
        pending.append(run)
    while len(pending) > 1:
        run, duplicates = _merge_runs(pending.pop(-2), pending.pop())
        pending.append(run)
        yield duplicates


def _merge_runs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted runs, returning each window's earliest entry and the dropped duplicates."""
    indices = np.searchsorted(left["window"], right["window"])
    is_match = left["window"][np.minimum(indices, len(left) - 1)] == right["window"]
    left_matches = left[indices[is_match]]
    duplicates = right[is_match]
    right_is_earlier = np.zeros(len(left_matches), bool)
    for name in reversed(_POSITION_COLUMNS):
        right_is_earlier = (duplicates[name] < left_matches[name]) | (
            duplicates[name] == left_matches[name]
        ) & right_is_earlier
    merged = left.copy()
    merged[indices[is_match][right_is_earlier]] = duplicates[right_is_earlier]
    duplicates[right_is_earlier] = left_matches[right_is_earlier]
    return np.insert(merged, indices[~is_match], right[~is_match]), duplicates


def _merge_duplicate_spans(duplicates: DataFrame, window: int) -> DataFrame:
    """Merge overlapping or adjacent duplicate byte ranges into `spans` for each `document`.

    No window is reported twice, so the number of collected ranges is bounded by the text's length
    in bytes, and sorting them by start also sorts them by end.
    """
    end = (F.col("start") + F.col("windows") + window - 1).alias("end")
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", end))).alias("parts")

    def has_gap_before(i: Column) -> Column:
        return F.coalesce(
            F.get("parts", i)["start"] > F.get("parts", i - 1)["end"], F.lit(True)
        )

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first["start"].alias("start"), last["end"].alias("end"))

    first_ranges = F.filter("parts", lambda _, i: has_gap_before(i))
    last_ranges = F.filter("parts", lambda _, i: has_gap_before(i + 1))
    spans = F.zip_with(first_ranges, last_ranges, build_span).alias("spans")
    ranges_by_doc = duplicates.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(sorted_ranges)
    return ranges_by_doc.select(
        F.struct(*_DOCUMENT_KEY_COLUMNS).alias("document"), spans
    )


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    span_lookup = spans.select(F.struct("document", "spans").alias("removed_spans"))
    join_condition = F.struct(*_document_key()) == F.col("removed_spans.document")
    removed_spans = F.coalesce("removed_spans.spans", F.array())
    n_bytes = F.octet_length(text_or_empty())

    def concat_remaining_bytes(data: Column) -> Column:
        starts = F.array_prepend(removed_spans["end"], 0)
        ends = F.array_append(removed_spans["start"], n_bytes)
        parts = F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )
        return F.concat_ws("", parts.cast("array<string>")).cast("binary")

    result = F.struct(
        n_bytes.cast("long").alias("n_bytes"),
        removed_spans.alias("removed_spans"),
        bind(text_or_empty().cast("binary"), concat_remaining_bytes).alias(
            "kept_bytes"
        ),
    )
    return with_struct_fields(
        docs.drop("removed_spans").join(span_lookup, join_condition, "left"), result
    )
