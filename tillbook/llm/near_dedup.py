"""Near-duplicate detection based on the Jaccard similarity of word shingle sets."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import map_batches, map_bytes, iter_rows
from tillbook.llm.bloom import rows_with_keys, rows_without_keys
from tillbook.llm.columns import with_struct_fields
from tillbook.llm.groups import with_duplicate_key_aggregates, with_group_aggregates
from tillbook.llm.storage import materialize, create_temp_workspace
from tillbook.llm.superminhash import (
    compute_band_keys,
    build_shingle_set,
    compute_signatures,
)
from tillbook.llm.union_find import find_roots, reduce_to_stars
from tillbook.sources.scratch import OwnFolder


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent` percent.

    Two documents are candidates if their signatures match in any of `bands` bands of `band_rows`
    rows. With the defaults, the false negative rate is below 1 in 100,000 at the threshold and
    below 1 in 10^10 at 85% similarity. A task compares two blocks of `block_shingles` shingles at a
    time, which bounds memory use without affecting the result.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError(
                "All settings must be positive, and the percentage 100 at most"
            )

    def reached_by(self, n_shared, left_size, right_size):
        """Return whether two sets with `n_shared` common elements meet the Jaccard threshold."""
        return 100 * n_shared >= self.percent * (left_size + right_size - n_shared)


def group_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept` for each input row. `component_id` is
    the smallest document ID in the component, and that document is marked `kept`. Every edge is
    verified against the full shingle sets.

    1. Link documents with identical shingle sets and select one representative per set.
    2. Assign the representatives to LSH buckets, one per band of their SuperMinHash signatures.
    3. Compare each bucket member with the bucket's most central member. This resolves most buckets.
    4. In buckets that still span several components, either prune each cross-component pair using
       an upper bound on its shared shingles or compare it exactly. Bucket size is not capped.

    Texts without words are never linked. Neither are rows with a null ID, which are kept with a
    null `component_id`. Rows that share an ID are one document, linked through any of their texts.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with create_temp_workspace(docs) as workspace:
        sketches = materialize(
            with_struct_fields(texts, _compute_sketch(similarity)).drop("text"),
            workspace,
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        members = materialize(_get_bucket_members(valid_sketches, workspace), workspace)
        candidate_ids = materialize(members.select("doc_id").distinct(), workspace)
        candidates = materialize(
            rows_with_keys(texts, F.col("doc_id"), candidate_ids), workspace
        )

        centre_edges = _compare_candidates(
            _group_by_bucket_centre(members, workspace), candidates, similarity
        )
        roots = find_roots(materialize(centre_edges, workspace), workspace)
        remaining = _find_remaining_candidates(
            _with_components(members, roots), candidates, similarity, workspace
        )
        remaining_edges = materialize(
            _compare_candidates(remaining, candidates, similarity), workspace
        )

        min_doc_id = F.min("doc_id").alias("first")
        exact_matches = with_duplicate_key_aggregates(
            valid_sketches.select("doc_id", "digest"), ["digest"], min_doc_id
        )
        edges = roots.union(remaining_edges).union(
            exact_matches.select("doc_id", "first")
        )
        clustered = _with_components(
            sketches.select("doc_id", "n_shingles"), find_roots(edges, workspace)
        )
        return materialize(clustered).withColumn(
            "kept", F.equal_null("doc_id", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that `group_near_copies` marks as `kept`, unchanged."""
    duplicates = group_near_copies(docs, similarity).filter("NOT kept")
    return rows_without_keys(
        docs, F.col("doc_id").cast("long"), duplicates.select("doc_id")
    )


def _compute_sketch(similarity: SimilarityConfig) -> Column:
    def sketch_batch(texts: list[bytes]) -> list[dict]:
        shingle_sets = [
            build_shingle_set(text, similarity.shingle_words) for text in texts
        ]
        signatures = compute_signatures(
            shingle_sets, similarity.bands * similarity.band_rows
        )
        return [
            {
                "n_shingles": len(shingles),
                "digest": hashlib.sha256(shingles).digest(),
                "buckets": band_keys,
            }
            for shingles, band_keys in zip(
                shingle_sets, compute_band_keys(signatures, similarity.bands)
            )
        ]

    return map_bytes(
        F.col("text"),
        sketch_batch,
        "n_shingles long, digest binary, buckets array<long>",
    )


def _get_bucket_members(sketches: DataFrame, workspace: OwnFolder) -> DataFrame:
    """Deduplicate by shingle set and return the members of each non-singleton `bucket`.

    A document's `centrality` is the total size of those of its buckets. An original text scores
    higher because it collides with its variants more often than they collide with each other.
    """
    representatives = sketches.groupBy("digest", "n_shingles", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    representatives = materialize(representatives.drop("digest"), workspace)
    members = representatives.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    centrality = F.sum("group_size").over(Window.partitionBy("doc_id"))
    return (
        with_duplicate_key_aggregates(members, ["bucket"])
        .withColumn("centrality", centrality)
        .drop("group_size")
    )


def _most_central(column: str) -> Column:
    return F.max_by(column, F.struct("centrality", "doc_id"))


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _group_by_bucket_centre(members: DataFrame, workspace: OwnFolder) -> DataFrame:
    """Group the members of all buckets that share a centre, as input for `_compare_candidates`."""
    with_centre = with_duplicate_key_aggregates(
        members, ["bucket"], _most_central("doc_id").alias("centre")
    )
    candidates = with_centre.select(
        F.col("centre").alias("group"),
        "doc_id",
        "n_shingles",
        F.col("doc_id").alias("component_id"),
        (F.col("doc_id") == F.col("centre")).alias("is_probe"),
    )
    return materialize(candidates.distinct(), workspace)


def _find_remaining_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: OwnFolder,
) -> DataFrame:
    """Find members that may still match another component in their bucket, for `_compare_candidates`.

    A document's overlap with such a match is bounded by the number of its shingles that occur
    outside its own component. This prunes, in linear time, large buckets caused by boilerplate.
    Buckets with the same centre have mostly the same members, so they are merged into one group.
    """
    spans_components = (F.min("component_id") < F.max("component_id")).alias("mixed")
    unresolved = with_group_aggregates(
        members, ["bucket"], spans_components, having="mixed AND group_size > 2"
    )
    unresolved = materialize(unresolved.drop("mixed", "group_size"), workspace)
    unresolved_docs = (
        unresolved.select("doc_id", "component_id").distinct().join(texts, "doc_id")
    )
    shared_counts = _count_cross_component_shingles(
        unresolved_docs, similarity, workspace
    )

    max_shared = F.least("shared", "n_shingles")
    size = F.col("n_shingles")
    eligible = unresolved.join(shared_counts, "doc_id").filter(
        similarity.reached_by(max_shared, size, max_shared)
    )
    centre_aggs = _most_central("doc_id").alias("group"), _most_central(
        "component_id"
    ).alias("main")
    bucket_aggs = spans_components, F.min(size).alias("smallest"), *centre_aggs
    with_stats = with_group_aggregates(
        materialize(eligible, workspace), ["bucket"], *bucket_aggs, having="mixed"
    )
    candidates = with_stats.filter(
        similarity.reached_by(max_shared, size, F.col("smallest"))
    ).select(
        "group",
        "doc_id",
        "n_shingles",
        "component_id",
        (F.col("component_id") != F.col("main")).alias("is_probe"),
    )
    return materialize(candidates.distinct(), workspace)


def _count_cross_component_shingles(
    docs: DataFrame, similarity: SimilarityConfig, workspace: OwnFolder
) -> DataFrame:
    """Count each document's shingles that also occur in another component, as `shared`."""

    def shingle_batch(texts: list[bytes]) -> list[np.ndarray]:
        return [
            build_shingle_set(text, similarity.shingle_words).view(np.int64)
            for text in texts
        ]

    shingle = F.explode(map_bytes(F.col("text"), shingle_batch, "array<long>")).alias(
        "shingle"
    )
    doc_shingles = materialize(
        docs.select("doc_id", "component_id", shingle), workspace
    )
    spans_components = (F.min("component_id") < F.max("component_id")).alias("mixed")
    shared_shingles = with_group_aggregates(
        doc_shingles, ["shingle"], spans_components, having="mixed"
    )
    return shared_shingles.groupBy("doc_id").agg(F.count("*").alias("shared"))


def _compare_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each probe with all members of its `group` and return edges between components.

    Probes and members are hashed into blocks, and each tile (a probe block paired with a member
    block) is processed independently. Tasks emit only edges that merge components, so candidate
    pairs are never materialized as rows.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("n_shingles"))) / similarity.block_shingles
        )

    def build_tile(probe_block: Column, member_block: Column) -> Column:
        is_tile_probe = F.col("is_probe") & (probe_block == doc_probe_block)
        return F.struct(
            probe_block.alias("across"),
            member_block.alias("down"),
            is_tile_probe.alias("probes"),
        )

    def list_block_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    doc_probe_block = F.pmod(F.xxhash64("doc_id"), F.col("probe_blocks"))
    doc_member_block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    member_tiles = F.transform(
        list_block_ids("probe_blocks"), lambda n: build_tile(n, doc_member_block)
    )
    other_blocks = F.array_remove(list_block_ids("blocks"), doc_member_block)
    probe_tiles = F.transform(other_blocks, lambda n: build_tile(doc_probe_block, n))
    tiles = F.when(F.col("is_probe"), F.concat(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )

    block_counts = count_blocks(F.col("is_probe")).alias("probe_blocks"), count_blocks(
        F.lit(True)
    ).alias("blocks")
    tiled = (
        with_group_aggregates(
            members, ["group"], *block_counts, having="probe_blocks > 0"
        )
        .join(texts, "doc_id")
        .select("group", F.inline(tiles), "component_id", F.col("text").cast("binary"))
        .repartition("group", "across", "down")
        .sortWithinPartitions("group", "across", "down")
    )
    compare = partial(_compare_tiles, similarity=similarity)
    return map_batches(tiled, compare, "node long, root long")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[dict]:
    tiles = (
        list(zip(*rows))[3:]
        for _, rows in groupby(iter_rows(batches), itemgetter(0, 1, 2))
    )
    return reduce_to_stars(
        chain.from_iterable(_find_tile_edges(*tile, similarity) for tile in tiles)
    )


def _find_tile_edges(
    is_probe: Sequence[bool],
    component_ids: Sequence[int],
    texts: Sequence[bytes | None],
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    shingle_sets = [
        build_shingle_set(text or b"", similarity.shingle_words) for text in texts
    ]
    sizes, component_ids = np.array(
        [len(shingles) for shingles in shingle_sets]
    ), np.array(component_ids)
    end_offsets = np.cumsum(sizes)
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    non_empty = np.flatnonzero(sizes)
    for probe in non_empty[np.array(is_probe)[non_empty]]:
        in_probe = np.zeros(len(unique_shingles), bool)
        in_probe[
            shingle_ids[end_offsets[probe] - sizes[probe] : end_offsets[probe]]
        ] = True
        n_shared = np.add.reduceat(
            in_probe[shingle_ids], (end_offsets - sizes)[non_empty], dtype=np.int64
        )
        matches = non_empty[
            similarity.reached_by(n_shared, sizes[probe], sizes[non_empty])
        ]
        src = int(component_ids[probe])
        yield from ((src, dst) for dst in set(component_ids[matches].tolist()))
