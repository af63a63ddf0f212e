"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_batches, iter_rows
from tillbook.llm.groups import with_group_aggregates
from tillbook.llm.storage import materialize
from tillbook.sources.scratch import OwnFolder

# A task flushes its forest and starts a new one at this size (about 60 MB).
_NODES_PER_FOREST = 500_000


class UnionFind:
    """Disjoint sets of integers, each represented by its smallest member."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self._parents)

    def find(self, node: int) -> int:
        parents, root = self._parents, node
        while root in parents:
            root = parents[root]
        while node != root:
            parents[node], node = root, parents[node]
        return root

    def union(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.find(left), self.find(right)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def stars(self) -> dict[str, list[int]]:
        """Return each non-root `node` with its `root`, the smallest member of its set."""
        nodes = list(self._parents)
        return {"node": nodes, "root": [self.find(node) for node in nodes]}


def reduce_to_stars(edges: Iterator[tuple[int, int]]) -> Iterator[dict]:
    """Reduce edges to star graphs of (`node`, `root`) pairs, using bounded memory.

    Connectivity is preserved and the number of edges never increases.
    """
    forest = UnionFind()
    for src, dst in edges:
        forest.union(src, dst)
        if len(forest) >= _NODES_PER_FOREST:
            yield forest.stars()
            forest = UnionFind()
    yield forest.stars()


def find_roots(edges: DataFrame, workspace: OwnFolder) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` is a two-column edge list. Each task first reduces its edges to stars with union-find.
    Each iteration then redirects every edge to its root's root, repartitions by node and reruns
    union-find. The edge count never grows and a forest emits one edge per non-root node, so even a
    high-degree node cannot overload a task. The result is materialized in `workspace`.
    """
    folder = OwnFolder.inside(workspace, "links")
    stars = materialize(_run_local_union_find(edges), folder)
    while not _has_converged(stars):
        previous_folder = folder
        folder = OwnFolder.inside(workspace, "links")
        edges_by_node = (
            _apply_pointer_jumping(stars)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        stars = materialize(_run_local_union_find(edges_by_node), folder)
        previous_folder.remove()
    return stars


def _run_local_union_find(edges: DataFrame) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return reduce_to_stars(iter_rows(batches))

    return map_batches(edges, reduce_partition, "node long, root long")


def _get_edge_endpoints(stars: DataFrame) -> DataFrame:
    """Return one row per edge endpoint (`end`), with its parent (`above`) or child (`below`)."""
    null_node = F.lit(None).cast("long")
    parent_edges = stars.select(
        F.col("node").alias("end"), F.col("root").alias("above"), null_node
    )
    return parent_edges.union(stars.select("root", null_node, "node")).toDF(
        "end", "above", "below"
    )


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every child node has exactly one root and no children of its own."""
    by_endpoint = _get_edge_endpoints(stars).groupBy("end")
    is_unresolved = (F.count("above") > 0) & (F.count("*") > 1)
    return (
        not by_endpoint.agg(is_unresolved.alias("unsettled"))
        .filter("unsettled")
        .count()
    )


def _apply_pointer_jumping(stars: DataFrame) -> DataFrame:
    min_parent = F.min("above").alias("higher")
    endpoints = with_group_aggregates(
        _get_edge_endpoints(stars), ["end"], min_parent, spread_by=["below"]
    )
    return endpoints.dropna(subset="below").select(
        F.col("below").alias("node"), F.coalesce("higher", "end").alias("root")
    )
