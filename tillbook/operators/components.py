"""Connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import (
    OwnFolder,
    IterationCheckpointer,
    materialize,
    scratch_folder,
)


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Find the connected components of a graph given as a two-column edge list.

    Returns each `node` that is connected to another, the smallest node in its component as
    `component`, and the component's `size`.

    Each iteration merges every node into the highest-degree node among itself and its neighbours.
    A hash reseeded on each iteration breaks ties between nodes of similar degree. A star therefore
    contracts in one iteration, and even a long chain in a logarithmic number of them. No step
    collects a node's neighbours, and both sides of every join are materialized, so Spark can either
    broadcast one side or split the skewed partitions of high-degree nodes.
    """
    edge_checkpointer = IterationCheckpointer()
    member_checkpointer = IterationCheckpointer()
    with scratch_folder(edge_list_df.sparkSession, "merges") as scratch_dir:
        edges_df = edge_checkpointer.store(_distinct_edges(edge_list_df))
        mappings: list[DataFrame] = []
        while not edges_df.isEmpty():
            mappings.append(
                materialize(
                    _choose_representatives(edges_df, len(mappings), scratch_dir),
                    inside=scratch_dir,
                )
            )
            contracted_df = _relabel_nodes(
                _relabel_nodes(edges_df, "a", mappings[-1]), "b", mappings[-1]
            )
            edges_df = edge_checkpointer.store(_distinct_edges(contracted_df))

        # Compose the mappings in reverse order to keep most joins small.
        members_df = edges_df.toDF("node", "leader")
        for mapping_df in reversed(mappings):
            members_df = member_checkpointer.store(
                _relabel_nodes(mapping_df, "leader", members_df)
            )
    components_df = members_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return members_df.join(materialize(components_df), "leader").drop("leader")


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    src, dst = map(F.col, edges_df.columns)
    endpoints = F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    return edges_df.filter(src != dst).select(*endpoints).distinct()


def _choose_representatives(
    edges_df: DataFrame, seed: int, scratch_dir: OwnFolder
) -> DataFrame:
    """Map each `node` to the representative (`leader`) it merges into in this iteration."""
    bidirectional_df = edges_df.union(edges_df.select("b", "a")).toDF("node", "leader")
    log_degrees_df = bidirectional_df.groupBy("leader").agg(
        F.floor(F.log2(F.count("*"))).alias("standing")
    )
    ranks_df = materialize(log_degrees_df, inside=scratch_dir)
    self_loops_df = ranks_df.withColumn("node", F.col("leader"))
    priority = F.struct(
        "standing", F.xxhash64("leader", F.lit(seed)).alias("luck"), "leader"
    )
    return (
        bidirectional_df.join(ranks_df, "leader")
        .unionByName(self_loops_df)
        .groupBy("node")
        .agg(F.max(priority)["leader"].alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.toDF(column, "_moved_to")
    relabelled_df = df.join(lookup_df, column, "left").withColumn(
        column, F.coalesce("_moved_to", column)
    )
    return relabelled_df.select(*df.columns)
