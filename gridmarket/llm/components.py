"""Connected components, computed either on a distributed edge DataFrame or locally within one task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.sources.folders import (
    materialize,
    new_scratch_path,
    scratch_space,
    write_table,
)


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return ``(node, root)`` for every non-root node. A component's root is its smallest node.

    Each iteration hooks every node to its smallest neighbour, shortcuts those hooks by one level, and redirects the
    remaining edges to the hooks (Liu and Tarjan, 2019). The number of iterations is logarithmic. Each is materialized
    to shared storage, which truncates lineage and tolerates executor loss. No component is ever collected in one place.
    """
    spark = input_edges_df.sparkSession
    output_path = new_scratch_path(spark, "components")
    with scratch_space(spark):
        edges_df = materialize(
            _canonicalize_edges(
                input_edges_df.select("a", "b", F.lit(True).alias("moved"))
            ),
            "links",
        )
        while not edges_df.filter("moved").isEmpty():
            edges_df = materialize(
                _canonicalize_edges(_shortcut_edges(edges_df)), "links"
            )
        return write_table(
            edges_df.select("node", F.col("parent").alias("root")), output_path
        )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    return (
        edges_df.filter(F.col("a") != F.col("b"))
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )


def _shortcut_edges(edges_df: DataFrame) -> DataFrame:
    # Materialize the hooks so both joins use a plain shuffle, which lets AQE split partitions skewed by a hot root.
    hooks_df = materialize(
        edges_df.groupBy("node").agg(F.min("parent").alias("hook")), "hooks"
    )
    joined_df = edges_df.join(hooks_df, "node").join(
        hooks_df.toDF("parent", "parent_hook"), "parent", "left"
    )
    is_hook = F.col("parent") == F.col("hook")
    return joined_df.select(
        F.when(is_hook, F.col("node")).otherwise(F.col("hook")).alias("a"),
        F.coalesce("parent_hook", "parent").alias("b"),
        (~is_hook | F.col("parent_hook").isNotNull()).alias("moved"),
    )


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of ``range(n_nodes)`` over the undirected edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
