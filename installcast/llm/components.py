"""Connected components, computed with distributed joins for edge tables or in memory for small graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from installcast.operators.lookup import Lookup, join_lookups
from installcast.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots themselves have no row.

    The two columns of `edges` are the endpoints. Large-star and small-star steps alternate until only stars
    remain (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). This takes a polylogarithmic
    number of steps even for long chains, and never increases the edge count.
    """
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = stage(oriented.filter(col("node") != col("root")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges), "edges")), "edges")
    return edges


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node below `n_nodes`, given the edges (src, dst)."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("first_end"), count("*").alias("degree")
    )
    return degrees.filter((col("first_end") == 0) & (col("degree") > 1)).isEmpty()


def _build_min_neighbour_lookup(edges: DataFrame, join_key: str) -> Lookup:
    return Lookup.build(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest")),
        [join_key],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_lookups(edges, _build_min_neighbour_lookup(edges, "root"))
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = join_lookups(edges, _build_min_neighbour_lookup(edges, "node"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
