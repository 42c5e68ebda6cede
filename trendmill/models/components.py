"""Connected components of a graph of symbols.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It converges in a few iterations even on long chains, and never increases the edge
count.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.operators.skew import salted_join
from trendmill.session import checkpoint_reliably, register_module_by_value

register_module_by_value(__name__)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to the minimum node of its component.

    Input edges must point from a `member` to a smaller `root`. Each task first contracts its edges
    locally, which often makes the distributed iterations unnecessary.
    """
    contracted = input_edges.hint("rebalance", "root").mapInPandas(
        _contract_batches, input_edges.schema
    )
    edges = checkpoint_reliably(contracted.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_reliably(
            _small_star(checkpoint_reliably(_large_star(edges)))
        )
    return edges


def compute_star_edges(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pd.DataFrame:
    """Compute the connected components of an in-memory graph as member-to-root edges.

    `src` and `dst` give the edge endpoints as indices into `nodes`, which must be sorted.
    """
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        src_roots, dst_roots = roots[src], roots[dst]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pd.DataFrame({"member": nodes, "root": nodes[roots]})[
        roots != np.arange(len(nodes))
    ]


def _contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for edges in batches:
        nodes, endpoints = np.unique(
            edges[["member", "root"]].to_numpy().T, return_inverse=True
        )
        yield compute_star_edges(nodes, *endpoints.reshape(2, -1))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that appears as a `member` has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "member")).alias("hangs", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("degree")
    )
    return node_stats.where("hangs = 1 AND degree > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(F.col("member").alias(node_column)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, _find_min_neighbours(edges, "root"), ["root"], "member", how="left"
    )
    return joined.select("member", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges, _find_min_neighbours(edges, "member"), ["member"], "root"
    )
    new_member = F.when(F.col("root") == F.col("least"), F.col("member")).otherwise(
        F.col("root")
    )
    return joined.select(
        new_member.alias("member"), F.col("least").alias("root")
    ).distinct()
