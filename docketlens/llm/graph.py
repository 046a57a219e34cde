"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (u long, v long); the component is its smallest node.

    Each pass links every node's larger neighbours to the smallest one, then every
    node and its smaller neighbours to the smallest of these, until all components
    are stars.  That takes a few passes, whatever the number of nodes.  Between
    passes the edges are written to the shared checkpoint folder.
    """
    edges = saved(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u")
        small = small.select("u", F.col("low").alias("v")).union(small.select("v", "low")).where("u != v").distinct()
        edges = saved(small)
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    """Changes when the edges do."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
