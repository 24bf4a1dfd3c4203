"""Connected components of a link table, in few rounds.

Alternates two contractions until the links stop changing (Kiveris et al.,
"Connected Components in MapReduce and Beyond"): *large-star* hooks each node's
larger neighbours to its smallest neighbour, *small-star* does the same for its
smaller ones.  The number of rounds grows with the logarithm of a component's
size, not with its diameter, so a chain of thousands of links takes a few rounds.

A node with very many links is safe: minima are taken with map-side aggregation,
and the joins that follow are ones adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens import session


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)`` for every node that has a link to another.

    ``component`` is the smallest node reachable.  Links are undirected; repeated
    links, links of a node to itself and links with a NULL end add nothing.
    """
    a, b = F.col(left), F.col(right)
    edges = session.stored(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    state = _fingerprint(edges)
    while True:
        edges = session.stored(_small_star(_large_star(edges)))
        previous, state = state, _fingerprint(edges)
        if state == previous:
            break
    # the links now form stars: each node points at the smallest of its component
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    hooked = edges.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hooked.unionByName(smallest.withColumnRenamed("m", "v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())
