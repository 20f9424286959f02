"""Connected components of a link table, by alternating star contractions.

Every node first points its larger neighbours at its smallest one ("large star"), then its
smaller neighbours too ("small star"), until every component is a star around its smallest
node (Kiveris and others, Connected Components in MapReduce and Beyond, 2014).  Each half
step is one grouped minimum and one join.  The minima are stored before the join, so that
a node with very many links is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tables import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    smallest = stored(edges.groupBy("u").agg(F.least("u", F.min("v")).alias("smallest")), "smallest-neighbours")
    return edges.join(smallest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("smallest").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    near = _with_smallest(edges)
    moved = near.where("v > smallest").select(F.col("v").alias("u"), F.col("smallest").alias("v"))
    own = near.where("v = smallest").select("u", "v")
    return moved.unionByName(own).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node that has a link to another node.

    ``links`` holds pairs of ids in columns ``a`` and ``b``, in either order, repeats
    allowed; a link with a null end or to itself counts for nothing.  ``component`` is the
    smallest node reachable.  An empty table gives an empty result."""
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "links",
    )
    before, now = None, _state(edges)
    while now != before and now[0]:
        edges = stored(_small_star(stored(_large_star(edges), "large-star")), "small-star")
        before, now = now, _state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
