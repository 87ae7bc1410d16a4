"""Connected components of a graph that is kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonledger.session import stored


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def _hung_under_least(pairs: DataFrame) -> DataFrame:
    """Edges (a, b): each neighbour b of a node a, and a itself, hung under the least of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return pairs.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges``; root is the least node that can be reached.

    ``edges`` has two columns of one orderable type, in either direction, repeats allowed; edges
    with a null end and loops are ignored.  Alternates two steps until nothing changes: hang larger neighbours
    under the least neighbour, then smaller ones.  Each step is a map-side combined minimum and a
    join, so neither a long chain nor a node with very many neighbours meets in one task.
    """
    left, right = edges.columns
    edges = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"),
                         (F.col(left) != F.col(right)).alias("apart")).filter("apart").select("a", "b").distinct()
    edges = stored(edges, "edges")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = _hung_under_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a != b").distinct()
        smaller = _hung_under_least(larger)
        smaller = smaller.select("a", F.col("least").alias("b")).union(smaller.select("b", "least")).filter("a != b")
        edges = stored(smaller.distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
