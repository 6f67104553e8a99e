"""Connected components of a graph whose edges are rows, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionary.session import materialize


def _hook(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest node among them.

    ``edges`` point from ``u`` to ``v``. The smallest neighbour is a partial aggregate, and the
    join back to the edges has one row a node on its right, so a node with very many
    neighbours is split like any skewed join key.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    return edges.join(least, "u")


def _flat(edges: DataFrame) -> bool:
    """Whether every node either is a root or points to a single root."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("met")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("met")))
    nodes = ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("met").alias("met"))
    return nodes.agg(F.count_if(F.expr("points > 1 OR points > 0 AND met > 0"))).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge: ``(node, root)``.

    ``edges`` has two columns of one orderable type; direction, repeats and self-loops do not
    matter, and rows with a null are ignored. Alternates linking larger neighbours and linking
    smaller neighbours to the local minimum, which flattens every component to a star in a
    number of rounds that grows with the logarithm of its size. Each round is written to the
    session's checkpoint folder, so a lost executor costs no earlier round.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = materialize(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                      .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    while not _flat(now):
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hook(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        hooked = _hook(large)
        small = (hooked.select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(hooked.select("u", F.col("least").alias("v")))
                 .where("u != v").distinct())
        now = materialize(small)
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
