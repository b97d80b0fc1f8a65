"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of ``edges``.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and loops do not
    matter.  A component's smallest node itself has no row, nor have nodes without edges.
    Large-star and small-star steps alternate until every node points at its component's
    smallest node.  Each step is an aggregation and a join, so a node with very many
    neighbours needs no task of its own.
    """
    found = staged(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "components",
    )
    state = None
    while True:
        now = found.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return found.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        both = found.unionByName(found.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.join(nearest, "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(smallest, "u")
            .where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v")))
            .distinct()
        )
        found = staged(small, "components")
