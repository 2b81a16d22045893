"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest
    one, then its smaller neighbours. Each step is an aggregation and a join on single nodes, so a node
    with very many neighbours is never gathered in one place, and the number of rounds grows with the
    logarithm of the graph. Each round is written to the shared work folder.
    """
    now = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (state := now.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        down = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        pairs = down.join(lowest, "a")
        now = materialize(
            pairs.select("a", F.col("low").alias("b"))
            .unionByName(pairs.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(),
            "links",
        )
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
