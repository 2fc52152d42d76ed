"""Connected components of a graph of links, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchflow.session import shared_dir


def roots(links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with.

    ``links`` has the long columns ``a`` and ``b``. Returns ``node`` and ``root`` for every node
    that isn't the smallest of its component; nodes without links don't appear. In each round
    all neighbours of a node are tied to the smallest one, first those above it and then those
    below it, until every component is a star. Rounds grow with the logarithm of a component's
    length. Each is written to the checkpoint folder, so that lost executors cost one round.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("m"))
        tied = up.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = tied.select("e.*").where("a > b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
