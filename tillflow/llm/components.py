"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrow import saved


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that it reaches, for every node of the edges ``a``, ``b``.

    Each round hangs the neighbours of every node on the smallest of them, first the larger
    neighbours and then the smaller ones, until all nodes hang on their component's smallest.
    Rounds grow with the logarithm of the longest path; no node's neighbours are gathered.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().transform(saved)
    before = None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = (edges.join(least, "a").select("a", "least", "b").select(F.inline(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))).filter("a > b").distinct().transform(saved))
