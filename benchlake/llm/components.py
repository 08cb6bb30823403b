"""Connected components of a large graph, computed in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import release, store


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang every node's neighbours on the smallest of them.

    Both ways, only neighbours larger than the node move; otherwise links lead
    from the larger to the smaller node and the node itself moves too.
    """
    around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node but the smallest ones.

    ``links`` has two integer columns. Alternating star rounds end when all
    nodes hang on their component's smallest node; the rounds grow with the
    logarithm of the graph.
    """
    a, b = links.columns
    edges = store(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        closer = store(_stars(_stars(edges, True), False), "links")
        release(edges)
        edges = closer
