"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.staging import stage


def connected(edges: DataFrame) -> DataFrame:
    """``label`` and ``component`` (the smallest reachable node) of every node with an edge.

    ``edges`` has two long columns. Alternating star steps: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number of
    rounds grows with the logarithm of the longest chain, and a node with many
    neighbours only ever meets them one aggregate at a time.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y")).where("x > y").distinct()
    now = stage(now, "edges")
    while True:
        both = now.unionAll(now.select(F.col("y").alias("x"), F.col("x").alias("y")))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = both.where("y > x").join(least, "x").select(F.col("y").alias("x"), F.col("m").alias("y")).distinct()
        large = stage(large, "large-star")
        least = large.groupBy("x").agg(F.min("y").alias("m"))
        small = large.join(least, "x").select(F.when(F.col("y") == F.col("m"), F.col("x")).otherwise(F.col("y")).alias("x"), F.col("m").alias("y"))
        after = stage(small.where("x > y").distinct(), "small-star")
        state = lambda frame: frame.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if state(after) == state(now):
            break
        now = after
    roots = after.select("y").distinct()
    return after.select(F.col("x").alias("label"), F.col("y").alias("component")).unionAll(
        roots.select(F.col("y").alias("label"), F.col("y").alias("component"))
    )
