"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node that it can reach.

    Alternates two steps until every component is a star around its smallest
    node: hang each node's larger neighbours on its smallest neighbour, then its
    smaller ones. Neighbour lists are never gathered: both steps are a minimum
    per node joined back to the edges, so one node may hold most of them.
    """
    spark = edges.sparkSession
    folder, step, before = scratch_path(spark, "components"), 0, None
    stars = edges.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    while True:
        seen = Observation()
        total = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("total")
        stars.observe(seen, F.count(F.lit(1)).alias("edges"), total).write.parquet(f"{folder}/{step}")
        stars, now = spark.read.parquet(f"{folder}/{step}"), seen.get
        if now == before:
            break
        before, step = now, step + 1
        both = stars.select(F.col("hi").alias("x"), F.col("lo").alias("y")).union(stars.select("lo", "hi"))
        nearest = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = both.join(nearest, "x").filter("y > x").select(F.col("y").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").filter("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = small.union(least.select("hi", F.col("m").alias("lo"))).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        stars.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    )
