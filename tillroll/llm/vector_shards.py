"""Search a table of vectors shard by shard: an index for each shard, and blocks of queries that visit all shards."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import sorted_groups
from tillroll.session import scratch_path

BLOCK = 1024

Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def usable(vectors: DataFrame, zero: bool) -> DataFrame:
    """(vec_id, vector as doubles) of rows with an id and only finite components; all-zero ones if ``zero``.

    Rows that share a vec_id count once, with the smallest vector.
    """
    vector = F.col("embedding").cast("array<double>")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", fine))
    if not zero:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def search_shards(
    vectors: DataFrame,
    is_query: Column,
    shard_rows: int,
    build: Callable[[np.ndarray, np.ndarray], object],
    search: Callable[[object, np.ndarray, np.ndarray], Found],
    k: int,
    nearest_first: bool,
) -> DataFrame:
    """The ``k`` best of all shards for every query: query_id, rank, vec_id, score; ties to the smaller vec_id.

    ``build`` makes the index of one shard from its ids and vectors; ``search``
    returns query ids, found ids and scores for one block of queries. Vectors
    are compared with those of the same length only. A task holds one index and
    one block at a time.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "vectors")
    vectors.withColumn("size", F.size("vector")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    counts = vectors.groupBy("size").agg(F.count("*").alias("n"), F.count(F.when(is_query, 1)).alias("asked"))
    counts = counts.select("size", F.ceil(F.col("n") / shard_rows).alias("shards"), F.ceil(F.col("asked") / BLOCK).alias("blocks"))
    rows = vectors.join(F.broadcast(counts), "size")  # one row for each length of vectors
    shard = F.pmod(F.xxhash64("vec_id"), F.col("shards"))
    data = rows.select(F.xxhash64("size", shard).alias("shard"), F.lit(-1).cast("long").alias("block"), "vec_id", "vector")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("blocks"))
    every = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1), lambda s: F.xxhash64("size", s)))
    asked = rows.filter(is_query).select(every.alias("shard"), block.alias("block"), "vec_id", "vector")
    total = counts.agg(F.sum("shards")).first()[0] or 1
    work = data.union(asked).withColumn("part", F.xxhash64("shard", "block"))
    work = work.repartition(int(total), "shard").sortWithinPartitions("shard", "block", "vec_id")

    def run(batches):
        index, held = None, None
        for group in sorted_groups(batches, "part"):
            ids = group.column("vec_id").to_numpy()
            matrix = group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            if group.column("block")[0].as_py() < 0:
                index, held = build(ids, matrix), group.column("shard")[0].as_py()
            elif held == group.column("shard")[0].as_py():
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in search(index, ids, matrix)], names=["query_id", "vec_id", "score"])

    kind = "double" if nearest_first else "long"
    found = work.mapInArrow(run, f"query_id long, vec_id long, score {kind}")
    order = Window.partitionBy("query_id").orderBy(F.asc("score") if nearest_first else F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
