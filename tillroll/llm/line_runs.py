"""Drop lines that many documents repeat, with an index of line keys kept as levelled sorted runs.

Every line has a key: the line without white space at its ends and with ASCII
letters lower-cased. The index stores, per key, in how many documents it was
seen and the largest document id. Batches of documents enter from the largest
ids down. Each batch is first anti-joined with the keys that a run shows as settled
(seen often enough: nothing more can change their outcome), then added as a
sorted run of its own. When a level holds ``fanout`` runs they are merged into
one run of the next level, so a key is rewritten only a logarithmic number of
times however many batches arrive. Keys that only several runs together settle
are found when these runs are merged.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType

from tillroll.llm.batches import document_key, map_text
from tillroll.session import scratch_path

CORE_ROWS = 4_000_000  # keys that one core sorts at a time
WHITE = " \t\n\x0b\x0c\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """A 128-bit key of a line, or None if fewer than ``min_chars`` characters are left."""
    bare = line.strip(WHITE)
    return xxhash.xxh3_128_digest(bare.encode().lower()) if len(bare) >= min_chars else None


class LineRuns:
    """Levelled sorted runs of (key, n_docs, last_doc) under a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str, settled_at: int, fanout: int = 4):
        self.spark, self.folder, self.settled_at, self.fanout = spark, folder, settled_at, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-run{self.written}"
        self.written += 1
        run.sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _paths(self) -> list[str]:
        return [p for level in self.levels for p in level]

    def settled(self) -> DataFrame:
        """Every key seen often enough in all runs together, with the largest document id that holds it."""
        return self._merged(self._paths()).filter(F.col("n_docs") >= self.settled_at)

    def add(self, batch: DataFrame) -> None:
        """Add one row per (key, doc) of documents whose ids lie below all that were added before."""
        if paths := self._paths():
            settled = self.spark.read.parquet(*paths).filter(F.col("n_docs") >= self.settled_at)
            batch = batch.join(settled.select("key"), "key", "left_anti")
        self._write(batch.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc").alias("last_doc")), 0)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int | None = None, fanout: int = 4
) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    Keys of at least ``min_chars`` characters held by at least ``min_docs``
    documents lose all their lines except in the largest doc_id that holds them.
    A null or empty text has one empty line and comes back empty. Rows that
    share a doc_id count as one document; so do rows without one, which rank
    below all others. Input columns named n_lines or n_dropped are replaced.
    By default a batch is what all cores sort at a time, and there are enough
    batches for at least one merge of runs.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "lines")

    def keys_of(part: pa.RecordBatch) -> dict[str, pa.Array]:
        found = []
        for text in part.column("text").to_pylist():
            keys = {line_key(line, min_chars) for line in text.split("\n")} if text else set()
            found.append(sorted(keys - {None}))
        return {"keys": pa.array(found, pa.list_(pa.binary()))}

    slim = docs.select(document_key().alias("doc"), "text")
    held = map_text(slim, {"keys": ArrayType(BinaryType())}, keys_of, keep=["doc"])
    held.select("doc", F.explode("keys").alias("key")).write.parquet(f"{folder}/held")
    held = spark.read.parquet(f"{folder}/held")
    per_doc = held.dropDuplicates(["doc", "key"]) if _repeats_ids(docs) else held

    runs = LineRuns(spark, folder, min_docs, fanout)
    batches = batches or max(fanout + 1, -(-held.count() // (CORE_ROWS * spark.sparkContext.defaultParallelism)))
    cuts = sorted(set(per_doc.approxQuantile("doc", [k / batches for k in range(1, batches)], 0.1 / batches)), reverse=True)
    above = None
    for cut in [*map(int, cuts), None]:
        part = per_doc if cut is None else per_doc.filter(F.col("doc") > cut)
        runs.add(part if above is None else part.filter(F.col("doc") <= above))
        above = cut if cut is not None else above
    runs.settled().write.parquet(f"{folder}/settled")
    drops = (
        held.join(spark.read.parquet(f"{folder}/settled"), "key")
        .filter(F.col("doc") < F.col("last_doc"))
        .groupBy("doc")
        .agg(F.collect_set("key").alias("_dropped_keys"))
    )

    def without(part: pa.RecordBatch) -> dict[str, pa.Array]:
        kept, n_lines, n_dropped = [], [], []
        for text, dropped in zip(part.column("text").to_pylist(), part.column("_dropped_keys").to_pylist()):
            lines = (text or "").split("\n")
            n_lines.append(len(lines))
            if dropped:
                gone = set(dropped)
                lines = [line for line in lines if line_key(line, min_chars) not in gone]
            n_dropped.append(n_lines[-1] - len(lines))
            kept.append("\n".join(lines))
        return {"text": pa.array(kept, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}

    joined = docs.withColumn("_doc", document_key()).join(drops.withColumnRenamed("doc", "_doc"), "_doc", "left")
    result = map_text(joined, {"text": StringType(), "n_lines": LongType(), "n_dropped": LongType()}, without)
    order = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return result.select(*order, "n_lines", "n_dropped")


def _repeats_ids(docs: DataFrame) -> bool:
    """Whether several rows share a document id."""
    ids = docs.select(document_key().alias("doc"))
    return not ids.groupBy("doc").count().filter("count > 1").isEmpty()
