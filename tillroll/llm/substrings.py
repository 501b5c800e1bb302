"""Remove passages that occur more than once in a corpus, with an FM-index for each shard.

Two equal windows of words also agree in the rarest-looking short run within
them, their anchor. Neighbouring windows with one anchor form a segment, and only
segments with equal anchors can hold equal windows. So each shard takes the
segments of its anchors, one for each distinct content and its number of copies,
builds a compressed index of them and streams them through it to find the repeated
runs. Documents never meet the whole corpus, and anchors that occur once go nowhere.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillroll.llm.batches import Words, map_text, mix, slices, sorted_groups, window_hashes
from tillroll.llm.fm_index import repeated_runs
from tillroll.session import scratch_path

GRAM = 8
SHARD = 20_000
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for sums over any range of up to 2^bits words."""
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(2**bits, b, np.uint64)])) for b in (BASE, UNBASE))


def segments(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window (from the text's start), number of windows, anchor and content hash."""
    grams = window_hashes(hashes, GRAM)
    n = len(hashes) - width + 1
    empty = np.empty(0, np.int64)
    if n <= 0:
        return empty, empty, empty, empty, empty
    bits = int(len(hashes)).bit_length()
    low = np.uint64((1 << bits) - 1)
    least, span, reach = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, width - GRAM + 1
    while span * 2 <= reach:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:n], least[reach - span : reach - span + n])
    place = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    inside = np.arange(n) + width <= starts[text + 1]
    change = np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, n))
    first, count = first[inside[first]], count[inside[first]]
    up, down = _powers(max(20, bits))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes) * up[: len(hashes)])])
    content = mix((sums[first + count + width - 1] - sums[first]) * down[first] + count.astype(np.uint64))
    return text[first], first - starts[text[first]], count, grams[place[first]].view(np.int64), content.view(np.int64)


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """``docs`` without the words of passages that occur again, plus ``n_words`` (before) and ``n_removed``.

    A word goes if any window of ``width`` consecutive words that covers it also
    starts elsewhere, in the same document or another; all occurrences go. Words
    are separated by ASCII white space and the kept ones joined by single blanks. A
    null text has no words and comes back empty. Rows are documents of their own
    even if they share an id. Input columns named n_words or n_removed are replaced.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "passages")

    def table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    names = ["text_row", "first", "windows", "anchor", "content"]

    def anchored(batches):
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            text, *found = segments(words.hashes(), words.starts, width)
            yield pa.RecordBatch.from_arrays([part.column("text_row").take(pa.array(text)), *map(pa.array, found)], names=names)

    row = F.xxhash64("doc_id", "text").alias("text_row")
    all_segments = docs.select(row, "text").mapInArrow(anchored, ", ".join(f"{n} long" for n in names))
    repeated = table(all_segments.groupBy("anchor").count().filter("count > 1").select("anchor"), "repeated")
    shared = table(all_segments.join(repeated, "anchor"), "shared")
    one = F.min(F.struct("text_row", "first", "windows")).alias("one")
    distinct = table(shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), one), "distinct")
    per_anchor = table(distinct.groupBy("anchor").agg(F.count("*").alias("contents")), "anchors")
    asked = distinct.join(per_anchor, "anchor").select("one.*", "anchor", "content", "copies", "contents")
    asked = table(asked.groupBy("text_row").agg(F.collect_list(F.struct("first", "windows", "anchor", "content", "copies", "contents")).alias("asked")), "asked")
    total = max(1, -(-(per_anchor.agg(F.sum("contents")).first()[0] or 0) // SHARD))
    names_held = ["anchor", "content", "copies", "contents", "words"]

    def contents(batches):
        """The words of the wanted segments, as 64-bit hashes."""
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            hashes = words.hashes()
            rows = []
            for start, wanted in zip(words.starts, part.column("asked").to_pylist()):
                for s in wanted:
                    a = start + s["first"]
                    rows.append((s["anchor"], s["content"], s["copies"], s["contents"], hashes[a : a + s["windows"] + width - 1].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names_held)

    with_text = docs.select(row, "text").join(asked, "text_row").dropDuplicates(["text_row"])
    held = table(with_text.mapInArrow(contents, "anchor long, content long, copies long, contents long, words binary"), "held")
    span = "anchor long, content long, start long, end long"

    # An anchor with more contents than a shard holds is split further: its windows are counted one by one.
    def single(batches):
        for batch in batches:
            for anchor, content, copies, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "copies", "words"))):
                keys = window_hashes(np.frombuffer(data, np.uint64), width).view(np.int64)
                same = [pa.array([x] * len(keys), pa.int64()) for x in (anchor, content, copies)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(len(keys))), pa.array(keys)], names=["anchor", "content", "copies", "start", "key"])

    shards = held.filter(F.col("contents") <= SHARD).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(total)))
    shards = shards.select("shard", "anchor", "content", "copies", "words").repartition(int(total), "shard").sortWithinPartitions("shard")

    def searched(batches):
        for group in sorted_groups(batches, "shard"):
            pieces = [np.frombuffer(w, np.uint64) for w in group.column("words").to_pylist()]
            runs = repeated_runs(pieces, width, 2 * width, group.column("copies").to_numpy() > 1)
            anchor, content = group.column("anchor").to_pylist(), group.column("content").to_pylist()
            rows = [(anchor[k], content[k], a, b) for k, found in enumerate(runs) for a, b in found]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["anchor", "content", "start", "end"])

    found = shards.mapInArrow(searched, span)
    if not (large := held.filter(F.col("contents") > SHARD)).isEmpty():
        slim = large.select("anchor", "content", "copies", "words")
        windows = table(slim.mapInArrow(single, "anchor long, content long, copies long, start long, key long"), "windows")
        again = table(windows.groupBy("key").agg(F.sum("copies").alias("copies")).filter("copies > 1").select("key"), "again")
        found = found.unionAll(windows.join(again, "key").select("anchor", "content", "start", (F.col("start") + width).alias("end")))
    found = table(found, "found")
    place = [(F.col("first") + F.col(c)).alias(name) for c, name in (("start", "first"), ("end", "end"))]
    every = shared.join(found, ["anchor", "content"]).select("text_row", *place)
    every = every.groupBy("text_row").agg(F.collect_set(F.struct("first", "end")).alias("_spans")).withColumnRenamed("text_row", "_row")

    def without(part: pa.RecordBatch) -> dict[str, pa.Array]:
        words = Words(part.column("text"))
        marks = np.zeros(len(words.codes) + 1, np.int64)
        for start, spans in zip(words.starts, part.column("_spans").to_pylist()):
            for span in spans or ():
                marks[start + span["first"]] += 1
                marks[start + span["end"]] -= 1
        kept = np.cumsum(marks)[:-1] == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[words.starts]
        flat = words.unique.take(pa.array(words.codes[kept]))
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), flat), " ")
        n_words = np.diff(words.starts)
        return {"text": texts, "n_words": pa.array(n_words), "n_removed": pa.array(n_words - np.diff(ends))}

    joined = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(every, "_row", "left")
    result = map_text(joined, {"text": StringType(), "n_words": LongType(), "n_removed": LongType()}, without)
    return result.select(*[c for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")
