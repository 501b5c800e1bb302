"""Group documents whose sets of word shingles are nearly the same.

Every distinct set gets a MinHash signature. Sets are posted under the value of
each coordinate in a prefix of the signature, and lists of one value are merged
to find candidates: two sets at the wanted similarity share a value in the
prefix all but surely. Merging counts the matching coordinates of a candidate
over the whole signature and drops it below a threshold that similar sets
practically never miss. What is left is confirmed on the full shingle sets.

A posting list may hold a third of all documents, so pairs are not listed within
it. A set is first compared only with two centres of its lists, and what this
joins into one group is skipped from then on. A second round compares what is
still in different groups, block by block, so no link is lost; it reports only
as many links as connect a group.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType

from tillroll.llm.batches import NULL_ID, Words, document_key, map_text, mix, sorted_groups, window_hashes
from tillroll.operators.components import connected_components
from tillroll.session import scratch_path

COORDINATES = 64
PREFIX = 12
SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(2, -1, 1)
BLOCK = 1024
FILTER_WORDS = 1 << 20


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``width`` lower-cased words.

    A text with fewer words has one shingle, all of them; a text without words has none.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    runs = window_hashes(hashes, width)
    found = []
    for start, end in zip(words.starts[:-1], words.starts[1:]):
        if end - start >= width:
            found.append(np.unique(runs[start : end - width + 1]))
        else:
            found.append(window_hashes(hashes[start:end], end - start)[:1] if end > start else runs[:0])
    return found


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set."""
    least = np.full(COORDINATES, np.uint64(2**64 - 1))
    for start in range(0, len(shingles), 2048):
        least = np.minimum(least, ((shingles[start : start + 2048] ^ SEEDS[1]) * (SEEDS[0] | np.uint64(1))).min(axis=1))
    return mix(least)


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    def work(part: pa.RecordBatch) -> dict[str, pa.Array]:
        sizes, keys, marks, posts = [], [], [], []
        place = np.arange(PREFIX, dtype=np.uint64)
        for shingles in shingle_sets(part.column("text"), width):
            sizes.append(len(shingles))
            if not len(shingles):
                keys.append(None), marks.append(None), posts.append(None)
                continue
            least = signature(shingles)
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            marks.append(least.astype(np.uint16).tobytes())
            posts.append(mix(least[:PREFIX] + place).view(np.int64))
        return {
            "n_shingles": pa.array(sizes, pa.int64()),
            "node": pa.array(keys, pa.binary()),
            "marks": pa.array(marks, pa.binary()),
            "posts": pa.array(posts, pa.list_(pa.int64())),
        }

    added = {"n_shingles": LongType(), "node": BinaryType(), "marks": BinaryType(), "posts": ArrayType(LongType())}
    return map_text(docs.withColumn("print", F.xxhash64("text")), added, work, keep=["doc", "print"])


def _matches(left: pa.Array, right: pa.Array) -> np.ndarray:
    """How many signature coordinates agree, row by row."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, COORDINATES) for x in (left, right))
    return (a == b).sum(axis=1)


def passing(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Rows whose keys may be among the wanted ones, found without a shuffle of ``rows``; a join on the keys must follow.

    The wanted keys set bits in a map of at most ``FILTER_WORDS`` words of 64
    bits, small enough to broadcast whatever the input. No wanted row is lost. Of
    the others few pass up to some ten million wanted keys, and more beyond.
    """
    key = F.xxhash64(*keys)
    word, bit = F.pmod(key, F.lit(FILTER_WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(key, 32), F.lit(64)).cast("int"))
    place = lambda df: df.withColumn("word", word).withColumn("bit", bit)
    bits = place(wanted).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return place(rows).join(F.broadcast(bits), "word").filter(F.col("bits").bitwiseAND(F.col("bit")) != 0).drop("word", "bit", "bits")


class _Search:
    """The rounds of one search; every intermediate is a table in a shared folder."""

    def __init__(self, docs: DataFrame, width: int, percent: int):
        self.docs, self.width, self.percent = docs, width, percent
        self.spark, self.folder, self.tables = docs.sparkSession, scratch_path(docs.sparkSession, "near"), 0
        share = percent / 100
        self.least = max(1, int(COORDINATES * share - 6 * (COORDINATES * share * (1 - share)) ** 0.5))
        self.sketches = self.table(_sketch(docs, width))
        nodes = self.sketches.filter("node is not null").groupBy("node")
        self.nodes = self.table(
            nodes.agg(F.min(F.struct("doc", "print")).alias("own"), F.first("marks").alias("marks"), F.first("posts").alias("posts"))
        )
        postings = self.nodes.select("node", F.explode("posts").alias("post"))
        shared = self.table(postings.groupBy("post").count().filter("count > 1").select("post"))
        self.postings = self.table(passing(postings, shared, "post").join(shared, "post"))
        self.texts: list[DataFrame] = []
        self.groups: DataFrame | None = None

    def table(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        df.write.parquet(path := f"{self.folder}/{self.tables}")
        return self.spark.read.parquet(path)

    def open_members(self) -> DataFrame:
        """Postings whose list still spans several groups, with the group that each node is in so far."""
        members = self.postings.withColumn("root", F.col("node"))
        if self.groups is not None:
            members = self.table(self.postings.join(self.groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
        lists = members.groupBy("post").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("size"))
        return members.join(self.table(lists.filter("a <> b").select("post", "size")), "post")

    def star_pairs(self) -> DataFrame:
        """Each node with the two centres (first and last of a list) that it meets most often."""
        ends = self.postings.groupBy("post").agg(F.array(F.min("node"), F.max("node")).alias("ends"))
        met = self.postings.join(self.table(ends), "post").select("node", F.posexplode("ends").alias("side", "a")).filter("a <> node")
        met = met.groupBy("node", "side", "a").count().groupBy("node", "side").agg(F.max_by("a", F.struct("count", "a")).alias("a"))
        return self.alike(met.select("a", F.col("node").alias("b")))

    def compared_lists(self) -> DataFrame:
        """Links between all sets that share a list but no group yet; as few as connect what is linked.

        A list is cut into blocks, and each pair of blocks is one piece of work.
        Signatures first show which sets have a possible partner there (a pair
        counts only in the first list that it shares); only their texts follow.
        """
        members = self.open_members().join(self.nodes.select("node", "marks", "posts"), "node")
        blocks = F.ceil(F.col("size") / BLOCK)
        own = F.pmod(F.xxhash64("node"), blocks)
        ends = lambda k: F.struct(F.least(own, k).alias("i"), F.greatest(own, k).alias("j"))
        members = members.withColumn("at", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), ends)))
        members = members.withColumn("task", F.xxhash64("post", "at.i", "at.j"))
        members = members.select("task", "post", "node", "root", "marks", "posts").repartition("task").sortWithinPartitions("task")
        least, width, percent = self.least, self.width, self.percent

        def promising(batches):
            for group in sorted_groups(batches, "task"):
                roots = group.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
                if (roots == roots[0]).all():
                    continue
                marks = np.frombuffer(b"".join(group.column("marks").to_pylist()), np.uint16).reshape(-1, COORDINATES)
                posts = group.column("posts").combine_chunks().flatten().to_numpy().reshape(-1, PREFIX)
                place = int(np.argmax(posts[0] == group.column("post")[0].as_py()))
                found = np.zeros(len(roots), bool)
                for k in range(len(roots) - 1):
                    near = (roots[k + 1 :] != roots[k]) & ((marks[k + 1 :] == marks[k]).sum(axis=1) >= least)
                    if place:
                        near &= ~(posts[k + 1 :, :place] == posts[k, :place]).any(axis=1)
                    found[k] |= near.any()
                    found[k + 1 :] |= near
                if found.any():
                    yield from group.select(["task", "node", "root"]).filter(pa.array(found)).to_batches()

        found = self.table(members.mapInArrow(promising, "task long, node binary, root binary"))
        texts = self.texts_of(found.select("node").distinct())
        work = found.join(texts, "node").repartition("task").sortWithinPartitions("task")

        def linked(batches):
            for group in sorted_groups(batches, "task"):
                names = group.column("node").to_pylist()
                roots = group.column("root").combine_chunks().dictionary_encode().indices.to_numpy().copy()
                sets = shingle_sets(group.column("text").combine_chunks(), width)
                sizes = np.array([len(x) for x in sets])
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                distinct, members = np.unique(np.concatenate(sets), return_inverse=True)
                held, links = np.zeros(len(distinct), np.int64), []
                for k in range(len(names) - 1):
                    if (roots[k + 1 :] == roots[k]).all():
                        continue
                    own = members[starts[k] : starts[k] + sizes[k]]
                    held[own] = 1
                    shared = np.add.reduceat(held[members[starts[k + 1] :]], starts[k + 1 :] - starts[k + 1])
                    held[own] = 0
                    for other in np.flatnonzero(100 * shared >= percent * (sizes[k] + sizes[k + 1 :] - shared)) + k + 1:
                        if roots[other] != roots[k]:
                            roots[roots == roots[other]] = roots[k]
                            links.append((names[k], names[other]))
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in zip(*links)], names=["a", "b"])

        return self.table(work.select("task", "node", "root", "text").mapInArrow(linked, "a binary, b binary"))

    def alike(self, pairs: DataFrame) -> DataFrame:
        """Pairs with enough matching coordinates."""
        marks = self.nodes.select("node", "marks")
        pairs = pairs.join(marks.toDF("a", "left"), "a").join(marks.toDF("b", "right"), "b")
        least = self.least

        def enough(batches):
            for batch in batches:
                if batch.num_rows:
                    yield batch.filter(pa.array(_matches(batch.column("left"), batch.column("right")) >= least)).select(["a", "b"])

        return pairs.select("a", "b", "left", "right").mapInArrow(enough, "a binary, b binary")

    def texts_of(self, nodes: DataFrame) -> DataFrame:
        """(node, text) of the given distinct nodes; texts fetched before are not fetched again."""
        for known in self.texts:
            nodes = nodes.join(known.select("node"), "node", "left_anti")
        wanted = self.table(nodes.join(self.nodes, "node").select("node", "own.doc", "own.print"))
        docs = passing(self.docs.withColumn("print", F.xxhash64("text")), wanted, "doc", "print")
        self.texts.append(self.table(docs.join(wanted, ["doc", "print"]).dropDuplicates(["doc", "print"]).select("node", "text")))
        return reduce(DataFrame.unionAll, self.texts)

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        pairs = self.table(pairs)
        texts = self.texts_of(pairs.select("a").union(pairs.select("b")).distinct().toDF("node"))
        both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
        width, percent = self.width, self.percent

        def linked(part: pa.RecordBatch) -> dict[str, pa.Array]:
            found = []
            for a, b in zip(shingle_sets(part.column("left"), width), shingle_sets(part.column("right"), width)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * shared >= percent * (len(a) + len(b) - shared))
            return {"linked": pa.array(found, pa.bool_())}

        return self.table(map_text(both, {"linked": BooleanType()}, linked, text="right", keep=["a", "b"]).filter("linked").select("a", "b"))

    def merge(self, links: DataFrame) -> None:
        """Merge the groups that the links connect."""
        if not links.isEmpty():
            known = [] if self.groups is None else [self.groups.toDF("a", "b")]
            self.groups = connected_components(reduce(DataFrame.unionAll, [*known, links]))


def _searched(docs: DataFrame, width: int, percent: int) -> _Search:
    search = _Search(docs.select(document_key().alias("doc"), "text"), width, percent)
    search.merge(search.confirmed(search.star_pairs()))
    search.merge(search.compared_lists())
    return search


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` % of their union. ``component_id`` is the smallest doc_id
    that links lead to, and ``kept`` marks the document that bears it. A document
    without words is linked with nothing. Rows that repeat a doc_id are judged
    each by its own text; a missing doc_id ranks below all others and comes back
    as null.
    """
    search = _searched(docs, width, percent)
    found = search.sketches.select("doc", "n_shingles", "node")
    if search.groups is not None:
        found = found.join(search.groups, "node", "left")
    else:
        found = found.withColumn("root", F.col("node"))
    found = found.withColumn("root", F.coalesce("root", "node"))
    firsts = search.table(found.filter("root is not null").groupBy("root").agg(F.min("doc").alias("first")))
    found = found.join(firsts, "root", "left").withColumn("first", F.coalesce("first", "doc"))
    shown = lambda c: F.when(F.col(c) != F.lit(NULL_ID), F.col(c))
    return found.select(
        shown("doc").alias("doc_id"), "n_shingles", shown("first").alias("component_id"), (F.col("doc") == F.col("first")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row of each group of near duplicates, and every row without words.

    Groups are those of :func:`group_near_duplicates`. Each row is judged by its
    own text, so rows that share a doc_id, or have none, stay if their texts
    differ. The row with the group's smallest doc_id is kept.
    """
    search = _searched(docs, width, percent)
    nodes = search.nodes.select("node", "own")
    nodes = nodes.withColumn("root", F.col("node")) if search.groups is None else nodes.join(search.groups, "node", "left")
    firsts = nodes.groupBy(F.coalesce("root", "node").alias("root")).agg(F.min("own").alias("own"))
    kept = search.table(firsts.select(F.col("own.doc").alias("_doc"), F.col("own.print").alias("_print")))
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^ \t-\r]")
    rows = docs.filter(has_words).withColumn("_doc", document_key()).withColumn("_print", F.xxhash64("text"))
    firsts = rows.join(kept, ["_doc", "_print"]).dropDuplicates(["_doc", "_print"]).select(docs.columns)
    return firsts.unionAll(docs.filter(~has_words))
