"""Cut documents into token pieces and pack the pieces into as few sequences as possible.

Packing works on the number of pieces of each length, which has at most as many
entries as a sequence has tokens however many documents there are. Long pieces
are sorted and put into groups of equal size, and every length is rounded up to
the largest of its group, so that few sizes are left. For these, one full
combination after another is chosen and used as often as the groups last. The actual
pieces then take the places, and short pieces go where they fit best. The
result is a short list of ranges, by which Spark places each piece from its rank
among pieces of its length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from tillroll.llm.batches import Words, gather, slices
from tillroll.session import scratch_path

GROUPS = 256
BUCKET_ROWS = 1_000_000  # pieces of one length that are ranked together
LONG = 16  # pieces of more than this part of a sequence are long
PLAIN = regex.compile(r"[!-~À-įı-ſ]+")  # needs no normalization but lower case
REMEMBERED = 300_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next free one."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordEncoder:
    """Token ids of single words; equal to encoding whole texts, as no token spans white space."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        self.known: dict[str, bytes] = {}

    def ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, found = self.known, []
        for word in words:
            if not PLAIN.fullmatch(word):
                found.append(np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.int32).tobytes())
                continue
            parts = []
            for token in self.split(word.lower()):
                if (ids := known.get(token)) is None:
                    shown = token if token.isascii() else token.encode().decode("latin-1").translate(self.letters)
                    ids = known[token] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(shown)])
                parts.append(ids)
            found.append(b"".join(parts))
        return found


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document as pieces of at most ``capacity`` ids: doc_id, piece, start, length and ids (32-bit, little-endian).

    A document is its token ids and then ``end_id``; only longer documents are
    cut. ``vocabulary`` is the JSON text of a tokenizer. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType(
        [StructField("doc_id", docs.schema["doc_id"].dataType), StructField("piece", IntegerType()), StructField("start", LongType())]
        + [StructField("length", LongType()), StructField("ids", BinaryType())]
    )

    def cut(batches):
        for part in slices(batches, "text", 24 << 20):
            words = Words(part.column("text"))
            ids, starts = gather(words.codes, words.starts, _encoder(shared.value).ids(words.unique.to_pylist()))
            rows, pieces, firsts, lengths, data = [], [], [], [], []
            for row, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
                own = ids[a:b].tobytes() + end_id.to_bytes(4, "little")
                for piece, first in enumerate(range(0, int(b - a) + 1, capacity)):
                    held = own[4 * first : 4 * (first + capacity)]
                    rows.append(row), pieces.append(piece), firsts.append(first), lengths.append(len(held) // 4), data.append(held)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(firsts, pa.int64())]
                + [pa.array(lengths, pa.int64()), pa.array(data, pa.binary())],
                names=schema.names,
            )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _fullest(room: int, sizes: list[int], left: list[int]) -> dict[int, int]:
    """How many of each group fill ``room`` best; larger sizes first."""
    reach, stages = 1, []
    full = (1 << (room + 1)) - 1
    for size, count in zip(sizes, left):
        stages.append(reach)
        for _ in range(min(count, room // size)):
            reach |= (reach << size) & full
    total, chosen = reach.bit_length() - 1, {}
    for k in range(len(sizes) - 1, -1, -1):
        while not stages[k] >> total & 1:
            total -= sizes[k]
            chosen[k] = chosen.get(k, 0) + 1
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> np.ndarray:
    """Places for ``counts[length]`` pieces: rows of (length, first rank, number, first sequence, offset).

    The pieces of a length with ranks first, first + 1, ... go to consecutive
    sequences at one offset.
    """
    places: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0
    long = sorted(n for n in counts if n > capacity // LONG)
    ends = np.cumsum([counts[n] for n in long]) if long else np.zeros(0, np.int64)
    total = int(ends[-1]) if long else 0
    bounds = [total * k // groups for k in range(groups + 1)]
    cells = [(a, b) for a, b in zip(bounds, bounds[1:]) if b > a]
    sizes = [long[int(np.searchsorted(ends, b - 1, side="right"))] for _, b in cells]
    taken, left = [a for a, _ in cells], [b - a for a, b in cells]
    order = list(range(len(cells)))[::-1]
    while order:
        top = order[0]
        rest = [left[g] - (g == top) for g in order]
        chosen = _fullest(capacity - sizes[top], [sizes[g] for g in order], rest)
        slots = {top: 1}
        for k, n in chosen.items():
            slots[order[k]] = slots.get(order[k], 0) + n
        times = min(left[g] // n for g, n in slots.items())
        runs = []
        for g, n in slots.items():
            for _ in range(n):
                runs.append(taken[g])
                taken[g] += times
                left[g] -= times
        cuts = {0, times}
        for first in runs:
            inner = ends[np.searchsorted(ends, first, side="right") : np.searchsorted(ends, first + times, side="left")]
            cuts.update((inner - first).tolist())
        cuts = sorted(cuts)
        for a, b in zip(cuts, cuts[1:]):
            offset = 0
            for first in runs:
                k = int(np.searchsorted(ends, first + a, side="right"))
                rank = first + a - (int(ends[k]) - counts[long[k]])
                places.append((long[k], rank, b - a, sequences + a, offset))
                offset += long[k]
            room[capacity - offset].append((sequences + a, b - a))
        sequences += times
        order = [g for g in order if left[g]]
    mask = sum(1 << free for free in room)
    for length in sorted((n for n in counts if n <= capacity // LONG), reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            fits = mask >> length
            if not fits:
                fresh = -(-waiting // (capacity // length))
                room[capacity].append((sequences, fresh))
                mask |= 1 << capacity
                sequences += fresh
                continue
            free = length + (fits & -fits).bit_length() - 1
            first, number = room[free].pop()
            used = min(number, waiting)
            if used < number:
                room[free].append((first + used, number - used))
            if not room[free]:
                mask ^= 1 << free
            places.append((length, rank, used, first, capacity - free))
            rank, waiting = rank + used, waiting - used
            room[free - length].append((first, used))
            mask |= 1 << (free - length)
    return np.array(places, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any other columns) with ``sequence_id`` and ``offset``.

    Every sequence holds at most ``capacity`` tokens without gaps. Full pieces have
    a sequence of their own, with a negative number; the others are ranked by
    length, in buckets of about ``BUCKET_ROWS``. Pieces that agree in doc_id, piece
    and length may trade places. Columns of the same names are replaced.
    """
    spark = pieces.sparkSession
    folder = scratch_path(spark, "pieces")
    pieces.drop("sequence_id", "offset").write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    full = pieces.filter(F.col("length") == capacity)
    full = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    pieces = pieces.filter(F.col("length") < capacity)
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    buckets = np.zeros(capacity, np.int64)
    buckets[list(lengths)] = [-(-n // BUCKET_ROWS) for n in lengths.values()]
    first = np.cumsum(buckets) - buckets
    sizes = [(n, int(first[n]), int(buckets[n])) for n in lengths]
    sizes = spark.createDataFrame(sizes, "length long, _first long, _buckets long")
    bucket = F.col("_first") + F.pmod(F.xxhash64("doc_id", "piece"), F.col("_buckets"))
    pieces = pieces.join(F.broadcast(sizes), "length").select(*pieces.columns, bucket.alias("_bucket"))  # one row for each length
    filled = np.zeros(int(buckets.sum()), np.int64)
    for own, number in pieces.groupBy("_bucket").count().collect():
        filled[own] = number
    before = np.cumsum(filled) - filled
    before -= np.repeat(before[first[buckets > 0]], buckets[buckets > 0])
    places = plan_sequences(lengths, capacity)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    shared = spark.sparkContext.broadcast((places, before))
    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy("doc_id", "piece")))
    schema, names = full.schema, full.columns[:-2]

    def place(batches):
        places, before = shared.value
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy() - 1 + before[batch.column("_bucket").to_numpy()]
            row = places[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + [pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])], names=schema.names
            )

    return ranked.mapInArrow(place, schema).unionAll(full)
