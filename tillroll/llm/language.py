"""Tell the language of a text from the rank order of its most frequent character n-grams.

A language's profile is the list of its most frequent n-grams (one to three
characters, words padded with blanks) in rank order, counted over texts known to
be in that language. A document gets the same kind of list; its distance to a
profile is the sum of how far each n-gram is out of place, and the nearest
profile names the language.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from tillroll.llm.batches import map_text, slices

UNKNOWN = "und"
BLANK = 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or the blank for anything but letters."""
    table = np.full(0x110000, BLANK, np.int64)
    for point in range(65, 0x32000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(low) if len(low := char.lower()) == 1 else point
    return table


def ngrams(text: str | None) -> np.ndarray:
    """Codes of all n-grams of a text, 21 bits a character; empty if it has no letters."""
    points = np.frombuffer((" " + (text or "") + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = _letters()[points]
    blank = chars == BLANK
    chars = chars[~(blank & np.concatenate([[False], blank[:-1]]))]
    if len(chars) < 3:
        return np.empty(0, np.int64)
    pairs = chars[:-1] | chars[1:] << 21
    triples = pairs[:-1] | chars[2:] << 42
    return np.concatenate([chars[chars != BLANK], pairs, triples])


def ranked(text: str | None, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties to the smaller code."""
    grams = np.sort(ngrams(text))
    if not len(grams):
        return grams
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(first, len(grams)))
    return grams[first[np.argsort(-counts, kind="stable")[:size]]]


def learn_profiles(docs: DataFrame, size: int = 300) -> dict[str, list[int]]:
    """Profiles of every language in ``docs`` (text, lang), counted over all rows so that rare languages have one too.

    Rows without a language or a text teach nothing.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", F.col("lang").cast("string").alias("lang"))

    def counted(batches):
        for part in slices(batches, "text", max_bytes=2 << 20):
            langs = np.array(part.column("lang").to_pylist(), dtype=object)
            texts = np.array(part.column("text").to_pylist(), dtype=object)
            for lang in set(langs):
                grams, counts = np.unique(np.concatenate([ngrams(t) for t in texts[langs == lang]]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts.astype(np.int64))],
                    names=["lang", "gram", "n"],
                )

    schema = StructType([StructField("lang", StringType()), StructField("gram", LongType()), StructField("n", LongType())])
    counts = known.mapInArrow(counted, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = 300) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: the nearest profile and how well the text fits it (0 to 1).

    A null text, one without letters, or an empty set of profiles gives ``und``
    and 0. Equal distances go to the alphabetically first language. Input columns
    named lang_pred or score are replaced.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in names])) if names else np.empty(0, np.int64)
    places = np.full((len(names), len(grams) + 1), -1, np.int64)
    for row, name in enumerate(names):
        places[row, np.searchsorted(grams, np.array(profiles[name], np.int64))] = np.arange(len(profiles[name]))

    def work(part: pa.RecordBatch) -> dict[str, pa.Array]:
        found, scores = [], []
        for text in part.column("text").to_pylist():
            own = ranked(text, size) if names else ()
            if not len(own):
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.searchsorted(grams, own)
            at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
            place = places[:, at]
            apart = np.where(place < 0, size, np.minimum(np.abs(place - np.arange(len(own))), size)).sum(axis=1)
            best = int(np.argmin(apart))
            found.append(names[best])
            scores.append(1.0 - float(apart[best]) / (size * len(own)))
        return {"lang_pred": pa.array(found, pa.string()), "score": pa.array(scores, pa.float64())}

    return map_text(docs, {"lang_pred": StringType(), "score": DoubleType()}, work)


def keep_lettered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has letters."""

    def work(part: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"_lettered": pa.array([len(ngrams(text)) > 0 for text in part.column("text").to_pylist()], pa.bool_())}

    return map_text(docs, {"_lettered": BooleanType()}, work).filter("_lettered").drop("_lettered")
