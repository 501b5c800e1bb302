"""Find license names and notices in documents by diagonal voting.

Every run of a few consecutive words of a document is hashed and joined with the
runs of known license texts. A hit at word ``p`` of a document and word ``t`` of a
template votes for the diagonal ``p - t``, the place where the template would
begin. Votes are counted per diagonal, diagonals that lie close together (words
were added or left out) are merged, and what has enough votes is confirmed on the
words themselves. Only texts with such a place are read again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.llm.batches import Words, map_text, slices, window_hashes
from tillroll.llm.near_duplicates import passing
from tillroll.session import scratch_path

LONG_GRAM, SHORT_GRAM = 5, 2  # words hashed together, for templates of five words or more and for shorter ones

# What each byte counts as: lower-case letters, digits and all of non-ASCII text are kept, the rest separates words.
BYTES = np.full(256, ord(" "), np.uint8)
BYTES[0x80:] = np.arange(0x80, 0x100)
for first, last in (b"09", b"az"):
    BYTES[first : last + 1] = np.arange(first, last + 1)
BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]


@dataclass(frozen=True)
class Template:
    """A license text: its label, its words, and the share of them that must be there (all: an exact phrase)."""

    label: str
    text: str
    share: float = 1.0
    name: bool = False  # the license's own name, counted apart from other texts


NAMES = (
    Template("mit", "mit license", name=True),
    Template("apache", "apache license", name=True),
    Template("gpl", "general public license", name=True),
)

# Short names of Creative Commons licenses, and the notices that projects put into their files.
NOTICES = (
    Template("cc-by", "under cc by 4 0"),
    Template("cc-by-sa", "cc by sa 4 0"),
    Template("cc-by-nc", "cc by nc 4 0"),
    Template("cc-by-nd", "cc by nd 4 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", 0.8),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", 0.8),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", 0.8),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 0.8),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", 0.8),
    Template("unlicense", "this is free and unencumbered software released into the public domain", 0.8),
)


def plain_words(texts: pa.Array) -> pa.Array:
    """Texts with ASCII letters in lower case and every character that separates words as a blank."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    changed = BYTES[np.frombuffer(data or b"", np.uint8)]
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(changed), offset=texts.offset)


def _gram(words: int) -> int:
    return LONG_GRAM if words >= LONG_GRAM else SHORT_GRAM


def _template_grams(templates: Sequence[Template]) -> list[tuple[int, int, int]]:
    """(hash, template, word) of every run of words of the templates."""
    found = []
    for number, template in enumerate(templates):
        hashes = Words(pa.array([template.text])).hashes()
        found += [(int(h), number, k) for k, h in enumerate(window_hashes(hashes, _gram(len(hashes))).view(np.int64))]
    return found


def _best_place(words: list[str], wanted: list[str], first: int, last: int, share: float) -> tuple[int, float] | None:
    """Where a template begins between two words of a document, and which share of its words stand there in order."""
    if share == 1:
        return (first, 1.0) if words[first : first + len(wanted)] == wanted else None
    blocks = [b for b in SequenceMatcher(None, wanted, words[first:last], autojunk=False).get_matching_blocks() if b.size]
    found = sum(b.size for b in blocks) / len(wanted)
    return (first + blocks[0].b, found) if blocks and found >= share else None


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = NAMES + NOTICES) -> DataFrame:
    """``doc_id`` of every row with n_words, n_base, first_word, last_word, base_labels, labels and score.

    Words are runs of ASCII letters (in lower case), digits and non-ASCII
    characters, numbered from 0. ``n_base`` counts the places of license names,
    ``first_word`` and ``last_word`` are where the first and the last of them begin
    (else null), and ``base_labels`` are their labels; ``labels`` adds those of other
    license texts. Labels are distinct, sorted and joined by commas, empty if there
    are none. ``score`` is the largest share of a template's words found, 0 without
    any. A null text has no words. Each row is judged by its own text, whatever its
    doc_id; other columns are ignored. Templates are sent to every task, so keep
    them to some thousands.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "licenses")
    wanted = [t.text.split() for t in templates]
    widths = sorted({_gram(len(words)) for words in wanted})
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    def table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(plain_words(part.column("text")))
            hashes, sizes = words.hashes(), np.diff(words.starts)
            text = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(hashes)) - words.starts[text]
            rows = part.column("row").to_numpy()[text]
            for width in widths:
                inside = np.flatnonzero(place + width <= sizes[text])
                found = window_hashes(hashes, width).view(np.int64)[inside]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows[inside], place[inside], found)], names=["row", "place", "gram"])

    known = spark.createDataFrame(_template_grams(templates), "gram long, template int, word int")
    hits = docs.select("row", "text").mapInArrow(grams, "row long, place long, gram long").join(F.broadcast(known), "gram")
    votes = hits.groupBy("row", "template", (F.col("place") - F.col("word")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last")
    )

    # Diagonals merge while the gap to the one before stays within a tenth of the template; phrases never do.
    rules = [(k, 0 if t.share == 1 else max(1, len(w) // 10), 1 if t.share < 1 else len(w) - _gram(len(w)) + 1) for k, (t, w) in enumerate(zip(templates, wanted))]
    votes = votes.join(F.broadcast(spark.createDataFrame(rules, "template int, slack int, needed int")), "template")
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack"), F.lit(True)).cast("int")
    merged = votes.withColumn("apart", apart).withColumn("place", F.sum("apart").over(along)).groupBy("row", "template", "place")
    places = merged.agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"), F.first("needed").alias("needed"))
    places = places.filter(F.col("votes") >= F.col("needed")).groupBy("row").agg(F.collect_list(F.struct("template", "first", "last")).alias("places"))
    places = table(places, "places")

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            out = []
            texts = plain_words(part.column("text")).to_pylist()
            for row, text, places in zip(part.column("row").to_pylist(), texts, part.column("places").to_pylist()):
                words, starts, base, labels, score = text.split(), [], set(), set(), 0.0
                for p in places:
                    template, own = templates[p["template"]], wanted[p["template"]]
                    room = 0 if template.share == 1 else len(own)
                    found = _best_place(words, own, max(0, p["first"] - room), p["last"] + LONG_GRAM + room, template.share)
                    if found:
                        labels.add(template.label)
                        score = max(score, found[1])
                        if template.name:
                            base.add(template.label)
                            starts.append(found[0])
                out.append((row, len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score))
            if out:
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                names = ["row", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    texts = passing(docs.select("row", "text"), places, "row").join(places, "row").dropDuplicates(["row"])
    layout = "row long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    found = table(texts.select("row", "text", "places").mapInArrow(confirmed, layout), "found")

    def counted(part: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"n_words": pa.array(np.diff(Words(plain_words(part.column("text"))).starts))}

    sizes = map_text(docs, {"n_words": LongType()}, counted, keep=["doc_id", "row"])
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return sizes.join(found, "row", "left").drop("row").fillna(none)
