"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and the
middle moves to the end behind a marker. The cuts come from a hash of the
document's id, so every run and every executor cuts alike. The work is done on
Arrow columns: texts become lists of characters, the flattened characters are
told apart by their place in their text, and each part is joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillroll.llm.batches import map_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ADDED = {"n_chars": LongType(), "form": StringType(), "prefix_chars": LongType(), "middle_chars": LongType(), "text": StringType()}


def characters(texts: pa.Array) -> pa.ListArray:
    """Each text as the list of its code points; they share the text's bytes."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    heads = np.flatnonzero((raw & 0xC0) != 0x80)  # other bytes continue a code point
    ends = np.append(heads, len(raw)).astype(np.int32)
    flat = pa.StringArray.from_buffers(len(heads), pa.py_buffer(ends), pa.py_buffer(raw))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(heads, offsets - offsets[0]).astype(np.int32)), flat)


def cut(units: pa.ListArray, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of each list of units, joined to texts; the parts end after ``first`` and ``second`` units."""
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    place = pc.subtract(pa.array(np.arange(len(flat))), pc.take(units.offsets.cast(pa.int64()), parent))
    before, after = pc.less(place, pc.take(first, parent)), pc.greater_equal(place, pc.take(second, parent))
    sizes = [first, pc.subtract(second, first), pc.subtract(pc.list_value_length(units).cast(pa.int64()), second)]
    parts = []
    for role, size in zip([before, pc.invert(pc.or_(before, after)), after], sizes):
        ends = pa.array(np.concatenate([[0], np.cumsum(size.to_numpy())]).astype(np.int32))
        parts.append(pc.binary_join(pa.ListArray.from_arrays(ends, flat.filter(role)), ""))
    return parts


def _draws(seed: int) -> Column:
    """Four whole numbers below 2^32 for each document, from the SHA-256 of ``seed:doc_id`` (no id: nothing after the colon)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def move_middles(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` with rearranged ``text``, plus ``n_chars`` (before), ``form``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` % of the documents are rearranged: prefix, suffix, middle (form
    ``psm``), or for ``suffix_first`` % of them suffix, prefix, middle (``spm``).
    The others are ``plain`` and keep their text, as do empty texts and texts
    that hold a marker already; they have no part sizes. A null text counts as
    empty and comes back empty. Rows that share a doc_id are cut by the same
    draws, each in its own text. Input columns with one of the added names are
    replaced. A text takes some forty times its size in memory while it is cut.
    """

    def work(part: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = pc.fill_null(part.column("text"), "")
        units = characters(texts)
        size = pc.list_value_length(units).to_numpy().astype(np.int64)
        draws = part.column("_draws").flatten().to_numpy().reshape(-1, 4)
        cuts = np.sort(draws[:, :2] % (size[:, None] + 1), axis=1)
        marked = np.zeros(len(size), bool)
        for marker in (PREFIX, SUFFIX, MIDDLE):
            marked |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
        plain = pa.array((size == 0) | marked | (draws[:, 2] % 100 >= percent))
        swapped = pa.array(draws[:, 3] % 100 < suffix_first)
        first, second = pa.array(cuts[:, 0]), pa.array(cuts[:, 1])
        prefix, middle, suffix = cut(units, first, second)
        psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
        spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
        nothing = pa.scalar(None, pa.int64())
        return {
            "n_chars": pa.array(size),
            "form": pc.if_else(plain, "plain", pc.if_else(swapped, "spm", "psm")),
            "prefix_chars": pc.if_else(plain, nothing, first),
            "middle_chars": pc.if_else(plain, nothing, pc.subtract(second, first)),
            "text": pc.if_else(plain, texts, pc.if_else(swapped, spm, psm)),
        }

    made = map_text(docs.withColumn("_draws", _draws(seed)), ADDED, work, max_bytes=1 << 20)
    return made.select(*[c for c in docs.columns if c == "text" or c not in ADDED], *[c for c in ADDED if c != "text"])


def restored_text(text: str = "text", form: str = "form") -> Column:
    """The original text, put together again from a rearranged one and its form.

    The parts hold no markers and no marker can arise where two parts meet, so
    each marker is found where it was set.
    """
    body, middle = F.substring_index(text, MIDDLE, 1), F.substring_index(text, MIDDLE, -1)
    head = lambda marker: F.substring(F.substring_index(body, marker, 1), len(marker) + 1, 2**31 - 1)
    psm = F.concat(head(SUFFIX), middle, F.substring_index(body, SUFFIX, -1))
    spm = F.concat(F.substring_index(body, PREFIX, -1), middle, head(PREFIX))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(text))
