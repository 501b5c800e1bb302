"""Arrow batches of documents: slicing by text size, words as integer codes, pass-through columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

NULL_ID = -(2**63)


def document_key(id_column: str = "doc_id"):
    """A document's id for grouping and joins; rows without an id count as one document below all others."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID))


def slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text; one long text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start, filled = np.cumsum(sizes, dtype=np.int64), 0, 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, filled + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start, filled = end, int(ends[end - 1])


def map_text(
    docs: DataFrame,
    added: dict[str, DataType],
    work: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    text: str = "text",
    keep: list[str] | None = None,
    max_bytes: int = 8 << 20,
) -> DataFrame:
    """Add or replace columns computed from whole texts, one Arrow slice at a time.

    ``keep`` names the input columns that pass through (all by default). A
    column of ``added`` replaces an input column of the same name.
    """
    kept = [f for f in docs.schema.fields if f.name not in added and (keep is None or f.name in keep)]
    schema = StructType(kept + [StructField(name, kind) for name, kind in added.items()])
    through = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, max_bytes):
            made = work(part)
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in through] + [made[c] for c in added], names=through + list(added)
            )

    return docs.mapInArrow(run, schema)


class Words:
    """The words of several texts: ``unique`` words, their ``codes`` in text order, and each text's ``starts``.

    Words are maximal runs of anything but ASCII white space (space, tab to
    carriage return). A null text has none.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        if lower:
            texts = pc.ascii_lower(texts)
        parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        starts = parts.offsets.to_numpy().astype(np.int64)
        coded = parts.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
        starts -= starts[0]
        codes = coded.indices.to_numpy()
        self.unique: pa.Array = coded.dictionary
        empty = pc.index(self.unique, "").as_py()
        if empty >= 0:  # white space at either end leaves an empty part
            full = codes != empty
            starts = np.concatenate([[0], np.cumsum(full)])[starts]
            codes = codes[full]
        self.codes, self.starts = codes, starts

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word in text order, the same in every process."""
        if not len(self.unique):
            return np.empty(0, np.uint64)
        values = np.array(self.unique.to_pylist(), dtype=object)
        return pd.util.hash_array(values, categorize=False)[self.codes]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive word hashes (by the position of its first word)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
        total ^= total >> np.uint64(29)
    return mix(total)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of equal ``key`` from batches sorted by it, one table per run, across batch borders."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        cuts = np.flatnonzero(pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def gather(codes: np.ndarray, starts: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit ids of all texts, and where each text's ids start, from the ids (as bytes) of each distinct part."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    own = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(own)])
    flat = np.frombuffer(b"".join(pieces), np.int32)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(sizes) else sizes
    return flat[np.repeat(first[codes] - ends[:-1], own) + np.arange(ends[-1])], ends[starts]
