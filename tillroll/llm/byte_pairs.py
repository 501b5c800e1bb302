"""Byte-level byte-pair encoding and decoding with a two-tier lookup.

Most text is made of pre-tokens that the vocabulary holds whole: those are
resolved, a batch at a time, by a minimal perfect hash, which needs one probe and
no empty slots. The others are merged pair by pair, lowest rank first, with a heap
over a linked list of their bytes.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tillroll.llm.batches import gather, map_text, mix

# How the vocabulary's texts are split before merging, with Unicode white space spelled out.
SPACE = r"\t-\r \x85\xa0  -     　"
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash of strings: ``n`` keys in ``n`` slots, found with one probe each."""

    def __init__(self, keys: list[str]):
        self.size = n = len(keys)
        hashes = self._hashes(keys)
        self.buckets = max(1, n // 3)
        self.shift = np.zeros(self.buckets, np.int64)
        slots = np.full(n, -1, np.int64)
        free = np.ones(n, bool)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        singles = []
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                singles.append(group[0])
                continue
            start = 0
            while slots[group[0]] < 0:
                tries = np.arange(start, start + 256)
                at = self._slots(hashes[group][None, :], tries[:, None])
                good = free[at].all(axis=1)
                for k in np.flatnonzero(good):
                    if len(set(at[k])) == len(group):
                        slots[group], free[at[k]], self.shift[bucket[group[0]]] = at[k], False, tries[k]
                        break
                start += 256
        for key, slot in zip(singles, np.flatnonzero(free)):
            slots[key], self.shift[bucket[key]] = slot, -slot - 1
        self.order = np.argsort(slots)
        self.keys = pa.array([keys[k] for k in self.order], pa.string())

    @staticmethod
    def _hashes(keys: list[str]) -> np.ndarray:
        return pd.util.hash_array(np.array(keys, dtype=object), categorize=False) if keys else np.empty(0, np.uint64)

    def _slots(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mix(hashes + shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: list[str]) -> np.ndarray:
        """The number of each key in the list that the hash was built from, or -1."""
        if not self.size or not keys:
            return np.full(len(keys), -1, np.int64)
        hashes = self._hashes(keys)
        shift = self.shift[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        slots = np.where(shift < 0, -shift - 1, self._slots(hashes, np.maximum(shift, 0)))
        held = np.array(self.keys.take(pa.array(slots)).to_pylist(), dtype=object) == np.array(keys, dtype=object)
        return np.where(held, self.order[slots], -1)


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbouring parts of a word, lowest rank first and leftmost among equals, until no pair is known."""
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, k, k + 2) for k in range(n - 1) if (rank := ranks.get(word[k : k + 2])) is not None]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = end[start]
        if not middle or middle == n or end[middle] != stop:
            continue  # one of the two has been merged with another part
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            if (rank := ranks.get(word[start : end[stop]])) is not None:
                heappush(heap, (rank, start, end[stop]))
        left = before[start]
        if left >= 0 and (rank := ranks.get(word[left:stop])) is not None:
            heappush(heap, (rank, left, stop))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[word[start : end[start]]])
        start = end[start]
    return ids


class BytePairCoder:
    """Encodes and decodes texts with a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        whole, self.ids = [], []
        for token, rank in ranks.items():
            try:
                whole.append(token.decode())
                self.ids.append(rank)
            except UnicodeDecodeError:
                pass  # part of a character: never a whole pre-token
        self.ids = np.array(self.ids, np.int32)
        self.whole = PerfectHash(whole)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}

    def parts(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Cut texts before each run of white space: codes of the parts, the distinct parts, and each text's start.

        No pre-token crosses such a cut. A cut is left out where a character
        outside ASCII that may be white space comes before it.
        """
        texts = pa.array(texts.fill_null("").to_pylist(), pa.string())
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        space = np.zeros(256, bool)
        space[[*range(9, 14), 32]] = True
        blank = space[data]
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            cut[1:-1] = blank[1:] & ~blank[:-1]
            wide = np.flatnonzero(cut[:-1] & np.concatenate([[False], data[:-1] >= 0x80]))
            two, three = data[wide - 2], data[np.maximum(wide - 3, 0)]
            cut[wide[((two == 0xC2) & np.isin(data[wide - 1], (0x85, 0xA0))) | ((three >= 0xE1) & (three <= 0xE3))]] = False
        cut[offsets] = True
        at = np.flatnonzero(cut).astype(np.int32)
        if len(at) < 2:
            return np.empty(0, np.int64), [], np.zeros(len(texts) + 1, np.int64)
        coded = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), texts.buffers()[2]).dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary.to_pylist(), np.searchsorted(at, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids start (one more than texts)."""
        codes, parts, starts = self.parts(texts)
        find = regex.compile(self.pattern).findall
        split = [find(part) for part in parts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = list({token for tokens in split for token in tokens if token not in known})
        ranks = self.ranks
        for token, at in zip(new, self.whole.find(new).tolist()):
            known[token] = self.ids[at].tobytes() if at >= 0 else np.array(merge_bytes(token.encode(), ranks), np.int32).tobytes()
        return gather(codes, starts, [b"".join([known[token] for token in tokens]) for tokens in split])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole text, and ``decoded``, the bytes that these ids give back.

    A null text is encoded like an empty one: no ids. Input columns named ids or
    decoded are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairCoder(ranks))

    def work(part: pa.RecordBatch) -> dict[str, pa.Array]:
        coder = shared.value
        ids, starts = coder.encode(part.column("text"))
        decoded = [coder.decode(ids[a:b].tolist()) for a, b in zip(starts[:-1], starts[1:])]
        return {
            "ids": pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)),
            "decoded": pa.array(decoded, pa.binary()),
        }

    return map_text(docs, {"ids": ArrayType(IntegerType()), "decoded": BinaryType()}, work, max_bytes=16 << 20)
