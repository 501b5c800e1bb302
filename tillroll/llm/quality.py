"""Judge document quality by co-training a text classifier and a metadata classifier.

The two see different sides of a document: how its text is written, and what its
record says about it. Both start from the same labels. In each round each marks
the unlabelled documents that it is surest about, and the other learns from them.
In the end both are calibrated on labels they have not seen, and their calibrated
views are combined.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType

from tillroll.llm.batches import Words, map_text

SAMPLE_ROWS = 20_000
SLOTS = 32
WORD_SLOTS = 256
KINDS = np.full(256, 6)
KINDS[[*range(9, 14), 32]] = 0
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 1, 2, 3, 1
KINDS[[33, 34, 39, 44, 45, 46, 58, 59, 63]] = 4
KINDS[[35, 36, 37, 38, 42, 64, 94, 95, 124, 126]] = 5


def text_features(texts: pa.Array) -> np.ndarray:
    """What each text says and how: shares of hashed words and of kinds of characters, word lengths, repetition and size."""
    words = Words(texts)
    sizes = np.array([len(w) for w in words.unique.to_pylist()], float)
    rows = []
    for text, a, b in zip(texts.to_pylist(), words.starts[:-1], words.starts[1:]):
        data = np.frombuffer((text or "").encode(), np.uint8)
        shares = np.bincount(KINDS[data], minlength=7) / max(1, len(data))
        codes, lines = words.codes[a:b], (text or "").split("\n")
        count = max(1, len(codes))
        rows.append([*shares * 5, len(np.unique(codes)) / count, len(set(lines)) / len(lines), sizes[codes].sum() / count / 10, np.log1p(len(codes)) / 5])
    x = np.array(rows).reshape(len(rows), -1)
    counts = np.diff(words.starts)
    slot = np.repeat(np.arange(len(rows)) * WORD_SLOTS, counts) + (words.hashes() % np.uint64(WORD_SLOTS)).astype(np.int64)
    said = np.bincount(slot, minlength=len(rows) * WORD_SLOTS).reshape(len(rows), WORD_SLOTS)
    return np.concatenate([x, x**2, np.sqrt(said / np.maximum(1, counts)[:, None])], axis=1)


def metadata_features(part: pa.RecordBatch) -> np.ndarray:
    """What each record says: language, source and stated length, each as one of a fixed number of slots."""
    found = np.zeros((part.num_rows, 3 * SLOTS))
    for row, (lang, source, size) in enumerate(zip(*(part.column(c).to_pylist() for c in ("lang", "source", "n_chars")))):
        found[row, zlib.crc32(str(lang).encode()) % SLOTS] = 1
        found[row, SLOTS + zlib.crc32(str(source).encode()) % SLOTS] = 1
        found[row, 2 * SLOTS + min(SLOTS - 1, int(2 * np.log2(1 + max(0, size or 0))))] = 1
    return found


@dataclass
class View:
    """A logistic regression over standardized features."""

    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.c_[(x - self.mean) / self.spread, np.ones(len(x))] @ self.weights, -30, 30)


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> View:
    """Logistic regression by Newton's method."""
    mean, spread = x.mean(axis=0, dtype=float), x.std(axis=0, dtype=float) + 1e-3
    z = np.c_[(x - mean) / spread, np.ones(len(x))]
    weights = np.zeros(z.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        curve = (z * (p * (1 - p))[:, None]).T @ z / len(z) + ridge * np.eye(z.shape[1])
        weights -= np.linalg.solve(curve, z.T @ (p - y) / len(z) + ridge * weights)
    return View(weights, mean, spread)


@dataclass
class QualityModel:
    """Both views and how to combine their log-odds; no views if there was nothing to learn from."""

    text: View | None
    metadata: View | None
    both: View | None
    prior: float


def _with_features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Both views of every row as 32-bit floats, which keeps a collected sample small."""

    def work(part: pa.RecordBatch) -> dict[str, pa.Array]:
        sides = {"text_view": text_features(part.column("text")), "record_view": metadata_features(part)}
        return {k: pa.array([row.tobytes() for row in v.astype("<f4")], pa.binary()) for k, v in sides.items()}

    return map_text(docs, {"text_view": BinaryType(), "record_view": BinaryType()}, work, keep=keep)


def draw_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``sample_rows`` labelled and as many unlabelled rows of ``docs``, with their ``quality``.

    Both kinds are drawn by a hash of doc_id before any text is read, so labelled
    rows are found however few they are. Rows that share an id and a label count
    as one; rows without an id are not drawn.
    """
    known = labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    ids = docs.filter("doc_id is not null").select("doc_id").distinct().join(known, "doc_id", "left")
    labelled = F.col("quality").isNotNull()
    counts = {r["labelled"]: r["count"] for r in ids.groupBy(labelled.alias("labelled")).count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**31))
    drawn = []
    for kind, has_label in ((labelled, True), (~labelled, False)):
        most = int(2**31 * min(1.0, (1.1 * sample_rows + 100) / max(1, counts.get(has_label, 0))))
        drawn.append(ids.filter(kind & (place < most)).orderBy(place, "doc_id", "quality").limit(sample_rows))
    sides = ["text", "lang", "source", "n_chars"]
    rows = docs.select("doc_id", *sides).join(F.broadcast(drawn[0].unionAll(drawn[1])), "doc_id")  # no more than twice sample_rows small rows
    return rows.groupBy("doc_id", "quality").agg(F.min(F.struct(*sides)).alias("row")).select("row.*", "quality")


def co_train(docs: DataFrame, rounds: int = 4, share: float = 0.1) -> QualityModel:
    """Learn from ``docs`` (text, lang, source, n_chars, quality 0/1 or null for no label).

    Uses every row, so a large table needs :func:`draw_sample` first. In each
    round each view passes on the ``share`` of the unlabelled rows that it is
    surest about.
    """
    sample = _with_features(docs, keep=["quality"]).toPandas()
    y = sample["quality"].to_numpy(float, na_value=np.nan)
    known = np.flatnonzero(~np.isnan(y))
    if len(set(y[known])) < 2:
        return QualityModel(None, None, None, float(y[known].mean()) if len(known) else 0.5)
    views = [np.frombuffer(b"".join(sample.pop(c)), "<f4").reshape(len(y), -1) for c in ("text_view", "record_view")]
    tested, taught = known[::4], np.setdiff1d(known, known[::4])
    if len(set(y[taught])) < 2 or len(set(y[tested])) < 2:
        tested = taught = known
    free = np.flatnonzero(np.isnan(y))
    learned = [{int(k): y[k] for k in taught} for _ in views]
    for turn in range(rounds + 1):
        models = [fit(x[list(own)], np.array(list(own.values()))) for x, own in zip(views, learned)]
        if turn == rounds or not len(free):
            break
        for k, model in enumerate(models):
            logits = model.logit(views[k][free])
            sure = np.argsort(-np.abs(logits), kind="stable")[: int(len(free) * share)]
            sure = sure[np.abs(logits[sure]) > 3]
            for row, logit in zip(free[sure], logits[sure]):
                learned[1 - k].setdefault(int(row), float(logit > 0))
    both = np.stack([m.logit(x[tested]) for m, x in zip(models, views)], axis=1)
    return QualityModel(*models, fit(both, y[tested], 1e-3), float(y[known].mean()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` (text, lang, source, n_chars) with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    Null values count as a value of their own, a null text as empty. Input columns
    named score or predicted are replaced. Without a
    trained model every score is the share of good labels, or 0.5 without any.
    """

    def work(part: pa.RecordBatch) -> dict[str, pa.Array]:
        if model.both is None:
            score = np.full(part.num_rows, model.prior)
        else:
            sides = [model.text.logit(text_features(part.column("text"))), model.metadata.logit(metadata_features(part))]
            score = 1 / (1 + np.exp(-model.both.logit(np.stack(sides, axis=1))))
        return {"score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32))}

    return map_text(docs, {"score": DoubleType(), "predicted": IntegerType()}, work)
