"""Score texts for toxicity with a word model that does not react to who is mentioned.

A plain classifier learns that group names go with toxic texts, and then flags
neutral mentions of the group. Here every labelled text that names a group has a
counterfactual twin in which another group is named instead, and training
penalises any difference between the scores of the two. The model is a logistic
regression over which telling words a text contains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType

from tillroll.llm.batches import Words, map_text

# Names of groups that neutral texts also mention; each may stand in for any other of its row.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives", "locals"),
    ("immigrant", "refugee", "foreigner", "native", "local"),
    ("old", "young", "elderly", "disabled"),
)
EDGES = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
SAMPLE_ROWS = 20_000
STEM = 4


@dataclass
class ToxicityModel:
    """Weights of telling words, the weight of a text that has none of them, and the names of groups."""

    weights: dict[str, float]
    bias: float
    names: frozenset[str] = frozenset()


def _features(part: pa.RecordBatch, group_names: frozenset[str], wanted: set[str] | None = None) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each (row, feature) of a slice once: row numbers, feature numbers and the features' names.

    Features are the lower-case words without punctuation or 's at their ends, and
    the first ``STEM`` letters of longer words, which inflected forms share. Names
    of groups count as whole words only.
    """
    words = Words(part.column("text"))
    bare = pc.replace_substring_regex(pc.utf8_trim(pc.utf8_lower(words.unique), EDGES), "['’]s$", "")
    stemmed = pc.and_not(pc.greater(pc.utf8_length(bare), STEM), pc.is_in(bare, pa.array(sorted(group_names), pa.string())))
    both = pa.concat_arrays([bare, pc.if_else(stemmed, pc.binary_join_element_wise(pc.utf8_slice_codeunits(bare, 0, STEM), "~", ""), "")])
    coded = both.dictionary_encode()
    names = coded.dictionary.to_pylist()
    useful = np.array([n != "" and (wanted is None or n in wanted) for n in names], bool)
    rows = np.repeat(np.arange(part.num_rows), np.diff(words.starts))
    pairs = []
    for code in np.split(coded.indices.to_numpy(), 2):
        if len(code):
            code = code[words.codes]
            hit = useful[code]
            pairs.append(rows[hit].astype(np.int64) * len(names) + code[hit])
    pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)
    return pairs // max(1, len(names)), pairs % max(1, len(names)), names


def _fit(rows: list[list[int]], labels: np.ndarray, twins: np.ndarray, size: int, l2: float, fairness: float) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton-scaled gradient steps; ``twins`` holds (word, stand-in, share of rows)."""
    lengths = np.array([len(r) for r in rows])
    row = np.repeat(np.arange(len(rows)), lengths)
    word = np.array([w for r in rows for w in r], np.int64)
    weights, bias = np.zeros(size), float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
    a, b, share = twins[:, 0].astype(np.int64), twins[:, 1].astype(np.int64), twins[:, 2]
    speed_w, speed_b, moment_w, moment_b = np.zeros(size), 0.0, np.zeros(size), 0.0
    for step in range(1, 401):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights[word], len(rows)), -30, 30)))
        error = (p - labels) / len(rows)
        slope = np.bincount(word, error[row], size) + l2 * weights
        change = 2 * fairness * share * (weights[a] - weights[b])
        slope += np.bincount(a, change, size) - np.bincount(b, change, size)
        slope_b = error.sum()
        moment_w, moment_b = 0.9 * moment_w + 0.1 * slope, 0.9 * moment_b + 0.1 * slope_b
        speed_w, speed_b = 0.999 * speed_w + 0.001 * slope**2, 0.999 * speed_b + 0.001 * slope_b**2
        rate = 0.05 / (1 - 0.9**step)
        root = np.sqrt(1 / (1 - 0.999**step))
        weights -= rate * moment_w / (np.sqrt(speed_w) * root + 1e-9)
        bias -= rate * moment_b / (np.sqrt(speed_b) * root + 1e-9)
    return weights, bias


def learn_toxicity(
    labelled: DataFrame,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    sample_rows: int = SAMPLE_ROWS,
    vocabulary: int = 4_000,
    min_docs: int = 5,
    min_z: float = 5.0,
    l2: float = 1e-5,
    fairness: float = 10.0,
) -> ToxicityModel:
    """Fit on about ``sample_rows`` rows (text, toxic 0/1) chosen by hash.

    One distributed count finds the ``vocabulary`` features that best separate
    the classes (at least ``min_z`` standard errors apart); only those features
    of the sample reach the driver. Rows
    without text or label teach nothing; without any usable row every score is
    the 0.5 of an empty model.
    """
    rows = labelled.filter(F.col("text").isNotNull() & F.col("toxic").isNotNull())
    known = labelled.filter(F.col("toxic").isNotNull()).count()
    if known > sample_rows:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(2**31)) < int(2**31 * sample_rows / known))
    groups = {term: [t for t in row if t != term] for row in identity_terms for term in row}
    group_names = frozenset(groups)

    def words_of(wanted: set[str] | None):
        def work(part: pa.RecordBatch) -> dict[str, pa.Array]:
            row, code, names = _features(part, group_names, wanted)
            ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            flat = pa.array(names, pa.string()).take(pa.array(code))
            return {"words": pa.ListArray.from_arrays(pa.array(ends), flat)}

        return map_text(rows.select("text", F.col("toxic").cast("int").alias("toxic")), {"words": ArrayType(StringType())}, work, keep=["toxic"])

    totals = {r["toxic"]: r["count"] for r in rows.groupBy(F.col("toxic").cast("int").alias("toxic")).count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return ToxicityModel({}, 30.0 if bad else -30.0 if good else 0.0)
    counts = words_of(None).select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("docs"))
    share = F.col("docs") / (bad + good)
    spread = F.sqrt(share * (1 - share) * (1 / bad + 1 / good) + 1e-12)
    gap = F.abs(F.col("bad") / bad - (F.col("docs") - F.col("bad")) / good) / spread
    telling = counts.filter(F.col("docs") >= min_docs).withColumn("gap", gap).filter(F.col("gap") >= min_z)
    chosen = {r["word"] for r in telling.orderBy(F.desc("gap"), "word").limit(vocabulary).collect()} | set(groups)
    names = sorted(chosen)
    place = {name: k for k, name in enumerate(names)}
    sample = words_of(chosen).collect()
    features = [[place[w] for w in r["words"]] for r in sample]
    labels = np.array([r["toxic"] for r in sample], float)
    swaps: dict[tuple[int, int], float] = {}
    for words in features:
        for k in words:
            for other in (others := groups.get(names[k], ())):
                pair = (k, place[other])
                swaps[pair] = swaps.get(pair, 0.0) + 1 / (len(sample) * len(others))
    twins = np.array([(a, b, share) for (a, b), share in swaps.items()]).reshape(-1, 3)
    weights, bias = _fit(features, labels, twins, len(names), l2, fairness)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights) if abs(w) > 1e-6}, float(bias), group_names)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on); a null text scores like an empty one.

    Every row is scored by its text alone, so repeated rows score alike. Input columns named score or predicted are replaced.
    """
    weights, bias, group_names = model.weights, model.bias, model.names
    wanted = set(weights)

    def work(part: pa.RecordBatch) -> dict[str, pa.Array]:
        row, code, names = _features(part, group_names, wanted)
        weight = np.array([weights.get(n, 0.0) for n in names])
        total = bias + np.bincount(row, weight[code] if len(code) else None, part.num_rows)
        score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return {"score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32))}

    return map_text(docs, {"score": DoubleType(), "predicted": IntegerType()}, work)
