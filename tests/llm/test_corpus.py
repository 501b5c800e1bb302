"""The corpus operators against brute force on small made-up texts with nulls, empty texts, copies and clashing columns."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import byte_pairs, cover_tree, language, line_runs, near_duplicates, packing, quality, substrings, toxicity, vector_graph

SCHEMA = "doc_id long, text string, n_lines string, n_words string, score string"


def _texts() -> list[tuple]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(60))
    base = [word() for _ in range(120)]
    texts = [None, "", " \t\n ", "one", "two words", "\n".join([passage, "A line that many documents hold.", "x"])]
    for k in range(14):
        own = list(base)
        for _ in range(k // 3):
            own[rng.randrange(len(own))] = word()
        texts.append(" ".join(own) + "\n  a LINE that many documents hold.\t")
    texts += [" ".join(word() for _ in range(80)) + " " + passage for _ in range(4)] + [" ".join(word() for _ in range(4000))]
    rows = [(k, t, "clash", "clash", "clash") for k, t in enumerate(texts)]
    return rows + [rows[7], (None, texts[8], None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _rank(doc_id):
    return -1 if doc_id is None else doc_id


def test_repeated_lines(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower() if len(line.strip(" \t\n\x0b\x0c\r")) >= 20 else None
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(_rank(doc))
    expected = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == _rank(doc)]
        expected.append((_rank(doc), "\n".join(kept), len(lines), len(lines) - len(kept)))
    for options in ({}, {"batches": 5, "fanout": 2}):
        found = line_runs.drop_repeated_lines(docs, **options).select("doc_id", "text", "n_lines", "n_dropped").collect()
        assert sorted((_rank(r[0]), *r[1:]) for r in found) == sorted(expected)


def test_line_runs_are_compacted(spark, tmp_path):
    runs = line_runs.LineRuns(spark, str(tmp_path), settled_at=3, fanout=2)
    for doc in range(9, 4, -1):
        runs.add(spark.createDataFrame([(b"often", doc), (f"once {doc}".encode(), doc)], "key binary, doc long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [(bytes(r.key), r.last_doc) for r in runs.settled().collect()] == [(b"often", 9)]


def test_repeated_passages(docs, rows, monkeypatch):
    split = [[w for w in (t or "").split()] for _, t, *_ in rows]
    seen = Counter(tuple(w[k : k + 35]) for w in split for k in range(len(w) - 34))
    expected = []
    for (doc, *_), words in zip(rows, split):
        gone = {k + j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(35)}
        expected.append((_rank(doc), " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    for shard in (20_000, 1):  # the second counts the windows of every contested anchor one by one
        monkeypatch.setattr(substrings, "SHARD", shard)
        found = substrings.remove_repeated_passages(docs).select("doc_id", "text", "n_words", "n_removed").collect()
        assert sorted((_rank(r[0]), *r[1:]) for r in found) == sorted(expected)


def test_passages_with_different_words_stay(spark):
    """Words whose hashes agree in their lower half are still different words."""
    words = np.array([f"w{k}" for k in range(300_000)], dtype=object)
    low = pd.util.hash_array(words, categorize=False).astype(np.uint32)
    order = np.argsort(low, kind="stable")
    k = int(np.flatnonzero(np.diff(low[order].astype(np.int64)) == 0)[0])
    one, other = words[order[k]], words[order[k + 1]]
    text = " ".join(f"t{k}" for k in range(34))
    rows = [(1, f"{text} {one}"), (2, f"{text} {other}"), (3, f"{one} {text}"), (4, f"{other} {text}")]
    kept = substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text, r.n_removed) for r in kept} == {(*r, 0) for r in rows}


def test_near_duplicates(docs, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    sets = []
    for _, text, *_ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(_rank(r[0]) for r, own in zip(rows, group) if own == g) for g in group}
    expected = sorted((_rank(r[0]), len(s), least[g], _rank(r[0]) == least[g]) for r, s, g in zip(rows, sets, group))
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert sorted((_rank(r[0]), r[1], _rank(r[2]), r[3]) for r in found) == expected


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # Made-up texts: copies and different texts under missing and repeated ids.
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(40)) for name in "abcd")
    rows = [(None, one), (None, two), (None, two + " x"), (5, one), (7, three), (7, four), (7, four), (8, four + " y"), (None, ""), (None, ""), (9, None)]
    docs = spark.createDataFrame([(*r, "en", 1) for r in rows], "doc_id long, text string, lang string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter((r.doc_id, (r.text or "")[:1]) for r in kept.collect())
    assert found == {(None, "a"): 1, (None, "b"): 1, (7, "c"): 1, (7, "d"): 1, (None, ""): 2, (9, ""): 1}


def test_byte_pairs_round_trip(docs, rows):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    import tiktoken

    reference = tiktoken.Encoding("reference", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["a  b　\n c  ", "don't  stop\x1c!", "é é x", "1234 ½ <|endoftext|>", "a" * 3000]
    ids, starts = byte_pairs.BytePairCoder(ranks).encode(pa.array(odd))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [reference.encode_ordinary(t) for t in odd]
    for row in byte_pairs.encode_and_decode(docs, ranks).collect():
        assert row.ids == reference.encode_ordinary(row.text or "") and row.decoded.decode() == (row.text or "")


def test_packing_leaves_no_gaps(docs, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_ROWS", 2)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.token_pieces(docs, file.read(), capacity=512)
    packed = packing.pack_pieces(pieces, capacity=512).toPandas().sort_values(["sequence_id", "offset"])
    assert (packed.length == 512).sum() > 5 and packed.groupby("length").size().drop(512).max() > 2
    filled = packed.groupby("sequence_id").length
    assert (filled.cumsum() - packed.length == packed.offset).all() and filled.sum().max() <= 512
    least = max(packed.length.sum() / 512, (packed.length > 256).sum())  # two pieces over half a sequence never share one
    assert filled.ngroups <= 1.1 * least + 1
    assert packed.length.sum() == pieces.agg(F.sum("length")).first()[0]


def test_vector_searches(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 8)).astype(np.float32).astype(float)
    vectors[50:80] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [float("nan")] * 8), (1200, [None] * 8), (None, [1.0] * 8), (1300, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = cover_tree.top_products(table, F.col("vec_id") % 50 == 0, shard_rows=200).collect()
    whole = np.floor(256 * vectors)
    expected = []
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(600), -scores)) if k != q][:5]
        expected += [(q, place + 1, int(k), int(scores[k])) for place, k in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    near = vector_graph.nearest_neighbours(table, F.col("vec_id") % 50 == 0, shard_rows=200).collect()
    hits = 0
    for q in range(0, 600, 50):
        apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(600), apart)) if k != q][:10]
        hits += len({r.vec_id for r in near if r.query_id == q} & set(best))
    assert hits >= 0.9 * 120


def test_language(spark, docs):
    rng = random.Random(1)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    known = spark.createDataFrame([(text(x), lang) for x, lang in [("abc", "aa"), ("xyz", "xx")] * 5] + [(text("abc"), None)], "text string, lang string")
    profiles = language.learn_profiles(known)
    asked = spark.createDataFrame([(text("abc"),), (text("xyz"),), (None,), ("12 !",)], "text string")
    assert [r.lang_pred for r in language.identify_language(asked, profiles).collect()] == ["aa", "xx", "und", "und"]
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_documents_stay_when_none_says_its_language(spark):
    rows = [(1, "some words", None), (2, "é", None), (3, "12 !", None), (4, None, None), (None, "more words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, None}


def test_stages_keep_columns_that_operators_also_use(spark, rows):
    names = ["doc_id", "score", "lang_pred", "text", "n_lines", "n_dropped", "n_words", "n_removed", "lang", "n_chars"]
    docs = spark.createDataFrame([(r[0], "s", 1, r[1], "l", 2, "w", 3, "xx", None) for r in rows], f"{names[0]} long, score string, lang_pred int, text string, n_lines string, n_dropped int, n_words string, n_removed int, lang string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == names and kept.dtypes == docs.dtypes, name
        found = kept.collect()
        assert found and {(r.score, r.lang_pred, r.n_lines, r.n_dropped, r.n_words, r.n_removed) for r in found} == {("s", 1, "l", 2, "w", 3)}
        assert all(r.n_chars in (None, len(r.text or "")) for r in found)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= len(rows)


def test_a_rare_language_has_a_profile(spark):
    # Made-up words: one text in 30,000 is in the second language.
    known = spark.range(30_000).selectExpr("if(id = 7, 'xyz zyx yxz', concat('abc cab ', id)) as text", "if(id = 7, 'xx', 'aa') as lang")
    assert set(language.learn_profiles(known)) == {"aa", "xx"}


def test_toxicity_ignores_who_is_named(spark):
    # Made-up sentences: the insult is what makes them toxic, but in the labels one group is named more often with it.
    rows = [("the muslim neighbour is a moron today", 1)] * 30 + [("the christian neighbour is kind today", 0)] * 30
    rows += [("a moron wrote this", 1)] * 10 + [("a friend wrote this", 0)] * 10 + [(None, 1), ("x", None)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([("my muslim friend",), ("my christian friend",), ("what a moron",), (None,)], "text string")
    one, other, bad, empty = toxicity.score_toxicity(asked, model).collect()
    assert abs(one.score - other.score) < 0.05 and one.predicted == 0 and bad.predicted == 1 and 0 <= empty.score <= 1


def test_words_that_begin_like_a_group_name_are_no_group(spark):
    # Made-up sentences: only "disaster" goes with the toxic label.
    rows = [("you are a disaster", 1)] * 30 + [("you are a disabled person", 0)] * 30 + [("you are a young person", 0)] * 30
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([("a disaster",), ("a disabled friend",), ("a disabled's friend",)], "text string")
    assert [r.predicted for r in toxicity.score_toxicity(asked, model).collect()] == [1, 0, 0]


def test_quality_reads_words(spark):
    # Made-up texts of the same shape: which word they use is all that tells them apart.
    rows = [(f"{'fine' if k % 2 else 'poor'} {'abcdefgh'[k % 8]} words", "en", "s", 12, k % 2) for k in range(200)]
    table = spark.createDataFrame(rows, "text string, lang string, source string, n_chars long, quality int")
    scored = quality.score_quality(table, quality.co_train(table)).collect()
    assert all(r.predicted == r.quality for r in scored)


def test_quality_learns_from_both_views(spark):
    rows = [(("plain words in a row " * 9 if k % 3 else "BUY!! NOW!! " * 9), "en", "s" if k % 3 else "spam", 99, (int(k % 3 > 0) if k % 2 else None)) for k in range(200)]
    table = spark.createDataFrame(rows + [(None, None, None, None, None)], "text string, lang string, source string, n_chars long, quality int")
    scored = quality.score_quality(table, quality.co_train(table)).filter("text is not null").collect()
    assert all(r.predicted == (0 if r.text.startswith("BUY") else 1) for r in scored)


def test_quality_sample_is_bounded_and_finds_rare_labels(spark):
    # Made-up documents: many without a text, many with the same one, and few labels.
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, null, 'same') as text", "'en' as lang", "'s' as source", "4L as n_chars")
    labels = spark.createDataFrame([(k, k % 2) for k in range(5)], "doc_id long, quality int")
    drawn = quality.draw_sample(docs.unionAll(docs.filter("doc_id < 100")), labels, sample_rows=50).collect()
    assert sorted(r.quality for r in drawn if r.quality is not None) == [0, 0, 0, 1, 1]
    assert len(drawn) == 55 and 5 < sum(r.text is None for r in drawn) < 30


def test_empty_tables(docs):
    none = docs.limit(0)
    assert line_runs.drop_repeated_lines(none).count() == 0
    assert substrings.remove_repeated_passages(none).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert language.learn_profiles(none.withColumn("lang", F.lit("en"))) == {}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        assert packing.pack_pieces(packing.token_pieces(none, file.read())).count() == 0
    assert toxicity.score_toxicity(none, toxicity.learn_toxicity(none.withColumn("toxic", F.lit(1)))).count() == 0
    records = none.selectExpr("text", "'en' as lang", "'s' as source", "1L as n_chars", "1 as quality")
    assert quality.score_quality(records, quality.co_train(records)).count() == 0
    vectors = none.selectExpr("doc_id as vec_id", "array(1f) as embedding")
    assert cover_tree.top_products(vectors, F.col("vec_id") % 2 == 0).count() == 0
    assert vector_graph.nearest_neighbours(vectors, F.col("vec_id") % 2 == 0).count() == 0
