"""The queries over a folder of tables: digests, checksums and held-out rows against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import queries

WORDS = {"aa": "abcde", "xx": "vwxyz"}
LINE = "This line stands in many documents."


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, tuple[str | None, str | None]]:
    """Made-up texts in two invented languages, with odd ones among them."""
    rng = random.Random(11)
    word = lambda lang: "".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(1, 6)))
    made = {k: (" ".join(word(lang) for _ in range(40)) + f"\n{LINE}", lang) for k, lang in enumerate(["aa", "xx"] * 12)}
    long = " ".join(word("aa") for _ in range(6000))
    return made | {90: (None, None), 91: ("", "aa"), 92: (" \t", "xx"), 93: (long, "aa"), 94: ("Don't  stop\x1c! ½ 漢字 é <|endoftext|>", None)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text, lang, "web", len(text or "")) for k, (text, lang) in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def test_packed_pieces_hold_the_tokenizers_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    expected = set()
    for doc, (text, _) in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            own = ids[start : start + 4096]
            expected.add((doc, piece, start, len(own), zlib.crc32(own.tobytes())))
    found = queries.pack_documents(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r[:5]) for r in found} == expected


def test_kept_lines_as_digests(spark, folder, texts):
    newest = max(k for k, (text, _) in texts.items() if text and LINE in text)
    for row in queries.deduplicate_lines(spark, folder).collect():
        lines = (texts[row.doc_id][0] or "").split("\n")
        kept = [x for x in lines if x != LINE or row.doc_id == newest]
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(lines), len(lines) - len(kept), _sha("\n".join(kept)))


def test_byte_pairs_decode_to_the_text(spark, folder, texts):
    found = {r.doc_id: r for r in queries.code_byte_pairs(spark, folder).collect()}
    assert {k: r.decoded_sha256 for k, r in found.items()} == {k: _sha(text or "") for k, (text, _) in texts.items()}
    assert found[90].ids_sha256 == _sha("") and found[90].n_tokens == 0


def _ranks(texts: list[str]) -> dict[str, int]:
    """The 300 most frequent runs of one to three letters, words padded with blanks, by rank."""
    seen = Counter()
    for text in texts:
        line = " " + " ".join("".join(c.lower() if c.isalpha() else " " for c in text).split()) + " "
        for size in (1, 2, 3):
            seen.update(g for k in range(len(line) - size + 1) if (g := line[k : k + size]) != " ")
    return {gram: rank for rank, (gram, _) in enumerate(sorted(seen.items(), key=lambda x: -x[1])[:300])}


def test_languages_by_plain_rank_distance(spark, folder, texts):
    held = {k for k in texts if zlib.crc32(str(k).encode()) % 4 == 2}
    profiles = {lang: _ranks([t for k, (t, own) in texts.items() if own == lang and k not in held]) for lang in WORDS}
    for row in queries.identify_languages(spark, folder).collect():
        own = _ranks([texts[row.doc_id][0] or ""])
        apart = {lang: sum(min(300, abs(r - p.get(g, 10**6))) for g, r in own.items()) for lang, p in profiles.items()}
        assert row.held_out == (row.doc_id in held) and 0 <= row.score <= 1
        if own and abs(apart["aa"] - apart["xx"]) > 100:  # ties between n-grams may be ordered otherwise
            assert row.lang_pred == min(apart, key=apart.get)
        if not own:
            assert row.lang_pred == "und"


@pytest.mark.parametrize("query, label, least", [("score_toxicity", "toxic", 0.9), ("score_quality", "quality", 0.9)])
def test_held_out_labels(spark, sf01, query, label, least):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", label).dropna()
    scored = getattr(queries, query)(spark, sf01).filter("held_out").join(labels, "doc_id").collect()
    assert len(scored) > 20 and np.mean([r.predicted == r[label] for r in scored]) >= least
