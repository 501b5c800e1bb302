"""Rearranged middles, repaired conversations and license scans against plain versions on small made-up rows."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from tillroll.llm import conversations, fill_middle, licenses, queries


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_middles_move_and_come_back(spark, tmp_path):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab é漢😀\n<PSM>") for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += [None, "", "x", "holds <S> already", "é" * 50_000]
    rows = [(k, t, "clash", 5) for k, t in enumerate(texts)] + [(7, texts[7], "clash", 5), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n_chars int").repartition(3)
    made = fill_middle.move_middles(docs)
    assert made.columns == ["doc_id", "text", "n_chars", "form", "prefix_chars", "middle_chars"]
    found = made.withColumn("restored", fill_middle.restored_text()).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    original = {r[0]: r[1] or "" for r in rows}
    for r in found:
        text, digest = original[r.doc_id], _hash(f"1:{'' if r.doc_id is None else r.doc_id}")
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        first, second = sorted(x % (len(text) + 1) for x in h[:2])
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        shape = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        sizes = (None, None) if plain else (first, second - first)
        assert (r.form, r.text, r.n_chars, r.prefix_chars, r.middle_chars, r.restored) == (form, shape[form], len(text), *sizes, text)
    assert fill_middle.move_middles(docs.limit(0)).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = queries.move_middles(spark, str(tmp_path)).collect()
    assert all(r.restored_sha256 == _hash(original[r.doc_id]) for r in digests)


def _best_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The cheapest edits by trying all of them, turn by turn; costs and letters compared as they are."""
    follows = {"": "us", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(at: int, last: str, inserted: int) -> tuple[int, str]:
        plans = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def add(cost: int, letter: str, rest: tuple[int, str]) -> None:
            plans.append((cost + rest[0], letter + rest[1]))

        for role in follows[last].replace("s", ""):
            if inserted < 3:
                add(2, "I", best(at, role, inserted + 1))
            if at < len(turns) and turns[at][1] not in ("blank", "duplicate"):
                add(2 + (turns[at][1] == "truncated"), "R", best(at + 1, role, 0))
        if at < len(turns):
            add(3, "D", best(at + 1, last, 0))
            if turns[at][0] and turns[at][0] in follows[last] and turns[at][1] not in ("blank", "duplicate"):
                add(turns[at][1] == "truncated", "K", best(at + 1, turns[at][0], 0))
        return min(plans, default=(10**6, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("block", [1, 2, 3, 50])
def test_chained_blocks_give_the_best_edits(block):
    rng = random.Random(block)
    for _ in range(150):
        turns = [(rng.choice("suuaax "), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(1, 9))]
        parts = [conversations.block_plans(turns[k : k + block]) for k in range(0, len(turns), block)]
        assert conversations.chain(parts) == _best_edits(tuple(turns))


def test_conversations_are_reviewed_and_repaired(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 4, "assistant", "cut o"), (2, 4, "assistant", "cut o"),
        (3, 5, "user", " \t"), (3, None, None, None),
        (None, 1, "assistant", "Alone!"),
    ]
    rows += [(4, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(1000) if k != 500]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, audit string").repartition(5)
    found = {r.conv_id: tuple(r)[1:] for r in queries.repair_conversations(turns).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", _hash("system:Be kind.\nuser:Hi?\nassistant:Hello."))
    # The missing answer is inserted, the turn that was cut off stays, its copy goes.
    assert found[2] == (2, 0, 1, 1, 2, 6, "KIKKD", _hash("user:One.\nassistant:\nuser:Two.\nassistant:cut o"))
    assert found[3] == (0, 2, 0, 0, 1, 6, "DD", _hash(""))
    assert found[None] == (0, 0, 0, 0, 0, 2, "IK", _hash("user:\nassistant:Alone!"))
    expected = _hash("\n".join("user:" if k == 500 else f"{'user' if k % 2 == 0 else 'assistant'}:Turn {k}." for k in range(1000)))
    assert found[4] == (1, 0, 0, 0, 1, 2, "K" * 500 + "I" + "K" * 499, expected)
    assert queries.repair_conversations(turns.limit(0)).count() == 0


def test_license_scan(spark):
    notice = next(t for t in licenses.NOTICES if t.label == "bsd").text.split()
    changed = " ".join(notice[:10] + ["or", "so"] + notice[12:])
    texts = [
        None, "", "The MIT-License, mit  license; MIT\nLICENSE", "mit licenses and mitlicense", "GNU General Public License v3",
        "general public; public license", "Licensed under the Apache License, Version 2.0. MIT License", "under CC BY-NC 4.0.",
        "héllo " * 300 + changed + " the end", " ".join(notice[:8]), "x " * 100_000 + "mit license", "the license of the public",
    ]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(2, texts[2], "clash"), (None, "MIT license", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string").repartition(3)
    found = licenses.scan_licenses(docs).collect()
    assert len(found) == len(rows)
    names = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    text_of = {r[0]: r[1] for r in rows}
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text_of[r.doc_id] or ""))
        places = [(k, label) for label, name in names.items() for k in range(len(words)) if words[k : k + len(name.split())] == name.split()]
        starts = [k for k, _ in places]
        base = ",".join(sorted({label for _, label in places}))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(words), len(starts), min(starts, default=None), max(starts, default=None), base)
        assert set(filter(None, base.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")
    labels = {r.doc_id: (r.labels, r.score) for r in found}
    assert labels[7] == ("cc-by-nc", 1.0) and labels[9] == ("", 0.0)
    assert labels[8][0] == "bsd" and 0.8 <= labels[8][1] < 1
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
