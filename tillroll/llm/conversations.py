"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of user and
assistant turns. Turns can be kept, given the other role, deleted or inserted,
each at a cost. A plan of edits is one whole number: its high digits are the
cost, and its low digits the edits' letters in order, padded with zeros at the
end. The smallest number is then the cheapest plan, and of equally cheap ones the
first in the alphabet, so ordinary minima over the turns from last to first find it.

One conversation may hold any share of all turns. Sorted turns are therefore cut
into blocks, over as many tasks as Spark deals them to; a block yields its best
plan for each pair of states before and after it, and a conversation's blocks are
chained. Turns travel without their texts until the edits are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.batches import slices

BLOCK = 256
LETTERS = " DIKR"  # delete, insert, keep and re-role, as digits 1 to 4
DIGIT = 3  # bits of a letter
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn costs nothing, leaving it truncated 1

# States by the turns so far: none, a system turn alone, a user turn last, an assistant turn last.
NONE, SYSTEM, USER, ASSISTANT = range(4)
KEEP = {"s": {NONE: SYSTEM}, "u": {NONE: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # after an inserted or re-roled turn
CLOSING = {NONE: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # edits after the last turn
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

BLOCKS = """conv_id {kind}, part int, block int, blank long, duplicate long, truncated long, illegal long,
    first_initial string, last_initial string, first_turn long, last_turn long, turns long,
    plans array<struct<before: int, after: int, cost: long, letters: string>>"""
REVIEW = "conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id {kind}, place long, edit string, role string, text string"


def block_plans(turns: list[tuple[str, str | None]]) -> list[tuple[int, int, int, str]]:
    """The best edits of a run of turns (role initial, fault) for each state before and after: states, cost, letters.

    Turns are inserted before the one that they precede, so each plan ends with an edit of the last turn.
    """
    width = DIGIT * 3 * len(turns)  # at most two insertions before each turn
    digits = (1 << width) - 1
    never = 1 << (width + 64)

    def put(letter: str, cost: int, plan: int) -> int:
        """A plan with one more edit in front: its own letters move down by one digit."""
        if plan >= never:
            return never
        return ((plan >> width) + cost) << width | LETTERS.index(letter) << (width - DIGIT) | (plan & digits) >> DIGIT

    found = []
    for after in range(4):
        best = [0 if state == after else never for state in range(4)]
        for initial, fault in reversed(turns):
            extra = TRUNCATED if fault == "truncated" else 0
            kept = KEEP.get(initial, {})
            own = []
            for state in range(4):
                plans = [put("D", DELETE, best[state])]
                if fault not in ("blank", "duplicate"):
                    plans.append(put("R", REROLE + extra, best[NEXT[state]]))
                    if state in kept:
                        plans.append(put("K", extra, best[kept[state]]))
                own.append(min(plans))
            once = [min(own[s], put("I", INSERT, own[NEXT[s]])) for s in range(4)]
            best = [min(own[s], put("I", INSERT, once[NEXT[s]])) for s in range(4)]
        for before, plan in enumerate(best):
            if plan < never:
                letters = f"{plan & digits:0{width // DIGIT}o}".rstrip("0")
                found.append((before, after, plan >> width, "".join(LETTERS[int(d)] for d in letters)))
    return found


def chain(blocks: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and letters of the best edits over consecutive blocks.

    No plan of a block is the beginning of another one (each ends with an edit
    of the last turn), so ties are settled by the first block that differs.
    """
    ahead = [INSERT * len(CLOSING[state]) for state in range(4)]
    choices = []
    for plans in reversed(blocks):
        best: dict[int, tuple[int, str, int]] = {}
        for before, after, cost, letters in plans:
            option = (cost + ahead[after], letters, after)
            best[before] = min(best.get(before, option), option)
        choices.append(best)
        ahead = [best[state][0] for state in range(4)]
    state, audit = NONE, []
    for best in reversed(choices):
        _, letters, state = best[state]
        audit.append(letters)
    return ahead[NONE], "".join(audit) + CLOSING[state]


def _summary(conv, part: int, block: int, turns: list[tuple]) -> dict:
    numbers, initials, faults = zip(*turns)
    known = [n for n in numbers if n is not None]
    return {
        "conv_id": conv, "part": part, "block": block,
        "blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "first_initial": initials[0], "last_initial": initials[-1],
        "first_turn": known[0] if known else None, "last_turn": known[-1] if known else None, "turns": len(set(known)),
        "plans": [dict(zip(("before", "after", "cost", "letters"), p)) for p in block_plans([t[1:] for t in turns])],
    }


def _review(conv, blocks: list[dict]) -> dict:
    dated = [b for b in blocks if b["turns"]]
    distinct = sum(b["turns"] for b in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
    seams = sum(a["last_initial"] + b["first_initial"] not in LEGAL for a, b in zip(blocks, blocks[1:]))
    cost, audit = chain([[tuple(p.values()) for p in b["plans"]] for b in blocks])
    return {
        "conv_id": conv,
        "gaps": dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - distinct if dated else 0,
        **{name: sum(b[name] for b in blocks) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(b["illegal"] for b in blocks) + seams, "cost": cost, "audit": audit,
    }


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with a digest of their text; nulls become one space."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.unhex(F.sha2(text, 256)).alias("key"), text.alias("text"))


def _arrow(layout: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(layout))


def review_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken by number, those without one first and equal numbers by role and
    text. ``gaps`` counts missing numbers, the next three count turns by their
    first fault (no visible text, role and text seen before, no end mark), and
    ``illegal`` counts neighbours whose roles may not follow each other. ``audit``
    has a letter per edit: D deletes a turn, which blank and duplicate ones need,
    I inserts one without text, K keeps one, R gives it the role that fits. A null
    role or text counts as one space. Turns without conv_id form one conversation.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    state = F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank").when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), "truncated")
    slim = _keyed(turns).withColumn("state", state).drop("text")
    slim = slim.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "key").orderBy("turn")))
    order = ["conv_id", "turn", "role", "key", "copy"]
    fault = F.when((F.col("copy") > 1) & ~F.col("state").eqNullSafe("blank"), "duplicate").otherwise(F.col("state"))
    ranged = slim.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), F.spark_partition_id().alias("part"))
    layout, result = BLOCKS.format(kind=kind), REVIEW.format(kind=kind)
    summaries, reviews = _arrow(layout), _arrow(result)

    def summarized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, conv, part, block = [], None, 0, 0
        for batch in batches:
            made = []
            for own, *turn, part in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (own != conv or len(held) == BLOCK):
                    made.append(_summary(conv, part, block, held))
                    held, block = [], block + 1
                conv = own
                held.append(tuple(turn))
            yield pa.RecordBatch.from_pylist(made, schema=summaries)
        if held:
            yield pa.RecordBatch.from_pylist([_summary(conv, part, block, held)], schema=summaries)

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_review(r["conv_id"], r["blocks"]) for r in batch.to_pylist()], schema=reviews)

    found = ranged.mapInArrow(summarized, layout)
    blocks = F.array_sort(F.collect_list(F.struct(*[c for c in found.columns if c != "conv_id"])))
    return found.groupBy("conv_id").agg(blocks.alias("blocks")).mapInArrow(chained, result)


def repair_conversations(turns: DataFrame, reviews: DataFrame) -> DataFrame:
    """The turns that the audits of ``reviews`` leave, in order: conv_id, place (from 0), edit, role and text.

    A conversation's turns come one after another within one partition. They pass
    one at a time, so only its audit has to fit into memory.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    result = REPAIRED.format(kind=kind)
    schema = _arrow(result)
    heads = reviews.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit(None).cast("binary").alias("key"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    both = heads.unionByName(_keyed(turns).withColumn("kind", F.lit(1)))
    sorted_turns = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "key").select("conv_id", "kind", "role", "text")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, place, made = None, "", 0, NONE, 0, []

        def add(edit: str, role: str | None, text: str) -> None:
            nonlocal state, place
            state = NEXT[state] if role is None else KEEP[role[0]][state]
            made.append((conv, place, edit, role or ROLES[state], text))
            place += 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                add("I", None, "")
                at += 1

        for batch in slices(batches, "text"):
            for own, head, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if head == 0:
                    insert()
                    conv, audit, at, state, place = own, text, 0, NONE, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit != "D":
                    add(edit, role if edit == "K" else None, text)
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)
                made.clear()
        insert()
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)

    return sorted_turns.mapInArrow(edited, result)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``, for turns as :func:`repair_conversations` returns them."""
    result = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    schema = _arrow(result)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            made = []
            for own, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        made.append({"conv_id": conv, "repaired_sha256": digest.hexdigest()})
                    conv, digest = own, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(made, schema=schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "repaired_sha256": digest.hexdigest()}], schema=schema)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digested, result)
