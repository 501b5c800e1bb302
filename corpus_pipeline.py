"""Turn raw documents into packed training sequences, one stage at a time.

Each stage takes the documents its predecessor kept and is written as Parquet
before the next begins, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language, line_runs, near_duplicates, queries, substrings
from tillroll.session import scratch_path


def _wrapped(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns out of the way of those that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_record"))


def _unwrapped(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` as they were, but for the text."""
    return changed.select(*[c if c == "text" else F.col("_record")[c].alias(c) for c in docs.columns])


def _with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents with a new text: the same columns, ``n_chars`` counted again."""
    return _unwrapped(changed, docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters.

    Where no document says its language there is nothing to compare with, and all others stay.
    """
    profiles = language.learn_profiles(docs.filter(queries.fold(4) != 2))
    if not profiles:
        return language.keep_lettered(docs)
    found = language.identify_language(_wrapped(docs), profiles)
    return _unwrapped(found.filter(F.col("lang_pred") != language.UNKNOWN), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that three or more documents share only in the newest of them."""
    return _with_text(line_runs.drop_repeated_lines(_wrapped(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, whatever ids its rows bear."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once; texts without any stay as they are."""
    changed = substrings.remove_repeated_passages(_wrapped(docs).withColumn("_text", F.col("text")))
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("_text"))
    return _with_text(changed.withColumn("text", text), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into token pieces and pack these into sequences."""
    return queries.pack_documents(spark, sf_dir, docs=docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns what the last one makes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
