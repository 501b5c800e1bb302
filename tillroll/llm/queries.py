"""The corpus operators applied to a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_pairs,
    conversations,
    cover_tree,
    fill_middle,
    language,
    licenses,
    line_runs,
    near_duplicates,
    packing,
    quality,
    substrings,
    toxicity,
    vector_graph,
)
from tillroll.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold for held-out checks: the CRC-32 of its id as text, modulo ``folds`` (no id: fold 0)."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of 20 characters or more that 3 documents share stay only in the newest; the kept text as a digest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = line_runs.drop_repeated_lines(docs, min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from profiles learned on three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = fold(4) == 2
    profiles = language.learn_profiles(docs.filter(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = fold(5) == 0
    known = labels.filter(~held_out & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(toxicity.SAMPLE_ROWS)
    model = toxicity.learn_toxicity(docs.join(F.broadcast(sample), "doc_id"))  # no more than SAMPLE_ROWS small rows
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by at least 75 % shared five-word shingles; the smallest id of a group is kept."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def code_byte_pairs(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded with a byte-pair vocabulary and decoded again; both results as digests.

    ``ranks`` is a rank file; by default the English one of the folder TOKENIZER_DIR.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_pairs.encode_and_decode(_table(spark, folder, "documents").select("doc_id", "text"), byte_pairs.read_ranks(path))
    digest = F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, folder: str, vocabulary: str | None = None, docs: DataFrame | None = None) -> DataFrame:
    """Documents as token pieces packed into sequences of 4096; the ids of each piece as a checksum.

    ``vocabulary`` is a tokenizer's JSON file; by default the word vocabulary of the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, folder, "documents") if docs is None else docs
    with open(path, encoding="utf-8") as file:
        pieces = packing.token_pieces(docs, file.read())
    packed = packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors for every hundredth one, through the graph index."""
    return vector_graph.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def find_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest whole-number inner products for every fiftieth vector, exactly."""
    return cover_tree.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur anywhere else; the kept words as a digest."""
    kept = substrings.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, co-trained on labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    held_out = fold(5) == 0
    model = quality.co_train(quality.draw_sample(docs.filter(~held_out), labels))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and put together again; both texts as digests."""
    made = fill_middle.move_middles(_table(spark, folder, "documents").select("doc_id", "text"))
    digests = [F.sha2("text", 256).alias("output_sha256"), F.sha2(fill_middle.restored_text(), 256).alias("restored_sha256")]
    return made.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, the cheapest edits that mend it, and the repaired transcript as a digest."""
    folder = scratch_path(turns.sparkSession, "conversations")
    conversations.review_conversations(turns).write.parquet(folder)
    reviews = turns.sparkSession.read.parquet(folder)
    digests = conversations.transcript_digests(conversations.repair_conversations(turns, reviews)).withColumnRenamed("conv_id", "own")
    found = reviews.join(digests, F.col("conv_id").eqNullSafe(F.col("own")), "left").drop("own")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license names and notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
