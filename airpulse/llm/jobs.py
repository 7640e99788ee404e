"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.byte_repeats import remove_repeated_bytes
from airpulse.llm.exact_dedup import exact_duplicates
from airpulse.llm.mixing import mix_sources
from airpulse.llm.near_dedup import near_duplicates
from airpulse.llm.packing import pack_documents
from airpulse.llm.periodic import periodic_runs
from airpulse.llm.private_data import KINDS, PATTERNS, joined_spans, private_spans
from airpulse.llm.quality import learn_quality, score_quality
from airpulse.llm.toxicity import score_toxicity
from airpulse.llm.vectors import similar_vectors
from airpulse.llm.word_repeats import remove_repeated_words


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which copy stays."""
    return exact_duplicates(_table(spark, base_dir, "documents"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in random order."""
    return mix_sources(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of one another, and which of each group stays."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def private_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data or secrets, with a digest of the fixed patterns' spans."""
    found = private_spans(_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long")
    fixed = F.filter("spans", lambda x: x["kind"] < len(PATTERNS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(joined_spans(fixed), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out to judge the scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = score_toxicity(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out to judge the scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _table(spark, base_dir, "documents")
    scores = score_quality(docs, learn_quality(docs, _table(spark, base_dir, "labels"), ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def repeated_bytes_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is left without the 100-byte strings that occur earlier."""
    return remove_repeated_bytes(_table(spark, base_dir, "documents"), with_kept=False)


def repeated_words_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is left without the 13-word sequences of earlier documents."""
    return remove_repeated_words(_table(spark, base_dir, "documents"), with_kept=False)


def similar_vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many near neighbours each embedding has, and which of each group stays."""
    return similar_vectors(_table(spark, base_dir, "embeddings"))


def periodic_digest(docs: DataFrame) -> DataFrame:
    """How many runs each text holds, the longest of them, and digests of all and of the text without them."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * -1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
