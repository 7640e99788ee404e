"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.exact_dedup import exact_duplicates
from airpulse.llm.mixing import mix_sources
from airpulse.llm.near_dedup import near_duplicates
from airpulse.llm.packing import pack_documents
from airpulse.llm.toxicity import score_toxicity
from airpulse.sinks.staged import stage


def _kept(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that their group keeps.

    The list of kept documents grows with the input, so it is joined by sorting at every size.
    """
    ids = stage(groups.where("kept").select(F.col("doc_id").alias("_kept_id")), "kept-documents")
    return docs.join(ids.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5, judged by what the labelled ones teach."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return score_toxicity(rows, labels, keep=["row"]).where("toxicity < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return _kept(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _kept(docs, near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each stage's rows are written before the next one starts.

    Returns the places of all pieces in sequences. Null and empty texts are kept as documents of their
    own where no copy of them stays, repeated rows and ties are settled as each stage's operator says, further
    columns are carried along unchanged, and an empty table gives no rows.
    """
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
