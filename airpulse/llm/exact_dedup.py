"""Exact duplicates of whole texts, found by progressive refinement."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.sinks.staged import stage

PREFIX_CHARS = 128


def fold_ascii_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged (null: empty)."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys occur more than once.

    The repeated keys are staged first, so that the join back sees plain tables and can
    split a key that holds a large share of all rows.
    """
    repeated = stage(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys),
                     "repeated-keys")
    return rows.join(repeated, keys, "left_semi")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical but for the case of A-Z.

    Candidates are narrowed by length, then by a hash of the first characters, and only the
    groups that survive both are compared by the SHA-256 of the whole text. The text itself
    is read once: what the three steps need is staged as a narrow table.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest doc_id of the
    group, which stays), ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex).
    A null text equals an empty one. Rows repeated under one doc_id are kept or dropped
    together; a null doc_id loses against any other. Other columns are ignored.
    """
    text = fold_ascii_case(F.col("text"))
    rows = stage(docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.octet_length("text").alias("n_bytes"),
        F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"),
        F.unhex(F.sha2("text", 256)).alias("digest")), "text-keys")
    same_length = _shared(rows, ["n_bytes"])
    same_prefix = _shared(same_length, ["n_bytes", "prefix"])
    groups = stage(same_prefix.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"),
        "copy-groups")
    found = rows.join(groups, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
