"""Reading an archive: a folder of gzipped feed files."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.sinks import files

SUFFIX = ".gzip"


def _body(packed: bytes) -> bytes | None:
    try:
        return gzip.decompress(packed)
    except (OSError, EOFError, zlib.error):
        return None


def _unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One batch for each file, so that no more than one unpacked body is held."""
    for packed in batches:
        for i in range(len(packed)):
            body = _body(packed["content"].iat[i])
            yield packed.iloc[[i]].assign(content=[body], length=0 if body is None else len(body))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The feed files below ``folder`` as landing rows, unpacked.

    ``path`` is relative to the folder, without the suffix, and ``file_id`` its hash, so that a file
    keeps its id from run to run. A damaged file has a null body.
    """
    root = files.qualified(spark, folder).rstrip("/") + "/"
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", f"*{SUFFIX}").load(folder))
    path = F.substring("path", F.lit(len(root) + 1), F.length("path") - F.lit(len(root) + len(SUFFIX)))
    return found.select(
        F.xxhash64(path).alias("file_id"), path.alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "length", "content",
    ).mapInPandas(_unpacked, schemas.LANDING_SCHEMA)
