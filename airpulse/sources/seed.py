"""The hand-kept site-to-metro mapping file: CSV with a header and three text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import schemas


def read_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the mapping CSV with pinned text types: leading zeros, quoted commas, line breaks and
    outer spaces are kept, and an empty field is NULL whether quoted or not."""
    rows = (spark.read.schema(schemas.SEED_SCHEMA)
            .option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in schemas.SEED_COLUMNS])
