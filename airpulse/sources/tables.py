"""Reading the raw tables.

Each raw table is a Parquet dataset ``<base_dir>/<name>.parquet`` (a file or a folder
of files). Schemas are fixed; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpulse import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table, keeping the declared column order."""
    df = spark.read.parquet(table_path(base_dir, name))
    cols = schemas.RAW_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def site_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_snapshots")


def site_msa_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_msa_seed")


def landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_files")
