"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from airpulse.session import work_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and return it read back.

    The plan behind ``df`` runs once, a lost executor costs no more than the tasks it ran,
    and later joins see the table's true size and can split its hot keys.
    """
    path = work_path(df.sparkSession, "staged", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
