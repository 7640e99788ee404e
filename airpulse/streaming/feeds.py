"""Streaming ingest of fetched feed files into the raw tables.

The landing table is read as a file stream of fetches. Each micro-batch parses its files and
merges their accepted rows into the raw table by ``file_id``, so a replayed batch replaces its
own rows instead of appending twice; the checkpoint's offsets make a restart skip processed files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airpulse import schemas
from airpulse.sinks import files
from airpulse.sinks.tables import merge_file_rows
from airpulse.sources import feeds


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.LANDING_SCHEMA).option("maxFileAge", files.ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = files.stream_location(spark, path)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _run(spark: SparkSession, landing_path: str, out_dir: str, parse: Callable[[DataFrame], DataFrame],
         when_col: str, columns: list[str], max_files_per_trigger: int | None) -> DataFrame:
    raw_path = f"{out_dir}/raw"

    def load(batch: DataFrame, epoch_id: int) -> None:
        merge_file_rows(spark, raw_path, parse(batch).where("accepted"), ["line_no", *columns], when_col)

    q = (landing_stream(spark, landing_path, max_files_per_trigger).writeStream
         .option("checkpointLocation", f"{out_dir}/_checkpoint")
         .trigger(availableNow=True).foreachBatch(load).start())
    q.awaitTermination()
    if not files.has_data(spark, raw_path):  # nothing has landed yet: the table is there, without rows
        load(spark.createDataFrame([], schemas.LANDING_SCHEMA), 0)
    return spark.read.parquet(raw_path).select("file_id", "line_no", *columns)


def ingest_hourly_stream(spark: SparkSession, landing_path: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, landing_path, out_dir, lambda batch: feeds.parse_hourly(feeds.hourly_files(batch)),
                "file_hour", schemas.READINGS_COLUMNS, max_files_per_trigger)


def ingest_site_stream(spark: SparkSession, landing_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, landing_path, out_dir, lambda batch: feeds.parse_sites(feeds.site_files(batch)),
                "file_date", schemas.SITE_SNAPSHOTS_COLUMNS, max_files_per_trigger)
