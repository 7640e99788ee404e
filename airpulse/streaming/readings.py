"""Streaming maintenance of the clean readings and the tables derived from them.

Raw readings are read as a file stream. ``foreachBatch`` lets each micro-batch compete with the clean
table's rows of the same days under the survivor rule, so a late row replaces a stored one only when it
wins, in any arrival order. The clean table itself is the only memory of earlier batches: the stream keeps
no state besides its progress. It lies in day partitions, so a batch rewrites only the days it touches.
Then the derived rows that the batch can change are recomputed. Replaying a batch after a failure lets the
same rows win again, so results are exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.operators import cleaning, intervals, rollups
from airpulse.sinks import files, versioned
from airpulse.sinks.tables import DAY_COLUMN, dealer, finish_merges, in_partitions, merge_months, read_monthly

CLUSTER = ["site_id", "parameter_name", "observed_date"]
# What a clean reading is made from; the clean table holds all of it.
RAW_COLUMNS = [*cleaning.READING_KEY, "site_name", "reporting_units", "value", "data_source_agency"]


def readings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.READINGS_SCHEMA).option("maxFileAge", files.ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = files.stream_location(spark, path)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def clean_table(out_dir: str) -> str:
    return f"{out_dir}/clean_readings"


def run_clean_readings(spark: SparkSession, source_path: str, out_dir: str,
                       on_batch: Callable[[SparkSession, DataFrame, str], None] | None = None,
                       max_files_per_trigger: int | None = None) -> str:
    """Process every file available under ``source_path`` and stop (restartable)."""
    target = clean_table(out_dir)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        changed = cleaning.valid_readings(batch).select(*cleaning.READING_KEY, F.to_date("observed_at").alias("observed_date"))
        days = _days(changed)
        if not days:
            return
        finish_merges(s, target)
        rows = batch
        if files.has_data(s, target):
            rows = batch.unionByName(_on_days(s, target, days).withColumnRenamed("observed_value", "value").select(*RAW_COLUMNS))
        # The touched days are replaced whole, as their earlier rows have taken part.
        merge_months(s, target, cleaning.clean_readings(rows, dealer("observed_at", CLUSTER, "day")), ["observed_date"], "observed_at",
                     CLUSTER, schemas.CLEAN_READINGS_COLUMNS, grain="day", dealt=True)
        if on_batch is not None:
            on_batch(s, changed, target)

    q = (readings_stream(spark, source_path, max_files_per_trigger).select(*RAW_COLUMNS).writeStream
         .option("checkpointLocation", f"{out_dir}/_checkpoint")
         .trigger(availableNow=True)
         .foreachBatch(upsert)
         .start())
    q.awaitTermination()
    return target


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stream's clean table (empty, with the table's schema, before the first batch)."""
    if not files.has_data(spark, clean_table(out_dir)):
        return spark.createDataFrame([], schemas.CLEAN_READINGS_SCHEMA)
    return read_monthly(spark, clean_table(out_dir), schemas.CLEAN_READINGS_COLUMNS)


def _days(changed: DataFrame) -> list:
    """The days of a batch's readings."""
    return [r[0] for r in changed.select(F.to_date("observed_at")).distinct().collect()]


def _on_days(spark: SparkSession, target: str, days: list) -> DataFrame:
    """The clean table's rows of some days, reading no other day's files."""
    return in_partitions(spark.read.parquet(target), DAY_COLUMN, days).select(*schemas.CLEAN_READINGS_COLUMNS)


# Derived tables -----------------------------------------------------------------------

def site_hour_aqi_updater(out_dir: str):
    """Keep (site_id, observed_at) -> hour AQI and reading count current."""
    path = f"{out_dir}/site_hour_aqi"
    cols = ["site_id", "observed_at", "observed_date", "observed_aqi", "readings"]
    cluster_by = ["site_id", "observed_at"]

    def update(s: SparkSession, changed: DataFrame, target: str) -> None:
        rows = _on_days(s, target, _days(changed)).where(F.col("site_id").isNotNull()).select(
            "site_id", "observed_at", "observed_date", "observed_aqi")
        hours = dealer("observed_at", cluster_by, "day")(rows).groupBy(DAY_COLUMN, "site_id", "observed_at", "observed_date").agg(
            F.max("observed_aqi").alias("observed_aqi"), F.count(F.lit(1)).alias("readings"))
        merge_months(s, path, hours, ["observed_date"], "observed_at", cluster_by, cols, grain="day", dealt=True)
    return update, path, cols


def metro_updaters(out_dir: str, site_dim: DataFrame, metro_dim: DataFrame,
                   threshold: float = rollups.DEFAULT_THRESHOLD):
    """Keep metro-hour alerts and metro-day bad-air counts current.

    The site and metro records are fixed during the run. Every hour touched by a batch is
    recomputed across all its metros; every touched day likewise."""
    alerts_path = f"{out_dir}/metro_hour_alerts"
    days_path = f"{out_dir}/metro_bad_air_hours"
    day_cols = ["msa_code", "observed_date", "mean_observed_aqi", "max_observed_aqi",
                "number_of_sites", "hours_mean_above_aqi_threshold", "hours_max_above_aqi_threshold"]

    def update(s: SparkSession, changed: DataFrame, target: str) -> None:
        facts = rollups.site_hours(_on_days(s, target, _days(changed)), site_dim)
        hours = rollups.metro_hours(facts).cache()
        daily = rollups.daily_from_hours(hours, threshold).join(
            metro_dim.select("msa_code"), "msa_code", "left_semi").select(*day_cols)
        merge_months(s, days_path, daily, ["msa_code", "observed_date"], "observed_date",
                     ["msa_code"], day_cols)
        touched_hours = changed.select("observed_at").distinct()
        new_alerts = hours.join(touched_hours, "observed_at", "left_semi").where(
            F.col("mean_observed_aqi") > F.lit(float(threshold)))
        current = versioned.current_path(s, alerts_path)
        if current is not None:
            old = s.read.parquet(current).join(touched_hours, "observed_at", "left_anti")
            new_alerts = old.unionByName(new_alerts.select(*old.columns))
        versioned.replace(s, alerts_path, new_alerts.select(*hours.columns))
        hours.unpersist()
    return update, alerts_path, days_path


def outage_updater(out_dir: str, min_missing: int = 3):
    """Keep outage alerts (gaps of ``min_missing`` hours or more) current.

    What every series has reported is kept as runs of hours without a gap, which are few beside the readings.
    A batch's hours are merged into them, so late rows that fill or split a gap withdraw or reshape its
    alert, however far back it lies, and the clean table is never read. Merging a batch again
    changes nothing."""
    path, runs_path = f"{out_dir}/outage_alerts", f"{out_dir}/reported_runs"

    def update(s: SparkSession, changed: DataFrame, target: str) -> None:
        hours = changed.where(F.col("site_id").isNotNull()).select(
            "site_id", "parameter_name", F.col("observed_at").alias("first_at"), F.col("observed_at").alias("last_at"))
        current = versioned.current_path(s, runs_path)
        known = hours if current is None else s.read.parquet(current).unionByName(hours)
        runs = s.read.parquet(versioned.replace(s, runs_path, intervals.reported_runs(known)))
        versioned.replace(s, path, intervals.outages_between(runs).where(F.col("missing_hours") >= min_missing))
    return update, path


def chain(*updaters):
    def run(s, changed, target):
        for u in updaters:
            u(s, changed, target)
    return run
