"""Jobs that build and publish the model tables.

Each job takes the session and the folder holding the raw tables, builds its model and
returns it as a DataFrame. Jobs that publish a table write it below the shared folder
(``spark.checkpoint.dir``) unless given ``out_path``, and return the table read back, so
that later actions start from the written files rather than recomputing the lineage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.operators import cleaning, quality, rollups
from airpulse.plans.models import Models
from airpulse.session import work_path
from airpulse.sinks import versioned
from airpulse.sinks.staged import stage
from airpulse.sinks.tables import dealer, read_monthly, replace_table, write_clustered
from airpulse.sources import tables
from airpulse.sources.seed import read_mapping_csv


def output_dir(spark: SparkSession, out_path: str | None, name: str, base_dir: str = "") -> str:
    """Explicit output path, or a per-source table folder below the shared folder."""
    if out_path:
        return out_path
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_path(spark, "tables", tag, name)


def score_readings_aqi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw reading with its AQI (repeats and invalid rows kept)."""
    return cleaning.score_readings(tables.readings(spark, base_dir))


READINGS_CLUSTER = ["site_id", "parameter_name", "observed_date"]
SITE_HOURS_CLUSTER = ["site_id", "observed_date"]
METRO_DAYS_CLUSTER = ["msa_name", "observed_date"]
# Metro days are dealt out before they have their metro's name.
deal_metro_days = dealer("observed_date", ["msa_code", "observed_date"])


def replace_clean_readings(readings: DataFrame, path: str) -> None:
    """Replace a table of clean readings by those of ``readings``, which move only once."""
    replace_table(cleaning.clean_readings(readings, dealer("observed_at", READINGS_CLUSTER)), path, "observed_at", READINGS_CLUSTER, dealt=True)


def replace_metro_days(facts: DataFrame, metro_dim: DataFrame, path: str, threshold: float = rollups.DEFAULT_THRESHOLD) -> None:
    """Replace a metro-day mart by the days of ``facts``."""
    replace_table(rollups.metro_days(facts, metro_dim, threshold, deal_metro_days), path, "observed_date", METRO_DAYS_CLUSTER, dealt=True)


def build_clean_readings(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Valid, unique, scored readings, written in month partitions of observed_at and
    clustered by site, parameter and day."""
    path = output_dir(spark, out_path, "clean_readings", base_dir)
    replace_clean_readings(tables.readings(spark, base_dir), path)
    return read_monthly(spark, path, schemas.CLEAN_READINGS_COLUMNS)


def build_clean_site_snapshots(spark: SparkSession, base_dir: str,
                               out_path: str | None = None) -> DataFrame:
    """Unique, typed site snapshots in month partitions of observed_date."""
    path = output_dir(spark, out_path, "clean_site_snapshots", base_dir)
    replace_table(Models(spark, base_dir).clean_site_snapshots, path, "observed_date",
                  ["site_id", "parameter_name", "observed_date"])
    return read_monthly(spark, path, schemas.CLEAN_SITES_COLUMNS)


def load_site_mapping(spark: SparkSession, base_dir: str, view_name: str = "site_mapping",
                      checks_path: str | None = None) -> DataFrame:
    """Publish the hand-kept mapping as a temporary view and record its checks (site_id
    unique; site_id, msa_code and msa_name not NULL) in a check table.

    Repeated site ids are kept; the checks report them and never stop the load.
    """
    mapping = Models(spark, base_dir).site_mapping
    mapping.createOrReplaceTempView(view_name)
    path = output_dir(spark, checks_path, "site_mapping_checks", base_dir)
    quality.run_checks({"site_mapping": mapping}, quality.DECLARED_CHECKS) \
        .coalesce(1).write.mode("overwrite").parquet(path)
    return spark.table(view_name)


def load_mapping_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Replace the mapping table below ``out_dir`` by the CSV file in which people edit it.

    All columns are text as in the file, and an empty field is NULL. The mapping's checks are
    written beside the table; they never stop the load. Returns the new table."""
    path = versioned.replace(spark, f"{out_dir}/site_mapping", read_mapping_csv(spark, csv_path))
    mapping = spark.read.parquet(path)
    quality.run_checks({"site_mapping": mapping}, quality.DECLARED_CHECKS) \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/site_mapping_checks")
    return mapping


def build_site_dimension(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The current record of each site, rewritten whole and clustered by site_id."""
    path = output_dir(spark, out_path, "site_dimension", base_dir)
    write_clustered(Models(spark, base_dir).site_dimension, path, ["site_id"])
    return spark.read.parquet(path).select(*schemas.SITE_DIMENSION_COLUMNS)


def build_metro_dimension(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """One record per metro code, rewritten whole and clustered by msa_code."""
    path = output_dir(spark, out_path, "metro_dimension", base_dir)
    write_clustered(Models(spark, base_dir).metro_dimension, path, ["msa_code"])
    return spark.read.parquet(path).select(*schemas.METRO_DIMENSION_COLUMNS)


def build_site_hours(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Nested site-hour facts in month partitions of observed_at."""
    path = output_dir(spark, out_path, "site_hours", base_dir)
    m = Models(spark, base_dir)
    clean = cleaning.clean_readings(m.readings, dealer("observed_at", SITE_HOURS_CLUSTER))
    # Staged, the few site records are seen to be small, and the facts stay in place for the join.
    replace_table(rollups.site_hours(clean, stage(m.site_dimension, "site-records")), path, "observed_at", SITE_HOURS_CLUSTER, dealt=True)
    return read_monthly(spark, path, schemas.SITE_HOURS_COLUMNS)


def build_metro_days(spark: SparkSession, base_dir: str, out_path: str | None = None,
                     threshold: float = rollups.DEFAULT_THRESHOLD) -> DataFrame:
    """The metro-day mart in month partitions of observed_date, clustered by metro name."""
    path = output_dir(spark, out_path, "metro_days", base_dir)
    m = Models(spark, base_dir, prebuilt={"site_dimension": stage(Models(spark, base_dir).site_dimension, "site-records")})
    replace_metro_days(m.site_hours, m.metro_dimension, path, threshold)
    return read_monthly(spark, path, schemas.METRO_DAYS_COLUMNS)


def metro_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean and max AQI per metro and the number of site rows behind them."""
    return Models(spark, base_dir).metro_hours


def metro_bad_air_hours(spark: SparkSession, base_dir: str,
                        threshold: float = rollups.DEFAULT_THRESHOLD) -> DataFrame:
    """For each metro and day, how many hours the mean and the max AQI were above
    ``threshold`` (90 by default), with the day's figures."""
    return Models(spark, base_dir, threshold=threshold).metro_bad_air_hours


def flagship(spark: SparkSession, base_dir: str) -> DataFrame:
    return metro_bad_air_hours(spark, base_dir)


def quality_report(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """All 46 declared checks over the seven model tables, written as a check table.

    The clean tables and the site records are written first, so every raw table is read once.
    Failing checks are reported, never raised, so the run always completes."""
    built: dict[str, DataFrame] = {}
    for name in ("clean_readings", "clean_site_snapshots", "site_dimension"):
        built[name] = stage(getattr(Models(spark, base_dir, prebuilt=built), name), name)
    m = Models(spark, base_dir, prebuilt=built)
    checked = {name: getattr(m, name) for name in ("clean_readings", "clean_site_snapshots", "site_mapping", "site_dimension",
                                                   "metro_dimension", "site_hours", "metro_days")}
    path = output_dir(spark, out_path, "quality_report", base_dir)
    quality.run_checks(checked, quality.DECLARED_CHECKS).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("table_name", "check", "column_name",
                                           F.col("failures").cast("long").alias("failures"))


def written_models(spark: SparkSession, base_dir: str) -> Models:
    """The model chain over the tables the build jobs above have written for ``base_dir``
    (those not written yet are computed from the raw tables), so reports reuse the
    published dimensions and facts instead of recomputing them."""
    from airpulse.sinks import files
    layout = {
        "clean_readings": schemas.CLEAN_READINGS_COLUMNS,
        "clean_site_snapshots": schemas.CLEAN_SITES_COLUMNS,
        "site_dimension": schemas.SITE_DIMENSION_COLUMNS,
        "metro_dimension": schemas.METRO_DIMENSION_COLUMNS,
        "site_hours": schemas.SITE_HOURS_COLUMNS,
    }
    prebuilt = {}
    for name, cols in layout.items():
        path = output_dir(spark, None, name, base_dir)
        if files.has_data(spark, path):
            prebuilt[name] = spark.read.parquet(path).select(*cols)
    return Models(spark, base_dir, prebuilt=prebuilt)
