"""Streaming jobs over the raw-table folder: each processes everything available and
stops (``availableNow``); running it again continues from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession



from airpulse.plans.ingest import job_dir
from airpulse.plans.models import Models
from airpulse.sinks import versioned
from airpulse.sinks.tables import read_monthly
from airpulse.sources.tables import table_path
from airpulse.streaming import feeds as feed_streams
from airpulse.streaming import readings as rs


def stream_clean_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean readings maintained from the raw readings read as a stream."""
    out = out_dir or job_dir(spark, base_dir, "stream_clean_readings")
    rs.run_clean_readings(spark, table_path(base_dir, "readings"), out)
    return rs.read_clean(spark, out)


def stream_site_hour_aqi(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each site's hourly AQI, kept current as raw readings stream in."""
    out = out_dir or job_dir(spark, base_dir, "stream_site_hour_aqi")
    update, path, cols = rs.site_hour_aqi_updater(out)
    rs.run_clean_readings(spark, table_path(base_dir, "readings"), out, update)
    return read_monthly(spark, path, cols)


def _metro_stream(spark: SparkSession, base_dir: str, out: str):
    m = Models(spark, base_dir)
    site_dim = m.site_dimension.cache()
    metro_dim = m.metro_dimension.cache()
    update, alerts_path, days_path = rs.metro_updaters(out, site_dim, metro_dim)
    rs.run_clean_readings(spark, table_path(base_dir, "readings"), out, update)
    return alerts_path, days_path


def stream_metro_hour_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metro hours whose mean AQI is above 90, raised and updated from streaming readings."""
    out = out_dir or job_dir(spark, base_dir, "stream_metro")
    alerts_path, _ = _metro_stream(spark, base_dir, out)
    return versioned.read_current(spark, alerts_path).select(
        "msa_code", "observed_at", "observed_date", "mean_observed_aqi", "max_observed_aqi",
        "number_of_sites")


def stream_metro_bad_air_hours(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily bad-air hour counts per metro, kept current from streaming readings."""
    out = out_dir or job_dir(spark, base_dir, "stream_metro")
    _, days_path = _metro_stream(spark, base_dir, out)
    return read_monthly(spark, days_path, ["msa_code", "observed_date", "mean_observed_aqi",
                                           "max_observed_aqi", "number_of_sites",
                                           "hours_mean_above_aqi_threshold",
                                           "hours_max_above_aqi_threshold"])


def stream_site_outage_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for gaps of three hours or more in a site's reporting of a parameter."""
    out = out_dir or job_dir(spark, base_dir, "stream_outages")
    update, path = rs.outage_updater(out)
    rs.run_clean_readings(spark, table_path(base_dir, "readings"), out, update)
    cols = ["site_id", "parameter_name", "gap_start", "gap_end", "missing_hours"]
    if versioned.current_path(spark, path) is None:
        return spark.createDataFrame([], "site_id string, parameter_name string, gap_start timestamp_ntz, "
                                         "gap_end timestamp_ntz, missing_hours bigint")
    return versioned.read_current(spark, path).select(*cols)


def stream_ingest_hourly_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed hourly feed rows, appended as fetched files land."""
    out = out_dir or job_dir(spark, base_dir, "stream_ingest_hourly")
    return feed_streams.ingest_hourly_stream(spark, table_path(base_dir, "landing_files"), out)


def stream_ingest_site_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed site feed rows, appended as fetched files land."""
    out = out_dir or job_dir(spark, base_dir, "stream_ingest_sites")
    return feed_streams.ingest_site_stream(spark, table_path(base_dir, "landing_files"), out)


