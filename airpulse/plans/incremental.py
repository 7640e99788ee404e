"""Incremental maintenance of the clean tables, site history and month-folder exports.

Increments select source rows past the target's high-water mark (passed to the scan as a
literal, so Parquet row groups are skipped), clean them exactly as a full build does, and
merge them into the month partitions they touch without losing the other rows of those
months (see ``airpulse.sinks.tables.merge_months``).
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.operators import cleaning, history, rollups
from airpulse.operators.fingerprints import compare_hours
from airpulse.operators.metro_reports import metro_days_flat
from airpulse.operators.rollups import daily_from_hours
from airpulse.plans.core import METRO_DAYS_CLUSTER, READINGS_CLUSTER, SITE_HOURS_CLUSTER, deal_metro_days
from airpulse.plans.ingest import job_dir
from airpulse.plans.models import Models
from airpulse.sinks import files
from airpulse.sinks.staged import stage
from airpulse.sinks.tables import dealer, finish_merges, in_partitions, merge_months, read_monthly, replace_days
from airpulse.sources import tables

SITES_CLUSTER = ["site_id", "parameter_name", "observed_date"]


def high_water_mark(spark: SparkSession, target_path: str, column: str):
    """Greatest ``column`` in the target, or None when it is missing or empty.

    The months are those of ``column``, so only the newest that has rows is read."""
    finish_merges(spark, target_path)
    months = [d for d in files.list_dirs(spark, target_path) if re.fullmatch(r"\w+=\d{4}-\d\d-\d\d", d)]
    for part, month in (m.split("=") for m in sorted(months, reverse=True)):
        newest = spark.read.parquet(target_path).where(F.col(part) == F.lit(month).cast("date")).agg(F.max(column)).first()[0]
        if newest is not None:
            return newest
    return None


def refresh_clean_readings(spark: SparkSession, target_path: str, source: DataFrame) -> DataFrame:
    """Merge source readings newer than the target's latest hour into the target.

    Rows at or before the mark are ignored; rerunning with the same source changes
    nothing. Returns the whole table after the run."""
    mark = high_water_mark(spark, target_path, "observed_at")
    selected = source if mark is None else source.where(F.col("observed_at") > F.lit(mark))
    if mark is None or not selected.isEmpty():
        # All keys lie after the mark, so they are new to the table.
        merge_months(spark, target_path, cleaning.clean_readings(selected, dealer("observed_at", READINGS_CLUSTER)), None,
                     "observed_at", READINGS_CLUSTER, schemas.CLEAN_READINGS_COLUMNS, dealt=True)
    return read_monthly(spark, target_path, schemas.CLEAN_READINGS_COLUMNS)


def restate_clean_readings_since(spark: SparkSession, target_path: str, source: DataFrame,
                                 since: str) -> DataFrame:
    """Recompute the clean readings from day ``since`` on from the source, leaving rows
    before it untouched; only month partitions from ``since`` on are rewritten."""
    first = datetime.date.fromisoformat(since)
    fresh = cleaning.clean_readings(
        source.where(F.to_date("observed_at") >= F.lit(first)), dealer("observed_at", READINGS_CLUSTER))
    replace_days(spark, target_path, fresh, first, READINGS_CLUSTER, schemas.CLEAN_READINGS_COLUMNS, dealt=True)
    return read_monthly(spark, target_path, schemas.CLEAN_READINGS_COLUMNS)


def refresh_clean_site_snapshots(spark: SparkSession, target_path: str, source: DataFrame) -> DataFrame:
    """Merge snapshot days after the target's latest date into the clean site table."""
    mark = high_water_mark(spark, target_path, "observed_date")
    selected = source if mark is None else source.where(F.col("observed_date") > F.lit(mark))
    increment = cleaning.clean_site_snapshots(selected.select(*schemas.SITE_SNAPSHOTS_COLUMNS))
    if mark is None or not selected.isEmpty():
        merge_months(spark, target_path, increment, None, "observed_date",
                     SITES_CLUSTER, schemas.CLEAN_SITES_COLUMNS)
    return read_monthly(spark, target_path, schemas.CLEAN_SITES_COLUMNS)


def _from_last_day(rows: DataFrame, last: datetime.date | None) -> DataFrame:
    return rows if last is None else rows.where(F.col("observed_date") >= F.lit(last))


def site_hours(clean: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Site-hour facts, dealt out for their table while they are still single readings."""
    return rollups.site_hours(dealer("observed_at", SITE_HOURS_CLUSTER)(clean), site_dim)


def refresh_site_hours(spark: SparkSession, target_path: str, clean: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Bring the site-hour facts up to the clean readings.

    The table's last day is reopened, since it may have been loaded in part; earlier days keep
    their facts, with the site records of their time. Returns the whole table."""
    last = high_water_mark(spark, target_path, "observed_date")
    replace_days(spark, target_path, site_hours(_from_last_day(clean, last), site_dim), last,
                 SITE_HOURS_CLUSTER, schemas.SITE_HOURS_COLUMNS, dealt=True)
    return read_monthly(spark, target_path, schemas.SITE_HOURS_COLUMNS)


def refresh_metro_days(spark: SparkSession, target_path: str, facts: DataFrame, metro_dim: DataFrame,
                       threshold: float = rollups.DEFAULT_THRESHOLD) -> DataFrame:
    """Bring the metro-day mart up to the site-hour facts, from the mart's last day on."""
    last = high_water_mark(spark, target_path, "observed_date")
    replace_days(spark, target_path, rollups.metro_days(_from_last_day(facts, last), metro_dim, threshold, deal_metro_days),
                 last, METRO_DAYS_CLUSTER, schemas.METRO_DAYS_COLUMNS, dealt=True)
    return read_monthly(spark, target_path, schemas.METRO_DAYS_COLUMNS)


def rebuild_days(spark: SparkSession, tables_dir: str, source: DataFrame, days: list[datetime.date],
                 site_dim: DataFrame, metro_dim: DataFrame) -> None:
    """Rebuild some days of ``clean_readings``, ``site_hours`` and ``metro_days`` from all their rows in ``source``."""
    clean_path, hours_path, days_path = (f"{tables_dir}/{t}" for t in ("clean_readings", "site_hours", "metro_days"))
    on_days = F.col("observed_date").isin(days)
    # The plain range lets the scan skip other times by their statistics.
    span = (F.col("observed_at") >= F.lit(min(days))) & (F.col("observed_at") < F.lit(max(days) + datetime.timedelta(days=1)))
    steps = [(clean_path, READINGS_CLUSTER, schemas.CLEAN_READINGS_COLUMNS,
              lambda: cleaning.clean_readings(source.where(span & F.to_date("observed_at").isin(days)), dealer("observed_at", READINGS_CLUSTER))),
             (hours_path, SITE_HOURS_CLUSTER, schemas.SITE_HOURS_COLUMNS,
              lambda: site_hours(spark.read.parquet(clean_path).where(on_days), site_dim)),
             (days_path, METRO_DAYS_CLUSTER, schemas.METRO_DAYS_COLUMNS,
              lambda: rollups.metro_days(spark.read.parquet(hours_path).where(on_days), metro_dim, deal=deal_metro_days))]
    for path, cluster_by, columns, build in steps:
        replace_days(spark, path, build(), min(days), cluster_by, columns, days, dealt=True)


def repair_late_days(spark: SparkSession, tables_dir: str, source: DataFrame, late: DataFrame,
                     site_dim: DataFrame, metro_dim: DataFrame) -> DataFrame:
    """Carry late readings through to the metro-day mart and show each figure before and after.

    ``late`` holds raw readings that the ordinary refreshes ignore, as their hours are at or before
    the clean table's latest. The days they touch are rebuilt from all their rows in ``source`` in
    ``clean_readings``, ``site_hours`` and ``metro_days`` below ``tables_dir``; no other day changes.

    Returns one row per metro and late day that the mart held before or holds after. The figures
    before are those of the mart as this run finds it.
    """
    days_path = f"{tables_dir}/metro_days"
    mark = high_water_mark(spark, f"{tables_dir}/clean_readings", "observed_at")
    days = [r[0] for r in late.where(F.col("observed_at") <= F.lit(mark)).select(F.to_date("observed_at")).distinct().collect()]
    on_days = F.col("observed_date").isin(days)

    def figures(prefix: str) -> DataFrame:
        return stage(read_monthly(spark, days_path, schemas.METRO_DAYS_COLUMNS).where(on_days).select(
            "msa_code", "observed_date", F.col("mean_observed_aqi").alias(f"{prefix}_mean_aqi"),
            F.col("max_observed_aqi").alias(f"{prefix}_max_aqi"),
            F.col("hours_mean_above_aqi_threshold").alias(f"{prefix}_bad_hours")), f"{prefix}-metro-days")

    old = figures("old")
    if days:
        rebuild_days(spark, tables_dir, source, days, site_dim, metro_dim)
    return old.join(figures("new"), ["msa_code", "observed_date"], "full_outer").select(
        "msa_code", "observed_date", "old_mean_aqi", "new_mean_aqi", "old_max_aqi", "new_max_aqi",
        "old_bad_hours", "new_bad_hours")


def drift_report(a: DataFrame, b: DataFrame) -> DataFrame:
    """Keys where table A (incremental) and table B (full rebuild) differ.

    Most days are the same in both, so days are compared first, and only the rows of the others are matched."""
    key = cleaning.READING_KEY
    compared = ["observed_value", "observed_aqi", "reporting_units", "site_name", "data_source_agency"]
    drifted = [r[0] for r in compare_hours(a, b, [*key, *compared]).where("NOT same").select(F.to_date("observed_at")).distinct().collect()]
    a, b = (in_partitions(rows, "observed_date", drifted) for rows in (a, b))
    aa = a.select(*key, *[F.col(c).alias(f"a_{c}") for c in compared], F.lit(True).alias("_in_a"))
    bb = b.select(*[F.col(k).alias(f"b_{k}") for k in key],
                  *[F.col(c).alias(f"b_{c}") for c in compared], F.lit(True).alias("_in_b"))
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"b_{k}"))
        cond = c if cond is None else cond & c
    j = aa.join(bb, cond, "full_outer")
    same = None
    for c in compared:
        e = F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        same = e if same is None else same & e
    kind = (F.when(F.col("_in_a").isNull(), "missing").when(F.col("_in_b").isNull(), "extra")
            .when(~same, "changed"))
    out = j.select(*[F.coalesce(F.col(k), F.col(f"b_{k}")).alias(k) for k in key],
                   kind.alias("kind"), F.col("a_observed_value").alias("a_value"),
                   F.col("b_observed_value").alias("b_value"))
    return out.where(F.col("kind").isNotNull()).select(
        "observed_at", "site_id", "parameter_name", F.to_date("observed_at").alias("observed_date"),
        "kind", "a_value", "b_value")


def backfill_clean_readings(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Build the clean readings month by month with incremental runs.

    Each completed month leaves a marker, so a stopped backfill resumes with the next
    month; the result equals a full build."""
    target = f"{out_dir}/clean_readings"
    progress = f"{out_dir}/_completed_months"
    months = [r[0] for r in raw.select(F.trunc(F.to_date("observed_at"), "month").alias("m"))
              .distinct().orderBy("m").collect()]
    done = set(files.list_dirs(spark, progress))
    for m in months:
        tag = m.strftime("%Y-%m")
        if tag in done:
            continue
        end = F.add_months(F.lit(m).cast("date"), 1).cast("timestamp_ntz")
        refresh_clean_readings(spark, target, raw.where(F.col("observed_at") < end))
        files.write_text(spark, f"{progress}/{tag}/_SUCCESS", tag)
    if not months:
        refresh_clean_readings(spark, target, raw)
    return read_monthly(spark, target, schemas.CLEAN_READINGS_COLUMNS)


def backfill_clean_readings_by_month(spark: SparkSession, base_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Backfill the clean readings from the raw readings, one month per run, resumably."""
    out = out_dir or job_dir(spark, base_dir, "backfill_clean_readings")
    return backfill_clean_readings(spark, tables.readings(spark, base_dir), out)


def site_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Versioned site history: built on the first run, then merged with the snapshot days
    that arrived since (open versions closed on change, new versions inserted). Each run
    publishes the merged history as a new table version."""
    from airpulse.sinks import versioned
    out = out_dir or job_dir(spark, base_dir, "site_history")
    hist_path = f"{out}/history"
    clean_sites = Models(spark, base_dir).clean_site_snapshots
    current = versioned.current_path(spark, hist_path)
    if current is None:
        hist = history.build_history(clean_sites)
    else:
        hist = history.merge_history(spark.read.parquet(current), clean_sites)
    path = versioned.replace(spark, hist_path, hist.select(*history.HISTORY_COLUMNS))
    return spark.read.parquet(path)


def readings_with_site_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean reading with its site's metro and location as they were that day."""
    m = Models(spark, base_dir)
    return history.attach_site_as_of(m.clean_readings, history.build_history(m.clean_site_snapshots))


EXPORT_COLUMNS = ["msa_code", "msa_name", "observed_date", "mean_observed_aqi", "max_observed_aqi",
                  "number_of_sites", "hours_mean_above_aqi_threshold",
                  "hours_max_above_aqi_threshold", "centroid_longitude", "centroid_latitude"]


def export_metro_days_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the metro days as CSV, one folder per month (a re-export replaces the month's
    folder whole), and return the exported rows."""
    m = Models(spark, base_dir)
    days = metro_days_flat(daily_from_hours(m.metro_hours, m.threshold), m.metro_dimension)
    # Staged once: means summed anew in another order could differ in the last digit.
    rows = stage(days.select(*EXPORT_COLUMNS[:8], F.col("msa_centroid.longitude").alias("centroid_longitude"),
                             F.col("msa_centroid.latitude").alias("centroid_latitude")), "metro-days-export")
    out = out_dir or job_dir(spark, base_dir, "metro_days_csv")
    (rows.withColumn("month", F.date_format(F.trunc("observed_date", "month"), "yyyy-MM"))
     .repartition("month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("quoteAll", False).option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8")
     .partitionBy("month").csv(out))
    return rows



def forecast_metro_bad_air_hours(spark: SparkSession, base_dir: str, cutoff: str | None = None,
                                 out_dir: str | None = None) -> DataFrame:
    """Forecast each metro's daily bad-air hours for the held-out days from the cutoff on,
    saving the trained model for reuse."""
    from airpulse.operators.forecast import forecast_bad_air_hours
    m = Models(spark, base_dir)
    days = metro_days_flat(daily_from_hours(m.metro_hours, m.threshold), m.metro_dimension)
    out = out_dir or job_dir(spark, base_dir, "forecast")
    return forecast_bad_air_hours(days, cutoff, model_path=f"{out}/model")


def metro_bad_air_hours_as_of(spark: SparkSession, base_dir: str, threshold: float = 90.0) -> DataFrame:
    """Bad-air hours per metro and day, with each site counted in the metro it belonged
    to on the reading's day (from the site history) rather than in its current metro.
    Sites without a metro code that day are left out."""
    m = Models(spark, base_dir, threshold=threshold)
    hours = history.metro_site_hours_as_of(m.clean_readings, history.build_history(m.clean_site_snapshots),
                                           m.site_mapping)
    metro = (hours.where(F.col("msa_code").isNotNull()).groupBy("msa_code", "observed_at", "observed_date")
             .agg(F.avg("observed_aqi").alias("mean_observed_aqi"),
                  F.max("observed_aqi").alias("max_observed_aqi"),
                  F.count(F.lit(1)).alias("number_of_sites")))
    return daily_from_hours(metro, threshold).select(
        "msa_code", "observed_date", "mean_observed_aqi", "max_observed_aqi", "number_of_sites",
        "hours_mean_above_aqi_threshold", "hours_max_above_aqi_threshold")
