"""Loading fetched feed files into the raw tables.

Loads are resumable and exactly-once per fetched file: accepted rows are merged into the raw
table by ``file_id``, rejected lines go to a quarantine table the same way, and the per-file
status table is appended last. Both tables are partitioned by the day that the files are dated.
A restart skips files already in the status table and re-does any file whose rows were written
but whose status was not; re-doing a file replaces its own rows, so none is appended twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse import __version__, schemas
from airpulse.functions.time import epoch_micros
from airpulse.operators.ordering import pick_first
from airpulse.session import work_path
from airpulse.sinks import files, versioned
from airpulse.sinks.tables import merge_file_rows
from airpulse.sources import archive, feeds, tables


def job_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """Per-source working folder of a stateful job below the shared folder.

    The library version is part of the path: stream checkpoints and load progress of one
    release are resumed by that release only, never by one with a changed state layout.
    """
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_path(spark, "jobs", f"v{__version__}", tag, name)


# Parsing ------------------------------------------------------------------------------

def parse_hourly_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed raw reading rows of every accepted line of every fetched hourly file."""
    return feeds.hourly_rows(tables.landing_files(spark, base_dir))


def parse_site_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed raw site rows of every accepted line of every fetched site file, stamped
    with the file's date."""
    return feeds.site_rows(tables.landing_files(spark, base_dir))


# Loading ------------------------------------------------------------------------------

def _load_files(spark: SparkSession, todo: DataFrame, parse, when_col: str, raw_columns: list[str],
                raw_path: str, status_path: str, quarantine_path: str) -> None:
    staging = f"{status_path}_staging/{files.new_run_id()}"
    parse(todo).write.parquet(staging)
    staged = spark.read.parquet(staging)
    merge_file_rows(spark, raw_path, staged.where("accepted"), raw_columns, when_col)
    merge_file_rows(spark, quarantine_path, staged.where("not accepted"), ["path", "line_no", "line"], when_col)
    feeds.file_outcomes(staged, todo, when_col).write.mode("append").parquet(status_path)
    files.delete_own(spark, staging)


def _statuses(spark: SparkSession, status_path: str, when_col: str) -> DataFrame:
    st = spark.read.parquet(status_path)
    # A file re-done after an interrupted run has two identical status rows.
    return st.dropDuplicates(["file_id"]).select("file_id", "path", when_col, "status",
                                                 "rows_loaded", "rows_rejected")


def ingest_files(spark: SparkSession, candidates: DataFrame, parse, when_col: str,
                 raw_columns: list[str], out_dir: str) -> DataFrame:
    raw_path, status_path, quarantine_path = (f"{out_dir}/raw", f"{out_dir}/status",
                                              f"{out_dir}/quarantine")
    todo = candidates
    if files.has_data(spark, status_path):
        done = spark.read.parquet(status_path).select("file_id").distinct()
        todo = candidates.join(done, "file_id", "left_anti")
    _load_files(spark, todo, parse, when_col, raw_columns, raw_path, status_path, quarantine_path)
    return _statuses(spark, status_path, when_col)


def ingest_hourly_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every fetched hourly file's accepted lines to the raw readings table and
    report each file's outcome; safe to stop and restart."""
    out = out_dir or job_dir(spark, base_dir, "ingest_hourly")
    cand = feeds.hourly_files(tables.landing_files(spark, base_dir))
    return ingest_files(spark, cand, feeds.parse_hourly, "file_hour", schemas.READINGS_COLUMNS, out)


def ingest_site_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every fetched site file's accepted lines to the raw site table and report
    each file's outcome; safe to stop and restart."""
    out = out_dir or job_dir(spark, base_dir, "ingest_sites")
    cand = feeds.site_files(tables.landing_files(spark, base_dir))
    return ingest_files(spark, cand, feeds.parse_sites, "file_date",
                        schemas.SITE_SNAPSHOTS_COLUMNS, out)


def load_hourly_archive(spark: SparkSession, archive_dir: str, out_dir: str) -> DataFrame:
    """Load a folder of gzipped hourly feed files into the raw readings table below ``out_dir``.

    Files loaded before are skipped. Returns the table's rows with the path of each row's file."""
    archived = feeds.hourly_files(archive.read_archive(spark, archive_dir))
    columns = ["path", *schemas.READINGS_COLUMNS]
    ingest_files(spark, archived, feeds.parse_hourly, "file_hour", columns, out_dir)
    return spark.read.parquet(f"{out_dir}/raw").select(*columns)


def load_site_archive(spark: SparkSession, archive_dir: str, out_dir: str) -> DataFrame:
    """Load a folder of gzipped site files into the raw site table, dated by the files' folders.

    Files loaded before are skipped. Returns the table's rows with the path of each row's file."""
    archived = feeds.site_files(archive.read_archive(spark, archive_dir))
    columns = ["path", *schemas.SITE_SNAPSHOTS_COLUMNS]
    ingest_files(spark, archived, feeds.parse_sites, "file_date", columns, out_dir)
    return spark.read.parquet(f"{out_dir}/raw").select(*columns)


def reload_raw_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the raw readings table from all fetched hourly files as a new version
    that replaces the old one in one step; returns each file's outcome."""
    out = out_dir or job_dir(spark, base_dir, "reload_raw_readings")
    hourly = feeds.hourly_files(tables.landing_files(spark, base_dir))
    staging = f"{out}_staging/{files.new_run_id()}"
    feeds.parse_hourly(hourly).write.parquet(staging)
    staged = spark.read.parquet(staging)
    versioned.replace(spark, f"{out}/raw_readings",
                      staged.where("accepted").select(*schemas.READINGS_COLUMNS))
    outcomes = feeds.file_outcomes(staged, hourly, "file_hour")
    versioned.replace(spark, f"{out}/file_status", outcomes)
    files.delete_own(spark, staging)
    return versioned.read_current(spark, f"{out}/file_status")


def current_raw_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw readings table as of its last completed reload."""
    return versioned.read_current(spark, f"{out_dir}/raw_readings", schemas.READINGS_SCHEMA)


# Fetch bookkeeping --------------------------------------------------------------------

def expected_files(spark: SparkSession, region: str, start_date: str, end_date: str,
                   root: str = "airfeed") -> DataFrame:
    """Every feed file expected for the days from ``start_date`` to ``end_date``: 24
    hourly files and one site file a day."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start_date).cast("date"),
                                                      F.lit(end_date).cast("date"))).alias("file_date"))
    slots = F.explode(F.array(*[F.lit(h) for h in range(24)], F.lit(None).cast("int"))).alias("file_hour")
    d = days.select("file_date", slots)
    ymd = F.concat(F.year("file_date").cast("string"), F.lpad(F.month("file_date").cast("string"), 2, "0"),
                   F.lpad(F.dayofmonth("file_date").cast("string"), 2, "0"))
    folder = F.concat_ws("/", F.lit(root), F.lit(region), F.year("file_date").cast("string"), ymd)
    name = F.when(F.col("file_hour").isNull(), F.lit("monitoring_site_locations.dat")).otherwise(
        F.concat(F.lit("HourlyData_"), ymd, F.lpad(F.col("file_hour").cast("string"), 2, "0"), F.lit(".dat")))
    return d.select(F.concat_ws("/", folder, name).alias("path"),
                    F.when(F.col("file_hour").isNull(), "site").otherwise("hourly").alias("kind"),
                    "file_date", F.col("file_hour").cast("int").alias("file_hour"))


def feed_file_manifest(spark: SparkSession, base_dir: str, region: str = "r000",
                       start_date: str = "2024-04-01", end_date: str = "2024-04-03") -> DataFrame:
    """Each expected file of a date range and region, with its fetch count and time."""
    fetched = (tables.landing_files(spark, base_dir).groupBy("path")
               .agg(F.count(F.lit(1)).alias("fetches"), F.max("modified_at").alias("latest_fetch_at")))
    exp = expected_files(spark, region, start_date, end_date)
    return exp.join(fetched, "path", "left").select(
        "path", "kind", "file_date", "file_hour",
        F.coalesce("fetches", F.lit(0).cast("long")).alias("fetches"), "latest_fetch_at")


def fetch_status(landing: DataFrame) -> DataFrame:
    """Classification of each fetch: empty, error_page, truncated or ok."""
    text = F.col("content").cast("string")
    status = (F.when(F.col("length") == 0, "empty")
              .when(F.coalesce(text.rlike(r"^\s*<"), F.lit(False)), "error_page")
              .when(F.coalesce(F.hex(F.substring("content", -1, 1)) != "0A", F.lit(True)), "truncated")
              .otherwise("ok"))
    return landing.select("file_id", "path", "modified_at", status.alias("status"))


def fetch_status_report(spark: SparkSession, base_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Latest fetch of each path and whether it is fit to archive; archives the bodies
    of 'ok' fetches under names derived from their date and hour."""
    landing = tables.landing_files(spark, base_dir)
    per = fetch_status(landing)
    order = [(-epoch_micros(F.col("modified_at"))).alias("t"), (-F.col("file_id")).alias("f")]
    latest = pick_first(per, ["path"], order, ["file_id", "modified_at", "status"])
    counts = per.groupBy("path").agg(F.count(F.lit(1)).alias("fetches"))
    report = latest.join(counts, "path").select(
        "path", "fetches", F.col("file_id").alias("latest_file_id"),
        F.col("modified_at").alias("latest_modified_at"), "status",
        (F.col("status") == "ok").alias("archived"))
    out = archive_dir or job_dir(spark, base_dir, "archive")
    ok = report.where("archived").select(F.col("latest_file_id").alias("file_id"))
    bodies = landing.join(ok, "file_id", "left_semi")
    hourly = feeds.hourly_files(bodies).select(
        F.lit("hourly").alias("kind"), F.to_date("file_hour").alias("file_date"),
        F.hour("file_hour").alias("file_hour"), "path", "content")
    sites = feeds.site_files(bodies).select(
        F.lit("site").alias("kind"), "file_date", F.lit(None).cast("int").alias("file_hour"),
        "path", "content")
    (hourly.unionByName(sites).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kind", "file_date", "file_hour").parquet(out))
    return report


def late_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly fetches that are refetches of a path, or that cover hours the raw table
    already holds (at or before its latest hour)."""
    hourly = feeds.hourly_files(tables.landing_files(spark, base_dir)).select(
        "file_id", "path", "file_hour", "modified_at")
    # The raw table's latest hour is one value; it is passed to the plan as a literal.
    mark = tables.readings(spark, base_dir).agg(F.max("observed_at")).first()[0]
    first = pick_first(hourly, ["path"], [F.col("modified_at").alias("t"), F.col("file_id").alias("f")],
                       ["file_id"]).select("path", F.col("file_id").alias("_first"))
    behind = F.lit(False) if mark is None else F.coalesce(F.col("file_hour") <= F.lit(mark), F.lit(False))
    flagged = (hourly.join(first, "path")
               .select("file_id", "path", "file_hour", "modified_at",
                       (F.col("file_id") != F.col("_first")).alias("is_refetch"),
                       behind.alias("behind_mark")))
    return flagged.where(F.col("is_refetch") | F.col("behind_mark"))


def ingest_hourly_range(spark: SparkSession, base_url: str, start_date: str, end_date: str,
                        landing_path: str, out_dir: str, region: str = "r000",
                        fetch_only: bool = False, tasks: int | None = None) -> DataFrame:
    """Fetch the hourly and site feed files of a date range, append the successful
    fetches to the landing table, and (unless ``fetch_only``) load them into the raw
    tables. Returns the per-file fetch outcome.

    Files already in the landing table are not fetched again, so a stopped range job
    resumes where it left off; loading skips files already loaded (see ``ingest_files``).
    """
    from airpulse.sources import fetch
    manifest = fetch.feed_manifest(spark, base_url, start_date, end_date, region)
    have = files.has_data(spark, landing_path)
    if have:
        landed = spark.read.parquet(landing_path).select("path").distinct()
        manifest = manifest.join(landed, "path", "left_anti")
    fetched = fetch.fetch_files(manifest, tasks=tasks)
    staging = f"{out_dir}_staging/{files.new_run_id()}"
    fetched.write.parquet(staging)
    fetched = spark.read.parquet(staging)
    first_id = (spark.read.parquet(landing_path).agg(F.max("file_id")).first()[0] or 0) + 1 if have else 1
    fetch.as_landing_rows(fetched, first_id).write.mode("append").parquet(landing_path)
    if not fetch_only:
        landing = spark.read.parquet(landing_path)
        ingest_files(spark, feeds.hourly_files(landing), feeds.parse_hourly, "file_hour",
                     schemas.READINGS_COLUMNS, f"{out_dir}/hourly")
        ingest_files(spark, feeds.site_files(landing), feeds.parse_sites, "file_date",
                     schemas.SITE_SNAPSHOTS_COLUMNS, f"{out_dir}/sites")
    run_log = f"{out_dir}/fetch_log/run={files.new_run_id()}"
    fetched.select("path", "url", "fetch_status", "http_status", "modified_at", "length") \
        .write.parquet(run_log)
    files.delete_own(spark, staging)
    return spark.read.parquet(run_log)
