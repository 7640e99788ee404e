"""Parsing fetched feed files into raw rows, file by file and line by line.

A fetched file is one row of the landing table (path, fetch time, body as bytes). The
body is split into lines and fields with built-in string functions, so parsing runs as
ordinary Spark stages: files are spread over tasks, and each task explodes its files'
lines. Lines that fail the format are kept aside with their number and text.

Feed format: pipe-delimited lines without a header. A field wrapped in double quotes may
hold doubled quotes (one quote each) and pipes. Tokens such as ``NA`` or ``NaN`` stand for
missing values. Hourly files have 9 fields (date, time, then seven reading fields); site
files have 21. A trailing empty extra field is tolerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.functions.text import MISSING_TOKENS

HOURLY_PATH = r"HourlyData_(\d{10})\.dat$"
SITE_PATH = r"(\d{8})/monitoring_site_locations\.dat$"

# A field with the pipe before it: quoted from end to end, where pipes are text, or up to the next pipe.
FIELD = r'\|("(?:[^"]|"")*+"(?=\||\z)|[^|]*)'
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
DATE = r"^(\d{2})/(\d{2})/(\d{2}|\d{4})\z"
TIME = r"^(\d{2}):(\d{2})\z"

HOURLY_FIELDS = ["obs_date", "obs_time", "site_id", "site_name", "gmt_offset", "parameter_name",
                 "reporting_units", "value", "data_source_agency"]


def hourly_files(landing: DataFrame) -> DataFrame:
    stamp = F.regexp_extract("path", HOURLY_PATH, 1)
    year, month, day, hour = (F.substring(stamp, at, n).try_cast("int") for at, n in ((1, 4), (5, 2), (7, 2), (9, 2)))
    return landing.where(F.col("path").rlike(HOURLY_PATH)).withColumn(
        "file_hour", F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0)))


def site_files(landing: DataFrame) -> DataFrame:
    return landing.where(F.col("path").rlike(SITE_PATH)).withColumn(
        "file_date", F.try_to_date(F.regexp_extract("path", SITE_PATH, 1), "yyyyMMdd"))


def body_text(content: Column, drop_invalid_bytes: bool) -> Column:
    """The body as text; bytes that are not UTF-8 are removed when asked, else replaced."""
    text = content.cast("string")
    if not drop_invalid_bytes:
        return F.make_valid_utf8(text)
    # A replacement character that the file itself holds is kept aside while bad bytes go.
    aside = F.replace(text, F.lit("\ufffd"), F.lit("\ufdd0"))
    return F.translate(F.make_valid_utf8(aside), "\ufdd0\ufffd", "\ufffd")


def file_lines(files: DataFrame, drop_invalid_bytes: bool, keep: list[str]) -> DataFrame:
    """One row per non-empty line: file columns ``keep``, line_no (1-based), line text and
    whether the line is complete (a body not ending in LF leaves its last line incomplete)."""
    text = body_text(F.col("content"), drop_invalid_bytes)
    # Split each body once, before exploding, so per-line work never re-reads the body.
    per_file = files.select(*keep, F.split(text, "\n", -1).alias("_lines"),
                            F.coalesce(F.endswith(text, F.lit("\n")), F.lit(False)).alias("_ends_lf"))
    per_file = per_file.withColumn("_n", F.size("_lines"))
    exploded = per_file.select(*keep, "_n", "_ends_lf",
                               F.posexplode("_lines").alias("_pos", "line"))
    lines = exploded.select(
        *keep, (F.col("_pos") + 1).cast("long").alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
        ((F.col("_pos") < F.col("_n") - 1) | F.col("_ends_lf")).alias("complete"))
    return lines.where(F.length("line") > 0)


def raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(FIELD), F.lit(1))


def split_fields(line: Column) -> Column:
    """Fields of a line, unquoted, with missing-value tokens as NULL."""
    raw = raw_fields(line)

    def unquote(f):
        inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        v = F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2), inner).otherwise(f)
        return F.when(v.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(v)
    return F.transform(raw, unquote)


def _field_count_ok(fields: Column, raw_line: Column, n: int) -> Column:
    size = F.size(fields)
    last_raw = F.element_at(raw_fields(raw_line), -1)
    return (size == n) | ((size == n + 1) & (last_raw == F.lit("")))


def _number_ok(c: Column) -> Column:
    return c.isNull() | c.rlike(NUMBER)


def parse_hourly(files: DataFrame) -> DataFrame:
    """All non-empty lines of hourly files, typed, with ``accepted`` telling whether the
    line is a valid reading. Columns: file_id, path, file_hour, line_no, line, accepted,
    then the raw reading columns."""
    lines = file_lines(files, False, ["file_id", "path", "file_hour"])
    f = split_fields(F.col("line"))
    parts = lines.select("*", f.alias("_f"))
    g = {name: F.get(F.col("_f"), i) for i, name in enumerate(HOURLY_FIELDS)}
    d = F.regexp_extract(g["obs_date"], DATE, 0)
    year = F.regexp_extract(g["obs_date"], DATE, 3)
    y = F.when(F.length(year) == 2, F.lit(2000) + year.cast("int")).otherwise(year.cast("int"))
    ts = F.try_make_timestamp_ntz(
        y, F.regexp_extract(g["obs_date"], DATE, 1).cast("int"),
        F.regexp_extract(g["obs_date"], DATE, 2).cast("int"),
        F.regexp_extract(g["obs_time"], TIME, 1).cast("int"),
        F.regexp_extract(g["obs_time"], TIME, 2).cast("int"), F.lit(0))
    ts = F.when((d != "") & g["obs_time"].rlike(TIME), ts)
    ok = (F.col("complete") & _field_count_ok(F.col("_f"), F.col("line"), 9) & ts.isNotNull()
          & _number_ok(g["gmt_offset"]) & _number_ok(g["value"]))
    return parts.select(
        "file_id", "path", "file_hour", "line_no", "line", F.coalesce(ok, F.lit(False)).alias("accepted"),
        ts.alias("observed_at"), g["site_id"].alias("site_id"), g["site_name"].alias("site_name"),
        F.trim(g["gmt_offset"]).try_cast("double").alias("gmt_offset"),
        g["parameter_name"].alias("parameter_name"), g["reporting_units"].alias("reporting_units"),
        F.trim(g["value"]).try_cast("double").alias("value"),
        g["data_source_agency"].alias("data_source_agency"))


def parse_sites(files: DataFrame) -> DataFrame:
    """All non-empty lines of site files, typed, with ``accepted``. Columns: file_id, path,
    file_date, line_no, line, accepted, then the site columns and observed_date."""
    lines = file_lines(files, True, ["file_id", "path", "file_date"])
    f = split_fields(F.col("line"))
    parts = lines.select("*", f.alias("_f"))
    cols = []
    for i, name in enumerate(schemas.SITE_FEED_COLUMNS):
        c = F.get(F.col("_f"), i)
        if name in schemas.SITE_DOUBLE_COLUMNS:
            c = F.trim(c).try_cast("double")
        cols.append(c.alias(name))
    nums_ok = None
    for name in schemas.SITE_DOUBLE_COLUMNS:
        i = schemas.SITE_FEED_COLUMNS.index(name)
        t = _number_ok(F.get(F.col("_f"), i))
        nums_ok = t if nums_ok is None else nums_ok & t
    ok = (F.col("complete") & _field_count_ok(F.col("_f"), F.col("line"), 21) & nums_ok
          & F.col("file_date").isNotNull())
    return parts.select("file_id", "path", "file_date", "line_no", "line",
                        F.coalesce(ok, F.lit(False)).alias("accepted"), *cols,
                        F.col("file_date").alias("observed_date"))


def hourly_rows(landing: DataFrame) -> DataFrame:
    """Accepted hourly lines as (file_id, line_no, raw reading columns)."""
    parsed = parse_hourly(hourly_files(landing))
    return parsed.where("accepted").select("file_id", "line_no", *schemas.READINGS_COLUMNS)


def site_rows(landing: DataFrame) -> DataFrame:
    """Accepted site lines as (file_id, line_no, raw site columns, observed_date)."""
    parsed = parse_sites(site_files(landing))
    return parsed.where("accepted").select("file_id", "line_no", *schemas.SITE_SNAPSHOTS_COLUMNS)


def file_outcomes(parsed: DataFrame, files: DataFrame, when_col: str) -> DataFrame:
    """Per file: rows loaded, lines rejected and 'loaded' or 'failed'. Files without any
    non-empty line (empty bodies) are reported as failed with zero counts."""
    counts = parsed.groupBy("file_id").agg(
        F.count_if("accepted").alias("rows_loaded"),
        F.count_if(~F.col("accepted")).alias("rows_rejected"))
    out = files.select("file_id", "path", when_col).join(counts, "file_id", "left")
    zero = F.lit(0).cast("long")
    loaded = F.coalesce("rows_loaded", zero)
    return out.select("file_id", "path", when_col, F.when(loaded > 0, "loaded").otherwise("failed").alias("status"),
                      loaded.alias("rows_loaded"), F.coalesce("rows_rejected", zero).alias("rows_rejected"))
