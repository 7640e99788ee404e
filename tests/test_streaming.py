"""Streams fed in several out-of-order files end equal to the batch builds."""

import os

from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.operators import intervals
from airpulse.plans.models import Models
from airpulse.sources import tables
from airpulse.streaming import readings as rs
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_stream_clean_readings_equals_batch_and_restarts(spark, scratch):
    raw = tables.readings(spark, data_dir("sf0.001"))
    src = f"{scratch}/src"
    os.makedirs(src)
    half = raw.where(F.col("observed_at") >= "2024-02-15")
    rest = raw.where(F.col("observed_at") < "2024-02-15")
    half.write.parquet(f"{src}/a")
    out = f"{scratch}/out"
    rs.run_clean_readings(spark, f"{src}/a", out)
    # Restart with the late part landing in the same folder: only new files are read.
    rest.write.mode("append").parquet(f"{src}/a")
    rs.run_clean_readings(spark, f"{src}/a", out, max_files_per_trigger=1)
    got = rs.read_clean(spark, out)
    cols = schemas.CLEAN_READINGS_COLUMNS
    assert spark_rows(got, cols) == spark_rows(Models(spark, readings=raw).clean_readings, cols)


def test_stream_feed_ingest_equals_parse(spark, scratch):
    from airpulse.plans import ingest
    from airpulse.streaming import feeds as fs
    base = data_dir("odd")
    land = tables.landing_files(spark, base)
    src = f"{scratch}/landing"
    land.where("file_id <= 3").write.parquet(src)
    fs.ingest_hourly_stream(spark, src, f"{scratch}/out")
    land.where("file_id > 3").write.mode("append").parquet(src)
    got = fs.ingest_hourly_stream(spark, src, f"{scratch}/out", max_files_per_trigger=1)
    cols = ["file_id", "line_no", *schemas.READINGS_COLUMNS]
    assert spark_rows(got, cols) == spark_rows(ingest.parse_hourly_lines(spark, base), cols)


def test_runs_of_hours_merged_in_any_order(spark):
    """Made-up hours, some off the full hour or repeated, arriving in three parts."""
    from datetime import datetime, timedelta
    at = lambda h: datetime(2024, 1, 1) + timedelta(hours=h)
    hours = [("a", "OZONE", h) for h in (0, 1, 2, 5, 5, 5.5, 6.5, 8, 20, 21, 30)] + [("a", None, h) for h in (0, 4, 9)] + [("b", "OZONE", 3)]
    rows = lambda part: spark.createDataFrame([(s, p, at(h), at(h)) for s, p, h in part],
                                              "site_id string, parameter_name string, first_at timestamp_ntz, last_at timestamp_ntz")
    runs = rows([])
    for part in (hours[1::3], hours[::3], hours[2::3], hours[::2]):
        runs = intervals.reported_runs(runs.unionByName(rows(part)))
    want = intervals.site_outage_intervals(rows(hours).withColumnRenamed("first_at", "observed_at"))
    assert want.count() == 6
    assert spark_rows(intervals.outages_between(runs), want.columns) == spark_rows(want, want.columns)


def test_stream_keeps_no_copy_of_the_readings(spark, scratch):
    """Made-up readings of one hour in two batches: the greater value wins whichever came first, and only
    the clean table remembers it."""
    from datetime import datetime
    row = lambda site, value: (datetime(2024, 1, 1, 5), site, f"Site {site}", 0.0, "OZONE", "PPB", value, "Agency")
    out = f"{scratch}/out"
    for batch in ([row("a", 10.0), row("b", 30.0), row("c", 7.0)], [row("a", 20.0), row("b", 20.0), row("b", -1.0)]):
        spark.createDataFrame(batch, schemas.READINGS_SCHEMA).write.mode("append").parquet(f"{scratch}/src")
        rs.run_clean_readings(spark, f"{scratch}/src", out)
    assert {(r["site_id"], r["observed_value"]) for r in rs.read_clean(spark, out).collect()} == {("a", 20.0), ("b", 30.0), ("c", 7.0)}
    assert not os.path.exists(f"{out}/_checkpoint/state")
