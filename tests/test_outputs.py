"""History, as-of lookup, nested mart, CSV export, resumable ingest and forecast."""

import csv
import glob
import math
import os

import pandas as pd
from pyspark.sql import functions as F

from airpulse.operators import history
from airpulse.plans import core, incremental, ingest
from airpulse.plans.models import Models
from airpulse.plans.reference_sql import compose
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import data_dir


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def test_history_against_brute_force(spark):
    clean = Models(spark, data_dir("sf0.01")).clean_site_snapshots
    pdf = clean.where("site_id is not null").toPandas()
    pdf["p_null"] = pdf.parameter_name.isna()
    pdf = pdf.sort_values(["site_id", "observed_date", "p_null", "parameter_name"])
    states = pdf.drop_duplicates(["site_id", "observed_date"], keep="first")
    want = []
    for site, g in states.groupby("site_id"):
        g = g.sort_values("observed_date")
        versions = []
        prev = None
        for rec in g.itertuples():
            vals = tuple(_key(getattr(rec, c)) for c in history.TRACKED)
            if vals != prev:
                versions.append([rec.observed_date, vals])
                prev = vals
        for i, (start, vals) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want.append((site, start, end, end is None, *vals))
    got = spark_rows(history.build_history(clean), history.HISTORY_COLUMNS)
    want_rows = spark_rows(spark.createDataFrame(want, history.build_history(clean).schema), history.HISTORY_COLUMNS)
    assert got == want_rows


def test_as_of_lookup_against_range_join(spark):
    m = Models(spark, data_dir("sf0.01"))
    hist = history.build_history(m.clean_site_snapshots)
    got = history.attach_site_as_of(m.clean_readings, hist)
    h = hist.select("site_id", "valid_from", "valid_to", "msa_code", "msa_name", "latitude", "longitude")
    c = m.clean_readings
    cond = ((c.site_id == h.site_id) & (h.valid_from <= c.observed_date)
            & (h.valid_to.isNull() | (h.valid_to > c.observed_date)))
    want = c.join(h, cond, "left").select(c.id, c.observed_at, c.site_id, c.parameter_name, c.observed_aqi,
                                         h.msa_code, h.msa_name, h.latitude, h.longitude)
    cols = ["id", "observed_at", "site_id", "parameter_name", "observed_aqi", "msa_code", "msa_name",
            "latitude", "longitude"]
    assert got.count() == c.count()
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_metro_days_mart(spark):
    base = data_dir("sf0.01")
    mart = core.build_metro_days(spark, base)
    flat = ["msa_code", "observed_date", "mean_observed_aqi", "max_observed_aqi", "number_of_sites",
            "hours_mean_above_aqi_threshold", "hours_max_above_aqi_threshold", "msa_name", "id"]
    assert_same(mart, duck(base, compose("metro_days_ids")), flat)
    # Every reading of a metro-day appears in its observations, once per metro record.
    m = Models(spark, base)
    n_obs = mart.select(F.sum(F.size("observations"))).first()[0]
    want = m.clean_readings.join(m.site_dimension.where("msa_name is not null").select("site_id", "msa_code"),
                                 "site_id").join(mart.select("msa_code", "observed_date"),
                                                 ["msa_code", "observed_date"], "left_semi").count()
    assert n_obs == want
    prof = mart.select(F.explode("hourly_observed_aqis").alias("h")).select("h.hour_of_day").distinct()
    assert {r.hour_of_day for r in prof.collect()} <= set(range(24))
    sorted_ok = mart.where(F.expr("hourly_observed_aqis = array_sort(hourly_observed_aqis)")).count()
    assert sorted_ok == mart.count()


def test_csv_export_round_trip(spark, scratch):
    base = data_dir("sf0.01")
    rows = incremental.export_metro_days_csv(spark, base, out_dir=scratch)
    months = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/month=*"))
    assert months and all(len(m) == len("month=2024-01") for m in months)
    back = []
    for path in glob.glob(f"{scratch}/month=*/*.csv"):
        with open(path, newline="", encoding="utf-8") as f:
            back += list(csv.DictReader(f))
    assert len(back) == rows.count()
    want = {(r.msa_code, str(r.observed_date)): r for r in rows.collect()}
    for rec in back:
        r = want[(rec["msa_code"], rec["observed_date"])]
        assert rec["msa_name"] == (r.msa_name or "")
        for c in ["mean_observed_aqi", "max_observed_aqi", "centroid_longitude", "centroid_latitude"]:
            v = getattr(r, c)
            assert (rec[c] == "" and v is None) or float(rec[c]) == v
    # A second export replaces each month's folder instead of adding files.
    n_files = len(glob.glob(f"{scratch}/month=*/*.csv"))
    incremental.export_metro_days_csv(spark, base, out_dir=scratch)
    assert len(glob.glob(f"{scratch}/month=*/*.csv")) == n_files


def test_ingest_resumes_without_duplicates(spark, scratch):
    base = data_dir("odd")
    from airpulse.sources import feeds, tables
    cand = feeds.hourly_files(tables.landing_files(spark, base))
    from airpulse import schemas
    # First run stops after two files; the second run picks up the rest.
    ingest.ingest_files(spark, cand.where("file_id <= 2"), feeds.parse_hourly, "file_hour",
                        schemas.READINGS_COLUMNS, scratch)
    status = ingest.ingest_files(spark, cand, feeds.parse_hourly, "file_hour", schemas.READINGS_COLUMNS, scratch)
    again = ingest.ingest_files(spark, cand, feeds.parse_hourly, "file_hour", schemas.READINGS_COLUMNS, scratch)
    assert status.count() == cand.count() == again.count()
    raw = spark.read.parquet(f"{scratch}/raw")
    assert raw.count() == ingest.parse_hourly_lines(spark, base).count()
    assert raw.groupBy("file_id").count().join(status.select("file_id", "rows_loaded"), "file_id") \
        .where("count != rows_loaded").count() == 0


def test_reload_is_idempotent(spark, scratch):
    base = data_dir("odd")
    ingest.reload_raw_readings(spark, base, out_dir=scratch)
    first = ingest.current_raw_readings(spark, scratch).count()
    ingest.reload_raw_readings(spark, base, out_dir=scratch)
    assert ingest.current_raw_readings(spark, scratch).count() == first == \
        ingest.parse_hourly_lines(spark, base).count()


def test_forecast_beats_training_mean(spark, scratch):
    base = data_dir("sf0.01")
    pred = incremental.forecast_metro_bad_air_hours(spark, base, out_dir=scratch).toPandas()
    m = Models(spark, base)
    from airpulse.operators.metro_reports import metro_days_flat
    from airpulse.operators.rollups import daily_from_hours
    days = metro_days_flat(daily_from_hours(m.metro_hours), m.metro_dimension).toPandas()
    cut = pred.observed_date.min()
    assert cut == days.observed_date.max() - pd.Timedelta(days=13)
    assert len(pred) == (days.observed_date >= cut).sum()
    train = days[days.observed_date < cut].groupby("msa_code").hours_mean_above_aqi_threshold.mean()
    base_pred = pred.msa_code.map(train).fillna(0.0)
    assert pred.predicted.between(0, 24).all()
    assert (pred.predicted - pred.actual).abs().mean() <= (base_pred - pred.actual).abs().mean()


def test_metro_hours_as_of_against_range_join(spark):
    base = data_dir("sf0.01")
    m = Models(spark, base)
    got = incremental.metro_bad_air_hours_as_of(spark, base)
    # Reference: the version of each reading's day by a range join, then the same roll-up.
    h = history.build_history(m.clean_site_snapshots)
    c = m.clean_readings.where("site_id is not null")
    cond = ((c.site_id == h.site_id) & (h.valid_from <= c.observed_date)
            & (h.valid_to.isNull() | (h.valid_to > c.observed_date)))
    r = c.join(h, cond, "left").select(c.site_id, c.observed_at, c.observed_date, c.observed_aqi,
                                       h.msa_code, h.msa_name)
    seed = m.site_mapping.select("site_id", F.col("msa_code").alias("sc"), F.col("msa_name").alias("sn"))
    r = r.join(seed, "site_id", "left").select(
        "site_id", "observed_at", "observed_date", "observed_aqi", "sc",
        F.coalesce("msa_code", "sc").alias("msa_code"), F.coalesce("msa_name", "sn").alias("msa_name"))
    sh = r.groupBy("site_id", "observed_at", "observed_date", "msa_code", "msa_name", "sc").agg(
        F.max("observed_aqi").alias("a")).where("msa_name is not null")
    mh = sh.groupBy("msa_code", "observed_at", "observed_date").agg(
        F.avg("a").alias("mean"), F.max("a").alias("mx"), F.count(F.lit(1)).alias("n"))
    want = mh.groupBy("msa_code", "observed_date").agg(
        F.avg("mean").alias("mean_observed_aqi"), F.max("mx").alias("max_observed_aqi"),
        F.max("n").alias("number_of_sites"),
        F.sum(F.when(F.col("mean") > 90, 1).otherwise(0)).cast("long").alias("hours_mean_above_aqi_threshold"),
        F.sum(F.when(F.col("mx") > 90, 1).otherwise(0)).cast("long").alias("hours_max_above_aqi_threshold"))
    cols = ["msa_code", "observed_date", "mean_observed_aqi", "max_observed_aqi", "number_of_sites",
            "hours_mean_above_aqi_threshold", "hours_max_above_aqi_threshold"]
    assert spark_rows(got, cols) == spark_rows(want, cols)
    assert got.count() > 0
