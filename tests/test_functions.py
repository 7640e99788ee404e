"""Column functions on small hand-made inputs."""

import math

import pytest
from pyspark.sql import functions as F

from airpulse.functions.geo import centroid_from_sums, centroid_sums, geohash
from airpulse.functions.keys import surrogate_key, timestamp_key_text
from airpulse.functions.scoring import score_aqi
from airpulse.functions.text import safe_double, strip_unicode_space

AQI_CASES = [
    ("OZONE", "PPB", 0.0, 0.0), ("OZONE", "PPB", 27.0, 25.0), ("OZONE", "PPB", 54.0, 50.0),
    ("OZONE", "PPB", 55.0, 53.0), ("OZONE", "PPB", 58.0, 63.0), ("OZONE", "PPB", 62.0, 75.0),
    ("OZONE", "PPB", 70.0, 100.0), ("OZONE", "PPB", 300.0, 400.0), ("OZONE", "PPB", 650.0, 500.0),
    ("OZONE", "PPB", 16.74, 15.0),
    ("PM2.5", "UG/M3", 3.0, 13.0), ("PM2.5", "UG/M3", 12.0, 50.0), ("PM2.5", "UG/M3", 12.1, 50.0),
    ("PM2.5", "UG/M3", 23.7, 75.0), ("PM2.5", "UG/M3", 35.4, 100.0), ("PM2.5", "UG/M3", 45.4, 125.0),
    ("PM2.5", "UG/M3", 650.0, 500.0),
    ("PM10", "UG/M3", 54.0, 50.0), ("PM10", "UG/M3", 55.0, 51.0), ("PM10", "UG/M3", 104.0, 75.0),
    ("PM10", "UG/M3", 514.0, 400.0), ("PM10", "UG/M3", 650.0, 500.0),
    ("OZONE", None, 54.0, 50.0),
    ("OZONE", "PPM", 54.0, None), ("NO2", "PPB", 54.0, None), ("ozone", "PPB", 54.0, None),
    ("OZONE", "PPB", -1.0, None), ("OZONE", "PPB", None, None), ("OZONE", "PPB", float("nan"), None),
    ("PM2.5", "ug/m3", 10.0, None),
]


def test_aqi_cases(spark):
    df = spark.createDataFrame(AQI_CASES, "p string, u string, v double, want double")
    got = df.select("p", "u", "v", "want", score_aqi(F.col("p"), F.col("u"), F.col("v")).alias("aqi")).collect()
    for r in got:
        assert r.aqi == r.want, (r.p, r.u, r.v, r.aqi, r.want)


def test_aqi_is_monotonic_and_bounded(spark):
    df = spark.range(0, 65001).select((F.col("id") / 100.0).alias("v"))
    for p, u in [("OZONE", "PPB"), ("PM2.5", "UG/M3"), ("PM10", "UG/M3")]:
        vals = [r.a for r in df.orderBy("v").select(score_aqi(F.lit(p), F.lit(u), F.col("v")).alias("a")).collect()]
        assert all(0 <= a <= 500 for a in vals)
        assert all(b >= a for a, b in zip(vals, vals[1:]))


@pytest.mark.parametrize("lon,lat,want", [
    (10.40744, 57.64911, "u4pruydq"), (0.0, 0.0, "s0000000"), (180.0, 90.0, "zzzzzzzz"),
    (-180.0, -90.0, "00000000"), (-105.0, 40.0, "9xj7d9v2")])
def test_geohash(spark, lon, lat, want):
    got = spark.range(1).select(geohash(F.lit(lon), F.lit(lat), 8).alias("g")).first().g
    assert got == want


@pytest.mark.parametrize("pts,want", [
    ([(-105.0, 40.0), (-105.0, 42.0)], (-105.0, 41.0)),
    ([(179.0, 0.0), (-179.0, 0.0)], (180.0, 0.0)),
    ([(0.0, 45.0), (90.0, 45.0)], (45.0, 54.73561)),
])
def test_centroid(spark, pts, want):
    df = spark.createDataFrame(pts, "lon double, lat double").select(
        F.struct(F.col("lon").alias("longitude"), F.col("lat").alias("latitude")).alias("p"))
    c = df.agg(*centroid_sums(F.col("p"))).select(
        centroid_from_sums(F.col("_cx"), F.col("_cy"), F.col("_cz")).alias("c")).first().c
    assert math.isclose(abs(c.longitude), abs(want[0]), abs_tol=1e-6)
    assert math.isclose(c.latitude, want[1], abs_tol=1e-5)


def test_centroid_of_opposite_points_is_null(spark):
    df = spark.createDataFrame([(0.0, 0.0), (180.0, 0.0)], "lon double, lat double").select(
        F.struct(F.col("lon").alias("longitude"), F.col("lat").alias("latitude")).alias("p"))
    c = df.agg(*centroid_sums(F.col("p"))).select(
        centroid_from_sums(F.col("_cx"), F.col("_cy"), F.col("_cz")).alias("c")).first().c
    assert c is None


def test_surrogate_key_matches_text_md5(spark):
    row = spark.sql("select timestamp_ntz'2021-08-01 13:00:00' t").select(
        surrogate_key(F.lit("080130014"), timestamp_key_text(F.col("t"))).alias("k")).first()
    assert row.k == "7dbb37af2bc093cae4a38c0cc2f86a25"


def test_surrogate_key_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        rows = spark.sql("select timestamp_ntz'2021-03-14 02:00:00' t union all "
                         "select timestamp_ntz'2021-03-14 03:00:00'").select(
            timestamp_key_text(F.col("t")).alias("k")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(r.k for r in rows) == ["2021-03-14 02:00:00+00", "2021-03-14 03:00:00+00"]


def test_text_cleanup(spark):
    df = spark.createDataFrame([("12",), (" 12.5 ",), ("12d",), ("unknown",), ("",), (None,), ("-3",)], "e string")
    got = [r.x for r in df.select(safe_double(F.col("e")).alias("x")).collect()]
    assert got == [12.0, 12.5, None, None, None, None, -3.0]
    t = spark.createDataFrame([(" Metro 1 ",), ("\tMetro ",)], "m string")
    assert [r.x for r in t.select(strip_unicode_space(F.col("m")).alias("x")).collect()] == ["Metro 1", "Metro"]
