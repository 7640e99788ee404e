"""Loading archived feed files and the hand-kept mapping."""

import gzip
import os

from airpulse import schemas
from airpulse.plans import core, ingest
from airpulse.sources import feeds, tables
from tests.compare import spark_rows
from tests.conftest import data_dir


def _archive(spark, folder, pattern):
    """Every fetched body that matches, as a gzipped file under its path; the last fetch of a path wins."""
    landing = tables.landing_files(spark, data_dir("odd")).where(f"path LIKE '{pattern}'").orderBy("file_id")
    latest = {r.path: r for r in landing.collect()}
    for path, r in latest.items():
        os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
        with gzip.open(f"{folder}/{path}.gzip", "wb") as f:
            f.write(r.content or b"")
    return landing.where(landing.file_id.isin([r.file_id for r in latest.values()]))


def test_hourly_archive(spark, scratch):
    landing = _archive(spark, f"{scratch}/in", "%HourlyData%")
    # A made-up damaged file and a made-up file of another kind.
    broken = f"{scratch}/in/airfeed/r000/2024/20240409/HourlyData_2024040901.dat.gzip"
    os.makedirs(os.path.dirname(broken))
    for path in (broken, f"{scratch}/in/notes.txt"):
        with open(path, "wb") as f:
            f.write(b"no gzip")
    columns = ["path", *schemas.READINGS_COLUMNS]
    want = spark_rows(feeds.parse_hourly(feeds.hourly_files(landing)).where("accepted"), columns)
    for _ in range(2):
        assert spark_rows(ingest.load_hourly_archive(spark, f"{scratch}/in", f"{scratch}/out"), columns) == want
    failed = spark.read.parquet(f"{scratch}/out/status").where("status = 'failed'")
    assert failed.where("path LIKE '%2024040901.dat'").count() == 1
    days = {p for p in os.listdir(f"{scratch}/out/raw") if "=" in p}
    assert len(days) <= landing.selectExpr("substring_index(path, '/', 4)").distinct().count()


def test_site_archive(spark, scratch):
    landing = _archive(spark, f"{scratch}/in", "%monitoring_site%")
    columns = ["path", *schemas.SITE_SNAPSHOTS_COLUMNS]
    want = spark_rows(feeds.parse_sites(feeds.site_files(landing)).where("accepted"), columns)
    assert want and spark_rows(ingest.load_site_archive(spark, f"{scratch}/in", f"{scratch}/out"), columns) == want


def test_mapping_csv(spark, scratch):
    with open(f"{scratch}/mapping.csv", "w", newline="", encoding="utf-8") as f:
        f.write('site_id,msa_code,msa_name\n007,012,"Metro, ""É"" "\n007,,""\n 8,x,"two\r\nlines"\n')
    want = {("007", "012", 'Metro, "É" '), ("007", None, None), (" 8", "x", "two\r\nlines")}
    for _ in range(2):
        got = core.load_mapping_csv(spark, f"{scratch}/mapping.csv", scratch)
        assert {tuple(r) for r in got.collect()} == want and got.count() == 3
    checks = spark.read.parquet(f"{scratch}/site_mapping_checks")
    assert checks.where("check = 'unique' AND failures > 0").count() == 1


def test_archive_without_valid_rows(spark, scratch):
    # A made-up error page, archived in place of the data.
    for name in ("HourlyData_2024040901.dat", "monitoring_site_locations.dat"):
        path = f"{scratch}/in/airfeed/r000/2024/20240409/{name}.gzip"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wb") as f:
            f.write(b"<html>404</html>")
    assert ingest.load_hourly_archive(spark, f"{scratch}/in", f"{scratch}/hourly").count() == 0
    assert ingest.load_site_archive(spark, f"{scratch}/in", f"{scratch}/sites").count() == 0
