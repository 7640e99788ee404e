"""Fetching feed files from a file:// mirror laid out like the public feed."""

import os

from airpulse.sources import fetch


def test_fetch_reports_missing_files(spark, scratch):
    mirror = os.path.join(scratch, "mirror", "2021", "20210115")
    os.makedirs(mirror)
    # Made-up feed bodies for the test: all hours but one exist.
    for h in range(24):
        if h != 7:
            with open(os.path.join(mirror, f"HourlyData_20210115{h:02d}.dat"), "wb") as f:
                f.write(b"01/15/21|%02d:00|000000042|Hill Road|-7|OZONE|PPB|40|Example Agency\n" % h)
    manifest = fetch.feed_manifest(spark, "file://" + os.path.join(scratch, "mirror"), "2021-01-15", "2021-01-15")
    urls = [r.url for r in manifest.where("file_hour = 14").collect()]
    assert urls[0].endswith("2021/20210115/HourlyData_2021011514.dat")
    got = fetch.fetch_files(manifest.where("kind = 'hourly'"), tasks=4, retries=0).cache()
    assert got.where("fetch_status = 'ok'").count() == 23
    failed = got.where("fetch_status != 'ok'").collect()
    assert len(failed) == 1 and failed[0].path.endswith("HourlyData_2021011507.dat") and failed[0].content is None
    landing = fetch.as_landing_rows(got, 100)
    assert sorted(r.file_id for r in landing.collect()) == list(range(100, 123))
    assert [r.file_id for r in landing.orderBy("path").collect()] == list(range(100, 123))
    assert "Window" not in landing._jdf.queryExecution().toString()


def test_range_ingest_fetches_and_loads(spark, scratch):
    from airpulse.plans import ingest
    day = os.path.join(scratch, "mirror", "2021", "20210115")
    os.makedirs(day)
    # Made-up feed bodies for the test: two hours and the site file.
    for h in (3, 4):
        with open(os.path.join(day, f"HourlyData_20210115{h:02d}.dat"), "wb") as f:
            f.write(b"01/15/21|%02d:00|000000042|Hill Road|-7|OZONE|PPB|40|Example Agency\n" % h)
    with open(os.path.join(day, "monitoring_site_locations.dat"), "wb") as f:
        f.write(b"000000042|OZONE|0042|Hill Road|Active|EX1|Example Agency|R8|40.0|-105.0|1600|-7|US|||"
                b"10001|Metro 1|08|CO|08001|EXAMPLE\n")
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "loads")
    url = "file://" + os.path.join(scratch, "mirror")
    log = ingest.ingest_hourly_range(spark, url, "2021-01-15", "2021-01-15", landing, out, tasks=2)
    assert log.where("fetch_status = 'ok'").count() == 3 and log.count() == 25
    assert spark.read.parquet(landing).count() == 3
    assert spark.read.parquet(f"{out}/hourly/raw").count() == 2
    assert spark.read.parquet(f"{out}/sites/raw").count() == 1
    # A rerun fetches only what is still missing and loads nothing twice.
    again = ingest.ingest_hourly_range(spark, url, "2021-01-15", "2021-01-15", landing, out, tasks=2)
    assert again.where("fetch_status = 'ok'").count() == 0
    assert spark.read.parquet(landing).count() == 3
    assert spark.read.parquet(f"{out}/hourly/raw").count() == 2


def test_mapping_csv_keeps_text(spark, scratch):
    from airpulse.sources.seed import read_mapping_csv
    path = os.path.join(scratch, "seed.csv")
    # Made-up mapping rows: a leading zero, a quoted comma and a trailing space.
    with open(path, "w") as f:
        f.write('site_id,msa_code,msa_name\n060010007,41860,"San Francisco-Oakland, CA"\n070010001,00123,Metro \n')
    rows = sorted(read_mapping_csv(spark, path).collect())
    assert rows[0].site_id == "060010007" and rows[0].msa_name == "San Francisco-Oakland, CA"
    assert rows[1].msa_code == "00123" and rows[1].msa_name == "Metro "
