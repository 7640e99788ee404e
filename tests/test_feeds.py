"""Feed file parsing on small made-up bodies (the lines are invented for the test)."""

import datetime

from airpulse.sources import feeds

HOURLY = (b'04/01/24|13:00|000000042|Hill Road|-7|OZONE|PPB|62|Example Agency\n'
          b'04/01/2024|13:00|000000043|"The ""Old"" Mill"|NA|PM2.5|UG/M3|NaN|Agency|\r\n'
          b'\n'
          b'04/01/24|25:00|000000044|Bad Hour|-7|OZONE|PPB|1|A\n'
          b'04/01/24|13:00|000000045|Bad Number|-7|OZONE|PPB|abc|A\n'
          b'04/01/24|13:00|000000046|Too|Few\n'
          b'04/01/24|13:00|000000047|Cut|-7|OZONE|PPB|5|Trunc')


def _landing(spark, rows):
    return spark.createDataFrame(
        [(i + 1, p, datetime.datetime(2024, 4, 1, 14), len(b), bytearray(b)) for i, (p, b) in enumerate(rows)],
        "file_id bigint, path string, modified_at timestamp_ntz, length bigint, content binary")


def test_hourly_lines(spark):
    land = _landing(spark, [("airfeed/r000/2024/20240401/HourlyData_2024040113.dat", HOURLY),
                            ("airfeed/r000/2024/20240401/HourlyData_2024040114.dat", b"")])
    rows = {r.line_no: r for r in feeds.hourly_rows(land).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].observed_at == datetime.datetime(2024, 4, 1, 13)
    assert rows[1].value == 62.0 and rows[1].gmt_offset == -7.0 and rows[1].site_id == "000000042"
    assert rows[2].site_name == 'The "Old" Mill'
    assert rows[2].gmt_offset is None and rows[2].value is None
    assert rows[2].data_source_agency == "Agency"
    parsed = feeds.parse_hourly(feeds.hourly_files(land))
    out = {r.file_id: r for r in feeds.file_outcomes(parsed, feeds.hourly_files(land), "file_hour").collect()}
    assert (out[1].status, out[1].rows_loaded, out[1].rows_rejected) == ("loaded", 2, 4)
    assert (out[2].status, out[2].rows_loaded, out[2].rows_rejected) == ("failed", 0, 0)


def test_line_ends_inside_fields_are_text(spark):
    # Made-up names that hold or end in characters which some tools take for line ends.
    names = ["a\u0085b", "\u2028", "x\u2029", "tab\x0b\x0c"]
    body = "".join(f'04/01/24|13:00|{i}|"{name}"|-7|OZONE|PPB|{i}|Agency\n' for i, name in enumerate(names))
    body += "04/01/24|13:00|8|Hill|-7|OZONE|PPB|8|Two\r\r\n" + "04/01/24|13:00\u0085|9|Hill|-7|OZONE|PPB|9|A\n"
    body += "04/01/24|13:00|10|Hill|-7|OZONE|PPB|10\u2028|A\n"
    land = _landing(spark, [("airfeed/r000/2024/20240401/HourlyData_2024040113.dat", body.encode())])
    rows = {r.site_id: r for r in feeds.hourly_rows(land).collect()}
    assert [rows[str(i)].site_name for i in range(4)] == names
    assert rows["8"].data_source_agency == "Two\r" and set(rows) == {"0", "1", "2", "3", "8"}


def test_nothing_fit_to_load_gives_empty_tables(spark, scratch):
    from airpulse import schemas
    from airpulse.plans import ingest
    from airpulse.streaming.feeds import ingest_hourly_stream, ingest_site_stream
    folder = "airfeed/r000/2024/20240401"
    pages = _landing(spark, [(f"{folder}/HourlyData_2024040113.dat", b"<html>404</html>\n"),
                             (f"{folder}/monitoring_site_locations.dat", b"")])
    pages.write.parquet(f"{scratch}/raw/landing_files.parquet")
    spark.createDataFrame([], schemas.LANDING_SCHEMA).write.parquet(f"{scratch}/none/landing_files.parquet")
    for base, statuses in (("raw", 1), ("none", 0)):
        for name, load, stream in (("hourly", ingest.ingest_hourly_files, ingest_hourly_stream),
                                   ("site", ingest.ingest_site_files, ingest_site_stream)):
            outcomes = [load(spark, f"{scratch}/{base}", f"{scratch}/{base}-{name}") for _ in range(2)]
            assert [o.where("status = 'failed'").count() for o in outcomes] == [statuses] * 2
            assert spark.read.parquet(f"{scratch}/{base}-{name}/raw").count() == 0
            assert stream(spark, f"{scratch}/{base}/landing_files.parquet", f"{scratch}/{base}-{name}-stream").count() == 0


def test_site_lines_drop_bad_bytes(spark):
    line = (b'000000042|OZONE|0042|Caf\xe9 Road|Active|EX1|Example Agency|R8|40.0|-105.0|1600|-7|US|||'
            b'10001| Metro 1 |08|CO|08001|EXAMPLE|\n')
    land = _landing(spark, [("airfeed/r000/2024/20240401/monitoring_site_locations.dat", line)])
    rows = feeds.site_rows(land).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.site_name == "Caf Road" and r.latitude == 40.0 and r.elevation == "1600"
    assert r.blank1 is None and r.msa_name == " Metro 1 " and r.observed_date == datetime.date(2024, 4, 1)


def test_fetch_status(spark):
    from airpulse.plans.ingest import fetch_status
    land = _landing(spark, [("a/HourlyData_2024040100.dat", b"x|y\n"), ("a/HourlyData_2024040101.dat", b""),
                            ("a/HourlyData_2024040102.dat", b"  <html>404</html>"),
                            ("a/HourlyData_2024040103.dat", b"x|y")])
    got = {r.file_id: r.status for r in fetch_status(land).collect()}
    assert got == {1: "ok", 2: "empty", 3: "error_page", 4: "truncated"}
