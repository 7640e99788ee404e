"""Feed parsing against a plain-Python line parser written from the file format rules,
over every fetched file of the test tables."""

import datetime
import re

import duckdb
import pytest

from airpulse.plans import ingest
from tests.compare import rows as pd_rows, spark_rows
from tests.conftest import data_dir

MISSING = {"", "NA", "N/A", "NULL", "NaN", "nan"}
NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def split_fields(line):
    out, cur, inq = [], [], False
    for ch in line:
        if ch == '"':
            inq = not inq
            cur.append(ch)
        elif ch == "|" and not inq:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def clean(f):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1].replace('""', '"')
    return None if f in MISSING else f


def lines_of(body, drop_bad):
    text = body.decode("utf-8", errors="ignore" if drop_bad else "replace")
    parts = text.split("\n")
    for i, ln in enumerate(parts):
        complete = i < len(parts) - 1
        if ln.endswith("\r"):
            ln = ln[:-1]
        if ln:
            yield i + 1, ln, complete


def fields_ok(raw, n):
    return len(raw) == n or (len(raw) == n + 1 and raw[-1] == "")


def parse_hourly(file_id, body):
    for no, ln, complete in lines_of(body, False):
        raw = split_fields(ln)
        if not complete or not fields_ok(raw, 9):
            continue
        f = [clean(x) for x in raw[:9]]
        m = re.match(r"^(\d{2})/(\d{2})/(\d{2}|\d{4})$", f[0] or "")
        t = re.match(r"^(\d{2}):(\d{2})$", f[1] or "")
        if not m or not t:
            continue
        year = int(m.group(3)) + (2000 if len(m.group(3)) == 2 else 0)
        try:
            ts = datetime.datetime(year, int(m.group(1)), int(m.group(2)), int(t.group(1)), int(t.group(2)))
        except ValueError:
            continue
        if any(f[i] is not None and not NUM.match(f[i]) for i in (4, 7)):
            continue
        num = [None if f[i] is None else float(f[i]) for i in (4, 7)]
        yield (file_id, no, ts, f[2], f[3], num[0], f[5], f[6], num[1], f[8])


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_hourly_lines_match_plain_parser(spark, scale):
    base = data_dir(scale)
    con = duckdb.connect()
    files = con.execute(f"select file_id, path, content from '{base}/landing_files.parquet'").fetchall()
    want = []
    for fid, path, body in files:
        if re.search(r"HourlyData_\d{10}\.dat$", path):
            want += list(parse_hourly(fid, bytes(body)))
    import pandas as pd
    cols = ["file_id", "line_no", "observed_at", "site_id", "site_name", "gmt_offset", "parameter_name",
            "reporting_units", "value", "data_source_agency"]
    got = spark_rows(ingest.parse_hourly_lines(spark, base), cols)
    assert got == pd_rows(pd.DataFrame(want, columns=cols), cols)


SITE_COLS = ["site_id", "parameter_name", "site_code", "site_name", "status", "data_source_id",
             "data_source_agency", "epa_region", "latitude", "longitude", "elevation", "gmt_offset",
             "country_code", "blank1", "blank2", "msa_code", "msa_name", "state_code", "state_name",
             "county_code", "county_name"]


def parse_sites(file_id, path, body):
    m = re.search(r"(\d{8})/monitoring_site_locations\.dat$", path)
    day = datetime.datetime.strptime(m.group(1), "%Y%m%d").date()
    for no, ln, complete in lines_of(body, True):
        raw = split_fields(ln)
        if not complete or not fields_ok(raw, 21):
            continue
        f = [clean(x) for x in raw[:21]]
        if any(f[i] is not None and not NUM.match(f[i]) for i in (8, 9, 11)):
            continue
        for i in (8, 9, 11):
            f[i] = None if f[i] is None else float(f[i])
        yield (file_id, no, *f, day)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_site_lines_match_plain_parser(spark, scale):
    base = data_dir(scale)
    con = duckdb.connect()
    files = con.execute(f"select file_id, path, content from '{base}/landing_files.parquet'").fetchall()
    want = []
    for fid, path, body in files:
        if re.search(r"\d{8}/monitoring_site_locations\.dat$", path):
            want += list(parse_sites(fid, path, bytes(body)))
    import pandas as pd
    cols = ["file_id", "line_no", *SITE_COLS, "observed_date"]
    got = spark_rows(ingest.parse_site_lines(spark, base), cols)
    assert got == pd_rows(pd.DataFrame(want, columns=cols), cols)
