"""Estimates for metro-hours without data: which hours, from what, and how good."""

import datetime as dt
import math
from statistics import median

import pytest

from airpulse.operators.gap_filling import fill_missing_hours
from airpulse.plans import reports
from tests.conftest import data_dir

EPOCH = dt.datetime(1970, 1, 1)
FIRST = 473_353  # an hour of January 2024
SCHEMA = "msa_code string, observed_at timestamp_ntz, mean_observed_aqi double"


def _hour(at):
    return int((at - EPOCH).total_seconds()) // 3600


def _fill(spark, known):
    rows = [(code, EPOCH + dt.timedelta(hours=h), v) for (code, h), v in known.items()]
    got = fill_missing_hours(spark.createDataFrame(rows, SCHEMA)).collect()
    out = {(r.msa_code, _hour(r.observed_at)): r for r in got}
    assert len(out) == len(got)
    return out


def _error_and_baseline(rows, known):
    """Mean absolute error of the estimates, and of each metro's median."""
    usable = {}
    for (code, h), v in known.items():
        usable.setdefault(code, []).extend([v] if h % 7 else [])
    held = [(k, r) for k, r in rows.items() if r.kind == "held_out"]
    base = {code: median(values) if values else 0.0 for code, values in usable.items()}
    return (sum(abs(r.estimate - r.actual) for _, r in held) / len(held),
            sum(abs(base[k[0]] - r.actual) for k, r in held) / len(held))


def test_hours_and_held_out_values(spark):
    known = {(code, FIRST + h): 60 + 40 * math.sin(h / 9) + shift for code, shift in (("a", 0), (None, 200))
             for h in range(500) if h % 11 and not 100 < h < 130}
    known["single", 7 * (FIRST // 7)] = 50.0
    rows = _fill(spark, known | {("a", FIRST + 11): None, ("a", FIRST + 900): None, ("unknown", FIRST): None})
    want = set()
    for code in ("a", None, "single"):
        mine = [h for c, h in known if c == code]
        want |= {(code, h) for h in range(min(mine), max(mine) + 1) if h % 7 == 0 or (code, h) not in known}
    assert set(rows) == want
    assert all((r.kind == "held_out") == (k in known) and r.actual == known.get(k) for k, r in rows.items())
    assert rows["single", 7 * (FIRST // 7)].estimate == 0.0
    error, base = _error_and_baseline({k: r for k, r in rows.items() if k[0] != "single"}, known)
    assert error < base / 3

    changed = {k: v + 100 if k[1] % 7 == 0 else v for k, v in known.items()}
    again = _fill(spark, changed)
    assert {k: r.estimate for k, r in again.items()} == {k: r.estimate for k, r in rows.items()}


def test_no_hours(spark):
    assert _fill(spark, {("a", FIRST): None}) == {}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_no_worse_than_the_median(spark, scale):
    hours = reports.Models(spark, data_dir(scale)).metro_hours.where(
        "mean_observed_aqi IS NOT NULL AND minute(observed_at) = 0 AND second(observed_at) = 0")
    known = {(r.msa_code, _hour(r.observed_at)): r.mean_observed_aqi for r in hours.collect()}
    rows = _fill(spark, known)
    assert all(0 <= r.estimate <= 500 for r in rows.values())
    error, base = _error_and_baseline(rows, known)
    assert error <= base + 1e-9
