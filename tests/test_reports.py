"""Reports against their DuckDB reference statements, and approximate reports against
exact counts."""

import pytest
from pyspark.sql import functions as F
from airpulse.plans import reports
from airpulse.plans.reference_sql import compose
from tests.compare import assert_same, duck
from tests.conftest import data_dir

SAME = [
    "site_daily_aqi", "msa_monthly_aqi_trend", "dominant_pollutant_hours", "msa_pollutant_daily_max",
    "msa_diurnal_profile", "top_bad_air_metro_days", "site_reporting_completeness",
    "latest_reading_per_site_parameter", "site_hour_pollutant_pivot", "site_daily_parameter_stats",
    "unknown_site_readings", "site_parameter_coverage", "inactive_sites_still_reporting",
    "agency_monthly_volume", "parameter_unit_catalog", "duplicate_reading_keys", "raw_fault_profile",
    "daily_cleaning_funnel", "mapping_vs_feed_msa", "site_outage_intervals", "msa_site_counts_daily",
    "metro_pollutant_trend", "metro_livability_ranking", "weekday_weekend_ozone",
    "metro_bad_air_episodes", "metro_exceedance_streaks", "metro_day_peak_contributors",
    "site_rolling_pollutant_means", "ozone_temperature_correlation", "weather_adjusted_ozone_trend", "geohash_cell_daily_aqi",
    "nearest_metro_for_unmapped_sites", "site_reading_outliers", "clean_readings_check_failures", "map_bad_air_hours", "site_level_breaks",
]


def test_daily_centroid_site_counts(spark):
    base = data_dir("sf0.01")
    got = reports.msa_daily_centroid(spark, base)
    assert_same(got, duck(base, compose("msa_daily_centroid_sites")), ["msa_code", "observed_date", "sites"])
    assert got.where(F.col("centroid").isNotNull() & (F.length("centroid_geohash") != 6)).count() == 0


def test_approx_distinct_sites_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = duck(base, compose("approx_daily_distinct_sites_exact"))
    got = {r.observed_date: (r.rows, r.approx_sites) for r in reports.approx_daily_distinct_sites(spark, base).collect()}
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        rows, approx = got[rec.observed_date.date()]
        assert rows == rec.rows
        assert abs(approx - rec.exact_sites) <= 0.05 * rec.exact_sites


def test_approx_quantiles_within_rank_bounds(spark):
    base = data_dir("sf0.01")
    from airpulse.plans.models import Models
    from airpulse.operators.rollups import metro_site_hours
    vals = (metro_site_hours(Models(spark, base).site_hours).where(F.col("observed_aqi").isNotNull())
            .select("msa_code", F.trunc("observed_date", "month").alias("month"), "observed_aqi").toPandas())
    q = {(r.msa_code, r.month): r for r in reports.approx_msa_month_aqi_quantiles(spark, base).collect()}
    for (code, month), grp in vals.groupby(["msa_code", "month"]):
        v = sorted(grp.observed_aqi)
        n = len(v)
        r = q[(code, month)]
        assert r.n == n
        for p, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = v.index(got) + 1
            hi = n - v[::-1].index(got)
            assert min(abs(k - p * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_report_against_reference(spark, scale):
    from airpulse.plans import core
    base = data_dir(scale)
    got = core.quality_report(spark, base)
    assert got.count() == 46
    assert_same(got, duck(base, compose("quality_report")))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_feed_bookkeeping_against_reference(spark, scale):
    from airpulse.plans import ingest
    base = data_dir(scale)
    assert_same(ingest.late_feed_files(spark, base), duck(base, compose("late_feed_files")))
    assert_same(ingest.feed_file_manifest(spark, base), duck(base, compose("feed_file_manifest")))
