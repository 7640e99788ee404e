"""Report jobs over the model chain. Each takes the session and the raw-table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpulse.operators import events, gap_filling, intervals, level_breaks, metro_reports, quality, raw_profiles, site_reports, spatial
from airpulse.operators.dimensions import latest_complete_sites
from airpulse.operators.rollups import daily_from_hours
from airpulse.plans.models import Models



def _days(m: Models) -> DataFrame:
    """Metro days (flat day figures with the metro's name and centroid)."""
    return metro_reports.metro_days_flat(daily_from_hours(m.metro_hours, m.threshold), m.metro_dimension)


# Site reports -----------------------------------------------------------------------

def site_daily_aqi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and day: hours reported, scored hours, worst and mean AQI, hours above 90."""
    m = Models(spark, base_dir)
    return site_reports.site_daily_aqi(m.clean_readings, m.site_dimension)


def dominant_pollutant_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pollutant that sets each site-hour's AQI."""
    return site_reports.dominant_pollutant_hours(Models(spark, base_dir).clean_readings)


def site_reporting_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours each site reported each parameter per day, as a share of 24."""
    return site_reports.site_reporting_completeness(Models(spark, base_dir).clean_readings)


def latest_reading_per_site_parameter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recent valued reading of every parameter at every site."""
    return site_reports.latest_reading_per_site_parameter(Models(spark, base_dir).clean_readings)


def site_hour_pollutant_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ozone, PM2.5 and PM10 AQI side by side per site-hour."""
    return site_reports.site_hour_pollutant_pivot(Models(spark, base_dir).clean_readings)


def site_daily_parameter_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily min, max and mean of every parameter at every site."""
    return site_reports.site_daily_parameter_stats(Models(spark, base_dir).clean_readings)


def unknown_site_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings dropped from the facts because their site has no record."""
    m = Models(spark, base_dir)
    return site_reports.unknown_site_readings(m.clean_readings, m.site_dimension)


def site_parameter_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed parameters of each site's latest snapshot against reported ones."""
    m = Models(spark, base_dir)
    return site_reports.site_parameter_coverage(m.clean_readings, m.clean_site_snapshots)


def inactive_sites_still_reporting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites marked Inactive in their latest snapshot that still send readings."""
    m = Models(spark, base_dir)
    return site_reports.inactive_sites_still_reporting(m.clean_readings, m.site_snapshots)


def site_rolling_pollutant_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 8-hour ozone and 24-hour particulate means per site."""
    return site_reports.site_rolling_pollutant_means(Models(spark, base_dir).clean_readings)


def site_reading_outliers(spark: SparkSession, base_dir: str, k: float = 10.0,
                          min_n: int = 24) -> DataFrame:
    """Readings more than ``k`` MADs from their site and parameter's median."""
    return site_reports.site_reading_outliers(Models(spark, base_dir).clean_readings, k, min_n)


def site_outage_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing hours in each site's reporting of each parameter."""
    return intervals.site_outage_intervals(Models(spark, base_dir).clean_readings)


# Metro reports ----------------------------------------------------------------------

def msa_monthly_aqi_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean daily AQI, worst AQI and bad-air days and hours per metro."""
    return metro_reports.msa_monthly_aqi_trend(_days(Models(spark, base_dir)))


def msa_pollutant_daily_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worst AQI of each pollutant per metro and day, with the scored readings behind it."""
    m = Models(spark, base_dir)
    return metro_reports.msa_pollutant_daily_max(
        metro_reports.metro_readings(m.clean_readings, m.site_dimension))


def msa_diurnal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical AQI by hour of day per metro over the whole history."""
    return metro_reports.msa_diurnal_profile(Models(spark, base_dir).metro_hours)


def top_bad_air_metro_days(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The metro-days with the most hours of mean AQI above 90."""
    return metro_reports.top_bad_air_metro_days(_days(Models(spark, base_dir)), n)


def msa_daily_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroid of the sites that reported in each metro on each day."""
    return metro_reports.msa_daily_centroid(Models(spark, base_dir).site_hours)


def msa_site_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sites, site-hours and peak hourly site count per metro-day."""
    return metro_reports.msa_site_counts_daily(Models(spark, base_dir).site_hours)


def approx_msa_month_aqi_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of site-hour AQI per metro-month."""
    return metro_reports.approx_msa_month_aqi_quantiles(Models(spark, base_dir).site_hours)


def geohash_cell_daily_aqi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily AQI per 5-character geohash cell."""
    m = Models(spark, base_dir)
    return metro_reports.geohash_cell_daily_aqi(m.clean_readings, m.site_dimension)


def metro_pollutant_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares trend of each pollutant's daily mean AQI per metro."""
    m = Models(spark, base_dir)
    return metro_reports.metro_pollutant_trend(
        metro_reports.metro_readings(m.clean_readings, m.site_dimension))


def metro_livability_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metros ranked by share of days with any bad-air hour."""
    return metro_reports.metro_livability_ranking(_days(Models(spark, base_dir)))


def ozone_temperature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of ozone and temperature at the same site-hour per metro-month."""
    m = Models(spark, base_dir)
    return metro_reports.ozone_temperature_correlation(m.clean_readings, m.site_dimension)


def weather_adjusted_ozone_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ozone trend per metro with the effect of air temperature taken out."""
    m = Models(spark, base_dir)
    return metro_reports.weather_adjusted_ozone_trend(
        metro_reports.metro_readings(m.clean_readings, m.site_dimension))


def regional_bad_air_events(spark: SparkSession, base_dir: str, max_km: float = 150.0) -> DataFrame:
    """Bad-air events that spread over neighbouring metros and successive days."""
    m = Models(spark, base_dir)
    return events.regional_bad_air_events(m.metro_bad_air_hours, m.metro_dimension, max_km)


def fill_missing_metro_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated AQI of metro-hours without data, and of held-out hours to show the error."""
    return gap_filling.fill_missing_hours(Models(spark, base_dir).metro_hours)


def weekday_weekend_ozone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean ozone AQI on weekdays against weekends per metro."""
    m = Models(spark, base_dir)
    return metro_reports.weekday_weekend_ozone(
        metro_reports.metro_readings(m.clean_readings, m.site_dimension))


def metro_day_peak_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hour, site and reading that set each metro-day's worst AQI."""
    m = Models(spark, base_dir)
    return metro_reports.metro_day_peak_contributors(
        metro_reports.metro_readings(m.clean_readings, m.site_dimension), _days(m))


def metro_bad_air_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive hours with metro mean AQI above 90."""
    return intervals.metro_bad_air_episodes(Models(spark, base_dir).metro_hours)


def metro_exceedance_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of consecutive bad-air days per metro."""
    return intervals.metro_exceedance_streaks(_days(Models(spark, base_dir)))


def nearest_metro_for_unmapped_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest metro centroid for every site without a metro."""
    m = Models(spark, base_dir)
    return spatial.nearest_metro_for_unmapped_sites(m.site_dimension, m.metro_dimension)


def colocated_site_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of sites within 100 m of each other, linked transitively."""
    return spatial.colocated_site_groups(Models(spark, base_dir).site_dimension)


def map_bad_air_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily hours of bad air at every place near a monitor, to compare neighbourhoods and towns."""
    m = Models(spark, base_dir)
    return spatial.bad_air_map(site_reports.site_daily_aqi(m.clean_readings, m.site_dimension), m.site_dimension)


def site_level_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a site's level jumps against its neighbours, so that jumps don't pass for trends."""
    m = Models(spark, base_dir)
    return level_breaks.site_level_breaks(m.clean_readings, m.site_dimension)


# Raw-table profiles -------------------------------------------------------------------

def agency_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rows, sites and invalid rows of raw readings per agency."""
    return raw_profiles.agency_monthly_volume(Models(spark, base_dir).readings)


def approx_daily_distinct_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows and an approximate count of distinct sites per day."""
    return raw_profiles.approx_daily_distinct_sites(Models(spark, base_dir).readings)


def parameter_unit_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parameter and unit pair with volumes, value ranges and scoreability."""
    return raw_profiles.parameter_unit_catalog(Models(spark, base_dir).readings)


def duplicate_reading_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw reading keys with several rows: exact repeats against conflicting values."""
    return raw_profiles.duplicate_reading_keys(Models(spark, base_dir).readings)


def raw_fault_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each known kind of raw fault."""
    m = Models(spark, base_dir)
    return raw_profiles.raw_fault_profile(m.readings, m.site_snapshots)


def daily_cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how many raw readings survive each cleaning step."""
    m = Models(spark, base_dir)
    return raw_profiles.daily_cleaning_funnel(m.readings, m.clean_readings, m.site_dimension)


def mapping_vs_feed_msa(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mapping row against the feed's own metro of its site."""
    m = Models(spark, base_dir)
    return raw_profiles.mapping_vs_feed_msa(m.site_mapping, latest_complete_sites(m.clean_site_snapshots))


def clean_readings_check_failures(spark: SparkSession, base_dir: str,
                                  out_path: str | None = None) -> DataFrame:
    """Clean readings rows failing any declared check, written to a quarantine table."""
    m = Models(spark, base_dir)
    cols = ["id", "observed_at", "site_id", "parameter_name", "observed_value", "observed_aqi"]
    bad = quality.failing_rows(m.clean_readings, "clean_readings", quality.DECLARED_CHECKS, cols)
    from airpulse.plans.core import output_dir
    path = output_dir(spark, out_path, "clean_readings_quarantine", base_dir)
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("id", "check", "column_name", *cols[1:])
