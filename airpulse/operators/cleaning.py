"""Cleaning the raw tables into the clean readings and clean site snapshot tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.functions.keys import date_key_text, surrogate_key, timestamp_key_text
from airpulse.functions.scoring import clean_value, score_aqi
from airpulse.functions.text import safe_double, strip_unicode_space
from airpulse.operators.ordering import asc_nulls_last, desc_nulls_last_num, pick_first

READING_KEY = ["observed_at", "site_id", "parameter_name"]
SITE_KEY = ["observed_date", "site_id", "parameter_name"]


def is_valid_reading(value: Column, parameter_name: Column) -> Column:
    """A reading is kept when its value is >= 0 (NaN counting as NULL) or it is TEMP."""
    v = clean_value(value)
    return F.coalesce(v >= 0, F.lit(False)) | F.coalesce(parameter_name == "TEMP", F.lit(False))


def valid_readings(raw: DataFrame) -> DataFrame:
    """Raw readings that pass the validity filter, with NaN values turned into NULL."""
    return (raw.where(is_valid_reading(F.col("value"), F.col("parameter_name")))
            .withColumn("value", clean_value(F.col("value"))))


def survivor_order() -> list[Column]:
    """Survivor rule among repeats of a key: greatest value, then smallest units, site
    name and agency, NULLs last in each."""
    return (desc_nulls_last_num(F.col("value"), "value")
            + asc_nulls_last(F.col("reporting_units"), "units")
            + asc_nulls_last(F.col("site_name"), "name")
            + asc_nulls_last(F.col("data_source_agency"), "agency"))


def dedupe_readings(valid: DataFrame, keys: list[str] = READING_KEY) -> DataFrame:
    """One survivor per (observed_at, site_id, parameter_name); NULL site_id is one key.

    ``keys`` may name the day or month of observed_at besides. The value and its units are picked apart
    from the names: reports that read no names then move none."""
    order = survivor_order()
    picked = valid.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_pick"), F.min(F.struct(*order[:4])).alias("_reading"))
    return picked.select(
        *keys, F.col("_pick.name__v").alias("site_name"), F.col("_reading.units__v").alias("reporting_units"),
        (-F.col("_reading.value__v")).alias("value"), F.col("_pick.agency__v").alias("data_source_agency"))


def finished_columns(day: Column) -> list[Column]:
    """The clean table's columns, among them the id, the ``day`` and the AQI, from deduplicated readings."""
    return [
        surrogate_key(timestamp_key_text(F.col("observed_at")), F.col("site_id"),
                      F.col("parameter_name")).alias("id"),
        F.col("observed_at"),
        day.alias("observed_date"),
        "site_id", "site_name", "data_source_agency", "parameter_name", "reporting_units",
        F.col("value").alias("observed_value"),
        score_aqi(F.col("parameter_name"), F.col("reporting_units"), F.col("value"))
        .alias("observed_aqi"),
    ]


def finish_clean_readings(deduped: DataFrame) -> DataFrame:
    """Add the id, the day and the AQI, in the clean table's column order."""
    return deduped.select(*finished_columns(F.to_date("observed_at")))


def clean_readings(raw: DataFrame, deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Valid, unique, scored readings (filter first, so an invalid copy never hides a
    valid one).

    The valid readings move once, before repeats are dropped: to their site's day, where hourly and
    daily figures of a site need no further move, or as ``deal`` says, which may add their month."""
    valid = valid_readings(raw).select(
        *READING_KEY, "site_name", "reporting_units", "value", "data_source_agency", F.to_date("observed_at").alias("observed_date"))
    dealt = deal(valid) if deal else valid.repartition("site_id", "observed_date")
    added = [c for c in dealt.columns if c not in valid.columns]
    clean = dedupe_readings(dealt, [*added, "site_id", "parameter_name", "observed_date", "observed_at"])
    return clean.select(*added, *finished_columns(F.col("observed_date")))


def score_readings(raw: DataFrame) -> DataFrame:
    """Every raw reading with its AQI; repeats and invalid rows kept, values as read."""
    return raw.select("observed_at", "site_id", "parameter_name", "reporting_units", "value",
                      score_aqi(F.col("parameter_name"), F.col("reporting_units"),
                                F.col("value")).alias("observed_aqi"))


def dedupe_site_snapshots(raw: DataFrame) -> DataFrame:
    """One row per (observed_date, site_id, parameter_name): the smallest by the raw
    columns in feed order, NULLs last."""
    payload = [c for c in schemas.SITE_FEED_COLUMNS if c not in ("site_id", "parameter_name")]
    order = []
    for c in schemas.SITE_FEED_COLUMNS:
        order += asc_nulls_last(F.col(c), c)
    return pick_first(raw.repartition("site_id", "observed_date"), SITE_KEY, order, payload)


def finish_clean_site_snapshots(deduped: DataFrame) -> DataFrame:
    return deduped.select(
        surrogate_key(date_key_text(F.col("observed_date")), F.col("site_id"),
                      F.col("parameter_name")).alias("id"),
        "observed_date", "parameter_name", "site_id", "site_name", "data_source_id",
        "data_source_agency", "latitude", "longitude",
        safe_double(F.col("elevation")).alias("elevation"),
        "epa_region",
        F.coalesce(F.col("country_code"),
                   F.when(F.col("data_source_id") == "MOE", F.lit("JP"))).alias("country_code"),
        "msa_code",
        strip_unicode_space(F.col("msa_name")).alias("msa_name"),
        "state_code", "state_name", "county_code", "county_name",
    )


def clean_site_snapshots(raw: DataFrame) -> DataFrame:
    """Unique, typed daily site rows with the country default and trimmed metro name."""
    return finish_clean_site_snapshots(dedupe_site_snapshots(raw))


def site_mapping(seed: DataFrame) -> DataFrame:
    """The hand-kept site-to-metro mapping, values unchanged."""
    return seed.select(*[F.col(c).cast("string").alias(c) for c in schemas.SEED_COLUMNS])
