"""Column lists and schemas of the raw and model tables."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("longitude", T.DoubleType()),
                      T.StructField("latitude", T.DoubleType())])

READINGS_COLUMNS = ["observed_at", "site_id", "site_name", "gmt_offset", "parameter_name",
                    "reporting_units", "value", "data_source_agency"]

READINGS_SCHEMA = T.StructType([
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("gmt_offset", T.DoubleType()),
    T.StructField("parameter_name", T.StringType()),
    T.StructField("reporting_units", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("data_source_agency", T.StringType()),
])

# Site file fields in feed order (the snapshot day is added from the file's date).
SITE_FEED_COLUMNS = ["site_id", "parameter_name", "site_code", "site_name", "status",
                     "data_source_id", "data_source_agency", "epa_region", "latitude",
                     "longitude", "elevation", "gmt_offset", "country_code", "blank1",
                     "blank2", "msa_code", "msa_name", "state_code", "state_name",
                     "county_code", "county_name"]
SITE_DOUBLE_COLUMNS = {"latitude", "longitude", "gmt_offset"}
SITE_SNAPSHOTS_COLUMNS = SITE_FEED_COLUMNS + ["observed_date"]

SITE_SNAPSHOTS_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in SITE_DOUBLE_COLUMNS else T.StringType())
     for c in SITE_FEED_COLUMNS] + [T.StructField("observed_date", T.DateType())])

SEED_COLUMNS = ["site_id", "msa_code", "msa_name"]
SEED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SEED_COLUMNS])

LANDING_COLUMNS = ["file_id", "path", "modified_at", "length", "content"]
LANDING_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

RAW_COLUMNS = {
    "readings": READINGS_COLUMNS,
    "site_snapshots": SITE_SNAPSHOTS_COLUMNS,
    "site_msa_seed": SEED_COLUMNS,
    "landing_files": LANDING_COLUMNS,
}

CLEAN_READINGS_COLUMNS = ["id", "observed_at", "observed_date", "site_id", "site_name",
                          "data_source_agency", "parameter_name", "reporting_units",
                          "observed_value", "observed_aqi"]

CLEAN_READINGS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("observed_date", T.DateType()), T.StructField("site_id", T.StringType()),
    T.StructField("site_name", T.StringType()), T.StructField("data_source_agency", T.StringType()),
    T.StructField("parameter_name", T.StringType()), T.StructField("reporting_units", T.StringType()),
    T.StructField("observed_value", T.DoubleType()), T.StructField("observed_aqi", T.DoubleType())])

CLEAN_SITES_COLUMNS = ["id", "observed_date", "parameter_name", "site_id", "site_name",
                       "data_source_id", "data_source_agency", "latitude", "longitude",
                       "elevation", "epa_region", "country_code", "msa_code", "msa_name",
                       "state_code", "state_name", "county_code", "county_name"]

SITE_DIMENSION_COLUMNS = ["site_id", "last_observed_date", "site_name", "data_source_id",
                          "data_source_agency", "geo", "elevation", "epa_region",
                          "country_code", "msa_code", "msa_name", "state_code", "state_name",
                          "county_code", "county_name", "geohash"]

METRO_DIMENSION_COLUMNS = ["msa_code", "msa_name", "msa_centroid", "msa_centroid_geohash",
                           "msa_elevation"]

# Attributes nested into each site-hour fact.
SITE_DATA_FIELDS = ["site_id", "site_name", "data_source_agency", "geo", "elevation",
                    "epa_region", "country_code", "msa_code", "msa_name", "state_code",
                    "state_name", "county_code", "county_name"]

OBSERVATION_FIELDS = ["site_id", "observed_at", "parameter_name", "reporting_units",
                      "observed_value", "observed_aqi"]

SITE_HOURS_COLUMNS = ["id", "observed_at", "observed_date", "site_id", "site_data",
                      "observations", "observed_aqi"]

METRO_DAYS_COLUMNS = ["id", "msa_code", "observed_date", "mean_observed_aqi",
                      "max_observed_aqi", "hourly_observed_aqis", "number_of_sites", "sites",
                      "observations", "hours_mean_above_aqi_threshold",
                      "hours_max_above_aqi_threshold", "msa_name", "msa_centroid",
                      "msa_centroid_geohash", "msa_elevation"]
