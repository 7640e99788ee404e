"""The model chain against its DuckDB reference statements."""

import pytest
from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.operators import rollups
from airpulse.plans import core
from airpulse.plans.models import Models
from airpulse.plans.reference_sql import compose
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    ("score_readings_aqi", ["scored_readings"], lambda s, b: core.score_readings_aqi(s, b)),
    ("clean_readings", ["scored_readings"], lambda s, b: Models(s, b).clean_readings),
    ("clean_site_snapshots", [], lambda s, b: Models(s, b).clean_site_snapshots),
    ("site_dimension", ["clean_site_snapshots", "site_mapping"], lambda s, b: Models(s, b).site_dimension),
    ("metro_dimension", ["site_dimension"], lambda s, b: Models(s, b).metro_dimension),
    ("metro_hours", ["site_hours"], lambda s, b: Models(s, b).metro_hours),
    ("metro_bad_air_hours", ["metro_hours", "metro_dimension"], lambda s, b: Models(s, b).metro_bad_air_hours),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,reads,job", CASES, ids=[c[0] for c in CASES])
def test_against_reference(spark, scale, name, reads, job):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base, compose(name, reads)))


def test_reports_over_written_tables(spark, scratch):
    from airpulse.plans.core import build_site_dimension, build_metro_dimension, written_models
    base = data_dir("sf0.01")
    build_site_dimension(spark, base)
    build_metro_dimension(spark, base)
    m = written_models(spark, base)
    assert "site_dimension" in m._prebuilt and "metro_dimension" in m._prebuilt
    cols = ["msa_code", "observed_date", "mean_observed_aqi", "max_observed_aqi", "number_of_sites",
            "hours_mean_above_aqi_threshold", "hours_max_above_aqi_threshold"]
    from tests.compare import spark_rows
    assert spark_rows(m.metro_bad_air_hours, cols) == spark_rows(Models(spark, base).metro_bad_air_hours, cols)


def test_hours_of_a_site_lie_together(spark):
    """Made-up hours of two sites arriving in turn: a site's repeated record compresses only where its rows are neighbours."""
    clean = spark.range(600).selectExpr(
        "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, cast(id div 2 as int)) AS observed_at", "if(id % 2 = 0, 'a', 'b') AS site_id",
        "'OZONE' AS parameter_name", "'PPB' AS reporting_units", "1.0D AS observed_value", "1.0D AS observed_aqi", "'Agency' AS data_source_agency",
        "'Site' AS site_name", "cast(id as string) AS id").selectExpr("*", "to_date(observed_at) AS observed_date").coalesce(1)
    sites = spark.createDataFrame([("a",), ("b",)], "site_id string")
    for column in schemas.SITE_DATA_FIELDS:
        if column != "site_id":
            sites = sites.withColumn(column, F.lit(None).cast("string"))
    order = [r["site_id"] for r in rollups.site_hours(clean.repartition(1, "site_id"), F.broadcast(sites)).select("site_id", "observations").collect()]
    assert len(order) == 600
    assert sum(a != b for a, b in zip(order, order[1:])) == 1
