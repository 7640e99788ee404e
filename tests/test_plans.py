"""Plan properties: no Python in the model chain, pushed filters, order and time-zone
independence."""

import pytest
from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.plans.models import Models
from airpulse.sources import tables
from tests.compare import spark_rows
from tests.conftest import data_dir

MODELS = ["clean_readings", "clean_site_snapshots", "site_dimension", "metro_dimension",
          "site_hours", "metro_hours", "metro_bad_air_hours", "metro_days"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_model_chain_runs_without_python(spark, name):
    plan = _plan(getattr(Models(spark, data_dir("sf0.001")), name))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, (name, marker)


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(Models(spark, data_dir("sf0.001")).metro_bad_air_hours)
    scans = [ln[ln.index("FileScan"):] for ln in plan.splitlines() if "FileScan parquet" in ln]
    readings_scan = [sc for sc in scans if "value#" in sc and "observed_at#" in sc]
    assert readings_scan
    for sc in readings_scan:
        columns = sc[sc.index("[") + 1:sc.index("]")]
        assert "gmt_offset" not in columns
        assert "DataFilters: [" in sc and "isnan(value" in sc


def test_increment_mark_reaches_the_scan(spark, scratch):
    from airpulse.plans import incremental
    raw = tables.readings(spark, data_dir("sf0.001"))
    target = f"{scratch}/clean"
    incremental.refresh_clean_readings(spark, target, raw.where(F.col("observed_at") < "2024-02-01"))
    mark = incremental.high_water_mark(spark, target, "observed_at")
    selected = raw.where(F.col("observed_at") > F.lit(mark))
    assert "GreaterThan(observed_at" in _plan(selected)


def test_output_ignores_input_order(spark):
    raw = tables.readings(spark, data_dir("odd"))
    shuffled = raw.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(3))
    cols = schemas.CLEAN_READINGS_COLUMNS
    assert spark_rows(Models(spark, readings=shuffled).clean_readings, cols) == \
        spark_rows(Models(spark, readings=raw).clean_readings, cols)


def test_results_do_not_depend_on_session_zone(spark):
    base = data_dir("sf0.01")
    cols = ["msa_code", "observed_date", "mean_observed_aqi", "max_observed_aqi", "number_of_sites",
            "hours_mean_above_aqi_threshold", "hours_max_above_aqi_threshold"]
    utc = spark_rows(Models(spark, base).metro_bad_air_hours, cols)
    ids_utc = spark_rows(Models(spark, base).clean_readings, ["id", "observed_date"])
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        denver = spark_rows(Models(spark, base).metro_bad_air_hours, cols)
        ids_denver = spark_rows(Models(spark, base).clean_readings, ["id", "observed_date"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == denver
    assert ids_utc == ids_denver


def test_readings_move_once_up_to_site_hours(spark):
    hours = Models(spark, data_dir("sf0.001")).clean_readings.groupBy("observed_at", "observed_date", "site_id").agg(
        F.max("observed_aqi"))
    plan = _plan(hours)
    assert plan.count("Exchange ") == 1
    assert "site_name" not in plan[plan.index("Exchange "):]


def test_new_hours_leave_written_files_alone(spark, scratch):
    from airpulse.plans import incremental
    raw, target = tables.readings(spark, data_dir("sf0.001")), f"{scratch}/clean"
    first = incremental.refresh_clean_readings(spark, target, raw.where(F.to_date("observed_at") < "2024-03-20"))
    written = set(first.inputFiles())
    assert written < set(incremental.refresh_clean_readings(spark, target, raw).inputFiles())
