"""Incremental maintenance: merges keep earlier days, reruns change nothing, a backfill
equals a full build, and the history merge equals a full history build."""

import datetime

import pytest
from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.operators import history
from airpulse.plans import incremental
from airpulse.plans.models import Models
from airpulse.sources import tables
from tests.compare import spark_rows
from tests.conftest import data_dir


def _same(a, b):
    cols = schemas.CLEAN_READINGS_COLUMNS
    assert spark_rows(a, cols) == spark_rows(b, cols)


def test_mid_month_increments_lose_nothing(spark, scratch):
    raw = tables.readings(spark, data_dir("sf0.001"))
    day = F.to_date("observed_at")
    target = f"{scratch}/clean"
    first = raw.where((day >= "2024-01-16") & (day <= "2024-01-20"))
    second = raw.where((day >= "2024-01-16") & (day <= "2024-01-25"))
    incremental.refresh_clean_readings(spark, target, first)
    incremental.refresh_clean_readings(spark, target, second)
    out = incremental.refresh_clean_readings(spark, target, second)
    _same(out, Models(spark, readings=second).clean_readings)
    assert out.select("observed_date").distinct().count() == 10


def test_backfill_equals_full_build_and_resumes(spark, scratch):
    raw = tables.readings(spark, data_dir("sf0.001"))
    out = incremental.backfill_clean_readings(spark, raw, scratch)
    _same(out, Models(spark, readings=raw).clean_readings)
    again = incremental.backfill_clean_readings(spark, raw, scratch)
    _same(again, out)


def test_restate_picks_up_late_rows(spark, scratch):
    raw = tables.readings(spark, data_dir("sf0.001"))
    target = f"{scratch}/clean"
    incremental.refresh_clean_readings(spark, target, raw)
    # A made-up late re-send for an hour already in the table, with a larger value.
    late = raw.where(F.col("parameter_name") == "OZONE").where(F.col("value") >= 0).limit(1) \
        .withColumn("value", F.lit(999.0))
    source = raw.unionByName(late)
    mark_day = raw.agg(F.max(F.to_date("observed_at"))).first()[0]
    ignored = incremental.refresh_clean_readings(spark, target, source)
    assert ignored.where(F.col("observed_value") == 999.0).count() == 0
    since = str(late.first().observed_at.date())
    out = incremental.restate_clean_readings_since(spark, target, source, since)
    full = Models(spark, readings=source).clean_readings
    _same(out.where(F.col("observed_date") >= since), full.where(F.col("observed_date") >= since))
    _same(out.where(F.col("observed_date") < since), full.where(F.col("observed_date") < since))
    assert mark_day >= datetime.date.fromisoformat(since)


def test_history_merge_equals_full_build(spark):
    clean = Models(spark, data_dir("sf0.01")).clean_site_snapshots
    cut = clean.agg(F.date_from_unix_date(
        ((F.min(F.unix_date("observed_date")) + F.max(F.unix_date("observed_date"))) / 2).cast("int"))).first()[0]
    first = history.build_history(clean.where(F.col("observed_date") <= cut))
    merged = history.merge_history(first, clean)
    full = history.build_history(clean)
    cols = history.HISTORY_COLUMNS
    assert spark_rows(merged, cols) == spark_rows(full, cols)
    # Versions of a site do not overlap and only the last is current.
    bad = full.groupBy("site_id").agg(F.count_if("is_current").alias("c")).where("c != 1").count()
    assert bad == 0


def test_full_build_replaces_stale_months(spark, scratch):
    import glob

    from airpulse.plans import core
    out = f"{scratch}/clean"
    core.build_clean_readings(spark, data_dir("sf0.001"), out_path=out)
    # A made-up stale month left by an earlier build must not survive a full rebuild.
    stale = spark.read.parquet(out).limit(3).withColumn("observed_month", F.lit("2019-01-01").cast("date"))
    stale.write.mode("append").partitionBy("observed_month").parquet(out)
    assert glob.glob(f"{out}/observed_month=2019-01-01")
    got = core.build_clean_readings(spark, data_dir("sf0.001"), out_path=out)
    assert not glob.glob(f"{out}/observed_month=2019-01-01")
    _same(got, Models(spark, data_dir("sf0.001")).clean_readings)


def test_site_snapshot_refresh_adds_landed_days(spark, scratch):
    from airpulse.sinks.tables import replace_table
    from airpulse.sources import feeds
    base = data_dir("sf0.01")
    raw = tables.site_snapshots(spark, base)
    landed = feeds.site_rows(tables.landing_files(spark, base)).select(*schemas.SITE_SNAPSHOTS_COLUMNS)
    source = raw.unionByName(landed)
    target = f"{scratch}/sites"
    replace_table(Models(spark, readings=None, site_snapshots=raw).clean_site_snapshots, target,
                  "observed_date", incremental.SITES_CLUSTER)
    out = incremental.refresh_clean_site_snapshots(spark, target, source)
    want = Models(spark, site_snapshots=source).clean_site_snapshots
    cols = schemas.CLEAN_SITES_COLUMNS
    assert spark_rows(out, cols) == spark_rows(want, cols)
    again = incremental.refresh_clean_site_snapshots(spark, target, source)
    assert spark_rows(again, cols) == spark_rows(want, cols)


def test_history_accepts_any_late_day(spark):
    clean = Models(spark, data_dir("sf0.001")).clean_site_snapshots
    full = spark_rows(history.build_history(clean), history.HISTORY_COLUMNS)
    for (day,) in clean.select("observed_date").distinct().orderBy("observed_date").limit(4).collect():
        without = history.build_history(clean.where(F.col("observed_date") != F.lit(day)))
        assert spark_rows(history.merge_history(without, clean), history.HISTORY_COLUMNS) == full


def test_empty_increment_changes_nothing(spark, scratch):
    raw = tables.readings(spark, data_dir("sf0.001"))
    target = f"{scratch}/clean"
    before = incremental.refresh_clean_readings(spark, target, raw).collect()
    # A made-up hour in which every value is the sentinel for "no value".
    invalid = raw.where("parameter_name = 'OZONE'").limit(5).withColumns(
        {"observed_at": F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"), "value": F.lit(-999.0)})
    after = incremental.refresh_clean_readings(spark, target, raw.unionByName(invalid))
    assert sorted(map(str, after.collect())) == sorted(map(str, before))


def test_merge_cut_short_is_completed(spark, scratch, monkeypatch):
    from airpulse.sinks import tables as sink
    raw = tables.readings(spark, data_dir("sf0.001"))
    target, middle = f"{scratch}/clean", "2024-01-20"
    incremental.refresh_clean_readings(spark, target, raw.where(F.to_date("observed_at") <= middle))

    def stop(*_):
        raise RuntimeError("stopped before the swap")
    with monkeypatch.context() as patch:
        patch.setattr(sink, "_swap_in", stop)
        try:
            incremental.refresh_clean_readings(spark, target, raw)
        except RuntimeError:
            pass
    # What was staged is swapped in first; nothing is left to load.
    assert str(incremental.high_water_mark(spark, target, "observed_at")) == str(raw.agg(F.max("observed_at")).first()[0])
    _same(incremental.refresh_clean_readings(spark, target, raw), Models(spark, readings=raw).clean_readings)


def test_target_scan_lists_its_partitions(spark, scratch):
    import datetime
    from airpulse.sinks.tables import in_partitions
    target = f"{scratch}/clean"
    incremental.refresh_clean_readings(spark, target, tables.readings(spark, data_dir("sf0.001")))
    rows = in_partitions(spark.read.parquet(target), "observed_month", [datetime.date(2024, 1, 1)])
    assert "2024-01-01" in str(rows._jdf.queryExecution().executedPlan()).split("PartitionFilters")[1]


def _build(spark, base, out, readings):
    """Clean readings, site hours and metro days of ``readings``, refreshed below ``out``."""
    m = Models(spark, base)
    clean = incremental.refresh_clean_readings(spark, f"{out}/clean_readings", readings)
    facts = incremental.refresh_site_hours(spark, f"{out}/site_hours", clean, m.site_dimension)
    return facts, incremental.refresh_metro_days(spark, f"{out}/metro_days", facts, m.metro_dimension)


def _same_models(spark, base, readings, facts, days):
    want = Models(spark, base, readings=readings)
    assert spark_rows(facts, schemas.SITE_HOURS_COLUMNS) == spark_rows(want.site_hours, schemas.SITE_HOURS_COLUMNS)
    assert spark_rows(days, schemas.METRO_DAYS_COLUMNS) == spark_rows(want.metro_days, schemas.METRO_DAYS_COLUMNS)


def test_refreshed_facts_and_mart_equal_full_builds(spark, scratch):
    base = data_dir("sf0.001")
    raw = tables.readings(spark, base).where("observed_at >= '2024-01-25'")
    # The first run stops in the middle of a day, the second adds the rest of it and a new month.
    _build(spark, base, scratch, raw.where("observed_at < '2024-01-30 11:00:00'"))
    late = raw.where("observed_at < '2024-02-04'")
    _same_models(spark, base, late, *_build(spark, base, scratch, late))
    _same_models(spark, base, late, *_build(spark, base, scratch, late))


def test_late_days_reach_the_mart(spark, scratch):
    base = data_dir("sf0.001")
    m = Models(spark, base)
    raw = tables.readings(spark, base).where("observed_at >= '2024-01-28' AND observed_at < '2024-02-05'")
    held_back = raw.where("observed_at >= '2024-01-31' AND observed_at < '2024-02-02'")
    _build(spark, base, scratch, raw.exceptAll(held_back))
    changes = incremental.repair_late_days(spark, scratch, raw, held_back, m.site_dimension, m.metro_dimension)
    assert {str(r.observed_date) for r in changes.collect()} == {"2024-01-31", "2024-02-01"}
    assert changes.where("old_mean_aqi IS NOT NULL").count() == 0 < changes.where("new_max_aqi IS NOT NULL").count()
    facts, days = (spark.read.parquet(f"{scratch}/{t}") for t in ("site_hours", "metro_days"))
    _same_models(spark, base, raw, facts, days)


def test_restated_month_without_rows_ends_empty(spark, scratch):
    raw = tables.readings(spark, data_dir("sf0.001"))
    target = f"{scratch}/clean"
    incremental.refresh_clean_readings(spark, target, raw)
    left = raw.where("observed_at < '2024-02-10'")
    _same(incremental.restate_clean_readings_since(spark, target, left, "2024-02-10"), Models(spark, readings=left).clean_readings)
    assert str(incremental.high_water_mark(spark, target, "observed_at")).startswith("2024-02-09")


def test_drift_names_missing_extra_and_changed_keys(spark):
    full = Models(spark, data_dir("sf0.001")).clean_readings.where("observed_date = '2024-01-20' AND parameter_name = 'OZONE'")
    rows = full.orderBy("observed_at", "site_id").limit(4).collect()
    # Made-up drift: the first key is gone, the second has another value, the last exists only here.
    changed = rows[1].asDict() | {"observed_value": 1234.5}
    extra = rows[3].asDict() | {"site_id": None}
    ours = spark.createDataFrame([tuple(r[c] for c in full.columns) for r in (changed, rows[2], rows[3], extra)], full.schema)
    got = {(r.kind, r.site_id, r.observed_at, r.a_value, r.b_value)
           for r in incremental.drift_report(ours, spark.createDataFrame(rows, full.schema)).collect()}
    assert got == {("missing", rows[0].site_id, rows[0].observed_at, None, rows[0].observed_value),
                   ("changed", rows[1].site_id, rows[1].observed_at, 1234.5, rows[1].observed_value),
                   ("extra", None, rows[3].observed_at, rows[3].observed_value, None)}


def _stop_in_swap(monkeypatch, run):
    """Run a job that stops when it would swap its staged partitions in."""
    from airpulse.sinks import tables as sink

    def stop(*_):
        raise RuntimeError("stopped before the swap")
    with monkeypatch.context() as patch:
        patch.setattr(sink, "_swap_in", stop)
        with pytest.raises(RuntimeError):
            run()


def test_full_build_voids_a_stopped_merge(spark, scratch, monkeypatch):
    from airpulse.sinks.tables import replace_table
    raw = tables.readings(spark, data_dir("sf0.001")).where("observed_at < '2024-01-10'")
    target = f"{scratch}/clean"
    incremental.refresh_clean_readings(spark, target, raw.where("observed_at < '2024-01-05'"))
    _stop_in_swap(monkeypatch, lambda: incremental.refresh_clean_readings(spark, target, raw))
    # The rebuild has other values, made up here; the stopped merge must not bring the old ones back.
    rebuilt = Models(spark, readings=raw.withColumn("value", F.col("value") + 50)).clean_readings
    replace_table(rebuilt, target, "observed_at", incremental.READINGS_CLUSTER)
    _same(incremental.refresh_clean_readings(spark, target, raw.limit(0)), rebuilt)


def test_stopped_full_build_is_completed(spark, scratch, monkeypatch):
    from airpulse.sinks.tables import replace_table
    raw = tables.readings(spark, data_dir("sf0.001")).where("observed_at < '2024-01-10'")
    target = f"{scratch}/clean"
    old = Models(spark, readings=raw.where("observed_at < '2024-01-05'")).clean_readings
    replace_table(old, target, "observed_at", incremental.READINGS_CLUSTER)
    full = Models(spark, readings=raw).clean_readings
    _stop_in_swap(monkeypatch, lambda: replace_table(full, target, "observed_at", incremental.READINGS_CLUSTER))
    _same(spark.read.parquet(target), old)
    _same(incremental.refresh_clean_readings(spark, target, raw), full)


def test_first_runs_without_rows_leave_empty_tables(spark, scratch):
    base = data_dir("sf0.001")
    raw, sites = tables.readings(spark, base), tables.site_snapshots(spark, base)
    m = Models(spark, base)
    for _ in range(2):
        clean = incremental.refresh_clean_readings(spark, f"{scratch}/clean", raw.limit(0))
        facts = incremental.refresh_site_hours(spark, f"{scratch}/hours", clean, m.site_dimension)
        days = incremental.refresh_metro_days(spark, f"{scratch}/days", facts, m.metro_dimension)
        snapshots = incremental.refresh_clean_site_snapshots(spark, f"{scratch}/sites", sites.limit(0))
        backfilled = incremental.backfill_clean_readings(spark, raw.limit(0), f"{scratch}/backfill")
        assert [t.count() for t in (clean, facts, days, snapshots, backfilled)] == [0] * 5
    later = raw.where("observed_at < '2024-01-02'")
    _same(incremental.refresh_clean_readings(spark, f"{scratch}/clean", later), Models(spark, readings=later).clean_readings)
