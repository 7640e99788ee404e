"""Estimates of a metro area's mean AQI for hours without data.

Missing hours would otherwise pass for clean air in counts of bad-air hours.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse.functions.time import HOUR_MICROS, epoch_micros, from_epoch_micros
from airpulse.sinks.staged import stage

FOLDS = 7                       # every seventh hour is held out to measure the error
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
FADE_HOURS = 12.0               # distance at which a neighbouring hour counts half


def _traits(hours: DataFrame, usable: Column) -> DataFrame:
    """Add what the usable hours say about every hour of a metro.

    ``level`` is the metro's median; ``near`` and ``daily`` are how far the neighbouring hours and
    the same hour of other days lie above it.
    """
    value, at = F.when(usable, F.col("actual")), F.when(usable & F.col("actual").isNotNull(), F.col("hour"))
    metro = Window.partitionBy("msa_code")
    before = metro.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    after = metro.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    seen = hours.select(
        "*", F.coalesce(F.median(value).over(metro), F.lit(0.0)).alias("level"),
        F.median(value).over(Window.partitionBy("msa_code", F.pmod("hour", F.lit(24)))).alias("same_hour"),
        F.last(value, ignorenulls=True).over(before).alias("v0"), F.last(at, ignorenulls=True).over(before).alias("h0"),
        F.last(value, ignorenulls=True).over(after).alias("v1"), F.last(at, ignorenulls=True).over(after).alias("h1"))
    between = F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("hour") - F.col("h0")) / (F.col("h1") - F.col("h0"))
    away = F.least(F.col("hour") - F.col("h0"), F.col("h1") - F.col("hour")) - 1
    near = (F.coalesce(between, "v0", "v1") - F.col("level")) * F.pow(F.lit(0.5), away / F.lit(FADE_HOURS))
    return seen.select(*hours.columns, "level", F.coalesce(near, F.lit(0.0)).alias("near"),
                       F.coalesce(F.col("same_hour") - F.col("level"), F.lit(0.0)).alias("daily"))


def _estimate(near: float, daily: float) -> Column:
    value = F.col("level") + F.lit(near) * F.col("near") + F.lit(daily) * F.col("daily")
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(500.0))


def _best_weights(hours: DataFrame) -> tuple[float, float]:
    """The weights of ``near`` and ``daily`` with the least error on one more fold of hours.

    They stay 0, which leaves the metro's median, unless the gain is clearly more than chance.
    """
    fold = F.pmod("hour", F.lit(FOLDS))
    tried = _traits(hours, ~fold.isin(0, FOLDS // 2)).where((fold == FOLDS // 2) & F.col("actual").isNotNull())
    pairs = list(product(WEIGHTS, WEIGHTS))
    gains = [F.abs(_estimate(0.0, 0.0) - F.col("actual")) - F.abs(_estimate(*pair) - F.col("actual")) for pair in pairs]
    found = tried.agg(F.count(F.lit(1)), *[f(gain) for gain in gains for f in (F.avg, F.stddev)]).first()
    clear = [(found[2 * i + 1], pair) for i, pair in enumerate(pairs)
             if found[0] > 1 and found[2 * i + 1] > 3 * found[2 * i + 2] / found[0] ** 0.5]
    return max(clear)[1] if clear else (0.0, 0.0)


def fill_missing_hours(metro_hours: DataFrame) -> DataFrame:
    """Estimate each metro's mean AQI for its missing hours, and for held-out hours as a test.

    An hour is missing if it lies between the metro's first and last known whole hour and has no
    mean AQI. Every seventh hour, the same ones in all metros, is held out: no reading of it is
    used, so ``actual`` against ``estimate`` shows the error to expect. Estimates start from the
    metro's median and lean towards neighbouring hours and the same hour of other days as far as
    that lowered the error on known hours.

    Returns ``msa_code`` (NULL is one metro), ``observed_at``, ``kind`` ('missing' or 'held_out'),
    ``actual`` (NULL if missing) and ``estimate`` from 0 to 500.
    """
    micros = epoch_micros(F.col("observed_at"))
    known = stage(metro_hours.where(F.col("mean_observed_aqi").isNotNull() & (micros % HOUR_MICROS == 0)).select(
        "msa_code", F.floor(micros / HOUR_MICROS).alias("hour"), F.col("mean_observed_aqi").alias("actual")), "known-metro-hours")
    every = known.groupBy("msa_code").agg(F.min("hour").alias("first"), F.max("hour").alias("last")).select(
        "msa_code", F.explode(F.sequence("first", "last")).alias("hour"), F.lit(None).cast("double").alias("actual"))
    hours = stage(every.unionByName(known).groupBy("msa_code", "hour").agg(F.max("actual").alias("actual")), "metro-hours")
    held_out = F.pmod("hour", F.lit(FOLDS)) == 0
    return _traits(hours, ~held_out).where(held_out | F.col("actual").isNull()).select(
        "msa_code", from_epoch_micros(F.col("hour") * HOUR_MICROS).alias("observed_at"),
        F.when(F.col("actual").isNull(), "missing").otherwise("held_out").alias("kind"), "actual",
        _estimate(*_best_weights(hours)).alias("estimate"))
