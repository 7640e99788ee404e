"""Air Quality Index scoring of raw concentrations.

Each pollutant maps its concentration onto the AQI with a piecewise-linear curve that
starts at (0, 0) and runs through the breakpoints below. Values above the last
breakpoint score 500. Everything is built from ``when`` chains, so scoring stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AQI breakpoints per pollutant: (concentration upper bound, AQI at that bound),
# with the unit each curve expects.
OZONE_PPB_BREAKPOINTS = [(54.0, 50.0), (70.0, 100.0), (85.0, 150.0), (105.0, 200.0),
                         (200.0, 300.0), (400.0, 500.0)]
PM25_UGM3_BREAKPOINTS = [(12.0, 50.0), (35.4, 100.0), (55.4, 150.0), (150.4, 200.0),
                         (250.4, 300.0), (500.4, 500.0)]
PM10_UGM3_BREAKPOINTS = [(54.0, 50.0), (154.0, 100.0), (254.0, 150.0), (354.0, 200.0),
                         (424.0, 300.0), (604.0, 500.0)]

# parameter name -> (unit, breakpoints); names and units are matched exactly.
CURVES = {
    "OZONE": ("PPB", OZONE_PPB_BREAKPOINTS),
    "PM2.5": ("UG/M3", PM25_UGM3_BREAKPOINTS),
    "PM10": ("UG/M3", PM10_UGM3_BREAKPOINTS),
}

MAX_AQI = 500.0


def clean_value(value: Column) -> Column:
    """NaN becomes NULL, so that it never passes a ``>= 0`` test."""
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def piecewise_scale(value: Column, breakpoints) -> Column:
    """Score ``value`` on the curve from (0, 0) through ``breakpoints``.

    The first segment whose upper bound is >= value is used, computed as
    ``round((y1 - y0) / (x1 - x0) * (v - x0) + y0)`` in doubles, halves away from zero.
    Above the last bound the score is 500. NULL stays NULL.
    """
    x0, y0 = 0.0, 0.0
    expr = None
    for x1, y1 in breakpoints:
        slope = (y1 - y0) / (x1 - x0)
        seg = F.round(F.lit(slope) * (value - F.lit(x0)) + F.lit(y0), 0)
        cond = value <= F.lit(x1)
        expr = F.when(cond, seg) if expr is None else expr.when(cond, seg)
        x0, y0 = x1, y1
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(
        expr.otherwise(F.lit(MAX_AQI)))


def score_aqi(parameter_name: Column, reporting_units: Column, value: Column) -> Column:
    """AQI of one reading; NULL for a NULL, NaN or negative value, an unscored parameter,
    or a non-NULL unit other than the curve's own (a NULL unit is scored)."""
    v = clean_value(value)
    expr = None
    for name, (unit, bps) in CURVES.items():
        cond = (parameter_name == F.lit(name)) & (
            reporting_units.isNull() | (reporting_units == F.lit(unit)))
        scored = piecewise_scale(v, bps)
        expr = F.when(cond, scored) if expr is None else expr.when(cond, scored)
    return F.when(v.isNull() | (v < 0), F.lit(None).cast("double")).otherwise(
        expr.otherwise(F.lit(None).cast("double")))


def is_scored_pair(parameter_name: Column, reporting_units: Column) -> Column:
    """True when a (parameter, unit) pair can be scored."""
    expr = F.lit(False)
    for name, (unit, _) in CURVES.items():
        expr = expr | ((parameter_name == F.lit(name)) & (
            reporting_units.isNull() | (reporting_units == F.lit(unit))))
    return F.coalesce(expr, F.lit(False))


def is_pollutant(parameter_name: Column) -> Column:
    return parameter_name.isin(list(CURVES))
