"""Top-1-per-group helpers that aggregate instead of windowing.

Picking one survivor per key with ``min(struct(...))`` runs as a hash aggregate with a
map-side partial step, so a key with very many copies is collapsed before the shuffle
instead of being sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last(c: Column, name: str) -> list[Column]:
    """Sort fields for ``min``: ascending, NULLs last."""
    return [c.isNull().alias(f"{name}__null"), c.alias(f"{name}__v")]


def desc_nulls_last_num(c: Column, name: str) -> list[Column]:
    """Sort fields for ``min``: numeric descending, NULLs last."""
    return [c.isNull().alias(f"{name}__null"), (-c).alias(f"{name}__v")]


def pick_first(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` struct.

    ``order`` is a list of aliased sort columns (see the helpers above); ties on all of
    them are broken by the payload values themselves, so the pick is deterministic.
    """
    packed = F.struct(*order, *[F.col(c).alias(c) for c in payload]).alias("_pick")
    out = df.groupBy(*keys).agg(F.min(packed).alias("_pick"))
    return out.select(*keys, *[F.col("_pick").getField(c).alias(c) for c in payload])
