"""Stable row identifiers: the hex MD5 of the natural key fields joined by '-'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_key_text(ts: Column) -> Column:
    """A wall-clock timestamp as 'YYYY-MM-DD HH:MM:SS+00'.

    A plain cast of ``timestamp_ntz`` does not go through the session time zone, so the
    text (and the id) is the same whatever zone the session runs in.
    """
    return F.concat(ts.cast("timestamp_ntz").cast("string"), F.lit("+00"))


def date_key_text(d: Column) -> Column:
    return d.cast("string")


def surrogate_key(*fields: Column) -> Column:
    """Lower-case hex MD5 of the fields as text, joined by '-', NULL as ''."""
    parts = [F.coalesce(f.cast("string"), F.lit("")) for f in fields]
    return F.md5(F.concat_ws("-", *parts))
