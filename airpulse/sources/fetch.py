"""Downloading feed files on executors.

A manifest (one row per file: ``path`` to store it under, ``url`` to fetch) is spread over
tasks; each task downloads its files with a timeout and a few retries and returns one row
per file with the body, its length, an HTTP-like status and the fetch time. The rows have
the landing table's shape, so they can be appended to it and parsed by the ingest jobs.
Bodies are kept only for successful fetches; an error page, an empty body or a body cut
off mid-line gets its status and is never stored as data.
"""

from __future__ import annotations

import datetime
import time
import urllib.error
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.sinks.staged import stage

FETCH_SCHEMA = ("path string, url string, fetch_status string, http_status int, "
                "modified_at timestamp_ntz, length bigint, content binary")


def feed_manifest(spark: SparkSession, base_url: str, start_date: str, end_date: str,
                  region: str = "r000", root: str = "airfeed") -> DataFrame:
    """URLs of the 24 hourly files and the site file of each day, as published
    (``<base>YYYY/YYYYMMDD/HourlyData_YYYYMMDDHH.dat``), with the landing path of each."""
    from airpulse.plans.ingest import expected_files
    exp = expected_files(spark, region, start_date, end_date, root)
    prefix = f"{root}/{region}/"
    rel = F.expr(f"substring(path, {len(prefix) + 1})")
    return exp.select("path", F.concat(F.lit(base_url.rstrip("/") + "/"), rel).alias("url"),
                      "kind", "file_date", "file_hour")


def _fetch_one(url: str, timeout: float, retries: int):
    last = ("error", None)
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                code = getattr(resp, "status", None) or 200
                return "ok", code, resp.read()
        except urllib.error.HTTPError as e:
            # 4xx answers are final; 5xx are retried.
            last = ("http_error", e.code)
            if e.code < 500:
                break
        except urllib.error.URLError as e:
            # A missing file behind a file:// URL is as final as a 404.
            if isinstance(e.reason, FileNotFoundError):
                return "not_found", None, None
            last = ("error", None)
        except (OSError, ValueError):
            last = ("error", None)
        time.sleep(min(2 ** attempt, 10) * 0.1)
    return last[0], last[1], None


def body_status(body: bytes) -> str:
    """'empty', 'error_page' (an HTML page served in place of data), 'truncated' (no final
    line end) or 'ok', as the fetch-status report classifies stored fetches."""
    if not body:
        return "empty"
    if body.lstrip()[:1] == b"<":
        return "error_page"
    if not body.endswith(b"\n"):
        return "truncated"
    return "ok"


def fetch_files(manifest: DataFrame, tasks: int | None = None, timeout: float = 60.0,
                retries: int = 3) -> DataFrame:
    """Fetch every (path, url) of ``manifest``; one row per file.

    The manifest is spread over ``tasks`` partitions (by default the cluster's parallelism),
    so downloads run side by side on the executors instead of in the one task that built
    the manifest."""
    def run(batches):
        for pdf in batches:
            for path, url in zip(pdf["path"], pdf["url"]):
                status, code, body = _fetch_one(url, timeout, retries)
                if status == "ok":
                    status = body_status(body)
                    if status != "ok":
                        body = None
                at = datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0, tzinfo=None)
                # Each file is handed on at once, so that a task holds one body at a time.
                yield pd.DataFrame([(path, url, status, code, at, len(body or b""), body)],
                                   columns=["path", "url", "fetch_status", "http_status", "modified_at", "length", "content"])
    src = manifest.select("path", "url")
    src = src.repartition(tasks or manifest.sparkSession.sparkContext.defaultParallelism, "path")
    return src.mapInPandas(run, FETCH_SCHEMA)


def as_landing_rows(fetched: DataFrame, first_file_id: int) -> DataFrame:
    """Successful fetches as landing-table rows with new file ids from ``first_file_id``.

    Ids follow path and fetch time. They are numbered over this small projection only, side by
    side in ranges that each start where the range before ends, and joined back, so the file
    bodies stay spread over the tasks that fetched them."""
    ok = fetched.where(F.col("fetch_status") == "ok")
    order = ["path", "modified_at"]
    place = F.monotonically_increasing_id()
    ranges = stage(ok.select(*order).distinct().repartitionByRange(*order).sortWithinPartitions(*order).select(
        *order, F.shiftright(place, 33).alias("range"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), "fetched-files")
    starts, following = [], first_file_id
    for number, count in sorted(ranges.groupBy("range").count().collect()):
        starts.append((number, following))
        following += count
    starts = fetched.sparkSession.createDataFrame(starts, "range long, start long")
    ids = ranges.join(F.broadcast(starts), "range").select(*order, (F.col("start") + F.col("place")).alias("file_id"))
    return ok.join(ids, order).select("file_id", "path", "modified_at", "length", "content")
