"""Table layouts: month partitions, clustered rewrites and partition merges.

Tables are plain Parquet folders. Month-partitioned tables carry an ``observed_month``
partition column (first day of the month), so that increments and reports can prune
whole months; within a month, rows are range-partitioned and sorted by the clustering
keys so Parquet statistics skip row groups.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.sinks import files
from airpulse.sinks.staged import stage

MONTH_COLUMN = "observed_month"
DAY_COLUMN = "observed_day"
NO_PARTITION = "__HIVE_DEFAULT_PARTITION__"
EMPTIED = "_emptied"
STAGED = re.compile(r"\d{6}-")


def _grain(grain: str):
    if grain == "month":
        return MONTH_COLUMN, lambda c: F.trunc(F.to_date(c), "month")
    if grain == "day":
        return DAY_COLUMN, lambda c: F.to_date(c)
    raise ValueError(grain)


def with_month(df: DataFrame, date_col: str, grain: str = "month") -> DataFrame:
    name, fn = _grain(grain)
    return df.withColumn(name, fn(F.col(date_col)))


def dealer(date_col: str, cluster_by: list[str], grain: str = "month") -> Callable[[DataFrame], DataFrame]:
    """Deals rows out to tasks as the files of a partitioned table hold them, and adds the partition column.

    Rows that are still narrow are cheaper to move than those of the finished table. What is computed
    from them within their task is then written with ``dealt=True``."""
    return lambda df: with_month(df, date_col, grain).repartitionByRange(_grain(grain)[0], *cluster_by)


def write_monthly(df: DataFrame, path: str, date_col: str, cluster_by: list[str], grain: str = "month",
                  dealt: bool = False) -> None:
    """Write ``df`` to a new folder in month (or day) partitions of ``date_col``, clustered by ``cluster_by``.

    A table without rows keeps its columns: they are read from an empty file.
    """
    _add_rows(df, path, date_col, cluster_by, grain, dealt)
    if not _partitions(df.sparkSession, path):
        _leave_empty(df, path, f"{_grain(grain)[0]}={NO_PARTITION}")


def _add_rows(df: DataFrame, path: str, date_col: str, cluster_by: list[str], grain: str, dealt: bool) -> None:
    part, _ = _grain(grain)
    if not dealt:
        df = dealer(date_col, cluster_by, grain)(df)
    rows = df if part in df.columns else with_month(df, date_col, grain)
    rows.sortWithinPartitions(part, *cluster_by).write.mode("append").option("compression", "zstd").partitionBy(part).parquet(path)


def write_clustered(df: DataFrame, path: str, cluster_by: list[str]) -> None:
    """Rewrite a whole table, range-partitioned and sorted by ``cluster_by``.

    The old rows stay until the new ones are computed."""
    (stage(df, "clustered").repartitionByRange(*[F.col(k) for k in cluster_by])
       .sortWithinPartitions(*cluster_by)
       .write.mode("overwrite").parquet(path))


def read_monthly(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a partitioned table back in its declared column order."""
    return spark.read.parquet(path).select(*columns)


def in_partitions(rows: DataFrame, part: str, values: list) -> DataFrame:
    """The rows of the listed partitions; the literal list lets the scan skip all others."""
    wanted = F.col(part).isin([v for v in values if v is not None])
    return rows.where(wanted | F.col(part).isNull() if None in values else wanted)


def _partitions(spark: SparkSession, path: str) -> list[str]:
    return [d for d in files.list_dirs(spark, path) if "=" in d]


def _values(spark: SparkSession, path: str) -> list[datetime.date | None]:
    """The days or months whose partitions a table has, None for undated rows."""
    texts = [p.split("=")[1] for p in _partitions(spark, path)]
    return [None if t == NO_PARTITION else datetime.date.fromisoformat(t) for t in texts]


def _leave_empty(like: DataFrame, path: str, partition: str) -> None:
    """Let a partition hold no rows, only the columns of ``like``."""
    like.sparkSession.createDataFrame([], like.drop(partition.split("=")[0]).schema).write.mode("overwrite").parquet(
        f"{path}/{partition}")


def _swap_in(spark: SparkSession, staging: str, path: str, kind: str) -> None:
    """Let a staged change take its place in the table.

    Partitions that the table doesn't have yet are moved into it, and so are the files of added rows. Other
    partitions are written over the old ones. What was moved is no longer staged, so a stopped swap can be repeated.
    """
    moving = f"{staging}/_MOVING"
    if kind == "whole" and not files.exists(spark, moving) and not files.has_data(spark, path):
        files.write_text(spark, moving, path)  # a repeated swap must not take moved partitions for old ones
    over_all = kind == "whole" and not files.exists(spark, moving)
    staged = _partitions(spark, staging)
    if not over_all:
        present = set(_partitions(spark, path))
        for partition in staged:
            if partition not in present:
                files.move(spark, f"{staging}/{partition}", f"{path}/{partition}")
            elif kind == "added":
                for name in files.list_files(spark, f"{staging}/{partition}"):
                    files.move(spark, f"{staging}/{partition}/{name}", f"{path}/{partition}/{name}")
        staged = [p for p in staged if p in present and kind != "added"]
    if staged:
        part = staged[0].split("=")[0]
        rows = spark.read.option("basePath", staging).parquet(*[f"{staging}/{p}" for p in staged])
        rows = rows.withColumn(part, F.col(part).cast("date"))  # typeless where no partition has a value
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static" if over_all else "dynamic")
         .option("compression", "zstd").partitionBy(part).parquet(path))
        if not _partitions(spark, path):
            _leave_empty(rows, path, f"{part}={NO_PARTITION}")
    for partition in files.list_dirs(spark, f"{staging}/{EMPTIED}"):
        _leave_empty(spark.read.parquet(path), path, partition)


def _publish(rows: DataFrame, path: str, date_col: str, cluster_by: list[str], grain: str = "month", kind: str = "merge",
             emptied: Callable[[DataFrame], set] | None = None, dealt: bool = False,
             carry: Callable[[DataFrame, list], DataFrame | None] | None = None, carry_dealt: bool = False) -> None:
    """Stage ``rows``, then let them replace the ``whole`` table or the partitions that they fill (``merge``), or be ``added``.

    ``carry`` gets the staged rows and the values of their partitions, and gives the old rows that stay beside them.
    ``emptied`` tells from all staged rows which partitions end without any.

    Every change of a table comes this way. Staged changes are numbered in the order in which they
    were made, so that a stopped one is completed, or dropped if the whole table was replaced since.
    """
    spark, root = rows.sparkSession, f"{path.rstrip('/')}_staging"
    part, _ = _grain(grain)
    number = 1 + max((int(d[:6]) for d in files.list_dirs(spark, root) if STAGED.match(d)), default=0)
    staging = f"{root}/{number:06d}-{kind}-{files.new_run_id()}"
    if kind == "whole":
        write_monthly(rows, staging, date_col, cluster_by, grain, dealt)
    else:
        _add_rows(rows, staging, date_col, cluster_by, grain, dealt)
    read = lambda: spark.read.schema(with_month(rows, date_col, grain).schema).parquet(staging)
    if carry is not None:
        old = carry(read(), _values(spark, staging))
        if old is not None:
            _add_rows(old, staging, date_col, cluster_by, grain, carry_dealt)
    for value in emptied(read()) if emptied else ():
        files.write_text(spark, f"{staging}/{EMPTIED}/{part}={value}/_SUCCESS", "")
    if _partitions(spark, staging) or files.exists(spark, f"{staging}/{EMPTIED}"):
        files.write_text(spark, f"{staging}/_READY", staging)
        finish_merges(spark, path)
    files.delete_own(spark, staging)


def finish_merges(spark: SparkSession, path: str) -> None:
    """Swap in what earlier runs had staged completely when they stopped.

    A change replaces its partitions one after the other. Until all are in place the staged copy
    stands, so repeating the swap completes it. What was staged before the latest replacement of the
    whole table is void.
    """
    root = f"{path.rstrip('/')}_staging"
    open_runs = [d for d in files.list_dirs(spark, root) if STAGED.match(d) and files.exists(spark, f"{root}/{d}/_READY")
                 and not files.exists(spark, f"{root}/{d}/_APPLIED")]
    first = max((i for i, run in enumerate(open_runs) if "-whole-" in run), default=0)
    for run in open_runs[first:]:
        _swap_in(spark, f"{root}/{run}", path, run.split("-")[1])
    for run in open_runs:  # the oldest first: none may be found open without those that followed it
        files.write_text(spark, f"{root}/{run}/_APPLIED", run)


def replace_table(df: DataFrame, path: str, date_col: str, cluster_by: list[str], grain: str = "month",
                  dealt: bool = False) -> None:
    """Replace a whole partitioned table, as a full build does. ``dealt`` rows lie as ``dealer`` left them.

    The old rows stay until the new ones are computed; changes of the old table that were stopped
    halfway are void."""
    _publish(df, path, date_col, cluster_by, grain, "whole", dealt=dealt)


def merge_months(spark: SparkSession, path: str, increment: DataFrame, key: list[str] | None,
                 date_col: str, cluster_by: list[str], columns: list[str], grain: str = "month", dealt: bool = False) -> None:
    """Merge ``increment`` into the partitioned table at ``path`` by ``key``, or add it if its keys are all new (None).

    Only partitions (months, or days with ``grain="day"``) that the increment touches are
    read and rewritten; their existing rows whose key is not replaced are kept. The merged
    partitions are staged first (the target cannot be overwritten while it is being
    read), then swapped in; ``finish_merges`` completes a
    swap that was cut short. A rerun with the same increment gives the same table, and an
    empty increment changes nothing, but creates a table that isn't there yet. New keys leave the
    table's files as they are.
    """
    part, _ = _grain(grain)
    finish_merges(spark, path)
    rows = increment.select(*columns, *[c for c in [part] if dealt and c in increment.columns])
    if not files.has_data(spark, path):
        return _publish(rows, path, date_col, cluster_by, grain, "whole", dealt=dealt)
    if key is None:
        return _publish(rows, path, date_col, cluster_by, grain, "added", dealt=dealt)

    def kept(staged: DataFrame, touched: list) -> DataFrame | None:
        touched = [v for v in touched if v in _values(spark, path)]
        return anti_by_key(in_partitions(spark.read.parquet(path), part, touched), staged, key).select(*columns) if touched else None
    _publish(rows, path, date_col, cluster_by, grain, dealt=dealt, carry=kept)


def replace_days(spark: SparkSession, path: str, fresh: DataFrame, since: datetime.date | None,
                 cluster_by: list[str], columns: list[str], days: list[datetime.date] | None = None, dealt: bool = False) -> None:
    """Replace the rows from day ``since`` on, or only those of ``days``, by ``fresh``.

    ``since`` is also the first of ``days``; None stands for a table without rows. Only months that
    lose or gain rows are rewritten, and their other days are carried over as they lie. A day without fresh rows
    ends empty. Stopped runs are completed as for ``merge_months``.
    """
    finish_merges(spark, path)
    fresh = fresh.select(*columns, *[c for c in [MONTH_COLUMN] if dealt and c in fresh.columns])
    if since is None or not files.has_data(spark, path):
        return _publish(fresh, path, "observed_date", cluster_by, kind="whole", dealt=dealt)
    month = F.trunc("observed_date", "month")
    stale = F.col("observed_date") >= F.lit(since)
    if days is not None:
        stale = stale & F.col("observed_date").isin(days)
    old = spark.read.parquet(path).where(F.col(MONTH_COLUMN) >= F.lit(since.replace(day=1)))
    losing = {r[0] for r in old.where(stale).select(month).distinct().collect()}

    def carried(staged: DataFrame, filled: list) -> DataFrame | None:
        touched = losing | set(filled)
        return in_partitions(old, MONTH_COLUMN, list(touched)).where(~stale).select(*columns) if touched else None
    _publish(fresh, path, "observed_date", cluster_by, dealt=dealt, carry=carried, carry_dealt=True,
             emptied=lambda staged: losing - {r[0] for r in staged.select(MONTH_COLUMN).distinct().collect()})


def replace_partitions(spark: SparkSession, path: str, source: DataFrame, values: list, date_col: str,
                       cluster_by: list[str], grain: str = "day") -> None:
    """Let the listed partitions (days or months, None for undated rows) hold exactly the rows of ``source`` for them.

    All other partitions stay untouched. Stopped runs are completed as for ``merge_months``.
    """
    part, _ = _grain(grain)
    finish_merges(spark, path)
    if not values:
        return

    def emptied(staged: DataFrame) -> set:
        filled = {r[0] for r in staged.select(part).distinct().collect()}
        return {NO_PARTITION if v is None else v for v in set(values) - filled}
    _publish(in_partitions(with_month(source, date_col, grain), part, values), path, date_col, cluster_by, grain, emptied=emptied)


def merge_file_rows(spark: SparkSession, path: str, rows: DataFrame, columns: list[str], when_col: str) -> None:
    """Put rows parsed from feed files into one partition for each day that the files are dated.

    A file loaded again replaces its own rows, so a repeated load adds nothing.
    """
    dated = rows.withColumn("file_day", F.to_date(when_col))
    merge_months(spark, path, dated, ["file_id"], "file_day", ["file_id"], [*columns, "file_id", "file_day"],
                 grain="day")


def anti_by_key(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``left`` whose key (NULL equal to NULL) is not in ``right``."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")
