"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock days, adaptive execution with skew
# handling, and dynamic partition overwrite for month-partitioned tables.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    # Let a small table split into as many scan tasks as there are cores; large tables
    # are still split by spark.sql.files.maxPartitionBytes.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Readings are some fifty times larger in a task's memory than in compressed shuffle files,
    # so that tasks of the default 64 MB would sort gigabytes.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * 1024 * 1024),
    # Jobs that write several tables need the disk of one step at a time: shuffled files go when
    # their query ends, not when the driver next collects its garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "airpulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the data
    (AQE coalesces small partitions at run time anyway).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for k, v in DEFAULT_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, staging folders and stream checkpoints beneath it, so that
    every executor sees them and lost executors can be replaced without losing work.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        # No checkpoint folder configured: fall back to the warehouse folder, which is
        # shared on a cluster, and use it for RDD checkpoints too.
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_airpulse_work"
        spark.sparkContext.setCheckpointDir(path + "/_checkpoints")
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "tables", "clean_readings")``."""
    return "/".join([shared_dir(spark), "airpulse", *parts])
