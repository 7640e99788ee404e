"""Small file-system helpers that go through Hadoop's FileSystem API, so that the same
code works on local disks, HDFS and object stores."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# For file streams: files may land with any modification time, so none is too old to read.
ANY_AGE = "36500d"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and from the root on, as Spark's file sources report it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (its ``_SUCCESS`` marker) or
    any data file."""
    if not exists(spark, path):
        return False
    fs, p = _fs(spark, path)
    if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")):
        return True
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    if not exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files of ``path``."""
    fs, p = _fs(spark, path)
    return sorted(n for s in fs.listStatus(p) if not (n := s.getPath().getName()).startswith(("_", ".")))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging areas)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file in one create call (overwriting)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def rename(spark: SparkSession, path: str, target: str) -> None:
    fs, p = _fs(spark, path)
    fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target))


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to a place that doesn't exist yet, creating the folders above it."""
    fs, p = _fs(spark, path)
    to = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(p, to):
        raise OSError(f"{path} could not be moved to {target}")


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for a file stream over ``path``.

    A table stored as a folder of files is streamed as that folder; a table stored as a
    single file is streamed from its parent folder, restricted to that file name."""
    if is_dir(spark, path):
        return path, None
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, name
