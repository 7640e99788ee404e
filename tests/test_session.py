"""What the session's settings do for jobs of many steps."""

import time

from pyspark.sql import functions as F


def _shuffled_files(spark):
    found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {found.apply(i).getName() for i in range(found.size()) if found.apply(i).getName().startswith("shuffle_")}


def test_shuffled_files_go_when_their_query_ends(spark):
    before = _shuffled_files(spark)
    counted = spark.range(100_000).groupBy((F.col("id") % 1000).alias("k")).count()
    first = sorted(counted.collect())
    until = time.time() + 20
    while _shuffled_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffled_files(spark) - before
    assert sorted(counted.collect()) == first  # a result asked for again is computed again
