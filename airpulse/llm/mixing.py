"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.sinks.staged import stage


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on nothing but ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2 ** 53))


def poisson_steps(rate: float) -> list[float]:
    """The cumulative Poisson distribution at 0, 1, 2, ... as far as it is below 1 - 1e-12."""
    if rate <= 0:
        return []
    k = np.arange(int(rate + 12 * math.sqrt(rate) + 30))
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    total = np.cumsum(np.exp(k * math.log(rate) - rate - log_factorial))
    return total[total < 1 - 1e-12].tolist()


def _with_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rates in batches:
        yield rates.assign(steps=[poisson_steps(r) for r in rates["rate"]])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7,
                epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that the sources get their target weights.

    ``weights`` gives each source's share of the characters of the result (they are scaled to
    sum 1; a source not named gets none). Without it, a source's share is its size to the power
    ``flatten``, which lifts small sources. The result holds about ``epochs`` times the input's
    characters. Each source's mean repetition rate follows from that, and a document occurs as
    often as a Poisson variable with this mean, drawn from a hash of its doc_id and ``seed``:
    the same input always gives the same result. Copies are spread over all partitions in
    random order.

    Returns the columns of ``docs``. A null source is a source of its own; null and empty texts
    count as one character; rows repeated under one doc_id are drawn alike.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sizes = stage(docs.groupBy(source.alias("source")).agg(
        F.sum(F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))).cast("double").alias("size")), "source-sizes")
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        named = docs.sparkSession.createDataFrame(
            [("=" + k, float(v)) for k, v in weights.items()], "source string, weight double")
        wanted = sizes.join(named, "source")
    total = wanted.agg(F.sum("weight")).first()[0] or 1.0
    chars = sizes.agg(F.sum("size")).first()[0] or 0.0
    rates = wanted.select("source", (F.col("weight") * (epochs * chars / total) / F.col("size")).alias("rate"))
    steps = stage(rates.mapInPandas(_with_steps, "source string, rate double, steps array<double>"), "source-rates").drop("rate")
    # The documents travel as one column, so that theirs may have any names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), source.alias("source"),
                       _uniform(F.col("doc_id"), F.lit(seed)).alias("drawn"))
    copies = F.size(F.filter("steps", lambda step: step <= F.col("drawn")))
    place = F.xxhash64(F.col("row.doc_id"), F.col("copy"), F.lit(seed + 1))
    return (rows.join(steps, "source").withColumn("copies", copies).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*"))
