"""Near-duplicate embeddings: binary codes of randomly rotated vectors, confirmed exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.operators.graph import connected_components
from airpulse.sinks.staged import stage

BUCKET = 200       # vectors that a bucket should hold
BLOCK = 2000       # vectors of a bucket compared at once; larger buckets are dealt out in pairs of blocks
DEVIATIONS = 3.5   # width of the confidence bound around an estimate


@lru_cache(8)
def rotations(size: int, n: int) -> np.ndarray:
    """``n`` random rotations of ``size`` dimensions, side by side."""
    random = np.random.Generator(np.random.PCG64(size))
    return np.concatenate([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(n)], 1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes; null where a vector is null, zero or has a component that is no number."""
    for batch in batches:
        values = [None if x is None or None in x else np.array(x, "<f8") for x in batch["vector"].to_pylist()]
        good = [None if x is None or not np.isfinite(x).all() or not x.any() else x.tobytes() for x in values]
        yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "vector": pa.array(good, pa.binary())})


def _unit(vectors: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _encode(batches: Iterator[pa.RecordBatch], tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Each vector with its code and its bucket in every table.

    A code holds the signs of the vector under two random rotations, and for each the inner product
    of the signs with the vector: the factor that corrects estimates made from them.
    """
    for batch in batches:
        size = np.array([len(x) // 8 for x in batch["vector"].to_pylist()])
        for n in np.unique(size):
            part = batch.take(pa.array(np.flatnonzero(size == n)))
            rotated = _unit(part["vector"].to_pylist()) @ rotations(n, 2 + -(-tables * bits // n))
            halves = [rotated[:, :n], rotated[:, n:2 * n]]
            factors = np.stack([np.abs(x).sum(1) / math.sqrt(n) for x in halves], 1).astype("<f4")
            signs = np.concatenate([np.packbits(x > 0, 1) for x in halves], 1)
            keys = ((rotated[:, 2 * n:2 * n + tables * bits] > 0).reshape(-1, tables, bits) << np.arange(bits)).sum(2).astype("i4")
            yield pa.RecordBatch.from_pydict({
                "node": part["node"], "copies": part["copies"], "vector": part["vector"], "size": np.full(len(keys), n, "i4"),
                "code": pa.array([f.tobytes() + c.tobytes() for f, c in zip(factors, signs)], pa.binary()),
                "keys": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, "i4"), keys.ravel())})


def _undecided(rows: pa.Table, least: float) -> pa.Table:
    """The vectors of a bucket, or of two blocks of a large one, that may have a link there.

    The signs under one rotation stand for the first vector of a pair, those under the other for the
    second. As the rotations are independent, the inner product of the two, divided by both factors,
    is an unbiased estimate of the cosine. Only if it lies further below ``least`` than the confidence
    bound is the pair decided; all others need the vectors themselves.
    """
    n, low, high = (rows[c][0].as_py() for c in ("size", "low", "high"))
    raw = np.frombuffer(b"".join(rows["code"].to_pylist()), "u1").reshape(len(rows), -1)
    factors = raw[:, :8].copy().view("<f4")
    signs = np.split(raw[:, 8:], 2, 1)
    first, second = (((np.unpackbits(x, 1, n) * np.float32(2) - 1) / np.float32(math.sqrt(n)) / factors[:, [k]])
                     @ rotations(n, 2)[:, k * n:(k + 1) * n].T.astype("f4") for k, x in enumerate(signs))
    spread = np.maximum(0, 1 / factors.astype("f8") ** 2 - 1)
    rest = 1 - max(0.0, least) ** 2
    node, block = rows["node"].to_numpy(), rows["block"].to_numpy()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    needed = np.zeros(len(rows), bool)
    for at in range(0, len(left), 500):
        some = left[at:at + 500]
        a, b = spread[some, :1], spread[right, 1]
        bound = DEVIATIONS * np.sqrt((rest * (a + b) + a * b) / max(1, n - 1))
        near = (first[some] @ second[right].T >= least - bound) & (node[some][:, None] != node[right])
        needed[some] |= near.any(1)
        needed[right] |= near.any(0)
    return rows.select(["table", "key", "low", "high", "block", "node"]).filter(pa.array(needed))


def _compare(rows: pa.Table, least: float) -> pa.Table:
    """Links between the given vectors of a bucket, or between two blocks of a large one.

    A pair that already met in an earlier table is not counted again.
    """
    node, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "block"))
    table, low, high = (rows[c][0].as_py() for c in ("table", "low", "high"))
    exact = _unit(rows["vector"].to_pylist())
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    keys = np.array(rows["keys"].to_pylist(), "i4")[:, :table]
    links, label, pairs = np.zeros(len(node), np.int64), np.arange(len(node)), []
    for at in range(0, len(left), 500):
        some = left[at:at + 500]
        i, j = np.nonzero(exact[some] @ exact[right].T >= least - 1e-9)
        i, j = some[i], right[j]
        i, j = (i[node[i] < node[j]], j[node[i] < node[j]]) if low == high else (i, j)
        for k in range(0, len(i), 200_000):
            a, b = i[k:k + 200_000], j[k:k + 200_000]
            near = np.einsum("ij,ij->i", exact[a], exact[b]) >= least
            a, b = a[near], b[near]
            new = ~(keys[a] == keys[b]).any(1)
            a, b = a[new], b[new]
            links += np.bincount(a, copies[b], len(node)).astype(np.int64) + np.bincount(b, copies[a], len(node)).astype(np.int64)
            pairs.append(np.stack([a, b]))
    a, b = np.concatenate(pairs, 1) if pairs else np.zeros((2, 0), int)
    while (label[a] != label[b]).any():
        least_label = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least_label)
        np.minimum.at(label, b, least_label)
        label = label[label]
    found = links > 0
    return pa.table({"node": node[found], "links": links[found], "head": node[label[found]]})


def similar_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.98) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, and group them.

    Equal vectors are compared as one. Candidates share a bucket, given by some signs of the
    rotated vector, in at least one of several tables. Their number follows from ``recall``, the
    probability that a pair at exactly ``least`` is found; nearer pairs are found more surely. All
    vectors are indexed and no bucket is cut short. Buckets hold binary codes of two bits a dimension;
    a whole vector is sent to a bucket only if its code leaves a pair there undecided.

    Returns one row per row of ``vectors`` (vec_id, embedding): ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest vec_id reachable by links, itself included) and
    ``kept``. Vectors that are null, zero or hold null or non-finite components are linked with
    nothing, and neither are vectors of different lengths. Rows without vec_id come back unlinked.
    Rows that share a vec_id are separate vectors.
    """
    rows = stage(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).mapInArrow(
        _packed, "vec_id long, vector binary"), "vectors")
    classes = stage(rows.where("vector IS NOT NULL AND vec_id IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).withColumn(
            "node", F.monotonically_increasing_id()), "vector-classes")
    bits = min(24, max(1, math.ceil(math.log2(max(2, classes.count() / BUCKET)))))
    met = (1 - math.acos(least) / math.pi) ** bits
    tables = math.ceil(math.log(1 - recall) / math.log(1 - met))
    coded = stage(classes.mapInArrow(
        partial(_encode, tables=tables, bits=bits),
        "node long, copies long, vector binary, size int, code binary, keys array<int>"), "vector-codes")
    place = ["size", "table", "key"]
    dealt = coded.select("size", "node", "code", F.posexplode("keys").alias("table", "key"))
    crowded = stage(dealt.groupBy(*place).count().where(F.col("count") > BLOCK).select(
        *place, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    cells = dealt.join(crowded, place, "left").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")

    def undecided(cell: pa.Table) -> pa.Table:
        return _undecided(cell, least)

    def compare(cell: pa.Table) -> pa.Table:
        return _compare(cell, least)

    needed = stage(cells.groupBy(*place, "low", "high").applyInArrow(
        undecided, "table int, key int, low int, high int, block int, node long"), "undecided-vectors")
    found = stage(needed.join(coded.drop("code"), "node").groupBy(*place, "low", "high").applyInArrow(
        compare, "node long, links long, head long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = connected_components(found.select(F.col("head").alias("a"), F.col("node").alias("b")))
    grouped = stage(classes.join(labels, F.col("node") == F.col("id")).select("node", "vec_id", "label"), "linked-vectors")
    smallest = grouped.groupBy("label").agg(F.min("vec_id").alias("component"))
    known = stage(classes.join(links, "node", "left").join(grouped.join(smallest, "label").select("node", "component"), "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component")), "linked-classes")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return rows.join(known, "vector", "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
