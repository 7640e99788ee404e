"""Near-duplicate documents: an LSH forest over MinHash signatures, confirmed on full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpulse.llm.wordhash import LOWER, SYMBOLS, Stretches, chunks, scramble, words
from airpulse.operators.graph import connected_components
from airpulse.sinks.staged import stage

WIDTH = 5            # words in a shingle
TREES = 40           # signature orders
LEVELS = 7           # MinHash values in each order
LEAST_DEPTH = 5      # common prefix that makes candidates where documents are sparse
CROWD = 100          # a region with more documents is split one level deeper
BLOCK_DOCS = 1500    # documents compared with one another at once
BLOCK_SHINGLES = 3_000_000
ORDERS = 8           # ways to cut a group that exceeds a block
_random = np.random.Generator(np.random.PCG64(7))
FACTORS = _random.integers(0, 2 ** 31, TREES * LEVELS, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 2 ** 32, TREES * LEVELS, np.uint32)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles, A-Z in lower case."""
    for _, data, starts in chunks(texts):
        data = LOWER[data]
        begin, end, first = words(data, starts)
        word = Stretches(SYMBOLS[data]).hash(begin, end)
        shingles = Stretches(word)
        n = len(word)
        full = shingles.hash(np.arange(max(0, n - WIDTH + 1)), np.arange(WIDTH, max(WIDTH, n + 1)))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= WIDTH:
                yield np.unique(full[a:b - WIDTH + 1])
            elif b > a:
                yield scramble(shingles.hash(np.array([a]), np.array([b])) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a key equal for equal sets, and TREES x LEVELS MinHash values of 16 bits."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = list(shingle_sets(part["text"]))
            size = np.array([len(x) for x in sets])
            keys = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
            filled = np.flatnonzero(size)
            values = np.zeros((len(sets), TREES * LEVELS), ">u2")
            if len(filled):
                low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
                starts = (np.cumsum(size) - size)[filled]
                for k in range(TREES * LEVELS):
                    values[filled, k] = np.minimum.reduceat(low * FACTORS[k] + SHIFTS[k], starts) & np.uint32(0xFFFF)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n_shingles": size, "set_key": pa.array(keys, pa.binary()),
                "signature": pa.array([x.tobytes() for x in values], pa.binary())})


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link neighbours in the sorted orders of a partition to the first document of their region.

    A region is a run of signatures with a common prefix. It is LEAST_DEPTH values deep where
    few documents share them, and one level deeper while it still holds more than CROWD.
    """
    parts = list(batches)
    if not sum(part.num_rows for part in parts):
        return
    rows = pa.Table.from_batches(parts).combine_chunks()
    doc, tree = rows["doc_id"].to_numpy(), rows["tree"].to_numpy()
    prefix = np.frombuffer(b"".join(rows["prefix"].to_pylist()), ">u2").reshape(-1, LEVELS)
    same = np.ones((len(doc), LEVELS), bool)
    same[1:] = prefix[1:] == prefix[:-1]
    common = np.cumprod(same, 1).sum(1)  # values shared with the row before
    common[0] = 0
    common[1:][tree[1:] != tree[:-1]] = 0
    region = np.cumsum(common < LEAST_DEPTH)
    for depth in range(LEAST_DEPTH + 1, LEVELS + 1):
        crowded = np.bincount(region)[region] > CROWD
        region = np.cumsum(np.r_[True, region[1:] != region[:-1]] | crowded & (common < depth))
    head = np.minimum.reduceat(doc, np.flatnonzero(np.r_[True, region[1:] != region[:-1]]))[region - 1]
    pairs = np.unique(np.stack([head, doc], 1)[head != doc], axis=0)
    yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})


def _blocks(batches: Iterator[pa.RecordBatch], most_docs: int, most_shingles: int) -> Iterator[pa.RecordBatch]:
    """Number the blocks of documents to compare, cutting large groups where a block is full.

    The document at a cut belongs to both blocks, so a row of near copies hangs together across it.
    """
    block = TaskContext.get().partitionId() << 40
    last, docs, shingles = None, 0, 0
    for batch in batches:
        rows, numbers = [], []
        for row, (group, order, large, n) in enumerate(zip(*(
                batch[c].to_pylist() for c in ("label", "turn", "large", "n_shingles")))):
            if (group, order) != last or large and (docs >= most_docs or shingles >= most_shingles):
                if (group, order) == last and n < most_shingles:
                    rows.append(row)
                    numbers.append(block)
                block, docs, shingles, last = block + 1, 0, 0, (group, order)
            docs, shingles = docs + 1, shingles + n
            rows.append(row)
            numbers.append(block)
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())), "block": pa.array(numbers, pa.int64())})


def linked_labels(sets: list[np.ndarray], least: int) -> np.ndarray:
    """For each set the smallest position it reaches by links of at least ``least`` percent similarity.

    Shingles held by the same sets count together, so a group of near copies costs a few columns.
    """
    size = np.array([len(x) for x in sets], np.float64)
    shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size.astype(int))
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
    count = np.diff(np.r_[starts, len(shingle)])
    pattern = np.add.reduceat(scramble(owner.astype(np.uint64) + np.uint64(1)), starts)
    _, example, times = np.unique(pattern[count > 1], return_index=True, return_counts=True)
    starts, count = starts[count > 1][example], count[count > 1][example]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for at in range(0, len(starts), 4096):
        some = slice(at, at + 4096)
        n = count[some]
        column = np.repeat(np.arange(len(n)), n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[some], n)
        held = np.zeros((len(sets), len(n)), np.float32)
        held[owner[place], column] = 1
        shared += (held * times[some].astype(np.float32)) @ held.T
    links = 100 * shared >= least * (size[:, None] + size[None, :] - shared)
    np.fill_diagonal(links, True)
    label = np.arange(len(sets))
    while True:
        new = np.array([label[row].min() for row in links])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle in a text's set, with the text's other columns."""
    for batch in batches:
        rows, sets, size = [], [], 0
        for row, held in enumerate(shingle_sets(batch["text"])):
            rows.append(np.full(len(held), row))
            sets.append(held.view(np.int64))
            size += len(held)
            if size >= 1 << 18 or row == batch.num_rows - 1:
                owner = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_pydict({**{c: batch[c].take(owner) for c in ("doc_id", "component", "n")},
                                                  "shingle": np.concatenate(sets)})
                rows, sets, size = [], [], 0


def _links_across(docs: DataFrame, members: DataFrame, least: int) -> DataFrame:
    """All links between different components of ``members`` (doc_id, component, n), as pairs of components.

    Shingles held within one component only cannot count, so the others are ordered from rare to
    common, behind them. Two similar sets must meet early in that order: at the first shingle they
    share, enough must be left in both to reach ``least`` percent. So documents are joined on
    their rarest shingles alone, and the pairs found are counted in full. The work is spread by
    shingle and document; no text or group has to fit into a task.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id").dropDuplicates(["doc_id"])
    shingles = stage(texts.select("doc_id", "component", "n", "text").mapInArrow(
        _shingle_rows, "doc_id long, component long, n long, shingle long"), "open-shingles")
    across = shingles.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.sum("n").alias("holders"), F.max_by("component", F.struct("n", "component")).alias("main"),
        F.count(F.lit(1)).alias("components")).where("components > 1")
    order = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    held = stage(shingles.join(across, "shingle").select(
        "doc_id", "component", shingles["n"], "shingle", (F.col("component") == F.col("main")).alias("in_main"), F.row_number().over(order).cast("long").alias("rest")), "shared-shingles")
    # Of each pair, the smaller set needs more of its own shingles to be shared than the larger.
    smaller = held.where(F.col("rest") * (100 + least) >= F.col("n") * (2 * least))
    larger = held.where(F.col("rest") * 100 >= F.col("n") * least)
    parts = stage(smaller.groupBy("shingle").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("parts")), "shingle-parts")
    columns = ("doc_id", "component", "n", "rest")
    a = smaller.join(parts, "shingle").select("shingle", F.col("in_main").alias("in_main_a"), F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"),
                                              *[F.col(c).alias(f"{c}_a") for c in columns])
    b = larger.join(parts, "shingle").select("shingle", F.col("in_main").alias("in_main_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                             *[F.col(c).alias(f"{c}_b") for c in columns])
    # The component with most holders of a shingle isn't paired with itself, however large it is.
    meet = [a.where("not in_main_a").join(b, ["shingle", "part"]), a.where("in_main_a").join(b.where("not in_main_b"), ["shingle", "part"])]
    pairs = stage(meet[0].unionByName(meet[1]).where(
        (F.col("component_a") != F.col("component_b"))
        & (F.struct("n_a", "doc_id_a") < F.struct(F.col("n_b").alias("n_a"), F.col("doc_id_b").alias("doc_id_a")))
        & (F.least("rest_a", "rest_b") * (100 + least) >= (F.col("n_a") + F.col("n_b")) * least)
    ).select("doc_id_a", "doc_id_b", "component_a", "component_b", (F.col("n_a") + F.col("n_b")).alias("total")).distinct(), "open-pairs")
    common = pairs.join(held.select(F.col("doc_id").alias("doc_id_a"), "shingle"), "doc_id_a").join(
        held.select(F.col("doc_id").alias("doc_id_b"), "shingle"), ["doc_id_b", "shingle"])
    return common.groupBy(*pairs.columns).count().where(F.col("count") * (100 + least) >= F.col("total") * least).select(
        F.col("component_a").alias("a"), F.col("component_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, least_percent: int = 75) -> DataFrame:
    """Group documents whose sets of 5-word shingles overlap by ``least_percent`` or more.

    1. Documents with equal sets are one class; each class has a MinHash signature.
    2. The forest: classes are sorted by each of TREES signature orders. Neighbours with a long
       enough common prefix are candidates; the prefix is longer in crowded regions.
    3. Candidates that hang together are compared, each with each, on their full sets, in blocks
       of bounded size. A group that exceeds a block is cut ORDERS times, each time in another
       order, so most near copies meet in a block.
    4. Confirmed links are joined to components. Where a cut group is left in several, all links
       between them are found by joining documents on their rarest shingles.

    A pair at exactly 0.75 is a candidate with a probability of 0.9999 in a sparse region and of
    0.997 in a crowded one; no link below the threshold is made.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest doc_id reachable by links, itself included) and ``kept``.
    A text of fewer than five words is one shingle; null or blank texts are linked with nothing;
    rows repeated under one doc_id are one document; rows without doc_id come back unlinked.
    """
    schema = "doc_id long, n_shingles long, set_key binary, signature binary"
    rows = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_signatures, schema), "signatures")
    classes = stage(rows.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")), "classes")
    step = 2 * LEVELS
    trees = classes.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "tree", F.col("signature").substr(F.col("tree") * step + 1, F.lit(step)).alias("prefix"), "doc_id")
    near = trees.repartitionByRange("tree", "prefix", "doc_id").sortWithinPartitions("tree", "prefix", "doc_id").mapInArrow(
        _regions, "a long, b long")
    groups = connected_components(near).join(classes, F.col("id") == F.col("doc_id")).select("label", "doc_id", "n_shingles", "signature")
    groups = stage(groups, "candidate-groups")
    sizes = stage(groups.groupBy("label").agg(
        ((F.count(F.lit(1)) > BLOCK_DOCS) | (F.sum("n_shingles") > BLOCK_SHINGLES)).alias("large")), "group-sizes")
    turns = groups.join(sizes, "label").withColumn("turn", F.explode(F.sequence(
        F.lit(0), F.when(F.col("large"), ORDERS - 1).otherwise(0))))
    place = F.when(F.col("large"), F.struct(
        F.col("signature").substr(F.col("turn") * step + 1, F.lit(step)).alias("prefix"), "doc_id"))
    ordered = turns.select("label", "turn", place.alias("place"), "large", "doc_id", "n_shingles").repartitionByRange(
        "label", "turn", "place").sortWithinPartitions("label", "turn", "place")
    blocks = stage(ordered.mapInArrow(
        partial(_blocks, most_docs=BLOCK_DOCS, most_shingles=BLOCK_SHINGLES), "doc_id long, block long"), "blocks")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(blocks, "doc_id")

    def confirm(block: pa.Table) -> pa.Table:
        doc = block["doc_id"].to_numpy()
        _, once = np.unique(doc, return_index=True)
        block = block.take(pa.array(once)).combine_chunks()
        doc, text = doc[once], block["text"]
        label = linked_labels([x for part in text.chunks for x in shingle_sets(part)], least_percent)
        return pa.table({"a": doc[label], "b": doc})

    links = texts.groupBy("block").applyInArrow(confirm, "a long, b long")
    components = stage(connected_components(links).select(F.col("id").alias("doc_id"), F.col("label").alias("component")), "block-components")
    members = groups.join(sizes.where("large"), "label").join(components, "doc_id").select(
        "label", "doc_id", "component", F.col("n_shingles").alias("n"))
    split = members.groupBy("label").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    members = stage(members.join(split.select("label"), "label").drop("label"), "open-documents")
    merged = connected_components(_links_across(docs, members, least_percent))
    found = stage(classes.join(components, "doc_id", "left").join(merged, F.col("component") == F.col("id"), "left").select(
        "set_key", F.coalesce("label", "component", "doc_id").alias("component")), "components")
    component = F.coalesce("component", "doc_id")
    return rows.drop("signature").join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
