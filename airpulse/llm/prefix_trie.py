"""Which beginnings conversations share, and what a cache of common beginnings would save.

All beginnings form a tree: its nodes are the distinct sequences of first turns. Figures of whole
subtrees are passed from the leaves to the root, each node sending its totals forward to the time
when its parent is processed. Nodes that few conversations pass through lie in subtrees that one
task can hold; the few nodes above those, which very many share, come last.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.sinks.staged import stage

SHARED_NODES = 2_000        # at most so many nodes are processed last, in one task
QUEUE_ENTRIES = 500_000     # messages held in memory before some go to disk
ROOT = hashlib.sha256(b"").digest()[:16]
STEPS = "conv_id long, depth long, node binary, parent binary, chars long, last boolean"
TOTALS = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long")


class SpillingQueue:
    """A priority queue of tuples that keeps only its newest entries in memory.

    When it is full, its entries go to a temporary file in order, and come back one by one."""

    def __init__(self, room: int = QUEUE_ENTRIES):
        self.room, self.heap, self.runs = room, [], []

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.room:
            file = tempfile.TemporaryFile()
            for item in sorted(self.heap):
                pickle.dump(item, file)
            file.seek(0)
            self.heap = []
            self._next(file)

    def _next(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def pop_below(self, limit: tuple) -> Iterator[tuple]:
        """Take out all entries less than ``limit``, the least first."""
        while True:
            if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
                if not self.runs[0][0] < limit:
                    return
                entry, _, file = heapq.heappop(self.runs)
                self._next(file)
            elif self.heap and self.heap[0] < limit:
                entry = heapq.heappop(self.heap)
            else:
                return
            yield entry


def pass_forward(nodes: Iterable[tuple], room: int = QUEUE_ENTRIES) -> Iterator[tuple]:
    """Add every node's totals to its parent's.

    ``nodes`` are (tree, -depth, node, parent, conv_id, n_convs, children, leaves, saved), in ascending order, so that
    children come before parents; the last three start with what other trees have sent. Yields the
    nodes with full totals and the parent's conv_id, which is None for the top of a tree.
    """
    queue = SpillingQueue(room)

    def row(entry, parent_conv):
        _, depth, _, node, parent, conv, *totals = entry
        return (node, parent, -depth + 1, conv, parent_conv, *totals)

    for tree, depth, node, parent, conv, n_convs, children, leaves, saved in nodes:
        for entry in queue.pop_below((tree, depth, node)):
            yield row(entry, None)  # its parent isn't here: the top of the tree before
        for entry in queue.pop_below((tree, depth, node + b"\0")):
            children, leaves, saved = children + 1, leaves + entry[-2], saved + entry[-1]
            yield row(entry, conv)
        queue.push((tree, depth + 1, parent or b"", node, parent, conv, n_convs, children, leaves or 1, saved))
    for entry in queue.pop_below((b"\xff" * 17,)):
        yield row(entry, None)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the node that each turn of a conversation leads to; rows without a key stand for no turn."""
    open_row, conv, depth, node = None, None, 0, ROOT
    for batch in batches:
        rows = []
        for c, key, chars in zip(*(batch[name].to_pylist() for name in ("conv_id", "key", "chars"))):
            if c != conv:
                if open_row:
                    rows.append((*open_row, True))
                conv, depth, node = c, 0, ROOT
                open_row = (c, 0, ROOT, None, 0)
            if key is not None:
                parent, node, depth = node, hashlib.sha256(node + key).digest()[:16], depth + 1
                rows.append((*open_row, False))
                open_row = (c, depth, node, parent, chars)
        yield _batch(rows, STEPS)
    if open_row:
        yield _batch([(*open_row, True)], STEPS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def nodes():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))
    rows = []
    for row in pass_forward(nodes()):
        rows.append(row)
        if len(rows) == 10_000:
            yield _batch(rows, TOTALS)
            rows = []
    yield _batch(rows, TOTALS)


def _subtree_totals(nodes: DataFrame, tree: str, tasks: int | None = None) -> DataFrame:
    """Totals of the nodes of each ``tree``, which one task holds."""
    keys = ["tree", "level", "node"]
    rows = nodes.select(F.col(tree).alias("tree"), (-F.col("depth")).alias("level"), "node", "parent", "conv_id", "n_convs",
                        "n_children", "n_leaves", "saved_tokens")
    return (rows.repartition("tree") if tasks is None else rows.repartition(tasks)).sortWithinPartitions(*keys).mapInArrow(
        _totals, TOTALS)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of each node, as text, in pieces of bounded length."""
    node, first, ids = None, None, []
    for batch in batches:
        rows = []
        for n, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if n != node or len(ids) == 10_000:
                if ids:
                    rows.append((node, first, ",".join(ids)))
                node, first, ids = n, conv, []
            ids.append(str(conv))
        yield _batch(rows, "node binary, first long, ids string")
    if ids:
        yield _batch([(node, first, ",".join(ids))], "node binary, first long, ids string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        rows = []
        for n, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if n == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                rows.append((node, digest.hexdigest()))
            node, digest = n, hashlib.sha256(ids.encode())
        yield _batch(rows, "node binary, ends_sha256 string")
    if digest:
        yield _batch([(node, digest.hexdigest())], "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of the beginnings that conversations share.

    ``turns`` (conv_id, turn, role, text) is ordered by turn within a conversation, null first; turns of the
    same number are ordered by their contents. A null role or text is empty. ``conversations``
    (conv_id) adds those without any turn. Rows without a conv_id are left out.

    Returns one row per distinct sequence of first turns, the empty one included: ``conv_id``, the
    smallest conversation that starts with it, ``depth``, its number of turns, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (of its subtree), ``saved_tokens``, the characters in the subtree that need no second
    reading if common beginnings are kept, and ``ends_sha256``, the digest of the ids of the
    conversations that end there. No conversations give no rows.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    keyed = turns.select(F.col("conv_id").cast("long"), "turn",
                         F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("key"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        none = F.lit(None)
        keyed = keyed.unionByName(conversations.select(F.col("conv_id").cast("long"), none.cast(keyed.schema["turn"].dataType).alias("turn"),
                                                       none.cast("binary").alias("key"), none.cast("long").alias("chars")))
    order = ["conv_id", "turn", "key"]
    steps = stage(keyed.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        _steps, STEPS), "conversation-steps")
    zero = F.lit(0).cast("long")
    nodes = stage(steps.groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).select(
        "node", "parent", "depth", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), "conversation-prefixes")

    # Every row of steps counts for one node, so no more than SHARED_NODES nodes are this common.
    common = steps.count() // SHARED_NODES + 1
    shared = stage(nodes.where((F.col("n_convs") > common) | (F.col("depth") == 0)), "shared-prefixes")
    known = F.broadcast(shared.select(F.col("node").alias("shared"), F.col("conv_id").alias("above")))
    tops = steps.join(known, steps.parent == known.shared, "left_semi").join(known, steps.node == known.shared, "left_anti")
    rare = nodes.join(known, nodes.node == known.shared, "left_anti").join(
        tops.select("conv_id", F.col("node").alias("top")), "conv_id")
    below = stage(_subtree_totals(rare, "top"), "subtree-totals")
    sent = below.where("parent_conv_id IS NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    filled = shared.join(sent, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.coalesce("children", zero).alias("n_children"),
        F.coalesce("leaves", zero).alias("n_leaves"), (F.col("saved_tokens") + F.coalesce("saved", zero)).alias("saved_tokens"))
    above = _subtree_totals(filled.withColumn("tree", F.lit(b"")), "tree", 1)
    linked = below.join(known, below.parent == known.shared, "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*below.columns)

    pieces = steps.where("last").select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id").mapInArrow(_listed, "node binary, first long, ids string")
    ends = pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string")
    return linked.unionByName(above).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
