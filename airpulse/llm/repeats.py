"""Passages that repeat an earlier one, found exactly without listing every window.

A window is a fixed number of symbols in a row: bytes or words. A window counts as repeated if
the same symbols also start at an earlier place. Hashing every window of a corpus would move many
times its size, so windows travel in runs:

1. The k-gram with the smallest hash in a window is its anchor. Neighbouring windows mostly share
   an anchor and form a run; equal windows have equal anchors, at the same distance.
2. Runs meet by anchor. A run whose whole text also occurs earlier is repeated altogether. A run
   whose anchor occurs nowhere else holds no repeated window.
3. Only what is left, the edges of repeated passages, is compared window by window. These runs meet
   by anchor again, now with their symbols, and are unfolded into windows where they meet.

Within a task's share of text, repeats are settled at once, so a passage that very many documents
hold sends a few rows from each share, not one from each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.llm.wordhash import SYMBOLS, Stretches, chunks, scramble, words
from airpulse.sinks.staged import stage

ASK, REPEATED, COMPARE = 0, 1, 2
PLACE_BITS = np.uint64(31)
PLACE = np.uint64((1 << 31) - 1)
NO_ID = (1 << 63) - 1
SLICE = 4_000
ROWS = "anchor long, text_key long, doc_id long, start long, n long, state int"
EDGES = "anchor long, doc_id long, start long, n long, symbols binary"
SPANS = "doc_id long, start long, n long, state int"


@dataclass(frozen=True)
class Windows:
    """What a window is: how many bytes or words, and how long its anchor."""

    length: int
    anchor: int
    of_words: bool
    other_document: bool  # only an earlier document counts, not an earlier place in the same one

    def symbols(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of the texts in a row, where each text starts, and the symbols' first and last bytes."""
        if not self.of_words:
            return SYMBOLS[data], starts, np.empty(0, int), np.empty(0, int)
        begin, end, first = words(data, starts)
        return Stretches(SYMBOLS[data]).hash(begin, end), first, begin, end


def _runs(hashes: Stretches, starts: np.ndarray, w: Windows) -> tuple[np.ndarray, ...]:
    """Start and length of each run of windows, with the hashes of its anchor and its whole text."""
    n = starts[-1]
    size = np.diff(starts)
    room = np.maximum(size - w.length + 1, 0)
    at = np.arange(room.sum()) + np.repeat(starts[:-1] - (np.cumsum(room) - room), room)
    if not len(at):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    place = np.arange(n - w.anchor + 1)
    gram = hashes.hash(place, place + w.anchor)
    least = (gram >> PLACE_BITS << PLACE_BITS) | place.astype(np.uint64)
    span, wide = 1, w.length - w.anchor + 1
    while span < wide:
        step = min(span, wide - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least[at] & PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (np.diff(at) != 1)])
    count = np.diff(np.r_[first, len(at)])
    start = at[first]
    return start, count, gram[anchor[first]], hashes.hash(start, start + count + w.length - 1)


def _settle(anchor, text_key, doc, start, w: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order; in it, which rows repeat an earlier one, and the number of each text among its anchor's."""
    order = np.lexsort([start, doc, text_key, anchor])
    anchor, text_key, doc, start = anchor[order], text_key[order], doc[order], start[order]
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    new_text = new_anchor | np.r_[True, text_key[1:] != text_key[:-1]]
    head = np.flatnonzero(new_text)[np.cumsum(new_text) - 1]
    later = doc > doc[head]
    if not w.other_document:
        later |= start > start[head]
    texts = np.cumsum(new_text)
    return order, later, texts - texts[np.flatnonzero(new_anchor)[np.cumsum(new_anchor) - 1]]


def _rows(anchor, text_key, doc, start, n, w: Windows) -> pa.RecordBatch:
    """Runs of one share of text; what the share itself can settle goes to any task."""
    order, later, text = _settle(anchor, text_key, doc, start, w)
    anchor, text_key, doc, start, n = (x[order] for x in (anchor, text_key, doc, start, n))
    state = np.where(later, REPEATED, np.where(text > 1, COMPARE, ASK)).astype("i4")
    anchor = np.where(state == ASK, anchor, scramble(doc.astype(np.uint64) + start.astype(np.uint64)))
    return pa.RecordBatch.from_pydict({"anchor": anchor.view("i8"), "text_key": text_key.view("i8"),
                                       "doc_id": doc, "start": start, "n": n, "state": state})


def _send_runs(batches: Iterator[pa.RecordBatch], w: Windows) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc = batch["doc_id"].to_numpy()
        for at, data, starts in chunks(batch["text"]):
            symbols, starts, *_ = w.symbols(data, starts)
            start, n, anchor, text_key = _runs(Stretches(symbols), starts, w)
            text = np.searchsorted(starts, start, "right") - 1
            yield _rows(anchor, text_key, doc[at + text], start - starts[text], n, w)


def _decide(batches: Iterator[pa.RecordBatch], w: Windows) -> Iterator[pa.RecordBatch]:
    """Tell the repeated runs, and those to compare by window, from the rest."""
    parts = list(batches)
    if not sum(part.num_rows for part in parts):
        return
    rows = pa.Table.from_batches(parts)
    anchor, text_key, doc, start, n, state = (rows[c].to_numpy() for c in rows.column_names)
    settled = state != ASK
    yield pa.RecordBatch.from_pydict({"doc_id": doc[settled], "start": start[settled], "n": n[settled], "state": state[settled]})
    anchor, text_key, doc, start, n = (x[~settled] for x in (anchor, text_key, doc, start, n))
    if not len(doc):
        return
    order, later, text = _settle(anchor, text_key, doc, start, w)
    head = np.cumsum(np.r_[True, np.diff(anchor[order]) != 0]) - 1
    several = np.maximum.reduceat(text, np.flatnonzero(np.r_[True, np.diff(head) != 0]))[head] > 0
    keep = later | several
    order, later = order[keep], later[keep]
    yield pa.RecordBatch.from_pydict({"doc_id": doc[order], "start": start[order], "n": n[order],
                                      "state": np.where(later, REPEATED, COMPARE).astype("i4")})


def _send_edges(batches: Iterator[pa.RecordBatch], w: Windows) -> Iterator[pa.RecordBatch]:
    """Runs of the windows that are still to compare, each with its symbols."""
    for batch in batches:
        doc, spans = batch["doc_id"].to_numpy(), batch["spans"].to_pylist()
        for at, data, starts in chunks(batch["text"]):
            symbols, starts, *_ = w.symbols(data, starts)
            edges = []
            for i in range(len(starts) - 1):
                x = np.frombuffer(spans[at + i], "<i8").reshape(-1, 3)
                edges += [(doc[at + i], start, starts[i] + start, min(n + w.length - 1, starts[i + 1] - starts[i] - start))
                          for start, n, _ in x.tolist()]
            owner, place, first, n = np.array(edges, np.int64).reshape(-1, 4).T
            cuts = np.concatenate([[0], np.cumsum(n)])
            taken = np.repeat(first - cuts[:-1], n) + np.arange(cuts[-1])
            start, count, anchor, text_key = _runs(Stretches(symbols[taken]), cuts, w)
            edge = np.searchsorted(cuts, start, "right") - 1
            owner, place = owner[edge], place[edge] + start - cuts[edge]
            order, later, _ = _settle(anchor, text_key, owner, place, w)
            sent = (symbols if w.of_words else data)[taken]
            texts = [b"" if done else sent[x:y].tobytes() for x, y, done in zip(
                start[order].tolist(), (start + count + w.length - 1)[order].tolist(), later.tolist())]
            yield pa.RecordBatch.from_pydict({
                "anchor": anchor[order].view("i8"), "doc_id": owner[order], "start": place[order], "n": count[order],
                "symbols": pa.array(texts, pa.binary())})


def _compare(batches: Iterator[pa.RecordBatch], w: Windows) -> Iterator[pa.RecordBatch]:
    """The windows that repeat an earlier one, among runs in the order of anchor, document and start.

    A few thousand runs are unfolded at a time. Of an anchor that goes on in the next ones, the first
    window of each kind is remembered.
    """
    known, last = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)), None
    for batch in batches:
        for part in (batch.slice(at, SLICE) for at in range(0, batch.num_rows, SLICE)):
            anchor, doc, start, n = (part[c].to_numpy() for c in ("anchor", "doc_id", "start", "n"))
            texts = part["symbols"].to_pylist()
            done = np.array([not text for text in texts])
            n_sent = np.where(done, 0, n)
            raw = np.frombuffer(b"".join(texts), np.uint64 if w.of_words else np.uint8)
            begin = np.concatenate([[0], np.cumsum(np.where(done, 0, n + w.length - 1))])[:-1]
            inner = np.arange(n_sent.sum()) - np.repeat(np.cumsum(n_sent) - n_sent, n_sent)
            place = np.repeat(begin, n_sent) + inner
            key = Stretches(raw if w.of_words else SYMBOLS[raw]).hash(place, place + w.length)
            owner, at = np.repeat(doc, n_sent), np.repeat(start, n_sent) + inner
            if anchor[0] != last:
                known = tuple(x[:0] for x in known)
            key, owner, at = (np.concatenate(x) for x in zip(known, (key, owner, at)))
            order, later, _ = _settle(key, np.zeros_like(key), owner, at, w)
            new = order >= len(known[0])
            repeated = order[later & new]
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.concatenate([owner[repeated], doc[done]]), "start": np.concatenate([at[repeated], start[done]]),
                "n": np.concatenate([np.ones(len(repeated), np.int64), n[done]]),
                "state": np.full(len(repeated) + int(done.sum()), REPEATED, "i4")})
            last = anchor[-1]
            heads = order[np.r_[True, np.diff(key[order]) != 0]] if len(order) else order
            of_last = np.concatenate([np.full(len(known[0]), anchor[0] == last), np.repeat(anchor == last, n_sent)])
            heads = heads[of_last[heads]]
            known = key[heads], owner[heads], at[heads]


def _by_document(spans: DataFrame) -> DataFrame:
    """Each document's spans as packed triples (start, number of windows, state)."""
    return spans.repartition("doc_id").sortWithinPartitions("doc_id", "start").mapInArrow(
        _packed, "doc_id long, spans binary")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of a partition sorted by document; neighbouring spans become one."""
    rest = np.zeros((0, 4), np.int64)

    def rows(x: np.ndarray) -> pa.RecordBatch:
        joins = np.r_[False, (x[1:, 0] == x[:-1, 0]) & (x[1:, 3] == x[:-1, 3]) & (x[1:, 1] == x[:-1, 1] + x[:-1, 2])]
        head = np.flatnonzero(~joins)
        x = np.column_stack([x[head, :2], np.add.reduceat(x[:, 2], head), x[head, 3]])
        cut = np.flatnonzero(np.r_[True, x[1:, 0] != x[:-1, 0]])
        return pa.RecordBatch.from_pydict({"doc_id": x[cut, 0], "spans": pa.array(
            [part[:, 1:].astype("<i8").tobytes() for part in np.split(x, cut[1:])], pa.binary())})

    for batch in batches:
        rest = np.concatenate([rest, np.column_stack([batch[c].to_numpy() for c in ("doc_id", "start", "n", "state")])])
        whole = np.searchsorted(rest[:, 0], rest[-1, 0]) if len(rest) else 0
        if whole:
            yield rows(rest[:whole])
            rest = rest[whole:]
    if len(rest):
        yield rows(rest)


Remove = Callable[[bytes, np.ndarray, np.ndarray, np.ndarray], tuple]


def _finish(batches: Iterator[pa.RecordBatch], w: Windows, remove: Remove, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Cut the repeated spans out of the texts."""
    for batch in batches:
        doc, packed = batch["doc_id"].to_pylist(), batch["spans"].to_pylist()
        for at, data, starts in chunks(batch["text"]):
            _, first, begin, end = w.symbols(data, starts) if w.of_words else (None, starts, starts, starts)
            rows = []
            for i in range(len(starts) - 1):
                x, n = np.frombuffer(packed[at + i] or b"", "<i8").reshape(-1, 3), first[i + 1] - first[i]
                edge = np.zeros(n + 1, np.int64)
                np.add.at(edge, np.minimum(x[:, 0], n), 1)
                np.add.at(edge, np.minimum(x[:, 0] + x[:, 1] + w.length - 1, n), -1)
                gone, own = np.cumsum(edge[:-1]) > 0, slice(first[i], first[i + 1])
                text = data[starts[i]:starts[i + 1]].tobytes()
                rows.append((doc[at + i], *remove(text, gone, begin[own] - starts[i], end[own] - starts[i]))[:len(schema)])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def without_repeats(docs: DataFrame, w: Windows, remove: Remove, result: pa.Schema) -> DataFrame:
    """Apply ``remove`` to every text, given which of its symbols lie in a repeated window.

    Earlier means a smaller doc_id, then an earlier start. A null text is empty; a null doc_id
    comes after all others. Rows repeated under one doc_id are one document, which doesn't
    repeat itself. Two 64-bit hashes that agree by chance (about n * n / 2 ** 65 for n runs) are
    taken for equal texts. ``result`` may leave out the last values that ``remove`` returns.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    runs = stage(docs.mapInArrow(partial(_send_runs, w=w), ROWS).repartition("anchor").mapInArrow(partial(_decide, w=w), SPANS),
                 "repeated-runs")
    edges = docs.join(_by_document(runs.where(f"state = {COMPARE}")), "doc_id").mapInArrow(partial(_send_edges, w=w), EDGES)
    same = stage(edges.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(
        partial(_compare, w=w), SPANS), "repeated-windows")
    repeated = _by_document(runs.where(f"state = {REPEATED}").unionByName(same))
    types = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return docs.join(repeated, "doc_id", "left").mapInArrow(
        partial(_finish, w=w, remove=remove, schema=result), ", ".join(f"{f.name} {types[f.type]}" for f in result)
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
