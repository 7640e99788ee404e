"""Stretches of text that repeat a few words over and over.

A run is a stretch of consecutive words with smallest period q, that is, words q apart are the
same, which is as long as it can be. Every run holds a Lyndon word of length q, its root, that is
the longest one to start at its place, under one of two opposite orders of the words. The
longest Lyndon words come from the first phase of Baier's suffix sorting, which gathers places in
groups by what they start with. A root that follows itself is then extended in both directions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airpulse.llm.wordhash import SYMBOLS, Stretches, chunks, scramble, words

LEAST_WORDS, LEAST_PERIODS = 6, 4
NEVER = np.int64(1) << 40
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    Groups are visited from the greatest down. Each member lengthens the nearest place before it that
    lies in a lower group; places lengthened alike form new groups, just above the one they leave.
    """
    n = len(symbols)
    length, group, before, done = [1] * n, symbols[:], list(range(-1, n - 1)), [False] * n
    members: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        members.setdefault(symbol, []).append(i)
    lower, previous = {}, None
    for g in sorted(members):
        lower[g] = previous
        previous = g
    upper = {below: g for g, below in lower.items()}
    upper[previous] = None
    new, g = max(members, default=0) + 1, previous
    while g is not None:
        here = [i for i in members.pop(g) if group[i] == g]
        for i in here:
            done[i] = True
        more: dict[int, int] = {}
        for i in here:
            j = before[i]
            while j >= 0 and done[j]:
                j = before[j]
            k = i
            while k != j and before[k] != j:  # later searches take the short way
                before[k], k = j, before[k]
            if j >= 0:
                more[j] = more.get(j, 0) + 1
        if more:
            step, moved = length[here[0]], {}
            for j, times in more.items():
                moved.setdefault((-times, group[j]), []).append(j)
            for (times, old), places in sorted(moved.items()) if len(moved) > 1 else moved.items():
                above = upper[old]
                lower[new], upper[new], upper[old], lower[above] = old, above, new, new
                for j in places:
                    length[j] -= times * step
                    group[j] = new
                members[new] = places
                new += 1
        g = lower[g]
    return length


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays share from their start on."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        differ = a[at:min(at + step, n)] != b[at:min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return n


def _runs_at(key: np.ndarray, first: int, end: int) -> set[tuple[int, int, int]]:
    """Start, length and period of the runs of a text that lie between two of its words or reach beyond."""
    kinds, symbol = np.unique(key[first:end], return_inverse=True)
    hashes, found = Stretches(key[first:end]), set()
    for order in (symbol, len(kinds) - 1 - symbol):
        period = np.array(lyndon_lengths(order.tolist()))
        root = hashes.hash(np.arange(len(period)), np.arange(len(period)) + period)
        place = np.flatnonzero(np.arange(len(period)) + 3 * period <= len(period))
        follows = lambda i, j: (period[i] == period[j]) & (root[i] == root[j])
        q = period[place]
        place = place[follows(place, place + q) & follows(place, place + 2 * q)]
        q = period[place]
        place = place[(place < q) | ~follows(place, np.maximum(place - q, 0))]
        for i, q in zip((place + first).tolist(), period[place].tolist()):
            after = _agree(key[i:], key[i + q:])
            ahead = _agree(key[:i][::-1], key[:i + q][::-1])
            if after + ahead + q >= max(LEAST_WORDS, LEAST_PERIODS * q):
                found.add((i - ahead, after + ahead + q, q))
    return found


def _repetitive(key: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches begin and end outside which no run can lie.

    In a run of period q all but the first q triples of words were seen at most q words before, so
    only stretches of such triples, three quarters of a run long, need a closer look.
    """
    n = len(key)
    if n < LEAST_WORDS:
        return np.zeros(0, int), np.zeros(0, int)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    triple = scramble(scramble(scramble(key[:-2] + text[:-2]) + key[1:-1]) + key[2:])
    order = np.argsort(triple, kind="stable")
    since = np.full(n - 2, NEVER)
    since[order[1:]] = np.where(triple[order[1:]] == triple[order[:-1]], np.diff(order), NEVER)
    since[text[2:] != text[:-2]] = NEVER
    inside, q = np.zeros(n + 1, np.int32), 1
    while LEAST_PERIODS * q <= np.diff(first).max():
        near = np.zeros(n, bool)
        near[1:-1] = since < 2 * q
        change = np.flatnonzero(near[1:] != near[:-1])
        begin, end = change[::2], change[1::2]
        long = end - begin >= (3 * q - 2 if q > 1 else 3)
        np.add.at(inside, np.maximum(begin[long] - 2 * q + 1, 0), 1)
        np.add.at(inside, np.minimum(end[long] + 2, n), -1)
        q *= 2
    held = np.r_[False, np.cumsum(inside[:-1]) > 0, False]
    begin, end = held[1:-1] & ~held[:-2], held[1:-1] & ~held[2:]
    cut = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < n)]
    begin[cut], end[cut - 1] = held[1:-1][cut], held[1:-1][cut - 1]
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, starts in chunks(batch["text"]):
            begin, end, first = words(data, starts)
            key = Stretches(SYMBOLS[data]).hash(begin, end)
            found: dict[int, set] = defaultdict(set)
            a, b = _repetitive(key, first)
            for x, y in zip(a.tolist(), b.tolist()):
                if y - x >= LEAST_WORDS:
                    i = int(np.searchsorted(first, x, "right")) - 1
                    found[i] |= _runs_at(key[first[i]:first[i + 1]], x - int(first[i]), y - int(first[i]))
            runs, kept = [], []
            for i in range(len(starts) - 1):
                mine = sorted(found.get(i, ()), key=lambda r: (r[0], r[2]))
                left = data[starts[i]:starts[i + 1]].tobytes().split()
                if mine:
                    edge = np.zeros(len(left) + 1, np.int64)
                    for start, length, period in mine:
                        edge[start + period] += 1
                        edge[start + length] -= 1
                    left = list(compress(left, (np.cumsum(edge[:-1]) == 0).tolist()))
                kept.append(b" ".join(left).decode())
                runs.append([dict(zip(("start", "length", "period"), run)) for run in mine])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, len(runs)), pa.array(np.diff(first)), pa.array(runs, kind), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find every run of at least six words and four periods, and the text with each run cut to one period.

    Words are runs of characters other than ASCII white space, compared unchanged and numbered from 0.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (start, length and period, in
    words, by start and then period) and ``collapsed``, the words left joined by single spaces. A null or empty
    text has no words; repeated rows are treated one by one; other columns are ignored. Words are
    told apart by 64-bit hashes.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_find, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")
