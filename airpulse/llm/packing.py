"""Packing tokenized documents into fixed-length sequences by bin completion."""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpulse.sinks.staged import stage

END_ID = 1
CACHED_WORDS = 800_000  # about 200 bytes each, in every Python worker
ODD_SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to str.split, but not to the vocabulary


class _Known(dict):
    """Ids of words; a word not known yet gets room that is filled later."""

    def __init__(self) -> None:
        self.room: dict[str, bytearray] = {}

    def __missing__(self, word: str) -> bytearray:
        return self.room.setdefault(word, bytearray())


class WordTokenizer:
    """Token ids of texts, with the ids of each word remembered.

    The vocabulary's tokens never span white space, so a text's ids are those of its words
    in a row. Words of letters alone are encoded many at a time and cut apart at the tokens
    that end a word.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known = _Known()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, words: list[str]) -> None:
        for word, got in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(got.ids, "<u4").tobytes()

    def _encode_letters(self, words: list[str]) -> None:
        for at in range(0, len(words), 2000):
            part = words[at:at + 2000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) != len(part):
                self._encode(part)
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(part, (cuts * 4).tolist()):
                self.known[word] = data[start:end]
                start = end

    def _learn(self, words: Iterable[str]) -> None:
        split, letters, others = {}, set(), []
        for word in words:
            core = word[:-1] if word[-1] in ",.;:!?" else word
            if core.isalpha():
                core = core.lower() if core.isascii() else core
                split[word] = core, word[len(core):]
                letters.add(core)
            else:
                others.append(word)
        marks = {mark for _, mark in split.values() if mark}
        self._encode([x for x in others + list(marks) if x not in self.known])
        self._encode_letters([x for x in letters if x not in self.known])
        for word, (core, mark) in split.items():
            self.known[word] = self.known[core] + (self.known[mark] if mark else b"")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        texts = [[x for x in re.split(r"[^\S\x1c-\x1f]+", text) if x] if ODD_SEPARATORS.search(text) else text.split()
                 for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found = [list(map(self.known.__getitem__, text)) for text in texts]
        new, self.known.room = self.known.room, {}
        self._learn(new)
        for word, room in new.items():
            room += self.known[word]
        return [b"".join(ids) for ids in found]


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One for each Python worker, so that later tasks find the words of earlier ones."""
    return WordTokenizer(definition)


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, capacity: int, with_ids: bool
            ) -> Iterator[pa.RecordBatch]:
    """Tokenize and cut documents; ``rank`` numbers the pieces of each length within the task."""
    tokenizer, task = _tokenizer(definition), TaskContext.get().partitionId()
    seen, end = np.zeros(capacity + 1, np.int64), np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            ids = [x + end for x in tokenizer.encode([x or "" for x in part["text"].to_pylist()])]
            cut = [(i, k, x[k * capacity * 4:(k + 1) * capacity * 4]) for i, x in enumerate(ids)
                   for k in range(-(-len(x) // (4 * capacity)))]
            piece, length = np.array([k for _, k, _ in cut]), np.array([len(x) // 4 for *_, x in cut])
            rank = seen[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
            seen += np.bincount(length, minlength=capacity + 1)
            columns = {"doc_id": part["doc_id"].take(pa.array([i for i, *_ in cut])), "piece": piece.astype("i4"),
                       "start": piece * capacity, "length": length,
                       "ids_crc32": np.array([zlib.crc32(x) for *_, x in cut], "i8"),
                       "task": np.full(len(cut), task), "rank": rank}
            if with_ids:
                columns["ids"] = pa.array([np.frombuffer(x, "<u4").astype("i4") for *_, x in cut], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)


def _fillings(lengths: list[int], left: dict[int, int], room: int, tries: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with what is left, least waste first.

    ``lengths`` are in ascending order. The search takes long pieces first, so its first leaf is
    the best-fit filling, which stands until one with less waste is found. A filling is dominated,
    and left out, if one more piece would fit or a piece could be swapped for a longer one.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    taken: Counter = Counter()
    budget = [tries]

    def longer_fits(items: list[int], waste: int) -> bool:
        for item in set(items):
            at = bisect_right(lengths, item + waste) - 1
            while at >= 0 and lengths[at] > item:
                if left[lengths[at]] > taken[lengths[at]]:
                    return True
                at -= 1
        return False

    def search(items: list[int], room: int, most: int) -> bool:
        """True once nothing better can be found."""
        at, leaf = bisect_right(lengths, min(room, most)) - 1, True
        while at >= 0 and budget[0] > 0:
            item = lengths[at]
            if left[item] > taken[item]:
                leaf = False
                budget[0] -= 1
                most_copies = min(left[item] - taken[item], room // item)
                taken[item] += most_copies
                done = search(items + [item] * most_copies, room - item * most_copies, item - 1)
                taken[item] -= most_copies
                if done:
                    return True
            at -= 1
        if leaf and not longer_fits(items, room):
            found.append((room, tuple(items)))
            return room == 0
        return False

    search([], room, room)
    return [items for _, items in sorted(found, key=lambda x: x[0])[:4]] or [()]


def complete_bins(counts: dict[int, int], capacity: int, nodes: int = 20_000, tries: int = 200
                  ) -> list[tuple[int, tuple[int, ...]]]:
    """Pack ``counts[length]`` pieces of each length into as few bins of ``capacity`` as found.

    Branch and bound: each step fills the bin of the longest piece left, in the way that wastes
    least, as often as the pieces allow. Other fillings are tried in turn while the waste so far
    leaves room for a better packing than the best known, until the lower bound is met or
    ``nodes`` steps are spent. Returns (number of bins, lengths in each of them).
    The work depends on the number of different lengths, not on the number of pieces.
    """
    left = {k: v for k, v in counts.items() if v > 0}
    lengths, total = sorted(left), sum(k * v for k, v in left.items())
    least = -(-total // capacity)
    best: list[tuple[int, tuple[int, ...]]] = []
    fewest = None
    stack: list[list] = []  # [fillings still to try, applied (times, items) or None]
    bins = 0

    def change(times: int, items: tuple[int, ...], sign: int) -> None:
        for item, n in Counter(items).items():
            if left.get(item, 0) == 0:
                lengths.insert(bisect_left(lengths, item), item)
            left[item] = left.get(item, 0) + sign * n * times
            if left[item] == 0:
                lengths.pop(bisect_left(lengths, item))

    while True:
        if lengths:
            longest = lengths[-1]
            left[longest] -= 1
            options = [(longest, *x) for x in _fillings(lengths, left, capacity - longest, tries)]
            left[longest] += 1
            stack.append([options[::-1], None])
        elif fewest is None or bins < fewest:
            fewest, best = bins, [top[1] for top in stack]
        while stack:  # the next untried filling, from the last step backwards
            top = stack[-1]
            if top[1]:
                change(*top[1], 1)
                bins -= top[1][0]
                top[1] = None
            rest = sum(k * left[k] for k in lengths) if fewest is not None else 0
            if not top[0] or fewest is not None and (fewest <= least or nodes <= 0 or bins + -(-rest // capacity) >= fewest):
                stack.pop()
                continue
            nodes -= 1
            items = top[0].pop()
            times = min(left[k] // n for k, n in Counter(items).items())
            change(times, items, -1)
            top[1] = times, items
            bins += times
            break
        if not stack:
            return best


def _places(bins: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """For runs of equal pieces: length, first rank, first sequence, pieces a sequence, offset."""
    rows, used, first = [], Counter(), 0
    for times, items in bins:
        offset = 0
        for length, n in sorted(Counter(items).items(), reverse=True):
            rows.append((length, used[length], first, n, offset))
            used[length] += times * n
            offset += length * n
        first += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placed(batches: Iterator[pd.DataFrame], places: np.ndarray) -> Iterator[pd.DataFrame]:
    base = np.int64(1) << 48  # ranks stay far below this
    starts = places[:, 0] * base + places[:, 1]
    for rows in batches:
        run = places[np.searchsorted(starts, rows["length"] * base + rows["rank"], "right") - 1]
        rank = rows["rank"].to_numpy() - run[:, 1]
        yield rows.assign(sequence_id=run[:, 2] + rank // run[:, 3], offset=run[:, 4] + rank % run[:, 3] * run[:, 0]
                          ).drop(columns=["task", "rank"])


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096,
                   with_ids: bool = False) -> DataFrame:
    """Pack tokenized documents into as few sequences of at most ``capacity`` tokens as found.

    A document is its token ids and a closing id 1; only longer ones are cut, at multiples of
    ``capacity``. The packing is solved over the number of pieces of each length, a table of
    at most ``capacity`` rows, so it is global and the driver's work doesn't grow with the
    input. Pieces then find their place by their rank among the pieces of their length.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, ``with_ids``, the token ``ids``. A null or empty text is
    the closing id alone; repeated rows are packed as often as they occur.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task long, rank long"
    schema += ", ids array<int>" if with_ids else ""
    pieces = stage(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pieces(batches, definition, capacity, with_ids), schema), "pieces")
    by_task = stage(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "lengths-by-task")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(complete_bins(counts, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = stage(by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")),
                  "ranks-by-task")
    ranked = pieces.join(ahead, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("ahead"))
    out = [c for c in pieces.columns if c not in ("task", "rank")] + ["sequence_id", "offset"]
    types = dict(pieces.dtypes) | {"sequence_id": "bigint", "offset": "bigint"}
    return ranked.select(*pieces.columns).mapInPandas(
        lambda batches: _placed(batches, places), ", ".join(f"{c} {types[c]}" for c in out))
