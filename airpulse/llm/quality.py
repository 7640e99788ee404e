"""Quality scores for texts from a model that can be read as a few tables.

The model is a generalised additive one with pairwise interactions: every trait of a text, such as
its share of capitals, has a table with a figure for each range of values, and a few pairs of traits
have one for each combination of ranges. The figures of a text add up to its score's log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.llm.wordhash import SYMBOLS, Stretches, chunks, words
from airpulse.sinks.staged import stage

SAMPLE = 20_000                # labelled documents of each kind that the model learns from, at most
BINS, PAIR_BINS, PAIRS = 48, 12, 6
ROUNDS, PAIR_ROUNDS, RATE = 200, 60, 0.1
CAUTION = 1.0                  # added to the weight of every leaf, so that few texts move it little

TRAITS = ("words", "word_length", "capitals", "digits", "marks", "signs", "words_with_sign", "words_without_letter",
          "words_said_twice", "new_words", "words_a_line", "lines_said_twice")
LOWER, UPPER, DIGIT, BLANK, MARK, SIGN, INNER = range(7)
KIND = np.full(256, LOWER)
KIND[0x00:0x80] = SIGN
KIND[97:123], KIND[65:91], KIND[48:58] = LOWER, UPPER, DIGIT
KIND[[0x20, *range(0x09, 0x0E)]] = BLANK
KIND[[ord(c) for c in ".,;:?!'\"()-"]] = MARK
KIND[0x80:0xC0] = INNER  # the later bytes of a character
NOT_LINE_END = np.arange(256) == 0x0A


def traits(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of TRAITS for each text, given their UTF-8 bytes in a row. Shares of nothing are 0."""
    n = len(starts) - 1
    kind = KIND[data]
    text = np.repeat(np.arange(n), np.diff(starts))
    count = np.bincount(text * 7 + kind, minlength=7 * n).reshape(n, 7).astype(float)
    hashes = Stretches(SYMBOLS[data])

    def parts(between=None) -> tuple:
        begin, end, first = words(data, starts) if between is None else words(data, starts, between)
        owner, key = np.repeat(np.arange(n), np.diff(first)), hashes.hash(begin, end)
        unique = np.unique(key + owner.astype(np.uint64) * SYMBOLS[0], return_index=True)[1]
        return begin, end, owner, key, np.diff(first), np.bincount(owner[unique], minlength=n)

    begin, end, owner, key, n_words, n_kinds = parts()
    *_, n_lines, n_line_kinds = parts(NOT_LINE_END)
    plain = np.concatenate([[0], np.cumsum((kind == LOWER) | (kind == UPPER) | (kind == DIGIT))])
    signs = np.concatenate([[0], np.cumsum(kind == SIGN)])
    again = (key[1:] == key[:-1]) & (owner[1:] == owner[:-1])
    per_text = lambda which: np.bincount(owner[which], minlength=n)
    share = lambda part, whole: part / np.maximum(whole, 1)
    characters = count.sum(1) - count[:, INNER]
    inked = characters - count[:, BLANK]
    return np.column_stack([
        np.log1p(n_words), share(inked, n_words), share(count[:, UPPER], count[:, LOWER] + count[:, UPPER]),
        share(count[:, DIGIT], inked), share(count[:, MARK], inked), share(count[:, SIGN], inked),
        share(per_text(signs[end] > signs[begin]), n_words), share(per_text(plain[end] == plain[begin]), n_words),
        share(per_text(np.flatnonzero(again) + 1), n_words), share(n_kinds, n_words), np.log1p(share(n_words, n_lines)),
        share(n_lines - n_line_kinds, n_lines)])


@dataclass
class Model:
    """``cuts[i]`` parts the values of trait i, ``tables[i]`` has a figure for each part; ``pairs`` are
    (i, j, cuts of i, cuts of j, figures)."""

    bias: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for i, (cuts, table) in enumerate(zip(self.cuts, self.tables)):
            total += table[np.searchsorted(cuts, x[:, i], "right")]
        for i, j, cuts_i, cuts_j, table in self.pairs:
            total += table[np.searchsorted(cuts_i, x[:, i], "right"), np.searchsorted(cuts_j, x[:, j], "right")]
        return _odds(total)


def _odds(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Values that part the others into about equally filled ranges."""
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _gain(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return pull ** 2 / (weight + CAUTION)


def _shallow_tree(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The figure for each bin by a tree of up to three leaves."""
    pulls, weights = np.r_[0, np.cumsum(pull)], np.r_[0, np.cumsum(weight)]
    leaves = [(0, len(pull))]
    for _ in range(2):
        best = (1e-9, None, None)
        for a, b in leaves:
            if b - a > 1:
                at = np.arange(a + 1, b)
                gain = (_gain(pulls[at] - pulls[a], weights[at] - weights[a]) + _gain(pulls[b] - pulls[at], weights[b] - weights[at])
                        - _gain(pulls[b] - pulls[a], weights[b] - weights[a]))
                best = max(best, (gain.max(), (a, b), int(at[gain.argmax()])), key=lambda x: x[0])
        if best[1]:
            (a, b), cut = best[1:]
            leaves = [leaf for leaf in leaves if leaf != (a, b)] + [(a, cut), (cut, b)]
    out = np.zeros(len(pull))
    for a, b in leaves:
        out[a:b] = (pulls[b] - pulls[a]) / (weights[b] - weights[a] + CAUTION)
    return out


def _quarters(pull: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the figures of the best tree that cuts both traits of a pair once."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (pull, weight)]
    inner = slice(1, -1)

    def four(s):
        left, top, both = s[inner, -1:], s[-1:, inner], s[inner, inner]
        return both, left - both, top - both, s[-1, -1] - left - top + both
    quarters = list(zip(*map(four, sums)))
    gain = sum(_gain(p, w) for p, w in quarters)
    if not gain.size:
        return 0.0, np.zeros_like(pull)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    out = np.zeros_like(pull)
    for (p, w), rows, columns in zip(quarters, (slice(a + 1), slice(a + 1), slice(a + 1, None), slice(a + 1, None)),
                                     (slice(b + 1), slice(b + 1, None), slice(b + 1), slice(b + 1, None))):
        out[rows, columns] = p[a, b] / (w[a, b] + CAUTION)
    return float(gain.max() - _gain(pull.sum(), weight.sum())), out


def fit(x: np.ndarray, good: np.ndarray) -> Model:
    """Learn the tables by boosting: trait after trait, round after round, small trees correct what is
    still wrong. The pairs that could correct most of the rest follow in the same way."""
    share = (good.sum() + 0.5) / (len(good) + 1)
    cuts = [_cuts(column, BINS) if len(good) else np.zeros(0) for column in x.T]
    tables, total = [np.zeros(len(c) + 1) for c in cuts], np.full(len(good), np.log(share / (1 - share)))
    model = Model(float(np.log(share / (1 - share))), cuts, tables, [])
    if good.all() or not good.any():
        return model
    bins = [np.searchsorted(c, column, "right") for c, column in zip(cuts, x.T)]
    for _ in range(ROUNDS):
        for place, table in zip(bins, tables):
            guess = _odds(total)
            step = RATE * _shallow_tree(np.bincount(place, good - guess, len(table)), np.bincount(place, guess * (1 - guess), len(table)))
            table += step
            total += step[place]

    coarse = [_cuts(column, PAIR_BINS) for column in x.T]
    places = [np.searchsorted(c, column, "right") for c, column in zip(coarse, x.T)]

    def tree(i: int, j: int) -> tuple[float, np.ndarray]:
        shape, guess = (len(coarse[i]) + 1, len(coarse[j]) + 1), _odds(total)
        place = places[i] * shape[1] + places[j]
        return _quarters(*(np.bincount(place, w, shape[0] * shape[1]).reshape(shape) for w in (good - guess, guess * (1 - guess))))

    chosen = sorted(combinations(range(x.shape[1]), 2), key=lambda pair: -tree(*pair)[0])[:PAIRS]
    model.pairs = [(i, j, coarse[i], coarse[j], np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1))) for i, j in chosen]
    for _ in range(PAIR_ROUNDS):
        for i, j, *_, table in model.pairs:
            step = RATE * tree(i, j)[1]
            table += step
            total += step[places[i], places[j]]
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, starts in chunks(batch["text"]):
            yield pa.RecordBatch.from_arrays([batch["good"].slice(at, len(starts) - 1), *map(pa.array, traits(data, starts).T)],
                                             ["good", *TRAITS])


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, starts in chunks(batch["text"]):
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(starts) - 1), pa.array(model.score(traits(data, starts)))],
                                             ["doc_id", "quality"])


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> Model:
    """Fit the model to the labelled documents (doc_id, quality 0/1) for which ``learn_from`` holds.

    At most SAMPLE documents of each kind are learned from, chosen by a hash of their id; only their
    traits reach the driver. Documents labelled both 0 and 1, or neither, are left out.
    """
    chosen = F.lit(True) if learn_from is None else learn_from
    marked = labels.where(F.col("quality").isin(0, 1) & chosen).groupBy("doc_id").agg(
        F.min("quality").alias("good"), F.max("quality").alias("most")).where("good = most")
    picked = [marked.where(F.col("good") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select(
        "doc_id", F.col("good").cast("double")) for kind in (0, 1)]
    sample = docs.select("doc_id", "text").join(stage(picked[0].unionByName(picked[1]), "labelled-sample"), "doc_id")
    measured = sample.select("good", "text").mapInArrow(_measure, ", ".join(f"{c} double" for c in ("good", *TRAITS))).toArrow()
    rows = np.column_stack([column.to_numpy() for column in measured.columns])
    rows = rows[np.lexsort(rows.T)]  # sums in the same order in every run
    return fit(rows[:, 1:], rows[:, 0] == 1)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Score every text for quality, from 0 to 1.

    Returns one row per row of ``docs``: ``doc_id`` and ``quality``. A null text is scored as an empty one,
    whose traits are all 0. A model learned without labels of both kinds gives every text one score:
    one half without any labels, else near the only kind.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_score, model=model), f"doc_id {kind}, quality double")
