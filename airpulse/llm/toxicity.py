"""Toxicity scores for texts, hidden spellings included."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from airpulse.llm.wordhash import LOWER, SYMBOLS, Stretches, chunks, words
from airpulse.sinks.staged import stage

SAMPLE_TOXIC, SAMPLE_CLEAN = 2_500, 5_000  # labelled documents that the classifier learns from, at most
PREFIXES = range(3, 9)                     # bytes of a word's beginning that count as a trait
LETTERS = 64                               # symbols of the character model: 0 for a word's edge, then classes
# What a sign may stand for in a disguised word.
DISGUISE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
DISGUISE_COST = 0.7
INNER_GAPS = " .-_*"

_byte = np.arange(256)
NOT_LETTER = ~((_byte >= 97) & (_byte <= 122) | (_byte >= 128))
SIGN = np.isin(_byte, [ord(c) for c in DISGUISE])
GAP = np.isin(_byte, [ord(c) for c in INNER_GAPS] + [0x09, 0x0A, 0x0D])
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|+(])(?:[ .\-_*]{1,3}(?:[^\W_]|[@$!|+(])){2,}(?![^\W_])")


def _codes(text: str) -> np.ndarray:
    """Letters as 1 to 26, other letters in classes from 27, everything else as 0."""
    point = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return np.where((point >= 97) & (point <= 122), point - 96, np.where(point >= 192, 27 + point % (LETTERS - 27), 0))


def _trigrams(text: str) -> np.ndarray:
    code = np.concatenate([[0, 0], _codes(text), [0]])
    return (code[:-2] * LETTERS + code[1:-1]) * LETTERS + code[2:]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(LETTERS ** 3, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            text = " ".join(x or "" for x in batch["text"].slice(at, 500).to_pylist())
            for start in range(0, len(text), 1 << 22):
                total += np.bincount(_trigrams(text[start:start + (1 << 22)]), minlength=LETTERS ** 3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"trigram": seen, "n": total[seen]})


class Restorer:
    """Reads disguised words as the plain words they most likely stand for.

    Each sign offers the letters it may stand for, a repeated letter may be meant once or twice, and single characters set apart may form one word. The best path through
    this lattice under a character trigram model is found by Viterbi's algorithm.
    """

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(LETTERS, LETTERS, LETTERS)
        pairs = counts.sum(2, keepdims=True)
        after = counts.sum(0)
        smooth = (after + 0.1) / (after.sum(1, keepdims=True) + 0.1 * LETTERS)
        self.cost = -np.log((counts + 5 * smooth[None]) / (pairs + 5))
        self.restore = lru_cache(100_000)(self._restore)

    def _restore(self, word: str) -> str:
        word = word.lower()
        # Each path leads back to the one it continues, so that a word of any length is read in one go.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for run in re.finditer(r"(.)\1*", word, re.S):
            sign, n = run[1], len(run[0])
            lengths = (1,) if n == 1 else (1, 2)
            letters = [(c, DISGUISE_COST) for c in DISGUISE.get(sign, "")] or ([(sign, 0.0)] if sign.isalpha() else [])
            if not letters:
                continue
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for letter, extra in letters:
                code = int(_codes(letter)[0])
                for times in lengths:
                    for (a, b), (cost, before) in paths.items():
                        for _ in range(times):
                            cost += self.cost[a, b, code] + extra
                            a, b = b, code
                        if cost < following.get((a, b), (np.inf,))[0]:
                            following[a, b] = cost, (before, letter * times)
            paths = following
        (a, b), (_, path) = min(paths.items(), key=lambda end: end[1][0] + self.cost[end[0][0], end[0][1], 0])
        read = []
        while path:
            path, letters = path
            read.append(letters)
        return "".join(reversed(read))


def _disguised(data: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words mix letters with signs or repeat a letter, and which texts hold letters set apart."""
    letter, sign, gap = ~NOT_LETTER[data], SIGN[data], GAP[data]
    odd = np.zeros(len(data) + 1, np.int32)
    odd[:-2] += (letter[1:] & sign[:-1]) | (letter[:-1] & sign[1:] & (data[1:] != 0x21))
    odd[:-3] += letter[:-2] & (data[1:-1] == data[:-2]) & (data[2:] == data[:-2]) & (data[:-2] < 128)
    total = np.concatenate([[0], np.cumsum(odd)])
    mixed = np.flatnonzero(total[np.maximum(end - 1, begin)] > total[begin])
    single = np.zeros(len(data), bool)
    single[1:-1] = (letter | sign)[1:-1] & gap[:-2] & gap[2:]
    apart = np.concatenate([np.flatnonzero(single[:-step] & single[step:]) for step in (2, 3, 4)])
    return mixed, np.unique(np.searchsorted(starts, apart, "right") - 1)


def _traits(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text and a hash, for every word and every beginning of a word."""
    begin, end, first = words(data, starts, NOT_LETTER)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(first))
    stretches = Stretches(SYMBOLS[data])
    owners, hashes = [text], [stretches.hash(begin, end)]
    for n in PREFIXES:
        long = end - begin > n
        owners.append(text[long])
        hashes.append(stretches.hash(begin[long], begin[long] + n) + np.uint64(n))
    return np.concatenate(owners), np.concatenate(hashes)


class Scorer:
    """A logistic model over the traits that tell toxic texts from others."""

    def __init__(self, traits: np.ndarray, weights: np.ndarray, bias: float, restorer: Restorer | None):
        order = np.argsort(traits)
        self.traits, self.weights, self.bias, self.restorer = traits[order], weights[order], bias, restorer
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.traits >> np.uint64(44)] = True

    def held(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a text and a known trait that it has, each once."""
        text, trait = _traits(data, starts)
        some = self.maybe[trait >> np.uint64(44)]
        text, trait = text[some], trait[some]
        at = np.minimum(np.searchsorted(self.traits, trait), len(self.traits) - 1)
        known = self.traits[at] == trait if len(self.traits) else np.zeros(0, bool)
        pairs = np.unique(text[known] * len(self.traits) + at[known]) if known.any() else np.zeros(0, np.int64)
        return pairs // max(1, len(self.traits)), pairs % max(1, len(self.traits))

    def plain(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts with their disguised words added in plain spelling."""
        begin, end, first = words(data, starts)
        mixed, apart = _disguised(data, starts, begin, end)
        added: dict[int, list[str]] = {}
        for k, text in zip(mixed.tolist(), (np.searchsorted(first, mixed, "right") - 1).tolist()):
            word = data[begin[k]:end[k]].tobytes().decode("utf-8", "replace").strip(".,;:?\"'")
            added.setdefault(text, []).append(self.restorer.restore(word))
        for text in apart.tolist():
            for run in SPACED.findall(data[starts[text]:starts[text + 1]].tobytes().decode("utf-8", "replace")):
                added.setdefault(text, []).append(self.restorer.restore(run.translate(dict.fromkeys(map(ord, INNER_GAPS)))))
        if not added:
            return data[:0], np.zeros_like(starts)
        more = [" ".join(added.get(i, ())).encode() for i in range(len(starts) - 1)]
        return np.frombuffer(b"".join(more), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in more])])

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the last column, the texts, by their scores."""
        for batch in batches:
            logit = np.full(batch.num_rows, self.bias)
            for at, data, starts in chunks(batch.columns[-1]):
                data, n = LOWER[data], len(starts) - 1
                pairs = [self.held(data, starts), self.held(*self.plain(data, starts))]
                text, trait = np.unique(np.concatenate([np.stack(x) for x in pairs], 1), axis=1)
                logit[at:at + n] += np.bincount(text, self.weights[trait], n)
            score = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*batch.schema.names[:-1], "toxicity"])


def fit(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, list[str]]:
    """Traits, weights, bias and the words among the traits, learned from labelled texts.

    A trait must be several times as frequent in toxic texts as in others. The weights are then
    fitted together, with a penalty on large ones.
    """
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_clean:
        return np.zeros(0, np.uint64), np.zeros(0), 5.0 if n_toxic else -5.0, []
    least = max(3, 0.002 * n_toxic)
    kind, times = np.unique(np.concatenate([_traits(LOWER[data], starts)[1] for _, data, starts in chunks(
        texts.filter(pa.array(toxic)))]), return_counts=True)
    kind = kind[times >= least]
    lookup = Scorer(kind, np.zeros(len(kind)), 0.0, None)
    held = [(text + at, which) for at, data, starts in chunks(texts) for text, which in [lookup.held(LOWER[data], starts)]]
    text, which = (np.concatenate(x) for x in zip(*held))
    in_toxic = np.bincount(which, toxic[text], len(kind))
    in_clean = np.bincount(which, ~toxic[text], len(kind))
    kept = (in_toxic >= least) & (in_toxic / n_toxic > 6 * (in_clean + 0.5) / n_clean)
    number = np.cumsum(kept) - 1
    text, which = text[kept[which]], number[which[kept[which]]]
    weights, bias, target = np.zeros(int(kept.sum())), -1.0, toxic.astype(float)
    step = 4.0 / max(1.0, np.bincount(text).max(initial=1))
    for _ in range(1000):
        guess = 1 / (1 + np.exp(-np.clip(bias + np.bincount(text, weights[which], len(target)), -30, 30)))
        miss = (target - guess) * np.where(toxic, 0.5 / n_toxic, 0.5 / n_clean)
        weights += step * (50 * np.bincount(which, miss[text], len(weights)) - 0.0005 * weights)
        bias += step * 5 * miss.sum()
    strong = set(kind[kept][weights > 0].tolist())
    plain = {w for x in texts.filter(pa.array(toxic)).to_pylist() for w in re.findall(r"[^\W\d_]+", (x or "").lower())}
    listed = sorted(plain)
    data = np.frombuffer(" ".join(listed).encode(), np.uint8)
    begin, end, _ = words(data, np.array([0, len(data)]), NOT_LETTER)
    hashes = Stretches(SYMBOLS[data]).hash(begin, end).tolist()
    return kind[kept], weights, bias, [w for w, h in zip(listed, hashes) if h in strong]


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the model in one task: a row for each trait, one for each word, and one for the bias."""
    rows = [row for batch in batches for row in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist())]
    traits, weights, bias, toxic_words = fit(pa.array([text for text, _ in rows], pa.string()),
                                             np.array([toxic == 1 for _, toxic in rows], bool))
    yield pa.RecordBatch.from_pydict({
        "trait": pa.array([*traits.view("i8").tolist(), *[None] * (len(toxic_words) + 1)], pa.int64()),
        "weight": pa.array([*weights.tolist(), *[None] * len(toxic_words), bias], pa.float64()),
        "word": pa.array([*[None] * len(traits), *toxic_words, None], pa.string())})


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Score every text for toxicity.

    ``labels`` (doc_id, toxic 0/1) marks some documents; the model learns only from labelled rows
    for which ``learn_from`` holds (default: all), a sample of at most SAMPLE_TOXIC and SAMPLE_CLEAN of them. It
    weighs words and beginnings of words. Words in disguise (``1d10t``, ``i d i o t``,
    ``idiooot``) are read as the plain words they most likely stand for, under a character model
    counted over all texts and over the toxic words learned.

    Documents labelled both 0 and 1 teach nothing.

    Returns one row per row of ``docs``: the columns in ``keep`` and ``toxicity`` from 0 to 1. Null and empty
    texts get the score of a text without any trait. Without labels of both kinds every text
    gets one score, near 0 or, if all are toxic, near 1.
    """
    chosen = F.lit(True) if learn_from is None else learn_from
    marked = labels.where(F.col("toxic").isin(0, 1) & chosen).groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
    picked = [marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for kind, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))]
    sample = docs.select("doc_id", "text").join(stage(picked[0].unionByName(picked[1]), "labelled-sample"), "doc_id")
    learned = sample.select("text", "toxic").dropDuplicates(["text"]).coalesce(1).mapInArrow(
        _learn, "trait long, weight double, word string").toArrow()
    toxic_words = learned["word"].drop_null().to_pylist()
    bias = sum(learned.filter(learned["trait"].is_null())["weight"].drop_null().to_pylist()) if len(learned) else -5.0
    learned = learned.filter(learned["trait"].is_valid())
    counted = docs.select("text").mapInArrow(_count_trigrams, "trigram long, n long").groupBy("trigram").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(LETTERS ** 3)
    counts[counted["trigram"].to_numpy()] = counted["n"].to_numpy()
    known = np.bincount(_trigrams(" ".join(toxic_words)), minlength=LETTERS ** 3)
    counts = counts / max(1.0, counts.sum()) + known / max(1, known.sum())
    model = docs.sparkSession.sparkContext.broadcast(
        (learned["trait"].to_numpy().view("u8"), learned["weight"].to_numpy(), bias, counts * 1e6))
    schema = StructType([*(docs.schema[c] for c in keep), StructField("toxicity", DoubleType())])
    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias("_scored_text")).mapInArrow(
        partial(_scores, model=model), schema)


def _scores(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    *parts, counts = model.value
    yield from Scorer(*parts, Restorer(counts)).score(batches)
