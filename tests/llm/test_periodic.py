"""Runs of repeated words against a search that tries every period."""

import random

import pytest

from airpulse.llm.periodic import lyndon_lengths, periodic_runs


def _all_runs(w):
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            run = w[i:j + q]
            if len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_longest_lyndon_words():
    rng = random.Random(5)
    for _ in range(300):
        s = [rng.randint(0, 2) for _ in range(rng.randint(0, 12))]
        want = [max(k - i for k in range(i + 1, len(s) + 1) if all(s[i:k] < s[j:k] for j in range(i + 1, k))) for i in range(len(s))]
        assert lyndon_lengths(s) == want


def test_runs_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "a " * 50_000, "é b " * 4 + "é", "x " * 5 + "A a " * 4]
    for _ in range(150):  # made-up texts: stretches of few words, repeated up to six times, some cut short
        w = []
        for _ in range(rng.randint(1, 6)):
            w += rng.choices("abcd", k=rng.randint(1, 9)) * rng.randint(1, 6)
            w = w[:len(w) - rng.randint(0, 2)]
        texts.append("\t ".join(w))
    rows = [(i % 150, t, "x", 1) for i, t in enumerate(texts)]  # some ids repeat
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)).collect()
    want = []
    for i, text, *_ in rows:
        w = (text or "").split()
        runs = _all_runs(w) if len(w) < 1000 else [(0, len(w), 1)]
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        want.append((i, len(w), runs, " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got) == sorted(want)
    assert sum(len(runs) for *_, runs, _ in want) > 100


@pytest.mark.parametrize("period", [997, 5000])
def test_long_periods(spark, period):
    # A made-up text of many different words, repeated, with another word after it.
    words = [f"w{k}" for k in range(period)]
    text = " ".join(["start", *words * 4, "end"])
    got = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in got.runs] == [(1, 4 * period, period)] and got.collapsed == " ".join(["start", *words, "end"])


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
