"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

import hashlib
import json
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airpulse.llm.byte_repeats import remove_repeated_bytes
from airpulse.llm.exact_dedup import exact_duplicates
from airpulse.llm.mixing import mix_sources, poisson_steps
from airpulse.llm.near_dedup import near_duplicates
from airpulse.llm.packing import complete_bins, pack_documents
from airpulse.llm.private_data import joined_spans, label_reliability, private_spans
from airpulse.llm.tool_calls import link_tool_calls
from airpulse.llm.toxicity import LETTERS, Restorer, _trigrams, score_toxicity
from airpulse.llm.vectors import similar_vectors
from airpulse.llm.word_repeats import remove_repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _texts():
    """Made-up texts: copies, near copies, a shared passage, blanks, one long text without spaces."""
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdé", k=rng.randint(2, 7))) for _ in range(n))
    base, passage = text(80), text(40)
    words = base.split()
    near = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in (5, 40, 70)]
    texts = [base, base.upper(), *near, f"{text(20)} {passage} {text(9)}", f"{passage}\n{text(30)}", passage + " " + passage,
             None, "", " \t ", "one two", "One  two", "x" * 5000, "ab" * 400, *(text(30) for _ in range(10)), base]
    return list(enumerate(texts, 10))


@pytest.fixture(scope="module")
def docs(spark):
    # Columns whose names the operators also use must not get in the way.
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1, "x") for i, t in _texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long, label string").repartition(3)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates(docs):
    groups = {}
    for i, t in _texts():
        groups.setdefault((t or "").translate(FOLD), []).append(i)
    got = _by_id(exact_duplicates(docs))
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates(docs):
    sets = {}
    for i, t in _texts():
        w = WORD.findall((t or "").translate(FOLD))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    got = _by_id(near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_in_a_large_family(spark):
    # Made-up texts on one template, 70 % alike; each even one and the next share a few more words and are 77 % alike.
    template = " ".join(f"t{k}" for k in range(104))
    rows = [(i, " ".join([template, *(f"p{i // 2}x{k}" for k in range(5)), *(f"d{i}x{k}" for k in range(16))])) for i in range(6000)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i in range(6000)}


def test_stray_text_beside_a_large_family(spark):
    # Made-up near copies, and one text that shares much with all of them but is no near copy.
    base = [f"t{k}" for k in range(100)]
    rows = [(i, " ".join([*base, f"d{i}"])) for i in range(4000)] + [(9000, " ".join([*base[:80], *(f"s{k}" for k in range(12))]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: 0 for i in range(4000)} | {9000: 9000}


def test_near_duplicates_of_very_long_texts(spark):
    # Made-up texts of three million numbers that differ in the last few; the third is another text.
    first = F.when(F.col("id") < 2, 0).otherwise(5_000_000)
    numbers = F.sequence(first, first + 3_000_010 + F.col("id").cast("int")).cast("array<string>")
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.array_join(numbers, " ").alias("text"))
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {0: 0, 1: 0, 2: 2}


def test_repeated_bytes(docs):
    seen, got = set(), _by_id(remove_repeated_bytes(docs))
    for i, t in _texts():
        t = (t or "").encode()
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 99):
            if t[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(t[k:k + 100])
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        spans = len(re.findall("1+", "".join("01"[int(x)] for x in gone)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(t), gone.sum(), spans, kept)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_words(docs):
    seen, got = set(), _by_id(remove_repeated_words(docs))
    for i, t in _texts():
        w = WORD.findall(t or "")
        windows = [tuple(w[k:k + 13]) for k in range(len(w) - 12)]
        gone = {k + j for k, x in enumerate(windows) if x in seen for j in range(13)}
        seen |= set(windows)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_private_data(spark):
    # Made-up addresses, numbers and credentials.
    text = ("é a.b@c.d-e.org, 10.0.0.255 and 10.0.0.256; 4111 1111 1111 1111 or 4111111111111112. +1 (555) 010-9999 "
            "+12 password=ab12cd34ef56ab12cd34")
    got = private_spans(spark.createDataFrame([(1, text), (2, None), (None, "x@y.z")], "doc_id long, text string"))
    rows = {r.doc_id: r.s for r in got.select("doc_id", joined_spans(got["spans"]).alias("s")).collect()}
    found = [x.split(":") for x in rows[1].split(",")]
    values = {(k, text[int(a):int(b)]) for k, a, b in found}
    assert {("email", "a.b@c.d-e.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")} <= values
    assert rows[2] == "" and rows[None] == "email:0:5"


def test_labelers_are_weighed():
    # The third labeler votes at random; the other two agree.
    belief = label_reliability({(1, 1, 1): 50, (1, 1, -1): 50, (-1, -1, 1): 200, (-1, -1, -1): 200})
    assert belief[1, 1, -1] > 0.9 and belief[-1, -1, 1] < 0.1
    assert label_reliability({}) == {}


def test_toxicity_of_disguised_words(spark):
    # Made-up labelled texts in which one rude word marks the toxic ones.
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choices(["stone", "river", "cloud", "field", "lamp", "table", "green"], k=12))
    rows = [(i, plain() + (" moron" if i % 2 else "")) for i in range(120)]
    more = [(900, plain() + " m0r0n"), (901, plain() + " m o r o n"), (902, plain()), (903, None), (904, "")]
    docs = spark.createDataFrame(rows + more, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, labels).collect()}
    assert min(got[900], got[901], got[1]) > 0.5 > max(got[902], got[903], got[904], got[0])
    assert {r.toxicity < 0.5 for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {True}


def test_disguised_words_are_read():
    # The character model knows a few made-up words.
    known = "moron idiot stone river " * 50
    restorer = Restorer(np.bincount(_trigrams(known), minlength=LETTERS ** 3) * 1e3)
    assert [restorer.restore(w) for w in ("m00ron", "1d10t", "idiooooot", "st0ne")] == ["moron", "idiot", "idiot", "stone"]
    assert len(restorer.restore("a1" * 100_000)) == 200_000


def test_columns_with_any_name_pass_the_pipeline(spark):
    # Columns named like those that the stages work with come back unchanged.
    rows = [(i, f"some text number {i} " * 3, "web", "keep", f"s{i}", i, 0.5, "r") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, toxicity string, _source string, copies int, drawn double, row string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "doc_id long, toxic int")
    row = F.struct(*docs.columns).alias("row")
    scored = score_toxicity(docs.select("doc_id", "text", row), labels, keep=["row"]).select("row.*")
    mixed = mix_sources(scored, epochs=3)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows) and mixed.count() > 60


def test_mixing_follows_weights(spark):
    steps = poisson_steps(2.5)
    assert abs(sum(1 - x for x in steps) - 2.5) < 1e-6
    docs = spark.createDataFrame([(i, "abcd", "big" if i % 10 else "small") for i in range(20000)],
                                 "doc_id long, text string, source string")
    count = Counter(r.source for r in mix_sources(docs, {"big": 1, "small": 1}).collect())
    assert abs(count["big"] - 10000) < 500 and abs(count["small"] - 10000) < 700
    assert mix_sources(docs.limit(0)).count() == 0


def test_bins_are_few():
    for counts, fewest in (({6: 2, 4: 2, 5: 2, 3: 1, 2: 1}, 4), ({7: 3, 3: 1}, 3), ({}, 0), ({10: 4}, 4)):
        bins = complete_bins(counts, 10)
        used = Counter()
        for times, items in bins:
            assert sum(items) <= 10
            used.update({k: n * times for k, n in Counter(items).items()})
        assert sum(times for times, _ in bins) == fewest and used == Counter(counts)


def test_packing_is_gapless(docs):
    rows = pack_documents(docs, capacity=64, with_ids=True).collect()
    assert {r.doc_id for r in rows} == {i for i, _ in _texts()}
    sequences = {}
    for r in rows:
        assert len(r.ids) == r.length and r.start == 64 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_token_ids_equal_the_plain_tokenizer(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(8)
    # Made-up odd texts: other scripts, signs inside words, odd white space, broken pieces, one very long text.
    parts = ["Straße", "naïve,", "naïve", "İstanbul", "ΣΑΣ", "don't", "a\u00a0b", "x\x1cy", "\u2028", "漢字かな", "🙂🙂", "e\u0301", "...", "1,000.5",
             "UPPER!", "lower?", "\x00", "\t\n", "</w>", "w" * 300, "\u200bzero"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(60)] + ["", None, " ", " ".join(rng.choices(parts, k=5000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {}
    for r in pack_documents(docs, with_ids=True).orderBy("doc_id", "piece").collect():
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        got.setdefault(r.doc_id, []).extend(r.ids)
    assert got == {i: [*plain.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}


def test_similar_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((60, 16))
    x[20:40] = x[:20] + 0.2 * rng.standard_normal((20, 16))
    x[40:43] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, None), (61, [0.0] * 16), (62, [1.0, None]), (63, [float("nan")] * 16)]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found, true = sum(got[i].n_links for i in range(60)), near.sum() - 60
    assert 0.9 * true <= found <= true and got[40].component_id == 0
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(60, 64))


@pytest.mark.parametrize("size", [1, 2, 3, 64, 100])
def test_similar_vectors_against_all_pairs(spark, size, monkeypatch):
    """Clusters of all widths, crowded buckets, and ids that several vectors share."""
    monkeypatch.setattr("airpulse.llm.vectors.BLOCK", 40)
    rng = np.random.default_rng(size)
    x = np.repeat(rng.standard_normal((40, size)), 10, 0)
    x += rng.uniform(0, 0.6, (400, 1)) * rng.standard_normal((400, size))
    ids = [int(i) // 2 * 2 if i % 50 == 1 else int(i) for i in rng.permutation(400)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    rows = [(i, v.tolist()) for i, v in zip(ids, x)]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.9999).collect()
    assert sorted((r.vec_id, r.n_links) for r in got) == sorted(zip(ids, near.sum(1).tolist()))
    least = np.array(ids)
    for _ in range(400):
        least = np.minimum(least, np.where(near, least[None, :], 1000).min(1))
    assert sorted((r.vec_id, r.component_id) for r in got) == sorted(zip(ids, least.tolist()))


def test_similar_vectors_of_an_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_tool_calls(spark):
    # Made-up chat turns: a result logged before its call, a wrong argument, an unknown tool.
    rows = [(1, 1, "tool", "7", "a", None, None), (1, 2, "assistant", None, "a", "add", '{"y":2,"x":1}'),
            (1, 3, "assistant", None, "b", "add", '{"x":"1"}'), (1, 4, "assistant", None, "c", "fly", "{}"), (2, 1, "user", None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "tool string, parameter string, type string, required boolean")
    got = link_tool_calls(messages, tools).orderBy("conv_id", "after_turn", "step", "turn").collect()
    assert [r.turn for r in got] == [2, 1, 3, 4, 1]
    assert [r.linked for r in got] == [True, True, False, False, None]
    assert got[0].problems == [] and got[2].problems == ["missing y", "wrong type x"] and got[3].problems == ["unknown tool"]
    assert got[0].json == '{"arguments":{"x":1,"y":2},"call_id":"a","role":"assistant","tool":"add"}'


def test_equal_numbers_are_written_alike(spark):
    # Made-up arguments of one tool call each.
    same = ['{"x":1}', '{"x":1.0}', '{"x":1e0}', '{"x": 10E-1}'], ['{"x":0.1}', '{"x":1e-1}', '{"x":0.10}'], ['{"x":-0}', '{"x":0.0}', '{"x":0}'], [
        '{"x":[1e2,{"y":-2.50}]}', '{"x":[100,{"y":-25e-1}]}'], ['{"x":1e20}', '{"x":100000000000000000000}']
    kept = ['{"x":12345678901234567890123}', r'{"x":"1.0, \" 1e0 \\"}', '{"x":"1.0","y":true}', r'{"1.0\\":[1.5,null,"\""]}', "{}"]
    broken = ['{"x":01}', '{"x":1.}', '{"x":--1}', '{"x":"\x01"}', '{"x"', "", None]
    texts = [t for group in same for t in group] + kept + broken
    rows = [(i, 1, "assistant", None, "a", "f", t) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    tools = spark.createDataFrame([("f", "x", "number", True)], "tool string, parameter string, type string, required boolean")
    got = {texts[r.conv_id]: r for r in link_tool_calls(messages, tools).collect()}
    start = '{"arguments":'
    for group in same:
        assert len({got[t].json for t in group}) == 1
    for t in kept:
        assert got[t].json.startswith(start + t + ","), t
    for t in broken:
        assert got[t].problems == ["arguments are no JSON object"], t


def test_tool_calls_against_a_plain_check(spark):
    """Types, choices and ranges of many made-up arguments."""
    rng = random.Random(5)
    values = [None, True, 3, 3.0, 3.5, -8, 99, "red", "blue", "3", [1], {"a": 1}]
    schema = {"n": ("integer", True, None, 0.0, 10.0), "c": ("string", False, ["red", "3"], None, None), "f": ("number", False, None, None, 50.0),
              "b": ("boolean", False, None, None, None), "o": ("object", False, None, None, None), "l": ("array", False, None, None, None)}
    fits = {"integer": lambda v: isinstance(v, (int, float)) and v == int(v), "number": lambda v: isinstance(v, (int, float)),
            "string": lambda v: isinstance(v, str), "object": lambda v: isinstance(v, dict), "array": lambda v: isinstance(v, list)}

    def problems(given):
        found = [f"unknown {k}" for k in given if k not in schema]
        for name, (kind, required, choices, low, high) in schema.items():
            v = given.get(name)
            if name not in given:
                found += [f"missing {name}"] if required else []
            elif not (isinstance(v, bool) if kind == "boolean" else not isinstance(v, bool) and fits[kind](v)):
                found.append(f"wrong type {name}")
            elif choices and v not in choices:
                found.append(f"no choice {name}")
            elif low is not None and v < low or high is not None and v > high:
                found.append(f"out of range {name}")
        return sorted(found)

    calls = [{k: rng.choice(values) for k in rng.sample([*schema, "z"], rng.randint(0, 5))} for _ in range(300)]
    rows = [(i, 1, "assistant", None, "a", "t", json.dumps(c)) for i, c in enumerate(calls)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    tools = spark.createDataFrame([("t", k, *v) for k, v in schema.items()], "tool string, parameter string, type string, required boolean, "
                                  "choices array<string>, minimum double, maximum double")
    got = {r.conv_id: r.problems for r in link_tool_calls(messages, tools).collect()}
    assert got == {i: problems(c) for i, c in enumerate(calls)}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_bytes, remove_repeated_words,
                                      private_spans, pack_documents, mix_sources])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0
