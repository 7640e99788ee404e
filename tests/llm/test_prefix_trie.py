"""The tree of shared beginnings against one built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from airpulse.llm import prefix_trie as trie


def _tree(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        children = [n for n in members if n and n[:-1] == node]
        below = [rows[n] for n in children]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        ids = ",".join(map(str, sorted(ends[node])))
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children),
                      sum(r[5] for r in below) or 1, saved + sum(r[6] for r in below), hashlib.sha256(ids.encode()).hexdigest())
    return sorted(rows.values(), key=str)


@pytest.mark.parametrize("shared", [3, 100_000])  # nearly all nodes in trees of their own, or nearly none
def test_trie_equals_one_in_memory(spark, monkeypatch, shared):
    monkeypatch.setattr(trie, "SHARED_NODES", shared)
    rng = random.Random(4)
    # Made-up chat turns, most of which start alike; one conversation has 300 turns.
    talk = {c: tuple((rng.choice("ab"), rng.choice(["", "é", "hello"])) for _ in range(rng.randint(0, 5))) for c in range(200)}
    talk |= {c: talk[7] for c in range(200, 300)} | {300: (("a", "again"),) * 300, 301: (), -5: (("a", ""),)}
    rows = [(c, k - 1 if k else None, role or None, text or None, 0) for c, turns in talk.items() for k, (role, text) in enumerate(turns)]
    rows += [(None, 1, "a", "nobody's turn", 0)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    everyone = spark.createDataFrame([(c,) for c in talk] * 2, "conv_id long")
    got = sorted((tuple(r) for r in trie.prefix_trie(turns, everyone).collect()), key=str)
    assert got == _tree(talk)


def test_queue_spills_in_order():
    rng, queue, held = random.Random(2), trie.SpillingQueue(room=10), []
    for step in range(500):
        for _ in range(rng.randint(0, 5)):
            held.append((rng.randint(step, step + 60), rng.random()))
            queue.push(held[-1])
        due = sorted(x for x in held if x < (step,))
        assert list(queue.pop_below((step,))) == due
        held = [x for x in held if x >= (step,)]
    assert queue.runs


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie.prefix_trie(turns).count() == 0
