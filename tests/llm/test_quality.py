"""Quality scores on made-up texts of which half are junk, judged on texts held out."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airpulse.llm.quality import TRAITS, fit, learn_quality, score_quality, traits


def _texts(n):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    for i in range(n):
        w = [word() for _ in range(rng.randint(5, 80))]
        junk = {1: lambda: " | ".join(w), 3: lambda: " ".join(w).upper() + "!!", 5: lambda: " ".join(x for x in w for _ in range(5)),
                7: lambda: "\n".join([" ".join(w)] * 6)}.get(i % 8, lambda: " ".join(w).capitalize() + ".")
        yield i, junk(), int(i % 2 == 0)


def test_held_out_texts(spark):
    rows = list(_texts(1200))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(-1, None, "x"), (-2, "", "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows] + [(-1, None), (0, 0), (0, 1), (5000, 1)], "doc_id long, quality int")
    model = learn_quality(docs, labels, F.col("doc_id") % 3 != 1)
    got = {r.doc_id: r.quality for r in score_quality(docs, model).collect()}
    held_out = [(got[i] >= 0.5) == good for i, _, good in rows if i % 3 == 1]
    assert np.mean(held_out) > 0.97 and len(got) == len(rows) + 2 and got[-1] == got[-2]
    again = {r.doc_id: r.quality for r in score_quality(docs, learn_quality(docs.repartition(5), labels, F.col("doc_id") % 3 != 1)).collect()}
    assert again == got


def test_pairs_of_traits_are_learned():
    # Whether a text is good depends on two traits together and on neither alone.
    x = np.random.default_rng(1).random((4000, 3))
    good = (x[:, 0] > 0.5) ^ (x[:, 2] > 0.5)
    model = fit(x[:3000], good[:3000])
    assert model.pairs[0][:2] == (0, 2) and np.mean((model.score(x[3000:]) >= 0.5) == good[3000:]) > 0.9


def test_traits_of_a_text():
    data = "Ab cd cd |\nÉ9 $x.\nÉ9 $x.".encode()
    got = dict(zip(TRAITS, traits(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0]))
    assert np.isclose(got["words"], np.log(9)) and np.isclose(got["word_length"], 17 / 8)
    assert np.isclose(got["words_said_twice"], 1 / 8) and np.isclose(got["new_words"], 5 / 8) and np.isclose(got["lines_said_twice"], 1 / 3)
    assert np.isclose(got["words_with_sign"], 3 / 8) and np.isclose(got["words_without_letter"], 1 / 8) and np.isclose(got["digits"], 2 / 17)


@pytest.mark.parametrize("kinds, score", [([], 0.5), ([1], 0.9), ([0], 0.1)])
def test_labels_of_one_kind(spark, kinds, score):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(10)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, kind) for i in range(10) for kind in kinds], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    got = {round(r.quality, 6) for r in score_quality(docs, model).collect()}
    assert len(got) == 1 and abs(got.pop() - score) < 0.06
    assert score_quality(docs.limit(0), model).count() == 0
