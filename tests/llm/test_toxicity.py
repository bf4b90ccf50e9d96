"""All texts are made up for the tests; the insults are harmless nonsense words."""

import random

import numpy as np
from helpers import frame, prose

from orderlens.llm import toxicity as t

INSULTS = ["grumblefoot", "snotwick", "blurgh", "wormhat", "dungcap"]


def text(i, toxic, n=80):
    rng = random.Random(i)
    made = prose(i, n, 3000).split()
    letters = ["".join(chr(97 + int(c)) for c in w[1:]) + "eo" for w in made]
    for _ in range(1 + n // 25 if toxic else 0):
        letters[rng.randrange(n)] = rng.choice(INSULTS) + rng.choice(["", "!", "***"])
    return " ".join(letters)


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, text(i, i % 5 == 0, 40 + i % 200), 0.5) for i in range(900)]
    labels = frame(spark, [(i, int(i % 5 == 0)) for i in range(600)] + [(600, None), (601, 7)], "doc_id long, toxic int")
    odd = [(1000, None, 0.5), (1001, "", 0.5), (1002, "123 ... !", 0.5), (1003, text(5, True, 60_000), 0.5), (1004, text(6, False, 60_000), 0.5), (899, rows[899][1], 0.5)]
    docs = frame(spark, rows + odd, "doc_id long, text string, score double")
    model = t.learn_toxicity(docs, labels)
    assert set(INSULTS) <= set(model.toxic)
    scored = t.score_toxicity(docs, model).collect()
    got = {r.doc_id: r.score for r in scored}
    assert len(scored) == 906 and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.7) == (i % 5 == 0) for i in range(600, 900)]
    assert np.mean(right) >= 0.97
    assert got[1000] == got[1001] == got[1002] < 0.5 and got[1003] >= 0.7 > got[1004]
    assert t.score_toxicity(docs.limit(0), model).collect() == []


def test_without_labels_all_texts_score_alike(spark):
    docs = frame(spark, [(1, "a b"), (2, None)], "doc_id long, text string")
    none = frame(spark, [], "doc_id long, toxic int")
    assert len({r.score for r in t.score_toxicity(docs, t.learn_toxicity(docs, none)).collect()}) == 1
    one = frame(spark, [(1, 1)], "doc_id long, toxic int")
    assert len({r.score for r in t.score_toxicity(docs, t.learn_toxicity(docs, one)).collect()}) == 1
