"""Languages and quality, learned from texts made up for the test and checked on others."""

import random

import numpy as np
import pyarrow as pa
import pytest
from helpers import frame, prose

from orderlens.llm import language, quality_model

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch ung ein der ö", "cc": "że czy ść pol na"}


def invented(name, seed, n=40):
    rng = random.Random(f"{name}{seed}")
    return " ".join("".join(rng.choice(SYLLABLES[name].split()) for _ in range(3)) for _ in range(n))


def test_languages_of_other_texts(spark):
    schema = "doc_id long, text string, lang string, score string"
    train = frame(spark, [(i, invented(n, i), n, "") for n in SYLLABLES for i in range(30)] + [(99, "??", None, ""), (98, None, "aa", "")], schema)
    odd = [(900, None), (901, "123 !?"), (902, ""), (903, invented("bb", 5, 60_000)), (904, "K"), (905, "東京都")]
    docs = [(100 * k + i, invented(n, 1000 + i).upper()) for k, n in enumerate(SYLLABLES) for i in range(20)]
    profiles = language.learn_profiles(train)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(frame(spark, docs + odd, "doc_id long, text string"), profiles).collect()}
    assert [got[i][0] for i, _ in docs] == [n for n in SYLLABLES for _ in range(20)]
    assert got[900] == got[901] == got[902] == ("und", 0) and got[903][0] == "bb" and got[904][0] in SYLLABLES and len(got) == len(docs + odd)
    assert all(0 <= s <= 1 for _, s in got.values())
    assert language.learn_profiles(train.limit(0)) == {} and language.predict_languages(train, {}).where("lang_pred = 'und'").count() == 92


def test_a_long_text_in_parts_has_the_same_vector(monkeypatch):
    text = [language.letters_of(invented("aa", 1, 900)), language.letters_of("ab"), language.letters_of("")]
    whole = language.text_vectors(text)
    monkeypatch.setattr(language, "CHUNK", 1000)
    assert np.allclose(language.text_vectors(text), whole, atol=1e-5) and not whole[2].any()


def test_statistics_by_hand():
    rows = quality_model.text_features(pa.array(["Ab ab ab\nC1!", None, " "]))
    got = dict(zip(quality_model.STATISTICS, rows[0]))
    assert got["distinct_words"] == 3 / 4 and got["words_repeated_at_once"] == 1 / 4 and got["most_common_word"] == 2 / 4
    assert got["upper"] == pytest.approx(2 / 12) and got["lines_per_word"] == 1 / 4 and got["capital_starts"] == 2 / 4 and not rows[1].any()


def test_quality_of_other_texts(spark):
    noisy = lambda i: "BUY!! NOW!! " * (3 + i % 9) if i % 2 else "| " + " | ".join(prose(i, 9).split())
    texts = [(i, noisy(i) if i % 4 == 0 or i % 4 == 3 else prose(i, 20 + i % 90)) for i in range(800)]
    label = {i: int(i % 4 not in (0, 3)) for i, _ in texts}
    docs = frame(spark, texts + [(-1, None), (-2, ""), (-3, "x" * 200_000)], "doc_id long, text string")
    labels = frame(spark, [(i, q) for i, q in label.items() if i < 500] + [(1, None)], "doc_id long, quality int")
    statistics = quality_model.text_statistics(docs)
    got = {r.doc_id: r.score for r in quality_model.score_quality(statistics, quality_model.learn_quality(statistics, labels)).collect()}
    assert np.mean([(got[i] >= 0.5) == label[i] for i in range(500, 800)]) > 0.97 and len(got) == 803
    none = quality_model.learn_quality(statistics, labels.limit(0))
    assert {r.score for r in quality_model.score_quality(statistics, none).collect()} == {0.5}
