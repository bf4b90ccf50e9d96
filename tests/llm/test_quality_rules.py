import math
import re
from collections import Counter

import pytest
from helpers import WORD, frame, prose
from pyspark.sql import functions as F

from orderlens.llm import quality_rules as q

TEXTS = [
    None, "", " \n\t", "a b c d", "a b c d e", "a b c d e f", "a b c d e a b c d e", "x " * 400, "a b c d e " * 30 + "z", "l1 x\nl1 x\n\n \nl1 x\r\nq",
    "#*$%&|<> é#\u00a0", prose(1, 300), prose(2, 50) + "\n" + prose(2, 50), "a a a a a a b", "w " * 30_000, "é" * 70_000,
]


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_brute_force(spark):
    docs = frame(spark, [(i, t, -1, "en") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int, lang string")
    got = {r.doc_id: tuple(r)[2:] for r in q.text_statistics(docs).collect()}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}


def test_binomial_tail(spark):
    cases = [(0, 10, 0.1), (3, 40, 0.1), (900, 100_000, 0.01), (40, 40, 0.3)]
    for k, n, p in cases:
        want = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)) for i in range(k + 1))
        row = spark.range(1).select(q.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p).alias("t")).first()
        assert row.t == pytest.approx(want, rel=1e-6)


def test_cutoffs_spare_good_documents_and_reject_noise(spark):
    stat = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
    good = [(i, "en", 100, 500 + i % 7, 3 if i % 1000 else 90, 10, 0, 0) for i in range(6000)] + [(9000, None, 100, 500, 0, 1, 0, 0), (9001, "fr", 100, 500, 0, 1, 0, 0)]
    cutoffs = q.choose_cutoffs(frame(spark, good, stat), "lang")
    rows = cutoffs.collect()
    assert {r.lang for r in rows} == {"en"} and {r.rule for r in rows} == set(q.CUTOFFS)
    new = [(1, "en", 100, 500, 2, 10, 0, 0), (2, "en", 100, 500, 80, 10, 0, 0), (3, "fr", 100, 500, 80, 10, 0, 0), (4, None, 100, 500, 80, 10, 0, 0), (5, "fr", 9, 50, 0, 1, 0, 0), (6, "fr", 100, 500, 0, 1, 0, 21)]
    got = {r.doc_id: (r.base_failed, r.kept) for r in q.apply_cutoffs(frame(spark, new, stat), cutoffs, "lang").collect()}
    assert got == {1: (False, True), 2: (False, False), 3: (False, True), 4: (False, True), 5: (True, False), 6: (True, False)}
    none = q.choose_cutoffs(frame(spark, [], stat), "lang")
    assert none.collect() == [] and q.apply_cutoffs(frame(spark, new, stat), none, "lang").where("kept").count() == 4


def test_cutoffs_spare_good_documents_between_two_candidates(spark):
    """All have 0.25 symbols a word: above the strictest cutoff, below the one before."""
    stat = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
    good = frame(spark, [(i, "en", 100, 500, 25, 10, 0, 0) for i in range(6000)], stat)
    cutoffs = q.choose_cutoffs(good, "lang")
    assert {r.rule: r.cutoff for r in cutoffs.collect()}["symbols_per_word"] == 0.3
    assert q.apply_cutoffs(good, cutoffs, "lang").where("kept").count() == 6000
    noisy = frame(spark, [(1, "en", 100, 500, 31, 10, 0, 0)], stat)
    assert q.apply_cutoffs(noisy, cutoffs, "lang").where("kept").count() == 0
