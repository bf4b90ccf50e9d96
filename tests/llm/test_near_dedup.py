import random

import numpy as np
import pytest
from helpers import bag, frame, overlap, prose

from orderlens.llm import near_dedup
from orderlens.llm.arrow_text import mix


def classes_by_brute_force(texts):
    bags = {i: bag(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and (bags[a] == bags[b] == {} or overlap(bags[a], bags[b]) >= 0.8):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: find(i) for i in texts}


def edited(text, n, rng):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(3)
    shared, counts = mix(np.arange(300, dtype=np.uint64)), rng.integers(1, 40, (2, 300))
    text = np.repeat([0, 1], 300)
    signs = near_dedup.bag_minhash(np.tile(shared, 2), text, counts.ravel(), 2, 4096)
    true = np.minimum(*counts).sum() / np.maximum(*counts).sum()
    assert abs((signs[0] == signs[1]).mean() - true) < 0.03


def test_exact_similarity_counts_repeats(spark):
    texts = {1: "a b c d e " * 7, 2: "a b c d e " * 4 + "x", 3: "one two", 4: None, 5: "one  two\n"}
    docs = frame(spark, list(texts.items()), "doc_id long, text string")
    pairs = frame(spark, [(1, 2), (3, 4), (3, 5)], "a long, b long")
    got = {(r.a, r.b): r.similarity for r in near_dedup.similarities(pairs, docs).collect()}
    assert got == {p: pytest.approx(overlap(bag(texts[p[0]]), bag(texts[p[1]]))) for p in got} and got[3, 5] == 1 and len(got) == 3


@pytest.mark.parametrize("small_bucket", [16, 2])
def test_classes_match_brute_force(spark, monkeypatch, small_bucket):
    """Also when nearly every bucket counts as large; many texts share a long passage."""
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(near_dedup, "OPEN_MEMBERS", small_bucket)
    rng, texts, passage = random.Random(5), {}, prose(99, 60)
    for group in range(8):
        base = prose(group, 120) + (" " + passage if group % 2 else "")
        for k in range(6):
            texts[len(texts)] = edited(base, k % 4, rng)
    texts |= {50: None, 51: "", 52: " \t", 53: "short", 54: "short", 55: "short text", 56: texts[0].replace(" ", "\n"), 57: "x " * 60_000}
    docs = frame(spark, [(i, t, 1) for i, t in texts.items()], "doc_id long, text string, class_id int")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got == classes_by_brute_force(texts)
    kept = near_dedup.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == set(got.values()) and kept.columns == docs.columns


def test_links_in_large_buckets_are_all_found(spark, monkeypatch):
    """Made-up texts from one template: 150 pairs just similar enough, in buckets that all count as large."""
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", 2)
    monkeypatch.setattr(near_dedup, "OPEN_MEMBERS", 2)
    template, texts = prose(7, 160).split(" "), {}
    for pair in range(150):
        words = template[:125] + [f"p{pair}x{k}" for k in range(35)]
        texts[2 * pair] = " ".join(words)
        texts[2 * pair + 1] = " ".join([*words[:20], "other", *words[21:60], "other", *words[61:90], "other", *words[91:]])
    docs = frame(spark, list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got == classes_by_brute_force(texts) == {i: i - i % 2 for i in texts}


def test_long_chains_become_one_class(spark):
    links = frame(spark, [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    got = {r.doc_id: r.class_id for r in near_dedup.components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_empty_table_and_repeated_rows(spark):
    docs = frame(spark, [(3, "same text"), (3, "same text")], "doc_id long, text string")
    assert [tuple(r) for r in near_dedup.near_duplicate_classes(docs).collect()] == [(3, 3, 2)] * 2
    assert near_dedup.near_duplicate_classes(docs.limit(0)).collect() == []


def test_own_weights_match_brute_force(spark, monkeypatch):
    """Whether texts meet in one run or in different tasks, and with shingles in many parts."""
    monkeypatch.setattr(near_dedup, "PART_WORDS", 50)
    texts = {i: prose(i // 3, 40 + i) + " again" * (i % 4 * 3) for i in range(12)} | {20: "one", 21: "two words"}
    bags = {i: bag(t) for i, t in texts.items()}
    own = {i: sum(n for s, n in b.items() if not any(s in c for j, c in bags.items() if j != i)) for i, b in bags.items()}
    docs = frame(spark, [(i, t, len(t.split())) for i, t in texts.items()], "doc_id long, text string, n_words long")
    for rows in (docs.coalesce(1), docs.repartition(5)):
        got = {r.id: (r.own, r.common) for r in near_dedup.own_weights(rows).collect()}
        assert got == {i: (own[i], sum(bags[i].values()) - own[i]) for i in texts}


def test_sketches_never_hide_a_link(spark):
    """The bound on a pair's overlap holds for repeated words, short and long texts, and rules out most unlike pairs."""
    rng = random.Random(8)
    texts = {i: edited(prose(i // 4, 150), i % 4 * 2, rng) + " again" * (i % 3 * 20) for i in range(24)} | {30: "one", 31: "one two", 32: prose(1, 9000)}
    bags = {i: bag(t) for i, t in texts.items()}
    sketches = {r.id: r for r in near_dedup.bit_sets(frame(spark, list(texts.items()), "doc_id long, text string")).collect()}
    bound = lambda a, b: sum((x & y & (1 << 64) - 1).bit_count() for x, y in zip(a.bits, b.bits)) + min(a.hidden, b.hidden)
    slack = [bound(sketches[a], sketches[b]) - sum((bags[a] & bags[b]).values()) for a in range(24) for b in range(24)]
    assert min(slack) >= 0 and np.mean(slack) < 25
    assert all(bound(sketches[a], sketches[b]) >= sum((bags[a] & bags[b]).values()) for a in texts for b in texts)


def test_open_members_of_the_last_band_still_meet(spark):
    """Many texts stay open in a bucket after which no band is left; all similar pairs are compared nevertheless."""
    rng = random.Random(6)
    texts = {i: edited(prose(i // 4, 150), i % 4 * 2, rng) + " again" * (i % 3 * 5) for i in range(24)}
    bags = {i: bag(t) for i, t in texts.items()}
    docs = frame(spark, [(i, t, len(t.split())) for i, t in texts.items()], "doc_id long, text string, n_words long")
    rows = [(i, i, near_dedup.BANDS - 1, near_dedup.OPEN_MEMBERS + 1) for i in texts]
    still_open = frame(spark, rows, "id long, class_id long, band int, n_outside long").join(near_dedup.own_weights(docs), "id")
    got = {(r.a, r.b) for r in near_dedup._pairs_by_shingle(still_open, docs.select("doc_id", "text"), near_dedup.bit_sets(docs), 0.8).collect()}
    similar = {(a, b) for a in texts for b in texts if a < b and overlap(bags[a], bags[b]) >= 0.8}
    assert len(similar) > 5 and similar <= got
