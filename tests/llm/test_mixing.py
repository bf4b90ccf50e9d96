from collections import defaultdict

import pytest
from helpers import frame, prose

from orderlens.llm.mixing import mix_sources, mixing_rates, with_copies, word_sizes


def filled(sizes, weights, cap=3.0):
    """Targets by repeated sharing: whatever exceeds a source's cap goes to the others."""
    total, full = float(sum(sizes.values())), set()
    while True:
        rest = total - sum(cap * sizes[s] for s in full)
        free = [s for s in sizes if s not in full]
        target = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if target[s] > cap * sizes[s]}
        if not over:
            return target | {s: cap * sizes[s] for s in full}
        full |= over


def test_targets_and_copies(spark):
    counts = {"a": 900, "B": 40, "é": 300, None: 20, "c": 300, "": 3}
    rows = [(i * 10 + k, prose(i, i % 50 + 1), s, 1.0) for k, (s, n) in enumerate(counts.items()) for i in range(n)]
    rows += [(-1, None, "a", 1.0), (-2, " ", "empty", 1.0), (-3, "x " * 20_000, "é", 1.0)]
    docs = frame(spark, rows, "doc_id long, text string, source string, target double")
    sizes, names = defaultdict(int), sorted({r[2] for r in rows if r[2] is not None}) + [None]
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want = filled(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    rates = mixing_rates(word_sizes(docs))
    got = {r.source: r for r in rates.collect()}
    assert {s: got[s].target for s in want} == pytest.approx(want) and {s: got[s].source_size for s in sizes} == sizes
    taken = defaultdict(int)
    first = with_copies(docs, rates).collect()
    for r in first:
        taken[r.source] += r.copies * len((r.text or "").split())
        assert 0 <= r.copies <= 3
    assert {s: taken[s] for s in ("a", "c", "B")} == pytest.approx({s: want[s] for s in ("a", "c", "B")}, rel=0.02)
    assert len(first) == len(rows)
    again = {r.doc_id: r.copies for r in with_copies(docs.repartition(7), rates).collect()}
    assert again == {r.doc_id: r.copies for r in first}
    mixed = mix_sources(docs)
    assert mixed.count() == sum(again.values()) and mixed.columns == docs.columns


def test_given_weights_leave_out_other_sources(spark):
    docs = frame(spark, [(1, "a b", "x"), (2, "a b", "y"), (3, "c", None)], "doc_id long, text string, source string")
    weights = frame(spark, [("x", 1.0)], "source string, weight double")
    assert {r.doc_id for r in mix_sources(docs, weights).collect()} == {1}
    assert mix_sources(docs.limit(0)).collect() == []
