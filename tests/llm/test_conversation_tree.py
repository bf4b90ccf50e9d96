"""Prefix trees against brute force. All conversations are made up for the tests."""

import hashlib
import random
import re

import numpy as np
from helpers import frame, prose

from orderlens.llm import conversation_tree as c

SCHEMA = "conv_id long, turn long, role string, text string"


def brute(conversations):
    """``conversations``: id -> list of (role, text)."""
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(m) for m in sorted(members) if len(conversations[m]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        out.append((min(members), len(path), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def made_up(seed, n, turns, choices=2):
    rng = random.Random(seed)
    return {rng.randrange(10**9) if i % 3 else i: [(rng.choice(["user", "assistant"]), prose(rng.randrange(choices), 3)) for _ in range(rng.randrange(turns))]
            for i in range(n)}


def tree_of(spark, conversations, **more):
    rows = [(k, i, *t) for k, turns in conversations.items() for i, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    tree = c.prefix_tree(frame(spark, rows, SCHEMA), frame(spark, [(k, "x") for k in conversations], "conv_id long, depth string"))
    return sorted((tuple(r) for r in tree.collect()), key=lambda r: r[:2])


def test_subtree_totals_match_sums_from_the_leaves_up():
    rng = random.Random(2)
    for _ in range(100):
        n = rng.randrange(1, 80)
        reach = rng.choice([1, 3, 80])
        parent, depth = [-1], [0]
        for i in range(1, n):
            parent.append(-1 if rng.random() < 0.1 else rng.randrange(max(0, i - reach), i))
            depth.append(0 if parent[i] < 0 else depth[parent[i]] + 1)
        order = np.argsort(depth, kind="stable")
        place = np.empty(n, int)
        place[order] = np.arange(n)
        parent = np.array([-1 if parent[o] < 0 else place[parent[o]] for o in order])
        own = np.array([[rng.randrange(9), 1] for _ in range(n)])
        want, weight = own.copy(), np.array([rng.randrange(1, 4) for _ in range(n)])
        for i in range(n - 1, -1, -1):
            if parent[i] >= 0:
                want[parent[i]] += want[i]
                weight[parent[i]] += weight[i]
        assert (c.subtree_totals(parent, np.array(depth)[order], weight, own) == want).all()


def test_tree_matches_brute_force(spark):
    found = made_up(3, 120, 7)
    assert tree_of(spark, found) == brute(found)


def test_subtrees_of_several_tasks(spark, monkeypatch):
    """A long conversation, and subtrees that must be put together in several rounds."""
    monkeypatch.setattr(c, "SUBTREE_TURNS", 8)
    monkeypatch.setattr(c, "GROWTH", 4)
    monkeypatch.setattr(c, "BLOCK_BITS", 3)
    found = made_up(4, 150, 6) | {5000: [("user", prose(i % 2, 2)) for i in range(60)], 5001: [], 5002: []}
    assert tree_of(spark, found) == brute(found)


def test_odd_rows(spark):
    """NULLs, repeated turns, texts without words, extra columns, and no rows at all."""
    rows = [(1, None, "user", "late"), (1, 0, None, None), (2, 5, "", ""), (2, None, "user", "late"), (3, 0, "user", " \n"), (3, 0, "user", " \n"), (None, 0, "user", "lost"),
            (4, 1, "user", "w " * 20_000)]
    got = [tuple(r) for r in c.prefix_tree(frame(spark, [(*r, 0, 0) for r in rows], SCHEMA + ", weight int, node int")).collect()]
    want = brute({1: [("user", "late"), ("", "")], 2: [("user", "late"), ("", "")], 3: [("user", " \n")] * 2, 4: [("user", "w " * 20_000)]})
    assert sorted(got, key=lambda r: r[:2]) == want
    assert c.prefix_tree(frame(spark, [], SCHEMA)).collect() == []
