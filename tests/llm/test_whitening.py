import numpy as np
import pytest
from helpers import frame

from orderlens.llm import whitening as w

SCHEMA = "vec_id long, embedding array<float>, n int"


def test_rank_one_updates_keep_the_eigendecomposition():
    """Also with repeated values, axes that aren't touched, and fewer vectors than dimensions."""
    rng = np.random.default_rng(0)
    for trial in range(120):
        d, n = rng.integers(1, 12), rng.integers(1, 60)
        x = rng.integers(-3, 4, (n, d)) if trial % 2 else rng.integers(-300, 300, (n, d))
        if trial % 5 == 0:
            x[:, 0] = 7
        total = w.empty_spectrum(d)
        for part in np.array_split(x, rng.integers(1, 6)):
            mine = w.empty_spectrum(d)
            for rows in np.array_split(part, 2):
                if len(rows):
                    mine = w.add_vectors(mine, rows)
            total = total.merge(mine)
        scatter = (x - x.mean(0)).T @ (x - x.mean(0))
        size = max(1, np.trace(scatter))
        assert total.n == n and (total.sums == x.sum(axis=0)).all()
        assert np.allclose(total.values, np.linalg.eigvalsh(scatter), atol=1e-10 * size)
        assert np.allclose(total.axes * total.values @ total.axes.T, scatter, atol=1e-10 * size)
        assert np.allclose(total.axes.T @ total.axes, np.eye(d), atol=1e-10)


def reference(vectors, k):
    """Whitened coordinates (up to sign) and deviations by one plain eigendecomposition."""
    x = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(np.int64) for i, v in vectors.items()}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    values, axes = values[::-1], axes[:, ::-1]
    return {(i, c + 1): (n, int(((n * v - sums) ** 2).sum()), abs((v - sums / n) @ axes[:, c] / np.sqrt(values[c])), values[c] / values.sum())
            for i, v in x.items() for c in range(k)}


def test_whitening_matches_a_plain_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(w, "MERGED", 2)
    rng = np.random.default_rng(1)
    vectors = {i: (rng.normal(size=6) * [5, 3, 2, 1, 0.5, 0.1]).tolist() for i in range(300)}
    vectors |= {1000 + i: vectors[0] for i in range(200)}  # copies count once
    rows = [(i, v, 1) for i, v in vectors.items()] + [
        (1, vectors[1], 1), (-1, None, 1), (-2, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (-3, [float("nan")] * 6, 1), (-4, [float("inf")] * 6, 1)]
    table = frame(spark, rows, SCHEMA).repartition(7)
    got = w.whiten(table, w.learn_whitening(table)).collect()
    want = reference(vectors, 4)
    assert len(got) == 4 * 501 and {(r.vec_id, r.component) for r in got} == set(want)
    for r in got:
        n, deviation, whitened, explained = want[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(whitened, abs=1e-8) and r.explained == pytest.approx(explained, rel=1e-9)


def test_tables_with_little_variance(spark):
    table = lambda rows: frame(spark, rows, SCHEMA)
    for rows in ([], [(1, None, 1)], [(1, [], 1)], [(1, [1.0, 2.0], 1)] * 3):
        assert w.whiten(table(rows), w.learn_whitening(table(rows))).collect() == []
    line = table([(1, [0.0, 1.0], 1), (2, [1.0], 1), (3, [-1.0, 2.0], 1)])  # the short one is (1, 0)
    got = sorted((r.vec_id, r.component, round(abs(r.whitened), 6), round(r.explained, 6)) for r in w.whiten(line, w.learn_whitening(line)).collect())
    assert got == [(1, 1, 0.0, 1.0), (2, 1, 1.224745, 1.0), (3, 1, 1.224745, 1.0)]
