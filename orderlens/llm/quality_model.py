"""Text quality by gradient-boosted trees over statistics of the text.

Statistics are cut into histogram bins; each tree splits where the histograms of gradients promise
most. A fitted tree is three flat arrays, so scoring walks all rows down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import by_text, chunks, shingle_hashes, word_hashes, word_spans
from orderlens.session import ship_package

BINS, DEPTH, TREES, RATE = 32, 4, 60, 0.15
#: The trees are learned from this many labelled texts at most, picked by a hash of their id.
MAX_ROWS = 50_000

STATISTICS = [
    "log_bytes", "log_words", "bytes_per_word", "distinct_words", "distinct_pairs", "words_repeated_at_once", "most_common_word",
    "upper", "digits", "exclamation", "symbols", "punctuation", "outside_ascii", "lines_per_word", "capital_starts",
]
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "exclamation": b"!", "symbols": b"#*$%&|<>@^~\\{}[]=+_",
    "punctuation": b".,;:?'\"()-", "outside_ascii": bytes(range(128, 256)),
}


def _member(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(characters)] = 1
    return table


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; for a text without words all but the first are 0."""
    out = [np.zeros((0, len(STATISTICS)), np.float32)]
    for _, data, offsets in chunks(texts):
        starts, ends, first = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends)
        n, size = np.diff(first), np.diff(offsets)
        per_text = lambda of_words: np.diff(np.append(0, np.cumsum(of_words))[first])
        owner = np.repeat(np.arange(len(n)), n)
        _, of, counts = by_text(hashes, owner)
        most = np.zeros(len(n))
        np.maximum.at(most, of, counts)
        pairs, pair_of = shingle_hashes(hashes, first, 2)
        again = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) if len(hashes) else np.zeros(0)
        words, length = np.maximum(n, 1), np.maximum(size, 1)
        found = {
            "log_bytes": np.log1p(size), "log_words": np.log1p(n), "bytes_per_word": per_text(ends - starts) / words,
            "distinct_words": np.bincount(of, minlength=len(n)) / words,
            "distinct_pairs": np.bincount(by_text(pairs, pair_of)[1], minlength=len(n)) / words,
            "words_repeated_at_once": per_text(again) / words, "most_common_word": most / words,
            "lines_per_word": np.diff(np.append(0, np.cumsum(data == 10))[offsets]) / words,
            "capital_starts": per_text(_member(_CLASSES["upper"])[data[starts]]) / words,
        }
        for name, characters in _CLASSES.items():
            found[name] = np.diff(np.append(0, np.cumsum(_member(characters)[data]))[offsets]) / length
        out.append(np.stack([found[name] for name in STATISTICS], axis=1).astype(np.float32))
    return np.concatenate(out)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the array ``features`` (``STATISTICS``) of every row of ``docs`` (doc_id, text)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_features(batch.column("text"))
            offsets = pa.array(np.arange(len(values) + 1) * len(STATISTICS), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<float>")


class Trees(NamedTuple):
    """Complete binary trees, a row each: node i has the children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, row = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[row, feature[node]] > cut[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for the log loss. Without rows, or with one class only, the score is constant."""
    inner, smooth = 2**DEPTH - 1, 1.0
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T  # a row for each statistic
    bins = np.stack([np.searchsorted(c, x[:, k], "left") for k, c in enumerate(cuts)], axis=1)
    n_features, total, trees = x.shape[1], np.full(len(y), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, cut, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            low, n = 2**depth - 1, 2**depth
            cell = ((node - low)[:, None] * n_features + np.arange(n_features)) * BINS + bins
            g, h = (np.bincount(cell.ravel(), np.repeat(v, n_features), n * n_features * BINS).reshape(n, n_features, BINS).cumsum(axis=2) for v in (gradient, weight))
            gain = g**2 / (h + smooth) + (g[:, :, -1:] - g) ** 2 / (h[:, :, -1:] - h + smooth) - g[:, :, -1:] ** 2 / (h[:, :, -1:] + smooth)
            best = gain[:, :, :-1].reshape(n, -1).argmax(axis=1)
            useful = gain[:, :, :-1].reshape(n, -1).max(axis=1) > 1e-6
            feature[low : low + n] = best // (BINS - 1)
            cut[low : low + n] = np.where(useful, cuts[best // (BINS - 1), best % (BINS - 1)], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > cut[node])
        at = node - inner
        leaf = RATE * np.bincount(at, gradient, inner + 1) / (np.bincount(at, weight, inner + 1) + smooth)
        total += leaf[at]
        trees.append((feature, cut, leaf))
    return Trees(base, *(np.array(a) for a in zip(*trees)))


def learn_quality(statistics: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Trees:
    """Trees for ``labels`` (doc_id, quality of 0 or 1) from statistics of texts; NULL labels are left out."""
    known = labels.where("quality is not null").select("doc_id", "quality")
    sample = statistics.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = sample.select("features", "quality").toPandas()
    x = np.stack(rows.features.to_list()) if len(rows) else np.zeros((0, len(STATISTICS)), np.float32)
    return fit_trees(x, rows.quality.to_numpy(float))


def score_quality(statistics: DataFrame, trees: Trees) -> DataFrame:
    """doc_id and the probability ``score`` of good quality for every row of ``statistics``."""
    ship_package(statistics.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.probability(x))], ["doc_id", "score"])

    return statistics.mapInArrow(run, f"doc_id {statistics.schema['doc_id'].dataType.simpleString()}, score double")
