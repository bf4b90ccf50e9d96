"""Toxic texts, found by how much better their words compress with a dictionary of toxic text.

Two zstandard dictionaries are made from labelled texts: one of what is typical of toxic texts, one of
ordinary text. A window is a single word: toxic texts consist mostly of ordinary words, whose noise
would hide a few insults in longer windows. Each window is compressed with both dictionaries. Which
pairs of lengths mark toxic words, and how many such words make a text toxic, is calibrated on labelled
texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import word_hashes
from orderlens.llm.common import uniform
from orderlens.llm.language import letters_of
from orderlens.session import materialize, ship_package

#: The model is learned from about this many characters of each class at most, in whole texts picked by a hash of their id.
MAX_CHARACTERS = {1: 2_000_000, 0: 6_000_000}
#: A shorter text counts as this long.
MIN_CHARACTERS = 100
#: A word is typical of toxic texts if the log odds of finding it there are this many standard errors above 0.
TYPICAL = 2.5
#: The dictionary of ordinary text is this many times as large as that of toxic text.
ORDINARY_SIZE = 4
#: A pair of lengths marks a toxic word if it is this many times as frequent in toxic texts.
MARKED = 6.0
#: The calibration leaves out each of this many parts of the labelled texts in turn.
PARTS = 4
#: Letters handled at once.
CHUNK = 2_000_000
SPACE = 32


class Windows(NamedTuple):
    """Words of several texts: the different ones, as UTF-32 with a space on both sides, and where they occur."""

    data: bytes
    segments: np.ndarray
    word: np.ndarray
    text: np.ndarray


def windows(texts: list[np.ndarray]) -> Windows:
    """``texts`` are code points of :func:`letters_of`: lower-case letters, one space around each word."""
    points = np.concatenate([np.zeros(0, np.uint32), *texts])
    spaces = np.flatnonzero(points == SPACE)
    long = np.diff(spaces) > 1
    starts, ends = spaces[:-1][long], spaces[1:][long]
    owner = np.searchsorted(np.cumsum([len(t) for t in texts]), starts, "right")
    _, first, word = np.unique(word_hashes(points, starts + 1, ends), return_index=True, return_inverse=True)
    segments = np.stack([starts[first], ends[first] + 1 - starts[first]], axis=1).astype(np.uint64) * np.uint64(4)
    return Windows(points.astype("<u4").tobytes(), segments, word, owner)


def compressor(words: Iterable[str]) -> zstandard.ZstdCompressor:
    """A compressor whose dictionary is these words, the most important last.

    Texts are UTF-32: a letter outweighs no match then, so a length tells from how many pieces of the
    dictionary a word can be put together.
    """
    content = f" {' '.join(words)} ".encode("utf-32-le")
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2, min_match=5, target_length=64, window_log=22, hash_log=16, chain_log=16, search_log=5,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


class Toxicity(NamedTuple):
    """What is learned: both dictionaries, the marked pairs of lengths, and the weights of a text's evidence."""

    toxic: list[str]
    ordinary: list[str]
    marked: np.ndarray
    weights: np.ndarray

    def _with_words(self, texts: list[str], toxic: np.ndarray) -> Toxicity:
        first, others = _typical_words(texts, toxic)
        return self._replace(toxic=first, ordinary=others)

    def keys(self, found: Windows) -> np.ndarray:
        """A number for each different word from its length and its compressed lengths."""
        if not len(found.segments):
            return np.zeros(0, np.int64)
        out = np.minimum(found.segments[:, 1].astype(np.int64) // 4, 63)
        for words in (self.ordinary, self.toxic):
            made = compressor(words).multi_compress_to_buffer(zstandard.BufferWithSegments(found.data, found.segments.tobytes()))
            out = out * 64 + np.minimum(np.fromiter((len(x) for x in made), np.int64, len(made)), 63)
        return out

    def evidence(self, texts: list[np.ndarray]) -> np.ndarray:
        """For each text, a constant, the number of marked words, and their share, both as logarithms."""
        found = windows(texts)
        marked = self.marked[self.keys(found)][found.word]
        hits, n = np.bincount(found.text, marked, len(texts)), np.bincount(found.text, minlength=len(texts))
        return np.stack([np.ones(len(texts)), np.log1p(hits), np.log((hits + 0.1) / (n + 10))], axis=1)

    def probability(self, texts: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.evidence(texts) @ self.weights))


def _typical_words(texts: list[str], toxic: np.ndarray) -> tuple[list[str], list[str]]:
    """Words typical of toxic texts, and the most frequent others, each in rising order."""
    held = [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        held[label].update(set(text.split()))
    size = np.array([(toxic == label).sum() for label in (0, 1)])
    words = sorted(held[0] | held[1])
    n = np.array([[held[label][w] for w in words] for label in (0, 1)]).reshape(2, -1) + 0.5
    odds = np.log(n[1] / (size[1] + 1)) - np.log(n[0] / (size[0] + 1))
    certain = odds / np.sqrt((1 / n).sum(axis=0))
    first = [words[i] for i in np.argsort(certain, kind="stable") if certain[i] > TYPICAL]
    room, others = ORDINARY_SIZE * sum(len(w) + 1 for w in first), []
    for i in np.argsort(-n[0], kind="stable"):
        if room <= 0:
            break
        if certain[i] < 1:
            others.append(words[i])
            room -= len(words[i]) + 1
    return first, others[::-1]


def _logistic(x: np.ndarray, y: np.ndarray, turns: int = 25) -> np.ndarray:
    """Weights of a logistic regression with a slight pull towards 0."""
    w = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
    return w


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> Toxicity:
    """Learn from texts with labels of 0 or 1.

    For the calibration, each part of the texts is scored with dictionaries of the others; the final
    ones are made from all texts. Without a typical word of toxic texts, all texts get the same score.
    """
    letters = [letters_of(t) for t in texts]
    plain = [x.astype("<u4").tobytes().decode("utf-32-le") for x in letters]
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    constant = Toxicity([], [], np.zeros(1 << 18, bool), np.array([np.log(share / (1 - share)), 0.0, 0.0]))
    n, parts = np.zeros((2, 1 << 18)), []
    for part in range(PARTS):
        apart = np.arange(len(texts)) % PARTS == part
        model = constant._with_words([t for t, a in zip(plain, apart) if not a], toxic[~apart])
        rest, labels = [x for x, a in zip(letters, apart) if a], toxic[apart]
        if not model.toxic or not rest:
            return constant
        found = windows(rest)
        keys, label = model.keys(found)[found.word], labels[found.text]
        n += [np.bincount(keys[label == k], minlength=1 << 18) for k in (0, 1)]
        parts.append((model, rest, labels))
    if not n.sum(axis=1).all():
        return constant
    even = 2 * n.sum(axis=1) / n.sum()  # so that rare pairs count as unmarked
    marked = (n[1] + even[1]) / (n[0] + even[0]) * n[0].sum() / n[1].sum() > MARKED
    seen = np.concatenate([model._replace(marked=marked).evidence(rest) for model, rest, _ in parts])
    weights = _logistic(seen, np.concatenate([labels for *_, labels in parts]))
    return constant._with_words(plain, toxic)._replace(marked=marked, weights=weights)


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_characters: dict[int, int] = MAX_CHARACTERS) -> Toxicity:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic of 0 or 1); other labels and NULL texts are left out."""
    length = F.greatest(F.length("text"), F.lit(MIN_CHARACTERS)).alias("length")
    known = materialize(docs.where("text is not null").select("doc_id", length).join(
        labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct(), "doc_id"), "labelled-texts")
    total = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.sum("length").alias("n")).collect()}
    share = F.lit(0.0)
    for label, most in max_characters.items():
        share = F.when(F.col("toxic") == label, min(1.0, most / max(1, total.get(label, 0)))).otherwise(share)
    picked = known.where(uniform(12, "doc_id") < share).select("doc_id", "toxic").distinct()
    # As texts count with MIN_CHARACTERS at least, few ids are picked however short the texts are.
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id").toPandas().sort_values(["doc_id", "text", "toxic"])
    return fit_toxicity(rows.text.to_list(), rows.toxic.to_numpy(np.int64))


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """doc_id and the probability ``score`` that the text is toxic, for every row of ``docs`` (doc_id, text).

    A NULL text counts as empty; texts without letters get the same low score. Repeated rows come back as often.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, texts, size = [np.zeros(0)], [], 0
            for text in batch.column("text"):
                texts.append(letters_of(text.as_py() or ""))
                size += len(texts[-1])
                if size > CHUNK:
                    scores.append(model.probability(texts))
                    texts, size = [], 0
            if texts:
                scores.append(model.probability(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
