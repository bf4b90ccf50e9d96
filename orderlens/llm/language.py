"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. Three letters in a row are bound into one vector: the
letters' vectors, rotated by their place, are multiplied. A text is the sum of its bound vectors, a
language the sum of its texts. Vectors of different letter runs are nearly orthogonal, so the
cosine of a text and a language tells how far they use the same runs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import mix
from orderlens.llm.common import uniform
from orderlens.session import materialize, ship_package

DIMENSIONS = 1024
#: Texts of each language that its profile is learned from, about; the rest of the labelled texts isn't needed.
MAX_TEXTS = 2000
#: Letters handled at once.
CHUNK = 250_000
#: Different letter runs whose vectors are held at once.
RUNS = 2048
UNKNOWN = "und"
#: A text is in none of the known languages if its score is below MIN_SCORE, or below LONG_SCORE * n / (n + FEW_RUNS)
#: for n different letter runs. A few words resemble their own language little, as they use few of its runs; unrelated
#: vectors reach about 0.03 by chance. A long text in a related language reaches about 0.3, one in its own 0.9.
MIN_SCORE, LONG_SCORE, FEW_RUNS = 0.05, 0.4, 100


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A fixed random vector of +1 and -1 for each code point."""
    words = np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = mix(mix(letters.astype(np.uint64)[:, None] + np.uint64(1)) ^ words)
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


@functools.cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letters_of(text: str) -> np.ndarray:
    """Code points of the lower-case letters, with one space (32) around each word; empty without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = _is_letter()[points]
    if not letter.any():
        return points[:0]
    points, letter = np.concatenate([[32], np.where(letter, points, 32), [32]]), np.concatenate([[False], letter, [False]])
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first of several spaces in a row
    keep[0] = letter[1]
    return points[keep] if keep[0] else np.concatenate([[32], points[keep]])


def text_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """The vector of each text of letters, scaled to length 1; zeros for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    parts = [(i, t[at : at + CHUNK + 2].astype(np.uint64)) for i, t in enumerate(texts) for at in range(0, max(len(t) - 2, 0), CHUNK)]
    while parts:
        size = np.cumsum([len(t) for _, t in parts])
        n = max(1, int(np.searchsorted(size, CHUNK)))
        owners, group = zip(*parts[:n])
        parts = parts[n:]
        runs = np.concatenate([t[:-2] << np.uint64(42) | t[1:-1] << np.uint64(21) | t[2:] for t in group])
        row = np.repeat(np.arange(n), [len(t) - 2 for t in group])
        found, which = np.unique(runs, return_inverse=True)
        counts = np.bincount(row * len(found) + which, minlength=n * len(found)).reshape(n, -1)
        places = np.stack([found >> np.uint64(42), found >> np.uint64(21), found]) & np.uint64(0x1FFFFF)
        letters, at = np.unique(places, return_inverse=True)
        vectors, at = letter_vectors(letters), at.reshape(places.shape)
        turned, total = (np.roll(vectors, 2, 1), np.roll(vectors, 1, 1), vectors), np.zeros((n, DIMENSIONS), np.float32)
        for a in range(0, len(found), RUNS):
            bound = np.prod([v[i[a : a + RUNS]] for v, i in zip(turned, at)], axis=0, dtype=np.int8)
            total += counts[:, a : a + RUNS].astype(np.float32) @ bound.astype(np.float32)
        np.add.at(out, np.array(owners), total)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _in_groups(column: pa.Array, size: int = 256) -> Iterator[list[np.ndarray]]:
    for at in range(0, len(column), size):
        yield [letters_of(t or "") for t in column.slice(at, size).to_pylist()]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column("lang").to_pylist(), object)
        vectors = np.concatenate([text_vectors(g) for g in _in_groups(batch.column("text"))] or [np.zeros((0, DIMENSIONS))])
        for name in set(names):
            sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0, dtype=np.float64)
    for name, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(total)], ["lang", "place", "value"])


def learn_profiles(labelled: DataFrame, max_texts: int = MAX_TEXTS) -> dict[str, np.ndarray]:
    """The profile of each language of ``labelled`` (doc_id, text, lang), as a vector of length 1.

    Each language is learned from a random ``max_texts`` of its texts, or all if there are fewer.
    What reaches the driver is one vector for each language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null")
    share = materialize(rows.groupBy("lang").agg((F.lit(float(max_texts)) / F.count("*")).alias("share")), "language-shares")
    sample = rows.join(share, "lang").where(uniform(11, F.col("doc_id")) < F.col("share"))
    sums = sample.select("lang", "text").mapInArrow(_sums, "lang string, place long, value double")
    found = sums.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas().sort_values(["lang", "place"])
    vectors = {name: rows.value.to_numpy() for name, rows in found.groupby("lang")}
    return {name: v / np.linalg.norm(v) for name, v in vectors.items() if np.linalg.norm(v) > 0}


def least_score(letters: np.ndarray) -> float:
    """The score that a text of these letters needs to be in a known language; repeated runs count once."""
    letters = letters.astype(np.uint64)
    n = len(np.unique(letters[:-2] << np.uint64(42) | letters[1:-1] << np.uint64(21) | letters[2:]))
    return max(MIN_SCORE, LONG_SCORE * n / (n + FEW_RUNS))


def keep_known_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text is in the language of a profile; each row is judged by itself, whatever its id."""
    ship_package(docs.sparkSession)
    table = np.array(list(profiles.values()), np.float32).reshape(len(profiles), DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept: list[bool] = []
            for group in _in_groups(batch.column("text")):
                scores = (text_vectors(group) @ table.T).max(axis=1, initial=0)
                kept += [len(t) > 0 and bool(s >= least_score(t)) for t, s in zip(group, scores)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Return doc_id, lang_pred and score for every row of ``docs`` (doc_id, text).

    The score is the cosine with the closest profile, 0 if negative. A text that is NULL or has no
    letter, and every text if there are no profiles, gets ``und`` and 0.
    """
    ship_package(docs.sparkSession)
    names = sorted(profiles)
    table = np.array([profiles[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = [], []
            for group in _in_groups(batch.column("text")):
                cosines = text_vectors(group) @ table.T if names else np.zeros((len(group), 1))
                best = cosines.argmax(axis=1)
                known = np.array([len(t) > 0 for t in group]) & bool(names)
                labels += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(labels, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
