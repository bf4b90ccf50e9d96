"""Words of Arrow text columns as numpy arrays, for operators that run in Python tasks.

Texts are handled as bytes, many at a time: no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are looked at in runs of about this many bytes, so that memory doesn't grow with a batch.
CHUNK_BYTES = 2_000_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, so that any change of the input changes about half of the bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: index of the first, the run's bytes, and offsets of its texts within them.

    NULL is an empty text. A text longer than a run is a run of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (and one more)."""
    in_word = np.zeros(len(data) + 1, bool)
    in_word[:-1] = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], in_word[:-1]])
    starts = np.flatnonzero(in_word & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~in_word))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from running sums of the bytes times powers of a base."""
    global _powers
    if len(_powers[0]) <= len(data):
        n = max(len(data) + 1, CHUNK_BYTES)
        up, down = np.full(n, _BASE), np.full(n, _INVERSE)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and the text of each.

    A text with fewer words has one shingle of all its words; a text without words has none.
    """
    count = np.diff(first)
    made = np.where(count >= width, count - width + 1, (count > 0).astype(count.dtype))
    text = np.repeat(np.arange(len(count)), made)
    start = np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made) + first[text]
    out = np.zeros(len(text), np.uint64)
    for k in range(width):
        at = start + k
        inside = at < first[text + 1]
        out = mix(out + np.uint64(2 * k + 1)) ^ np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0)) if len(text) else out
    return mix(out), text


def by_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each text with their counts, in the order of text and hash."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return hashes[at], text[at], np.diff(np.append(at, len(hashes)))
