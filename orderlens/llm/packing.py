"""Pack documents into training sequences, side by side with documents that use the same words.

Every document is one run of token ids. Full windows of a long document are sequences of their own;
what is left of each document, always less than a window, is packed. The rests are split by content
into shards of a few thousand, so that related ones meet however many there are. In each shard, an
inverted index with BM25 weights finds the unused rests closest to a seed, and they fill the seed's
window, best first. Term statistics are those of all shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import mix
from orderlens.llm.common import uniform
from orderlens.llm.tokens import Encoder, read_vocabulary
from orderlens.session import materialize, ship_package

WINDOW = 1024
#: Closes each document.
END = 0
#: Rests in a shard, about, at most; a shard is one task's work and holds less than SHARD_ROWS * WINDOW ids.
SHARD_ROWS = 4096
#: Splits are learned from this many rests of each part, and none from fewer than LEAST_SAMPLE.
SAMPLE, LEAST_SAMPLE = 16_384, 64
#: Numbers in the vector that stands for a rest's terms when shards are chosen.
DIMENSIONS = 128
#: A seed searches by its rarest terms, as many as this.
QUERY_TERMS = 24
#: A gap up to this size stays empty rather than cut a further document.
MAX_GAP = 16
K1, B = 1.2, 0.75

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _cut(vocabulary: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = Encoder(vocabulary), TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(END))
                for start in range(0, len(ids), window):
                    part = ids[start : start + window]
                    rest = part.astype("<u4").tobytes() if len(part) < window else None
                    rows.append((doc_id, start, len(part), _crc(part), len(ids), number, 0, rest))
                    number += 1
                if len(rows) > 5000:
                    yield _table(rows)
                    rows = []
            yield _table(rows)

    return run


def _table(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECE.split(", ")] + ["ids"]
    kinds = [pa.int64()] * 7 + [pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many rests each id occurs."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            terms = np.unique(np.frombuffer(ids.as_py(), "<u4"))
            if terms[-1] >= len(total):
                total = np.append(total, np.zeros(terms[-1] + 1 - len(total), np.int64))
            total[terms] += 1
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])


def _signs(keys: np.ndarray) -> np.ndarray:
    """A fixed random vector of +1 and -1 for each key."""
    words = np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = mix(mix(keys.astype(np.uint64)[:, None] + np.uint64(1)) ^ words)
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _with_shard(weights: np.ndarray, splits: dict[int, tuple[np.ndarray, float]], keep_vector: bool):
    """Add to each rest the part that the splits lead to; parts 2k and 2k + 1 are the halves of part k.

    Rests with the same terms differ by a trace of noise, so that any number of copies can be split.
    With ``keep_vector``, only the part and the rest's vector are returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _signs(np.arange(len(weights)))
        for batch in batches:
            vectors = np.zeros((batch.num_rows, DIMENSIONS), np.float32)
            for i, ids in enumerate(batch.column("ids")):
                terms, counts = np.unique(np.frombuffer(ids.as_py(), "<u4"), return_counts=True)
                vectors[i] = (weights[terms] * counts / (counts + K1)).astype(np.float32) @ table[terms]
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            vectors += 1e-5 * _signs(batch.column("sequence_id").to_numpy())
            part, todo = np.ones(batch.num_rows, np.int64), [(1, np.arange(batch.num_rows))]
            while todo:
                k, rows = todo.pop()
                part[rows] = k
                if k in splits and len(rows):
                    upper = vectors[rows] @ splits[k][0] > splits[k][1]
                    todo += [(2 * k, rows[~upper]), (2 * k + 1, rows[upper])]
            if keep_vector:
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([v.tobytes() for v in vectors], pa.binary())], ["shard", "vector"])
            else:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], [*batch.schema.names, "shard"])

    return run


def _halve(share: float, shard_rows: int):
    """Split a part, of which a share is given, across its widest direction until the pieces are small enough.

    The cut is where the two sides are the most compact, but each gets a third of the rests at least.
    """
    def run(table: pa.Table) -> pa.Table:
        vectors = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
        todo, found = [(table.column("shard")[0].as_py(), vectors)], []
        while todo:
            k, x = todo.pop()
            n = len(x)
            if n <= share * shard_rows or n < LEAST_SAMPLE:
                continue
            centred = (x - x.mean(axis=0)).astype(np.float64)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1].astype(np.float32)
            place = x @ direction
            order = np.sort(place).astype(np.float64)
            below, size = np.cumsum(order - order.mean())[:-1], np.arange(1, n)
            first, end = n // 3, n - n // 3
            at = first + int(np.argmax((below**2 / (size * (n - size)))[first - 1 : end]))
            cut = float(order[at - 1])
            found.append((k, direction.tobytes(), cut))
            todo += [(2 * k, x[place <= cut]), (2 * k + 1, x[place > cut])]
        return pa.table({"shard": pa.array([f[0] for f in found], pa.int64()), "direction": pa.array([f[1] for f in found], pa.binary()),
                         "cut": pa.array([f[2] for f in found], pa.float64())})

    return run


def _with_shards(rests: DataFrame, n: int, weights: np.ndarray, shard_rows: int) -> DataFrame:
    """Add ``shard``: rests with the same rare terms are likely to share it, and no shard is much larger than ``shard_rows``.

    The driver gets one vector for each shard, less than a thousandth of the shard's ids.
    """
    splits: dict[int, tuple[np.ndarray, float]] = {}
    part = n
    while part > shard_rows:  # once for each factor of SAMPLE / LEAST_SAMPLE in the number of shards
        share = min(1.0, SAMPLE / part)
        sample = rests.where(uniform(7, F.col("sequence_id")) < share).select("sequence_id", "ids")
        found = sample.mapInArrow(_with_shard(weights, splits, True), "shard long, vector binary").groupBy("shard").applyInArrow(
            _halve(share, shard_rows), "shard long, direction binary, cut double").toPandas()
        splits |= {k: (np.frombuffer(d, np.float32), c) for k, d, c in found.itertuples(index=False)}
        part = part * LEAST_SAMPLE // SAMPLE
    if not splits:
        return rests.withColumn("shard", F.lit(1).cast("long"))
    return rests.mapInArrow(_with_shard(weights, splits, False), PIECE + ", ids binary, shard long")


class _Index:
    """BM25 weights of a shard's rests, by term."""

    def __init__(self, rests: list[np.ndarray], idf: np.ndarray, mean_length: float) -> None:
        lengths = np.array([len(r) for r in rests])
        keys, counts = np.unique(np.repeat(np.arange(len(rests)), lengths) + np.concatenate(rests).astype(np.int64) * len(rests), return_counts=True)
        self.row, terms = keys % len(rests), keys // len(rests)
        norm = K1 * (1 - B + B * lengths[self.row] / mean_length)
        self.weight = idf[terms] * counts * (K1 + 1) / (counts + norm)
        self.first = np.searchsorted(terms, np.arange(len(idf) + 1))
        self.idf, self.n = idf, len(rests)

    def scores(self, ids: np.ndarray) -> np.ndarray:
        terms = np.unique(ids)
        terms = terms[np.argsort(-self.idf[terms], kind="stable")[:QUERY_TERMS]]
        at = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        return np.bincount(self.row[at], self.weight[at], self.n)


def fill_windows(rests: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (rest, first id, end); every id of every rest is in exactly one window.

    The longest unused rest is the next seed. Its neighbours come whole, best first, as long as they
    fit; a gap that none fits is closed with the beginning of the best one left, whose remainder
    stays in the pool.
    """
    index = _Index(rests, idf, mean_length)
    begin, end = np.zeros(len(rests), np.int64), np.array([len(r) for r in rests])
    left = end.copy()
    for seed in np.argsort(-end, kind="stable"):
        while left[seed]:
            taken = [(int(seed), int(begin[seed]), int(end[seed]))]
            room, left[seed] = window - left[seed], 0
            scores = index.scores(rests[seed])
            pool = np.flatnonzero(left)
            pool = pool[np.argsort(-scores[pool], kind="stable")]
            while room > MAX_GAP and len(pool):
                fits = np.flatnonzero(left[pool] <= room)
                pick = pool[fits[0]] if len(fits) else pool[0]
                size = min(int(left[pick]), int(room))
                taken.append((int(pick), int(begin[pick]), int(begin[pick]) + size))
                begin[pick] += size
                left[pick] -= size
                room -= size
                pool = pool[left[pool] > 0]
            yield taken


def _pack(idf: np.ndarray, mean_length: float, window: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("sequence_id")
        rests = [np.frombuffer(x.as_py(), "<u4") for x in table.column("ids")]
        doc, start, total = (table.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens"))
        number = (1 << 62) + (table.column("shard")[0].as_py() << 24)
        rows = []
        for taken in fill_windows(rests, idf, mean_length, window):
            offset = 0
            for k, a, b in taken:
                rows.append((doc[k], start[k] + a, b - a, _crc(rests[k][a:b]), total[k], number, offset, None))
                offset += b - a
            number += 1
        return pa.Table.from_batches([_table(rows)]).drop_columns("ids")

    return run


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``window`` token ids.

    Returns one row for each piece: its document, the document's ids before it (start), length, the
    CRC-32 of its ids as little-endian 32-bit numbers, the document's length in ids with the closing
    0, the sequence, and the place there (offset). NULL and empty texts are just the closing id.
    ``vocabulary`` is the content of a vocabulary file; see :func:`read_vocabulary`.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = vocabulary or read_vocabulary()
    pieces = materialize(docs.select("doc_id", "text").mapInArrow(_cut(vocabulary, window), PIECE + ", ids binary"), "pieces")
    rests = pieces.where("ids is not null")
    n, mean_length = rests.agg(F.count("*"), F.coalesce(F.avg("length"), F.lit(1.0))).first()
    # One number for each id of the vocabulary, however large the corpus.
    found = rests.select("ids").mapInArrow(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    idf = np.zeros(int(found.term.max()) + 1 if len(found) else 1)
    idf[found.term] = np.log1p((n - found.n + 0.5) / (found.n + 0.5))
    shared = np.zeros(len(idf))
    shared[found.term] = np.where(found.n > 1, idf[found.term], 0)  # a term of one rest alone relates it to no other
    packed = _with_shards(rests, n, shared, SHARD_ROWS).groupBy("shard").applyInArrow(_pack(idf, mean_length, window), PIECE)
    return pieces.where("ids is null").drop("ids").unionByName(packed)
