"""Near duplicates by BagMinHash signatures, banding, and the exact overlap of word shingles.

A text is a bag: five-word shingles, each weighing as often as it occurs. Its signature is drawn
from Poisson processes, one for each shingle and block of weights, so that two texts agree in each
component with a probability equal to their weighted Jaccard similarity. Texts that agree in a whole
band of components are compared; a link is kept if the bags overlap enough. Linked texts form classes.

No bucket's members are all paired, however large it is. Small buckets are; in a large one, each
member is compared with one pivot. How far it is from the pivot, and how many of its shingles no other
text has, bound its similarity to the rest. Members that may still have an unseen link to another class
are compared with each other; where they are many, only those that share one of their rarest shingles,
as all similar texts do. So the links found don't depend on a bucket's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import by_text, chunks, mix, shingle_hashes, word_hashes, word_spans
from orderlens.llm.common import deal_out, join_groups
from orderlens.session import materialize, ship_package

SHINGLE = 5
SIMILARITY = 0.8
#: 16 bands of 4 components find a pair of similarity 0.8 with a probability of 0.9998.
BANDS, ROWS = 16, 4
#: Buckets up to this many texts are paired in full; in larger ones, all are compared with a pivot first.
SMALL_BUCKET = 16
#: Up to this many texts outside the pivot's class are then held against all others by their sketches; more, against those with a rare shingle in common.
OPEN_MEMBERS = 1024
#: Before that, each text outside the pivot's class is compared with this many others, as long as this finds links.
LIKELY = 4
#: Bits of a sketch.
BITS = 2048
#: Words whose shingles one task looks at to find those that occur in one text only.
PART_WORDS = 500_000


def _draw(seed: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """For each process and turn, an exponential waiting time and 64 random bits."""
    bits = mix(seed + np.uint64((2 * turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    unit = ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
    return -np.log(unit), mix(bits ^ np.uint64(0xD6E8FEB86659FD93))


def bag_minhash(hashes: np.ndarray, text: np.ndarray, counts: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Signatures (``n_texts`` x ``size``) of bags given as distinct hashes with counts for each text.

    Weights are split into the blocks (0, 1], (1, 2], (2, 4], (4, 8] and so on. Each shingle and block has a
    Poisson process whose rate is the block's width, the same for every text. A point falls on a
    component and a weight level of its block; it counts if the bag's weight reaches that level. A
    component keeps its earliest point. A process ends when it is later than all components of its
    text, so most shingles of a long text cost one draw.
    """
    block = np.zeros(len(hashes), np.int64)
    level = counts.astype(np.int64)
    parts = [(hashes, text, level, block)]
    more = level > 1
    step = 1
    while more.any():  # once for each doubling of the largest count
        hashes, text, level = hashes[more], text[more], level[more]
        parts.append((hashes, text, level, np.full(len(hashes), step)))
        more = level > (1 << step)
        step += 1
    hashes, text, level, block = (np.concatenate(x) for x in zip(*parts))
    floor = np.where(block > 0, 1 << np.maximum(block - 1, 0), 0)
    width = np.where(block > 0, floor, 1)
    seed = mix(hashes + block.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    first = np.full(n_texts * size, np.inf)
    winner = np.zeros(n_texts * size, np.uint64)
    time, turn = np.zeros(len(seed)), 0
    while len(seed):
        wait, bits = _draw(seed, turn)
        time = time + wait / width
        at = text * size + (bits % np.uint64(size)).astype(np.int64)
        # A level is drawn from bits that the component doesn't use.
        reached = floor + ((bits >> np.uint64(20)) % width.astype(np.uint64)).astype(np.int64) < level
        hit = np.flatnonzero(reached & (time < first[at]))
        hit = hit[np.argsort(-time[hit], kind="stable")]  # the earliest is written last and stays
        first[at[hit]], winner[at[hit]] = time[hit], bits[hit]
        latest = first.reshape(n_texts, size).max(axis=1)
        live = time < latest[text]
        seed, time, text, width, floor, level = (x[live] for x in (seed, time, text, width, floor, level))
        turn += 1
    return winner.reshape(n_texts, size)


def _bags(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for start, data, offsets in chunks(texts):
        begins, ends, first = word_spans(data, offsets)
        words = word_hashes(data, begins, ends)
        yield start, len(offsets) - 1, words, first, *shingle_hashes(words, first, SHINGLE)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, n, words, first, shingles, text in _bags(batch.column("text")):
            place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
            digest = []
            for salt in (1, 2):  # the same words in the same order, and nothing else, give the same 128 bits
                sums = np.append(np.uint64(0), np.cumsum(mix(words ^ mix(place.astype(np.uint64) * np.uint64(4) + np.uint64(salt)))))
                digest.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
            signs = bag_minhash(*by_text(shingles, text), n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            keys = np.zeros((n, BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for k in range(ROWS):
                keys = mix(keys ^ signs[:, :, k])
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, (n + 1) * BANDS, BANDS), pa.int32()), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, n), pa.array(digest[0]), pa.array(digest[1]), pa.array(np.diff(first)), bands],
                ["doc_id", "high", "low", "n_words", "bands"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of text and other_text in each row."""
    for batch in batches:
        found = []
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            sides = []
            for name in ("text", "other_text"):
                parts = [(s, t + start) for start, _, _, _, s, t in _bags(rows.column(name))]
                sides.append(by_text(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])))
            hashes, text = (np.concatenate([sides[0][k], sides[1][k]]) for k in (0, 1))
            counts = np.concatenate([sides[0][2], sides[1][2]])
            order = np.lexsort((hashes, text))
            hashes, text, counts = hashes[order], text[order], counts[order]
            same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
            shared = np.bincount(text[same], np.minimum(counts[same], counts[same + 1]), rows.num_rows)
            found.append(shared / np.maximum(np.bincount(text, counts, rows.num_rows) - shared, 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(np.concatenate(found) if found else np.zeros(0))], ["a", "b", "similarity"])


def similarities(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact similarity of each pair (a, b) of ids: a, b, similarity.

    The text of b travels once for each pair, that of a once for each 10,000 of its pairs.
    """
    ship_package(pairs.sparkSession)
    rows = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text")), "b")
    sizes = pairs.groupBy("a").agg(F.count("*").alias("n_pairs"))
    owners = sizes.join(texts.withColumnRenamed("doc_id", "a"), "a")
    return join_groups(rows, owners, "a", "n_pairs", "b").select("a", "b", "text", "other_text").mapInArrow(
        _overlaps, "a long, b long, similarity double")


def components(links: DataFrame) -> DataFrame:
    """Connected classes of links (a, b): one row (doc_id, class_id) for each linked id.

    The class id is its smallest id. Each pass hangs every id, and all that it is linked to, under the
    smallest of them, then under that one's own smallest, until nothing changes. Chains halve each
    time, so few passes are needed. Every pass is written, so a lost executor repeats one at most.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("id", "low") % 1_000_003)).first()
    up = materialize(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).where("id != low").distinct(), "links")
    before = state(up)
    while True:
        lowest = up.groupBy("id").agg(F.min("low").alias("lowest"))
        tied = up.join(lowest, "id").select(F.explode(F.array(
            F.struct("id", F.col("lowest").alias("low")), F.struct(F.col("low").alias("id"), F.col("lowest").alias("low")))).alias("e"))
        hung = tied.select("e.*").where("id != low").distinct()
        # Many ids may hang under one; Spark splits such a key's rows, as the other side has one row for it.
        jump = hung.join(lowest.select(F.col("id").alias("low"), F.col("lowest").alias("next")), "low", "left")
        up = materialize(jump.select("id", F.coalesce("next", "low").alias("low")).distinct(), "links")
        after = state(up)
        if after == before:
            return up.select(F.col("id").alias("doc_id"), F.col("low").alias("class_id")).unionByName(
                up.select(F.col("low").alias("doc_id"), F.col("low").alias("class_id")).distinct())
        before = after


def _shingle_owners(n_parts: int):
    """Distinct shingles with the text and weight of each, dealt into parts by hash.

    A shingle that several texts of one run share is sent once, with weight 0, so a passage
    that all texts hold doesn't pile up in its part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, _, _, _, shingles, text in _bags(batch.column("text")):
                hashes, text, counts = by_text(shingles, text)
                order = np.lexsort((hashes, hashes % np.uint64(n_parts)))
                hashes, owners, counts = hashes[order], ids[start + text[order]], counts[order]
                begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
                alone = np.diff(np.append(begins, len(hashes))) == 1
                hashes, owners, counts = hashes[begins], owners[begins], np.where(alone, counts[begins], 0)
                parts, first = np.unique(hashes % np.uint64(n_parts), return_index=True)
                ends = pa.array(np.append(first, len(hashes)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int64))) for x in (hashes.view(np.int64), owners, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int64)), *lists], ["part", "hashes", "owners", "counts"])

    return run


def _own_in_part(table: pa.Table) -> pa.Table:
    """For each text, the weight of the part's shingles that no other text has."""
    hashes, owners, counts = (np.concatenate([c.flatten().to_numpy() for c in table.column(n).chunks]) for n in ("hashes", "owners", "counts"))
    order = np.argsort(hashes, kind="stable")
    edge = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1], [True]])
    alone = order[edge[:-1] & edge[1:]]
    ids, at = np.unique(owners[alone], return_inverse=True)
    return pa.table({"id": ids, "own": np.bincount(at, counts[alone], len(ids)).astype(np.int64)})


def own_weights(texts: DataFrame) -> DataFrame:
    """How much of each text (doc_id, text, n_words) no other of them has: id, own, common.

    ``own`` is the weight of its shingles that occur in it alone, ``common`` that of the others.
    """
    ship_package(texts.sparkSession)
    n_words = texts.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    owners = texts.select("doc_id", "text").mapInArrow(
        _shingle_owners(1 + n_words // PART_WORDS), "part long, hashes array<long>, owners array<long>, counts array<long>")
    own = owners.groupBy("part").applyInArrow(_own_in_part, "id long, own long").groupBy("id").agg(F.sum("own").alias("own"))
    weight = F.greatest(F.col("n_words") - SHINGLE + 1, F.lit(1))
    return texts.select(F.col("doc_id").alias("id"), weight.alias("weight")).join(own, "id", "left").select(
        "id", F.coalesce("own", F.lit(0)).alias("own"), (F.col("weight") - F.coalesce("own", F.lit(0))).alias("common"))


def _bit_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits that each text's shingles fall on, and the weight that the bits don't show."""
    for batch in batches:
        for start, n, _, _, shingles, text in _bags(batch.column("text")):
            hashes, text, counts = by_text(shingles, text)
            at = mix(hashes) % np.uint64(BITS)
            grid = np.zeros((n, BITS // 64), np.uint64)
            np.bitwise_or.at(grid, (text, (at >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (at & np.uint64(63)))
            hidden = np.bincount(text, counts, n).astype(np.int64) - np.bitwise_count(grid).sum(axis=1, dtype=np.int64)
            bits = pa.ListArray.from_arrays(pa.array(np.arange(0, grid.size + 1, BITS // 64), pa.int32()), pa.array(grid.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, n), bits, pa.array(hidden)], ["id", "bits", "hidden"])


def bit_sets(texts: DataFrame) -> DataFrame:
    """A short sketch of each text (doc_id, text) that bounds its overlap with others: id, bits, hidden."""
    ship_package(texts.sparkSession)
    return texts.select("doc_id", "text").mapInArrow(_bit_sets, "id long, bits array<long>, hidden long")


def _bits_may_link(a: str, b: str, similarity: float) -> Column:
    """Whether the overlap can suffice: it is at most the number of common bits and what the bits hide."""
    common = F.aggregate(F.zip_with(f"{a}.bits", f"{b}.bits", lambda x, y: F.bit_count(x.bitwiseAND(y))), F.lit(0), lambda n, x: n + x)
    weight = sum(F.col(f"{side}.{part}") for side in (a, b) for part in ("own", "common"))
    return (common + F.least(f"{a}.hidden", f"{b}.hidden")) * (1 + similarity) >= similarity * weight - 1e-6


def _may_link(a: str, b: str, similarity: float) -> Column:
    """Whether two texts can be similar enough, as they share at most what is common to several texts."""
    own = F.col(f"{a}.own") + F.col(f"{b}.own")
    common = F.col(f"{a}.common"), F.col(f"{b}.common")
    return F.coalesce(similarity * (own + F.greatest(*common)) <= F.least(*common) + 1e-6, F.lit(True))


def _shared_buckets(members: DataFrame) -> DataFrame:
    """Members (id, class_id, band, bucket) of buckets with two classes or more, with the bucket's size ``n``."""
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high").drop("low", "high")
    return members.join(sizes, "bucket")


def _with_pivots(shared: DataFrame, weights: DataFrame) -> DataFrame:
    """Add own and common weights, and each bucket's pivot: the text with the least of its own.

    That is the centre of a cloud of edited copies, and the one closest to texts around a common passage.
    """
    weighed = shared.join(weights, "id", "left")
    part = F.col("common") / (F.col("common") + F.col("own"))
    pivots = weighed.groupBy("bucket").agg(F.max(F.struct(part.alias("part"), F.xxhash64("id"), "id"))["id"].alias("pivot"))
    return materialize(weighed.join(pivots, "bucket"), "bucket-members")


def _candidates(members: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different classes in small buckets; in a larger one, each member with the pivot."""
    few = members.where(F.col("n") <= SMALL_BUCKET)
    a, b = few.alias("a"), few.alias("b")
    other = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.class_id") != F.col("b.class_id"))
    pairs = a.join(b, other & _may_link("a", "b", similarity)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    many = members.where((F.col("n") > SMALL_BUCKET) & (F.col("id") != F.col("pivot")))
    return pairs.unionByName(many.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))).distinct()


def _with_rivals(members: DataFrame, similarity: float) -> DataFrame:
    """Members for which :func:`_may_link` holds with some member of another class in their bucket.

    Of members of one length, the one with the least of its own is the likeliest partner. So each member
    is held against one or two for each length in its bucket, not against all others.
    """
    lengths = members.withColumn("length", F.col("own") + F.col("common"))
    least = lengths.groupBy("bucket", "length").agg(F.min(F.struct("own", "class_id")).alias("least"))
    second = lengths.join(least, ["bucket", "length"]).where("class_id != least.class_id").groupBy("bucket", "length").agg(
        F.min(F.struct("own", "class_id")).alias("least"))
    rivals = least.unionByName(second).select(
        "bucket", F.col("least.class_id").alias("class_id"), F.col("least.own").alias("own"), (F.col("length") - F.col("least.own")).alias("common"))
    other = (F.col("m.bucket") == F.col("r.bucket")) & (F.col("m.class_id") != F.col("r.class_id"))
    return members.alias("m").join(rivals.alias("r"), other & _may_link("m", "r", similarity), "left_semi")


def _still_open(members: DataFrame, known: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Members of large buckets that may have a link to another class which no pivot showed.

    Two bounds tell which can't. 1 - similarity is a metric, and ``reach`` the largest distance of a
    link: if the nearest member outside the pivot's class is at ``near``, members closer than near -
    reach are done. And a member is done if its own shingles are too many for a link to any other
    class. Returns bucket, band, id, class_id, d (distance from the pivot), own, common, whether the member is
    outside the pivot's class, and how many open ones are.
    """
    reach = 1 - similarity
    large = members.where(F.col("n") > SMALL_BUCKET)
    far = large.drop("class_id").select("*", F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).join(known, ["a", "b"], "left").select(
        "bucket", "band", "pivot", "id", "own", "common", F.when(F.col("id") == F.col("pivot"), 0.0).otherwise(1 - F.coalesce("similarity", F.lit(0.0))).alias("d"))
    placed = far.join(classes.withColumnRenamed("doc_id", "id"), "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    near = placed.groupBy("bucket").agg(F.min(F.when(F.col("d") == 0, F.col("class_id"))).alias("main"))
    outside = placed.join(near, "bucket").withColumn("outside", F.col("class_id") != F.col("main"))
    near = outside.where("outside").groupBy("bucket").agg(F.min("d").alias("near"))
    unseen = outside.join(near, "bucket").where(F.col("d") >= F.col("near") - reach - 1e-9).select(
        "bucket", "band", "pivot", "id", "class_id", "d", "own", "common", "outside")
    left = _with_rivals(unseen, similarity)
    left = materialize(left, "open-members")
    return left.join(left.where("outside").groupBy("bucket").agg(F.count("*").alias("n_outside")), "bucket")


def _still_apart(still_open: DataFrame, classes: DataFrame) -> DataFrame:
    """Open members after more classes were joined, without buckets that hold one class only."""
    class_of = lambda name: classes.select(F.col("doc_id").alias(name), F.col("class_id").alias(f"{name}_class"))
    placed = still_open.drop("class_id", "outside", "n_outside").join(class_of("id"), "id", "left").join(class_of("pivot"), "pivot", "left")
    own = F.coalesce("id_class", "id")
    left = materialize(placed.withColumns({"class_id": own, "outside": own != F.coalesce("pivot_class", "pivot")}).drop("id_class", "pivot_class"), "open-members")
    return left.join(left.where("outside").groupBy("bucket").agg(F.count("*").alias("n_outside")), "bucket")


def _likely_pairs(still_open: DataFrame) -> DataFrame:
    """Open members outside the pivot's class with a few others of them, those that have most in common with other texts.

    If they are a second cloud of copies, a few comparisons for each join most of it to one class.
    """
    outside = still_open.where("outside").select("bucket", "id", "class_id", "own")
    order = Window.partitionBy("bucket").orderBy("own", F.xxhash64("class_id"), F.xxhash64("id"))
    few = outside.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LIKELY).select(
        "bucket", F.col("id").alias("other"), F.col("class_id").alias("other_class"))
    return outside.join(few, "bucket").where("class_id != other_class").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _open_pairs(still_open: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Where few members are outside the pivot's class: each of them with all that it may be linked to.

    Texts that share several buckets are paired in the first of them only.
    """
    few = still_open.where(F.col("n_outside") <= OPEN_MEMBERS).join(sketches, "id")
    a, b = few.where("outside").alias("a"), few.alias("b")
    linked = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.class_id") != F.col("b.class_id")) & (F.abs(F.col("a.d") - F.col("b.d")) <= 1 - similarity + 1e-9)
    linked &= _may_link("a", "b", similarity) & _bits_may_link("a", "b", similarity)
    linked &= F.array_intersect("a.bands", "b.bands")[0] == F.col("a.bucket")
    return a.join(b, linked).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _weighed_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for start, _, _, _, shingles, text in _bags(batch.column("text")):
            hashes, text, counts = by_text(shingles, text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[start + text]), pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64))], ["id", "shingle", "weight"])


def rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """For each text (doc_id, text), the rarest shingles of which two similar texts share at least one: id, shingle.

    Similar texts share ``similarity`` of either one's weight. With all shingles in one order, rarest
    first, the first one they share has at least that weight from there on, in both texts.
    """
    ship_package(texts.sparkSession)
    held = materialize(texts.select("doc_id", "text").mapInArrow(_weighed_shingles, "id long, shingle long, weight long"), "shingles")
    counts = materialize(held.groupBy("shingle").agg(F.count("*").alias("n")), "shingle-counts")
    order = Window.partitionBy("id").orderBy(F.desc("n"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0)
    weighed = join_groups(held, counts, "shingle", "n", "id").select(
        "id", "shingle", "n", F.sum("weight").over(order).alias("onward"), F.sum("weight").over(Window.partitionBy("id")).alias("total"))
    return weighed.where((F.col("n") > 1) & (F.col("onward") >= similarity * F.col("total") - 1e-6)).select("id", "shingle")


def _pairs_by_shingle(still_open: DataFrame, texts: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Where many members are outside the pivot's class: all pairs that share a rare shingle and may be linked."""
    many = materialize(still_open.where(F.col("n_outside") > OPEN_MEMBERS).select("id", "class_id", "own", "common").distinct(), "many-open")
    if many.isEmpty():
        return many.select(F.col("id").alias("a"), F.col("id").alias("b"))
    rare = rare_shingles(texts.join(many.select(F.col("id").alias("doc_id")), "doc_id"), similarity)
    members = materialize(rare.join(many, "id").join(sketches, "id"), "rare-shingles")
    a, b = members.alias("a"), members.alias("b")
    linked = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.class_id") != F.col("b.class_id"))
    linked &= _may_link("a", "b", similarity) & _bits_may_link("a", "b", similarity)
    return a.join(b, linked).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Return doc_id, class_id (the smallest id of its class) and n_copies for each row of ``docs`` (doc_id, text).

    ``n_copies`` counts the rows with exactly the same words. A text that resembles no other is a
    class of its own; texts without words (NULL, empty, white space) are copies of each other.
    Repeated rows come back as often.
    """
    ship_package(docs.sparkSession)
    signed = materialize(docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, high long, low long, n_words long, bands array<long>"), "signatures")
    copies = materialize(signed.groupBy("high", "low", "n_words", "bands").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("n_copies")), "distinct-texts")

    shared = materialize(_shared_buckets(copies.where("n_words > 0").select(
        "id", F.col("id").alias("class_id"), F.posexplode("bands").alias("band", "bucket"))), "shared-buckets")
    ids = shared.groupBy(F.col("id").alias("doc_id")).agg(F.max("n").alias("n"))
    texts = materialize(docs.select("doc_id", "text").join(ids, "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
    in_large = texts.where(F.col("n") > SMALL_BUCKET).join(copies.select(F.col("id").alias("doc_id"), "n_words"), "doc_id")
    weights, sketches = materialize(own_weights(in_large), "own-weights"), materialize(bit_sets(in_large), "sketches")
    texts = texts.drop("n")
    members = _with_pivots(shared, weights)
    known = materialize(similarities(_candidates(members, similarity), texts), "similarities")
    classes = components(known.where(F.col("similarity") >= similarity).select("a", "b"))
    still_open = materialize(_still_open(members, known, classes, similarity), "open-buckets")
    while not still_open.isEmpty():
        found = materialize(similarities(_likely_pairs(still_open).join(known, ["a", "b"], "left_anti"), texts), "similarities")
        linked = found.where(F.col("similarity") >= similarity).select("a", "b")
        if linked.isEmpty():
            break
        known, classes = known.unionByName(found), components(classes.toDF("a", "b").unionByName(linked))
        still_open = materialize(_still_apart(still_open, classes), "open-buckets")
    if not still_open.isEmpty():
        in_buckets = sketches.join(copies.select("id", "bands"), "id")
        pairs = _open_pairs(still_open, in_buckets, similarity).unionByName(_pairs_by_shingle(still_open, texts, sketches, similarity)).distinct()
        found = materialize(similarities(pairs.join(known, ["a", "b"], "left_anti"), texts), "similarities")
        linked = found.where(F.col("similarity") >= similarity).select("a", "b")
        if not linked.isEmpty():
            classes = components(classes.toDF("a", "b").unionByName(linked))

    owners = copies.join(classes.withColumnRenamed("doc_id", "id"), "id", "left").select(
        F.xxhash64("high", "low", "n_words").alias("words"), "high", "low", F.coalesce("class_id", "id").alias("class_id"), "n_copies")
    many, one = deal_out(signed.select("doc_id", F.xxhash64("high", "low", "n_words").alias("words"), "high", "low"), owners, "words", "n_copies", "doc_id")
    return many.join(one, ["words", "high", "low", "piece"]).select("doc_id", "class_id", "n_copies")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its class of near duplicates."""
    kept = near_duplicate_classes(docs, similarity).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
