"""Mix sources of text to target weights by repeating or thinning their documents.

The words of each source are summed, a target is set for each, and the ratio of the two is the
source's repetition rate. A document is taken floor(rate) times, and once more with a probability
equal to the fraction; a hash of its id decides, so a rerun takes the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import uniform, words
from orderlens.session import materialize


#: Seeds that each source tries.
SEEDS = 16


def source_key(source: Column) -> Column:
    """A join key that keeps NULL as a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating, by the sources' code points, NULL last."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    return sources.select("source", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight"))


def source_targets(totals: DataFrame, max_rate: float = 3.0) -> DataFrame:
    """Share all words among the sources by weight; no target exceeds ``max_rate`` times its source.

    ``totals`` has one row for each source: source, weight, source_size. What a full source can't
    take goes to the others by weight. Sources fill up in the order of their room for each unit of
    weight, so running sums over that order tell which are full. The windows see one row a source.
    """
    room = F.col("source_size") * max_rate
    by_room = Window.orderBy(room / F.col("weight"), F.asc_nulls_last("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    found = totals.withColumn("level", level).withColumn("full", room <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)  # that of the first source with room left
    target = F.when(F.col("full"), room).otherwise(F.col("weight") * shared)
    return found.select("source", "source_size", target.alias("target"),
                        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def word_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words (``size``) of every row; 0 for NULL and empty texts."""
    return materialize(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "document-sizes")


def mixing_rates(sizes: DataFrame, weights: DataFrame | None = None, max_rate: float = 3.0) -> DataFrame:
    """One row for each source: source, source_size (words), target (words), rate and the draws' seed.

    ``sizes`` comes from :func:`word_sizes`. ``weights`` (source, weight above 0) sets the mix; a source
    without a weight is left out (rate 0). Without it, weights are 1, 2, 3, repeating. A source
    without words has rate 0. Of ``SEEDS`` seeds, a source uses the one whose draws come closest to
    its target, which matters where a few long documents hold much of a source.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    weights = cyclic_weights(totals) if weights is None else weights.select("source", F.col("weight").cast("double"))
    t, w = totals.alias("t"), weights.alias("w")
    weighed = t.join(w, F.col("t.source").eqNullSafe(F.col("w.source")), "left").select(
        "t.source", "t.source_size", F.coalesce("w.weight", F.lit(0.0)).alias("weight"))
    targets = materialize(source_targets(weighed.where("weight > 0"), max_rate).unionByName(
        weighed.where("weight = 0").select("source", "source_size", F.lit(0.0).alias("target"), F.lit(0.0).alias("rate"))), "source-targets")
    draws = _with_rates(sizes, targets).groupBy("source").agg(F.array(*[
        F.sum(F.col("size") * _copies(F.lit(seed))) for seed in range(SEEDS)]).alias("taken"))
    t, d = targets.alias("t"), draws.alias("d")
    off = F.transform("d.taken", lambda x, i: F.struct(F.abs(x - F.col("t.target")).alias("off"), i.alias("seed")))
    return materialize(t.join(d, F.col("t.source").eqNullSafe(F.col("d.source"))).select("t.*", F.array_min(off)["seed"].alias("seed")), "mixing-rates")


def _copies(seed: Column) -> Column:
    return (F.floor("rate") + (uniform(seed, F.col("doc_id")) < F.col("rate") - F.floor("rate")).cast("int")).cast("int")


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """The rates are a small table; Spark sends it to all executors only if its measured size allows."""
    known = rates.withColumn("source_key", source_key(F.col("source"))).drop("source")
    return rows.drop(*known.columns).withColumn("source_key", source_key(F.col("source"))).join(known, "source_key").drop("source_key")


def with_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add source_size, target and the number of ``copies`` that the mix takes of each row (doc_id, source, ...).

    Rows with the same doc_id share their draw. Columns of ``docs`` named like those of ``rates`` or
    ``copies`` are replaced.
    """
    return _with_rates(docs.drop("copies"), rates).withColumn("copies", _copies(F.col("seed"))).drop("rate", "seed")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_rate: float = 3.0) -> DataFrame:
    """The mixed collection: rows of ``docs`` (doc_id, text, source, ...), each as often as it is taken.

    A document with NULL or empty text has no words; its source's rate still decides its copies.
    """
    rates = mixing_rates(word_sizes(docs), weights, max_rate).select("source", "rate", "seed")
    own = docs.select(F.struct("*").alias("doc"), "doc_id", "source")
    taken = own.join(rates.select(source_key(F.col("source")).alias("key"), "rate", "seed"), source_key(F.col("source")) == F.col("key"))
    return taken.withColumn("copies", _copies(F.col("seed"))).where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
