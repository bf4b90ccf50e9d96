"""Rule-based quality filter whose cutoffs carry a guarantee.

Each rule rejects a document when a statistic of its text exceeds a cutoff. Cutoffs are chosen on
labelled documents, for each stratum on its own: a cutoff is used only if an exact binomial test
shows that the rule rejects at most a small share of good documents. The allowed share and the
allowed error are divided among the rules and strata, so that they hold for all of them together.
Strata with too few labels to prove anything keep everything.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import let, words

#: Words in a window whose repetition within a text counts.
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"

#: For each rule, the candidate cutoffs from loose to strict.
CUTOFFS = {
    "symbols_per_word": [3.0, 2.0, 1.5, 1.0, 0.75, 0.5, 0.4, 0.3, 0.2, 0.1],
    "dup_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "repeat_word_share": [0.2, 0.18, 0.16, 0.14, 0.12, 0.1, 0.08, 0.06, 0.04],
    "chars_per_word": [40.0, 30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0],
}


def repeated_words(tokens: Column) -> Column:
    """How many of the words stand in a window of ``WINDOW`` words that the text has twice or more.

    Windows are compared by 64-bit hashes. Only texts with an equal pair are looked at further:
    sorted by hash, equal windows are neighbours, and the words that they cover are added up in the
    order of the text, so that overlapping windows count a word once.
    """

    def covered(starts: Column) -> Column:
        width = F.transform(starts, lambda s, i: F.when(
            i + 1 < F.size(starts), F.least(F.lit(WINDOW), F.get(starts, i + 1) - s)).otherwise(WINDOW))
        return F.aggregate(width, F.lit(0), lambda a, b: a + b)

    def starts_of_equal(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = let(pairs, lambda p: F.filter(p, lambda x, i: (
            (x["h"] == F.get(p, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(p, F.greatest(i - 1, F.lit(0)))["h"])))))
        return F.array_sort(F.transform(equal, lambda x: x["i"]))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(starts_of_equal(found), covered))

    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(
        let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count))).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text of ``docs`` (doc_id, text, ...); all are 0 for NULL or empty text.

    Returns the columns of ``docs`` but text, and n_words, word_chars, n_symbols, n_lines (lines
    with a word), n_dup_lines (those equal to an earlier one) and n_repeat_words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    counts = let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    return docs.drop(*names).withColumns({
        "_counts": counts, "_lines": lines, "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
    }).select(
        *[c for c in docs.columns if c != "text" and c not in names], "_counts.n_words", "_counts.word_chars", "n_symbols",
        F.col("_lines.n").cast("long").alias("n_lines"), F.col("_lines.dup").cast("long").alias("n_dup_lines"),
        "_counts.n_repeat_words")


def rule_values() -> dict[str, Column]:
    """The statistic of each rule, from the columns of :func:`text_statistics`."""
    n = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / n,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / n,
        "chars_per_word": F.col("word_chars") / n,
    }


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term, each from the one before."""
    step = lambda i: F.log((n - i + 1) / i) + math.log(p / (1 - p))
    first = n * math.log1p(-p)
    start = F.struct(first.cast("double").alias("log"), F.exp(first).alias("sum"))
    add = lambda a, i: let(a["log"] + step(i), lambda t: F.struct(t.alias("log"), (a["sum"] + F.exp(t)).alias("sum")))
    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(terms, start, add, lambda a: a["sum"])


def choose_cutoffs(good: DataFrame, stratum: str, max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest proven cutoff of each rule in each stratum: stratum, rule, cutoff.

    ``good`` has the statistics of documents that a filter should keep. With probability 1 -
    ``error``, no stratum loses more than ``max_loss`` of such documents to all rules together.
    Candidates are tested from loose to strict up to the first failure, which needs no correction
    (a stricter cutoff rejects at least as many); rules and strata share ``error`` equally.
    """
    exceeded = lambda value, cutoffs: sum((F.coalesce(value > c, F.lit(False)).cast("int") for c in cutoffs), F.lit(0))
    rules = F.array(*[F.struct(
        F.lit(name).alias("rule"), F.array(*map(F.lit, CUTOFFS[name])).alias("cutoffs"), exceeded(value, CUTOFFS[name]).alias("passed"))
        for name, value in rule_values().items()])
    counts = (
        good.select(stratum, F.explode(rules).alias("r")).groupBy(stratum, "r.rule", "r.passed")
        .agg(F.first("r.cutoffs").alias("cutoffs"), F.count("*").alias("n"))
    )
    # From here on there are a few rows for each stratum. Cutoffs fall, so a document above k of them is lost to the last k.
    tests = (
        counts.groupBy(stratum, "rule").agg(
            F.first("cutoffs").alias("cutoffs"), F.sum("n").alias("n"),
            F.collect_list(F.struct("passed", "n")).alias("by_passed"))
        .withColumn("n_strata", F.size(F.collect_set(F.coalesce(F.concat(F.lit("="), stratum), F.lit(""))).over(Window.partitionBy())))
        .select(stratum, "rule", "n", "n_strata", "by_passed", F.posexplode("cutoffs").alias("j", "cutoff"), "cutoffs")
        .withColumn("lost", F.aggregate(F.filter("by_passed", lambda x: x["passed"] >= F.size("cutoffs") - F.col("j")), F.lit(0).cast("long"),
                                        lambda a, x: a + x["n"]))
    )
    share = max_loss / len(CUTOFFS)
    level = F.lit(error / len(CUTOFFS)) / F.col("n_strata")
    proven = F.when(F.col("lost") < F.col("n") * share, binomial_tail(F.col("lost"), F.col("n"), share) <= level).otherwise(False)
    return tests.where(proven).groupBy(stratum, "rule").agg(F.min("cutoff").alias("cutoff"))


def apply_cutoffs(stats: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add base_failed, and kept: false if base_failed or if a rule's statistic exceeds its cutoff."""
    limits = cutoffs.groupBy(F.col(stratum).alias("_stratum")).pivot("rule", list(CUTOFFS)).agg(F.min("cutoff"))
    limits = limits.toDF("_stratum", *[f"_max_{name}" for name in CUTOFFS])
    broken = [F.coalesce(value > F.col(f"_max_{name}"), F.lit(False)) for name, value in rule_values().items()]
    joined = stats.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    rejected = broken[0]
    for b in broken[1:]:
        rejected = rejected | b
    return joined.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & ~rejected).drop(*limits.columns)
