"""Jobs over a table folder: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    exact_dedup,
    language,
    main_text,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    toxicity,
    url_rules,
    whitening,
)
from orderlens.session import materialize
from orderlens.sources.tables import read_table

#: Sites that the crawl keeps or leaves out, by host and path.
SITE_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def held_out() -> Column:
    """A third of the documents, by a checksum of their id; models are never fitted on them."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token ids, packed into sequences of 1024 with documents that use the same words."""
    return packing.pack_documents(read_table(spark, base, "documents"))


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, weighing them 1, 2, 3, repeating."""
    sizes = mixing.word_sizes(read_table(spark, base, "documents"))
    return mixing.with_copies(sizes, mixing.mixing_rates(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the copy of its text that stays, the number of copies, and the text's digest."""
    return exact_dedup.exact_groups(read_table(spark, base, "documents"))


def filter_by_rules(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of every document, and whether it passes rules whose cutoffs spare good documents by proof."""
    docs = read_table(spark, base, "documents").select("doc_id", "lang", "text", F.md5("text").alias("digest"))
    stats = materialize(quality_rules.text_statistics(docs), "text-statistics")
    good = read_table(spark, base, "labels").where("quality = 1").select("doc_id").distinct()
    cutoffs = materialize(quality_rules.choose_cutoffs(
        stats.join(good, "doc_id").dropDuplicates(["lang", "digest"]), "lang"), "cutoffs")  # copies are no further evidence
    return quality_rules.apply_cutoffs(stats, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def judge_pages(spark: SparkSession, base: str) -> DataFrame:
    """Host, path and verdict of every page's url under the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, base, "pages"), rules)


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its class of texts that share at least 0.8 of their five-word shingles."""
    return near_dedup.near_duplicate_classes(read_table(spark, base, "documents"))


def extract_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every page, without what its site repeats."""
    return main_text.extract_main_text(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def predict_language(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by profiles of documents that aren't held out."""
    docs = read_table(spark, base, "documents")
    profiles = language.learn_profiles(docs.where(~held_out()))
    return language.predict_languages(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is of good quality, learned from labels of documents that aren't held out."""
    statistics = materialize(quality_model.text_statistics(read_table(spark, base, "documents")), "document-features")
    trees = quality_model.learn_quality(statistics, read_table(spark, base, "labels").where(~held_out()))
    return quality_model.score_quality(statistics, trees).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in every document, with a digest of the plain matches."""
    docs = read_table(spark, base, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_field(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def whiten_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings vary most, each scaled to a variance of 1."""
    vectors = read_table(spark, base, "embeddings")
    return whitening.whiten(vectors, whitening.learn_whitening(vectors))


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is toxic, learned from labels of documents that aren't held out."""
    docs = read_table(spark, base, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, base, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
