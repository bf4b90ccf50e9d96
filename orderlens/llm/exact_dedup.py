"""Exact duplicates by a 128-bit content hash, with the texts themselves compared inside groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import SPACES, join_groups


def normalized(text: Column) -> Column:
    """The text with each run of white space as one space; empty for NULL."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def exact_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs`` (doc_id, text).

    Rows with the same normalised text form a group, and its smallest doc_id stays. Copies are
    counted by hash and text before they are shuffled, so a text sent a billion times is one row a
    task, and two texts that share a ``content_hash`` stay apart, because the text is part of the
    grouping key. Rows then find their group by the hash and a digest of the text. Repeated rows
    all come back; if they repeat the smallest id, each of them counts as kept.
    """
    text = normalized(F.col("text"))
    key = F.concat_ws(":", content_hash(F.col("body")), F.sha2("body", 256))
    bodies = docs.select("doc_id", text.alias("body"))
    groups = (
        bodies.groupBy(content_hash(F.col("body")).alias("hash"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.concat_ws(":", "hash", F.sha2("body", 256)).alias("content"), "keep_id", "group_size")
    )
    rows = bodies.select("doc_id", key.alias("content"))
    return join_groups(rows, groups, "content", "group_size", "doc_id").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.substring_index("content", ":", -1).alias("text_sha256"))
