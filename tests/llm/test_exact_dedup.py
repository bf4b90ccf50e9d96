import hashlib
import re

from helpers import frame
from pyspark.sql import functions as F

from orderlens.llm.exact_dedup import exact_groups

TEXTS = [(5, "a b"), (3, "a \t\n b"), (9, " a b"), (2, None), (1, ""), (7, "  "), (8, "\x0b"), (4, "a\u00a0b"), (6, "x" * 200_000), (0, "x" * 200_000), (11, "a b"), (11, "a b")]


def check(spark, content_hash):
    docs = frame(spark, [(i, t, "clash") for i, t in TEXTS], "doc_id long, text string, body string")
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in TEXTS}
    want = sorted((i, min(j for j in norm if norm[j] == norm[i]), sum(norm[j] == norm[i] for j, _ in TEXTS),
                   i == min(j for j in norm if norm[j] == norm[i]), hashlib.sha256(norm[i].encode()).hexdigest()) for i, _ in TEXTS)
    assert sorted(tuple(r) for r in exact_groups(docs, content_hash).collect()) == want


def test_groups_keep_the_smallest_id(spark):
    check(spark, F.md5)


def test_colliding_hashes_do_not_merge_texts(spark):
    check(spark, lambda text: F.substring(F.md5(text), 1, 0))


def test_empty_table(spark):
    assert exact_groups(frame(spark, [], "doc_id long, text string")).collect() == []
