"""Small tables for the text operators' tests. All their texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def bag(text: str | None, width: int = 5) -> Counter:
    words = WORD.findall(text or "")
    return Counter(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else Counter()


def overlap(a: Counter, b: Counter) -> float:
    shared = sum((a & b).values())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)
