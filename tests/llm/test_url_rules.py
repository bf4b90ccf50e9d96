import re

import pytest
from helpers import frame

from orderlens.llm.url_rules import judge_urls

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("example.org", "/en/12", "allow"),
    ("com", "/fr/", "allow"), ("com", "/fr/", "block"), ("a.b.c", "", "block"), ("example.org", "/en/123", "block"), (None, "/", "block"),
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        raw = re.match(r"[^/?#]*", rest)[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in raw)
        path = re.match(r"[^?#]*", rest[len(raw):])[0]
    fits = [(len(h) + len(p), len(h), h, p, v == "block") for h, p, v in RULES
            if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[2] + best[3], "allow" if not best or not best[4] else "block"


URLS = [
    None, "", "no scheme", "http://", "https://EXAMPLE.org/en/1", "https://example.org/en/12", "https://example.org/en/1299?x=/es/",
    "https://www.example.org/en/1234#top", "http://notexample.org/es/", "http://example.org", "http://example.org?/es/", "http://org/",
    "http://x.com/fr/1", "http://x.com/fra", "http://ÄB.com/fr/", "x://y://a.b.c", "x://q.a.b.c/é?", "http://.org/", "http://a..b.c/",
    "http://example.org:80/es/", "http://" + "a." * 3000 + "org/x", "http://example.org/es/" + "é" * 50_000,
]


def test_every_url_gets_the_longest_rule(spark):
    rows = [(i if i else None, u, "x") for i, u in enumerate(URLS * 2)]
    pages = frame(spark, rows, "page_id long, url string, host string")
    rules = frame(spark, RULES, "host string, path string, verdict string")
    got = sorted(judge_urls(pages, rules).collect(), key=lambda r: (r.page_id or 0))
    assert [tuple(r) for r in got] == [(i, *expected(u)) for i, u, _ in rows]


@pytest.mark.parametrize("default", ["allow", "block"])
def test_without_rules_or_pages(spark, default):
    rules = frame(spark, [], "host string, path string, verdict string")
    pages = frame(spark, [(1, "http://a.b/c")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, rules, default).collect()] == [(1, "a.b", "/c", None, default)]
    assert judge_urls(pages.limit(0), rules).collect() == []
