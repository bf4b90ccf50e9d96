"""The main text of web pages, by removing what a site repeats from page to page.

Every element of a page, with all that it contains, is hashed. Spark counts on how many pages of its
host each such subtree occurs. One that recurs on many pages is part of the site's template (a menu,
a banner, a footer) and is deleted. What a single page can show to be no article goes too: forms,
scripts, and elements that call themselves a menu, an advert or a comment.

Within the elements ``main`` and ``article`` recurring boxes go as well, but recurring paragraphs, headings and
quotes stay, since articles may quote each other. An article most of which recurs was published more than
once, and stays whole. Names of classes say little there ("search results" may be a study's), so only names
that can mean nothing but adverts or reader comments count.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import join_groups
from orderlens.llm.url_rules import host_and_path
from orderlens.session import materialize, ship_package

#: A subtree is part of the template if it is on at least this many different pages of the host, however large the host is.
MIN_PAGES = 5

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
SPACE = re.compile(r"\s+")

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title xmp iframe noframes".split())
#: Elements that never belong to the main text.
OTHER = RAW | set("head nav header footer aside form button select noscript template svg object canvas dialog menu".split())
#: Words in a class, id or role that mark other parts of a page.
PARTS = set(
    "ad ads adbox advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices alert popup modal newsletter subscribe "
    "comment comments disqus reply replies respond menu nav navbar navigation breadcrumb breadcrumbs sidebar widget related recommended "
    "share sharing social footer header masthead login search pagination pager complementary contentinfo".split()
)
#: Whole names of classes, ids and roles that mark adverts and reader comments even within an article.
NO_ARTICLE = set("ad ads advert adverts advertisement comments comment-list comment-section reader-comments disqus_thread".split())
#: Elements that set a part of a page apart; all others are running text.
BOXES = set("div section ul ol dl table figure details fieldset center".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = {"article", "main"}


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in OTHER:
        return True
    if tag in ARTICLE or tag in ("html", "body") or "=" not in attributes:
        return False
    names = " ".join(m.strip("\"'") for m in NAMED.findall(attributes)).lower()
    if in_article:
        return not NO_ARTICLE.isdisjoint(names.split())
    return not PARTS.isdisjoint(re.split(r"[^a-z]+", names))


class Page:
    """The elements of a page outside what is left out: for each, its text blocks and a hash of its content."""

    def __init__(self, source: str) -> None:
        #: Texts in page order, each with the number of the innermost element that holds it.
        self.texts: list[tuple[int, str]] = []
        #: For each element: its parent, whether it is in ``main`` or an article, and its outermost article (or -1).
        self.parents, self.in_text, self.articles = [-1], [False], [-1]
        self._content: list[list[str]] = [[""]]
        stack: list[tuple[str, int]] = [("", 0)]  # number -1: left out
        place = 0
        while True:
            tag = TAG.search(source, place)
            self._text(source[place : tag.start() if tag else len(source)], stack[-1][1])
            if tag is None:
                break
            place, name = tag.end(), (tag[2] or "").lower()
            if not name:
                continue
            if name not in INLINE:
                self._text(" ", stack[-1][1])
            if tag[1]:
                self._close(stack, {name})
            elif name not in VOID:
                if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                    self._close(stack, {name}, "ul ol dl table div article section main body blockquote".split())
                if name in RAW:
                    end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(source, place)
                    place = end.end() if end else len(source)
                elif not tag[3].endswith("/"):
                    outer = stack[-1][1]
                    own_header = name == "header" and outer >= 0 and self.in_text[outer]  # an article's title
                    other = outer < 0 or not own_header and _is_other(name, tag[3], self.articles[outer] >= 0)
                    number = -1 if other else len(self.parents)
                    if number > 0:
                        self.parents.append(outer)
                        self.in_text.append(self.in_text[outer] or name in ARTICLE)
                        self.articles.append(number if name == "article" and self.articles[outer] < 0 else self.articles[outer])
                        self._content.append([name])
                    stack.append((name, number))

    def _text(self, text: str, number: int) -> None:
        if text and number >= 0:
            self.texts.append((number, html.unescape(text)))

    def _close(self, stack: list[tuple[str, int]], names: set[str], walls: list[str] = ()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                del stack[depth:]
                return
            if stack[depth][0] in walls:
                return

    def subtrees(self) -> list[int]:
        """A 64-bit hash of each element with all that it contains; 0 for those without text."""
        content = [list(c) for c in self._content]
        filled = [False] * len(content)
        for number, text in self.texts:
            if text := SPACE.sub(" ", text).strip():
                content[number].append(text)
                filled[number] = True
        out = [0] * len(content)
        for i in range(len(content) - 1, 0, -1):  # children have higher numbers than their parents
            if filled[i]:
                out[i] = int.from_bytes(hashlib.blake2b("\0".join(content[i]).encode(), digest_size=8).digest(), "little", signed=True)
                content[self.parents[i]].append(str(out[i]))
                filled[self.parents[i]] = True
        return out

    def may_go(self, i: int) -> bool:
        """Whether element ``i`` is deleted if it recurs: any outside the main text, boxes only within it."""
        return not self.in_text[i] or self._content[i][0] in BOXES

    def text(self, template: set[int]) -> str:
        gone = [False] * len(self.parents)
        for i, subtree in enumerate(self.subtrees()):
            if i:
                gone[i] = gone[self.parents[i]] or (subtree in template and self.may_go(i))
        balance = dict.fromkeys(self.articles, 0)  # characters that stay less those that go, for each article
        for i, text in self.texts:
            balance[self.articles[i]] += (-1 if gone[i] else 1) * len(text.strip())
        whole = {a for a, n in balance.items() if a >= 0 and n < 0 and not gone[a]}
        return SPACE.sub(" ", "".join(t for i, t in self.texts if not gone[i] or self.articles[i] in whole)).strip()


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's subtrees that may be deleted, with a hash of the page's text so that copies of a page count once."""
    for batch in batches:
        trees, pages = [], []
        for source in batch.column("html"):
            page = Page(source.as_py() or "")
            found = page.subtrees()
            trees.append(sorted({t for i, t in enumerate(found) if t and page.may_go(i)}))
            pages.append(hash(tuple(t for t in found if t)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("source"), batch.column("host"), pa.array(pages, pa.int64()), pa.array(trees, pa.list_(pa.int64()))], ["source", "host", "page", "subtrees"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(s.as_py() or "").text(set(t or ())) for s, t in zip(batch.column("html"), batch.column("template").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """For each different page of ``pages`` (source, host, html): source, n_rows, and which of its subtrees recur on its host.

    ``source`` tells pages with another host or html apart. A page gets only what it holds itself, so
    no list grows with the host.
    """
    ship_package(pages.sparkSession)
    found = materialize(pages.select("source", "host", "html").mapInArrow(
        _subtrees, "source long, host string, page long, subtrees array<long>"), "subtrees")
    sizes = found.groupBy("source").agg(F.count("*").alias("n_rows"))
    held = found.select("source", "host", "page", F.explode("subtrees").alias("subtree")).select(
        "source", "page", "subtree", F.xxhash64("host", "subtree").alias("place"))
    counts = held.groupBy("place", "page").agg(F.count("*").alias("n")).groupBy("place").agg(
        F.count("*").alias("n_pages"), F.sum("n").alias("n")).where(F.col("n_pages") >= min_pages).select("place", "n")
    often = join_groups(held, materialize(counts, "recurring-subtrees"), "place", "n", "source")
    return sizes.join(often.groupBy("source").agg(F.collect_set("subtree").alias("template")), "source", "left")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url and text for every row of ``pages`` (page_id, url, html).

    The text is empty for a NULL or empty page and for one without main text. Pages with no host in
    their url count as one site. Character references are decoded, and white space is one space.
    """
    rows = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host")).withColumn("source", F.xxhash64("host", "html"))
    templates = materialize(page_templates(rows), "page-templates")
    kind = pages.schema["page_id"].dataType.simpleString()
    return join_groups(rows, templates, "source", "n_rows", "page_id").select("page_id", "url", "html", "template").mapInArrow(
        _extract, f"page_id {kind}, url string, text string")
