"""The main text of web pages, without what their sites repeat on many pages.

Menus, notices and footers are the same on many pages of a site, while articles differ.  So
every element of a page is hashed with all that it holds, Spark counts for each host beside how
many different articles a hash stands, and elements that recur are deleted.  What a site shows
too rarely to be counted is known by its markup: navigation, forms, adverts and so on.

A page is read twice, once for the hashes and once for the text; pages themselves are not shuffled
unless the table of recurring hashes is too large to be broadcast.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogframes.session import materialize, ship_package

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp
    small span strike strong sub sup time tt u var wbr br td th""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset("p blockquote pre ul ol li dl dt dd table figure address".split())
#: Open elements that a start tag ends, up to the next element around them of another kind.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "body": ("head",)}

#: Markup of what is never part of an article: tags, roles, and words in class names and ids.
ASIDE_TAGS = frozenset("""head script style title nav aside footer form textarea button select dialog menu template noscript iframe
    svg canvas object""".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
    consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar navigation
    breadcrumb breadcrumbs toolbar footer masthead comment comments respond disqus replies share sharing social related recommended
    widget pagination pager skip""".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """A page as numbered elements, parents before children, and its texts in order.

    ``texts`` holds pairs (text, element); ``None`` stands where a block begins or ends.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.sizes, self.marks = ["html"], [-1], [0], [0]
        self.aside, self.named, self.article = [False], [False], [False]
        self.texts: list[tuple[str, int] | None] = []
        self._stack, self._held, self._open = [0], [["html"]], Counter()
        self.feed(html)
        self.close()
        while self._stack:
            self._leave()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in ("td", "th"):
            self.texts.append((" ", self._stack[-1]))
        elif tag not in INLINE:
            self.texts.append(None)
            if self._open["p"]:
                self._end(("p",))
        if tag in EMPTY or tag == "html":
            return
        if tag in ENDED_BY:
            self._end(ENDED_BY[tag])
        values = {k: v or "" for k, v in attrs}
        names = {n.lower() for n in _NAME.findall(f"{values.get('class', '')} {values.get('id', '')}")}
        role = values.get("role", "").lower()
        main = tag in ("article", "main") or role in ("article", "main") or values.get("itemprop") == "articleBody"
        self._stack.append(len(self.tags))
        self._held.append([tag])
        self._open[tag] += 1
        self.tags.append(tag)
        self.parents.append(self._stack[-2])
        self.sizes.append(0)
        self.marks.append(0)
        self.article.append(main and "comment" not in names)
        self.aside.append(tag in ASIDE_TAGS or role in ASIDE_ROLES or "hidden" in values or values.get("aria-hidden") == "true")
        self.named.append(tag != "body" and not ASIDE_NAMES.isdisjoint(names))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append(None)
        if self._open[tag]:
            self._end((tag,))

    def handle_data(self, data: str) -> None:
        self.texts.append((data, self._stack[-1]))
        if words := " ".join(data.split()):
            self._held[-1].append(words)
            self.sizes[self._stack[-1]] += len(words)

    def _end(self, tags: tuple[str, ...]) -> None:
        """Leaves the innermost open element of ``tags``; inline elements and paragraphs end only within their block."""
        for depth in range(len(self._stack) - 1, 0, -1):
            tag = self.tags[self._stack[depth]]
            if tag in tags:
                while len(self._stack) > depth:
                    self._leave()
                return
            if tag not in INLINE and tag != "p" and (tags[0] in INLINE or tags[0] in ENDED_BY or tags[0] == "p"):
                return

    def _leave(self) -> None:
        element, held = self._stack.pop(), "\0".join(self._held.pop())
        self._open[self.tags[element]] -= 1
        self.marks[element] = xxhash.xxh64(held.encode("utf-8", "replace")).intdigest() - (1 << 63)
        if self._stack:
            self._held[-1].append(str(self.marks[element]))
            self.sizes[self._stack[-1]] += self.sizes[element]

    # ------------------------------------------------------------------------- what is what

    def regions(self) -> tuple[set[int], list[bool], list[bool]]:
        """The article's elements, and for each element whether its text counts and whether it may be template.

        Marked articles come before other marked main elements.  Without either, the innermost
        element with half of the page's text stands for the article, and all text counts.
        Running text and what surrounds the article can't be template.
        """
        n = range(len(self.tags))
        around = [self.article[e] or self.tags[e] == "h1" for e in n]
        prose = [self.tags[e] in PROSE for e in n]
        for e in reversed(n[1:]):
            around[self.parents[e]] |= around[e]
            prose[self.parents[e]] |= prose[e]
        # A class name such as "with-sidebar" on what surrounds the article says nothing about it.
        self.aside = [self.aside[e] or self.named[e] and not around[e] for e in n]
        below = [False] * len(n)
        for e in n[1:]:
            below[e] = below[self.parents[e]] or self.aside[self.parents[e]]
        marked = [e for e in n if self.article[e] and not below[e] and not self.aside[e]]
        marked = {e for e in marked if self.tags[e] == "article"} or set(marked)
        main = marked or {max(e for e in n if 2 * self.sizes[e] >= self.sizes[0])}
        inside, over = [0 in main] + [False] * (len(n) - 1), [e in main for e in n]
        for e in n[1:]:
            inside[e] = e in main or inside[self.parents[e]]
        for e in reversed(n[1:]):
            over[self.parents[e]] |= over[e]
        template = [self.sizes[e] > 0 and not over[e] and not below[e] and self.tags[e] not in INLINE and not (inside[e] and prose[e]) for e in n]
        return main, inside if marked else [True] * len(n), template

    def main_text(self, recurring: Container[int]) -> str:
        """The article's blocks, one a line, without elements whose hash is in ``recurring``."""
        _, inside, template = self.regions()
        dropped = [False] * len(self.tags)
        for e in range(len(self.tags)):
            dropped[e] = self.aside[e] or template[e] and self.marks[e] in recurring or e > 0 and dropped[self.parents[e]]
        blocks = [[]]
        for text in self.texts:
            if text is None:
                blocks.append([])
            elif inside[text[1]] and not dropped[text[1]]:
                blocks[-1].append(text[0])
        return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def main_texts(pages: DataFrame, html: str = "html", url: str = "url", min_pages: int = 5, min_share: float = 0.01) -> DataFrame:
    """``pages`` with ``text``, the article of each page; it replaces a column of that name.

    An element is a site's template if it recurs beside at least ``min_pages`` different articles
    of a host, and at least ``min_share`` of its pages.  So a host has few such elements, and an
    article with many copies is none.  Pages whose URL is NULL or names no host count as one site.

    White space within a block becomes one blank; blocks are joined by line breaks.  NULL, empty
    pages and pages without an article give an empty text.  Repeated rows stay, and an empty table gives no rows.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    seen = pages.select(host.alias("host"), F.col(html).alias("html")).mapInArrow(_marks, "host string, article long, marks array<long>")
    seen = materialize(seen, "page-marks")
    sizes = seen.groupBy("host").agg(F.count("*").alias("pages"))
    counted = (seen.select("host", "article", F.explode("marks").alias("mark")).distinct().groupBy("host", "mark").agg(F.count("*").alias("articles"))
               .where(F.col("articles") >= min_pages))
    recurring = (counted.join(sizes, "host").where(F.col("articles") >= min_share * F.col("pages")).groupBy("host")
                 .agg(F.collect_list("mark").alias("marks")))
    recurring = materialize(recurring, "site-templates").select(F.col("host").alias("_site"), F.col("marks").alias("_marks"))

    rest = [c for c in pages.columns if c != "text"]
    rows = pages.select(F.struct(*rest).alias("row"), host.alias("host"), F.col(html).alias("html")).join(
        recurring, F.col("host") == F.col("_site"), "left").select("row", "html", "host", "_marks")
    schema = T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("text", T.StringType())])
    return rows.mapInArrow(_texts, schema).select("row.*", "text")


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page the hash of its article and those of the elements that may be template."""
    for batch in batches:
        articles, marks = [], []
        for html in batch.column("html"):
            page = Page(html.as_py() or "")
            main, _, template = page.regions()
            articles.append(page.marks[min(main)])
            marks.append(sorted({page.marks[e] for e, may in enumerate(template) if may}))
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(articles, pa.int64()), pa.array(marks, pa.list_(pa.int64()))],
                                         names=["host", "article", "marks"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sites: dict[str, frozenset[int]] = {}
        texts = []
        for i, (html, host) in enumerate(zip(batch.column("html"), batch.column("host").to_pylist())):
            if host not in sites:
                sites[host] = frozenset(batch.column("_marks")[i].as_py() or ())
            texts.append(Page(html.as_py() or "").main_text(sites[host]))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])
