"""The main text of web pages, without what a site repeats on its pages.

Every element that can hold a part of a page is hashed with all it contains,
and Spark counts with how many different contents each such subtree occurs on
a host.  Those on most of its pages are the site's template and are removed,
along with elements whose tag or name says that they are not the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.llm.words import parts
from parityflow.operators.joins import join_small
from parityflow.plans.tables import table

# A subtree on so many different pages of a host, and on more than this share of
# them, belongs to the site's template.
MANY_PAGES, PAGE_SHARE = 10, 0.5

# Content that is no text, up to its closing tag or the page's end.
_RAW = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|iframe|svg|select|object|math)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE
)
_TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|[!?][^>]*>|/[^a-zA-Z][^>]*>)")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_VALUES = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s/]|$)", re.IGNORECASE)  # once values are gone
_UNSEEN = re.compile(r"(?:^|\s)style\s*=\s*(?:\"[^\"]*|'[^']*|\S*)display\s*:\s*none", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HOLDERS = frozenset("div section nav header footer aside ul ol dl form table figure details fieldset menu".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr caption figcaption summary address br hr".split())
_BLOCKS = _HOLDERS | _TEXT_BLOCKS | frozenset("html head body article main tbody thead tfoot option".split())
_MAIN = frozenset(("article", "main"))
_DROPPED = frozenset("nav footer aside menu dialog button fieldset".split())
# Whole names: a "has-sidebar" is no sidebar.
_DROPPED_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice alert popup
    modal overlay newsletter subscribe subscription signup login sidebar menu nav navigation navbar breadcrumb breadcrumbs footer masthead
    comment comments disqus respond related recommended share sharing social toolbar search widget complementary contentinfo
    ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle cookie-banner cookie-bar cookie-consent cookie-notice gdpr-banner
    newsletter-form newsletter-signup main-menu main-nav main-navigation nav-bar nav-links nav-menu post-navigation site-nav site-navigation
    sidebar-left sidebar-right sidebar-primary primary-sidebar widget-area site-footer page-footer footer-widgets comment-form comment-list
    comments-area comments-section post-comments disqus-thread related-articles related-posts recommended-posts share-buttons share-links
    social-icons social-links social-media social-share search-box search-form""".split()
)


class _Page:
    """One pass over a page's markup, collecting its text blocks."""

    def __init__(self, html: str, template: frozenset[int] = frozenset(), keep_articles: bool = False):
        self.html = _RAW.sub(" ", html)
        self.template = template
        self.keep_articles = keep_articles  # also in elements with a dropped name
        self.lost_article = False
        self.blocks: list[tuple[str, bool]] = []  # text, and whether in an article
        self.repeated: list[tuple[str, bool]] = []
        self.subtrees: list[tuple[int, int, int, bool]] = []  # hash, blocks before and up to its end, in an article
        self.text: list[str] = []
        # Tag, place, blocks, subtrees and main elements before, dropped, dropped by name.
        self.open: list[tuple[str, int, int, int, int, bool, bool]] = []
        self.inside = self.mains = 0
        at = 0
        for tag in _TAG.finditer(self.html):
            self.text.append(self.html[at : tag.start()])
            at = tag.end()
            if tag[2]:
                (self._close if tag[1] else self._begin)(tag[2].lower(), tag)
        self.text.append(self.html[at:])
        self._close_down_to(0, len(self.html))
        self._flush()

    def _flush(self) -> None:
        if block := " ".join(unescape("".join(self.text)).split()):
            self.blocks.append((block, self.inside > 0))
        self.text.clear()

    def _begin(self, name: str, tag: re.Match) -> None:
        if name not in _BLOCKS and name not in _DROPPED:
            return
        self._flush()
        if name in _VOID or name in _TEXT_BLOCKS:
            return
        self.inside += name in _MAIN
        self.open.append((name, tag.start(), len(self.blocks), len(self.subtrees), self.mains, *self._is_dropped(name, tag[3])))
        self.mains += name == "main"

    def _is_dropped(self, name: str, attributes: str) -> tuple[bool, bool]:
        """Whether an element is dropped whatever it holds, and whether it is
        unless it is or holds the page's article."""
        if name in _DROPPED or (name == "header" and not self.inside):
            return True, False
        if not attributes or name in ("html", "body"):
            return False, name == "form"
        named = {w for value in _NAMES.findall(attributes) for w in value.strip("\"'").lower().replace("_", "-").split()}
        hidden = _HIDDEN.search(_VALUES.sub(" ", attributes)) or _UNSEEN.search(attributes)
        return bool(hidden), name == "form" or not named.isdisjoint(_DROPPED_NAMES)

    def _holds_article(self, before: int, mains: int) -> bool:
        """Whether the element that ends here is or holds the page's main
        element, or, if these are kept, an article that is in no other."""
        if self.mains > mains:
            return True
        if self.inside or not any(inside for _, inside in self.blocks[before:]):
            return False
        self.lost_article |= not self.keep_articles
        return self.keep_articles

    def _close(self, name: str, tag: re.Match) -> None:
        if name not in _BLOCKS and name not in _DROPPED:
            return
        self._flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == name:
                self._close_down_to(i, tag.end())
                break

    def _close_down_to(self, depth: int, end: int) -> None:
        self._flush()
        while len(self.open) > depth:
            name, begin, before, subtrees, mains, dropped, named = self.open.pop()
            self.inside -= name in _MAIN
            # Some sites put the whole page into one form.
            whole = name == "form" and 2 * (end - begin) > len(self.html)
            if dropped or (named and not whole and not self._holds_article(before, mains)):
                del self.blocks[before:], self.subtrees[subtrees:]
            elif name in _HOLDERS and len(self.blocks) > before and not self._is_prose(before, begin, end):
                subtree = xxhash.xxh64_intdigest(self.html[begin:end]) - (1 << 63)
                self.subtrees.append((subtree, before, len(self.blocks), self.inside > 0))
                if subtree in self.template:
                    self.repeated += self.blocks[before:]
                    del self.blocks[before:]

    def _is_prose(self, before: int, begin: int, end: int) -> bool:
        """Whether this is a part of an article that holds paragraphs, which
        stay even if other pages of the host have them too."""
        return self.inside > 0 and re.search(r"<(?:p|h[1-6])[\s>]", self.html[begin:end], re.IGNORECASE) is not None

    def contents(self) -> tuple[int, dict[int, int]]:
        """A hash of the page's text, and for each subtree one of the text
        that is left without it.  In an article, only its text counts."""
        sums, article = [0], [0]
        for text, inside in self.blocks:
            value = xxhash.xxh64_intdigest(text)
            sums.append(sums[-1] + value)
            article.append(article[-1] + value * inside)
        signed = lambda x: (x & ((1 << 64) - 1)) - (1 << 63)
        rest = {}
        for subtree, begin, end, inside in self.subtrees:
            of = article if inside else sums
            rest[subtree] = signed(of[-1] - of[end] + of[begin])
        return signed(article[-1] or sums[-1]), rest

    def main_text(self) -> str:
        blocks = self.blocks or self.repeated
        article = [text for text, inside in blocks if inside]
        return " ".join(article or [text for text, _ in blocks])


def _read(html: str | None, template: Iterable[int] = ()) -> _Page:
    """The page, with articles in elements of a dropped name if it has no other."""
    template = frozenset(template)
    page = _Page(html or "", template)
    if page.lost_article and not any(inside for _, inside in page.blocks + page.repeated):
        return _Page(html or "", template, keep_articles=True)
    return page


def main_text(html: str | None, template: Iterable[int] = ()) -> str:
    """The main text of a page, given the hashes of its host's template."""
    return _read(html, template).main_text()


def extract_text(pages: DataFrame, many_pages: int = MANY_PAGES, page_share: float = PAGE_SHARE) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``.

    ``pages`` has these columns with ``html`` for ``text``; others are ignored.
    White space inside a block becomes one space, and so does the end of a
    block.  If a page has an article, only that counts.  A page that consists
    of its site's template alone keeps its text.  Copies of a page count as one
    when the template is looked for.  Null or empty markup gives
    an empty text.  Pages without a usable address form one host.  Rows that
    repeat an identifier are extracted one by one.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/:?#]*)", 1), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("html").cast("string").alias("html"), "url", host.alias("host"))

    def subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            contents, found = zip(*(_read(html).contents() for html in part.column(1).to_pylist()), strict=True)
            found = pa.array([list(f.items()) for f in found], pa.map_(pa.int64(), pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(contents, pa.int64()), found], ["page_id", "host", "content", "found"])

    read = pages.select("page_id", "html", "host").mapInArrow(subtrees, "page_id long, host string, content long, found map<long,long>").checkpoint()
    sizes = read.groupBy("host").agg(F.countDistinct("content").alias("size")).where(F.col("size") >= many_pages)
    found = read.select("page_id", "host", F.explode("found").alias("subtree", "rest"))
    template = found.groupBy("host", "subtree").agg(F.countDistinct("rest").alias("pages")).where(F.col("pages") >= many_pages)
    template = join_small(template, sizes, "host").where(F.col("pages") > page_share * F.col("size")).select("host", "subtree").checkpoint()
    held = join_small(found, template, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("template"))

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            rows = zip(part.column(1).to_pylist(), part.column(3).to_pylist(), strict=True)
            # Half of a surrogate pair, which a reference may name, is no text.
            clean = [main_text(html, held or ()).encode("utf-8", "replace").decode() for html, held in rows]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(clean, pa.string())], ["page_id", "url", "text"])

    joined = join_small(pages.select("page_id", "html", "url"), held, "page_id", "left").select("page_id", "html", "url", "template")
    return joined.mapInArrow(texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    return extract_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
