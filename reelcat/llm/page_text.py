"""Main text of web pages, without what surrounds the article.

Text in menus, notices, forms and the like is dropped.  What stands outside the
elements that mark an article is told apart by the host's suffix array: word runs
that start on several pages of the host are boilerplate, runs that are unique to
a page are its own.  The marked text is the main text if one element holds it.  As
some pages mark teasers or nothing at all, the page's own text around takes its
place if only links are marked, or if several elements are and hold less text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.scratch import Scratch

RUN_WORDS = 8  # words that a repeated run has at least

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BREAKS = frozenset("""address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
DROPPED = frozenset("""aside button canvas datalist dialog footer form head iframe menu nav noscript object script select
    style svg template textarea title""".split())
# Blocks that end an open paragraph, and elements in which they leave the one around them open.
ENDS_PARAGRAPH = BREAKS - set("body br caption tbody tfoot thead tr".split()) | {"dialog", "menu"}
KEEPS_PARAGRAPH = frozenset("button object svg template".split())
# Words in class, id or role that name a part around the article.
NAMES = r"""(?:ads?|advert[^\W_]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navbar|navigation|
    newsletter|notice|popup|promo[^\W_]*|related|replies|responses|share|sharing|sidebar|social|sponsor[^\W_]*|subscribe|widget)"""
AROUND = re.compile(rf"(?:^|[\s_-]){NAMES}(?:$|[\s_-])", re.IGNORECASE | re.VERBOSE)
# Within an article the words may be about its subject, so a name must say nothing but that it is such a part.
PART = r"(?:area|articles?|bar|block|box|buttons?|container|content|icons?|items?|links?|list|page|posts?|readers?|section|site|stories|threads?|users?|wrap|wrapper)"
WITHIN = re.compile(rf"(?:^|\s)(?:{PART}[_-]+)*{NAMES}(?:[_-]+(?:{NAMES}|{PART}))*(?:$|\s)", re.IGNORECASE | re.VERBOSE)
NAMED_BY_ID = frozenset("div ol table ul".split())  # within an article; ids of headings, sections and text are link targets

PARSED = "article binary, weight long, other array<string>"


class PageBlocks(HTMLParser):
    """Blocks of text of one page, by where they stand."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.article: list[str] = []
        self.other: list[str] = []
        self.around: list[str] = []
        self._open: list[tuple[str, bool, bool]] = []  # tag, dropped, in the article
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        self._marked = 0  # elements that mark an article, not counting those inside others
        self._linked_only = True

    @property
    def weight(self) -> int | None:
        """Characters that text around the marked elements must exceed to take their place; null if it never does."""
        return 0 if self._linked_only else None if self._marked == 1 else len("\n".join(self.article))

    @property
    def _place(self) -> tuple[bool, bool]:
        return self._open[-1][1:] if self._open else (False, False)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            dropped, article = self._place
            (self.around if dropped else self.article if article else self.other).append(text)

    def _close(self, tag: str) -> None:
        while True:
            closed = self._open.pop()[0]
            self._count[closed] -= 1
            if closed == tag:
                break

    def _end_paragraph(self) -> None:
        for tag, _, _ in reversed(self._open):
            if tag == "p":
                self._end_block()
                self._close("p")
            if tag == "p" or tag in KEEPS_PARAGRAPH:
                break

    def handle_starttag(self, tag, attrs):
        if tag in BREAKS:
            self._end_block()
        if self._count["p"] and tag in ENDS_PARAGRAPH:
            self._end_paragraph()
        if tag in ("td", "th"):
            self._text.append(" ")
        if tag in VOID:
            return
        dropped, article = self._place
        named = ("class", "id", "role") if not article or tag in NAMED_BY_ID else ("class", "role")
        around = tag in DROPPED or tag == "header" and not article or tag not in ("html", "body", "article", "main") and any(
            value and name in named and (WITHIN if article else AROUND).search(value) for name, value in attrs)
        if around and not dropped:
            self._end_block()
        marks = tag in ("article", "main") and not dropped
        self._marked += marks and not article
        if tag != "p" or around:
            self._open.append((tag, dropped or around, article or marks))
            self._count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BREAKS:
            self._end_block()
        if self._count[tag]:
            if self._place[0]:
                self._end_block()
            self._close(tag)

    def handle_data(self, data):
        self._text.append(data)
        if self._linked_only and self._place == (False, True) and not self._count["a"] and data.strip():
            self._linked_only = False

    def close(self):
        super().close()
        self._end_block()


def parse_page(html: str) -> PageBlocks:
    page = PageBlocks()
    page.feed(html)
    page.close()
    return page


def _parse(pages: pd.Series) -> pd.DataFrame:
    """The marked text, compressed for the shuffle, and the blocks that may hold the text instead."""
    parsed = [parse_page(html or "") for html in pages]
    return pd.DataFrame({"article": [zlib.compress("\n".join(p.article).encode(), 1) for p in parsed],
                         "weight": pd.array([p.weight for p in parsed], "Int64"), "other": [p.other for p in parsed]})


def _outside(pages: pd.Series) -> pd.Series:
    """All words outside the marked elements, those of ``other`` first."""
    parsed = [parse_page(html or "") for html in pages]
    return pd.Series([" ".join(p.other + p.around) for p in parsed], dtype=object)


def unique_runs(blocks: list[str], repeated: list[int]) -> str:
    """Blocks without the words that repeated runs cover; ``repeated`` holds the runs' first words by number."""
    covered = {at + i for at in repeated for i in range(RUN_WORDS)}
    kept, at = [], 0
    for block in blocks:
        words = block.split(" ")
        kept.append(" ".join(w for i, w in enumerate(words, at) if i not in covered))
        at += len(words)
    return "\n".join(filter(None, kept))


def _main_text(articles: pd.Series, weights: pd.Series, others: pd.Series, repeated: pd.Series) -> pd.Series:
    """The marked text, or the page's own text outside it if that exceeds the marked text's weight."""
    texts = []
    for article, weight, blocks, starts in zip(articles, weights, others, repeated):
        own = "" if pd.isna(weight) else unique_runs(blocks, starts if starts is not None else ())
        texts.append(own if len(own) > (0 if pd.isna(weight) else weight) else zlib.decompress(article).decode())
    return pd.Series(texts, dtype=object)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` and ``n_repeated`` of every page.

    ``text`` has a line for each block.  It is the text of the element that marks an
    article.  If there is none, if it holds only links, or if several elements hold less
    text than this, it is the words outside them and outside menus and the like that no
    other page of the host repeats in a run of ``RUN_WORDS``.
    ``n_repeated`` counts the runs outside the marked elements that the host repeats.
    A null ``html`` gives an empty text; pages without a ``url`` count as one host.
    Repeated rows stay, and each counts as a page of its own.  Other columns are not read.
    """
    scratch = Scratch(pages.sparkSession, "page-text")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    parse, outside_words, main_text = F.pandas_udf(_parse, PARSED), F.pandas_udf(_outside, "string"), F.pandas_udf(_main_text, "string")
    key = F.xxhash64("page_id", "url", "html").alias("key")
    # Pages are parsed twice, so that articles are not stored besides being shuffled.
    outside = scratch.save(pages.select(key, host.alias("host"), F.monotonically_increasing_id().alias("page"),
                                        outside_words("html").alias("words")), "outside").withColumn("words", F.split("words", " "))
    # Each suffix of a page's words is told by its first words: suffixes that share them
    # stand together in the host's suffix array, however many pages the host has.
    suffixes = outside.where(F.size("words") >= RUN_WORDS).select(
        "key", "page", F.posexplode(F.expr(f"transform(sequence(1, size(words) - {RUN_WORDS - 1}), "
                                           f"i -> xxhash64(host, array_join(slice(words, i, {RUN_WORDS}), ' ')))")).alias("at", "suffix"))
    shared = suffixes.groupBy("suffix").agg(F.min("page").alias("first"), F.max("page").alias("last")).where(
        "first < last").select("suffix")
    repeated = suffixes.join(shared, "suffix").groupBy("key").agg(F.collect_set("at").alias("repeated"))
    return pages.select("page_id", "url", key, parse("html").alias("_p")).select("page_id", "url", "key", "_p.*").join(
        repeated.hint("shuffle_hash"), "key", "left").select(
        "page_id", "url", main_text("article", "weight", "other", "repeated").alias("text"),
        F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")
