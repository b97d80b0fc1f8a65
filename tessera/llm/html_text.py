"""The main text of web pages, with each site's template removed.

Every element's subtree gets a hash.  Subtrees that recur in many different pages of a host
are its template and are deleted there.  What varies from page to page but is marked as
navigation, advert, form, comment or the like is deleted too, other articles such as reader
comments and teasers included.  Of the rest, the article is the main text, or the whole body
where no article is marked.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.staging import staged
from tessera.sources.tables import read_table

# A subtree is part of a host's template if it occurs on this many different pages.
MIN_PAGES = 10

# Elements without a box of their own: text before and after them belongs to one block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are never part of the main text.
DROPPED = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style "
    "svg template textarea title".split()
)
# Classes, ids and roles that mark other parts than the main text.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comment-list comment-section comment-thread commentlist comments comments-area "
    "comments-section complementary consent contentinfo cookie cookies copyright disqus gdpr menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo promotion related search share "
    "sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Elements and names that mark a page's header or footer, but may hold an article's title.
OUTER = frozenset("header footer masthead".split())
ARTICLE = frozenset("article main".split())
# Marks an element that is dropped for its name only.
BY_NAME = 2
# Blocks of running text: within an article they stay even where many pages repeat them.
PROSE = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre "
    "table tbody td tfoot th thead tr ul".split()
)
# Start tags that close an open element of the same group.
CLOSED_BY_SIBLING = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
SCOPES = {"li": {"ul", "ol", "menu"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

_MODULUS = (1 << 61) - 1
_BASE = 0x1B873593CC9E2D51


class Page(HTMLParser):
    """The text of a page in pieces, and the range of pieces that each element covers."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []  # None divides blocks
        self.elements: list[list] = []  # tag, dropped, within an article, first and last piece
        self.open: list[list] = []
        self.depths: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open
        self.articles = 0
        self.feed(html)
        self.close()
        self._close_to(0)
        self._overrule_names()

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element[0]].pop()
            if element[0] not in INLINE:
                self.pieces.append(None)
            if element[0] in ARTICLE:
                self.articles -= 1
            element[4] = len(self.pieces)

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Closes the nearest open element with one of ``tags``, unless ``within`` comes first."""
        nearest = max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=-1)
        barrier = max((self.depths[tag][-1] for tag in within if self.depths[tag]), default=-1)
        if nearest >= max(barrier, 0):
            self._close_to(nearest)

    def _overrule_names(self) -> None:
        """Keeps articles, and what they are in, in spite of their names if no other one has text."""
        articles = [e for e in self.elements if e[0] in ARTICLE]
        if not articles or self._texts(self._within(articles, self._kept())):
            return
        spans = sorted((first, last) for *_, first, last in articles)
        starts = [first for first, _ in spans]
        for element in self.elements:
            at = bisect_left(starts, element[3])
            if element[1] == BY_NAME and at < len(spans) and spans[at][1] <= element[4]:
                element[1] = False

    def _within(self, articles: list[list], kept: bytearray) -> bytearray:
        """The flags of the pieces in ``articles``, and none elsewhere."""
        found = bytearray(len(kept))
        for *_, first, last in articles:
            found[first:last] = kept[first:last]
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._close({"p"}, {"button", "table", "div", "article", "section", "body"})
            self.pieces.append(None)
        if tag in CLOSED_BY_SIBLING:
            self._close(CLOSED_BY_SIBLING[tag], SCOPES.get(tag, set()))
        if tag in VOID:
            if tag == "br":
                self.pieces.append(" ")
            return
        dropped = tag in DROPPED or (tag in OUTER and not self.articles)
        if attrs and tag not in ("html", "body"):
            values = {name: value or "" for name, value in attrs}
            marks = " ".join(values.get(name, "") for name in ("class", "id", "role")).lower()
            names = set(marks.split())
            dropped |= "hidden" in values or values.get("aria-hidden") == "true"
            named = names & DROPPED_NAMES or (not self.articles and names & OUTER)
            if named and not dropped:
                dropped = BY_NAME
        element = [tag, dropped, self.articles > 0, len(self.pieces), 0]
        self.articles += tag in ARTICLE
        self.depths[tag].append(len(self.open))
        self.open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close({tag}, set() if tag in ("body", "html", "article") else {"article"})

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)

    def subtrees(self) -> Iterator[tuple[list, int]]:
        """Elements that a template may consist of, each with the hash of its subtree."""
        sums, powers, filled = [0], [1], [0]
        for piece in self.pieces:
            words = b"\n" if piece is None else " ".join(piece.split()).encode("utf-8", "replace")
            value = int.from_bytes(blake2b(words, digest_size=7).digest()) if words else 0
            sums.append((sums[-1] * _BASE + value) % _MODULUS)
            powers.append(powers[-1] * _BASE % _MODULUS)
            filled.append(filled[-1] + (piece is not None and words != b""))
        for element in self.elements:
            tag, _, inside, first, last = element
            if tag in INLINE or tag in ARTICLE or tag in ("html", "body", "head"):
                continue
            if inside and tag in PROSE:
                continue
            if filled[last] > filled[first]:
                yield element, (sums[last] - sums[first] * powers[last - first]) % _MODULUS

    def _kept(self) -> bytearray:
        """Flags of the pieces outside dropped elements."""
        kept = bytearray(b"\x01") * len(self.pieces)
        for _, dropped, _, first, last in self.elements:
            if dropped:
                kept[first:last] = bytes(last - first)
        return kept

    def text_hash(self) -> int:
        """A hash of all text outside dropped elements."""
        text = "\n".join(self._texts(self._kept())).encode("utf-8", "replace")
        return int.from_bytes(blake2b(text, digest_size=7).digest())

    def blocks(self, template: set[int]) -> list[str]:
        """The blocks of the main text in page order."""
        if template:
            for element, value in self.subtrees():
                element[1] |= value in template
        kept = self._kept()
        articles = [e for e in self.elements if e[0] in ARTICLE]
        return self._texts(self._within(articles, kept)) or self._texts(kept)

    def _texts(self, chosen: bytearray) -> list[str]:
        found, block = [], []
        for piece, keep in zip([*self.pieces, None], [*chosen, 1], strict=True):
            if piece is None:
                if text := " ".join("".join(block).split()):
                    found.append(text)
                block = []
            elif keep:
                block.append(piece)
        return found


def _subtree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, values = [], []
        for html in batch.column("html"):
            page = Page(html.as_py())
            texts.append(page.text_hash())
            values.append(list({value for _, value in page.subtrees()}))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("page"),
                batch.column("host"),
                pa.array(texts, pa.int64()),
                pa.array(values, pa.list_(pa.int64())),
            ],
            names=["page", "host", "text", "subtrees"],
        )


def page_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page`` and ``template``, the hashes of those of its subtrees that its host's pages share.

    ``pages`` has ``page``, a key of host and html, and these two.  A subtree counts once for
    each different text of the pages that it is on, so copies of one page make no template.
    """
    found = staged(
        pages.where("host IS NOT NULL AND html IS NOT NULL")
        .select("page", "host", "html")
        .mapInArrow(_subtree_rows, "page long, host string, text long, subtrees array<long>"),
        "html-text",
    )
    shared = (
        found.select("host", "text", F.explode("subtrees").alias("subtree"))
        .distinct()
        .groupBy("host", "subtree")
        .agg(F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") >= min_pages)
        .select("host", "subtree")
    )
    return (
        found.select("page", "host", F.explode("subtrees").alias("subtree"))
        .join(staged(shared, "html-text"), ["host", "subtree"])
        .groupBy("page")
        .agg(F.collect_set("subtree").alias("template"))
    )


@F.arrow_udf(T.StringType())
def main_text(html: pa.Array, template: pa.Array) -> pa.Array:
    """The main text of each page, its blocks joined by an empty line; empty if it has none."""
    texts = []
    for page, own in zip(html, template, strict=True):
        source = page.as_py()
        texts.append("\n\n".join(Page(source).blocks(set(own.as_py() or ()))) if source else "")
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text`` to ``pages`` (``url``, ``html`` and any further columns).

    Null html has an empty text.  A page without a host in its url is treated by its markup
    alone.  Repeated rows each get their text; an empty table gives an empty one.  A page is
    parsed whole, in time that grows in step with its length.
    """
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    key = F.when(host != "", F.xxhash64(host, "html"))
    keyed = pages.select(F.when(host != "", host).alias("host"), "html", key.alias("page"))
    templates = staged(page_templates(keyed), "html-text").select(
        F.col("page").alias("_page"), F.col("template").alias("_template")
    )
    return (
        pages.withColumn("_page", key)
        .join(templates, "_page", "left")
        .withColumn("text", main_text("html", "_template"))
        .drop("_page", "_template")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
