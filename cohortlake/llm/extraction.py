"""Main text of web pages.

Markup marks much of a page's frame: menus, headers, footers, sidebars,
notices, adverts, forms, scripts, styles and comments are left out, whether an
element or its class, id or role says so. In a page with an article or main
element only what stands in there is content.

The rest of the frame is found by page differencing. Every page is compared
with the page whose address (URL path and query string) is nearest on the same
host, the one before it in the order of addresses or else the one after it.
Both pages' lines are aligned by their longest common subsequence, and the
lines that they share are the site's frame and are deleted. Only paragraphs,
headings, lists, tables and quotations of an article stay even if they are
shared, as two articles may well quote the same sentence. Pages with and
without an article are compared among themselves, as their frames differ.

Character references are decoded, white space within a block becomes one
space, and blocks are joined by one space in page order.

Each distinct content of a host is compared once, at its first address, by
hashes of its lines. A host of any size is spread over many tasks, and the
result does not depend on how.

Odd rows: a NULL or empty page has an empty text. Pages without a URL, and the
only page of a host, have no neighbour and keep all lines. Rows that repeat a
page are each reported; versions of one address, and pages with equal content,
are not compared with each other, as they would delete their own text. Only the id, url and html columns are read,
so other columns may have any names.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.shared import stored

_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FRAME = frozenset("nav header footer aside form script style head title noscript template select button dialog menu iframe object svg canvas textarea".split())
_FRAME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
#: Elements that hold the text of an article.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure math".split())
#: Words of class and id names that mark an element as part of the frame.
_FRAME_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|footer|header|masthead|notice|cookies?|consent|gdpr|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|comments?|disqus|replies|respond|pagination|pager)(?:$|[\s_-])", re.I)
_SPACE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Collects ``(text, in article, prose)`` of each block outside the marked frame."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, bool]] = []
        self._open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]  # tag, in frame, in article, in prose
        self._text: list[str] = []

    def flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            self.blocks.append((text, *self._open[-1][2:]))
        self._text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.flush()
        if tag in _VOID:
            return
        _, frame, article, prose = self._open[-1]
        values = dict(attrs)
        role = (values.get("role") or "").lower()
        if tag in ("article", "main") or role in ("main", "article"):
            article = True
        names = f"{values.get('class') or ''} {values.get('id') or ''}"
        # A page's body and its article often carry names such as "with-sidebar".
        named = tag not in ("html", "body", "article", "main") and bool(_FRAME_NAME.search(names))
        # A header inside an article holds its headline.
        framed = tag in _FRAME and not (tag == "header" and article)
        frame = frame or framed or named or role in _FRAME_ROLES or "hidden" in values
        self._open.append((tag, frame, article, prose or tag in _PROSE))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.flush()

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.flush()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break
            if tag in _INLINE and self._open[i][0] not in _INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._text.append(data)


def text_blocks_of(html: str) -> list[tuple[str, bool, bool]]:
    """The page's text blocks outside the marked frame, each with whether an article and whether a text element holds it."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def unshared(lines: list[Hashable], neighbour: list[Hashable]) -> list[bool]:
    """Which lines are not in the longest common subsequence with the neighbour's lines."""
    start, end = 0, 0
    most = min(len(lines), len(neighbour))
    while start < most and lines[start] == neighbour[start]:
        start += 1
    while end < most - start and lines[-1 - end] == neighbour[-1 - end]:
        end += 1
    places = defaultdict(list)
    for j in range(len(neighbour) - end - 1, start - 1, -1):
        places[neighbour[j]].append(j)
    # For each length, the common subsequence of that length that ends first in the neighbour: its end, and its lines as a chain.
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(start, len(lines) - end):
        for j in places.get(lines[i], ()):
            k = bisect_left(ends, j)
            if k == len(ends) or j < ends[k]:
                ends[k : k + 1], chains[k : k + 1] = [j], [(i, chains[k - 1] if k else None)]
    kept = [start <= i < len(lines) - end for i in range(len(lines))]
    chain = chains[-1] if chains else None
    while chain:
        kept[chain[0]], chain = False, chain[1]
    return kept


def _parsed(pages: DataFrame) -> DataFrame:
    """The ``lines`` of each page outside its marked frame, and which of them are ``open``: frame if the page's neighbour has them too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                articles, lines, undecided = [], [], []
                for html in part.column(2).to_pylist():
                    blocks = text_blocks_of(html or "")
                    article = any(inside for _, inside, _ in blocks)
                    blocks = [block for block in blocks if block[1] or not article]
                    articles.append(article)
                    lines.append([text for text, _, _ in blocks])
                    undecided.append([not (article and prose) for _, _, prose in blocks])
                columns = [part.column(0), part.column(1), pa.array(articles, pa.bool_()), pa.array(lines, pa.list_(pa.string())), pa.array(undecided, pa.list_(pa.bool_()))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "url", "article", "lines", "open"])

    return pages.mapInArrow(run, f"id {pages.schema['id'].dataType.simpleString()}, url string, article boolean, lines array<string>, open array<boolean>")


def _neighbours(contents: DataFrame) -> DataFrame:
    """``host, address, neighbour``: the content (``hash``) at the address before each one of the host, or else after it.

    Addresses are dealt by ranges, so that no task needs a whole host, and the
    ends of each range are linked to those of the host's other ranges.
    """
    one = contents.where("host IS NOT NULL").groupBy("host", "address").agg(F.min("hash").alias("hash"))
    ranges = stored(one.repartitionByRange("host", "address").withColumn("range", F.spark_partition_id()), "page-addresses")
    inside = Window.partitionBy("host", "range").orderBy("address")
    between = Window.partitionBy("host").orderBy("range")
    ends = ranges.groupBy("host", "range").agg(F.min_by("hash", "address").alias("first"), F.max_by("hash", "address").alias("last"))
    ends = ends.select("host", "range", F.lag("last").over(between).alias("before"), F.lead("first").over(between).alias("after"))
    near = ranges.select("host", "range", "address", F.lag("hash").over(inside).alias("previous"), F.lead("hash").over(inside).alias("next"))
    return near.join(ends, ["host", "range"]).select("host", "address", F.coalesce("previous", "before", "next", "after").alias("neighbour"))


def _own_lines(pages: DataFrame) -> DataFrame:
    """``of_host, of_hash, own``: which lines stay of each content that shares open lines with its neighbour.

    ``pages`` has ``host, address, hash, lines, open``.
    """
    keys = F.transform("lines", lambda line: F.xxhash64(line)).alias("keys")
    contents = pages.where("host IS NOT NULL").select("host", "address", "hash", keys, "open")
    contents = stored(contents.groupBy("host", "hash").agg(F.min("address").alias("address"), F.first("keys").alias("keys"), F.first("open").alias("open")), "page-contents")
    others = contents.select(F.col("host").alias("other_host"), F.col("hash").alias("neighbour"), F.col("keys").alias("other_keys"))
    paired = contents.join(_neighbours(contents), ["host", "address"])
    paired = paired.join(others, (F.col("host") == F.col("other_host")) & (paired["neighbour"] == others["neighbour"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                own = [[new or not may for new, may in zip(unshared(keys, other), undecided, strict=True)] for keys, other, undecided in zip(*(part.column(c).to_pylist() for c in (2, 3, 4)), strict=True)]
                found = pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(own, pa.list_(pa.bool_()))], names=["of_host", "of_hash", "own"])
                yield found.filter(pa.array([not all(x) for x in own], pa.bool_()))

    return paired.select("host", "hash", "keys", "other_keys", "open").mapInArrow(run, "of_host string, of_hash long, own array<boolean>")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, ``url``, main ``text`` and its length ``n_chars`` of each page."""
    read = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"), F.col(f"`{html_col}`").alias("html"))
    address = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)(\??[^#]*)"
    host, path, query = (F.when(F.col("url").rlike(address), F.regexp_extract("url", address, k)) for k in (1, 2, 3))
    site = F.concat(F.lower(host), F.when(F.col("article"), "/article").otherwise("/"))
    parsed = stored(_parsed(read), "extraction").select("id", "url", "lines", "open", site.alias("host"), F.struct(path.alias("path"), query.alias("query")).alias("address"), F.xxhash64("lines", "open").alias("hash"))
    own = stored(_own_lines(parsed), "page-frames")
    # Only pages with open lines can lose any, so the texts of all others stay where they are.
    undecided = F.col("host").isNotNull() & F.array_contains("open", True)
    compared = parsed.where(undecided).join(own, (F.col("host") == F.col("of_host")) & (F.col("hash") == F.col("of_hash")), "left")
    lines = F.when(F.col("own").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda _, i: F.get("own", i)))
    texts = compared.select("id", "url", F.array_join(lines, " ").alias("text")).union(parsed.where(~undecided).select("id", "url", F.array_join("lines", " ")))
    return texts.select(F.col("id").alias(id_col), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
