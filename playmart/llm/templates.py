"""Main text of web pages, without what a site repeats on its pages.

Every element's subtree is hashed, and Spark counts on how many different pages of a host it occurs.
Subtrees on most of a host's pages are its template. So are elements of one tag and class that most
pages have and whose contents mostly come back on other pages: menus, adverts and footers that a site
draws from a stock. Sites with few pages show no such pattern; there, and for readers' comments, tags
and class names tell what doesn't belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.scratch import Scratch

LEAST_PAGES = 10
LEAST_SHARE = 0.5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACES = re.compile(r"\s+")
_LEFT_OUT = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head", "object", "video", "audio"}
_NOISE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
          "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "header", "menu",
          "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share",
          "sidebar", "sponsor", "sponsored", "subscribe", "toolbar"}
_BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
           "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre",
           "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_PARTS = {"aside", "footer", "form", "header", "menu", "nav"}
_ARTICLE = {"article", "main"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}


def _noise(name: str, attributes: str, article: bool) -> int:
    """0: may be text; 1: left out, unless it turns out to hold the article; 2: left out."""
    if name in ("html", "body") or article and name == "header":
        return 0
    if name in _LEFT_OUT:
        return 1 if name == "form" else 2
    noise = _NOISE - {"header"} if article else _NOISE
    found = 0
    for match in _NAMES.finditer(attributes or ""):
        for word in (match[1] or match[2] or match[3] or "").lower().split():
            if word in noise:
                return 2
            # "has-sidebar" may stand for the page around a sidebar.
            if not noise.isdisjoint(re.split("[_-]+", word)):
                found = 1
    return found


class Page(NamedTuple):
    blocks: list[tuple[bool, list[tuple[int, str]]]]  # whether in an article, pieces of text with their places
    elements: list[tuple[int, int, int | None]]  # start, end, hash of tag and attributes where they name a part


def read_page(html: str) -> Page:
    """Blocks of text and elements of a page. If all text is in doubtful elements, they count as text."""
    page = _read(html, 1)
    return page if any(text.strip() for _, pieces in page.blocks for _, text in pieces) else _read(html, 2)


def _read(html: str, least_noise: int) -> Page:
    blocks: list[tuple[bool, list[tuple[int, str]]]] = []
    elements: list[tuple[int, int, int | None]] = []
    articles: list[int] = []
    open_tags: list[tuple[str, int, int | None, int, bool]] = []  # name, start, part, noise and article around it
    pieces: list[tuple[int, str]] = []
    at, noise, article = 0, 0, False

    def end_block() -> None:
        nonlocal pieces
        if pieces:
            blocks.append((article, pieces))
            pieces = []

    def close(depth: int, end: int) -> None:
        nonlocal noise, article
        while len(open_tags) > depth:
            name, start, part, noise_around, article_around = open_tags.pop()
            if name in _BLOCKS:
                end_block()
            if not noise_around and not (articles and articles[-1] >= start):
                elements.append((start, end, part))
            noise, article = noise_around, article_around

    for token in _TOKEN.finditer(html):
        if token.start() > at and not noise:
            pieces.append((at, html[at:token.start()]))
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if token[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            # An end tag of inline markup doesn't close the blocks around it.
            if depth is not None and (name in _BLOCKS or name in _LEFT_OUT or not any(
                    t[0] in _BLOCKS for t in open_tags[depth + 1:])):
                close(depth, token.end())
            continue
        if name == "br":
            if not noise:
                pieces.append((token.start(), " "))
            continue
        if name in _EMPTY:
            if name in _BLOCKS:
                end_block()
            continue
        for depth in range(len(open_tags) - 1, -1, -1):
            if open_tags[depth][0] in _CLOSES_ITSELF.get(name, ()):
                close(depth, token.start())
                break
            if open_tags[depth][0] in _BLOCKS or open_tags[depth][0] in _LEFT_OUT:
                break
        if name in _BLOCKS:
            end_block()
        attributes = token[4]
        part = _hash(name + attributes) if name in _PARTS or attributes and _NAMES.search(attributes) else None
        open_tags.append((name, token.start(), part, noise, article))
        level = _noise(name, attributes, article)
        noise = max(noise, level if level >= least_noise else 0)
        if name in _ARTICLE and noise < 2:
            noise, article = 0, True
            articles.append(token.start())
    if at < len(html) and not noise:
        pieces.append((at, html[at:]))
    close(0, len(html))
    end_block()
    return Page(blocks, elements)


def main_text(html: str, template: set[int]) -> tuple[str, int]:
    """Text of a page's article, or of the page if it has none, and how many template elements the page has."""
    blocks, elements = read_page(html)
    if any(inside for inside, _ in blocks):
        blocks = [block for block in blocks if block[0]]
    gone = [(a, b) for a, b, part in elements if part in template or _hash(html[a:b]) in template] if template else []
    out = []
    for _, pieces in blocks:
        text = "".join(text for at, text in pieces if not any(a <= at < b for a, b in gone))
        text = _SPACES.sub(" ", unescape(text)).strip()
        if text:
            out.append(text)
    return "\n\n".join(out), len(gone)


def _hash(subtree: str) -> int:
    return xxhash.xxh64_intdigest(subtree.encode("utf-8", "surrogatepass")) - (1 << 63)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("subtree", pa.int64()), ("part", pa.int64())]))
    for batch in batches:
        pages, found = [], []
        for html in batch.column("html"):
            html = html.as_py() or ""
            blocks, elements = read_page(html)
            pages.append(_hash("\n".join(text for _, pieces in blocks for _, text in pieces)))
            # The null subtree counts the host's pages.
            found.append([{"subtree": s, "part": p} for s, p in {(_hash(html[a:b]), part) for a, b, part in elements}]
                         + [{"subtree": None, "part": None}])
        yield pa.record_batch([batch.column("host"), pa.array(pages, pa.int64()), pa.array(found, kind)],
                              names=["host", "page", "elements"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_text(html.as_py() or "", set(template.as_py() or ()))
                 for html, template in zip(batch.column("html"), batch.column("template"))]
        yield pa.record_batch([batch.column("id"), batch.column("url"), pa.array([text for text, _ in found], pa.string()),
                               pa.array([n for _, n in found], pa.int64())], names=["id", "url", "text", "n_template"])


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """Template of each ``host`` as hashes of subtrees, and of tags with their attributes.

    A subtree is template if it is on at least ``least_pages`` pages of its host with different text,
    and on at least ``least_share`` of them. A tag with its attributes is template if so many pages
    have it and at least ``least_share`` of its subtrees there are also on another page. A host
    has at most a few times as many of them as a page has elements.
    """
    scratch = Scratch(pages.sparkSession, "templates")
    found = pages.select("host", "html").mapInArrow(
        _subtrees, "host string, page long, elements array<struct<subtree: long, part: long>>")
    counts = found.select("host", "page", F.inline("elements")).distinct().groupBy("host", "subtree", "part").agg(
        F.count("*").alias("pages"))
    # Text that one page has can't be template; only parts are judged by what doesn't come back, too.
    counts = scratch.write(counts.where("pages > 1 or part is not null or subtree is null"), "counts")
    sizes = counts.where("subtree is null").select("host", F.col("pages").alias("of"))
    subtrees = counts.where("subtree is not null").select("host", F.col("subtree").alias("hash"), "pages", F.col("pages").alias("again"))
    parts = counts.where("part is not null").groupBy("host", F.col("part").alias("hash")).agg(
        F.sum("pages").alias("pages"), F.sum(F.when(F.col("pages") > 1, F.col("pages")).otherwise(0)).alias("again"))
    common = subtrees.where(F.col("pages") >= least_pages).unionByName(parts.where(F.col("pages") >= least_pages)).join(sizes, "host")
    template = common.where((F.col("pages") >= F.col("of") * least_share) & (F.col("again") >= F.col("pages") * least_share))
    return scratch.write(template.groupBy("host").agg(F.collect_set("hash").alias("template")), "template")


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html", least_pages: int = LEAST_PAGES,
                      least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per input row: its id, url, ``text`` and ``n_template``, its elements from the site's template.

    White space within a block becomes one space; blocks are joined by an empty line. An element that
    holds the article is never left out for its name. Pages without text, and null ones, give an
    empty text. Pages with a null url count as one host. Repeated rows count once and give equal
    results; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)),
                      F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"),
                        F.col(html_column).alias("html"))
    # The template is a stored table: if it is small, the pages aren't moved, and if not, Spark splits large hosts.
    template = site_templates(rows, least_pages, least_share)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(template, "host", "left").select("id", "url", "html", "template").mapInArrow(
        _extract, f"id {kind}, url string, text string, n_template long").withColumnsRenamed({"id": id_column, "url": url_column})
