"""Main text of web pages, with each site's template removed.

Every element of a page is hashed with all it holds. Elements that recur on many pages of
their host belong to the site's template and are deleted. Elements that name their own part
(menus, footers, adverts, forms, comments, ...) are deleted by name, since their content often
changes from page to page and would hide from the count.

Text is taken from the page's article, else its main element, else its body. Paragraphs and
headings of an article stay even if they recur, and so does all of an article that itself
recurs: a copied article is no template. Broken pages are read like a browser would, as far as
elements go: an unclosed element ends with its parent. Null and empty pages give empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import job_dir, read_table

# An element is a template where it is on this share of its host's pages, and on this many.
MIN_SHARE = 0.1
MIN_PAGES = 5

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption".split()) | INLINE
# Elements that never hold main text, and words in class, id or role that say the same.
OTHER_PARTS = frozenset(
    "head script style noscript template iframe svg canvas object nav footer aside form button select textarea menu dialog".split()
)
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer contentinfo complementary search comment comments respond disqus newsletter "
    "subscribe related share social popup modal widget".split()
)
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Start tags that end an open paragraph.
ENDS_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)


class Element:
    """An element with its parts in page order: text and elements."""

    __slots__ = ("tag", "names", "parts", "digest")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.parts, self.digest = tag, [], 0
        self.names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if attributes else ""

    def elements(self) -> Iterator[Element]:
        return (p for p in self.parts if type(p) is Element)

    def other_part(self, in_article: bool) -> bool:
        """Whether the element names itself as something else than main text."""
        if self.tag in OTHER_PARTS or (self.tag == "header" and not in_article):
            return True
        return bool(self.names) and not OTHER_NAMES.isdisjoint(re.split(r"[\s_-]+", self.names))


def parse(html: str) -> Element:
    """The page's elements; nesting follows the tags that are there."""
    root = Element("html")
    stack, at, size = [root], 0, len(html)
    while at < size:
        tag = TOKEN.search(html, at)
        if tag is None:
            stack[-1].parts.append(html[at:])
            break
        if tag.start() > at:
            stack[-1].parts.append(html[at : tag.start()])
        at = tag.end()
        name = tag[2] and tag[2].lower()
        if not name or name in ("html", "body") and not tag[1]:
            continue
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            if depth:
                del stack[depth:]
            continue
        if name in ENDS_P:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in INLINE), 0)
            if stack[depth].tag == "p":
                del stack[depth:]
        element = Element(name, tag[3])
        stack[-1].parts.append(element)
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}[^>]*(?:>|\\Z)", re.I).search(html, at)
            element.parts.append(html[at : end.start() if end else size])
            at = end.end() if end else size
        elif name not in VOID and not tag[3].endswith("/"):
            # Nesting beyond any real page is flattened, so the walks below stay shallow.
            if len(stack) < 400:
                stack.append(element)
    return root


def hash_subtrees(element: Element) -> int:
    """Hash of an element with all it holds, stored on every element below as well."""
    h = blake2b(f"{element.tag} {element.names}".encode("utf-8", "replace"), digest_size=8)
    for part in element.parts:
        if type(part) is Element:
            h.update(b"<%d>" % hash_subtrees(part))
        else:
            h.update(" ".join(part.split()).encode("utf-8", "replace"))
    element.digest = int.from_bytes(h.digest(), "little", signed=True)
    return element.digest


def content_roots(page: Element) -> list[Element]:
    """Outermost articles outside other parts of the page; else main elements; else the page."""

    def find(element: Element, tag: str) -> Iterator[Element]:
        for e in element.elements():
            if e.tag == tag:
                if not e.other_part(True):
                    yield e
            elif not e.other_part(False):
                yield from find(e, tag)

    return list(find(page, "article")) or list(find(page, "main")) or [page]


def candidates(root: Element) -> Iterator[Element]:
    """Elements below a root that the template count may still delete."""
    prose = PROSE if root.tag != "html" else INLINE
    for e in root.elements():
        if e.tag not in prose and not e.other_part(root.tag != "html"):
            yield e
            yield from candidates_below(e, root)


def candidates_below(element: Element, root: Element) -> Iterator[Element]:
    below = Element(root.tag)
    below.parts = element.parts
    return candidates(below)


def page_text(roots: list[Element], templates: frozenset[int]) -> str:
    """The text of ``roots`` without other parts and templates, one space between blocks."""
    blocks: list[list[str]] = [[]]

    def walk(element: Element, deletes: bool, in_article: bool) -> None:
        prose = PROSE if in_article else INLINE
        for part in element.parts:
            if type(part) is not Element:
                blocks[-1].append(part)
                continue
            if part.other_part(in_article) or (deletes and part.tag not in prose and part.digest in templates):
                blocks.append([])
                continue
            if part.tag == "br":
                blocks[-1].append(" ")
            elif part.tag in INLINE:
                walk(part, deletes, in_article)
            else:
                blocks.append([])
                walk(part, deletes, in_article)
                blocks.append([])

    for root in roots:
        blocks.append([])
        walk(root, root.digest not in templates, root.tag != "html")
    texts = (" ".join(unescape("".join(b)).split()) for b in blocks if b)
    return " ".join(t for t in texts if t)


def extract_text(
    pages: DataFrame, key: str = "page_id", min_share: float = MIN_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``key, url, text`` for every row of ``pages`` (``key``, ``url``, ``html``)."""
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select(F.col(key).alias("key"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hosts, found = [], []
            for name, html in zip(batch["host"], batch["html"]):
                page = parse(html)
                hash_subtrees(page)
                roots = content_roots(page)
                digests = {r.digest for r in roots} | {e.digest for r in roots for e in candidates(r)}
                hosts += [name] * len(digests)
                found += digests
            yield pd.DataFrame({"host": hosts, "digest": found})

    # A host keeps at most (elements per page / min_share) templates, whatever its size.
    seen = pages.select("host", "html").mapInPandas(subtrees, "host string, digest long")
    counts = seen.groupBy("host", "digest").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    recurring = counts.join(sizes, "host").where(F.col("n") >= F.col("pages") * min_share)
    path = job_dir(spark, "templates")
    recurring.groupBy("host").agg(F.collect_list("digest").alias("templates")).write.parquet(path)
    templates = spark.read.schema("host string, templates array<long>").parquet(path)

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for html, digests in zip(batch["html"], batch["templates"]):
                page = parse(html)
                known = frozenset() if digests is None else frozenset(int(d) for d in digests)
                if known:
                    hash_subtrees(page)
                out.append(page_text(content_roots(page), known))
            yield pd.DataFrame({"key": batch["key"], "url": batch["url"], "text": out})

    # Stored, the templates have a known size: Spark broadcasts them if small, else joins by host.
    placed = pages.join(templates, "host", "left").select(F.col("key").cast("string"), "url", "html", "templates")
    found = placed.mapInPandas(texts, "key string, url string, text string")
    return found.select(F.col("key").cast(pages.schema["key"].dataType).alias(key), "url", "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
