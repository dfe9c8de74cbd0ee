"""Main text of web pages, without what a site repeats on its pages.

Every element's subtree outside articles gets a hash.  Spark counts on how many
different pages of a host each subtree occurs; those on a large share of them
are the site's template and are deleted.  Where a page marks its article, the
hash of what surrounds it leaves words out, so that a menu or footer is the
same subtree on every page, whatever it lists; on other pages, where words may
be the text, it has them.  Elements that are never article text, by tag, role
or class, go too, which matters for hosts with few pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>""",
    re.I | re.S,
)
LABEL = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that are never article text.
ASIDE_TAGS = frozenset("nav footer aside form button select dialog head menu object canvas".split())
#: Class names, ids and roles of elements that are not article text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent contentinfo "
    "cookie cookies footer menu navbar navigation nav newsletter notice popup promo related search "
    "share sharing sidebar social sponsored subscribe toolbar widget cookie-banner cookie-notice main-nav nav-menu "
    "related-articles related-posts share-buttons site-footer site-nav social-links social-share widget-area".split()
)
#: As ASIDE_NAMES, for readers' comments, which may be articles of their own.
COMMENT_NAMES = frozenset("comment comments comment-list comments-area disqus replies".split())
ALL_NAMES = ASIDE_NAMES | COMMENT_NAMES
#: Elements that are article text whatever they are called.
TEXT_TAGS = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the value ends where the key starts.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
ARTICLES = frozenset(("article", "main"))
NO_DIGITS = str.maketrans("", "", "0123456789")
#: End tags of these, when stray, do not reach beyond the enclosing article or page.
SMALL = INLINE | {"p", "li"}


class Element:
    """An element with its children in order: elements and texts.

    ``named`` says that it is an aside by its names alone, so not if it holds an article.
    """

    __slots__ = ("tag", "names", "aside", "named", "parts")

    def __init__(self, tag: str, names: set[str], aside: bool, named: bool = False):
        self.tag, self.names, self.aside, self.named, self.parts = tag, names, aside or named, named, []


def _names(rest: str) -> set[str]:
    """Class names, ids and roles in a tag, in lower case."""
    return {name for label in LABEL.findall(rest) for name in label.strip("\"'").lower().split()}


def parse(html: str, hints: bool = True) -> Element:
    """Tree of a page; unclosed and misnested elements end where their parent does.

    Without ``hints``, no element is an aside by its tag or names.
    """
    root = Element("", set(), False)
    stack = [root]
    at = 0
    articles = False
    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            stack[-1].parts.append(html[at : mark.start()])
        at = mark.end()
        tag = mark["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if mark["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in ("article", "main", "body") and tag in SMALL:
                    break
            continue
        if tag in VOID:
            stack[-1].parts.append(" ")
            continue
        closes = ENDS.get(tag) or (set() if tag in INLINE else {"p"})
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in closes:
                del stack[depth:]
                break
            if stack[depth].tag not in INLINE and stack[depth].tag != "p":
                break
        site_header = tag == "header" and not any(e.tag in ARTICLES for e in stack)
        names = set() if tag in TEXT_TAGS else _names(mark["rest"])
        comments = articles and not names.isdisjoint(COMMENT_NAMES)
        named = not comments and not names.isdisjoint(ALL_NAMES)
        element = Element(tag, names, hints and (site_header or tag in ASIDE_TAGS or comments), hints and named)
        if tag in ARTICLES:
            for holder in stack:
                if holder.named:
                    holder.aside = holder.tag in ASIDE_TAGS
            articles = articles or tag == "article"
        stack[-1].parts.append(element)
        stack.append(element)
    stack[-1].parts.append(html[at:] if not html[at:].startswith("<") else "")
    return root


def subtree_hashes(root: Element) -> tuple[int, dict[int, list[Element]]]:
    """Hash of the page's content, and the block elements that may be template by the hash of their subtree.

    What is in an article is its text, on however many pages it is, and has
    none; nor has anything that holds an article.  On a page with an article, a
    subtree is its tags and names without digits, equal neighbours taken once;
    on any other page it is tags and words.
    """
    order: list[tuple[Element, bool]] = []
    stack = [(root, False)]
    while stack:
        element, article = stack.pop()
        order.append((element, article))
        article = article or element.tag in ARTICLES
        stack += [(p, article) for p in element.parts if isinstance(p, Element)]
    marked = any(element.tag in ARTICLES for element, _ in order)
    found: dict[int, list[Element]] = {}
    hashes: dict[int, tuple[int, int, bool]] = {}
    for element, article in reversed(order):
        content = xxhash.xxh64(element.tag)
        holds = element.tag in ARTICLES or element.tag in ("body", "html", "")
        inner: list[int] = []
        for part in element.parts:
            if isinstance(part, str):
                content.update(" ".join(part.split()))
                continue
            own, shape, held = hashes[id(part)]
            holds = holds or held
            if not part.aside:
                content.update(own.to_bytes(8, "little"))
            if part.tag not in INLINE and shape not in inner[-1:]:
                inner.append(shape)
        shape = 0
        if marked and not article:
            names = sorted(name.translate(NO_DIGITS) for name in element.names)
            shape = xxhash.xxh64_intdigest(repr((element.tag, names, inner)))
        hashes[id(element)] = content.intdigest(), shape, holds
        if not (holds or article or element.tag in INLINE) and (marked or not element.aside):
            found.setdefault((shape if marked else content.intdigest()) - (1 << 63), []).append(element)
    return hashes[id(root)][0] - (1 << 63), found


def main_text(root: Element, template: set[int], hints: bool = True) -> str:
    """Blocks of text outside the template, one per line; of a page with articles, only what is in them.

    Without ``hints``, what surrounds articles stays unless it is template.
    """
    found = subtree_hashes(root)[1] if template else {}
    dropped = {id(element) for key in found.keys() & template for element in found[key]}
    blocks: list[tuple[bool, list[str]]] = [(False, [])]
    stack: list[tuple[object, bool]] = [(root, False)]
    while stack:
        part, article = stack.pop()
        if isinstance(part, str):
            blocks[-1][1].append(part)
        elif part is None:
            blocks.append((article, []))
        elif not part.aside and id(part) not in dropped:
            inside = article or part.tag in ARTICLES
            inline = part.tag in INLINE
            stack += [] if inline else [(None, article)]
            stack += [(p, inside) for p in reversed(part.parts)]
            stack += [] if inline else [(None, inside)]
    texts = [(article, " ".join(unescape("".join(parts)).split())) for article, parts in blocks]
    articles = hints and any(article and text for article, text in texts)
    return "\n".join(text for article, text in texts if text and (article or not articles))


def host_of(url: str | None) -> str:
    """Lower-case host name of a URL; empty if it has none."""
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def extract_main_text(
    pages: DataFrame, least_share: float = 0.5, least_pages: int = 3, hints: bool = True
) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A subtree outside articles is template if it is on ``least_share`` of its
    host's pages and on ``least_pages`` of them at least, where pages with equal
    content count as one.  ``hints`` also removes asides by tag and name and, on
    a page with articles, all that surrounds them; without it, the template
    alone decides.  White
    space inside a block becomes one space, character references are decoded,
    blocks are joined by line feeds.  A null, empty or text-free page has an
    empty text.  Rows that share a page_id share their template parts; other
    columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hosts, contents, hashes = [], [], [], []
            for page, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html"))):
                content, found = subtree_hashes(parse(html or "", hints))
                own = [None, *found]  # None stands for the page itself
                ids += [page] * len(own)
                hosts += [host_of(url)] * len(own)
                contents += [content] * len(own)
                hashes += own
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(hosts, pa.string()),
                    pa.array(contents, pa.int64()),
                    pa.array(hashes, pa.int64()),
                ],
                ["page_id", "host", "content", "subtree"],
            )

    subtrees = pages.mapInArrow(outline, "page_id long, host string, content long, subtree long")
    places = subtrees.select("host", "content", "subtree").distinct().groupBy("host", "subtree").count()
    places = places.where(F.col("count") >= least_pages)
    hosts = places.where("subtree is null").select("host", F.col("count").alias("host_pages"))
    template = (
        places.where("subtree is not null")
        .join(hosts, "host")
        .where(F.col("count") >= least_share * F.col("host_pages"))
        .select("host", "subtree")
    )
    marked = (
        subtrees.join(template, ["host", "subtree"])
        .groupBy(F.col("page_id").alias("its_page"))
        .agg(F.collect_set("subtree").alias("template"))
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(parse(html or "", hints), set(template or ()), hints)
                for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
            ]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes],
                ["page_id", "url", "text", "n_chars"],
            )

    joined = pages.join(marked, F.col("page_id") == F.col("its_page"), "left").drop("its_page")
    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
