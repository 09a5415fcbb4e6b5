"""Main text of web pages, without the templates of their sites.

The elements of a page, those inside its article too, are hashed as subtrees, and Spark counts
on how many pages of the host each hash occurs.  Subtrees that stand on most pages of a host are
its template and are deleted; a text that merely recurs on some pages stays.  The article itself
is never deleted, nor what it shares with copies of it.  Elements whose tag or class names a page
part that is never article text (menus, footers, adverts, forms, comments) go even on a host with
a single page, and also inside the article.

Pages are parsed twice, once to count and once to cut, so only hashes are moved between tasks.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import stored

#: A subtree is part of a host's template if it stands on at least so many of its pages ...
MIN_PAGES = 3
#: ... and on more than this share of them.
MIN_SHARE = 0.5

#: Elements that never hold article text.
_PART_TAGS = frozenset(
    "nav header footer aside form script style noscript template iframe button select textarea svg head title dialog menu object".split()
)
#: Classes, ids and roles that name such a part.  Only whole names count: "no-sidebar" is none.
_PART_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer header masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe widget"
    " comment-list comments-area cookie-banner cookie-notice main-navigation related-posts share-buttons site-footer site-header site-navigation social-links".split()
)
_MAIN = frozenset(["article", "main"])
#: Kinds of blocks: outside the article, inside it, and text that no template can hold.
_OUTSIDE, _INSIDE, _KEPT = range(3)
#: Elements that are never a template as a whole.
_WHOLE = _MAIN | {"", "html", "body"}
#: Headings and parts of lists and tables recur among articles that have nothing else in common,
#: so inside an article they go only with the element around them.
_FRAGMENTS = frozenset("h1 h2 h3 h4 h5 h6 li dt dd caption thead tbody tfoot tr td th".split())
_RAW = frozenset(["script", "style", "textarea", "title"])
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open one of the same kind.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

_HOLDS_P = ("article", "main", "div", "section", "td", "li", "blockquote")
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>?", re.I) for tag in _RAW}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class _Element:
    """An element, with the texts that stand between its tags as ``texts[first:last]``."""

    __slots__ = ("tag", "names", "parent", "first", "last", "main", "whole", "holds_main", "part")

    def __init__(self, tag: str, names: str, parent: _Element | None, first: int):
        self.tag = tag
        self.names = names
        self.parent = parent
        self.first = self.last = first
        self.main = tag in _MAIN or bool(parent and parent.main)
        # An article inside another one is a comment on it.
        self.whole = tag in _WHOLE and not (tag == "article" and self.inside("article"))
        self.holds_main = self.part = False

    def inside(self, tag: str) -> bool:
        element = self.parent
        while element and element.tag != tag:
            element = element.parent
        return element is not None

    def is_part(self) -> bool:
        """Whether tag or names tell a page part; what holds the article is none, whatever its
        names, nor is a form around the whole page."""
        if self.tag in _PART_TAGS:
            return self.tag != "form" or not self.holds_main
        return not self.whole and not self.holds_main and not _PART_NAMES.isdisjoint(self.names.split())

    def judged(self) -> _Element | None:
        """The smallest element around this one's own text that can be a template."""
        element = self
        while element.main and element.tag in _FRAGMENTS:
            element = element.parent
        return None if element.holds_main or element.whole else element


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def parse(html: str) -> tuple[list[str], list[int], list[int]]:
    """Blocks of text in page order; for each the hash of the smallest subtree around it that
    can be a template, or of the text itself if there is none, and its kind.

    A larger subtree that recurs takes its smaller ones along, so these alone decide.
    """
    elements = [_Element("", "", None, 0)]
    stack = elements[:]
    texts: list[tuple[str, _Element]] = []
    run: list[str] = []

    def flush() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            texts.append((text, stack[-1]))

    def close() -> None:
        element = stack.pop()
        element.last = len(texts)
        if element.holds_main or element.whole and element.tag in _MAIN:
            stack[-1].holds_main = True

    def close_to(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = stack[depth].tag
            if tag in tags:
                while len(stack) > depth:
                    close()
                return
            if tag in within:
                return

    at = 0
    while m := _MARKUP.search(html, at):
        if m.start() > at:
            run.append(unescape(html[at : m.start()]))
        at = m.end()
        closing, tag, attributes = m.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "br":
                run.append(" ")
            continue
        if run:
            flush()
        if closing:
            close_to((tag,))
        elif tag not in _VOID:
            close_to(("p",), within=_HOLDS_P)
            if tag in _CLOSES:
                close_to(_CLOSES[tag], within=("ul", "ol", "dl", "table", "select"))
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if attributes else ""
            stack.append(_Element(tag, names, stack[-1], len(texts)))
            elements.append(stack[-1])
            if tag in _RAW:
                end = _RAW_END[tag].search(html, at)
                at = end.end() if end else len(html)
                close()
    run.append(unescape(html[at:]))
    flush()
    while len(stack) > 1:
        close()
    for element in elements[1:]:
        element.part = element.parent.part or element.is_part()

    blocks, hashes, kinds = [], [], []
    known: dict[_Element, int] = {}
    for text, element in texts:
        if element.part:
            continue
        around = element.judged()
        if around is None:
            digest = _digest(text)
        elif (digest := known.get(around)) is None:
            inside = [t for t, owner in texts[around.first : around.last] if not owner.part]
            digest = known[around] = _digest("\n".join([f"{around.tag} {around.names}", *inside]))
        blocks.append(text)
        hashes.append(digest)
        kinds.append(_KEPT if around is None else _INSIDE if element.main else _OUTSIDE)
    return blocks, hashes, kinds


def template_hashes(html: str) -> list[int | None]:
    """Hashes of a page's subtrees that may be parts of a template, each once, and a null that
    stands for the page."""
    _, hashes, kinds = parse(html)
    return [None, *{h for h, kind in zip(hashes, kinds) if kind != _KEPT}]


def main_text(html: str, templates: set[int]) -> str:
    """Blocks of a page without those of its host's templates.

    A template is never most of an article: where so much would go, the page is one of many copies
    of its article and keeps all of it.  A page that is nothing but template stays whole.
    """
    blocks, hashes, kinds = parse(html)
    if templates:
        go = [kind != _KEPT and h in templates for h, kind in zip(hashes, kinds)]
        inside = [g for g, kind in zip(go, kinds) if kind != _OUTSIDE]
        if 2 * sum(inside) > len(inside):
            go = [g and kind == _OUTSIDE for g, kind in zip(go, kinds)]
        if not all(go):
            blocks = [block for block, g in zip(blocks, go) if not g]
    return "\n\n".join(blocks)


def site_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """(site, templates) for every site that has a template."""

    @F.arrow_udf("array<bigint>")
    def hashes(html: pa.Array) -> pa.Array:
        return pa.array([template_hashes(x or "") for x in html.to_pylist()], pa.list_(pa.int64()))

    seen = pages.select("site", F.explode(hashes("html")).alias("hash"))
    often = seen.groupBy("site", "hash").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages)
    n_pages = F.max(F.when(F.col("hash").isNull(), F.col("n"))).over(Window.partitionBy("site"))
    found = often.withColumn("n_pages", n_pages).filter((F.col("n") > min_share * F.col("n_pages")) & F.col("hash").isNotNull())
    return found.groupBy("site").agg(F.collect_list("hash").alias("templates"))


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(page_id, url, text) of all pages: the blocks of main text in page order, two line feeds
    apart.  Null or empty html gives an empty text, and html of any length is read whole.  A
    repeated row counts as another page; pages whose URL names no host share one.
    """

    @F.arrow_udf("string")
    def text(html: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(x or "", set(t or ())) for x, t in zip(html.to_pylist(), templates.to_pylist())], pa.string())

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", F.xxhash64(host).alias("site"))
    # Stored first, so that Spark knows their size before it decides whether pages have to move.
    templates = stored(site_templates(pages, min_pages, min_share), "site-templates")
    return pages.join(templates, "site", "left").select("page_id", "url", text("html", "templates").alias("text"))
