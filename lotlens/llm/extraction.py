"""Main text of web pages by tag-path ratios.

Every text node of a page has a path of tags from the root to it.  Boilerplate and content seldom
share a path, so text length and punctuation are summed by path, and each path's text per node times its
punctuation is its weight.  Weights are smoothed over neighbouring nodes and fused with the share of text that is
no link.  The paths above a threshold select the content nodes, and the smallest element around most of their text
is the core.  The article is the article or main element that the core is in, or else the smallest element around the core,
all content nodes and the title.  All its text but that of elements which never hold content is the result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content of their own, and elements whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math".split())
#: Elements that never belong to the main text.
OUTSIDE = frozenset("head nav header footer aside button select dialog menu object".split()) | RAW
#: Elements whose class, id and role say nothing against their text.
WHOLE = frozenset("html body main article".split())
#: Words in class, id and role values of elements that, like forms, do not belong to the main text unless they surround it.
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo promoted related replies respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Elements within a line of text; all others part blocks.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening tag of the same kind closes.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
#: Elements that are a part of an article, never all of it.
PARTS = INLINE | SIBLINGS | frozenset("ul ol dl table thead tbody tfoot pre blockquote section figure figcaption details h1 h2 h3 h4 h5 h6".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS_IN_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Share of the page's text before an element that makes it a part after the article, not one around it.
BEFORE = 0.1
#: Share of the mean path weight that a content path reaches.
THRESHOLD = 0.5
#: Share of the selected text that the core element holds.
COVER = 0.8

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|([^<]+|<)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、؟]")


class Element:
    """An element with what its own tag and those around it say."""

    __slots__ = ("tag", "parent", "path", "linked", "headed", "titled", "in_article", "in_main", "outside", "doubtful", "depth")

    def __init__(self, tag: str, attributes: str, parent: Element | None, paths: dict[tuple, int]):
        names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
        self.tag, self.parent = tag, parent
        #: Number of the path of tags and names from the root to here, the same for all elements that share it.
        self.path = paths.setdefault((parent.path if parent else -1, tag, names), len(paths))
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.headed = tag in HEADINGS or bool(parent and parent.headed)
        self.titled = tag == "h1" or bool(parent and parent.titled)
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.in_main = tag in ("article", "main") or bool(parent and parent.in_main)
        own = tag in OUTSIDE
        doubtful = tag == "form" or bool(names) and tag not in WHOLE and not OUTSIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))
        # A header within an article holds its title, not the site's.
        if tag == "header" and parent and parent.in_article:
            own = doubtful = False
        self.outside = own or bool(parent and parent.outside)
        #: The nearest element, from this one up, that is outside unless it surrounds the main text.
        self.doubtful: Element | None = self if doubtful else parent and parent.doubtful
        self.depth = parent.depth + 1 if parent else 0


def totals_held(elements: list[Element], values: list[int]) -> dict[Element, int]:
    """For every element around some nodes: the sum of the nodes' values in it.  Each element passes its sum up once."""
    held: dict[Element, int] = {}
    for node, value in zip(elements, values, strict=True):
        held[node] = held.get(node, 0) + value
        while node.parent and node.parent not in held:
            node = node.parent
            held[node] = 0
    for node in sorted(held, key=lambda e: -e.depth):
        if node.parent:
            held[node.parent] += held[node]
    return held


def text_nodes(page: str) -> tuple[list[str], list[Element], list[int]]:
    """Texts of a page with their elements, and the number of the block that each is in."""
    texts, elements, blocks = [], [], []
    paths: dict[tuple, int] = {}
    here, block, at = Element("", "", None, paths), 0, 0
    last = page.rfind(">")
    open_tags = {"": 1}
    while at < len(page):
        if at > last:  # no tag ends behind here: what is left is text, up to an unfinished comment
            texts.append(html.unescape(page[at:].partition("<!--")[0]))
            elements.append(here)
            blocks.append(block)
            break
        match = _TOKEN.match(page, at)
        at = match.end()
        closing, tag, attributes, text = match.groups()
        if text is not None:
            texts.append(html.unescape(text))
            elements.append(here)
            blocks.append(block)
        elif tag is not None:
            tag = tag.lower()
            block += tag not in INLINE
            if closing:
                if open_tags.get(tag):  # else it ends nothing
                    while here.tag != tag:
                        open_tags[here.tag] -= 1
                        here = here.parent
                    open_tags[tag] -= 1
                    here = here.parent
                continue
            if tag in SIBLINGS or tag in BLOCKS_IN_P:
                node = here
                while node.parent and (node.tag in INLINE or node.tag in ("p", tag) and node.tag in SIBLINGS):
                    if node.tag in SIBLINGS and (node.tag == tag or tag in BLOCKS_IN_P):
                        while here is not node.parent:
                            open_tags[here.tag] -= 1
                            here = here.parent
                        break
                    node = node.parent
            if tag in VOID or attributes.endswith("/") and tag not in INLINE and tag not in BLOCKS_IN_P:
                continue
            if tag in RAW:  # skip to the end tag; without one, the rest of the page
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            here = Element(tag, attributes, here, paths)
            open_tags[tag] = open_tags.get(tag, 0) + 1
    return texts, elements, blocks


def _inside(texts: list[str], elements: list[Element]) -> list[int]:
    """Nodes that are not outside the main text by their elements.

    A form or an element with a telling name that holds most of the page's text surrounds the main text, unless
    other text comes before it, as an article does before its comments, or an article element stands beside it.
    Links do not count as text here, nor do headings before it.
    """
    sizes = [0 if e.outside or e.linked else len(t.strip()) for t, e in zip(texts, elements, strict=True)]
    total = sum(sizes)
    held: dict[Element, list[int]] = {}  # size and first node
    for k, (size, element) in enumerate(zip(sizes, elements, strict=True)):
        node = element.doubtful if size else None
        while node:
            held.setdefault(node, [0, k])[0] += size
            node = node.parent and node.parent.doubtful
    around: set[Element | None] = {None}

    def is_inside(element: Element) -> bool:
        node = element.doubtful
        while node in around and node:
            node = node.parent and node.parent.doubtful
        return not element.outside and node is None

    for node, (size, first) in sorted(held.items(), key=lambda x: x[0].depth):
        if 2 * size > total:  # such elements lie within each other
            before = sum(n for n, e in zip(sizes[:first], elements, strict=False) if n and not e.headed and is_inside(e))
            beside = not node.in_main and any(n and e.in_main and is_inside(e) for n, e in zip(sizes, elements, strict=True))
            if beside or before >= BEFORE * total:
                break
            around.add(node)
    return [k for k, e in enumerate(elements) if is_inside(e)]


def _content_nodes(texts: list[str], elements: list[Element]) -> np.ndarray:
    """Select nodes by the smoothed and fused weights of their tag paths."""
    paths, path = np.unique([e.path for e in elements], return_inverse=True)
    length = np.array([len(t.strip()) for t in texts], float)
    marks = np.array([len(_PUNCTUATION.findall(t)) for t in texts], float)
    linked = np.array([n if e.linked else 0 for n, e in zip(length, elements, strict=True)])
    nodes, chars, points, links = (np.bincount(path, x, len(paths)) for x in (length > 0, length, marks, linked))
    nodes, chars = np.maximum(nodes, 1), np.maximum(chars, 1e-9)
    weight = np.sqrt(chars / nodes * (1 + points / nodes))[path]
    padded = np.pad(weight, 1, mode="edge")
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    fused = smooth * (1 - links / chars)[path]
    # A path is taken as a whole, by its mean over the page.
    mean = np.bincount(path, fused * length, len(paths)) / np.bincount(path, length, len(paths)).clip(1e-9)
    return (mean >= THRESHOLD * np.average(fused, weights=length))[path] & (length > 0)


def _under(element: Element, elements: list[Element]) -> list[bool]:
    """Which of some elements are the given one or in it."""
    known: dict[Element | None, bool] = {None: False, element: True}
    for node in elements:
        way = []
        while node not in known:
            way.append(node)
            node = node.parent
        known.update(dict.fromkeys(way, known[node]))
    return [known[node] for node in elements]


def _article(core: Element, content: list[Element]) -> Element:
    """The outermost article element around the core, else the main element, else the smallest element around all content."""
    around = [core]
    while around[-1].parent:
        around.append(around[-1].parent)
    for tag in ("article", "main"):
        if named := [e for e in around if e.tag == tag]:
            return named[-1]
    held = totals_held(content, [1] * len(content))
    return next(e for e in around if held.get(e) == len(content))


def main_text(page: str | None) -> str:
    """The article of a page: blocks in page order, with one space between them and for any white space in them."""
    texts, elements, blocks = text_nodes(page or "")
    inside = _inside(texts, elements)
    texts, elements, blocks = ([x[k] for k in inside] for x in (texts, elements, blocks))
    if not any(t.strip() for t in texts):
        return ""
    content = np.flatnonzero(_content_nodes(texts, elements))
    chosen = [len(texts[k].strip()) for k in content]
    held, least = totals_held([elements[k] for k in content], chosen), COVER * sum(chosen)
    core = max((x for x in held.items() if x[1] >= least), key=lambda x: (x[0].depth, x[1]))[0]
    while core.tag in INLINE or core.tag in SIBLINGS:  # a lone paragraph's neighbours belong to it
        core = core.parent
    part = core
    while core.tag in PARTS:
        core = core.parent
    article = _article(core, [elements[k] for k in content] + [e for t, e in zip(texts, elements, strict=True) if e.titled and t.strip()])
    # Without an article element, menus without a telling name are blocks around the core that are mostly links.
    sizes, links = Counter(), Counter()
    if core.tag in ("body", "html", ""):
        core = part
    if article is not core and article.tag not in ("article", "main"):
        for text, node, block in zip(texts, elements, blocks, strict=True):
            sizes[block] += len(text.strip())
            links[block] += len(text.strip()) if node.linked else 0
    parts: list[str] = []
    last = None
    for text, block, in_core, in_article in zip(texts, blocks, _under(core, elements), _under(article, elements), strict=True):
        if 2 * links[block] > sizes[block] and not in_core:
            continue
        if in_article:
            parts += [text] if block == last else [" ", text]
            last = block
    return " ".join("".join(parts).split())


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, from its whole HTML.

    Returns per row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).  The text
    is empty for null or empty HTML and for pages without text outside navigation and the like.  Broken
    markup is read as far as it goes.  Other columns of ``pages`` are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(extract, f"page_id {rows.dtypes[0][1]}, url {rows.dtypes[1][1]}, text string, n_chars long")
