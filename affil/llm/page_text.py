"""The main text of web pages, found by the density of text in their markup.

Every element gets its composite text density: characters per tag, raised where few of
them stand in links and lowered where many do.  The element whose children have the
greatest sum of densities is the core of the article.  The least density on the path from it
up to the body is the threshold that the parts beside this path must reach to belong to the
article too.  Where a page has a single article or main element, the search stays inside it.

Parts that are never article text, by their element, role or class (menus, page headers,
footers, sidebars, notices, adverts, forms, reader comments), are left out, but
their characters and links count towards the densities of what surrounds them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quoted value only starts after an equals sign; a tag that the page's end cuts off has no text.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|</[^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(
    r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup, up to their own end tag.
RAW = set("script style title textarea noscript iframe xmp noembed noframes".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
# What a start tag closes, if open, and the elements that shield it.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "option": ({"option"}, {"select"})}
_SHIELDS = set("td th table button caption object body html".split())

NEVER_TEXT = RAW | set("head nav footer aside form menu dialog template svg math object button select audio video canvas "
                       "datalist".split())
NOT_ARTICLE_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar "
                        "toolbar".split())
# Words in class names and ids of parts that are no article text.
NOT_ARTICLE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright discussion disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "overlay pager pagination popup promo promotion recommended related replies search share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription toolbar widget".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def _words(names: str) -> set[str]:
    """The words of class names: "sideBar" has side, bar and sidebar."""
    return {w.lower() for w in _WORDS.findall(names) + re.findall("[A-Za-z]+", names)}


class _Element:
    __slots__ = ("tag", "parent", "content", "left_out", "hints", "chars", "tags", "link_chars", "link_tags", "density",
                 "sum", "marks_article", "article")

    def __init__(self, tag: str, parent: _Element | None, attributes: str = ""):
        self.tag, self.parent, self.content, self.hints = tag, parent, [], False
        self.left_out = tag in NEVER_TEXT
        self.marks_article = tag in ("h1", "main")
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0
        # The outermost article element around this one.
        self.article = parent and parent.article or (self if tag == "article" else None)
        if attributes and not self.left_out:
            found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
            self.hints = not NOT_ARTICLE_WORDS.isdisjoint(_words(f"{found.get('class', '')} {found.get('id', '')}"))
            self.left_out = ("hidden" in found or found.get("aria-hidden", "").lower() == "true"
                             or re.search(r"display\s*:\s*none", found.get("style", ""), re.I) is not None
                             or found.get("role", "").lower() in NOT_ARTICLE_ROLES)
            self.marks_article |= found.get("role", "").lower() == "main"


def parse(html: str) -> list[_Element]:
    """All elements in page order, the body first.  Missing end tags are implied, stray ones ignored."""
    stack = [_Element("body", None)]
    elements, is_open, at = stack[:], Counter(), 0

    def close(names: set, shields: set) -> None:
        """End the innermost open element of ``names`` that no shield holds, with all inside it."""
        if not any(is_open[n] for n in names):
            return
        i = len(stack) - 1
        while stack[i].tag not in names:
            if stack[i].tag in shields or not i:
                return
            i -= 1
        for element in stack[i:]:
            is_open[element.tag] -= 1
        del stack[i:]

    while found := _MARKUP.search(html, at):
        if found.start() > at:
            stack[-1].content.append(unescape(html[at:found.start()]))
        at = found.end()
        ends, tag, attributes = found.groups()
        tag = (tag or "html").lower()
        if tag in ("html", "body"):
            continue
        if ends:
            # The end of an inline element does not end the blocks in it.
            if tag not in INLINE or stack[-1].tag in INLINE:
                close({tag}, _SHIELDS if tag in INLINE else set())
            continue
        if tag in _CLOSES:
            close(*_CLOSES[tag])
        elif tag not in INLINE | VOID | RAW or tag == "hr":
            close({"p"}, _SHIELDS)
        child = _Element(tag, stack[-1], attributes)
        stack[-1].content.append(child)
        elements.append(child)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
        elif tag not in VOID:
            stack.append(child)
            is_open[tag] += 1
    if at < len(html):
        stack[-1].content.append(unescape(html[at:]))
    return elements


def _weigh(elements: list[_Element]) -> None:
    """Sizes and densities of all elements, and which of them are no part of an article."""
    for node in reversed(elements):
        node.chars += sum(len("".join(part.split())) for part in node.content if isinstance(part, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if up := node.parent:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
            up.marks_article |= node.marks_article or node.tag == "article" and not node.hints
    share = elements[0].link_chars / max(elements[0].chars, 1)
    for node in elements:
        # A class that describes a whole page, such as "with-sidebar", says nothing of the article in it.
        node.left_out |= (node.parent is not None and node.parent.left_out or node.hints and not node.marks_article
                          or node.tag == "header" and node.article is None)
        if not node.chars or node.left_out:
            continue
        tags, links = max(node.tags, 1), max(node.link_chars, 1)
        node.density = node.chars / tags
        base = node.chars * node.link_chars / max(node.chars - node.link_chars, 1) + share * node.chars
        if base:
            node.density *= log(max(node.chars / links * tags / max(node.link_tags, 1), 1)) / log(log(base + e))
        if node.parent:
            node.parent.sum += node.density


def article_parts(elements: list[_Element]) -> list[_Element]:
    """The elements that make up the article, in page order."""
    _weigh(elements)
    shown = [n for n in elements if not n.left_out and n.chars]
    for tag in ("article", "main"):
        named = [n for n in shown if n.tag == tag and (tag == "main" or n.article is n)]
        if len(named) == 1:
            shown = _within(named[0], shown)
            break
    core = max(shown, key=lambda n: n.sum or n.density, default=None)
    if core is None or core.article:
        # An article element is never taken in part.
        return [core.article] if core else []
    path = [core]
    while path[-1] is not shown[0]:
        path.append(path[-1].parent)
    threshold, above = min(n.density for n in path), set(path[1:])
    return [n for n in shown if n is core or n.parent in above and n not in above and n.density >= threshold]


def _within(top: _Element, elements: list[_Element]) -> list[_Element]:
    """``top`` and those of ``elements`` (in page order) that it holds."""
    inside = {top}
    for n in elements:
        if n.parent in inside:
            inside.add(n)
    return [n for n in elements if n in inside]


def _is_menu(node: _Element) -> bool:
    """Whether an element holds three links or more and nothing else."""
    return node.link_tags >= 3 and node.link_chars == node.chars and node.tag != "a"


def _blocks(top: _Element) -> Iterator[str]:
    """The text of each block below ``top``, with its white space as it is."""
    parts: list[str] = []
    todo: list = [(top, False)]
    while todo:
        item, headings_only = todo.pop()
        if item is None:
            yield "".join(parts)
            parts = []
        elif isinstance(item, str):
            if not headings_only:
                parts.append(item)
        elif item.tag == "br":
            parts.append(" ")
        elif not (item.left_out or _is_menu(item) or item.tag == "article" and item is not top):
            # The header of an article holds its title, and lines about it that are no text of it.
            headings_only = (headings_only or item.tag == "header") and item.tag not in _HEADINGS
            edge = [] if item.tag in INLINE else [(None, False)]
            todo += edge + [(c, headings_only) for c in reversed(item.content)] + edge
    yield "".join(parts)


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, each run of white space one space."""
    if not html:
        return ""
    lines = (" ".join(block.split()) for part in article_parts(parse(html)) for block in _blocks(part))
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with its column ``html`` replaced by ``text``, the article's text, and
    ``n_chars``, its length in code points.

    Pages that are null, empty or without an article have an empty text.  Repeated rows are
    treated each; other columns stay as they are, but for older ones named ``text`` or
    ``n_chars``.  Each page is one value in a worker's memory, whatever its length.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                texts = [main_text(page.as_py()) for page in part.column(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [*kept, "text", "n_chars"])

    source = pages.select(*kept, F.col(html).alias("_html"))
    schema = pages.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return source.mapInArrow(run, schema)


def page_texts(spark, base_dir: str) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page in the ``pages`` table."""
    return extract_pages(spark.read.parquet(f"{base_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
