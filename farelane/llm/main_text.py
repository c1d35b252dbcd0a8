"""The main text of web pages, found by composite text density."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.common import packed, unpacked

BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot"
    " th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold text of an article.
FURNITURE = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg"
    " template textarea title".split())
#: Names in an element's class, id or role that mark it as not part of an article.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disclaimer discussion disqus footer masthead menu modal"
    " nav navbar navigation newsletter notice notices notification popup promo promoted promotion related"
    " replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that such a name may also have: ``site-footer``, ``related-posts``.
PLACES = frozenset(
    "area articles bar block bottom box btn button buttons column container content div global group head header"
    " icons inner item items left link links list main mobile module outer page panel post posts primary right row"
    " secondary section side site slot stories story text title top unit wrap wrapper".split())
#: Parts whose texts can be marked up as articles of their own.
REMARKS = frozenset("comment comments disqus replies reply respond".split())
#: Parts that can be longer than a short article.
INSERTS = REMARKS | frozenset(
    "ad ads advert advertisement adverts advertising consent cookie cookies".split())
#: Names that a section's id can also have from its title.
TITLES = frozenset(
    "advertising alert alerts consent cookies disclaimer discussion navigation notice notices notification"
    " promotion related share sharing social".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Blocks that are judged as a whole, not part by part.
LISTS = frozenset(("dl", "ol", "table", "ul"))
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Start tags that end an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table body html article section div td th".split())


class Node:
    """An element, with what the density of its subtree is computed from."""

    __slots__ = ("tag", "parent", "children", "out", "names", "plain", "chars", "tags", "link_chars", "link_tags", "blocks",
                 "density", "sum")

    def __init__(self, tag: str, parent: Node | None, out: bool) -> None:
        self.tag, self.parent, self.out = tag, parent, out
        self.children: list[Node | str] = []
        self.names: set[str] = set()
        self.plain = 0
        self.chars = self.tags = self.link_chars = self.link_tags = self.blocks = 0
        self.density = self.sum = 0.0


def furniture_names(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words of the names by which an element is furniture.

    A name counts as a whole: ``sidebar`` and ``sidebar-left`` do, but neither
    ``has-sidebar`` nor ``share-prices``.
    """
    found: set[str] = set()
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            for name in value.split():
                words = {word.lower() for word in NAME.findall(name)}
                if words & FURNITURE_NAMES and words <= FURNITURE_NAMES | PLACES:
                    if not (tag == "section" and key == "id" and len(words) == 1 and words <= TITLES):
                        found |= words & FURNITURE_NAMES
    return found


class Tree(HTMLParser):
    """Builds the element tree; references come decoded."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.nodes = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and not self.at.out:
            return
        if tag in BLOCKS:
            self.leave({"p"}, SCOPES)
        if tag in ENDS:
            self.leave(ENDS[tag], SCOPES - ENDS[tag])
        out = self.at.out or tag in FURNITURE or (tag == "header" and not self.inside("article", "main"))
        if not out and tag in ("article", "main"):
            out = any("comment" in (value or "").lower() for key, value in attrs if key in ("class", "id"))
        node = Node(tag, self.at, out)
        if attrs and not out and tag not in HEADINGS and tag not in ("article", "main"):
            names = furniture_names(tag, attrs)
            if names and not self.inside(*HEADINGS):
                node.names = names
        self.at.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self.leave({tag}, frozenset() if tag in BLOCKS or tag in FURNITURE else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def inside(self, *tags: str) -> bool:
        node = self.at
        while node and node.tag not in tags:
            node = node.parent
        return node is not None

    def leave(self, tags: set[str], scopes: frozenset[str]) -> None:
        """Close the nearest open element of these tags, unless a scope is nearer."""
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in scopes:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent


def leave_out_named(nodes: list[Node]) -> None:
    """Mark elements with names of furniture, and all they hold, as out.

    A layout can have such a name too, so an element stays if it holds most of
    the page's text, or an ``article`` longer than all text outside named
    elements.  Links don't count as text here.
    """
    if not any(node.names for node in nodes):
        return
    for node in reversed(nodes):
        if not node.out:
            node.plain += sum(len(x.strip()) for x in node.children if isinstance(x, str))
            if node.tag == "a":
                node.plain = 0
            if node.parent:
                node.parent.plain += node.plain
    page = rest = nodes[0].plain
    named: set[Node] = set()
    for node in nodes:
        if node.parent in named:
            named.add(node)
        elif node.names:
            named.add(node)
            rest -= node.plain
    holders: set[Node] = set()
    for node in nodes:
        if node.tag in ("article", "main") and not node.out and node.plain > rest:
            up = node.parent
            while up and up not in holders:
                holders.add(up)
                up = up.parent
    for node in nodes:
        if node.names:
            layout = (node in holders and not node.names & REMARKS
                      or 2 * node.plain > page and not node.names & INSERTS)
            node.out = node.out or not layout
        node.out = node.out or node.parent is not None and node.parent.out


def measure(nodes: list[Node]) -> None:
    """Text density of every element, and the sum over its children.

    A subtree's characters per tag are weighed down by the share of its text
    that stands in links, relative to the whole page.
    """
    for node in reversed(nodes):
        if node.out:
            continue
        node.chars += sum(len(x.strip()) for x in node.children if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
            up.blocks += node.blocks + (node.tag in BLOCKS)
    page = nodes[0]
    ratio = page.link_chars / max(1, page.chars)
    for node in nodes:
        if not node.out and node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = log(node.chars / plain * node.link_chars + ratio * node.chars + e)
            weight = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * log(max(weight, 1.0) + 1e-9, max(base, 1.01))
    for node in nodes:
        if node.parent and not node.out:
            node.parent.sum += node.density


def only_links(node: Node) -> bool:
    """Whether a block's text is mostly links; a block that holds others is left
    to be judged by them, unless it is a list."""
    return (node.tag in BLOCKS and node.tag not in HEADINGS and (node.tag in LISTS or not node.blocks)
            and 2 * node.link_chars > node.chars)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one on a line; empty if there is none.

    Of all elements, the one whose children have the greatest sum of densities
    is the article's core.  If an ``article`` or ``main`` element holds it, that
    is the article.  If not, the article may go on anywhere around the core, in
    paragraphs and sections of any length: all of the page counts but its
    furniture and, outside the core, blocks that are mostly links.
    """
    if not html:
        return ""
    tree = Tree()
    tree.feed(html)
    tree.close()
    leave_out_named(tree.nodes)
    measure(tree.nodes)
    core = max((node for node in tree.nodes if not node.out), key=lambda node: node.sum)
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    article = next((node for node in path if node.tag in ("article", "main")), None)
    judged: set[Node] = set()
    if not article:
        way = set(path)
        for node in tree.nodes:
            if node not in way and (node.parent in judged or node.parent in way and node.parent is not core):
                judged.add(node)
    blocks: list[str] = []
    words: list[str] = []

    def close() -> None:
        if text := " ".join("".join(words).split()):
            blocks.append(text)
        words.clear()

    stack: list[Node | str | None] = [article or path[-1]]
    while stack:
        item = stack.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            words.append(item)
        elif not item.out:
            if item in judged and only_links(item):
                close()
                continue
            if item.tag == "br":
                words.append(" ")
            if item.tag in BLOCKS:
                close()
                stack.append(None)
            stack += reversed(item.children)
    close()
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Every input row with ``text``, the main text of its page.

    White space inside a block becomes one blank.  Null and empty pages, and
    pages without an article, have an empty text.  An input column named
    ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(pages_: pd.Series) -> pd.Series:
        return pd.Series([main_text(html) for html in pages_], dtype=object)

    return unpacked(packed(pages, html=html_col), {"text": extract("html")})
