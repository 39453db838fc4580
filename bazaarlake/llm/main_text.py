"""The main text of web pages, found by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to its
ancestors, halved at each step up. An element's score is discounted by the share of
its text that sits in links. The best container wins, widened to the article or main
element around it, and its siblings are kept if they score well too. Where no such element
bounds the text, siblings made of headings, paragraphs or lists also stay unless much of
them is links, however short they are. Menus, headers,
footers, sidebars, notices, adverts, forms, scripts and reader comments are left out
by element, role and class name, wherever they stand. A role or class name alone does
not count against an element that holds the page's article or most of its text, such as
a wrapper named for the sidebar it does without. Within the article, a name that has only
one such word among others ("notice-period") needs links as a second sign.

Defined results: a NULL or empty page, and a page without any text, has an empty
text; broken and cut-off markup is read as far as it goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that stand for a block of their own; all others run on within a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PARAGRAPHS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the main text.
LEFT_OUT = frozenset(
    "applet aside audio button canvas datalist dialog embed footer form head iframe input map menu nav noscript object"
    " script select style svg template textarea title video".split()
)
#: Words in class, id and role that mark page furniture and reader comments.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted"
    " recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that mark reader comments, which may be longer than the article.
COMMENTS = frozenset("comment comments disqus replies respond".split())
#: Words that say what shape an element has, not what it holds.
SHAPES = frozenset("area bar block body box button buttons container content form group inner item items links list panel section slot unit wrap wrapper".split())
WHOLE = ("article", "main")
WORDS = re.compile("[a-z0-9]+")
ODD_SECTION = re.compile(r"<!\[(?!CDATA\[)")
#: A tag that the end of a cut-off page leaves open.
CUT_TAG = re.compile(r"<(?:[/!?]?[A-Za-z][^<>]*|[/!?])?\Z")
POINTS_UP = 4
SIBLING_SHARE = 0.2
#: Share of links from which a sibling's paragraphs are not taken for text.
LINKED_SHARE = 0.25
#: How many times the rest of the page an element named as furniture must hold to count beside an article.
BESIDE_ARTICLE = 4


class _Node:
    __slots__ = ("tag", "parent", "out", "named", "certain", "in_link", "held", "clear", "size", "links", "leads", "points", "chars", "linked", "prose", "kept")

    def __init__(self, tag: str, parent: _Node | None, out: bool, named: frozenset[str] = frozenset()):
        self.tag, self.parent, self.out, self.named = tag, parent, out, named
        #: Points of all text within, and of the text that stands in no named element further in.
        self.held, self.clear, self.leads = 0.0, 0.0, False
        #: Whether a name says nothing but furniture, and the characters of all text within and of its links.
        self.certain, self.size, self.links = False, 0, 0
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.points, self.chars, self.linked, self.prose, self.kept = 0.0, 0, 0, False, False


class _Page(HTMLParser):
    """Blocks of text in page order, each with the block element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = _Node("html", None, False)
        self.nodes, self.open, self.blocks = [root], [root], []
        self.line: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            holder = next(n for n in reversed(self.open) if n.tag in BLOCKS or n.named)
            self.blocks.append((holder, text, min(self.linked, len(text))))
        self.line, self.linked = [], 0

    def close_to(self, depth: int) -> None:
        if any(n.tag in BLOCKS or n.named for n in self.open[depth:]):
            self.flush()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            ends = ("p", tag) if tag in ("li", "dt", "dd", "tr", "td", "th") else ("p",)
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in ends:
                    self.close_to(depth)
                    break
                if self.open[depth].tag in BLOCKS:
                    break
        elif tag == "br":
            self.line.append(" ")
        if tag in VOID:
            return
        parent = self.open[-1]
        out = parent.out or tag in LEFT_OUT
        if not out and tag == "header":
            out = not any(n.tag in WHOLE for n in self.open)
        words, certain = frozenset(), False
        if not out and tag not in ("html", "body", "main"):
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
            words = FURNITURE.intersection(WORDS.findall(named)) if named else words
            if tag == "article" and words.isdisjoint(("comment", "comments", "replies")):
                words = frozenset()
            certain = any(FURNITURE & set(parts) and set(parts) <= FURNITURE | SHAPES for parts in map(WORDS.findall, named.split())) if words else False
            out = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        if words or (out and not parent.out):
            self.flush()
        self.nodes.append(node := _Node(tag, parent, out, words))
        node.certain = certain
        self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close_to(depth)
                break
            if tag not in BLOCKS and self.open[depth].tag in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].out:
            self.line.append(data)
            if self.open[-1].in_link:
                self.linked += len(data)


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _leave_out_furniture(page: _Page) -> None:
    """Drops the text of elements named as furniture, but for those that hold the article or most of the page."""
    if not any(n.named for n in page.nodes):
        return
    for holder, text, linked in page.blocks:
        holder.held += _points(text)
        holder.clear = holder.held
        holder.size += len(text)
        holder.links += linked
    for node in reversed(page.nodes[1:]):
        node.parent.held += node.held
        node.parent.size += node.size
        node.parent.links += node.links
        node.parent.clear += 0 if node.named else node.clear
    inner: set[_Node] = set()
    for tag in WHOLE:
        lead = max((n for n in page.nodes if n.tag == tag and n.held and not n.named), key=lambda n: n.held, default=None)
        inner |= {lead} - {None}
        while lead:
            lead.leads, lead = True, lead.parent
    root, led = page.nodes[0], bool(inner)
    clear = root.clear
    for node in page.nodes[1:]:
        node.out = node.out or node.parent.out
        if node.parent in inner:
            inner.add(node)
        if node.named and not node.out:
            beside = led and not node.leads and node not in inner
            most = node.held > (BESIDE_ARTICLE if beside else 1) * (root.held - node.held)
            passage = node in inner and not node.certain and node.links < LINKED_SHARE * node.size
            stands = most and (node.leads or not clear) if node.named & COMMENTS else most or node.leads or passage
            node.out = not stands
            clear += node.clear if stands else 0
    page.blocks = [block for block in page.blocks if not block[0].out]


def _worth(node: _Node) -> float:
    return node.points * (1 - node.linked / node.chars) if node.chars else 0.0


def main_text(html: str | None) -> str:
    """The page's main text: one line per block, white space within a block as one space."""
    if not html:
        return ""
    page = _Page()
    page.feed(ODD_SECTION.sub("<!", CUT_TAG.sub("", html)))
    page.close()
    page.flush()
    _leave_out_furniture(page)
    for holder, text, linked in page.blocks:
        holder.chars += len(text)
        holder.linked += linked
        holder.prose = holder.tag in PARAGRAPHS
        node, points = holder, _points(text)
        if holder.tag in PARAGRAPHS and holder.parent:
            node = holder.parent
        for _ in range(POINTS_UP):
            node.points += points
            node, points = node.parent, points / 2
            if node is None:
                break
    for node in reversed(page.nodes[1:]):
        node.parent.chars += node.chars
        node.parent.linked += node.linked
        node.parent.prose |= node.prose
    best = max(page.nodes, key=_worth)
    around, whole = best, best
    while around := around.parent:
        if around.tag in WHOLE:
            whole = around
    best, least = whole, SIBLING_SHARE * _worth(best)
    bounded = best.tag in WHOLE
    while not bounded and best.parent and best.parent.chars == best.chars:
        best = best.parent
    for node in page.nodes:
        sibling = node.parent is best.parent and node.tag in BLOCKS
        sibling = sibling and (_worth(node) > least or (not bounded and node.prose and node.linked < LINKED_SHARE * node.chars))
        node.kept = node is best or sibling or (node.parent is not None and node.parent.kept)
    return "\n".join(text for holder, text, _ in page.blocks if holder.kept)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Every row with its page's main text in `into`; a column of that name is replaced. Nothing is shuffled."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return pages.withColumn(into, extracted(F.col(html)))
