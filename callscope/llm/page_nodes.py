"""The block elements of a web page, with what is measured of each."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text stays in the line of what stands around them.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr "
    "math merror mfrac mi mmultiscripts mn mo mover mpadded mroot mrow ms msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements that hold no prose.  They may stand within a line.
HIDDEN = frozenset("annotation annotation-xml button canvas head iframe noscript object option script select style svg template textarea title".split())
#: Elements that leave an open head open.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that end an open one of the same set.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
CONTAINERS = frozenset("ul ol dl table tbody thead tfoot select".split())

#: Parts of class names, ids and roles that speak for or against main text.
MAIN_HINTS = frozenset("article articlebody body blog content entry main news post story text".split())
CLUTTER_HINTS = frozenset(
    "ad ads advert advertisement banner bar breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies disqus dialog "
    "discussion footer form gdpr header login masthead menu meta modal nav navbar navigation navigational newsletter notice pagination pager popup "
    "privacy promo promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "tags teaser toolbar widget".split()
)
MAIN_TAGS = frozenset(("article", "main"))
CLUTTER_TAGS = frozenset("aside dialog footer header menu nav".split())
HEADINGS = frozenset(f"h{i}" for i in range(1, 7))

FEATURES = (
    "text", "link_share", "sentence_density", "subtree_density", "own_share", "parent_share", "page_share", "depth", "place", "siblings",
    "same_tag_siblings", "heading", "paragraph", "list", "main_tag", "clutter_tag", "main_hint", "clutter_hint", "above_main", "above_clutter", "form",
)


class PageNodes(HTMLParser):
    """Parses a page, broken markup included.

    ``parents``, ``tags`` and ``attributes`` describe the block elements, number
    0 being the page; ``pieces`` are the texts in page order, each with its
    element and the number of its line.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.attributes = [-1], ["page"], [{}]
        self.pieces: list[tuple[int, int, str, bool]] = []
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.within = Counter(["page"])  # how many elements of each name are open
        self.hidden = self.line = 0
        cut = html.rfind("<")
        if cut > html.rfind(">") and re.match(r"<(?:[/!?a-zA-Z]|$)", html[cut:]):
            html = html[:cut]  # the page ends within a tag
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.within["head"] and (tag == "body" or self.hidden == 1 and tag not in IN_HEAD):
            self._end("head")  # pages may leave out its end
        if tag == "br" or tag in ("td", "th"):
            self.handle_data(" ")
        if tag in VOID:
            return
        inline = tag in INLINE or tag in HIDDEN or self.hidden > 0
        if not inline and self.within["p"]:
            self._end("p")
        for group in SIBLINGS:
            if tag in group:
                for name, _ in reversed(self.open):
                    if name in CONTAINERS:
                        break
                    if name in group:
                        self._end(name)
                        break
        node = self.open[-1][1]
        if not inline:
            self.parents.append(node)
            self.tags.append(tag)
            self.attributes.append(dict(attrs))
            node = len(self.tags) - 1
            self.line += 1
        self.open.append((tag, node))
        self.within[tag] += 1
        self.hidden += tag in HIDDEN

    def _end(self, tag: str) -> None:
        name = None
        while name != tag:
            name, node = self.open.pop()
            self.within[name] -= 1
            self.hidden -= name in HIDDEN
        if node != self.open[-1][1]:
            self.line += 1

    def handle_endtag(self, tag: str) -> None:
        if tag != "page" and self.within[tag]:
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self._end("head")
        if not self.hidden:
            self.pieces.append((self.open[-1][1], self.line, data, self.within["a"] > 0))


def _hints(attributes: dict) -> tuple[bool, bool]:
    if not attributes:
        return False, False
    words = set(re.findall(r"[a-z]+", " ".join(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", attributes.get(k) or "") for k in ("class", "id", "role")).lower()))
    return bool(words & MAIN_HINTS), bool(words & CLUTTER_HINTS)


def node_features(page: PageNodes) -> np.ndarray:
    """A row of ``FEATURES`` for every block element of the page."""
    count = len(page.tags)
    own, linked, stops = np.zeros(count), np.zeros(count), np.zeros(count)
    for node, _, text, link in page.pieces:
        length = len(text) - text.count(" ")
        own[node] += length
        linked[node] += length * link
        stops[node] += text.count(".") + text.count(",")
    text, nodes = own.copy(), np.ones(count)
    parents = page.parents
    children: list[list[int]] = [[] for _ in parents]
    for node in range(count - 1, 0, -1):  # elements come after their parents
        up = parents[node]
        text[up] += text[node]
        linked[up] += linked[node]
        stops[up] += stops[node]
        nodes[up] += nodes[node]
    for node in range(1, count):
        children[parents[node]].append(node)
    alike = [Counter(page.tags[x] for x in own_children) for own_children in children]
    rows = np.zeros((count, len(FEATURES)))
    depth = np.zeros(count)
    for node in range(count):
        tag, up = page.tags[node], parents[node]
        main, clutter = _hints(page.attributes[node])
        around = children[up] if node else [node]
        above = rows[up] if node else np.zeros(len(FEATURES))
        depth[node] = depth[up] + 1 if node else 0
        length = max(1.0, text[node])
        rows[node] = (
            np.log1p(text[node]), linked[node] / length, 100 * stops[node] / length, np.log1p(text[node] / nodes[node]), own[node] / length,
            text[node] / max(1.0, text[up] if node else length), text[node] / max(1.0, text[0]), depth[node],
            (node - around[0]) / max(1, around[-1] - around[0]), len(around), alike[up][tag] if node else 1,
            tag in HEADINGS, tag == "p", tag in ("ul", "ol", "li"), tag in MAIN_TAGS, tag in CLUTTER_TAGS, main, clutter,
            above[14] or above[16] or above[18], above[15] or above[17] or above[19], tag == "form",
        )
    return rows
