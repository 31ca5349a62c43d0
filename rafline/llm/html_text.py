"""Main text of web pages, by a graphical model over the tree of each page.

Every block element is a node that is main text or not. A node's own evidence (its tag, the words of
its class, id and role, the length of its text and the share of links in it) and the label of
its parent decide together: sum-product messages pass up the tree and down again and give
each node's exact marginal. The weights maximise the likelihood of the labelled
pages in ``example_pages``, with gradients from the same messages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.llm.example_pages import example_pages

UNSEEN = frozenset("title script style noscript noframes template svg iframe object canvas audio video annotation annotation-xml".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img input"
    " math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle msub msup msubsup munder mover munderover mfenced mtable mtr mtd".split()
)
EMPTY = frozenset("area base basefont bgsound col embed hr link meta param source track".split())
#: What a head may hold; any other element ends it, as pages may leave out its end tag.
IN_HEAD = frozenset("head title base basefont bgsound link meta script style noscript noframes template".split())
#: Elements that end an open one of the same kind, and those that close at its container.
REPEATED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
INSIDE_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 pre".split())
HOLDERS = frozenset("ul ol dl table article section main aside div td th body blockquote form".split())
#: Elements that may begin a region of another kind than the one around them.
REGIONS = frozenset("#page html body article section main aside nav header footer div form td button select".split())
#: Whole parts of names, as "foot" is no part of "football"; many come with a word for a box or a list.
BESIDE = re.compile(
    r"(?<![a-z])(?:ads?|advert(?:s|ising|isements?)?|aside|banner|bread(?:crumbs?)?|comments?|consent|cookies?|copyright|disqus|foot(?:er|notes?)?|gdpr|head(?:er)?|legal|login|menu|meta|modal|nav(?:igation)?"
    r"|newsletter|notices?|notif(?:ications?)?|alert|pag(?:er|ination)|popup|promo(?:tions?|ted)?|recommend(?:ed|ations?)?|related|reply|replies|respond|search|shar(?:e|ing)|side|signup|social"
    r"|sponsor(?:s|ed)?|subscri(?:be|ption)|tags?|tool|widgets?)(?:area|bar|block|box|container|form|links?|list|menu|section|wrap(?:per)?)?(?![a-z])"
)
MAIN = re.compile(r"(?:^|[^a-z])(?:article|body|content|entry|main|post|story|text)(?![a-z])")


class Node:
    __slots__ = ("tag", "parent", "names", "mark", "own", "links", "chars", "link_chars", "direct", "title")

    def __init__(self, tag: str, parent: int, names: str, mark: int):
        self.tag, self.parent, self.names, self.mark = tag, parent, names, mark
        self.own = self.links = self.chars = self.link_chars = self.direct = 0
        self.title = tag == "h1"

    @property
    def plain(self) -> bool:
        """Text elements without a name, such as paragraphs, which go by the element around them."""
        return self.tag not in REGIONS and not self.names


class Page(HTMLParser):
    """Block elements in page order, and the text between their borders."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", 0, "", 0)]
        self.blocks: list[tuple[int, str]] = []
        self.open, self.text, self.unseen, self.link, self.head = [0], [], "", 0, False
        #: How many elements of each tag are open, outside and inside an unseen one.
        self.counts, self.inside = Counter(), Counter()
        self.feed(html)
        self.close()
        self._end_block()
        for node in reversed(self.nodes):
            node.chars, node.link_chars = node.chars + node.own, node.link_chars + node.links
            if node is not self.nodes[0]:
                above = self.nodes[node.parent]
                above.direct += node.chars if node.plain else 0
                above.chars, above.link_chars, above.title = above.chars + node.chars, above.link_chars + node.link_chars, above.title or node.title

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1], text))
            node = self.nodes[self.open[-1]]
            node.own += len(text)
        self.text = []

    def _leave(self, depth: int) -> None:
        self.counts.subtract(self.nodes[n].tag for n in self.open[depth:])
        del self.open[depth:]

    def _close(self, tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        if not any(self.counts[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[depth]].tag
            if tag in tags:
                self._leave(depth)
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            self.inside[tag] += 1
            return
        self.head = tag == "head" or self.head and tag in IN_HEAD
        if tag in INLINE:
            self.link += tag == "a" and self.link == 0
            if tag == "br":
                self.text.append(" ")
            return
        self._end_block()
        self.link = 0
        if tag in EMPTY or tag == "head":
            return
        if tag in UNSEEN:
            self.unseen, self.inside = tag, Counter()
            return
        if tag in REPEATED:
            self._close(REPEATED[tag], HOLDERS - REPEATED[tag])
        elif self.nodes[self.open[-1]].tag in INSIDE_TEXT:
            self._leave(len(self.open) - 1)
        names, mark = "", self.nodes[self.open[-1]].mark
        for name, value in attrs:
            if name in ("class", "id", "role"):
                names += f" {value or ''}"
            elif name == "data-main":
                mark = int(value == "1")
        self.nodes.append(Node(tag, self.open[-1], names.lower(), mark))
        self.open.append(len(self.nodes) - 1)
        self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen and self.inside[tag]:
            self.inside[tag] -= 1
            return
        if self.unseen:
            # Without an end tag of its own, an unseen element ends with the one around it.
            around = tag != self.unseen and self.counts[tag]
            if around or tag == self.unseen or tag == "head" and self.head:
                self.unseen = ""
            if not around:
                return
        if tag in INLINE:
            self.link = 0 if tag == "a" else self.link
        else:
            self._end_block()
            self._close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            if self.link:
                self.nodes[self.open[-1]].links += len(data)


def evidence(nodes: list[Node]) -> list[list[str]]:
    """Names of the features that hold for each node; plain text elements go by their parent."""
    total = max(1, nodes[0].chars)
    out = []
    for n in nodes:
        if n.plain:
            out.append(["plain"])
            continue
        found = [f"tag {n.tag}", f"size {min(5, n.chars.bit_length() // 2)}", f"links {round(3 * min(1, n.link_chars / max(1, n.chars)))}", f"share {round(3 * n.chars / total)}", f"direct {round(2 * (n.own + n.direct) / max(1, n.chars))}"]
        out.append(found + ["beside"] * bool(BESIDE.search(n.names)) + ["main"] * bool(MAIN.search(n.names)) + ["title"] * n.title)
    return out


def tree(nodes: list[Node]) -> tuple[list[int], list[int]]:
    """Parent of each node, and where its pair potentials start: plain text elements have their own."""
    return [n.parent for n in nodes], [4 if n.plain else 0 for n in nodes]


def marginals(parents: list[int], kinds: list[int], own: list[float], pairs: list[float]) -> tuple[list[float], list[float]]:
    """Chance that each node is main text, and expected counts of (parent, node) labels.

    ``own`` holds each node's log odds, ``pairs`` the log potentials for the labels 00, 01, 10 and
    11 of parent and node, for each kind of node. Node 0 is the root, and parents come before their children.
    """
    n = len(parents)
    strength = [math.exp(x) for x in pairs]
    odds = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in own]
    no, yes = [1 - o for o in odds], odds[:]
    up_no, up_yes = [1.0] * n, [1.0] * n
    for v in range(n - 1, 0, -1):
        a, b, c, d = strength[kinds[v] : kinds[v] + 4]
        x, y = a * no[v] + b * yes[v], c * no[v] + d * yes[v]
        up_no[v], up_yes[v] = x / (x + y), y / (x + y)
        p = parents[v]
        x, y = no[p] * up_no[v], yes[p] * up_yes[v]
        no[p], yes[p] = x / (x + y), y / (x + y)
    chance, counts = [0.0] * n, [0.0] * len(pairs)
    chance[0] = yes[0] / (no[0] + yes[0])
    for v in range(1, n):
        p = parents[v]
        a, b, c, d = strength[kinds[v] : kinds[v] + 4]
        x, y = (1 - chance[p]) / up_no[v], chance[p] / up_yes[v]
        joint = (x * a * no[v], x * b * yes[v], y * c * no[v], y * d * yes[v])
        total = sum(joint)
        chance[v] = (joint[1] + joint[3]) / total
        for k in range(4):
            counts[kinds[v] + k] += joint[k] / total
    return chance, counts


@lru_cache(maxsize=1)
def fit(rounds: int = 200, rate: float = 0.5, decay: float = 1e-4) -> tuple[dict[str, float], list[float]]:
    """Feature weights and pair potentials of greatest likelihood, by Adagrad."""
    pages = [(p.nodes, evidence(p.nodes)) for p in map(Page, example_pages())]
    weights, pairs, steps = {}, [0.0] * 8, {}

    def move(key: str | int, value: float, slope: float) -> float:
        slope -= decay * value
        steps[key] = steps.get(key, 1e-6) + slope * slope
        return value + rate * slope / steps[key] ** 0.5

    for _ in range(rounds):
        slopes, pair_slopes = {}, [0.0] * 8
        for nodes, found in pages:
            parents, kinds = tree(nodes)
            chance, counts = marginals(parents, kinds, [sum(weights.get(f, 0.0) for f in fs) for fs in found], pairs)
            for v, (node, fs) in enumerate(zip(nodes, found)):
                for f in fs:
                    slopes[f] = slopes.get(f, 0.0) + (node.mark - chance[v]) / len(pages)
                if v:
                    pair_slopes[kinds[v] + 2 * nodes[node.parent].mark + node.mark] += 1 / len(pages)
            pair_slopes = [s - c / len(pages) for s, c in zip(pair_slopes, counts)]
        for f, slope in slopes.items():
            weights[f] = move(f, weights.get(f, 0.0), slope)
        pairs = [move(k, p, s) for k, (p, s) in enumerate(zip(pairs, pair_slopes))]
    return weights, pairs


def main_text(html: str | None, model: tuple[dict[str, float], list[float]]) -> str:
    """Blocks of main text in page order, one a line; empty for null and empty pages."""
    if not html:
        return ""
    page, (weights, pairs) = Page(html), model
    own = [sum(weights.get(f, 0.0) for f in found) for found in evidence(page.nodes)]
    chance, _ = marginals(*tree(page.nodes), own, pairs)
    return "\n".join(text for node, text in page.blocks if chance[node] >= 0.5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page, without menus, adverts, forms, comments and the like.

    Takes ``html``; returns the other columns, ``text`` and ``n_chars``, its code points. Character
    references are decoded, white space in a block becomes one space, and blocks are
    joined by line ends. Null, empty and purely marginal pages have an empty text.
    """
    others = pages.drop("html", "text", "n_chars")
    names, model = others.columns, fit()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), model) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), texts], [*names, "text"])

    schema = others.withColumn("text", F.lit("")).schema
    return pages.select(*names, "html").mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))
