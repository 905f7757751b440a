"""Extract a web page's main text with boosted trees over its DOM nodes.

Every block element gets numbers that describe its subtree, attributes, depth and
siblings. Trees turn them into the log-odds that it belongs to the article. The
choice is then made for the whole page at once: an element taken or left as a
whole decides for all inside it, so no descendant contradicts its ancestor.

The trees learn from pages that say themselves where their article is, by the
elements HTML has for it. Half of them are seen with those elements' names and
their attributes taken away, so that pages without such help are read by the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.boosted_trees import BoostedTrees, fit_trees

#: Pages that the trees are fitted on at most.
FIT_PAGES = 2_000
#: Pages read at a time.
CHUNK = 200
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b(?:[^>"']|"[^"]*"|'[^']*')*>"""
                 r""".*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*(?:>|\Z)""", re.S | re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link "
             "q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold others.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of a group ends an open element of the same group.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
            "option": "option"}
#: Block starts that end an open paragraph.
ENDS_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                     "header hr main menu nav ol p pre section table ul".split())
ARTICLE = {"article", "main"}
OUTSIDE = set("nav aside footer header form button select menu dialog head".split())
#: Words in class, id and role attributes that tell what an element is for.
OUTSIDE_WORDS = set("ad ads advert advertisement banner breadcrumb comment comments cookie consent disqus footer header "
                    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
                    "recommended related respond reply share sharing sidebar social sponsor sponsored subscribe tags "
                    "toolbar widget".split())
ARTICLE_WORDS = set("article articlebody body content entry main post story text".split())
#: A class name with one of these tells how its element is set up, not what it is for: share-enabled, no-sidebar.
SETTING_WORDS = set("disabled enabled has hide is no off on show with without".split())
ROLE = re.compile(r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)


@dataclass
class Node:
    """A block element with its own pieces of text, in order with its children."""

    tag: str
    attributes: str = ""
    parent: int = -1
    depth: int = 0
    texts: list[tuple[int, str]] = field(default_factory=list)
    children: list[int] = field(default_factory=list)
    linked: int = 0


def parse(html: str) -> list[Node]:
    """A page's block elements in page order; node 0 is the page. Inline elements are part of their block."""
    nodes, open_nodes, links, last = [Node("page")], [0], 0, 0
    open_tags: Counter[str] = Counter()
    piece: list[str] = []
    order = 0

    def close_piece() -> None:
        nonlocal order
        text = " ".join(unescape("".join(piece)).split())
        if text:
            nodes[open_nodes[-1]].texts.append((order, text))
            order += 1
        piece.clear()

    for match in TAG.finditer(html):
        text = html[last:match.start()]
        last = match.end()
        if text:
            piece.append(text)
            if links:
                nodes[open_nodes[-1]].linked += len(text)
        if not match[3]:
            continue
        tag, ends = match[3].lower(), bool(match[2])
        if tag == "a":
            links = 0 if ends else 1
        if tag in INLINE:
            if tag == "br":
                piece.append(" ")
            continue
        close_piece()
        if ends:
            # An end tag closes all that is open inside its element; without one it means nothing.
            closed = open_tags[tag] > 0
            while closed:
                inner = nodes[open_nodes.pop()].tag
                open_tags[inner] -= 1
                closed = inner != tag
            continue
        links = 0
        if tag in SIBLINGS or tag in ENDS_PARAGRAPH:
            ended = SIBLINGS.get(tag, "").split() + ["p"] * (tag in ENDS_PARAGRAPH)
            if len(open_nodes) > 1 and nodes[open_nodes[-1]].tag in ended:
                open_tags[nodes[open_nodes.pop()].tag] -= 1
        parent = open_nodes[-1]
        nodes.append(Node(tag, match[4] or "", parent, nodes[parent].depth + 1))
        nodes[parent].children.append(len(nodes) - 1)
        if tag not in VOID and not (match[4] or "").endswith("/"):
            open_nodes.append(len(nodes) - 1)
            open_tags[tag] += 1
    piece.append(html[last:])
    close_piece()
    return nodes


def purposes(node: Node) -> tuple[bool, bool]:
    """Whether an element's name or attributes say that it holds the article, or something else."""
    words: set[str] = set()
    for value in ROLE.findall(node.attributes):
        for name in value.strip("\"'").split():
            parts = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())) | {name.lower()}
            words |= parts if parts.isdisjoint(SETTING_WORDS) else set()
    outside = node.tag in OUTSIDE or bool(words & OUTSIDE_WORDS)
    return not outside and (node.tag in ARTICLE or bool(words & ARTICLE_WORDS)), outside


def said_purposes(nodes: list[Node], articles: Callable[[Node, bool], bool] = lambda node, said: said) -> np.ndarray:
    """For each node whether it or an element around it says to hold the article, and whether something else.

    The headline in an article's own header belongs to the article, the rest of that header doesn't.
    """
    said = np.zeros((len(nodes), 2))
    # What is said around the header that a node lies in.
    around = np.zeros((len(nodes), 2))
    for i, node in enumerate(nodes[1:], 1):
        up = node.parent
        around[i] = said[up] if node.tag == "header" else around[up]
        if node.tag == "h1" and around[i, 0] > around[i, 1]:
            said[i] = around[i]
        else:
            inside, outside = purposes(node)
            said[i] = max(said[up, 0], articles(node, inside)), max(said[up, 1], outside)
    return said


def describe(nodes: list[Node], blind: bool = False) -> np.ndarray:
    """The numbers of each node. ``blind`` hides what elements' names and attributes say of their purpose."""
    n = len(nodes)
    chars, linked, commas, size, paragraphs = (np.zeros(n) for _ in range(5))
    for i, node in enumerate(nodes):
        texts = [t for _, t in node.texts]
        chars[i], linked[i], size[i] = sum(map(len, texts)), node.linked, 1
        commas[i] = sum(t.count(",") + t.count(".") for t in texts)
        paragraphs[i] = node.tag == "p"
    own = chars.copy()
    for i in range(n - 1, 0, -1):
        for total in (chars, linked, commas, size, paragraphs):
            total[nodes[i].parent] += total[i]
    said = np.zeros((n, 2)) if blind else said_purposes(nodes)
    x = np.zeros((n, 18))
    place = np.zeros(n)
    for i, node in enumerate(nodes):
        for k, child in enumerate(node.children):
            place[child] = k
        up = max(node.parent, 0)
        family = len(nodes[up].children)
        x[i] = [*said[i], node.depth, np.log1p(chars[i]), np.log1p(own[i]), chars[i] / size[i] / 100,
                min(linked[i] / max(chars[i], 1), 1), commas[i] / max(chars[i], 1) * 100, chars[i] / max(chars[0], 1),
                np.log1p(size[i]), paragraphs[i] / size[i], node.tag == "p", node.tag[0] == "h" and node.tag[1:].isdigit(),
                node.tag in ("li", "ul", "ol", "td", "tr"), place[i] / max(family, 1), np.log1p(family),
                np.log1p(chars[up] / max(family, 1)), min(linked[up] / max(chars[up], 1), 1)]
    return x


def choose(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """Which nodes' own text is taken, of most likelihood where no choice contradicts an ancestor's.

    A node is taken with all inside it, left with all inside it, or its children
    decide each for themselves; its own text then follows its own odds.
    """
    weight = odds * [bool(node.texts) for node in nodes]
    whole, split = weight.copy(), np.abs(weight)
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        whole[up] += whole[i]
        split[up] += max(abs(whole[i]), split[i] - 1)
    taken = np.zeros(len(nodes), dtype=bool)
    state: list[bool | None] = [None] * len(nodes)
    for i, node in enumerate(nodes):
        above = state[node.parent] if i else None
        # Deciding child by child costs a little, so a doubtful block goes with its surroundings.
        state[i] = above if above is not None else bool(whole[i] > 0) if abs(whole[i]) >= split[i] - 1 else None
        taken[i] = state[i] if state[i] is not None else odds[i] > 0
    return taken


class PlainRule:
    """Log-odds for tables in which no page marks its article: running text that no element says to be something else."""

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        inside, outside, own_text, linked, paragraph, heading = x[:, [0, 1, 4, 6, 11, 12]].T
        return 2 * inside - 9 * outside + 2 * paragraph + heading + (own_text > np.log(100)) - 4 * linked - 1


def extract(htmls: list[str | None], trees: BoostedTrees | PlainRule) -> list[str]:
    """The main text of each page."""
    pages = [parse(html or "") for html in htmls]
    odds = trees.log_odds(np.vstack([describe(nodes) for nodes in pages]))
    texts, at = [], 0
    for nodes in pages:
        taken = choose(nodes, odds[at:at + len(nodes)])
        at += len(nodes)
        pieces = sorted(text for node, keep in zip(nodes, taken) if keep for text in node.texts)
        texts.append(" ".join(text for _, text in pieces))
    return texts


def with_inset(html: str) -> str:
    """The page with a paragraph of its article repeated inside it as part of something else.

    Pages differ in what the inset's class says it is, so the trees learn that
    comments or notices inside an article are not its text.
    """
    start = html.find("</p>", max(html.find("<article"), html.find("<main"), 0))
    paragraph = html[html.rfind("<p", 0, max(start, 0)):start]
    if start < 0 or not paragraph.startswith("<p"):
        return html
    kind = sorted(OUTSIDE_WORDS)[len(html) % len(OUTSIDE_WORDS)]
    return f'{html[:start]}</p><div class="{kind}">{paragraph}</p></div>{html[start + 4:]}'


def teaching_rows(html: str | None, blind: bool) -> tuple[np.ndarray, np.ndarray] | None:
    """A page's numbers and labels, if it marks its article."""
    nodes = parse((html or "") if blind else with_inset(html or ""))
    said = said_purposes(nodes, lambda node, _: node.tag in ARTICLE)
    inside = said[:, 0] > said[:, 1]
    spoken = np.array([bool(node.texts or node.children) for node in nodes])
    return (describe(nodes, blind)[spoken], inside[spoken]) if inside.any() else None


def learn_article(pages: DataFrame, html_col: str = "html", pages_used: int = FIT_PAGES) -> BoostedTrees | None:
    """Fit on at most ``pages_used`` pages, picked by a hash of their text. None if no page marks its article."""

    def rows(htmls: pa.Array) -> pa.Array:
        taught = [[teaching_rows(h.as_py(), blind) for blind in (False, True)] for h in htmls]
        return pa.array([[[*x, y] for part in both if part for x, y in zip(part[0].tolist(), part[1].tolist())]
                         for both in taught], pa.list_(pa.list_(pa.float64())))

    order = F.xxhash64(html_col)
    last = pages.select(order.alias("h")).orderBy("h").limit(pages_used).agg(F.max("h")).first()[0]
    chosen = pages.select(html_col).where(order <= last).limit(pages_used)
    taught = [r for page in chosen.select(F.arrow_udf(rows, "array<array<double>>")(html_col)).collect() for r in page[0]]
    if not taught:
        return None
    table = np.array(taught)
    return fit_trees(table[:, :-1], table[:, -1])


def main_text(trees: BoostedTrees | None, html: Column) -> Column:
    """The article's blocks in page order, joined by a space; empty for NULL and for no text.

    Without trees a plain rule chooses the blocks.
    """
    odds = trees or PlainRule()

    def texts(htmls: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(htmls), CHUNK):
            found += extract(htmls[at:at + CHUNK].to_pylist(), odds)
        return pa.array(found, pa.string())

    return F.arrow_udf(texts, "string")(html)
