"""Main text of web pages by minimum cut.

A page is read as blocks of text. Each block is tied to "content" and to
"boilerplate" by what its size, links and surrounding elements say about it.
Neighbouring blocks, and those in the same element, are tied to each other. The
minimum cut through all ties, found by maximum flow, separates the article from
menus, notices, adverts and the like.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# A quoted value ends at a quote that something new can follow; a stray quote is an ordinary character.
# Everything but a quoted value is read once, so the time grows with the page's length alone.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>]))?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|signup|"
    r"comments?|commentlist|disqus|respond|replies|side-?bar|widget\w*|related|recommend\w*|share|sharing|social|breadcrumbs?|menu|nav\w*|"
    r"pagination|pager|foot\w*|masthead|site-?header|page-?header|search|login|contentinfo|complementary|dialog|toolbar)(?:$|[\s_-])",
    re.I,
)
HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none", re.I)
SKIPPED = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "head", "title", "select", "button", "object", "canvas"}
RAW = {"script", "style", "textarea", "noscript", "iframe", "title"}
IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}  # anything else ends a head
BOILERPLATE = {"nav", "footer", "aside", "form", "dialog", "menu"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figure figcaption".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())

SURE = 12.0  # weight of an element that says what it holds; more than all ties of a block
NAMED = 2.0  # cost of a class or id that sounds like boilerplate; layout wrappers have such names too
BESIDE, TOGETHER = 1.0, 1.5  # ties between neighbours on the page and within an element


class Block:
    __slots__ = ("parts", "linked", "home", "within")

    def __init__(self, home: int, within: int):
        self.parts, self.linked, self.home, self.within = [], 0, home, within


def read_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """(text, characters in links, element, evidence) of each block; evidence is 1 inside an article, -1 in boilerplate, else 0.

    It is 2 inside an element named like boilerplate, and 3 in an article inside such a one.
    """
    found, stack, block = [], [("", 0, 0)], None  # an open element: its name, number and evidence
    skip, links, number, at, end = "", 0, 0, 0, len(html)
    while at < end:
        tag = MARKUP.search(html, at)
        text = html[at : tag.start() if tag else end]
        if stack[-1][0] == "head" and (text.strip() or tag and tag[2] and not tag[1] and tag[2].lower() not in IN_HEAD):
            stack.pop()
        if text and stack[-1][2] > -2:
            if block is None:
                home = next(e for e in reversed(stack) if e[0] not in INLINE and e[0] not in LEAVES)
                block = Block(home[1], stack[-1][2])
                found.append(block)
            text = unescape(text) if "&" in text else text
            block.parts.append(text)
            block.linked += len(text) * (links > 0)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            block = None
        if tag[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    links -= sum(e[0] == "a" for e in stack[k:])
                    del stack[k:]
                    break
            continue
        if name in EMPTY:
            continue
        if name == "body":
            # A head that was never closed ends here.
            del stack[1:]
        if name == "p" and stack[-1][0] == "p" or name == "li" and stack[-1][0] == "li":
            stack.pop()
        number += 1
        stack.append((name, number, _evidence(name, tag[3], stack)))
        links += name == "a"
        if name in RAW:
            close = re.compile(f"</{name}", re.I).search(html, at)
            at = close.start() if close else end
    done = []
    for b in found:
        text = " ".join("".join(b.parts).split())
        if text:
            done.append((text, b.linked, b.home, b.within))
    return done


def _evidence(name: str, attributes: str, stack: list) -> int:
    outer = stack[-1][2]
    if name in SKIPPED or outer == -2:
        return -2
    if outer == -1 or name in BOILERPLATE or name == "header" and outer != 1:
        return -1
    if attributes and name not in ("body", "html", "main"):
        names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
        if HIDDEN.search(attributes):
            return -1
        if names and (name != "article" or outer == 2) and BOILERPLATE_NAME.search(names):
            return 2
    if name in ("article", "main"):
        return 3 if outer in (2, 3) else 1
    return outer


def content_side(balance: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A positive ``balance`` is a node's capacity from the source, a negative one
    that to the sink; ``ties`` are edges (a, b, capacity) with the same capacity both ways.
    """
    n = len(balance)
    edges: list[list[int]] = [[] for _ in range(n)]
    to, room = [], []
    for a, b, c in ties:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to += [b, a]
        room += [c, c]
    left = list(balance)
    while True:
        # Levels by distance from nodes that can still send.
        level = [0 if x > 1e-9 else -1 for x in left]
        queue, reached = deque(i for i in range(n) if level[i] == 0), False
        while queue:
            u = queue.popleft()
            for e in edges[u]:
                v = to[e]
                if room[e] > 1e-9 and level[v] < 0:
                    level[v] = level[u] + 1
                    reached |= left[v] < -1e-9
                    queue.append(v)
        if not reached:
            return [x >= 0 for x in level]
        tried = [0] * n
        for source in range(n):
            while left[source] > 1e-9:
                path, u = [], source
                while left[u] >= -1e-9:
                    while tried[u] < len(edges[u]):
                        e = edges[u][tried[u]]
                        if room[e] > 1e-9 and level[to[e]] == level[u] + 1:
                            break
                        tried[u] += 1
                    else:
                        if not path:
                            break
                        u = to[path.pop() ^ 1]
                        tried[u] += 1
                        continue
                    path.append(e)
                    u = to[e]
                if not path:
                    break
                flow = min(left[source], -left[u], *(room[e] for e in path))
                left[source] -= flow
                left[u] += flow
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow


def main_text(html: str) -> str:
    """The article of a page as one line of text."""
    blocks = read_blocks(html)
    # An article inside an element named like boilerplate counts if the page has no other.
    article = 1 if any(b[3] == 1 for b in blocks) else 3
    has_article = any(b[3] == article for b in blocks)
    balance, ties, last = [], [], {}
    for i, (text, linked, home, within) in enumerate(blocks):
        if within in (article, -1):
            score = SURE if within == article else -SURE
        else:
            words = text.count(" ") + 1
            score = min(words, 40) / 10 - 1.0 - 4 * linked / len(text) + 0.5 * (text[-1] in ".!?:\"'") - 3.0 * has_article
            score -= NAMED * (1 + has_article) * (within > 1)
        balance.append(score)
        if i:
            ties.append((i - 1, i, BESIDE))
        if home in last:
            ties.append((last[home], i, TOGETHER))
        last[home] = i
    return " ".join(b[0] for b, kept in zip(blocks, content_side(balance, ties)) if kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page.

    ``text`` is the article without menus, notices, adverts, forms, comments and
    markup: character references decoded, white space in a block made one space,
    blocks joined by a space. It is empty for a page without one, or a null page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column("html")]
            n = pa.array([len(t) for t in texts], pa.int64())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), n], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
