"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. Simple evidence (the elements around a block, names such
as "sidebar", length, share of links) gives each block a price for calling it boilerplate or
content. Neighbouring blocks, and blocks with the same parent, pay for being labelled
differently. The cheapest labelling of all blocks together is a minimum cut, found by
maximum flow. So a two-word paragraph stays with the article around it, and an advert in
the middle of an article still goes.

Some pages wrap everything, the article included, in a form or in an element named after
its sidebar. Such a wrapper says nothing about the text in it, so whatever holds the page's
main article does not count as surroundings.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickweave.llm.batches import text_function

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>|<[!?][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = frozenset("nav footer aside menu dialog button select".split())
INSIDE = frozenset("article main".split())
# Class, id and role names that mark what surrounds an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form gdpr header legal login masthead menu modal nav navbar "
    "navigation newsletter notice notification notifications overlay pagination popup privacy promo promotion promoted "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription tags teaser toolbar topbar widget".split())
# Words that such a name may be joined with: "site-header" and "comment-list", but not "has-sidebar" or "share-price".
JOINED_WITH = frozenset(
    "area bar block bottom box btn button buttons container fixed global group inner item items left link links list main "
    "notice outer page panel primary right secondary section site sticky top wrap wrapper".split())
OF_ARTICLE = frozenset("article entry post story".split())
SPACE = re.compile(r"\s+")

BIAS, ARTICLE, SURROUNDING, PER_WORD, MOST_WORDS, LINKED = -0.5, 3.0, -7.0, 0.05, 2.0, -4.0
NEIGHBOURS, SIBLINGS = 1.5, 1.0
DOUBT = 4.0  # how many times longer a text must be to be the main article in spite of one mark


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    parents: tuple[int, ...]  # the elements around the block, from the outermost in
    inside: bool  # in the main content
    outside: bool  # in an element for something else


class Element(NamedTuple):
    tag: str
    number: int
    inside: bool
    outside: bool
    marks: tuple[int, ...]  # elements around it, or itself, that surround an article unless they hold it


def _names_surroundings(name: str, inside: bool) -> bool:
    """Whether a whole class, id or role name stands for something other than the article."""
    words = set(re.split(r"[^a-z]+", name)) - {""}
    listed = words & BOILERPLATE_NAMES
    if not listed or not words <= BOILERPLATE_NAMES | JOINED_WITH | OF_ARTICLE:
        return False
    return listed != {"header"} or not (inside or words & OF_ARTICLE)


def _open(tag: str, number: int, attributes: str, around: Element | None) -> Element:
    """The element that a start tag opens."""
    inside, outside, marks = around[2:] if around else (False, False, ())
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower().split() if attributes else []
    if tag == "header" and not inside:
        # An article without an element of its own can still have a header.
        outside = outside or not any(OF_ARTICLE & set(re.split(r"[^a-z]+", name)) for name in names)
    outside = outside or tag in OUTSIDE or bool(attributes and HIDDEN.search(attributes))
    if tag == "form" or tag not in ("html", "body") and any(_names_surroundings(name, inside) for name in names):
        marks += (number,)
    return Element(tag, number, inside or tag in INSIDE, outside, marks)


def _judge(found: list[tuple[Block, tuple[int, ...]]]) -> list[Block]:
    """Blocks by what their marks mean, once the page's main article is known.

    That is the longest text outside links among blocks with the same parent. Each mark
    around it makes it count for less, and an element for main content for more. Marked
    elements that hold it do not surround it. A page without an element for main content
    has it in these blocks, if any of them reads like a paragraph.
    """
    length, holders = {}, {}
    for block, marks in found:
        if not block.outside:
            family = block.parents[:-1]
            weight = DOUBT ** (block.inside - len(marks))
            length[family] = length.get(family, 0.0) + weight * (len(block.text) - block.linked)
            holders[family] = holders.get(family, frozenset(marks)) & frozenset(marks)
    if not length:
        return [block for block, _ in found]
    main = max(length, key=length.get)
    page = [block._replace(outside=block.outside or not holders[main].issuperset(marks)) for block, marks in found]
    article = [b.parents[:-1] == main and not b.outside for b in page]
    if any(b.inside and not b.outside for b in page) or all(evidence(b) <= 0 for b, own in zip(page, article) if own):
        return page
    return [b._replace(inside=b.inside or own) for b, own in zip(page, article)]


def blocks(html: str | None) -> list[Block]:
    """Blocks of text in page order, with character references decoded and white space merged."""
    found, stack, words, state = [], [], [], {"linked": 0, "link": 0}  # `found` has each block with its marks

    def flush() -> None:
        text = SPACE.sub(" ", unescape("".join(words))).strip()
        words.clear()
        if text:
            inside, outside, marks = stack[-1][2:] if stack else (False, False, ())
            block = Block(text, min(state["linked"], len(text)), tuple(e.number for e in stack), inside, outside)
            found.append((block, marks))
        state["linked"] = 0

    def add(text: str) -> None:
        if text:
            words.append(text)
            state["linked"] += len(text) if state["link"] else 0

    at, html, hidden = 0, html or "", []  # `hidden` has the open tags from a hidden inline element on
    for number, mark in enumerate(MARKUP.finditer(html)):
        if not hidden:
            add(html[at: mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        closing = bool(mark[2])
        if hidden and not closing:
            if tag not in EMPTY:
                hidden.append(tag)
            continue
        if hidden:
            if tag in hidden:
                while hidden.pop() != tag:
                    pass
                continue
            if not any(e.tag == tag for e in stack):
                continue
            hidden.clear()  # an element around the hidden one ends, and so does that
        if tag in INLINE and tag not in EMPTY and not closing and mark[4] and HIDDEN.search(mark[4]):
            hidden.append(tag)
            continue
        if tag == "a":
            state["link"] = int(not closing)
        if tag == "br":
            words.append(" ")
        if tag in INLINE or tag == "br":
            continue
        flush()
        if closing:
            state["link"] = 0
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
        elif tag not in EMPTY:
            if tag in ("p", "li") and stack and stack[-1].tag == tag:
                stack.pop()  # a new paragraph or item ends an open one
            stack.append(_open(tag, number, mark[4], stack[-1] if stack else None))
    if not hidden:
        add(html[at:])
    flush()
    return _judge(found)


def evidence(block: Block) -> float:
    """Price of calling a block boilerplate (positive) or content (negative)."""
    price = BIAS + min(MOST_WORDS, PER_WORD * (block.text.count(" ") + 1)) + LINKED * block.linked / len(block.text)
    return price + ARTICLE * block.inside + SURROUNDING * block.outside


def smoothness(page: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours, weaker the farther apart in the document tree, and between siblings."""
    edges, last = [], {}
    for i, block in enumerate(page):
        if i:
            before = page[i - 1].parents
            common = sum(a == b for a, b in zip(before, block.parents))
            edges.append((i - 1, i, NEIGHBOURS / max(1, len(before) + len(block.parents) - 2 * common)))
        family = block.parents[:-1]
        if last.get(family, i - 1) != i - 1:
            edges.append((last[family], i, SIBLINGS))
        last[family] = i
    return edges


def minimum_cut(prices: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source side of a minimum cut.

    A positive price is the capacity from the source to the node, a negative one that from
    the node to the sink; an edge carries its capacity both ways. Each node in turn sends what
    it has along shortest paths. Once it reaches no more sink, nothing around it ever will, so
    later searches leave these nodes out.
    """
    spare = [dict() for _ in prices]
    for a, b, capacity in edges:
        spare[a][b] = spare[a].get(b, 0.0) + capacity
        spare[b][a] = spare[b].get(a, 0.0) + capacity
    left, content = list(prices), [False] * len(prices)
    for start in range(len(prices)):
        while left[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for near, capacity in spare[node].items():
                    if capacity > 1e-9 and near not in came and not content[near]:
                        came[near] = node
                        if left[near] < -1e-9:
                            end = near
                            break
                        queue.append(near)
            if end is None:
                for node in came:
                    content[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[start], -left[end], *(spare[a][b] for a, b in steps))
            left[start] -= flow
            left[end] += flow
            for a, b in steps:
                spare[a][b] -= flow
                spare[b][a] += flow
    return content


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by line feeds; empty if there are none."""
    page = blocks(html)
    content = minimum_cut([evidence(b) for b in page], smoothness(page))
    return "\n".join(b.text for b, keep in zip(page, content) if keep)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the main `text` of every page, replacing a column of that name.

    Missing and empty pages, and pages without content, have an empty text. Broken markup
    is read as far as it goes. Repeated rows all stay.
    """
    extract = text_function(lambda: lambda rows: {"text": [main_text(h) for h in rows]}, "text string")
    names = [pages[c] for c in pages.columns if c != "text"]
    return pages.select(*names, extract(pages[html_col])["text"].alias("text"))
