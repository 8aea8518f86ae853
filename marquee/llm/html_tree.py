"""Web pages as trees of block elements with the text that stands in them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea".split())  # their content isn't markup
UNSEEN = RAW | frozenset("audio button canvas datalist iframe noscript object option select svg template video".split())
# Elements that end when one of the same group begins beside them.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot select".split())  # an element doesn't end those outside of these

LANDMARKS = frozenset("header footer nav aside".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*+(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""\b(class|id|role|data-content)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Block:
    """A block element: its tag, its names (class, id and role), its parent's number and its place.

    The place is the closest landmark around it, such as header, and whether that stands in an article.
    """

    tag: str
    parent: int
    names: dict[str, str] = field(default_factory=dict)
    unseen: bool = False
    characters: int = 0  # of its own text
    linked: int = 0  # of these, within links
    place: str = ""


@dataclass
class Page:
    """Blocks, each after its parent, and runs of text (block number, text) in page order."""

    blocks: list[Block]
    texts: list[tuple[int, str]]


def _place(tag: str, outer: str) -> str:
    if tag in ("article", "main"):
        return "article"
    if tag not in LANDMARKS:
        return outer
    return f"article {tag}" if outer.startswith("article") else tag


def parse(source: str) -> Page:
    """Read a page, however badly its elements are nested or closed."""
    blocks, stack, runs, links, at = [Block("page", -1)], [0], [], 0, 0
    opened = True  # the next text begins a new run

    def add(text: str) -> None:
        nonlocal opened
        block = stack[-1]
        if not text or blocks[block].unseen:
            return
        text = html.unescape(text) if "&" in text else text
        if opened or runs[-1][0] != block:
            runs.append((block, []))
            opened = False
        runs[-1][1].append(text)
        size = len(text) - text.count(" ")
        blocks[block].characters += size
        blocks[block].linked += size if links else 0

    while match := _TAG.search(source, at):
        add(source[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        closing, tag = match[1], match[2].lower()
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            add(" ")
        if tag in INLINE or tag in EMPTY:
            opened = opened or tag == "hr"
            continue
        # What isn't shown doesn't part the text around it.
        opened = opened or not (tag in UNSEEN or blocks[stack[-1]].unseen)
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if blocks[stack[depth]].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag not in UNSEEN and blocks[stack[-1]].tag == "p":
            stack.pop()
        for depth in range(len(stack) - 1, 0, -1) if tag in SIBLINGS else ():
            above = blocks[stack[depth]].tag
            if above in HOLDERS and not (tag == "tr" and above in ("td", "th")):
                break
            if above in SIBLINGS[tag]:
                del stack[depth:]
                break
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(match[3])} if match[3] else {}
        outer = blocks[stack[-1]]
        blocks.append(Block(tag, stack[-1], names, outer.unseen or tag in UNSEEN, place=_place(tag, outer.place)))
        links = 0
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(source, at)
            at = end.start() if end else len(source)
        stack.append(len(blocks) - 1)
    add(source[at:])
    return Page(blocks, [(block, "".join(pieces)) for block, pieces in runs])
