"""Parse web pages into trees of blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from glyphdraw.functions.shipping import ship_by_value

ship_by_value(__name__)

# Quotes delimit a value right after "=" only; a tag that the text's end cuts ends there.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|data-content)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements within a line of text, elements without readable text (the first hold raw text, in which tags mean nothing), and elements without an end tag.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
RAW = frozenset("script style title textarea noscript iframe".split())
HIDDEN = RAW | frozenset("template svg object select math canvas audio video".split())
BREAK = "\0"  # separates blocks within one element
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends these open elements, up to the nearest of the named containers.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr"), "th": ("td th", "tr")}
ENDS = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in ENDS.items()}


@dataclass
class Block:
    """A block element: its parent's place, its names, and the length of the text and link text right inside it."""

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    content: bool | None = None  # known for training pages only
    length: int = 0
    linked: int = 0
    stops: int = 0


@dataclass
class Page:
    """Blocks in page order, parents first, and pieces of text as ``(block, text)``."""

    blocks: list[Block] = field(default_factory=lambda: [Block(-1, "page")])
    pieces: list[tuple[int, str]] = field(default_factory=list)


def closed_elements(html: str, tag: str) -> dict[int, int]:
    """Where each element ``tag`` that has an end tag ends, by the place after its opening tag."""
    inside, ends = [], {}
    for m in TAG.finditer(html):
        if m[2] and m[2].lower() == tag:
            if not m[1]:
                inside.append(m.end())
            elif inside:
                ends[inside.pop()] = m.end()
    return ends


def parse(html: str) -> Page:
    """Blocks and text of a page, in time linear in its length.

    Broken markup is closed where browsers would close it.  Raw text without
    an end tag runs to the end of the page; any other hidden element without
    one is empty, so what follows it is read.
    """
    page, open_, links, at, end = Page(), [0], 0, 0, len(html)
    held = Counter()  # open elements by tag
    ends: dict[str, dict[int, int]] = {}

    def read(text: str) -> None:
        text = (unescape(text) if "&" in text else text).replace(BREAK, " ")
        page.pieces.append((open_[-1], text))
        block, size = page.blocks[open_[-1]], len(text.strip())
        block.length += size
        block.linked += size if links else 0
        block.stops += text.count(". ") + text.endswith(".")

    def close(tags, until=frozenset()) -> None:
        if not any(held[tag] for tag in tags):
            return
        for k in range(len(open_) - 1, 0, -1):
            tag = page.blocks[open_[k]].tag
            if tag in tags:
                held.subtract(page.blocks[i].tag for i in open_[k:])
                del open_[k:]
                return
            if tag in until:
                return

    while at < end:
        m = TAG.search(html, at)
        if m is None:
            read(html[at:])
            break
        if m.start() > at:
            read(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag, ending = m[2].lower(), bool(m[1])
        if tag in HIDDEN and not ending:
            if m[3].endswith("/"):
                continue
            if tag in RAW:
                closing = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = closing.end() if closing else end
            else:
                if tag not in ends:
                    ends[tag] = closed_elements(html, tag)
                at = ends[tag].get(at, at)
        elif tag in INLINE:
            links = max(0, links + (-1 if ending else 1)) if tag == "a" else links
            if tag == "br":
                page.pieces.append((open_[-1], " "))
        elif tag in VOID:
            page.pieces.append((open_[-1], BREAK if tag == "hr" else " "))
        elif ending:
            close({tag})
            links = 0
        else:
            close({"p"}, frozenset({"td", "th", "li", "div", "article", "section"}))
            if tag in ENDS:
                close(*ENDS[tag])
            names, known = [], None
            for name, *values in NAMES.findall(m[3]) if "=" in m[3] else ():
                value = "".join(values)
                if name.lower() == "data-content":
                    known = value == "1"
                else:
                    names += [t.lower() for t in TOKEN.findall(value)]
            page.blocks.append(Block(open_[-1], tag, tuple(names), known))
            open_.append(len(page.blocks) - 1)
            held[tag] += 1
    return page
