"""Web pages as the blocks of text a reader sees, each with what is known about its place.

A block is the text between two block-level tags.  Its marks name the elements
around it, the words in their class and id, and the shape of the text; they are
what a model of the main text goes by.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: elements that begin and end a block of text
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
#: elements whose content is not shown as text
HIDDEN_TAGS = frozenset("script style title template noscript select textarea svg iframe object".split())
#: elements that say what part of a page they hold
PART_TAGS = frozenset("article main aside nav header footer form section".split())
VOID_TAGS = frozenset(["hr"])


class Block(NamedTuple):
    text: str
    marks: tuple[str, ...]


class _Place(NamedTuple):
    """An open element: its tag, the marks of all elements around it, and those of the innermost telling one."""

    tag: str
    around: frozenset[str]
    nearest: tuple[str, ...]


def _name_words(attrs: list[tuple[str, str | None]]) -> list[str]:
    """Lower-case words in the class, id and role of an element."""
    names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
    return [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)]


def _shape(text: str, linked: int) -> list[str]:
    """Marks for the length of a text, its links and its ending."""
    share = 4 * linked // len(text)
    return [f"length {min(len(text).bit_length(), 10)}", f"linked {min(share, 4)}", f"ends {text[-1] in '.!?:…»”\"'}"]


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Place("", frozenset(), ())]
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False
        self.hidden: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            place = self.open[-1]
            marks = [*place.around, *(f"nearest {m}" for m in place.nearest), f"is {place.tag}", *_shape(text, min(self.linked, len(text)))]
            self.blocks.append(Block(text, tuple(marks)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in HIDDEN_TAGS:
            self.hidden.append(tag)
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in BLOCK_TAGS:
            self.end_block()
            if self.open[-1].tag == "p":  # a paragraph ends where the next block begins
                self.open.pop()
            if tag not in VOID_TAGS:
                above = self.open[-1]
                own = tuple(dict.fromkeys([tag] * (tag in PART_TAGS) + _name_words(attrs)))
                self.open.append(_Place(tag, above.around.union(own) if own else above.around, own or above.nearest))

    def handle_startendtag(self, tag: str, attrs) -> None:
        # outside of SVG a slash does not close an element
        if not (self.hidden or tag in ("svg", "iframe", "object")):
            self.handle_starttag(tag, attrs)
            if tag in ("script", "style"):
                self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            depth = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), 0)
            if depth:
                del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order; a page cut off inside a tag ends before that tag."""
    parser = _Blocks()
    parser.feed(html or "")
    cut = parser.rawdata.find("<")
    if cut >= 0:
        parser.rawdata = parser.rawdata[:cut]
    parser.close()
    parser.end_block()
    return parser.blocks
