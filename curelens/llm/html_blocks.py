"""The text blocks of a web page, each with the path of elements around it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

#: As browsers read them: a quote opens a value only right after the equals sign, and the tag ends at
#: the next ``>`` otherwise.  A quote that is never closed opens nothing, which keeps the text behind it.
VALUE = r"\"[^\"]*+\"|'[^']*+'|[^\s>][^\s>]*+"
ATTRIBUTES = rf"(?:[\s/]++|(?:=[^\s/>=]*+|[^\s/>=]++)(?:\s*+=\s*+(?:{VALUE})?+)?+)*+"
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*+)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
NAMED = re.compile(r"(?:\A|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)
#: Elements whose content is never shown as text.
UNSEEN = frozenset("script style title noscript template svg annotation annotation-xml iframe object textarea".split())
#: Elements that hold no content and so are never closed.
VOID = frozenset("area base br col embed hr img input link meta mspace param source track wbr".split())
#: Elements within a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
                   "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Elements that end an open one of the same group when they begin, and the elements around the group.
GROUPS = {frozenset({"li"}): {"ul", "ol", "menu"}, frozenset({"dt", "dd"}): {"dl"}, frozenset({"tr"}): {"table"},
          frozenset({"td", "th"}): {"table"}, frozenset({"option"}): {"select", "datalist"}}
SIBLINGS = {name: group for group in GROUPS for name in group}
HOLDERS = {name: [group for group, around in GROUPS.items() if name in around] for around in GROUPS.values() for name in around}


@dataclass
class Block:
    """A run of text without a block boundary inside.  ``path`` has all different block elements
    around it, from the outermost, each as its name and the words of its class, id and role."""

    path: tuple[tuple[str, str], ...]
    text: str
    linked: int = 0


class _Reader:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.names: Counter[str] = Counter()
        self.around: Counter[tuple[str, str]] = Counter()
        #: For each group, how many of it are open inside each open holder.
        self.within: dict[frozenset[str], list[int]] = {group: [0] for group in GROUPS}
        self.parts: list[str] = []
        self.linked = 0

    def text(self, text: str) -> None:
        if text:
            self.parts.append(text)
            if self.names["a"]:
                self.linked += len(text)

    def end_block(self) -> None:
        if self.parts and (text := " ".join(unescape("".join(self.parts)).split())):
            self.blocks.append(Block(tuple(self.around), text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def close(self, names: frozenset[str]) -> None:
        """Close the innermost open element of these names and all inside it."""
        if any(self.names[name] for name in names):
            while self.open:
                element = self.open.pop()
                name = element[0]
                self.names[name] -= 1
                if name in SIBLINGS:
                    self.within[SIBLINGS[name]][-1] -= 1
                for group in HOLDERS.get(name, ()):
                    self.within[group].pop()
                if name not in INLINE:
                    self.around[element] -= 1
                    if not self.around[element]:
                        del self.around[element]
                if name in names:
                    break

    def start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self.end_block()
            if self.names["p"]:
                self.close(frozenset({"p"}))
            if name in SIBLINGS and self.within[SIBLINGS[name]][-1]:
                self.close(SIBLINGS[name])
        elif name == "br":
            self.parts.append(" ")
        if name not in VOID:
            words = " ".join(" ".join(found) for found in NAMED.findall(attributes)) if attributes else ""
            self.open.append((name, words))
            self.names[name] += 1
            if name in SIBLINGS:
                self.within[SIBLINGS[name]][-1] += 1
            for group in HOLDERS.get(name, ()):
                self.within[group].append(0)
            if name not in INLINE:
                self.around[name, words] += 1

    def end(self, name: str) -> None:
        if name not in INLINE:
            self.end_block()
        if name not in SIBLINGS or self.within[SIBLINGS[name]][-1]:
            self.close(frozenset({name}))


def blocks(html: str) -> list[Block]:
    """The page's blocks in order.

    Character references are decoded and white space is reduced to single spaces.  Comments,
    markup, scripts, styles and the page's title are left out.  Unclosed elements and pages cut
    off in the middle are read as far as they go.
    """
    reader, place = _Reader(), 0
    while match := TOKEN.search(html, place):
        reader.text(html[place:match.start()])
        place, name = match.end(), (match[2] or "").lower()
        if match[1]:
            reader.end(name)
        elif name in UNSEEN:
            if not match[3].endswith("/"):
                closing = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, place)
                place = closing.end() if closing else len(html)
        elif name:
            reader.start(name, match[3])
    reader.text(html[place:])
    reader.end_block()
    return reader.blocks
