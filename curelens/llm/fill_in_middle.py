"""Fill-in-the-middle training texts: the middle of a text moves behind what surrounds it.

A cut falls after a drawn number of units (words of ASCII letters, and every other character
by itself).  A Fenwick tree over fixed blocks of the UTF-8 text counts the units and characters
that begin in them.  Going down the tree finds the block of each cut in a few steps, and only
that block is searched for the exact place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from curelens.llm.rows import map_rows

BLOCK_BYTES = 1 << 12
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: The order of the parts in the output: prefix first, or suffix first.
PREFIX_FIRST, SUFFIX_FIRST, PLAIN = "psm", "spm", "plain"


class UnitTree:
    """Finds places in a text by numbers of units."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        letter = ((codes | 32) - 97) < 26
        self.character = (codes & 0xC0) != 0x80
        self.begins = self.character.copy()
        self.begins[1:] &= ~(letter[1:] & letter[:-1])
        self.size, self.blocks = len(data), -(-len(data) // BLOCK_BYTES)
        edges = np.arange(0, len(data), BLOCK_BYTES)
        counts = [np.add.reduceat(x, edges, dtype=np.int64).tolist() if len(data) else [] for x in (self.begins, self.character)]
        self.units, self.characters = sum(counts[0]), sum(counts[1])
        self.tree = [(0, 0), *zip(*counts)]
        for node in range(1, self.blocks + 1):
            parent = node + (node & -node)
            if parent <= self.blocks:
                self.tree[parent] = tuple(a + b for a, b in zip(self.tree[parent], self.tree[node]))

    def place(self, units: int) -> tuple[int, int]:
        """Where the first ``units`` units end, in bytes and in characters."""
        if units >= self.units:
            return self.size, self.characters
        block, characters = 0, 0
        for bit in reversed(range(self.blocks.bit_length())):
            node = block + (1 << bit)
            if node <= self.blocks and self.tree[node][0] <= units:
                block, units, characters = node, units - self.tree[node][0], characters + self.tree[node][1]
        start = block * BLOCK_BYTES
        within = int(np.flatnonzero(self.begins[start:start + BLOCK_BYTES])[units])
        return start + within, characters + int(self.character[start:start + within].sum())


def transformed(text: str, draws: list[int], percent: int = 90, suffix_first: int = 20) -> tuple:
    """``(units, form, prefix characters, middle characters, output)`` of one text.

    Two of the four numbers drawn place the cuts, the others choose the form: ``percent`` of the
    texts are rearranged, and of these ``suffix_first`` percent begin with their suffix.  A text
    that is empty or has one of the marks inside stays as it is.
    """
    data = text.encode("utf-8", "surrogatepass")
    tree = UnitTree(data)
    if not text or draws[2] % 100 >= percent or any(mark in text for mark in MARKS):
        return tree.units, PLAIN, None, None, text
    (a, before), (b, upto) = map(tree.place, sorted(draw % (tree.units + 1) for draw in draws[:2]))
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (data[:a], data[a:b], data[b:]))
    if draws[3] % 100 < suffix_first:
        return tree.units, SUFFIX_FIRST, before, upto - before, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return tree.units, PREFIX_FIRST, before, upto - before, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(documents: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """A training text for every document.

    Returns ``doc_id``, ``units``, ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output``.  The cuts depend on ``seed`` and ``doc_id``
    alone, so rows that repeat an id are cut alike, and a rerun gives the same texts.  A null text
    counts as empty; null ids all draw the same numbers.  Other columns are not read.
    """
    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in values:
            digits = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
            yield doc_id, *transformed(text or "", [int(digits[i:i + 8], 16) for i in (0, 8, 16, 24)], percent, suffix_first)

    return map_rows(documents.select("doc_id", "text"), rows,
                    "doc_id bigint, units bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The document's own text, from its output and form."""
    parts = F.split(output, "<[PSM]>", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == PREFIX_FIRST, F.concat(first, middle, second))
            .when(form == SUFFIX_FIRST, F.concat(second, middle, first)).otherwise(output))
