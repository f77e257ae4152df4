"""Benchmark passages inside documents, also when they were edited a little.

A passage of m characters with at most k edits still shares m + 1 - q - kq of its q-grams
with the original, all of them near one diagonal of the alignment.  Counting shared q-grams
along bands of diagonals thus finds every such passage; an alignment within the band then
gives the true number of edits.
"""

from __future__ import annotations

import os
import sys
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, functions as F

from curelens.llm.grams import code_points, gram_hashes
from curelens.llm.rows import map_rows
from curelens.session import fresh_path

GRAM = 8
#: Shorter items must occur as they are and as whole words; a change would leave too little of them.
EXACT_BELOW = 32
#: Items are searched in groups of about so many characters, which bounds a task's memory.
ITEM_CHARS_AT_ONCE = 1 << 20
#: So many characters of documents are held while one group of items after the other is searched.
HELD_CHARS = 1 << 24
CHARS_AT_ONCE = 1 << 13
PREFIX_BITS = 20


@cache
def _folded() -> np.ndarray:
    """Each code point's lower-case letter or digit, and 0 for all others."""
    def fold(char: str) -> int:
        low = char.lower()
        return ord(low if len(low) == 1 else char) if char.isalnum() else 0

    return np.fromiter((fold(chr(i)) for i in range(sys.maxunicode + 1)), np.uint32)


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case with one 0 between words, and their places in the text."""
    codes = _folded()[code_points(text)]
    word = codes > 0
    places = np.flatnonzero(word | np.concatenate(([False], word[:-1])))
    return codes[places], places


@dataclass
class Item:
    item_id: int
    codes: np.ndarray
    edits: int

    @property
    def least_shared(self) -> int:
        return len(self.codes) + 1 - GRAM - self.edits * GRAM


class Passages:
    """The q-grams of a group of benchmark items, ready for lookup."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.items: list[Item] = []
        #: Items shorter than a q-gram, by their letters and digits.
        self.words: dict[bytes, list[int]] = {}
        for item_id, text in items:
            codes = normalised(text)[0]
            codes = codes[:-1] if len(codes) and codes[-1] == 0 else codes
            if len(codes) >= GRAM:
                edits = 0 if len(codes) < EXACT_BELOW else min(int(edit_rate * len(codes)), (len(codes) - GRAM) // GRAM)
                self.items.append(Item(item_id, codes, edits))
            elif len(codes):
                self.words.setdefault(codes.tobytes(), []).append(item_id)
        grams = [gram_hashes(item.codes, GRAM) for item in self.items]
        flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.hashes, self.first, self.times = np.unique(flat[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([*map(np.arange, map(len, grams)), np.zeros(0, np.int64)])[order].astype(np.int64)
        prefixes = (self.hashes >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)
        members = np.bincount(prefixes, minlength=1 << PREFIX_BITS)
        self.seen, self.start, self.depth = members > 0, np.cumsum(members) - members, int(members.max())
        self.hashes = np.append(self.hashes, np.uint64(2**64 - 1))
        self.least = np.array([item.least_shared for item in self.items], np.int64)
        self.width = np.array([item.edits + 1 for item in self.items], np.int64)
        self.longest = max((len(item.codes) + item.edits for item in self.items), default=0)

    def short(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(item_id, start, end)`` of items shorter than a q-gram, which are whole words."""
        before = np.concatenate(([0], codes[:-1]))
        starts, ends = np.flatnonzero((codes > 0) & (before == 0)), np.flatnonzero((codes == 0) & (before > 0))
        ends = ends if len(ends) == len(starts) else np.append(ends, len(codes))
        for words in range(GRAM // 2):  # so many more words than one can be in a short item
            begin, end = starts[:len(starts) - words], ends[words:]
            for length in {len(key) // codes.itemsize for key in self.words}:
                for at in begin[end - begin == length].tolist():
                    for item_id in self.words.get(codes[at:at + length].tobytes(), ()):
                        yield item_id, at, at + length

    def candidates(self, codes: np.ndarray) -> Iterator[tuple[Item, int]]:
        """Items and the first diagonal of bands that share enough q-grams with them."""
        hashes = gram_hashes(codes, GRAM)
        prefixes = hashes >> np.uint64(64 - PREFIX_BITS)
        at = np.flatnonzero(self.seen[prefixes])
        wanted, found = hashes[at], self.start[prefixes[at]]
        for _ in range(self.depth - 1):
            found += self.hashes[found] < wanted
        same = self.hashes[found] == wanted
        at, found = at[same], found[same]
        times = self.times[found]
        entry = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, diagonal = self.item[entry], np.repeat(at, times)
        enough = (np.bincount(item, minlength=len(self.items)) >= self.least)[item]
        if not enough.any():
            return
        item, offset = item[enough], self.offset[entry[enough]]
        band = (diagonal[enough] - offset + self.longest) // self.width[item]
        # A band spans two widths and overlaps the next, so edits cannot carry a passage past it.
        # Each of the item's q-grams counts once, however often the text repeats it.
        bands = np.concatenate([item << 32 | band, item << 32 | (band - 1)])
        order = np.lexsort((np.tile(offset, 2), bands))
        bands, offset = bands[order], np.tile(offset, 2)[order]
        new = np.concatenate(([True], (bands[1:] != bands[:-1]) | (offset[1:] != offset[:-1])))
        keys, counts = np.unique(bands[new], return_counts=True)
        for key in keys[counts >= self.least[keys >> 32]].tolist():
            own = key >> 32
            yield self.items[own], (key & 0xFFFFFFFF) * int(self.width[own]) - self.longest


def aligned(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """The fewest edits that turn the item into a part of the text, with the part's start and
    end, or None if it takes over ``most``.  ``text`` is the band: it is little longer than the
    item, so each row is one vector operation."""
    exact = text.tobytes().find(item.tobytes())
    if exact >= 0 and exact % item.itemsize == 0:
        return 0, exact // item.itemsize, exact // item.itemsize + len(item)
    size = len(text) + 1
    steps = np.arange(size)
    cost, start = np.zeros(size, np.int64), steps
    for code in item:
        across = np.concatenate(([most + 1], cost[:-1] + (text != code)))
        down = cost + 1
        here, begun = np.where(across <= down, across, down), np.where(across <= down, np.concatenate(([0], start[:-1])), start)
        best = np.minimum.accumulate((here - steps) * size + steps)
        source = best % size
        cost, start = here[source] + steps - source, begun[source]
    end = int(cost.argmin())
    return (int(cost[end]), int(start[end]), end) if cost[end] <= most else None


def matches(passages: Passages, text: str) -> list[tuple[int, int, int, int]]:
    """``(item_id, start, end, edits)`` of every passage in the text, in code points."""
    codes, places = normalised(text)
    found = {(0, *match) for match in passages.short(codes)} if passages.words else set()
    step = max(CHARS_AT_ONCE, 4 * passages.longest)
    for first in range(0, max(len(codes), 1), step) if passages.items else ():
        window = codes[first:first + step + 2 * passages.longest]
        for item, diagonal in passages.candidates(window):
            low = max(0, diagonal - item.edits)
            part = window[low:diagonal + 3 * (item.edits + 1) + len(item.codes)]
            if hit := aligned(item.codes, part, item.edits):
                edits, start, end = hit[0], first + low + hit[1], first + low + hit[2]
                if len(item.codes) >= EXACT_BELOW or not (codes[max(start - 1, 0):start].any() or codes[end:end + 1].any()):
                    found.add((edits, item.item_id, start, end))
    # Of overlapping places of one item the one with the fewest edits stays.
    kept: dict[int, list[tuple[int, int, int]]] = {}
    for edits, item_id, start, end in sorted(found):
        own = kept.setdefault(item_id, [])
        at = bisect(own, (start, end, edits))
        if (at == 0 or own[at - 1][1] <= start) and (at == len(own) or own[at][0] >= end):
            own.insert(at, (start, end, edits))
    return sorted([(item_id, int(places[start]), int(places[end - 1]) + 1, edits)
                   for item_id, own in kept.items() for start, end, edits in own], key=lambda match: (match[1], match[0]))


@lru_cache(2)
def _group(folder: str, group: int, edit_rate: float) -> Passages:
    """One group of items from the shared folder; a worker keeps the last two."""
    system, path = fs.FileSystem.from_uri(f"{folder}/part={group}")
    table = parquet.read_table(path, filesystem=system, columns=["item_id", "text"], partitioning=None)
    return Passages(list(zip(*[column.to_pylist() for column in table.columns])), edit_rate)


def find_passages(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1) -> DataFrame:
    """Where documents hold benchmark items.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (code points, end exclusive) and
    ``edits``.  Case, punctuation and white space do not count.  An item may differ in
    ``edit_rate`` of its characters, one of every eight at most; one shorter than
    ``EXACT_BELOW`` must occur unchanged, as whole words.  Items without a letter or digit match
    nothing; neither do null or empty documents.  Repeated rows give repeated matches.

    Items are written to the shared folder in groups.  Each task reads its documents once and
    loads one group after the other, so neither it nor the driver ever holds a large benchmark.
    """
    items = benchmark.select("item_id", "text").filter(F.length("text") > 0)
    groups = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS_AT_ONCE
    folder = fresh_path(documents.sparkSession, "benchmark")
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)))
    items.repartition("part").write.partitionBy("part").parquet(folder)
    filled = [row.part for row in items.select("part").distinct().collect()]
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"

    def searched(held: list[tuple]) -> Iterator[tuple]:
        for group in sorted(filled):
            passages = _group(folder, group, edit_rate)
            for doc_id, text in held:
                for match in matches(passages, text):
                    yield doc_id, *match

    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        held, chars = [], 0
        for doc_id, text in values:
            if text:
                held.append((doc_id, text))
                chars += len(text)
            if chars > HELD_CHARS:
                yield from searched(held)
                held, chars = [], 0
        yield from searched(held)

    return map_rows(documents.select("doc_id", "text"), rows, "doc_id bigint, item_id bigint, start bigint, end bigint, edits int")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1) -> DataFrame:
    """``documents`` without those that hold a benchmark item.  Rows without a ``doc_id`` stay."""
    leaked = find_passages(documents, benchmark, edit_rate).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti")
