"""CRC-32 checksums of all runs of neighbouring words, for many texts at once.

A checksum is linear: each byte adds a fixed value that depends on the byte and on its distance
from the end of the run, and the length of the run adds a constant.  With both in tables, the
checksums of all runs come from one lookup for each byte and one XOR over each run.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

#: Distances from the end that have a table; longer runs are folded in blocks of this size.
REACH = 128
#: Texts beyond this size are read in pieces that end between two words.
PIECE_BYTES = 1 << 18
BREAK = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
LOWER = np.frombuffer(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)), np.uint8)
IN_WORD = np.array([BREAK.match(bytes([i])) is None for i in range(256)])


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds at each distance from the end, and what each length adds."""
    lengths = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)
    bytes_ = [[zlib.crc32(bytes([byte]) + bytes(distance)) for byte in range(256)] for distance in range(REACH)]
    return np.array(bytes_, np.uint32) ^ lengths[1:, None], lengths


def folded(run: np.ndarray) -> int:
    """The checksum of one long run: the state after each block goes into the first bytes of the next."""
    table, _ = _tables()
    state, first = 0, len(run) % REACH or REACH
    for end in range(first, len(run) + 1, REACH):
        block = run[max(0, end - REACH):end].copy()
        if end > first:
            block[:4] ^= np.frombuffer(state.to_bytes(4, "little"), np.uint8)
        state = int(np.bitwise_xor.reduce(table[np.arange(len(block) - 1, -1, -1), block]))
    return state ^ zlib.crc32(bytes(len(run)))


class Runs(NamedTuple):
    """The runs of several texts: the text that each belongs to, and its checksum."""

    text: np.ndarray
    checksum: np.ndarray


def _pieces(text: bytes, longest: int) -> Iterator[tuple[bytes, int]]:
    """A text in pieces, each after the last words of the one before it, and the number of these."""
    at, carried, words = 0, b"", 0
    while True:
        found = BREAK.search(text, at + PIECE_BYTES) if len(text) - at > PIECE_BYTES else None
        end = found.end() if found else len(text)
        piece = carried + text[at:end]
        yield piece, words
        if end == len(text):
            return
        starts = _word_starts(IN_WORD[np.frombuffer(piece, np.uint8)])
        words = min(longest - 1, len(starts))
        at, carried = end, piece[starts[-words]:] if words else b""


def _word_starts(inside: np.ndarray) -> np.ndarray:
    return np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))


def word_runs(texts: list[bytes], longest: int = 2) -> Iterator[tuple[np.ndarray, Runs]]:
    """All runs of 1 to ``longest`` words of each text, in lower case and joined by one space.

    Words are made of digits, letters and everything that is not ASCII.  Texts are UTF-8 and are
    taken together up to ``PIECE_BYTES``.  Yields the number of new words of each text, and the runs.
    """
    held: list[tuple[int, bytes, int]] = []
    size = 0
    for number, text in enumerate(texts):
        for piece, words in _pieces(text, longest):
            if held and size + len(piece) > PIECE_BYTES:
                yield _joined_runs(held, len(texts), longest)
                held, size = [], 0
            held.append((number, piece, words))
            size += len(piece)
    if held:
        yield _joined_runs(held, len(texts), longest)


def _joined_runs(pieces: list[tuple[int, bytes, int]], texts: int, longest: int) -> tuple[np.ndarray, Runs]:
    raw = LOWER[np.frombuffer(b"\n".join([piece for _, piece, _ in pieces]) + b"\n", np.uint8)]
    inside = IN_WORD[raw]
    kept = np.flatnonzero(inside | np.concatenate(([False], inside[:-1])))
    data = np.where(inside[kept], raw[kept], np.uint8(32))
    spaces = np.flatnonzero(~inside[kept])  # one after each word
    starts = np.concatenate(([0], spaces[:-1] + 1)) if len(spaces) else spaces
    # A piece begins where the ones before it and their line feeds end.
    begins = np.cumsum([0, *[len(piece) + 1 for _, piece, _ in pieces[:-1]]])
    piece = np.searchsorted(begins, kept[starts], "right") - 1
    number = np.array([number for number, _, _ in pieces])[piece]
    first = np.searchsorted(piece, np.arange(len(pieces)))
    new = np.arange(len(starts)) - first[piece] >= np.array([words for _, _, words in pieces])[piece]
    counts = np.bincount(number[new], minlength=texts)
    table, lengths = _tables()
    word, places = np.repeat(np.arange(len(starts)), spaces - starts + 1), np.arange(len(data))
    owners, sums = [], []
    below = np.zeros(len(starts) + 1, np.uint32)
    for size in range(1, min(longest, len(starts)) + 1):
        # A run is its first word, with the space behind it, and the run that begins at the next word.
        last = np.minimum(np.arange(len(starts)) + size - 1, len(starts) - 1)
        distance = spaces[last][word] - 1 - places
        added = table[distance.clip(0, REACH - 1), data]
        if size == 1:
            added[spaces] = 0
        below = np.append(np.bitwise_xor.reduceat(added, starts) ^ below[1:], np.uint32(0))
        whole = np.flatnonzero((piece[last] == piece) & new[last] & (np.arange(len(starts)) + size <= len(starts)))
        length = (spaces[last] - starts)[whole]
        found = below[whole] ^ lengths[length.clip(max=REACH)]
        for at in np.flatnonzero(length > REACH).tolist():
            found[at] = folded(data[starts[whole[at]]:spaces[last[whole[at]]]])
        owners.append(number[whole])
        sums.append(found)
    nothing = np.zeros(0, np.int64)
    return counts, Runs(np.concatenate([nothing, *owners]), np.concatenate([nothing.astype(np.uint32), *sums]))
