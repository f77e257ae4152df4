"""Masked CRC-32C checksums, as TFRecord files carry them, for many records at once."""

from __future__ import annotations

from functools import cache

import numpy as np

POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
LANE = 512


def _step(state: np.ndarray, words: np.ndarray | int, tables: np.ndarray) -> np.ndarray:
    """Take four more bytes into each state."""
    state = state ^ words
    return tables[3][state & 255] ^ tables[2][state >> 8 & 255] ^ tables[1][state >> 16 & 255] ^ tables[0][state >> 24]


@cache
def _tables() -> tuple[np.ndarray, list[list[int]]]:
    """Tables for four bytes of data, and for passing over a lane of zero bytes."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, first >> 1 ^ np.uint32(POLYNOMIAL), first >> 1)
    tables = [first]
    for _ in range(3):
        tables.append(first[tables[-1] & 255] ^ tables[-1] >> 8)
    data = np.array(tables, np.uint32)
    states = np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(LANE // 4):
        states = _step(states, 0, data)
    return data, states.tolist()


def _short(data: bytes) -> int:
    table, state = _tables()[0][0], 0xFFFFFFFF
    for byte in data:
        state = int(table[(state ^ byte) & 255]) ^ state >> 8
    return state


def masked_checksums(records: list[bytes]) -> list[int]:
    """The masked CRC-32C of each record.

    Records are cut into lanes that all advance together; leading zero bytes leave the state
    at zero, so they fill up the first lane.  The lanes' results are then joined in order.
    """
    tables, (a, b, c, d) = _tables()
    lanes = [-(-len(record) // LANE) if len(record) > 3 else 0 for record in records]
    filled = bytearray(LANE * sum(lanes))
    end = 0
    for record, count in zip(records, lanes):
        if count:
            end += count * LANE
            start = end - len(record)
            filled[start:end] = record
            filled[start:start + 4] = bytes(x ^ 255 for x in record[:4])
    words = np.frombuffer(filled, "<u4").reshape(-1, LANE // 4).T.copy()
    state = np.zeros(words.shape[1], np.uint32)
    for row in words:
        state = _step(state, row, tables)
    parts, sums = iter(state.tolist()), []
    for record, count in zip(records, lanes):
        total = 0 if count else _short(record)
        for _ in range(count):
            total = a[total & 255] ^ b[total >> 8 & 255] ^ c[total >> 16 & 255] ^ d[total >> 24] ^ next(parts)
        total ^= 0xFFFFFFFF
        sums.append(((total >> 15 | total << 17) + MASK_DELTA) & 0xFFFFFFFF)
    return sums
