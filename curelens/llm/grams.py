"""Character n-gram hashes of a text, computed for all positions at once."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    """The text's code points as unsigned 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit polynomial hash of every run of ``length`` code points (a power of two).

    Each step joins two neighbouring halves, so the cost is log2(length) passes.
    Texts shorter than ``length`` have no grams.
    """
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    hashes, width, factor = codes.astype(np.uint64) + np.uint64(1), 1, int(BASE)
    while width < length:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor = factor * factor % 2**64
        width *= 2
    return hashes


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits, so that comparing them with a bound samples fairly."""
    x = hashes ^ (hashes >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
