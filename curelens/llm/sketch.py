"""Document fingerprints that tell how much of one text another contains."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from curelens.llm.grams import code_points, gram_hashes, mixed
from curelens.llm.rows import map_rows

SHINGLE_CHARS = 16
#: Hashes are cut to so many bits, which keeps fingerprints short.
HASH_BITS = 32
#: All hashes below this share of their range are kept.
FRACTION = 1 / 8
#: A short text keeps at least so many of its smallest hashes.
LEAST_HASHES = 64
CHARS_AT_ONCE = 1 << 20
LIMIT = np.uint64(int(FRACTION * 2**HASH_BITS))


def _hashes(text: str) -> Iterator[np.ndarray]:
    parts = [text.ljust(SHINGLE_CHARS, "\0")] if 0 < len(text) < SHINGLE_CHARS else (
        text[first:first + CHARS_AT_ONCE + SHINGLE_CHARS - 1] for first in range(0, len(text) - SHINGLE_CHARS + 1, CHARS_AT_ONCE))
    for part in parts:
        yield mixed(gram_hashes(code_points(part), SHINGLE_CHARS)) >> np.uint64(64 - HASH_BITS)


def sketch(text: str) -> np.ndarray:
    """The sorted hashes of the text's character shingles that lie below the fixed fraction.

    If these are fewer than ``LEAST_HASHES``, the smallest others fill up to that number, so
    short texts are compared by all or most of their shingles.  A text shorter than a shingle
    is one shingle; an empty text has no hashes.
    """
    parts, least = [np.zeros(0, np.uint64)], np.zeros(0, np.uint64)
    for hashes in _hashes(text):
        parts.append(np.unique(hashes[hashes < LIMIT]))
        if len(parts[-1]) < LEAST_HASHES:
            least = np.union1d(least, hashes)[:LEAST_HASHES]
    kept = np.unique(np.concatenate(parts))
    return kept if len(kept) >= LEAST_HASHES else least


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts taken together."""
    both = np.union1d(a, b)
    return both[:max(LEAST_HASHES, int(np.searchsorted(both, LIMIT)))]


def _reach(hashes: np.ndarray) -> np.uint64:
    """Up to which hash a sketch is complete."""
    return np.uint64(2**64 - 1) if len(hashes) < LEAST_HASHES else max(hashes[-1], LIMIT)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of the smaller text's shingles that the other text has too.

    Only hashes up to the point where both sketches are complete are compared: all of them for
    two short texts, one in eight shingles otherwise.  Two empty texts are alike (1); an empty
    and another text are not (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    reach = min(_reach(a), _reach(b))
    a, b = a[:np.searchsorted(a, reach, "right")], b[:np.searchsorted(b, reach, "right")]
    return len(np.intersect1d(a, b, assume_unique=True)) / max(1, min(len(a), len(b)))


def packed(hashes: np.ndarray) -> str:
    """The sketch as text: the gaps between its sorted hashes in as few bytes as each needs,
    seven bits in a byte and the eighth set if more follow, in base64."""
    gaps = np.diff(hashes, prepend=np.uint64(0))
    sizes = 1 + sum((gaps >> np.uint64(bits)) > 0 for bits in range(7, HASH_BITS, 7))
    starts, data = np.cumsum(sizes) - sizes, np.zeros(np.sum(sizes), np.uint8)
    for place in range(int(np.max(sizes, initial=0))):
        longer = sizes > place
        more = (sizes[longer] > place + 1).astype(np.uint64) << np.uint64(7)
        data[starts[longer] + place] = gaps[longer] >> np.uint64(7 * place) & np.uint64(127) | more
    return base64.b64encode(data.tobytes()).decode()


def unpacked(text: str) -> np.ndarray:
    data = np.frombuffer(base64.b64decode(text), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    starts = np.concatenate(([0], np.flatnonzero(data < 128)[:-1] + 1))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.cumsum(np.add.reduceat((data & 127).astype(np.uint64) << (7 * place).astype(np.uint64), starts), dtype=np.uint64)


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null text counts as empty."""
    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in values:
            yield doc_id, packed(sketch(text or ""))

    return map_rows(documents.select("doc_id", "text"), rows, "doc_id bigint, fingerprint string")


FIRST_ID = -(1 << 63)  # stands for a null id


def _dealt(documents: DataFrame) -> DataFrame:
    """Rows by ranges of ``doc_id``, each range followed by the first row of the next one.

    In descending order a range is followed by the greatest id below it, and the last range by
    the greatest id of all.  Those rows go to two ranges, as a ``guest`` in the second.  Only
    ids are read to find the limits of the ranges, and a few numbers for each range are kept.
    """
    spark = documents.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.coalesce("doc_id", F.lit(FIRST_ID)).alias("key"), "doc_id", "text")
    shares = [i / (4 * tasks) for i in range(1, 4 * tasks)]
    limits = np.unique(np.array(rows.agg(F.percentile_approx("key", shares, 100_000)).first()[0] or [], np.int64))

    @F.pandas_udf("int")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, key.to_numpy()))

    tops = sorted(rows.groupBy(place("key").alias("place")).agg(F.max("key")).collect())
    top = np.array([key for _, key in tops], np.int64)
    before = np.roll(np.array([number for number, _ in tops], np.int64), -1)

    @F.pandas_udf("array<int>")
    def places(key: pd.Series) -> pd.Series:
        keys = key.to_numpy()
        own, at = np.searchsorted(limits, keys), np.searchsorted(top, keys)
        return pd.Series([[a, int(before[i])] if top[i] == k else [a] for a, i, k in zip(own.tolist(), at.tolist(), keys.tolist())])

    dealt = rows.select("key", "doc_id", "text", F.posexplode(places("key")).alias("guest", "range"))
    return dealt.repartition(tasks, "range").sortWithinPartitions("range", "guest", F.desc("key"), "text").select("range", "guest", "doc_id", "text")


def edited_copies(documents: DataFrame) -> DataFrame:
    """Compare each document with an edited copy of it and with the next document.

    The next document is the one that follows in descending order of ``doc_id``; the first one
    follows the last.  In the copy, the last third of the text is replaced by the beginning of
    the next document, as many characters of it or all.  Returns ``doc_id``, ``n_chars``,
    ``edited`` (the copy's SHA-256), both fingerprints, and the document's :func:`containment` with
    the copy and with the next document, from their fingerprints.  A null text counts as empty.  Null ids
    come last; rows that repeat an id follow each other in order of text.
    """
    def compared(doc_id: int | None, text: str, own: np.ndarray, following: str, theirs: np.ndarray) -> tuple:
        moved = len(text) // 3
        edited = text[:len(text) - moved] + following[:moved]
        copy = sketch(edited) if edited != text else own
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        return doc_id, len(text), digest, packed(own), packed(copy), containment(own, copy), containment(own, theirs)

    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        place, held = None, None
        for number, guest, doc_id, text in values:
            text = text or ""
            if number != place:
                place, held = number, None
            elif held is None:
                continue  # another guest with the same id
            own = sketch(text)
            if held is not None:
                yield compared(*held, text, own)
            held = None if guest else (doc_id, text, own)

    return map_rows(_dealt(documents), rows, "doc_id bigint, n_chars bigint, edited string, fingerprint string, "
                    "edited_fingerprint string, near_edited double, near_next double")
