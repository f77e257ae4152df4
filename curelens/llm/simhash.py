"""Near-duplicate documents by SimHash fingerprints, paired through shared blocks of bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from curelens.llm.components import connected_components, stored
from curelens.llm.rows import map_rows

SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
WORDS_AT_ONCE = 1 << 16
#: Up to so many fingerprints that share blocks are compared pair by pair.
PAIRED_BUCKET = 256


def _shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    joined = b" ".join(words)
    if len(words) <= length:
        return np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - length + 1].tolist(), ends[length - 1:].tolist())
    return np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a whole text over its word shingles, as a signed number.

    A-Z count as a-z.  A bit is 1 if it is set in over half the shingle hashes, repeats
    included.  A text with fewer words than a shingle is one shingle; without any word the
    fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    counts, shingles = np.zeros(64, np.int64), 0
    for first in range(0, max(1, len(words) - shingle_words + 1), WORDS_AT_ONCE):
        hashes = _shingle_hashes(words[first:first + WORDS_AT_ONCE + shingle_words - 1], shingle_words)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
        shingles += len(hashes)
    packed = np.packbits(counts * 2 > shingles, bitorder="little").tobytes()
    return int.from_bytes(packed, "little", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""
    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in values:
            yield doc_id, fingerprint(text, shingle_words)

    return map_rows(documents.select("doc_id", "text"), rows, "doc_id bigint, fingerprint bigint")


def _block_keys(bits: Column, max_distance: int) -> Column:
    """One key for each pair of blocks.  Of ``max_distance + 2`` blocks, two at least are
    free of differing bits, so close fingerprints share one of these keys."""
    edges = [64 * i // (max_distance + 2) for i in range(max_distance + 3)]
    blocks = [F.shiftrightunsigned(bits, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), F.lit(j), blocks[i], blocks[j])
                     for i, j in combinations(range(len(blocks)), 2)])


def close_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links between distinct fingerprints that join all pairs within ``max_distance`` bits.

    Fingerprints are joined on shared blocks and verified by their Hamming distance.  Where
    more than ``PAIRED_BUCKET`` share a block, comparing all pairs would grow with the square
    of the group.  Those fingerprints are linked instead through the values that lie within
    half the distance of them: two are close exactly if they have such a value in common.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits")
    blocks = distinct.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), max_distance)).alias("block"))
    sizes = blocks.groupBy("block").count()
    shared = stored(blocks.join(sizes.filter("count > 1"), "block"), "blocks")
    few = shared.filter(F.col("count") <= PAIRED_BUCKET)
    left, right = few.select("block", F.col("fingerprint").alias("a")), few.select("block", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = left.join(right, (left.block == right.block) & (F.col("a") < F.col("b")) & near).select("a", "b")
    flips = [sum(1 << bit for bit in chosen) for n in range(max_distance // 2 + 1) for chosen in combinations(range(64), n)]
    signed = [x - (1 << 64) if x >> 63 else x for x in flips]
    crowded = shared.filter(F.col("count") > PAIRED_BUCKET).select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("flip"))
    around = around.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    centres = around.groupBy("value").agg(F.min("fingerprint").alias("b"))
    stars = around.join(centres, "value").filter("fingerprint > b").select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(stars)


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id``
    that can be reached over fingerprints differing in ``max_distance`` bits or fewer, the
    document itself included.  Null and empty texts have fingerprint 0 and are linked like
    any other.  Repeated rows give repeated rows; a null ``doc_id`` never names a group, so
    a group without any other has a null ``component_id``.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct")
    linked = connected_components(close_links(distinct, max_distance))
    rooted = distinct.join(linked, distinct.fingerprint == linked.node, "left")
    rooted = rooted.select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(bits: Column) -> Column:
    """A long as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``documents`` with one row left of each near-duplicate group: that of the smallest
    ``doc_id``.  Rows that repeat a ``doc_id`` are one document, and the first by text stays.
    Rows without a ``doc_id`` cannot be told apart and all stay."""
    groups = near_duplicates(documents, shingle_words, max_distance)
    copies = groups.filter("doc_id > component_id").select("doc_id").distinct()
    kept = documents.join(copies, "doc_id", "left_anti")
    repeated = groups.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = stored(repeated, "repeated")
    if repeated.isEmpty():
        return kept
    columns = documents.columns
    row = F.struct("text", *[c for c in columns if c != "text"])
    single = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(row).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(columns).unionByName(single.select("row.*").select(columns))
