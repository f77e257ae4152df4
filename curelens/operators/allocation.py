"""Random, exact splits and per-arm top-k without gathering rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_BUCKETS = 1024


def random_key(col: Column, seed: int) -> Column:
    """A reproducible pseudo-random order key (64-bit hash of the seed and value).

    A hash, unlike ``rand()``, gives the same order when a task is recomputed
    after an executor loss or with a different partitioning.
    """
    return F.xxhash64(F.lit(seed), col)


def global_rank(df: DataFrame, key: str, tie: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``rank`` (1..n) in the order of (key, tie) without a single-partition sort.

    Keys are cut into ``buckets`` ordered ranges by their top bits; per-range
    counts (at most ``buckets`` rows, broadcast) give each range its offset, and
    a window per range numbers rows within it.  Works for a uniform 64-bit key.
    """
    shift = 64 - (buckets.bit_length() - 1)
    b = (F.shiftright(F.col(key), shift) + F.lit(buckets // 2)).cast("int")
    tagged = df.withColumn("_rb", b)
    counts = tagged.groupBy("_rb").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_rb", F.coalesce(F.sum("_c").over(
        Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_rb").orderBy(key, tie)
    return (tagged.join(F.broadcast(offsets), "_rb")
            .withColumn("rank", (F.col("_off") + F.row_number().over(w)).cast("long"))
            .drop("_rb", "_off"))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``: each task keeps its own top k, then the
    partial results are merged (Spark's take-ordered plan)."""
    return df.orderBy(*order).limit(k)
