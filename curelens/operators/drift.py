"""Distribution drift and predictive-power screens: PSI, KL divergence,
decile bins from exact baseline order statistics, and information value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curelens.functions.grid import score_band
from curelens.session import shared_dir


def band_shares(df: DataFrame, group: Sequence[str], band: Column) -> DataFrame:
    """Per (group, band): count and share of the group's banded rows."""
    g = list(group)
    counts = df.where(band.isNotNull()).groupBy(*g, band.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*g) if g else Window.partitionBy()
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def psi_kl(current: DataFrame, baseline: DataFrame, keys: Sequence[str], base_keys: Sequence[str]) -> DataFrame:
    """PSI and KL per ``keys`` group of ``current`` shares against ``baseline`` shares.

    Both inputs are :func:`band_shares` outputs (columns ``bin``, ``share``);
    ``base_keys`` (a subset of ``keys``) join a group to its baseline.  Sums run
    over bins where both shares are positive; the result is null when the
    group has no baseline at all.
    """
    cur = current.select(*keys, "bin", F.col("share").alias("a"))
    base = baseline.select(*base_keys, "bin", F.col("share").alias("e"))
    both = cur.join(base, [*base_keys, "bin"], "inner").where((F.col("a") > 0) & (F.col("e") > 0))
    sums = both.groupBy(*keys).agg(
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"),
        F.sum(F.col("a") * F.log(F.col("a") / F.col("e"))).alias("kl"))
    has_base = baseline.select(*base_keys).distinct().withColumn("_has", F.lit(True))
    groups = current.select(*keys).distinct().join(has_base, list(base_keys), "left")
    out = groups.join(sums, list(keys), "left")
    return out.select(*keys,
                      F.when(F.col("_has"), F.coalesce("psi", F.lit(0.0))).alias("psi"),
                      F.when(F.col("_has"), F.coalesce("kl", F.lit(0.0))).alias("kl"))


def score_drift(scores: DataFrame, baseline_filter: Column, bands: int = 10) -> DataFrame:
    """Per (model_name, day): PSI and KL of the day's score bands against the
    model's baseline rows (selected by ``baseline_filter``)."""
    band = score_band(F.col("pred_pd"), bands)
    s = scores.withColumn("day", F.to_date("full_date"))
    cur = band_shares(s, ["model_name", "day"], band)
    base = band_shares(s.where(baseline_filter), ["model_name"], band)
    return psi_kl(cur, base, ["model_name", "day"], ["model_name"])


def decile_edges(values: DataFrame, group: Sequence[str] = ("feature",), value: str = "value",
                 parts: int = 10, coarse_bins: int | None = None) -> DataFrame:
    """Exact bin edges per group from raw values; see :func:`decile_edges_from_counts`."""
    g = list(group)
    counts = (values.where(F.col(value).isNotNull()).groupBy(*g, F.col(value).alias("v"))
              .agg(F.count(F.lit(1)).alias("c")))
    return decile_edges_from_counts(ranged_counts(counts, g, coarse_bins), g, parts)


def ranged_counts(counts: DataFrame, group: Sequence[str] = ("feature",), ranges: int | None = None) -> DataFrame:
    """Value counts ``(group, v, c, ...)`` with ``_range``, their place in the order of group and value.

    A range is one task's share of all rows, so more distinct values make more
    ranges, not larger ones.  The result is checkpointed, because ranges drawn a
    second time could have other limits.
    """
    shared_dir(counts.sparkSession)
    order = [*group, "v"]
    ranged = counts.repartitionByRange(ranges, *order) if ranges else counts.repartitionByRange(*order)
    return ranged.withColumn("_range", F.spark_partition_id()).checkpoint()


def decile_edges_from_counts(counts: DataFrame, group: Sequence[str] = ("feature",), parts: int = 10) -> DataFrame:
    """Exact bin edges per group from :func:`ranged_counts` without null values: q_j
    (j = 1..parts-1) is the smallest value v with at least j/parts of the
    group's rows <= v.  Equal edges merge.

    The totals of the ranges tell in which of them an edge lies, at most
    ``parts - 1`` per group.  Only the rows of these are sorted and counted up,
    each range for itself.

    Output: group columns plus ``edges`` (sorted distinct array, at most
    ``parts - 1`` values per group).
    """
    g = list(group)
    order = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    totals = counts.groupBy(*g, "_range").agg(F.sum("c").alias("_rc")).select(
        *g, "_range", (F.sum("_rc").over(order) - F.col("_rc")).alias("_off"), "_rc",
        F.sum("_rc").over(Window.partitionBy(*g)).alias("n"))

    def holds_edge(before: Column, upto: Column) -> Column:
        # j is first reached when parts*before < j*n <= parts*upto, i.e. the integer
        # range (floor(parts*before/n), floor(parts*upto/n)] meets 1..parts-1.
        return F.floor(before * parts / F.col("n")) + 1 <= F.least(F.floor(upto * parts / F.col("n")), F.lit(parts - 1))

    edged = totals.where(holds_edge(F.col("_off"), F.col("_off") + F.col("_rc"))).drop("_rc")
    within = Window.partitionBy(*g, "_range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    run = counts.join(F.broadcast(edged), [*g, "_range"]).select(
        *g, "v", "n", "c", (F.col("_off") + F.sum("c").over(within)).alias("cum"))
    marks = run.where(holds_edge(F.col("cum") - F.col("c"), F.col("cum")))
    return marks.groupBy(*g).agg(F.array_sort(F.collect_set("v")).alias("edges"))


def bin_index(value: Column, edges: Column) -> Column:
    """Bin of a value among sorted edges: the number of edges strictly below it,
    so bins are (-inf, e1], (e1, e2], ..., (e_m, +inf)."""
    return F.size(F.filter(edges, lambda e: e < value))


def binned_psi(values: DataFrame, part: str = "part", baseline: str = "train", current: str = "oot",
               parts: int = 10) -> DataFrame:
    """PSI per feature between the baseline and current parts of long-form
    ``(feature, value, part)`` rows, on decile bins of the baseline values.

    The rows are counted once per (feature, part, distinct value); edges, bins
    and shares are all computed on those counts.
    """
    counts = (values.where(F.col(part).isin(baseline, current) & F.col("value").isNotNull())
              .groupBy("feature", part, F.col("value").alias("v")).agg(F.count(F.lit(1)).alias("c")))
    counts = ranged_counts(counts)
    edges = decile_edges_from_counts(counts.where(F.col(part) == baseline).drop(part), parts=parts)
    no_edges = F.array().cast("array<double>")
    # One row per feature (at most parts - 1 edges each): bounded by the
    # number of features, so it is broadcast.
    tagged = (counts.join(F.broadcast(edges), "feature", "left")
              .withColumn("bin", bin_index(F.col("v"), F.coalesce("edges", no_edges))))
    per_bin = tagged.groupBy("feature", part, "bin").agg(F.sum("c").alias("n"))
    shares = per_bin.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("feature", part)))
    cur = shares.where(F.col(part) == current).select("feature", "bin", F.col("share").alias("a"))
    bas = shares.where(F.col(part) == baseline).select("feature", "bin", F.col("share").alias("e"))
    psi = (cur.join(bas, ["feature", "bin"]).where((F.col("a") > 0) & (F.col("e") > 0))
           .groupBy("feature").agg(F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi")))
    present = per_bin.groupBy("feature").agg(
        F.sum(F.when(F.col(part) == baseline, F.col("n"))).alias("_nb"),
        F.sum(F.when(F.col(part) == current, F.col("n"))).alias("_nc"))
    bins = edges.select("feature", (F.size("edges") + 1).cast("int").alias("bins"))
    return (present.join(psi, "feature", "left").join(bins, "feature", "left")
            .select("feature", F.when((F.col("_nb") > 0) & (F.col("_nc") > 0),
                                      F.coalesce("psi", F.lit(0.0))).alias("psi"),
                    F.coalesce("bins", F.lit(1)).alias("bins")))


def information_value(binned: DataFrame, label: str = "label", weight: str | None = None) -> DataFrame:
    """IV per feature from long-form ``(feature, bin, label)`` rows, each row
    counting ``weight`` times when a weight column is given.

    g_i and b_i are the shares of label-1 and label-0 rows in bin i; bins where
    either share is zero are skipped.  With G and B rows of each label in all bins,
    the sum of (g/G - b/B) * ln((g/G) / (b/B)) is taken apart so that sums over the
    bins suffice; a feature with very many bins then never meets in one task.
    """
    w = F.col(weight) if weight else F.lit(1)
    per_bin = binned.groupBy("feature", "bin").agg(
        F.sum(F.when(F.col(label) == 1, w).otherwise(0)).alias("g"),
        F.sum(F.when(F.col(label) == 0, w).otherwise(0)).alias("b"))
    both = (F.col("g") > 0) & (F.col("b") > 0)
    ratio = F.log(F.col("g") / F.col("b"))
    sums = per_bin.groupBy("feature").agg(
        F.sum("g").alias("all_g"), F.sum("b").alias("all_b"),
        F.sum(F.when(both, F.col("g"))).alias("g"), F.sum(F.when(both, F.col("b"))).alias("b"),
        F.sum(F.when(both, F.col("g") * ratio)).alias("g_ratio"), F.sum(F.when(both, F.col("b") * ratio)).alias("b_ratio"))
    iv = (F.col("g_ratio") / F.col("all_g") - F.col("b_ratio") / F.col("all_b")
          + F.log(F.col("all_b") / F.col("all_g")) * (F.col("g") / F.col("all_g") - F.col("b") / F.col("all_b")))
    return sums.select("feature", F.when(F.col("g").isNull(), 0.0).otherwise(F.greatest(iv, F.lit(0.0))).alias("iv"))
