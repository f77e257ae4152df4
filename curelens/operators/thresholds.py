"""Threshold search on the 0.001 grid, and the decision flag.

The search needs, for every grid point k, the number of scored rows with
``score >= k * 0.001``.  Instead of one pass per threshold it is one
aggregation: each row falls in exactly one grid bucket (partial aggregation
map-side, then a shuffle of at most 1,000 rows per group), followed by a
running sum from the top bucket down over at most 1,000 rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curelens.functions.grid import GRID_SIZE, grid_bucket, grid_point


def check_cut_off(cut_off: float) -> None:
    if cut_off is None or not (0.0 <= float(cut_off) <= 1.0):
        raise ValueError(f"cut_off must lie in [0, 1], got {cut_off!r}")


def grid_counts(scored: DataFrame, group: Sequence[str] = (), score: str = "pred_pd",
                label: str = "label") -> DataFrame:
    """Per group and grid bucket k: rows, labelled and label-1 rows, and those exactly on grid point k.

    A row with a null, NaN or negative score has no bucket (k is null) but still
    counts in the group's total.
    """
    g = [F.col(c) for c in group]
    s = F.col(score).cast("double")
    k = grid_bucket(s)
    on_point = s == grid_point(k)
    pos, known = F.col("_label") == 1, F.col("_label").isNotNull()
    return (scored.select(*g, k.alias("k"), on_point.alias("_on"), F.col(label).alias("_label"))
            .groupBy(*group, "k")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(pos).alias("n_pos"), F.count_if(known).alias("n_known"),
                 F.count_if("_on").alias("n_on"), F.count_if(F.col("_on") & pos).alias("n_on_pos"),
                 F.count_if(F.col("_on") & known).alias("n_on_known")))


def sweep_from_counts(counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """The full sweep, one row per group and k = 0..999, from :func:`grid_counts`.

    Columns: group, k, threshold, flagged (score >= threshold), coverage,
    precision, plus what :func:`chosen_confusion` needs: rows strictly above the
    threshold (``strict``, and of these ``strict_pos`` with label 1 and
    ``strict_known`` with any) and the same totals of the group.
    """
    g = list(group)
    totals = counts.groupBy(*g).agg(F.sum("n").alias("total"), F.sum("n_pos").alias("total_pos"),
                                    F.sum("n_known").alias("total_known"))
    grid = totals.select(*g, "total", "total_pos", "total_known",
                         F.explode(F.sequence(F.lit(0), F.lit(GRID_SIZE - 1))).alias("k"))
    per_k = counts.where(F.col("k").isNotNull())
    joined = grid.join(per_k, [*g, "k"], "left").na.fill(
        0, ["n", "n_pos", "n_known", "n_on", "n_on_pos", "n_on_known"])
    w = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if g:
        w = Window.partitionBy(*g).orderBy(F.col("k").desc()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
    flagged = F.sum("n").over(w)
    flagged_pos = F.sum("n_pos").over(w)
    out = joined.select(*g, F.col("k").cast("int").alias("k"),
                        grid_point(F.col("k")).alias("threshold"),
                        flagged.cast("long").alias("flagged"),
                        flagged_pos.cast("long").alias("flagged_pos"), F.sum("n_known").over(w).alias("flagged_known"),
                        "n_on", "n_on_pos", "n_on_known", "total", "total_pos", "total_known")
    return out.select(
        *g, "k", "threshold", "flagged",
        F.when(F.col("total") > 0, F.col("flagged") / F.col("total")).otherwise(F.lit(0.0)).alias("coverage"),
        F.when(F.col("flagged") > 0, F.col("flagged_pos") / F.col("flagged")).otherwise(F.lit(0.0)).alias("precision"),
        (F.col("flagged") - F.col("n_on")).alias("strict"),
        (F.col("flagged_pos") - F.col("n_on_pos")).alias("strict_pos"),
        (F.col("flagged_known") - F.col("n_on_known")).alias("strict_known"),
        "total", "total_pos", "total_known")


SWEEP_COLUMNS = ["k", "threshold", "flagged", "coverage", "precision"]


def threshold_sweep(scored: DataFrame, group: Sequence[str] = (), score: str = "pred_pd",
                    label: str = "label") -> DataFrame:
    """For each k = 0..999: flagged rows (score >= k*0.001), coverage and precision.

    Coverage divides by all scored rows, null scores included; precision counts
    label 1 among flagged rows (a null label is not 1); both are 0 when undefined.
    """
    full = sweep_from_counts(grid_counts(scored, group, score, label), group)
    return full.select(*group, *SWEEP_COLUMNS)


def threshold_candidates(sweep: DataFrame, cut_off: float = 0.35, limit: int = 50) -> DataFrame:
    """The ``limit`` lowest-coverage grid points whose coverage still reaches ``cut_off``.

    This is a top-k report over the 1,000-row sweep, so the limit is the feature.
    """
    check_cut_off(cut_off)
    w = Window.orderBy("coverage", "threshold")
    return (sweep.where(F.col("coverage") >= F.lit(float(cut_off)))
            .select(F.row_number().over(w).cast("int").alias("rank"), *SWEEP_COLUMNS)
            .where(F.col("rank") <= limit))


def select_thresholds(sweep: DataFrame, cut_off: float = 0.35, group: Sequence[str] = ()) -> DataFrame:
    """Per group: the grid point with the smallest coverage >= cut_off, ties to the
    smallest threshold.  Groups where no point qualifies are absent."""
    check_cut_off(cut_off)
    keep = [c for c in sweep.columns if c not in group]
    best = F.min_by(F.struct(*keep), F.struct("coverage", "threshold"))
    return (sweep.where(F.col("coverage") >= F.lit(float(cut_off)))
            .groupBy(*group).agg(best.alias("_b"))
            .select(*group, "_b.*"))


def chosen_confusion(sweep: DataFrame, cut_off: float = 0.35, group: Sequence[str] = ()) -> DataFrame:
    """Per group: the chosen threshold and the confusion counts of the strict flag at it.

    Takes the full sweep, so the scored rows are not read again.  Rows without a
    label count in ``rows`` and ``flagged_share`` only.  Where no point reaches
    ``cut_off``, the threshold is null and nothing is flagged.
    """
    check_cut_off(cut_off)
    reached = F.when(F.col("coverage") >= F.lit(float(cut_off)), F.struct("coverage", "threshold"))
    best = sweep.groupBy(*group).agg(
        F.min_by(F.struct("threshold", "strict", "strict_pos", "strict_known"), reached).alias("_b"),
        *[F.max(c).alias(c) for c in ("total", "total_pos", "total_known")])
    flagged, tp, known = (F.coalesce(f"_b.{c}", F.lit(0)) for c in ("strict", "strict_pos", "strict_known"))
    counts = {"tp": tp, "fp": known - tp, "fn": F.col("total_pos") - tp,
              "tn": F.col("total_known") - known - F.col("total_pos") + tp}
    return best.select(*group, F.col("_b.threshold").alias("threshold"), F.col("total").cast("long").alias("rows"),
                       (flagged / F.col("total")).alias("flagged_share"),
                       *[count.cast("long").alias(name) for name, count in counts.items()])


def flag_column(score: str, threshold, inclusive: bool = False) -> "F.Column":
    """1 when ``score > threshold`` (or equals it, if ``inclusive``), else 0.  Null or NaN
    scores, or a null threshold, give 0."""
    s = F.col(score)
    t = threshold if not isinstance(threshold, (int, float)) else F.lit(float(threshold))
    return F.when(s.isNotNull() & ~F.isnan(s) & (s >= t if inclusive else s > t), F.lit(1)).otherwise(F.lit(0))
