"""Evaluation jobs over the master score table: thresholds, flags and model quality.

Scored rows are the master score rows of a model (latest score per loan, day
and model) labelled with the loan-day's observed auto-cure flag.  Every job
ends in aggregates of bounded size (1,000 grid points, ten bands, one row per
model/day/segment); only the single chosen threshold is ever collected.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curelens.functions.grid import score_band
from curelens.functions.numbers import trim_ascii
from curelens.operators import ranking, segments, thresholds
from curelens.operators.cleaning import imputed_categorical
from curelens.operators.scored import usable
from curelens.plans.common import (CHALLENGER_MODEL, MAIN_MODEL, MASTER_CTE, TARGET_COVERAGE, USABLE,
                                   day_labels, master_scores, scored_rows, table, with_scored)
from curelens.sources.tables import as_date, in_date_window


def threshold_sweep(spark: SparkSession, base_dir: str, model: str = MAIN_MODEL,
                    start=None, end=None) -> DataFrame:
    """For each of the 1,000 grid thresholds: rows reaching it, coverage, precision."""
    return thresholds.threshold_sweep(scored_rows(spark, base_dir, model, start, end))


def threshold_candidates(spark: SparkSession, base_dir: str, model: str = MAIN_MODEL,
                         start=None, end=None, cut_off: float = TARGET_COVERAGE) -> DataFrame:
    """The 50 lowest-coverage thresholds still flagging at least ``cut_off`` of the rows."""
    sweep = threshold_sweep(spark, base_dir, model, start, end)
    return thresholds.threshold_candidates(sweep, cut_off)


def select_threshold_or_fail(sweep: DataFrame, cut_off: float) -> DataFrame:
    # A global aggregate always yields one row; raise_error fails the job lazily
    # when no grid point reaches the target.
    thresholds.check_cut_off(cut_off)
    best = F.min_by(F.struct("threshold", "coverage", "flagged"), F.struct("coverage", "threshold"))
    picked = sweep.where(F.col("coverage") >= F.lit(float(cut_off))).agg(best.alias("_b"))
    fail = F.raise_error(F.lit("no threshold reaches the target coverage"))
    return picked.select(
        F.when(F.col("_b").isNull(), fail.cast("double")).otherwise(F.col("_b.threshold")).alias("threshold"),
        F.col("_b.coverage").alias("coverage"), F.col("_b.flagged").alias("flagged"))


def threshold_select(spark: SparkSession, base_dir: str, model: str = MAIN_MODEL,
                     start=None, end=None, cut_off: float = TARGET_COVERAGE) -> DataFrame:
    """The threshold with the smallest coverage still >= ``cut_off`` (ties: smallest threshold)."""
    return select_threshold_or_fail(threshold_sweep(spark, base_dir, model, start, end), cut_off)


def chosen_threshold(scored: DataFrame, cut_off: float = TARGET_COVERAGE) -> float:
    """Collect the one chosen threshold for ``scored`` (an aggregate of one row)."""
    sweep = thresholds.threshold_sweep(scored)
    return float(select_threshold_or_fail(sweep, cut_off).first()["threshold"])


def decision_flag(spark: SparkSession, base_dir: str, model: str = MAIN_MODEL, start=None,
                  end=None, cut_off: float = TARGET_COVERAGE, inclusive: bool = False) -> DataFrame:
    """Each scored row with flag 1 when its score is above the chosen threshold
    (``inclusive``: or equal to it)."""
    rows = scored_rows(spark, base_dir, model, start, end)
    t = chosen_threshold(rows, cut_off)
    return rows.select("loan_id", "full_date", "model_name", "pred_pd",
                       thresholds.flag_column("pred_pd", t, inclusive).alias("flag"))


def confusion(rows: DataFrame, flag, group: Sequence[str] = (), label: str = "label") -> DataFrame:
    """tp, fp, fn, tn, precision and recall of ``flag`` on rows with a label."""
    lab = F.col(label)
    f = flag == 1
    agg = (rows.where(lab.isNotNull()).groupBy(*group)
           .agg(F.count_if(f & (lab == 1)).alias("tp"), F.count_if(f & (lab != 1)).alias("fp"),
                F.count_if(~f & (lab == 1)).alias("fn"), F.count_if(~f & (lab != 1)).alias("tn")))
    return agg.select(*group, *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")], *_ratios())


def _ratios() -> list[Column]:
    """Precision and recall from the confusion counts; 0 when undefined."""
    return [
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0).alias("recall")]


def precision_recall(spark: SparkSession, base_dir: str, model: str = MAIN_MODEL, start=None,
                     end=None, cut_off: float = TARGET_COVERAGE) -> DataFrame:
    """Confusion counts, precision and recall of the threshold flag (labelled rows only)."""
    counts = thresholds.grid_counts(scored_rows(spark, base_dir, model, start, end))
    found = thresholds.chosen_confusion(thresholds.sweep_from_counts(counts), cut_off)
    fail = F.raise_error(F.lit("no threshold reaches the target coverage")).cast("long")
    return found.withColumn("tp", F.when(F.col("threshold").isNull(), fail).otherwise(F.col("tp"))).select(
        "tp", "fp", "fn", "tn", *_ratios())


def roc_curve(spark: SparkSession, base_dir: str, model: str = MAIN_MODEL,
              start=None, end=None) -> DataFrame:
    """The ROC curve: one point per distinct score, plus the (+inf, 0, 0) start."""
    return ranking.roc_curve(scored_rows(spark, base_dir, model, start, end))


def roc_auc_gini(spark: SparkSession, base_dir: str, model: str = MAIN_MODEL,
                 start=None, end=None) -> DataFrame:
    """Exact AUC (ties count half) and Gini = 2*AUC - 1; null with one class."""
    out = ranking.roc_auc(scored_rows(spark, base_dir, model, start, end))
    # An empty input still reports one row of zero counts.
    return (out.unionByName(out.sparkSession.createDataFrame(
        [(0, 0, None, None)], "positives long, negatives long, auc double, gini double"))
        .agg(F.max("positives").alias("positives"), F.max("negatives").alias("negatives"),
             F.max("auc").alias("auc"), F.max("gini").alias("gini")))


def _with_all_groups(values: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    return groups.join(values, list(keys), "left")


def ks_statistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and day: max |tpr - fpr| over distinct scores and the smallest score at it."""
    rows = usable(scored_rows(spark, base_dir, None))
    keys = ["model_name", "day"]
    groups = rows.select(*keys).distinct()
    return _with_all_groups(ranking.ks_statistic(rows, keys), groups, keys).select(
        "model_name", "day", "ks", "ks_score")


def daily_model_metrics(spark: SparkSession, base_dir: str,
                        cut_off: float = TARGET_COVERAGE) -> DataFrame:
    """Per model and day: chosen threshold, flagged share, precision, recall, AUC and Gini.

    Each (model, day) group gets its own sweep and threshold.
    """
    keys = ["model_name", "day"]
    rows = scored_rows(spark, base_dir, None)
    sweep = thresholds.sweep_from_counts(thresholds.grid_counts(rows, keys), keys)
    found = thresholds.chosen_confusion(sweep, cut_off, keys)
    aucs = ranking.roc_auc(rows, keys)
    return (found.join(aucs.select(*keys, "auc", "gini"), keys, "left")
            .select("model_name", "day", "rows", "threshold", "flagged_share", *_ratios(), "auc", "gini"))


def score_band_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gains table per model over all days: ten score bands, cumulated from the top."""
    rows = usable(scored_rows(spark, base_dir, None))
    return ranking.gains_table(rows, score_band(F.col("pred_pd")), ["model_name"])


def gini_by_segment(spark: SparkSession, base_dir: str, model: str = MAIN_MODEL) -> DataFrame:
    """AUC and Gini of the main model within each borrower type (trimmed, upper-cased)."""
    rows = usable(scored_rows(spark, base_dir, model, extra=("USER_TYPE",)))
    seg = F.upper(trim_ascii(F.col("USER_TYPE")))
    rows = rows.withColumn("segment", F.when(seg.isNull() | (seg == "") | (seg == "--"), F.lit("MISSING"))
                           .otherwise(seg))
    aucs = ranking.roc_auc(rows, ["segment"])
    return aucs.select("segment", (F.col("positives") + F.col("negatives")).alias("rows"),
                       "positives", "auc", "gini")


def model_version_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model version: days served and exact AUC/Gini on its labelled rows."""
    keys = ["model_name", "model_version"]
    rows = scored_rows(spark, base_dir, None)
    span = rows.groupBy(*keys).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    aucs = ranking.roc_auc(rows, keys)
    return (span.join(aucs, keys, "left")
            .select(*keys, "first_day", "last_day",
                    F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("positives", F.lit(0)).cast("long").alias("positives"), "auc", "gini"))


def paired_scores(spark: SparkSession, base_dir: str, champion: str, challenger: str) -> DataFrame:
    """Labelled loan-days that both models scored, with the scores side by side."""
    rows = scored_rows(spark, base_dir, None).where(F.col("model_name").isin(champion, challenger))
    rows = usable(rows)
    return (rows.groupBy("loan_id", "day")
            .agg(F.max(F.when(F.col("model_name") == champion, F.col("pred_pd"))).alias("s_ds"),
                 F.max(F.when(F.col("model_name") == challenger, F.col("pred_pd"))).alias("s_anl"),
                 F.max("label").alias("label"))
            .where(F.col("s_ds").isNotNull() & F.col("s_anl").isNotNull()))


def champion_challenger_auc(spark: SparkSession, base_dir: str, champion: str = MAIN_MODEL,
                            challenger: str = CHALLENGER_MODEL) -> DataFrame:
    """Per day, AUC of both production models on the loan-days both scored."""
    pair = paired_scores(spark, base_dir, champion, challenger)
    counts = pair.groupBy("day").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    ds = ranking.roc_auc(pair, ["day"], score="s_ds").select("day", F.col("auc").alias("auc_ds"))
    anl = ranking.roc_auc(pair, ["day"], score="s_anl").select("day", F.col("auc").alias("auc_anl"))
    return (counts.join(ds, "day", "left").join(anl, "day", "left")
            .select("day", "rows", "auc_ds", "auc_anl", (F.col("auc_ds") - F.col("auc_anl")).alias("auc_diff")))


def auc_difference_test(spark: SparkSession, base_dir: str, champion: str = MAIN_MODEL,
                        challenger: str = CHALLENGER_MODEL) -> DataFrame:
    """Do both production models' AUCs differ by more than chance on the loan-days both scored?
    DeLong's test for dependent AUCs; one row."""
    pair = paired_scores(spark, base_dir, champion, challenger)
    pos, neg, first, second, var_pos, var_neg = ranking.paired_auc_figures(pair, "s_ds", "s_anl").first()
    difference = error = z = p = None
    if first is not None:
        difference = first - second
    if var_pos is not None and var_neg is not None:
        error = math.sqrt(var_pos / pos + var_neg / neg)
        if error > 0:
            z = difference / error
            p = math.erfc(abs(z) / math.sqrt(2))
    return spark.createDataFrame([(pos, neg, first, second, difference, error, z, p)],
                                 "positives long, negatives long, auc_ds double, auc_anl double, auc_diff double, "
                                 "std_error double, z double, p_value double")


SEGMENT_FEATURES = ("CITY", "DISBURSAL_YM", "LOAN_TYPE", "RISK_BUCKET", "USER_TYPE", "VERIFICATION_TYPE")


def weak_flag_segments(spark: SparkSession, base_dir: str, model: str = MAIN_MODEL, most_conditions: int = 3) -> DataFrame:
    """Groups of flagged loans that cure less often than all around them, so they can be called after all."""
    flagged = decision_flag(spark, base_dir, model).where("flag = 1").select("loan_id", F.to_date("full_date").alias("day"))
    labels = day_labels(spark, base_dir, SEGMENT_FEATURES).where(F.col("AUTO_CURE_FLAG").isNotNull())
    rows = flagged.join(labels.withColumnRenamed("LOAN_ID", "loan_id"), ["loan_id", "day"])
    rows = rows.select("AUTO_CURE_FLAG", *[imputed_categorical(name).alias(name) for name in SEGMENT_FEATURES])
    found = segments.weak_segments(rows, SEGMENT_FEATURES, F.col("AUTO_CURE_FLAG") == 1, most_conditions)
    return found.select(F.array_join("conditions", " & ").alias("segment"), F.size("conditions").alias("conditions"),
                        "flagged", (F.col("good") / F.col("flagged")).alias("precision"))


def binned_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fast AUC/Gini per model over all history from 16,384 score buckets."""
    rows = scored_rows(spark, base_dir, None)
    return ranking.binned_auc(rows, ["model_name"]).select(
        "model_name", "positives", "negatives", "auc", "gini")


def exposure_by_score_band(spark: SparkSession, base_dir: str, day="2026-05-20",
                           model: str = MAIN_MODEL) -> DataFrame:
    """Principal at stake per score band of the main model on one day."""
    d = as_date(day)
    m = master_scores(spark, base_dir)
    m = m.where((F.col("model_name") == model)
                & in_date_window(F.col("full_date"), d, d + dt.timedelta(days=1)))
    m = m.where(F.col("pred_pd").isNotNull() & ~F.isnan("pred_pd"))
    loans = table(spark, base_dir, "loans").select("loan_id", "principal", F.lit(True).alias("_hit"))
    j = m.join(loans, "loan_id", "left").withColumn("band", score_band(F.col("pred_pd")))
    return (j.where(F.col("band").isNotNull()).groupBy("band")
            .agg(F.count_if(F.col("_hit")).cast("long").alias("loans"),
                 F.sum(F.when(F.col("_hit"), F.col("principal"))).alias("principal"),
                 F.count_if(F.col("_hit").isNull()).cast("long").alias("unmatched"))
            .select(F.col("band").cast("int").alias("band"), "loans", "principal", "unmatched"))


def approx_score_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of each model's scores (rank error about 1/accuracy of n)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    m = master_scores(spark, base_dir).where(F.col("pred_pd").isNotNull() & ~F.isnan("pred_pd"))
    agg = m.groupBy("model_name").agg(
        F.percentile_approx("pred_pd", qs, accuracy).alias("_v"))
    return agg.select("model_name", F.posexplode("_v").alias("_i", "value")).select(
        "model_name", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating the results of the jobs above by brute force.

_SWEEP_CTES = (
    "s AS (SELECT * FROM scored WHERE model_name = 'DS_MODEL')",
    "grid AS (SELECT CAST(k AS INTEGER) AS k, k * CAST(0.001 AS DOUBLE) AS threshold FROM range(1000) t(k))",
    "tot AS (SELECT count(*) AS n FROM s)",
    """sweep AS (
  SELECT g.k, g.threshold, CAST(count(s.pred_pd) AS BIGINT) AS flagged,
         CAST(count(s.pred_pd) FILTER (WHERE s.label = 1) AS BIGINT) AS flagged_pos
  FROM grid g LEFT JOIN s ON s.pred_pd >= g.threshold AND NOT isnan(s.pred_pd)
  GROUP BY g.k, g.threshold)""",
    """sweep_out AS (
  SELECT k, threshold, flagged,
         CASE WHEN (SELECT n FROM tot) > 0 THEN flagged / (SELECT n FROM tot) ELSE 0.0 END AS coverage,
         CASE WHEN flagged > 0 THEN flagged_pos / flagged ELSE 0.0 END AS precision
  FROM sweep)""",
    """chosen AS (SELECT threshold, coverage, flagged FROM sweep_out WHERE coverage >= 0.35
               ORDER BY coverage, threshold LIMIT 1)""",
)

THRESHOLD_SWEEP_SQL = with_scored(*_SWEEP_CTES) + "SELECT * FROM sweep_out"

THRESHOLD_SELECT_SQL = with_scored(*_SWEEP_CTES) + "SELECT * FROM chosen"

THRESHOLD_CANDIDATES_SQL = with_scored(*_SWEEP_CTES) + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coverage, threshold) AS INTEGER) AS rank,
         k, threshold, flagged, coverage, precision
  FROM sweep_out WHERE coverage >= 0.35) WHERE rank <= 50"""

DECISION_FLAG_SQL = with_scored(*_SWEEP_CTES) + """
SELECT loan_id, full_date, model_name, pred_pd,
       CASE WHEN pred_pd > (SELECT threshold FROM chosen) AND NOT isnan(pred_pd) THEN 1 ELSE 0 END AS flag
FROM s"""

PRECISION_RECALL_SQL = with_scored(*_SWEEP_CTES, """f AS (
  SELECT label, CASE WHEN pred_pd > (SELECT threshold FROM chosen) AND NOT isnan(pred_pd) THEN 1 ELSE 0 END AS flag
  FROM s WHERE label IS NOT NULL)""", """c AS (
  SELECT CAST(count(*) FILTER (WHERE flag = 1 AND label = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE flag = 1 AND label <> 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE flag = 0 AND label = 1) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE flag = 0 AND label <> 1) AS BIGINT) AS tn FROM f)""") + """
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c"""

# AUC by counting (positive, negative) pairs, ties one half.
_PAIR_AUC = """SELECT {keys} CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE label <> 1) AS BIGINT) AS negatives FROM u {group}"""

ROC_AUC_GINI_SQL = with_scored(
    f"u AS (SELECT pred_pd, label FROM scored WHERE model_name = 'DS_MODEL' AND {USABLE})",
    """pairs AS (SELECT sum(CASE WHEN p.pred_pd > n.pred_pd THEN 1.0 WHEN p.pred_pd = n.pred_pd THEN 0.5
                                ELSE 0.0 END) AS wins
              FROM u p JOIN u n ON p.label = 1 AND n.label <> 1)""",
    "pn AS (" + _PAIR_AUC.format(keys="", group="") + ")") + """
SELECT positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN (SELECT wins FROM pairs) / (positives * negatives) END AS auc,
       CASE WHEN positives > 0 AND negatives > 0 THEN 2 * (SELECT wins FROM pairs) / (positives * negatives) - 1 END AS gini
FROM pn"""

ROC_CURVE_SQL = with_scored(
    f"u AS (SELECT pred_pd, label FROM scored WHERE model_name = 'DS_MODEL' AND {USABLE})",
    "pn AS (" + _PAIR_AUC.format(keys="", group="") + ")") + """
SELECT CAST('inf' AS DOUBLE) AS threshold,
       CASE WHEN (SELECT negatives FROM pn) > 0 THEN 0.0 END AS fpr,
       CASE WHEN (SELECT positives FROM pn) > 0 THEN 0.0 END AS tpr
UNION ALL
SELECT d.pred_pd,
       CASE WHEN (SELECT negatives FROM pn) > 0
            THEN (SELECT count(*) FROM u WHERE u.label <> 1 AND u.pred_pd >= d.pred_pd) / (SELECT negatives FROM pn) END,
       CASE WHEN (SELECT positives FROM pn) > 0
            THEN (SELECT count(*) FROM u WHERE u.label = 1 AND u.pred_pd >= d.pred_pd) / (SELECT positives FROM pn) END
FROM (SELECT DISTINCT pred_pd FROM u) d"""

KS_STATISTIC_SQL = with_scored(
    f"u AS (SELECT model_name, day, pred_pd, label FROM scored WHERE {USABLE})",
    """pn AS (SELECT model_name, day, count(*) FILTER (WHERE label = 1) AS p,
                     count(*) FILTER (WHERE label <> 1) AS n FROM u GROUP BY ALL)""",
    """pts AS (
  SELECT d.model_name, d.day, d.pred_pd AS s,
         abs((SELECT count(*) FROM u WHERE u.model_name = d.model_name AND u.day = d.day
                AND u.label = 1 AND u.pred_pd >= d.pred_pd) * pn.n
           - (SELECT count(*) FROM u WHERE u.model_name = d.model_name AND u.day = d.day
                AND u.label <> 1 AND u.pred_pd >= d.pred_pd) * pn.p) AS gap, pn.p, pn.n
  FROM (SELECT DISTINCT model_name, day, pred_pd FROM u) d JOIN pn USING (model_name, day))""") + """
SELECT model_name, day,
       CASE WHEN min(p) > 0 AND min(n) > 0 THEN max(gap) / (min(p) * min(n)) END AS ks,
       CASE WHEN min(p) > 0 AND min(n) > 0 THEN min(s) FILTER (WHERE gap = (SELECT max(gap) FROM pts q
            WHERE q.model_name = pts.model_name AND q.day = pts.day)) END AS ks_score
FROM pts GROUP BY model_name, day"""

SCORE_BAND_GAINS_SQL = with_scored(
    f"""u AS (SELECT model_name, label, least(floor(pred_pd * 10), 9) AS band FROM scored
         WHERE {USABLE} AND pred_pd >= 0 AND pred_pd <= 1)""",
    """b AS (SELECT model_name, CAST(band AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS rows,
                  CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives FROM u GROUP BY ALL)""") + """
SELECT model_name, band, rows, positives, positives / rows AS cure_rate,
       sum(rows) OVER (PARTITION BY model_name ORDER BY band DESC) / sum(rows) OVER (PARTITION BY model_name) AS cum_row_share,
       CASE WHEN sum(positives) OVER (PARTITION BY model_name) > 0
            THEN sum(positives) OVER (PARTITION BY model_name ORDER BY band DESC)
                 / sum(positives) OVER (PARTITION BY model_name) END AS cum_positive_share
FROM b"""

_GROUP_AUC = """SELECT {keys}, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
  CAST(count(*) FILTER (WHERE label <> 1) AS BIGINT) AS negatives,
  (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END)
     FROM {src} p JOIN {src} n ON p.label = 1 AND n.label <> 1 AND {join}) AS wins
FROM {src} o GROUP BY {keys}"""

GINI_BY_SEGMENT_SQL = with_scored(
    f"""seg AS (SELECT pred_pd AS s, label,
          CASE WHEN upper(trim(user_type)) IS NULL OR upper(trim(user_type)) IN ('', '--') THEN 'MISSING'
               ELSE upper(trim(user_type)) END AS segment
        FROM scored WHERE model_name = 'DS_MODEL' AND {USABLE})""",
    "a AS (" + _GROUP_AUC.format(keys="segment", src="seg", join="p.segment = o.segment AND n.segment = o.segment") + ")") + """
SELECT segment, positives + negatives AS rows, positives,
       CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc,
       CASE WHEN positives > 0 AND negatives > 0 THEN 2 * wins / (positives * negatives) - 1 END AS gini
FROM a"""

MODEL_VERSION_COMPARISON_SQL = with_scored(
    f"v AS (SELECT model_name, model_version, pred_pd AS s, label FROM scored WHERE {USABLE})",
    "a AS (" + _GROUP_AUC.format(keys="model_name, model_version", src="v",
                                 join="p.model_name = o.model_name AND n.model_name = o.model_name "
                                      "AND p.model_version = o.model_version AND n.model_version = o.model_version") + ")",
    "span AS (SELECT model_name, model_version, min(day) AS first_day, max(day) AS last_day FROM scored GROUP BY ALL)") + """
SELECT model_name, model_version, first_day, last_day,
       CAST(coalesce(positives + negatives, 0) AS BIGINT) AS rows, CAST(coalesce(positives, 0) AS BIGINT) AS positives,
       CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc,
       CASE WHEN positives > 0 AND negatives > 0 THEN 2 * wins / (positives * negatives) - 1 END AS gini
FROM span LEFT JOIN a USING (model_name, model_version)"""

CHAMPION_CHALLENGER_AUC_SQL = with_scored(
    f"""pair AS (
  SELECT loan_id, day, max(pred_pd) FILTER (WHERE model_name = 'DS_MODEL') AS s_ds,
         max(pred_pd) FILTER (WHERE model_name = 'ANALYTICS_MODEL') AS s_anl, max(label) AS label
  FROM scored WHERE {USABLE} AND model_name IN ('DS_MODEL', 'ANALYTICS_MODEL') GROUP BY loan_id, day)""",
    "both_ AS (SELECT * FROM pair WHERE s_ds IS NOT NULL AND s_anl IS NOT NULL)",
    """a AS (SELECT o.day, CAST(count(*) AS BIGINT) AS rows, count(*) FILTER (WHERE label = 1) AS p,
                  count(*) FILTER (WHERE label <> 1) AS n,
          (SELECT sum(CASE WHEN x.s_ds > y.s_ds THEN 1.0 WHEN x.s_ds = y.s_ds THEN 0.5 ELSE 0.0 END)
             FROM both_ x JOIN both_ y ON x.label = 1 AND y.label <> 1 AND x.day = o.day AND y.day = o.day) AS w_ds,
          (SELECT sum(CASE WHEN x.s_anl > y.s_anl THEN 1.0 WHEN x.s_anl = y.s_anl THEN 0.5 ELSE 0.0 END)
             FROM both_ x JOIN both_ y ON x.label = 1 AND y.label <> 1 AND x.day = o.day AND y.day = o.day) AS w_anl
        FROM both_ o GROUP BY o.day)""") + """
SELECT day, rows, CASE WHEN p > 0 AND n > 0 THEN w_ds / (p * n) END AS auc_ds,
       CASE WHEN p > 0 AND n > 0 THEN w_anl / (p * n) END AS auc_anl,
       CASE WHEN p > 0 AND n > 0 THEN (w_ds - w_anl) / (p * n) END AS auc_diff
FROM a"""

EXPOSURE_BY_SCORE_BAND_SQL = "WITH " + MASTER_CTE + """,
m AS (SELECT loan_id, least(floor(pred_pd * 10), 9) AS band FROM master
      WHERE model_name = 'DS_MODEL' AND CAST(full_date AS DATE) = DATE '2026-05-20'
        AND pred_pd IS NOT NULL AND NOT isnan(pred_pd) AND pred_pd >= 0 AND pred_pd <= 1)
SELECT CAST(m.band AS INTEGER) AS band, CAST(count(l.loan_id) AS BIGINT) AS loans, sum(l.principal) AS principal,
       CAST(count(*) FILTER (WHERE l.loan_id IS NULL) AS BIGINT) AS unmatched
FROM m LEFT JOIN loans l ON l.loan_id = m.loan_id GROUP BY m.band"""

DAILY_MODEL_METRICS_SQL = with_scored(
    "grid AS (SELECT CAST(k AS INTEGER) AS k, k * CAST(0.001 AS DOUBLE) AS threshold FROM range(1000) t(k))",
    "grp AS (SELECT model_name, day, count(*) AS n FROM scored GROUP BY ALL)",
    """sweep AS (
  SELECT g.model_name, g.day, grid.threshold,
         CASE WHEN g.n > 0 THEN (SELECT count(*) FROM scored s WHERE s.model_name = g.model_name AND s.day = g.day
                                   AND s.pred_pd >= grid.threshold AND NOT isnan(s.pred_pd)) / g.n ELSE 0.0 END AS coverage
  FROM grp g, grid)""",
    """chosen AS (SELECT model_name, day, arg_min(threshold, (coverage, threshold)) AS threshold
               FROM sweep WHERE coverage >= 0.35 GROUP BY ALL)""",
    """f AS (SELECT s.*, c.threshold,
                  CASE WHEN s.pred_pd > c.threshold AND NOT isnan(s.pred_pd) THEN 1 ELSE 0 END AS flag
           FROM scored s LEFT JOIN chosen c USING (model_name, day))""",
    f"""pairs AS (
  SELECT p.model_name, p.day, sum(CASE WHEN p.pred_pd > n.pred_pd THEN 1.0 WHEN p.pred_pd = n.pred_pd THEN 0.5
                                        ELSE 0.0 END) AS wins
  FROM scored p JOIN scored n ON p.model_name = n.model_name AND p.day = n.day AND p.label = 1 AND n.label <> 1
  WHERE p.pred_pd IS NOT NULL AND NOT isnan(p.pred_pd) AND n.pred_pd IS NOT NULL AND NOT isnan(n.pred_pd)
  GROUP BY ALL)""",
    f"""cls AS (SELECT model_name, day, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS q
            FROM scored WHERE {USABLE} GROUP BY ALL)""") + """
SELECT f.model_name, f.day, CAST(count(*) AS BIGINT) AS rows, any_value(f.threshold) AS threshold,
       avg(f.flag) AS flagged_share,
       coalesce(count(*) FILTER (WHERE f.flag = 1 AND f.label = 1)
                / nullif(count(*) FILTER (WHERE f.flag = 1 AND f.label IS NOT NULL), 0), 0.0) AS precision,
       coalesce(count(*) FILTER (WHERE f.flag = 1 AND f.label = 1)
                / nullif(count(*) FILTER (WHERE f.label = 1), 0), 0.0) AS recall,
       CASE WHEN any_value(c.p) > 0 AND any_value(c.q) > 0 THEN coalesce(any_value(pr.wins), 0) / (any_value(c.p) * any_value(c.q)) END AS auc,
       CASE WHEN any_value(c.p) > 0 AND any_value(c.q) > 0 THEN 2 * coalesce(any_value(pr.wins), 0) / (any_value(c.p) * any_value(c.q)) - 1 END AS gini
FROM f LEFT JOIN cls c USING (model_name, day) LEFT JOIN pairs pr USING (model_name, day)
GROUP BY f.model_name, f.day"""
