"""Model monitoring: score drift (PSI, KL), z-scores, feature drift, information
value, principal components and the daily monitoring table."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curelens.operators import change_points, cleaning, drift, ranking
from curelens.operators.features import CATEGORICAL, NUMERICAL, ROW_KEYS, FeatureSpec, long_form
from curelens.plans.common import (BASELINE_END, BASELINE_START, SPLIT_DATE, master_scores,
                                   scored_rows, spec, table)
from curelens.plans.features import split_parts
from curelens.sinks.tables import replace_table, result_name
from curelens.sources.tables import as_date, in_date_window

IV_KEEP = 0.01          # information value needed to keep a feature
PCA_VARIANCE = 0.70     # share of variance the selected components reach


def _valid_scores(master: DataFrame) -> DataFrame:
    return master.where(F.col("pred_pd").isNotNull() & ~F.isnan("pred_pd"))


def _baseline(start, end):
    return in_date_window(F.col("full_date"), start, end)


def score_psi(spark: SparkSession, base_dir: str, baseline_start=BASELINE_START,
              baseline_end=BASELINE_END) -> DataFrame:
    """PSI of each model's daily score bands against its baseline period."""
    d = drift.score_drift(_valid_scores(master_scores(spark, base_dir)), _baseline(baseline_start, baseline_end))
    return d.select("model_name", "day", "psi")


def kl_divergence(spark: SparkSession, base_dir: str, baseline_start=BASELINE_START,
                  baseline_end=BASELINE_END) -> DataFrame:
    """KL divergence of each model's daily score bands from its baseline period."""
    d = drift.score_drift(_valid_scores(master_scores(spark, base_dir)), _baseline(baseline_start, baseline_end))
    return d.select("model_name", "day", "kl")


def score_z_score(spark: SparkSession, base_dir: str, baseline_start=BASELINE_START,
                  baseline_end=BASELINE_END) -> DataFrame:
    """Per model and day: z-score of the day's mean score against the model's
    baseline distribution, z = (mean_day - mean_base) / (sd_base / sqrt(n_day));
    the labelled-row cure rate of the day is reported beside it."""
    rows = scored_rows(spark, base_dir, None).where(F.col("pred_pd").isNotNull() & ~F.isnan("pred_pd"))
    base = (rows.where(_baseline(baseline_start, baseline_end)).groupBy("model_name")
            .agg(F.avg("pred_pd").alias("baseline_mean"), F.stddev_samp("pred_pd").alias("baseline_sd")))
    day = rows.groupBy("model_name", "day").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.avg("pred_pd").alias("mean_pd"),
        F.avg(F.col("label").cast("double")).alias("cure_rate"))
    j = day.join(base, "model_name", "left")
    z = (F.col("mean_pd") - F.col("baseline_mean")) / (F.col("baseline_sd") / F.sqrt(F.col("rows")))
    return j.select("model_name", "day", "rows", "mean_pd", "baseline_mean", "baseline_sd",
                    F.when(F.col("baseline_sd") > 0, z).alias("z_score"), "cure_rate")


def model_monitoring_run(spark: SparkSession, base_dir: str, baseline_start=BASELINE_START,
                         baseline_end=BASELINE_END, table_name: str | None = None) -> DataFrame:
    """Daily monitoring table per model: rows, Gini, KS, PSI and KL; published."""
    keys = ["model_name", "day"]
    rows = scored_rows(spark, base_dir, None).select(*keys, "full_date", "pred_pd", "label")
    # Four aggregates read these rows, so they are kept until the table is written.
    rows = rows.where(F.col("pred_pd").isNotNull() & ~F.isnan("pred_pd")).persist()
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    labelled = rows.where(F.col("label").isNotNull())
    cum = ranking.cumulative_distribution(ranking.score_distribution(labelled, keys), keys)
    gini = ranking.auc_from_cumulative(cum, keys).select(*keys, "gini")
    ks = ranking.ks_from_cumulative(cum, keys).select(*keys, "ks")
    d = drift.score_drift(rows, _baseline(baseline_start, baseline_end))
    out = (counts.join(gini, keys, "left").join(ks, keys, "left").join(d, keys, "left")
           .select(*keys, "rows", "gini", "ks", "psi", "kl"))
    try:
        return replace_table(out, table_name or result_name("monitoring", base_dir))
    finally:
        rows.unpersist()


def _numeric_long(spark: SparkSession, base_dir: str) -> tuple:
    return table(spark, base_dir, "loan_features"), spec(spark, base_dir)


def feature_psi(spark: SparkSession, base_dir: str, split=SPLIT_DATE) -> DataFrame:
    """PSI of every numerical model feature, out-of-time part against training part,
    on decile bins of the training values."""
    features, s = _numeric_long(spark, base_dir)
    instant = dt.datetime.combine(as_date(split), dt.time())
    parts = split_parts(features, instant)
    names = s.of_type(NUMERICAL)
    wide = parts.select(*ROW_KEYS, "part", *[cleaning.imputed_numeric(n, s.physical[n]).alias(n) for n in names])
    values = long_form(wide, [*ROW_KEYS, "part"], names, "double")
    return drift.binned_psi(values).select("feature", "psi", "bins")


def labelled_training_rows(features: DataFrame, split=SPLIT_DATE) -> DataFrame:
    """The rows up to the split date whose outcome is known."""
    instant = dt.datetime.combine(as_date(split), dt.time())
    return split_parts(features, instant).where((F.col("part") == "train") & F.col("AUTO_CURE_FLAG").isNotNull())


def information_values(train: DataFrame, s: FeatureSpec) -> DataFrame:
    """``(feature, iv)`` of the features for the label; none for a feature without rows."""
    train = train.withColumn("_label", F.col("AUTO_CURE_FLAG"))
    cats = s.of_type(CATEGORICAL)
    nums = s.not_of_type(CATEGORICAL)
    num_cells = [(cleaning.imputed_numeric(n, s.physical[n]) if s.logical[n] == NUMERICAL
                  else cleaning.coerced(n, s.physical[n])).alias(n) for n in nums]
    wide = train.select("_label", *num_cells, *[cleaning.imputed_categorical(n).alias(n) for n in cats])
    # Rows are counted once per (feature, label, distinct value); edges, bins
    # and the per-bin label counts are computed on those counts.
    num_counts = (long_form(wide, ["_label"], nums, "double")
                  .groupBy("feature", "_label", F.col("value").alias("v")).agg(F.count(F.lit(1)).alias("c")))
    num_counts = drift.ranged_counts(num_counts)
    edges = drift.decile_edges_from_counts(num_counts.where(F.col("v").isNotNull()))
    num_binned = (num_counts.join(F.broadcast(edges), "feature", "left")
                  .select("feature", "_label", "c",
                          F.when(F.col("v").isNull(), F.lit("null"))
                          .otherwise(drift.bin_index(F.col("v"), F.coalesce(
                              "edges", F.array().cast("array<double>"))).cast("string")).alias("bin")))
    cat_binned = (long_form(wide, ["_label"], cats, "string")
                  .groupBy("feature", "_label", F.concat(F.lit("="), F.col("value")).alias("bin"))
                  .agg(F.count(F.lit(1)).alias("c")))
    return drift.information_value(num_binned.unionByName(cat_binned), label="_label", weight="c")


def information_value_screen(spark: SparkSession, base_dir: str, split=SPLIT_DATE,
                             keep_at: float = IV_KEEP) -> DataFrame:
    """Information value of each listed feature for the label on the training part."""
    features, s = _numeric_long(spark, base_dir)
    iv = information_values(labelled_training_rows(features, split), s)
    listed = spark.createDataFrame([(i, n) for i, n in enumerate(s.names)], "ordinal int, feature string")
    return (F.broadcast(listed).join(iv, "feature", "left")
            .select("ordinal", "feature", F.coalesce("iv", F.lit(0.0)).alias("iv"))
            .withColumn("keep", F.col("iv") >= F.lit(keep_at)).orderBy("ordinal").drop("ordinal"))


def pca_variance_components(spark: SparkSession, base_dir: str, target: float = PCA_VARIANCE) -> DataFrame:
    """Eigenvalues of the correlation matrix of the standardized numerical model
    features: explained share per component, cumulative share, and the
    components needed to reach ``target``.

    The p x p correlation matrix is computed by Spark (one distributed pass);
    only that matrix (p = number of features) is decomposed on the driver.
    """
    features, s = _numeric_long(spark, base_dir)
    names = s.of_type(NUMERICAL)

    def value(n):
        v = cleaning.coerced(n, s.physical[n])
        v = F.when(v.isin(float("inf"), float("-inf")), F.lit(None)).otherwise(v)
        return F.coalesce(v, F.lit(cleaning.MISSING_NUM)).alias(n)

    wide = features.select(*[value(n) for n in names]).cache()
    sds = wide.agg(*[F.stddev_samp(n).alias(n) for n in names]).first()
    varying = [n for n in names if sds[n] is not None and sds[n] > 0]
    schema = "k int, explained double, cumulative double, selected boolean"
    if not varying:
        wide.unpersist()
        return spark.createDataFrame([], schema)
    vec = VectorAssembler(inputCols=varying, outputCol="_v").transform(wide).select("_v")
    corr = np.array(Correlation.corr(vec, "_v").first()[0].toArray())
    eig = np.sort(np.linalg.eigvalsh(corr))[::-1]
    p = len(varying)
    explained = [float(e) / p for e in eig]
    cumulative = np.cumsum(explained).tolist()
    rows = [(k + 1, explained[k], float(cumulative[k]), (cumulative[k - 1] if k else 0.0) < target)
            for k in range(p)]
    wide.unpersist()
    return spark.createDataFrame(rows, schema)


# Expected-result SQL (DuckDB) for the score drift jobs.
_SCORE_BINS = """WITH master AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id, full_date, model_name
                                              ORDER BY scored_at DESC) AS rn FROM model_scores) WHERE rn = 1),
v AS (SELECT model_name, CAST(full_date AS DATE) AS day, least(floor(pred_pd * 10), 9) AS bin,
             CAST(full_date AS DATE) >= DATE '2026-03-01' AND CAST(full_date AS DATE) < DATE '2026-04-01' AS base
      FROM master WHERE pred_pd IS NOT NULL AND NOT isnan(pred_pd) AND pred_pd >= 0 AND pred_pd <= 1),
ac AS (SELECT model_name, day, bin, count(*) AS c FROM v GROUP BY ALL),
a AS (SELECT model_name, day, bin, c / sum(c) OVER (PARTITION BY model_name, day) AS a FROM ac),
ec AS (SELECT model_name, bin, count(*) AS c FROM v WHERE base GROUP BY ALL),
e AS (SELECT model_name, bin, c / sum(c) OVER (PARTITION BY model_name) AS e FROM ec),
days AS (SELECT DISTINCT model_name, day FROM v),
has AS (SELECT DISTINCT model_name FROM e)
SELECT d.model_name, d.day,
       CASE WHEN d.model_name IN (SELECT model_name FROM has) THEN coalesce(
         (SELECT sum({term}) FROM a JOIN e USING (model_name, bin)
          WHERE a.model_name = d.model_name AND a.day = d.day AND a.a > 0 AND e.e > 0), 0.0) END AS {name}
FROM days d"""

SCORE_PSI_SQL = _SCORE_BINS.format(term="(a.a - e.e) * ln(a.a / e.e)", name="psi")
KL_DIVERGENCE_SQL = _SCORE_BINS.format(term="a.a * ln(a.a / e.e)", name="kl")


def drift_onset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Since when each model's scores have run at their present level, and the levels before."""
    scores = master_scores(spark, base_dir).withColumn("day", F.to_date("full_date"))
    return change_points.level_changes(scores, "model_name", "day", "pred_pd")
