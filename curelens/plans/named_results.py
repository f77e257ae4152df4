"""One result table for each production model, read and published by catalogue name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curelens.operators import dedup, thresholds
from curelens.operators.scored import labelled_scores
from curelens.plans.common import CHALLENGER_MODEL, MAIN_MODEL, TARGET_COVERAGE, with_scored
from curelens.session import dataset_key
from curelens.sinks.tables import name_tables, replace_table, sink_conform

MODELS = (MAIN_MODEL, CHALLENGER_MODEL)


def publish_results(spark: SparkSession, scores_table: str, features_table: str, identifier: str = "dod_results",
                    models: Sequence[str] = MODELS, cut_off: float = TARGET_COVERAGE) -> DataFrame:
    """Publish each model's scored, flagged and labelled loan-days as ``<identifier>_<model>``.

    Inputs are catalogue tables.  Every model gets its own threshold, the one with the smallest
    coverage of at least ``cut_off``.  Nothing is published unless all models have scores, so
    a failed run leaves every earlier table.  Returns the tables as they read by name, with
    ``MODEL_NAME`` in front.
    """
    master = dedup.master_scores_upsert(spark.table(scores_table)).where(F.col("model_name").isin(*models))
    rows = labelled_scores(master, dedup.day_labels(spark.table(features_table)), None).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sweep = thresholds.sweep_from_counts(thresholds.grid_counts(rows, ["model_name"]), ["model_name"])
        found = {row["model_name"]: row["threshold"] for row in thresholds.chosen_confusion(sweep, cut_off, ["model_name"]).collect()}
        for model in models:
            if model not in found:
                raise ValueError(f"{model} has no scores; no result table is changed")
            if found[model] is None:
                raise ValueError(f"no threshold of {model} reaches the target coverage; no result table is changed")
        published = []
        for model in models:
            flag = thresholds.flag_column("pred_pd", found[model]).alias("pred_pd_binary_tc_thresh")
            result = rows.where(F.col("model_name") == model).select(
                "loan_id", "full_date", "user_id", "pred_pd", flag, F.col("label").alias("auto_cure_flag"))
            table = replace_table(sink_conform(result), f"{identifier}_{model.lower()}")
            published.append(table.select(F.lit(model).alias("MODEL_NAME"), "*"))
    finally:
        rows.unpersist()
    both = published[0]
    for table in published[1:]:
        both = both.unionByName(table)
    return both


def named_result_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name the tables of a folder in a catalogue schema and publish both production models'
    results beside them."""
    schema = name_tables(spark, base_dir, f"collections_{dataset_key(base_dir)}", ["model_scores", "loan_features"])
    return publish_results(spark, f"{schema}.model_scores", f"{schema}.loan_features", f"{schema}.dod_results")


# Expected-result SQL (DuckDB): every model's rows with its own threshold.
NAMED_RESULT_PUBLISH_SQL = with_scored("picked AS (SELECT * FROM scored WHERE model_name IN ('DS_MODEL', 'ANALYTICS_MODEL'))", """grid AS (SELECT k, k * CAST(0.001 AS DOUBLE) AS t FROM range(1000) r(k)),
cover AS (SELECT model_name, t, count(*) FILTER (WHERE pred_pd >= t AND NOT isnan(pred_pd)) / count(*) AS c FROM picked, grid GROUP BY ALL),
chosen AS (SELECT model_name, arg_min(t, (c, t)) AS t FROM cover WHERE c >= 0.35 GROUP BY model_name)""") + """SELECT model_name AS MODEL_NAME, loan_id AS LOAN_ID, full_date AS FULL_DATE, user_id AS USER_ID, pred_pd AS PRED_PD,
       CASE WHEN pred_pd > t AND NOT isnan(pred_pd) THEN 1 ELSE 0 END AS PRED_PD_BINARY_TC_THRESH, label AS AUTO_CURE_FLAG
FROM picked JOIN chosen USING (model_name)"""
