"""Inputs shared by the jobs: master scores, day labels, scored rows, feature spec."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from curelens.operators import dedup
from curelens.operators.features import FeatureSpec, feature_spec
from curelens.operators.scored import labelled_scores
from curelens.sinks import files
from curelens.sources.tables import CATALOG, read_table, table_path

MAIN_MODEL = "DS_MODEL"
CHALLENGER_MODEL = "ANALYTICS_MODEL"
TARGET_COVERAGE = 0.35
SPLIT_DATE = dt.date(2026, 5, 15)
BASELINE_START, BASELINE_END = dt.date(2026, 3, 1), dt.date(2026, 4, 1)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def master_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup.master_scores_upsert(table(spark, base_dir, "model_scores"))


def day_labels(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    return dedup.day_labels(table(spark, base_dir, "loan_features"), extra)


def scored_rows(spark: SparkSession, base_dir: str, model: str | None = MAIN_MODEL,
                start=None, end=None, extra=()) -> DataFrame:
    """Master score rows of ``model`` in the window, labelled from the feature table."""
    return labelled_scores(master_scores(spark, base_dir), day_labels(spark, base_dir, extra),
                           model, start, end, extra)


# Resolved feature specs by (session, folder), reused while the two manifests
# and the feature table's schema file keep their modification times.
_SPECS: dict = {}


def spec(spark: SparkSession, base_dir: str) -> FeatureSpec:
    """The model's ordered features with logical and stored types (manifests read once)."""
    names = ("loan_features", "model_features", "feature_catalogue")
    if base_dir.startswith(CATALOG):
        return feature_spec(*(table(spark, base_dir, n) for n in names))
    stamp = tuple(files.modified(spark, table_path(base_dir, n)) for n in names)
    key = (id(spark), base_dir)
    hit = _SPECS.get(key)
    if hit is not None and hit[0] == stamp:
        return hit[1]
    resolved = feature_spec(*(table(spark, base_dir, n) for n in names))
    _SPECS[key] = (stamp, resolved)
    return resolved


# Expected-result SQL (DuckDB, tables registered as views by name) shared by the
# checks of the evaluation jobs: the master score table, the day labels and
# the labelled score rows.
MASTER_CTE = """master AS (
  SELECT loan_id, full_date, model_name, user_id, model_version, pred_pd, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, full_date, model_name ORDER BY scored_at DESC) AS rn
    FROM model_scores) WHERE rn = 1)"""

LABELS_CTE = """labels AS (
  SELECT LOAN_ID, day, AUTO_CURE_FLAG, USER_TYPE FROM (
    SELECT LOAN_ID, CAST(FULL_DATE AS DATE) AS day, AUTO_CURE_FLAG, USER_TYPE,
           row_number() OVER (PARTITION BY LOAN_ID, CAST(FULL_DATE AS DATE)
                              ORDER BY LOADED_AT DESC, FULL_DATE DESC) AS rn
    FROM loan_features WHERE FULL_DATE IS NOT NULL) WHERE rn = 1)"""

SCORED_CTE = """scored AS (
  SELECT m.*, CAST(m.full_date AS DATE) AS day, l.AUTO_CURE_FLAG AS label, l.USER_TYPE AS user_type
  FROM master m LEFT JOIN labels l ON l.LOAN_ID = m.loan_id AND l.day = CAST(m.full_date AS DATE))"""

USABLE = "label IS NOT NULL AND pred_pd IS NOT NULL AND NOT isnan(pred_pd)"


def with_scored(*ctes: str) -> str:
    """``WITH master, labels, scored, <ctes>``."""
    return "WITH " + ",\n".join([MASTER_CTE, LABELS_CTE, SCORED_CTE, *ctes]) + "\n"
