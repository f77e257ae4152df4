"""Scoring runs: training, the daily run, incremental reruns and a resumable backfill."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F


def test_combined_prediction_run_is_replayable(spark, sf001):
    from curelens.plans import scores
    table = "runs_comb"
    first = scores.combined_prediction_run(spark, sf001, table_name=table)
    n = first.count()
    assert n == scores.module_score_assembly(spark, sf001).count()
    assert first.where((F.col("pred_pd") < 0) | (F.col("pred_pd") > 1) | F.col("pred_pd").isNull()).count() == 0
    again = scores.combined_prediction_run(spark, sf001, table_name=table)
    assert again.count() == n and again.exceptAll(first).count() == 0
    master = scores.read_master(spark, table)
    assert master.where(F.col("model_name") != "COMBINED_MODEL").count() == scores.master_scores_upsert(
        spark, sf001, "runs_m").count()
