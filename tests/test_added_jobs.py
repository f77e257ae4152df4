"""Manifest round trip, whole-table scoring, the incremental scan and truncation."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from curelens.plans import features, scoring
from tests import brute


def test_csv_manifest_round_trip(spark, sf001):
    got = features.csv_manifest_scan(spark, sf001).orderBy("file_order").collect()
    want = brute.load(sf001, "model_features").sort_values("position")
    assert [(r["position"], r["variables"]) for r in got] == list(zip(want["position"], want["variables"]))
    types = brute.logical_types(brute.load(sf001, "feature_catalogue"))
    assert all(r["logical_type"] == types.get(r["variables"], "Others") for r in got)


def test_incremental_scan_window(spark, sf001):
    rows = scoring.incremental_scan(spark, sf001, run_id=1180, end="2026-05-31")
    days = {r[0] for r in rows.select(F.to_date("FULL_DATE")).distinct().collect()}
    assert min(days) >= dt.date(2026, 5, 25) and max(days) < dt.date(2026, 5, 31)
    raw = brute.load(sf001, "loan_features")
    d = raw["FULL_DATE"].dt.date
    assert rows.count() == int(((d >= dt.date(2026, 5, 25)) & (d < dt.date(2026, 5, 31))).sum())


def test_batch_score_covers_every_row(spark, sf0001):
    out = scoring.batch_score(spark, sf0001)
    assert out.columns == ["LOAN_ID", "FULL_DATE", "LOADED_AT", "PRED_PD"]
    assert out.count() == len(brute.load(sf0001, "loan_features"))
    assert out.where(F.col("PRED_PD").isNull() | (F.col("PRED_PD") < 0) | (F.col("PRED_PD") > 1)).count() == 0
