"""Threshold search and rank metrics on small hand-checked inputs and against brute force."""

import math

import numpy as np
import pytest
from hypothesis import  strategies as st
from pyspark.sql import functions as F

from curelens.functions.grid import grid_bucket
from curelens.operators import thresholds
from curelens.plans.evaluation import select_threshold_or_fail

SCHEMA = "pred_pd double, label int"
EIGHT = [(0.9375, 1), (0.875, 1), (0.75, 1), (0.75, 0), (0.5, 0), (0.375, 1), (0.25, 0), (0.125, 0)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def sweep_rows(spark, rows):
    return {r["k"]: r for r in thresholds.threshold_sweep(frame(spark, rows)).collect()}


def test_candidates_are_ordered_and_capped(spark):
    sweep = thresholds.threshold_sweep(frame(spark, EIGHT))
    cands = thresholds.threshold_candidates(sweep, 0.35).collect()
    assert len(cands) == 50
    assert [r["rank"] for r in cands] == list(range(1, 51))
    assert cands[0]["threshold"] == 501 * 0.001
    keys = [(r["coverage"], r["threshold"]) for r in cands]
    assert keys == sorted(keys)


def test_grid_threshold_is_a_double_product(spark):
    rows = sweep_rows(spark, EIGHT)
    assert rows[350]["threshold"] == 350 * 0.001 == 0.35000000000000003


def test_score_just_below_grid_point(spark):
    # 0.35 < 350 * 0.001 in doubles, so it does not reach threshold 350.
    rows = sweep_rows(spark, [(0.35, 1), (0.9, 0)])
    assert rows[349]["flagged"] == 2 and rows[350]["flagged"] == 1


def test_edge_scores(spark):
    rows = sweep_rows(spark, [(0.0, 1), (1.0, 0), (None, 1), (float("nan"), 0)])
    assert rows[0]["flagged"] == 2           # 0.0 and 1.0; null and NaN never count
    assert rows[0]["coverage"] == 0.5       # null scores stay in the denominator
    assert rows[999]["flagged"] == 1
    assert rows[999]["precision"] == 0.0


def test_no_rows_fails_and_bad_cut_off_fails(spark):
    empty = frame(spark, [])
    sweep = thresholds.threshold_sweep(empty)
    assert all(r["coverage"] == 0.0 for r in sweep.collect())
    with pytest.raises(Exception):
        select_threshold_or_fail(sweep, 0.35).first()
    with pytest.raises(ValueError):
        select_threshold_or_fail(thresholds.threshold_sweep(frame(spark, EIGHT)), 1.5)


def test_cut_off_limits(spark):
    sweep = thresholds.threshold_sweep(frame(spark, EIGHT))
    assert select_threshold_or_fail(sweep, 0.0).first()["threshold"] == 938 * 0.001   # first point with coverage 0
    assert select_threshold_or_fail(sweep, 1.0).first()["threshold"] == 0.0


def test_strict_flag_may_fall_below_target(spark):
    # Two scores sit exactly on grid point 101: the sweep (>=) counts them, the flag (>) does not.
    on_point = 101 * 0.001
    rows = [(0.6, 1), (on_point, 0), (on_point, 1), (0.1005, 0)]
    sweep = thresholds.threshold_sweep(frame(spark, rows))
    chosen = select_threshold_or_fail(sweep, 0.75).first()
    assert chosen["threshold"] == on_point and chosen["coverage"] == 0.75
    flags = frame(spark, rows).select(thresholds.flag_column("pred_pd", chosen["threshold"]).alias("f")).collect()
    assert sum(r["f"] for r in flags) == 1


def test_grid_bucket_matches_brute_force(spark):
    grid = np.arange(1000) * 0.001
    scores = sorted(set([float(g) for g in grid] + [float(np.nextafter(g, -1)) for g in grid]
                        + [float(np.nextafter(g, 2)) for g in grid] + [0.35, 1.0, 0.9995, 5.0]))
    df = spark.createDataFrame([(s,) for s in scores], "s double").select("s", grid_bucket(F.col("s")).alias("k"))
    for r in df.collect():
        want = int(np.searchsorted(grid, r["s"], side="right") - 1)
        assert r["k"] == (want if want >= 0 else None), r


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


scores = st.lists(st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.35, 0.5, 0.501, 0.75, 0.999, 1.0])
                            | st.floats(0, 1), st.integers(0, 1)), min_size=0, max_size=40)
