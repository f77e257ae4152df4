"""Exact decile edges and information value against brute force."""

import math
from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from curelens.operators import drift
from tests import brute


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(vals=st.lists(st.sampled_from([-99999.0, 0.0, 1.0, 2.5, 3.0, 7.0, float("inf")]) | st.floats(-5, 5),
                     min_size=1, max_size=60),
       heavy=st.integers(0, 40), coarse=st.sampled_from([2, 3, 64]))
def test_decile_edges_match_brute_force(spark, vals, heavy, coarse):
    values = vals + [3.0] * heavy          # one value holding many rows
    df = spark.createDataFrame([("f", v) for v in values], "feature string, value double")
    got = drift.decile_edges(df, coarse_bins=coarse).first()["edges"]
    assert got == brute.deciles(values)


def test_information_value(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, 400).astype(float)
    y = (rng.random(400) < 0.2 + 0.1 * x).astype(int)
    df = spark.createDataFrame([("f", str(int(a)), int(b)) for a, b in zip(x, y)], "feature string, bin string, label int")
    got = drift.information_value(df).first()["iv"]
    g, b = Counter(), Counter()
    for a, lab in zip(x, y):
        (g if lab == 1 else b)[a] += 1
    G, B = sum(g.values()), sum(b.values())
    want = sum((g[k] / G - b[k] / B) * math.log((g[k] / G) / (b[k] / B)) for k in set(x) if g[k] and b[k])
    assert math.isclose(got, want, rel_tol=1e-9)


def test_score_drift_shares(spark):
    rows = [("m", "2026-03-02", 0.05), ("m", "2026-03-02", 0.15), ("m", "2026-05-01", 0.05), ("m", "2026-05-01", 0.95)]
    df = spark.createDataFrame(rows, "model_name string, d string, pred_pd double").withColumn(
        "full_date", F.to_timestamp_ntz("d"))
    base = F.col("full_date") < F.lit("2026-04-01").cast("timestamp_ntz")
    got = {str(r["day"]): r for r in drift.score_drift(df, base).collect()}
    # baseline 0.5/0.5 in bins 0 and 1; day 05-01 has 0.5 in bin 0 (matching) and 0.5 in bin 9 (no baseline)
    assert got["2026-03-02"]["psi"] == 0.0
    assert got["2026-05-01"]["psi"] == 0.0 and got["2026-05-01"]["kl"] == 0.0
