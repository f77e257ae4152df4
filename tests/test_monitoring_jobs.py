"""Monitoring jobs: z-scores against pandas, and the monitoring table against the
stand-alone metric jobs."""

import math
import os
import tempfile

import numpy as np
import pytest

from curelens.plans import evaluation, monitoring
from tests import brute


def test_score_z_score(spark, sf001):
    got = {(r["model_name"], r["day"]): r for r in monitoring.score_z_score(spark, sf001).collect()}
    s = brute.load(sf001, "model_scores").sort_values("scored_at").drop_duplicates(
        ["loan_id", "full_date", "model_name"], keep="last")
    s = s[s["pred_pd"].notna() & ~np.isnan(s["pred_pd"].astype(float))]
    s["day"] = s["full_date"].dt.date
    base = s[(s["full_date"] >= "2026-03-01") & (s["full_date"] < "2026-04-01")].groupby("model_name")["pred_pd"]
    mean_b, sd_b = base.mean(), base.std(ddof=1)
    for (m, d), g in s.groupby(["model_name", "day"]):
        r = got[(m, d)]
        assert r["rows"] == len(g)
        assert math.isclose(r["mean_pd"], g["pred_pd"].mean(), rel_tol=1e-9)
        z = (g["pred_pd"].mean() - mean_b[m]) / (sd_b[m] / math.sqrt(len(g)))
        assert math.isclose(r["z_score"], z, rel_tol=1e-9, abs_tol=1e-9)


def test_monitoring_table_matches_standalone_jobs(spark, sf001):
    mon = {(r["model_name"], r["day"]): r for r in monitoring.model_monitoring_run(spark, sf001, table_name="monitored").collect()}
    ks = {(r["model_name"], r["day"]): r["ks"] for r in evaluation.ks_statistic(spark, sf001).collect()}
    psi = {(r["model_name"], r["day"]): r["psi"] for r in monitoring.score_psi(spark, sf001).collect()}
    kl = {(r["model_name"], r["day"]): r["kl"] for r in monitoring.kl_divergence(spark, sf001).collect()}
    gini = {(r["model_name"], r["day"]): r["gini"] for r in evaluation.daily_model_metrics(spark, sf001).collect()}
    assert set(mon) == set(psi)
    for k, r in mon.items():
        assert r["psi"] == pytest.approx(psi[k]) and r["kl"] == pytest.approx(kl[k])
        assert (r["ks"] is None and ks.get(k) is None) or r["ks"] == pytest.approx(ks[k])
        assert (r["gini"] is None and gini.get(k) is None) or r["gini"] == pytest.approx(gini[k])
