"""Publishing, upserts and streaming jobs: atomic switch, idempotent replays, restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from curelens.operators import dedup
from curelens.streaming import jobs
from tests import brute


def scratch():
    return tempfile.mkdtemp(prefix="curelens-t-")


def arrow(base_dir, name):
    return pq.read_table(os.path.join(base_dir, f"{name}.parquet"))


def write_rows(table, indices, folder, name, i):
    """Write the rows at ``indices`` (types kept) as file ``i`` of table ``name``."""
    pq.write_table(table.take(list(indices)), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def split_into_files(base_dir, name, parts, folder):
    """Copy a table into ``parts`` files (every parts-th row each) under ``folder``."""
    t = arrow(base_dir, name)
    for i in range(parts):
        write_rows(t, range(i, t.num_rows, parts), folder, name, i)


def test_streaming_feature_dedup_with_restart(spark, sf0001):
    src, root = scratch(), scratch()
    t = arrow(sf0001, "loan_features")
    half = t.num_rows // 2
    write_rows(t, range(half), src, "loan_features", 0)
    jobs.streaming_feature_dedup(spark, src, root)
    write_rows(t, range(half, t.num_rows), src, "loan_features", 1)
    write_rows(t, range(half // 3), src, "loan_features", 2)
    got = jobs.streaming_feature_dedup(spark, src, root)
    want = dedup.loan_day_dedup(spark.read.parquet(os.path.join(sf0001, "loan_features.parquet")))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streaming_repayments_count_redeliveries_once(spark, sf0001):
    src, root = scratch(), scratch()
    t = arrow(sf0001, "repayments")
    write_rows(t, range(0, t.num_rows, 2), src, "repayments", 0)
    jobs.streaming_repayment_status(spark, src, root)
    write_rows(t, range(1, t.num_rows, 2), src, "repayments", 1)
    write_rows(t, range(t.num_rows), src, "repayments", 2)   # every record delivered again
    got = {r["loan_id"]: r for r in jobs.streaming_repayment_status(spark, src, root).collect()}
    once = t.to_pandas().drop_duplicates("repayment_id")
    for loan, g in once.groupby("loan_id"):
        paid = g.loc[g["status"].isin(["SUCCESS", "REVERSED"]), "amount"].sum()
        assert abs(got[loan]["paid_amount"] - paid) < 1e-6
        assert got[loan]["bounces"] == int((g["status"] == "BOUNCED").sum())
        ok = g.loc[g["status"] == "SUCCESS", "paid_at"]
        assert got[loan]["last_paid_at"] == (ok.max().to_pydatetime() if len(ok) else None)


def test_streaming_score_monitor_in_any_batching(spark, sf0001):
    src, root = scratch(), scratch()
    split_into_files(sf0001, "model_scores", 3, src)
    got = {(r["model_name"], r["day"]): r for r in jobs.streaming_score_monitor(spark, src, root).collect()}
    pdf = brute.load(sf0001, "model_scores")
    pdf["day"] = pdf["full_date"].dt.date
    for (m, d), g in pdf.groupby(["model_name", "day"]):
        r = got[(m, d)]
        ok = g["pred_pd"].dropna()
        assert r["rows"] == len(g) and r["scored"] == len(ok)
        assert (r["mean_pd"] is None and ok.empty) or abs(r["mean_pd"] - ok.mean()) < 1e-12
