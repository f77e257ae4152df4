"""Latest-row rules on small odd inputs, and physical-plan properties of the main jobs."""

import datetime as dt


from curelens.operators import dedup
from curelens.plans import evaluation, features, scoring

D = dt.datetime


def test_master_upsert_later_null_wins_and_repeats_collapse(spark):
    rows = [(1, D(2026, 3, 1), "DS_MODEL", 9, "v1", 0.4, D(2026, 3, 2, 6)),
            (1, D(2026, 3, 1), "DS_MODEL", 9, "v1", 0.4, D(2026, 3, 2, 6)),      # exact repeat
            (1, D(2026, 3, 1), "DS_MODEL", 9, "v2", None, D(2026, 3, 3, 6)),     # later rerun, null score
            (1, D(2026, 3, 1), "ds_model", 9, "v1", 0.9, D(2026, 3, 2, 6)),      # other name: exact match only
            (2, D(2026, 3, 1), "DS_MODEL", 8, "v1", float("nan"), D(2026, 3, 2, 6))]
    df = spark.createDataFrame(rows, "loan_id long, full_date timestamp_ntz, model_name string, user_id long, "
                                     "model_version string, pred_pd double, scored_at timestamp_ntz")
    got = {(r["loan_id"], r["model_name"]): r for r in dedup.master_scores_upsert(df).collect()}
    assert len(got) == 3
    assert got[(1, "DS_MODEL")]["pred_pd"] is None and got[(1, "DS_MODEL")]["model_version"] == "v2"
    assert got[(1, "ds_model")]["pred_pd"] == 0.9


def test_daily_rows_prefer_latest_load_then_latest_time(spark):
    rows = [(1, D(2026, 3, 1), D(2026, 3, 2, 1), 1), (1, D(2026, 3, 1, 9), D(2026, 3, 2, 1), 0),
            (1, D(2026, 3, 1), D(2026, 3, 1, 23), 5), (1, D(2026, 3, 2), D(2026, 3, 3, 1), 2),
            (1, D(2026, 3, 2), D(2026, 3, 3, 1), 2), (2, None, D(2026, 3, 3, 1), 7)]
    df = spark.createDataFrame(rows, "LOAN_ID long, FULL_DATE timestamp_ntz, LOADED_AT timestamp_ntz, ASONDATE_DPD long")
    got = {(r["LOAN_ID"], r["day"]): r["ASONDATE_DPD"] for r in dedup.daily_rows(df).collect()}
    assert got == {(1, dt.date(2026, 3, 1)): 0, (1, dt.date(2026, 3, 2)): 2}
    by_ts = sorted((r["FULL_DATE"], r["ASONDATE_DPD"]) for r in dedup.loan_day_dedup(df).collect()
                   if r["LOAN_ID"] == 1)
    assert by_ts == [(D(2026, 3, 1), 1), (D(2026, 3, 1, 9), 0), (D(2026, 3, 2), 2)]


def test_repayment_dedup_keeps_one_copy(spark):
    rows = [(5, 1, D(2026, 3, 1), D(2026, 3, 1), 10.0, "NACH", "SUCCESS", None)] * 3 + \
           [(6, 1, D(2026, 3, 1), D(2026, 3, 9), -10.0, None, "REVERSED", "x")]
    df = spark.createDataFrame(rows, "repayment_id long, loan_id long, paid_at timestamp_ntz, received_at timestamp_ntz, "
                                     "amount double, channel string, status string, payment_ref string")
    assert sorted(r["repayment_id"] for r in dedup.repayment_dedup(df).collect()) == [5, 6]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_scan_pushes_date_filter_and_prunes_columns(spark, sf001):
    df = features.feature_window_scan(spark, sf001, "2026-05-15", "2026-05-16").select("LOAN_ID", "AMOUNT")
    plan = plan_of(df)
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "GreaterThanOrEqual(FULL_DATE,2026-05-15T00:00)" in pushed and "LessThan(FULL_DATE,2026-05-16T00:00)" in pushed
    assert "ReadSchema: struct<LOAN_ID:bigint,FULL_DATE:timestamp_ntz,AMOUNT:string>" in plan


def test_no_python_evaluation_on_scoring_and_metrics(spark, sf001):
    for df in (evaluation.daily_model_metrics(spark, sf001), evaluation.roc_curve(spark, sf001),
               scoring.batch_score(spark, sf001)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_labels_read_only_needed_columns(spark, sf001):
    plan = plan_of(evaluation.roc_auc_gini(spark, sf001))
    assert "ReadSchema: struct<LOAN_ID:bigint,FULL_DATE:timestamp_ntz,AUTO_CURE_FLAG:bigint,LOADED_AT:timestamp_ntz>" in plan
