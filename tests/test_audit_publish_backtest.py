"""The audit of scoring inputs, results published by name, and the walk-forward backtest."""

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest

from curelens.operators import audit
from curelens.plans import named_results, scores
from tests import brute
from tests.oracle import assert_same, duck


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def test_audit_of_made_up_loads(spark):
    nan = float("nan")
    loads = [  # loan, day, loaded at, three features
        (1, at(1), at(2), None, nan, "a"), (1, at(1), at(2), None, nan, "a"), (1, at(1), at(5), nan, nan, "A"),
        (1, at(1, 7), at(5), None, 2.0, "a"),  # ties on the load time go to the later date, so this one is current
        (2, at(1), at(9), 1.0, 1.0, "b"), (3, None, at(1), 1.0, 1.0, "c")]
    features = spark.createDataFrame(loads, "LOAN_ID long, FULL_DATE timestamp_ntz, LOADED_AT timestamp_ntz, X double, Y double, Z string")
    scored = [(1, at(1), "m", at(3)), (1, at(1), "n", at(5)), (1, at(1), "o", at(1)), (2, at(1), "m", at(8)), (3, at(1), "m", at(8))]
    master = spark.createDataFrame(scored, "loan_id long, full_date timestamp_ntz, model_name string, scored_at timestamp_ntz")
    found = {(r[0], r[2]): tuple(r[4:]) for r in audit.scoring_inputs(master, audit.day_loads(features, ["X", "Y", "Z"])).collect()}
    assert found == {(1, "m"): (at(2), at(5), 1), (1, "n"): (at(5), at(5), 0), (1, "o"): (None, at(5), None),
                     (2, "m"): (None, at(9), None), (3, "m"): (None, None, None)}


def same(a, b):
    if a is None or b is None:
        return a is b
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def test_audit_matches_brute_force(spark, sf0001):
    names, loads = brute.feature_list(sf0001), {}
    for row in spark.read.parquet(f"{sf0001}/loan_features.parquet").collect():
        if row["FULL_DATE"] is not None:
            loads.setdefault((row["LOAN_ID"], row["FULL_DATE"].date()), []).append(row)
    got = scores.scoring_input_audit(spark, sf0001).collect()
    master = brute.load(sf0001, "model_scores").sort_values("scored_at").drop_duplicates(["loan_id", "full_date", "model_name"], keep="last")
    assert len(got) == len(master)
    order = lambda row: (row["LOADED_AT"], row["FULL_DATE"])
    changes = 0
    for r in got:
        own = loads.get((r["loan_id"], r["full_date"].date()), [])
        used, current = (max(rows, key=order, default=None) for rows in ([x for x in own if x["LOADED_AT"] <= r["scored_at"]], own))
        changed = None if used is None else sum(not same(used[name], current[name]) for name in names)
        changes += bool(changed)
        assert (r["used_loaded_at"], r["current_loaded_at"], r["changed_features"]) == (
            used and used["LOADED_AT"], current and current["LOADED_AT"], changed)
    assert changes or not any(len({order(x) for x in own}) > 1 for own in loads.values())


def test_results_by_name(spark, sf001):
    for _ in range(2):  # a rerun gives the same tables
        assert_same(named_results.named_result_publish(spark, sf001), duck(sf001), named_results.NAMED_RESULT_PUBLISH_SQL)


def test_publishing_replaces_columns_and_fails_whole(spark, sf0001):
    base = f"{sf0001}/model_scores.parquet"
    some = spark.read.parquet(base)
    some.createOrReplaceTempView("all_scores")
    some.where("model_name != 'ANALYTICS_MODEL'").createOrReplaceTempView("one_model_less")
    spark.read.parquet(f"{sf0001}/loan_features.parquet").createOrReplaceTempView("all_features")
    path = tempfile.mkdtemp(prefix="curelens-named-")
    spark.range(3).write.option("path", f"{path}/t").saveAsTable("mine_ds_model")  # an earlier table with another column
    with pytest.raises(ValueError, match="ANALYTICS_MODEL has no scores"):
        named_results.publish_results(spark, "one_model_less", "all_features", "mine")
    assert spark.table("mine_ds_model").columns == ["id"]
    both = named_results.publish_results(spark, "all_scores", "all_features", "mine")
    assert spark.table("mine_ds_model").columns == ["LOAN_ID", "FULL_DATE", "USER_ID", "PRED_PD", "PRED_PD_BINARY_TC_THRESH", "AUTO_CURE_FLAG"]
    assert both.count() == spark.table("mine_ds_model").count() + spark.table("mine_analytics_model").count()
