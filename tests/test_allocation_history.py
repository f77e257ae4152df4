"""Exact random splits, per-arm top-k, and history features on small built inputs."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from curelens.operators import allocation
from curelens.plans import scores


def test_global_rank_equals_row_number(spark):
    df = spark.range(5000).withColumn("_key", allocation.random_key(F.col("id"), 11))
    ranked = allocation.global_rank(df, "_key", "id", buckets=64)
    exact = df.withColumn("rank2", F.row_number().over(Window.orderBy("_key", "id")))
    joined = ranked.join(exact, ["id", "_key"])
    assert joined.where(F.col("rank") != F.col("rank2")).count() == 0
    assert sorted(r[0] for r in ranked.select("rank").collect()) == list(range(1, 5001))


def test_top_k_ties_by_smaller_id(spark):
    df = spark.createDataFrame([(i, 0.5 if i % 2 else 0.9) for i in range(10)], "LOAN_ID long, PRED_PD double")
    got = [r["LOAN_ID"] for r in allocation.top_k(df, 7, F.col("PRED_PD").desc(), F.col("LOAN_ID").asc()).collect()]
    assert got == [0, 2, 4, 6, 8, 1, 3]


def test_ab_allocation_arms(spark, sf001):
    got = scores.ab_test_allocation(spark, sf001, day="2026-05-20", arm_size=65).collect()
    ids = [r["LOAN_ID"] for r in got]
    assert len(ids) == len(set(ids))
    assert {r["MODEL_TYPE"] for r in got} <= {"DS", "ANL"}
    assert sum(r["MODEL_TYPE"] == "DS" for r in got) <= 65


def daily(spark, rows):
    df = spark.createDataFrame(rows, "LOAN_ID long, day date, ASONDATE_DPD long")
    return df.withColumn("dnum", F.unix_date("day"))


def test_ab_membership_halves(spark, sf001):
    scores.ab_test_allocation(spark, sf001, day="2026-05-12", table_name="halves")
    members = spark.table("halves_members").collect()
    n = len(members)
    ds = sum(1 for m in members if m["MODEL_TYPE"] == "DS")
    assert ds == n // 2 and len({m["LOAN_ID"] for m in members}) == n
