"""Tables stored as folders, stopped and concurrent commits, pushed filters, climbs and codes."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from curelens.operators import dedup
from curelens.operators.runs import start_dates
from curelens.plans import features, history, repayments
from curelens.sources import schemas
from curelens.sources.tables import read_table
from curelens.streaming import jobs as streaming


def fresh() -> str:
    return tempfile.mkdtemp(prefix="curelens-")


def test_stream_reads_a_folder_table(spark, sf0001):
    folder = fresh()
    read_table(spark, sf0001, "repayments").repartition(3).write.parquet(f"{folder}/repayments.parquet")
    got = streaming.streaming_repayment_status(spark, folder, fresh())
    whole = repayments.repayment_dedup(spark, folder)
    assert got.count() == whole.select("loan_id").distinct().count() > 0


def test_default_window_has_no_limits(spark, sf0001):
    folder = fresh()
    row = read_table(spark, sf0001, "loan_features").limit(1)
    later = row.withColumn("FULL_DATE", F.lit(dt.datetime(2031, 6, 5)).cast("timestamp_ntz"))
    row.unionByName(later).write.parquet(f"{folder}/loan_features.parquet")
    assert features.feature_window_scan(spark, folder).count() == 2


def test_key_filters_reach_the_scan(spark, sf0001):
    latest = dedup.master_scores_upsert(read_table(spark, sf0001, "model_scores")).where("model_name = 'DS_MODEL'")
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(model_name,DS_MODEL)" in plan


def test_climbs_from_current_count_without_current_rows(spark, sf001):
    found = history.consecutive_dpd_moves(spark, sf001).agg(F.max("CONSECUTIVELY_MOVED_TO_DPD2_UNTIL_NOW"),
                                                    F.max("CONSECUTIVELY_MOVED_TO_DPD3_UNTIL_NOW")).first()
    assert found[0] > 0 and found[1] > 0


def test_text_after_the_json_gives_no_override(spark):
    runs = spark.createDataFrame(
        [(1, "d", "manual", dt.datetime(2026, 4, 3), None, "success", '{"data_start_date": "2026-04-02"} xx'),
         (2, "d", "manual", dt.datetime(2026, 4, 3), None, "success", '{"data_start_date": "2026-04-02"}')], schemas.TABLES["run_log"])
    assert {r.run_id: r.source for r in start_dates(runs).collect()} == {1: "default", 2: "override"}
