"""Number parsing, missing markers, date windows and run start dates on small inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curelens.functions.numbers import is_number_text, parse_number_text
from curelens.operators import cleaning, runs
from curelens.plans.features import split_parts
from curelens.sources.tables import in_date_window

CASES = [("1", 1.0), (" 2 ", 2.0), ("1e3", 1000.0), ("inf", float("inf")), ("-Infinity", float("-inf")),
         ("--", None), (None, None), ("", None), ("NaN", None), ("1,000", None), ("1_000", None),
         ("1d", None), ("0x10", None), (".5", 0.5), ("1.", 1.0), ("\t-3.5E-1\n", -0.35), ("+7", 7.0),
         ("1e", None), ("e3", None), ("١٢", None)]


def test_parse_number_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "raw string")
    got = df.select("raw", parse_number_text(F.col("raw")).alias("v"), is_number_text(F.col("raw")).alias("ok")).collect()
    for (text, want), row in zip(CASES, got):
        assert row["v"] == want, text
        if text is not None:
            assert row["ok"] == (want is not None), text


def test_impute_rules_and_idempotence(spark):
    df = spark.createDataFrame([("1",), ("--",), (None,), ("",), (" --",), ("REPEAT",)], "raw string")
    cat = df.select(cleaning.imputed_categorical("raw").alias("raw"))
    got = [r[0] for r in cat.collect()]
    assert got == ["1", "missing", "missing", "", " --", "REPEAT"]
    assert [r[0] for r in cat.select(cleaning.imputed_categorical("raw")).collect()] == got
    num = df.select(cleaning.imputed_numeric("raw", df.schema["raw"].dataType).alias("v"))
    assert [r[0] for r in num.collect()] == [1.0, -99999.0, -99999.0, -99999.0, -99999.0, -99999.0]
    again = num.select(cleaning.imputed_numeric("v", num.schema["v"].dataType).alias("v"))
    assert [r[0] for r in again.collect()] == [r[0] for r in num.collect()]


def test_nan_is_missing_in_numeric_columns(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (-3.0,)], "x double")
    got = [r[0] for r in df.select(cleaning.imputed_numeric("x", df.schema["x"].dataType)).collect()]
    assert got == [-99999.0, float("inf"), -3.0]


def test_temporal_feature_is_refused(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1),)], "t timestamp_ntz")
    with pytest.raises(TypeError):
        cleaning.coerced("t", df.schema["t"].dataType)


TIMES = [dt.datetime(2023, 5, 14, 23, 59, 59), dt.datetime(2023, 5, 15), dt.datetime(2023, 5, 15, 9),
         dt.datetime(2023, 5, 16), None]


def test_window_and_split_boundaries(spark):
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(TIMES)],
                               "LOAN_ID long, FULL_DATE timestamp_ntz, LOADED_AT timestamp_ntz")
    inside = df.where(in_date_window(F.col("FULL_DATE"), dt.date(2023, 5, 15), dt.date(2023, 5, 16)))
    assert sorted(r[0] for r in inside.select("LOAN_ID").collect()) == [1, 2]
    parts = {r["LOAN_ID"]: r["part"] for r in split_parts(df, dt.datetime(2023, 5, 15)).collect()}
    assert parts == {0: "train", 1: "train", 2: "oot", 3: "oot"}


def run_log(spark, rows):
    return spark.createDataFrame(rows, "run_id long, dag_id string, run_type string, started_at timestamp_ntz, "
                                       "ended_at timestamp_ntz, status string, conf string")


def test_start_dates(spark):
    rows = [(1, "j", "scheduled", dt.datetime(2023, 6, 1, 8), None, "success", "{}"),
            (2, "j", "scheduled", dt.datetime(2023, 6, 2, 8), None, "failed", None),
            (3, "j", "scheduled", dt.datetime(2023, 6, 3, 8), None, "running", "not json"),
            (4, "j", "manual", dt.datetime(2023, 6, 3, 9), None, "success", '{"data_start_date": "2023-05-20"}'),
            (5, "k", "scheduled", dt.datetime(2023, 6, 3, 9), None, "success", '{"data_start_date": ""}')]
    got = {r["run_id"]: (r["start_date"], r["source"]) for r in runs.start_dates(run_log(spark, rows), "2023-01-01").collect()}
    assert got[1] == (dt.date(2023, 1, 1), "default")
    assert got[2] == (dt.date(2023, 6, 1), "last_success")
    assert got[3] == (dt.date(2023, 6, 1), "last_success")
    assert got[4] == (dt.date(2023, 5, 20), "override")
    assert got[5] == (dt.date(2023, 1, 1), "default")


def test_bad_override_fails(spark):
    rows = [(1, "j", "manual", dt.datetime(2023, 6, 1, 8), None, "success", '{"data_start_date": "2023-13-45"}')]
    with pytest.raises(Exception):
        runs.start_dates(run_log(spark, rows)).collect()
