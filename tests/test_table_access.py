"""Stored against declared schemas, tables by name, and options of the scoring steps."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curelens.operators.thresholds import flag_column
from curelens.plans import features, scores
from curelens.plans.common import read_table
from tests import brute


@pytest.mark.parametrize("change,fault", [
    (lambda df: df.drop("principal"), "principal is missing"),
    (lambda df: df.withColumn("loan_id", F.col("loan_id").cast("string")), "loan_id is string, not bigint")])
def test_changed_columns_fail_the_read(spark, sf0001, change, fault):
    folder = tempfile.mkdtemp(prefix="curelens-schema-")
    change(spark.read.parquet(f"{sf0001}/loans.parquet")).write.parquet(f"{folder}/loans.parquet")
    with pytest.raises(ValueError, match=fault):
        read_table(spark, folder, "loans")


def test_table_is_checked_again_after_a_change(spark, sf0001):
    folder, loans = tempfile.mkdtemp(prefix="curelens-schema-"), spark.read.parquet(f"{sf0001}/loans.parquet")
    loans.write.parquet(f"{folder}/loans.parquet")
    assert sorted(read_table(spark, folder, "loans").collect()) == sorted(read_table(spark, folder, "loans").collect()) != []
    loans.limit(1).write.mode("append").parquet(f"{folder}/loans.parquet")
    assert read_table(spark, folder, "loans").count() == loans.count() + 1
    loans.drop("principal").write.mode("overwrite").parquet(f"{folder}/loans.parquet")
    with pytest.raises(ValueError, match="principal is missing"):
        read_table(spark, folder, "loans")


def test_feature_select_order_and_unknown_name(spark, sf0001):
    listed = [n for n in brute.feature_list(sf0001) if n not in ("LOAN_ID", "FULL_DATE", "LOADED_AT")]
    got = features.model_feature_select(spark, sf0001)
    assert got.columns == ["LOAN_ID", "FULL_DATE", "LOADED_AT", *listed]
    assert got.count() == len(brute.load(sf0001, "loan_features"))
    folder = tempfile.mkdtemp(prefix="curelens-list-")
    for name in ("loan_features", "model_features"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "model_features":  # a made-up name that the feature table does not have
            table = table.withColumn("variables", F.when(F.col("position") == 3, "NO_SUCH_COLUMN").otherwise(F.col("variables")))
        table.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(ValueError, match="NO_SUCH_COLUMN"):
        features.model_feature_select(spark, folder)


def test_cleaned_values(spark, sf0001):
    raw, types = brute.load(sf0001, "loan_features"), brute.logical_types(brute.load(sf0001, "feature_catalogue"))
    want = Counter()
    for name in brute.feature_list(sf0001):
        kind = types.get(name, "Others")
        if kind == "Categorical":
            values = [(None, "missing" if v is None or v == "--" else v) for v in raw[name]]
        else:
            values = [(-99999.0 if v is None and kind == "Numerical" else v, None) for v in brute.as_double(raw[name])]
        want.update((loan, name, kind, *value) for loan, value in zip(raw["LOAN_ID"], values))
    rows = features.feature_cleaning(spark, sf0001).drop("FULL_DATE", "LOADED_AT")
    assert Counter(map(tuple, rows.collect())) == want


def test_coerce_all_adds_categorical_features(spark, sf0001):
    names = {r[0] for r in features.coerce_numeric(spark, sf0001, coerce_all=True).select("feature").distinct().collect()}
    assert names == set(brute.feature_list(sf0001))


def test_inclusive_flag(spark):
    df = spark.createDataFrame([(0.5,), (0.4,), (None,), (float("nan"),)], "s double")
    assert [r[0] for r in df.select(flag_column("s", 0.5)).collect()] == [0, 0, 0, 0]
    assert [r[0] for r in df.select(flag_column("s", 0.5, inclusive=True)).collect()] == [1, 0, 0, 0]


def test_allocation_takes_the_highest_scores(spark, sf001):
    everyone = scores.ab_test_allocation(spark, sf001, day="2026-05-20", arm_size=10**6, table_name="everyone").collect()
    picked = scores.ab_test_allocation(spark, sf001, day="2026-05-20", arm_size=5, table_name="picked").collect()
    for arm in ("DS", "ANL"):
        ranked = sorted((-r["PRED_PD"], r["LOAN_ID"]) for r in everyone if r["MODEL_TYPE"] == arm)
        assert sorted((-r["PRED_PD"], r["LOAN_ID"]) for r in picked if r["MODEL_TYPE"] == arm) == ranked[:5]
