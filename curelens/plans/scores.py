"""Jobs that write or combine model scores: the master score upsert, module
score assembly, the combination model and the A/B allocation."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curelens.operators import allocation, audit
from curelens.operators.features import ordered_feature_names
from curelens.plans.common import (CHALLENGER_MODEL, MAIN_MODEL, MASTER_CTE, SPLIT_DATE, day_labels,
                                   master_scores, table)
from curelens.sinks.tables import merge_latest, merged_table, replace_table, result_name
from curelens.sources.tables import as_date, in_date_window

MASTER_KEYS = ["loan_id", "full_date", "model_name"]
MODULES = {"txn_score": "TXN_MODULE", "sms_score": "SMS_MODULE", "bureau_score": "BUREAU_MODULE"}
COMBINED_MODEL = "COMBINED_MODEL"


MASTER_COLUMNS = ["loan_id", "full_date", "model_name", "user_id", "model_version", "pred_pd", "scored_at"]
MASTER_SCHEMA = ("loan_id long, full_date timestamp_ntz, model_name string, user_id long, "
                 "model_version string, pred_pd double, scored_at timestamp_ntz")


def merge_into_master(batch: DataFrame, name: str) -> None:
    """Upsert score rows into the master table, partitioned by score day: a batch
    rewrites only the days it touches, and the latest ``scored_at`` wins."""
    merge_latest(batch.select(*MASTER_COLUMNS), name, MASTER_KEYS, ["scored_at"], F.to_date("full_date"))


def read_master(spark: SparkSession, name: str) -> DataFrame:
    return merged_table(spark, name, MASTER_SCHEMA)


def master_scores_upsert(spark: SparkSession, base_dir: str, table_name: str | None = None) -> DataFrame:
    """Merge every score batch into the published master table (latest score per
    loan, day and model); merging the same batches again changes nothing."""
    name = table_name or result_name("master_scores", base_dir)
    merge_into_master(table(spark, base_dir, "model_scores"), name)
    return read_master(spark, name)


def assemble_modules(master: DataFrame) -> DataFrame:
    """One row per loan-day scored by at least one module, module scores side by side."""
    rows = master.where(F.col("model_name").isin(*MODULES.values()))
    aggs = [F.max(F.when(F.col("model_name") == m, F.col("pred_pd"))).alias(c) for c, m in MODULES.items()]
    aggs.append(F.max("scored_at").alias("scored_at"))
    aggs.append(F.max("user_id").alias("user_id"))
    out = rows.groupBy("loan_id", "full_date").agg(*aggs)
    modules = sum((F.col(c).isNotNull().cast("int") for c in MODULES), F.lit(0))
    return out.withColumn("modules", modules.cast("int"))


def module_score_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction, message and bureau module scores of each loan-day, side by side."""
    return assemble_modules(master_scores(spark, base_dir)).select(
        "loan_id", "full_date", *MODULES, "modules")


def combined_prediction_run(spark: SparkSession, base_dir: str, split=SPLIT_DATE,
                            version: str = "v1", table_name: str | None = None) -> DataFrame:
    """Combine the module scores with a second model and write the result into
    the master score table.

    By default the result goes to its own master table (all score batches plus
    the combined scores), so the plain master table keeps only delivered
    batches.  The combination model is a logistic regression on the three module scores
    (missing scores as 0 with an indicator each), trained on labelled loan-days
    up to the split date.  Every assembled loan-day is scored; rows are upserted
    into the master table as ``COMBINED_MODEL`` with the latest module
    ``scored_at``, so a rerun replaces rather than duplicates them.
    """
    assembled = assemble_modules(master_scores(spark, base_dir)).withColumn("day", F.to_date("full_date"))
    labels = day_labels(spark, base_dir).select(F.col("LOAN_ID").alias("loan_id"), "day",
                                                F.col("AUTO_CURE_FLAG").alias("label"))
    rows = assembled.join(labels, ["loan_id", "day"], "left")
    inputs = []
    for c in MODULES:
        ok = F.col(c).isNotNull() & ~F.isnan(c)
        rows = rows.withColumn(f"_x_{c}", F.when(ok, F.col(c)).otherwise(0.0)) \
                   .withColumn(f"_m_{c}", F.when(ok, 0.0).otherwise(1.0))
        inputs += [f"_x_{c}", f"_m_{c}"]
    rows = rows.cache()
    instant = F.lit(dt.datetime.combine(as_date(split), dt.time())).cast("timestamp_ntz")
    train = rows.where(F.col("label").isNotNull() & (F.col("full_date") <= instant)) \
                .withColumn("_label", F.col("label").cast("double"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="_f"),
                            LogisticRegression(featuresCol="_f", labelCol="_label", maxIter=50, regParam=0.01)])
    fitted = pipe.fit(train)
    scored = fitted.transform(rows).select(
        "loan_id", "full_date", F.lit(COMBINED_MODEL).alias("model_name"), "user_id",
        F.lit(version).alias("model_version"),
        vector_to_array("probability").getItem(1).alias("pred_pd"), "scored_at")
    name = table_name or result_name("master_scores_with_combined", base_dir)
    master_scores_upsert(spark, base_dir, name)
    merge_into_master(scored, name)
    rows.unpersist()
    return read_master(spark, name).where(F.col("model_name") == COMBINED_MODEL)


def ab_test_allocation(spark: SparkSession, base_dir: str, day="2026-05-20", arm_size: int = 65,
                       seed: int | None = None, table_name: str | None = None) -> DataFrame:
    """Split the day's newly overdue loans (DPD 1) into two disjoint random halves
    and keep each half's ``arm_size`` best loans by its own model's score.

    The first floor(n/2) loans in a seeded random order form arm DS (scored by
    the main model), the rest arm ANL (the challenger).  Membership of both arms
    and the allocation are published.
    """
    d = as_date(day)
    seed = seed if seed is not None else int(d.strftime("%Y%m%d"))
    nxt = d + dt.timedelta(days=1)
    base = (table(spark, base_dir, "loan_features")
            .where(in_date_window(F.col("FULL_DATE"), d, nxt) & (F.col("ASONDATE_DPD") == 1))
            .select("LOAN_ID").distinct())
    keyed = base.withColumn("_key", allocation.random_key(F.col("LOAN_ID"), seed))
    ranked = allocation.global_rank(keyed, "_key", "LOAN_ID").cache()
    n = ranked.count()
    members = ranked.select("LOAN_ID", F.when(F.col("rank") <= n // 2, "DS").otherwise("ANL").alias("MODEL_TYPE"))
    m = master_scores(spark, base_dir).where(in_date_window(F.col("full_date"), d, nxt))
    m = m.where(F.col("pred_pd").isNotNull() & ~F.isnan("pred_pd"))
    arms = []
    for arm, model in (("DS", MAIN_MODEL), ("ANL", CHALLENGER_MODEL)):
        scores = m.where(F.col("model_name") == model).select(F.col("loan_id").alias("LOAN_ID"),
                                                              F.col("pred_pd").alias("PRED_PD"))
        cand = members.where(F.col("MODEL_TYPE") == arm).join(scores, "LOAN_ID")
        arms.append(allocation.top_k(cand, arm_size, F.col("PRED_PD").desc(), F.col("LOAN_ID").asc()))
    picked = arms[0].unionByName(arms[1]).select("LOAN_ID", "MODEL_TYPE", "PRED_PD")
    name = table_name or result_name(f"allocation_{d:%Y%m%d}", base_dir)
    replace_table(members, f"{name}_members")
    picked = replace_table(picked, name)
    ranked.unpersist()
    return picked


def scoring_input_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every score: the feature load that existed when the model ran, the current load,
    and how many model features were restated in between."""
    features = table(spark, base_dir, "loan_features")
    names = ordered_feature_names(table(spark, base_dir, "model_features"), features.columns)
    return audit.scoring_inputs(master_scores(spark, base_dir), audit.day_loads(features, names))


# Expected-result SQL (DuckDB): the latest score per loan, day and model.
MASTER_SCORES_UPSERT_SQL = "WITH " + MASTER_CTE + "\nSELECT * FROM master"

MODULE_SCORE_ASSEMBLY_SQL = "WITH " + MASTER_CTE + """
SELECT loan_id, full_date,
       max(pred_pd) FILTER (WHERE model_name = 'TXN_MODULE') AS txn_score,
       max(pred_pd) FILTER (WHERE model_name = 'SMS_MODULE') AS sms_score,
       max(pred_pd) FILTER (WHERE model_name = 'BUREAU_MODULE') AS bureau_score,
       CAST(count(pred_pd) AS INTEGER) AS modules
FROM master WHERE model_name IN ('TXN_MODULE', 'SMS_MODULE', 'BUREAU_MODULE')
GROUP BY loan_id, full_date"""
