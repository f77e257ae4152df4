"""Choosing the model's feature list afresh from the columns of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curelens.operators import cleaning, selection
from curelens.operators.features import CATEGORICAL, OTHERS, FeatureSpec, type_map
from curelens.plans.common import SPLIT_DATE, table
from curelens.plans.monitoring import IV_KEEP, information_values, labelled_training_rows
from curelens.session import fresh_path
from curelens.sources import schemas

# Row keys, outcomes, and what only a call brings: none of these is known when a loan is scored.
NOT_FEATURES = ("LOAN_ID", "USER_ID", "FULL_DATE", "LOADED_AT", "AUTO_CURE_FLAG", "ROLL_FLAG", "NEXT_DAY_DPD",
                "CALLED", "DISPOSITION")
MOST_FEATURES = 100
NEAR_COPY = 0.85        # absolute correlation above which two columns say nearly the same


def feature_list_build(spark: SparkSession, base_dir: str, split=SPLIT_DATE, most: int = MOST_FEATURES,
                       keep_at: float = IV_KEEP, near_copy: float = NEAR_COPY, list_path: str | None = None) -> DataFrame:
    """Rank every usable column by its information value on the training part and choose the
    ``most`` best, leaving out those with less than ``keep_at`` and near-copies of a better one.

    The chosen names are written to ``list_path`` (a new folder below the shared one by default)
    as a headed CSV manifest in position order, which the scoring jobs take as their feature list.
    Returns one row per column: its value, its position if chosen, and for a near-copy the chosen
    column that stands for it.  Only figures per column and pair of columns reach the driver.
    """
    features = table(spark, base_dir, "loan_features")
    physical = {f.name: f.dataType for f in features.schema.fields if f.name not in NOT_FEATURES}
    types = type_map(table(spark, base_dir, "feature_catalogue"))
    candidates = FeatureSpec(tuple(physical), {n: types.get(n, OTHERS) for n in physical}, physical)
    rows = labelled_training_rows(features, split)
    found = {r["feature"]: r["iv"] for r in information_values(rows, candidates).collect()}
    values = {n: found.get(n, 0.0) for n in physical}

    ranked = sorted((n for n in physical if values[n] >= keep_at), key=lambda n: (-round(values[n], 9), n))
    numbers = [n for n in ranked if candidates.logical[n] != CATEGORICAL]
    pairs = selection.correlated_pairs(rows.select(*[cleaning.coerced(n, physical[n]).alias(n) for n in numbers]), near_copy)
    chosen, copies = selection.choose(ranked, {frozenset((r["a"], r["b"])) for r in pairs.collect()}, most)

    position = {n: i for i, n in enumerate(chosen, 1)}
    manifest = spark.createDataFrame(list(position.items()), schemas.MODEL_FEATURES)
    manifest.coalesce(1).write.option("header", True).csv(list_path or fresh_path(spark, "feature_lists"))
    return spark.createDataFrame([(n, values[n], position.get(n), copies.get(n)) for n in physical],
                                 "variables string, iv double, position bigint, copy_of string")
