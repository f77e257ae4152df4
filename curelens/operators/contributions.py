"""How much each feature raised or lowered a prediction of the boosted trees.

On its way down a tree a row meets a new expected value at every split; the change belongs to
the feature that was split on.  What is left are the expected values at the roots, which are the
same for all rows.  Everything is in log-odds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curelens.operators.model import SCORE
from curelens.session import fresh_path

BASE = "(base)"
#: The model's probability is the logistic function of twice the weighted sum of its trees.
LOG_ODDS = 2.0


@dataclass
class Tree:
    """A tree as arrays over its nodes; leaves have no feature (-1) and are their own children."""

    value: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray


def trees(model: GBTClassificationModel, spark) -> list[Tree]:
    """The model's trees with log-odds as node values, read from its stored form."""
    path = fresh_path(spark, "trees")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").toPandas()
    found = []
    for (_, own), weight in zip(nodes.groupby("treeID"), model.treeWeights):
        splits = [(s["featureIndex"], *s["leftCategoriesOrThreshold"]) if s["featureIndex"] >= 0 else (-1, 0.0) for s in own["split"]]
        if (own["split"].map(lambda s: s["numCategories"]) >= 0).any():
            raise ValueError("only splits at a threshold can be explained")
        feature, threshold = np.array(splits).T
        children = np.where(feature[:, None] < 0, own[["id", "id"]], own[["rightChild", "leftChild"]])
        found.append(Tree(own["prediction"].to_numpy() * weight * LOG_ODDS, feature.astype(int), threshold, children))
    return found


def contributions(forest: list[Tree], inputs: np.ndarray) -> np.ndarray:
    """One column for each feature and a last one for the roots."""
    parts = np.zeros((len(inputs), inputs.shape[1] + 1))
    rows = np.arange(len(inputs))
    for tree in forest:
        parts[:, -1] += tree.value[0]
        node = np.zeros(len(inputs), int)
        while (inner := tree.feature[node] >= 0).any():
            at, feature = node[inner], tree.feature[node[inner]]
            left = inputs[rows[inner], feature] <= tree.threshold[at]
            node[inner] = tree.children[at, left.astype(int)]
            parts[rows[inner], feature] += tree.value[node[inner]] - tree.value[at]
    return parts


def explained(scored: DataFrame, model: GBTClassificationModel, names: Sequence[str]) -> DataFrame:
    """Rows of a frame that the model has transformed, one for each feature and one for the roots:
    all columns but the model's own, ``feature``, ``contribution`` and the probability."""
    forest = trees(model, scored.sparkSession)

    @F.pandas_udf("array<double>")
    def parts(inputs: pd.Series) -> pd.Series:
        return pd.Series(list(contributions(forest, np.stack(inputs)))) if len(inputs) else pd.Series([], dtype=object)

    own = {model.getFeaturesCol(), "probability", "rawPrediction", "prediction"}
    rows = scored.select(*[name for name in scored.columns if name not in own], vector_to_array("probability").getItem(1).alias(SCORE),
                         parts(vector_to_array(model.getFeaturesCol())).alias("_parts"))
    labels = F.array(*map(F.lit, [*names, BASE]))
    cells = F.explode(F.arrays_zip(labels.alias("feature"), F.col("_parts").alias("contribution"))).alias("_cell")
    return rows.select(*[name for name in rows.columns if name not in ("_parts", SCORE)], cells, SCORE).select(
        *[name for name in rows.columns if name not in ("_parts", SCORE)], F.col("_cell")["feature"].alias("feature"),
        F.col("_cell")["contribution"].alias("contribution"), SCORE)
