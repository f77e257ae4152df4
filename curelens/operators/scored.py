"""Scored rows: master scores of a model, labelled with the observed outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curelens.sources.tables import as_date, in_date_window


def labelled_scores(master: DataFrame, labels: DataFrame, model: str | None = "DS_MODEL",
                    start=None, end=None, extra=()) -> DataFrame:
    """Master score rows of ``model`` (all models if None) with ``date(full_date)`` in
    ``[start, end)``, each with the AUTO_CURE_FLAG of its loan-day (null if none).

    ``labels`` is :func:`curelens.operators.dedup.day_labels` output: one row per
    loan and day, so the left join never multiplies score rows.
    """
    rows = master
    if model is not None:
        rows = rows.where(F.col("model_name") == F.lit(model))
    rows = rows.where(in_date_window(F.col("full_date"), start, end))
    rows = rows.withColumn("day", F.to_date("full_date"))
    if start is not None:
        labels = labels.where(F.col("day") >= F.lit(as_date(start)))
    if end is not None:
        labels = labels.where(F.col("day") < F.lit(as_date(end)))
    lab = labels.select(F.col("LOAN_ID").alias("loan_id"), "day",
                        F.col("AUTO_CURE_FLAG").alias("label"), *extra)
    return rows.join(lab, ["loan_id", "day"], "left")


def usable(df: DataFrame, score: str = "pred_pd", label: str = "label") -> DataFrame:
    """Rows with a label and a score that is neither null nor NaN."""
    return df.where(F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score))
