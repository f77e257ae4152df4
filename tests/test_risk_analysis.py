"""Paired AUCs, level changes, weak segments, survival and score contributions against plain versions."""

import datetime as dt
import math
import os
import tempfile
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curelens.operators import change_points, segments
from curelens.plans import evaluation, monitoring


def test_auc_difference_job(spark, sf001):
    row = evaluation.auc_difference_test(spark, sf001).first()
    assert row["auc_diff"] == row["auc_ds"] - row["auc_anl"] and abs(row["z"] - row["auc_diff"] / row["std_error"]) < 1e-12
    assert abs(row["p_value"] - 2 * (1 - 0.5 * (1 + math.erf(abs(row["z"]) / math.sqrt(2))))) < 1e-9


def all_ways(days, least):
    if days >= least:
        yield []
    for first in range(least, days - least + 1):
        for rest in all_ways(days - first, least):
            yield [first, *(first + cut for cut in rest)]


def test_cheapest_cut_of_all(spark):
    rng = np.random.default_rng(1)
    several = 0
    for _ in range(60):
        days = int(rng.integers(4, 13))
        values = [rng.normal(rng.choice([0, 0.4, 3]) * (day > days // 2), 0.3, rng.integers(1, 9)) for day in range(days)]
        n, mean, within = np.array([(len(x), x.mean(), ((x - x.mean())**2).sum()) for x in values]).T
        if n.sum() == days:
            continue
        price = 2.0 * within.sum() / (n.sum() - days) * np.log(n.sum())

        def cost(way):
            parts = [np.concatenate(values[a:b]) for a, b in zip([0, *way], [*way, days])]
            return sum(((part - part.mean())**2).sum() + price for part in parts)

        expected = min(all_ways(days, 3), key=cost, default=[]) if days >= 6 else []
        assert change_points.cuts(n, mean, within, 3, 2.0) == expected
        several += bool(expected)
    assert several > 10
    steady = np.full(40, 5.0)
    assert change_points.cuts(steady, np.full(40, 0.1), np.zeros(40)) == []


def test_level_changes_of_planted_shifts(spark, sf001):
    rng, day = np.random.default_rng(2), dt.date(2026, 3, 1)
    rows = [(name, day + dt.timedelta(days=d), float(rng.normal(0.5 + 0.2 * (name == "moved") * (d >= 30), 0.1))) for name in ("moved", "steady")
            for d in range(60) for _ in range(20)] + [("single", day, 0.5), ("single", day, None), ("single", day, float("nan"))]
    found = change_points.level_changes(spark.createDataFrame(rows, "m string, day date, x double"), "m", "day", "x").orderBy("m", "start_day").collect()
    assert [(r["m"], r["start_day"]) for r in found] == [("moved", day), ("moved", day + dt.timedelta(days=30)), ("single", day), ("steady", day)]
    assert abs(found[1]["shift"] - 0.2) < 0.02 and found[0]["shift"] is None and found[2]["rows"] == 1
    stretches = monitoring.drift_onset(spark, sf001).groupBy("model_name").agg(F.sum("rows").alias("n")).collect()
    usable = evaluation.master_scores(spark, sf001).where("pred_pd is not null and not isnan(pred_pd)").groupBy("model_name").count()
    assert {r["model_name"]: r["n"] for r in stretches} == {r["model_name"]: r["count"] for r in usable.collect()}


def test_weak_segments_match_exhaustive_search(spark):
    rng = np.random.default_rng(3)
    names = ["A", "B", "C", "D"]
    values = pd.DataFrame({name: rng.choice(["x", "y & z", "w=1", f"rare{name}"], 3000, p=[0.5, 0.3, 0.19, 0.01]) for name in names})
    values["good"] = (rng.random(3000) < 0.7 - 0.3 * ((values["A"] == "x") & (values["B"] == "w=1")) - 0.1 * (values["C"] == "x")).astype(int)
    cells, total = {}, (len(values), int(values["good"].sum()))
    for size in (1, 2, 3):
        for own in combinations(names, size):
            for key, rows in values.groupby(list(own)):
                cells[tuple(f"{a}={b}" for a, b in zip(own, key))] = (len(rows), int(rows["good"].sum()))
    expected = set()
    for key, (n, good) in cells.items():
        wider = [total, *[cells[part] for size in range(1, len(key)) for part in combinations(key, size)]]
        if n >= 30 and n >= 0.01 * total[0] and all(good * m < other * n for m, other in wider):
            expected.add((key, n, good))
    found = segments.weak_segments(spark.createDataFrame(values), names, F.col("good") == 1).collect()
    assert {(tuple(r["conditions"]), r["flagged"], r["good"]) for r in found} == expected and len(expected) > 3


def test_weak_segments_of_flagged_loans(spark, sf001):
    found = evaluation.weak_flag_segments(spark, sf001).collect()
    assert all(r["flagged"] >= 30 and r["conditions"] == r["segment"].count(" & ") + 1 for r in found)
    empty = spark.createDataFrame([], "A string, B string, good int")
    assert segments.weak_segments(empty, ["A", "B"], F.col("good") == 1).count() == 0
