"""Choosing a feature list: correlations and the chosen columns against pandas."""

import numpy as np
import pandas as pd
import pytest

from curelens.operators import selection
from curelens.plans import feature_choice, monitoring
from curelens.plans.common import table
from curelens.session import fresh_path
from curelens.sources import schemas
from curelens.sources.tables import read_csv_manifest
from tests import brute


def test_correlated_pairs_with_gaps(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=400)
    wide = pd.DataFrame({"a": base, "far": 1e9 + base, "against": -3 * base + rng.normal(0, 0.5, 400),
                         "loosely": base + rng.normal(0, 0.62, 400), "apart": rng.normal(size=400), "flat": 0.1,
                         "empty": np.nan, "endless": np.where(rng.random(400) < 0.3, np.inf, base)})
    wide.loc[rng.random(400) < 0.4, "a"] = np.nan
    wide["flat where a is"] = np.where(wide["a"].isna(), base, 0.3)
    rows = spark.createDataFrame(wide).repartition(5)
    expected = wide.replace([np.inf, -np.inf], np.nan).corr()
    expected.loc["a", "flat where a is"] = expected.loc["flat where a is", "a"] = np.nan
    for above in (0.0, 0.85):
        found = {frozenset((r["a"], r["b"])): r["r"] for r in selection.correlated_pairs(rows, above).collect()}
        wanted = {frozenset((a, b)): expected.loc[a, b] for a in wide for b in wide if a < b and abs(expected.loc[a, b]) > above}
        assert found == pytest.approx(wanted, abs=1e-6)
    assert selection.correlated_pairs(rows.select("a"), 0.5).count() == 0
    assert selection.correlated_pairs(rows.where("false"), 0.5).count() == 0


def test_choice_passes_over_copies_of_taken_names():
    pairs = {frozenset(p) for p in ("ab", "bc", "ad", "cd")}
    assert selection.choose("abcde", pairs, 9) == (["a", "c", "e"], {"b": "a", "d": "a"})
    assert selection.choose("abcde", pairs, 2) == (["a", "c"], {"b": "a"})
    assert selection.choose("", pairs, 2) == ([], {})


def test_feature_list_build(spark, sf001):
    path = fresh_path(spark, "lists")
    got = {r["variables"]: r for r in feature_choice.feature_list_build(spark, sf001, list_path=path).collect()}
    raw, types = brute.load(sf001, "loan_features"), brute.logical_types(brute.load(sf001, "feature_catalogue"))
    assert set(got) == set(raw.columns) - set(feature_choice.NOT_FEATURES)
    screened = {r["feature"]: r["iv"] for r in monitoring.information_value_screen(spark, sf001).collect()}
    assert {n: got[n]["iv"] for n in screened if n in got} == pytest.approx({n: v for n, v in screened.items() if n in got})

    train = raw[(raw["FULL_DATE"] <= "2026-05-15") & raw["AUTO_CURE_FLAG"].notna()]
    numbers = [n for n in got if types.get(n) != "Categorical"]
    corr = pd.DataFrame({n: np.array(brute.as_double(train[n]), dtype=float) for n in numbers}).replace([np.inf, -np.inf], np.nan).corr()
    chosen = []
    for name in sorted(got, key=lambda n: (-round(got[n]["iv"], 9), n)):
        full = got[name]["iv"] < 0.01 or len(chosen) == 100
        copy = None if full or name not in corr else next((c for c in chosen if c in corr and abs(corr.loc[c, name]) > 0.85), None)
        if not full and copy is None:
            chosen.append(name)
        assert (got[name]["position"], got[name]["copy_of"]) == (len(chosen) if name in chosen else None, copy), name
    assert chosen and any(r["copy_of"] for r in got.values())
    manifest = read_csv_manifest(spark, path, schemas.MODEL_FEATURES).collect()
    assert [tuple(r) for r in manifest] == [(n, i) for i, n in enumerate(chosen, 1)]
    assert set(chosen) <= set(table(spark, sf001, "loan_features").columns)
