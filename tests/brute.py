"""Plain pandas/NumPy versions of the feature jobs, used as test oracles."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd

NUMBER = re.compile(r"^[+-]?(([0-9]+(\.[0-9]*)?)|(\.[0-9]+))([eE][+-]?[0-9]+)?$")
INF = re.compile(r"^[+-]?(inf|infinity)$", re.IGNORECASE)
ASCII_WS = " \t\n\r\f\v"


def load(base_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base_dir, f"{name}.parquet"))


def parse(text):
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return None
    t = str(text).strip(ASCII_WS)
    if NUMBER.match(t):
        return float(t)
    if INF.match(t):
        return float("-inf") if t.startswith("-") else float("inf")
    return None


def as_double(series: pd.Series) -> list:
    if series.dtype == object:
        return [parse(v) for v in series]
    return [None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
            for v in series.astype(object)]


def logical_types(catalogue: pd.DataFrame) -> dict:
    out = {}
    for name, group in catalogue.groupby("variables"):
        types = set(group["Type"])
        out[name] = "Categorical" if "Categorical" in types else "Numerical" if "Numerical" in types else "Others"
    return out


def feature_list(base_dir: str) -> list[str]:
    return list(load(base_dir, "model_features").sort_values("position")["variables"])


def deciles(values: list[float], parts: int = 10) -> list[float]:
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    edges = []
    for j in range(1, parts):
        # smallest v with at least j/parts of the values <= v
        idx = int(math.ceil(j * n / parts)) - 1
        edges.append(v[max(idx, 0)])
    return sorted(set(edges))


def bin_of(value: float, edges: list[float]) -> int:
    return sum(1 for e in edges if e < value)
