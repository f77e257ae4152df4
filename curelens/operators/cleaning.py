"""Cleaning model inputs.

* ``coerce``: every non-categorical feature becomes a double; unparseable text
  and NaN become null; no row is dropped.
* ``impute_numeric``: catalogue-numerical features: null becomes -99999.
* ``impute_categorical``: catalogue-categorical features: null and exactly
  ``--`` become ``missing``; all other text is kept as stored.

All cleaning is one projection per step (never a column-by-column loop), so a
279-column frame costs a single narrow stage.  Each step is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curelens.functions.numbers import MISSING_TEXT, as_double, is_number_text
from curelens.operators.features import (CATEGORICAL, NUMERICAL, ROW_KEYS, FeatureSpec,
                                         long_form)

# Missing-value sentinels of the model: numeric and categorical.
MISSING_NUM = -99999.0
MISSING_CAT = "missing"


def coerced(name: str, dtype: T.DataType) -> Column:
    return as_double(name, dtype)


def imputed_numeric(name: str, dtype: T.DataType, sentinel: float = MISSING_NUM) -> Column:
    return F.coalesce(as_double(name, dtype), F.lit(float(sentinel)))


def imputed_categorical(name: str, missing: str = MISSING_CAT) -> Column:
    c = F.col(f"`{name}`").cast("string")
    return F.when(c.isNull() | (c == F.lit(MISSING_TEXT)), F.lit(missing)).otherwise(c)


def _keys(df: DataFrame) -> list[str]:
    return [k for k in ROW_KEYS if k in df.columns]


def coerce_numeric(df: DataFrame, spec: FeatureSpec, coerce_all: bool = False) -> DataFrame:
    """Long form: one row per input row and non-categorical listed feature, value double.
    With ``coerce_all`` categorical features are converted too."""
    names = spec.names if coerce_all else spec.not_of_type(CATEGORICAL)
    wide = df.select(*_keys(df), *[coerced(n, spec.physical[n]).alias(n) for n in names])
    return long_form(wide, _keys(df), names, "double")


def impute_numeric(df: DataFrame, spec: FeatureSpec, sentinel: float = MISSING_NUM) -> DataFrame:
    """Long form over catalogue-numerical features: coerced value, -99999 when missing."""
    names = spec.of_type(NUMERICAL)
    wide = df.select(*_keys(df), *[imputed_numeric(n, spec.physical[n], sentinel).alias(n) for n in names])
    return long_form(wide, _keys(df), names, "double")


def impute_categorical(df: DataFrame, spec: FeatureSpec, missing: str = MISSING_CAT) -> DataFrame:
    """Long form over catalogue-categorical features: text with missing markers filled."""
    names = spec.of_type(CATEGORICAL)
    wide = df.select(*_keys(df), *[imputed_categorical(n, missing).alias(n) for n in names])
    return long_form(wide, _keys(df), names, "string")


def feature_cleaning(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Long form over all listed features with logical_type, numeric_value, text_value."""
    keys = _keys(df)
    cells = []
    for n in spec.names:
        lt = spec.logical[n]
        if lt == CATEGORICAL:
            num, txt = F.lit(None).cast("double"), imputed_categorical(n)
        elif lt == NUMERICAL:
            num, txt = imputed_numeric(n, spec.physical[n]), F.lit(None).cast("string")
        else:
            num, txt = coerced(n, spec.physical[n]), F.lit(None).cast("string")
        cells.append(F.struct(F.lit(n).alias("feature"), F.lit(lt).alias("logical_type"),
                              num.alias("numeric_value"), txt.alias("text_value")))
    # explode(array(struct)) rather than unpivot: the array's element type merges
    # the null flags of nested fields, so a null value is never read as 0.
    stacked = df.select(*keys, F.explode(F.array(*cells)).alias("_cell"))
    return stacked.select(*keys, "_cell.feature", "_cell.logical_type", "_cell.numeric_value", "_cell.text_value")


def clean_wide(df: DataFrame, spec: FeatureSpec, prefix: str = "") -> DataFrame:
    """All input columns plus one cleaned column per listed feature (``prefix + name``).

    Categorical features keep text (to be encoded); the others become doubles.
    The raw columns stay untouched so results can be published uncleaned.
    """
    cleaned = []
    for n in spec.names:
        lt = spec.logical[n]
        if lt == CATEGORICAL:
            cleaned.append(imputed_categorical(n).alias(prefix + n))
        elif lt == NUMERICAL:
            cleaned.append(imputed_numeric(n, spec.physical[n]).alias(prefix + n))
        else:
            cleaned.append(coerced(n, spec.physical[n]).alias(prefix + n))
    if prefix:
        return df.select("*", *cleaned)
    others = [F.col(f"`{c}`") for c in df.columns if c not in set(spec.names)]
    return df.select(*others, *cleaned)


def numeric_text_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose text claims to be a number but is not: one row per (row, column).

    Null and exactly ``--`` are missing markers, not violations.
    """
    keys = _keys(df)
    stacked = long_form(df, keys, columns, "string", "column_name", "value")
    v = F.col("value")
    return stacked.where(v.isNotNull() & (v != F.lit(MISSING_TEXT)) & ~is_number_text(v))
