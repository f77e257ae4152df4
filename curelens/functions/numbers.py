"""Strict number parsing and missing-value tests as Spark column expressions.

A text is a number when, after trimming ASCII white space, it is an optional
sign, then digits with an optional decimal point and fraction (or a point and a
fraction), then an optional exponent; or ``inf``/``infinity`` in any case with
an optional sign.  Spark's own cast is looser (it accepts ``1d`` and ``1f``), so
the text is checked with one regular expression before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space trimmed around numeric text: space, tab, LF, VT, FF, CR.
_ASCII_SPACE = "[\\t\\n\\x0B\\f\\r ]"
NUMBER_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?)|(\.[0-9]+))([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^[+-]?(?i:inf|infinity)$"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)

MISSING_TEXT = "--"


def trim_ascii(text: Column) -> Column:
    return F.regexp_replace(text, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")


def is_number_text(text: Column) -> Column:
    """True when the text is a number by the rule above; null for null text."""
    t = trim_ascii(text)
    return t.rlike(NUMBER_PATTERN) | t.rlike(INFINITY_PATTERN)


def parse_number_text(text: Column) -> Column:
    """The number a text holds, or null when it is not a number."""
    t = trim_ascii(text)
    inf = F.when(F.startswith(t, F.lit("-")), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))
            .when(t.rlike(INFINITY_PATTERN), inf))


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def as_double(name: str, dtype: T.DataType) -> Column:
    """A feature column as a double: numbers as-is with NaN as null, text parsed.

    Temporal columns are refused: their numeric meaning differs between engines.
    """
    c = F.col(f"`{name}`")
    if isinstance(dtype, TEMPORAL_TYPES):
        raise TypeError(f"feature {name} is temporal ({dtype.simpleString()}); refusing to coerce")
    if isinstance(dtype, T.BooleanType):
        return c.cast("double")
    if isinstance(dtype, NUMERIC_TYPES):
        return nan_to_null(c.cast("double"))
    if isinstance(dtype, T.StringType):
        return parse_number_text(c)
    raise TypeError(f"feature {name} has unsupported type {dtype.simpleString()}")


def is_missing_value(name: str, dtype: T.DataType) -> Column:
    """Null, NaN for floating columns, or exactly ``--`` for text columns."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit(MISSING_TEXT))
    return c.isNull()
