"""Readers for the collections tables.

A place of tables is a folder with one Parquet file or folder for each, or a
catalogue schema written as ``catalog:<schema>``.  Stored columns are compared with the
declared ones, so a dropped or retyped column fails the read instead of silently
changing results.  Filters and projections applied
afterwards reach the Parquet scan through Catalyst (pushed filters, pruned
read schema).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curelens.sinks import files
from curelens.sources import schemas

CATALOG = "catalog:"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Fail if a declared column is missing or has another type; more columns are fine."""
    types = {field.name: field.dataType.simpleString() for field in stored}
    faults = [f"{field.name} is {types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
              for field in declared if types.get(field.name) != field.dataType.simpleString()]
    if faults:
        raise ValueError(f"table {name} differs from its declared schema: {'; '.join(faults)}")


# Modification times of the tables whose stored columns were found right, by (session, path).
_CHECKED: dict = {}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one collections table from ``base_dir``, its declared columns only.

    A file or folder is opened to compare its columns once, and again after it has changed.
    """
    declared = schemas.TABLES.get(name)
    if base_dir.startswith(CATALOG):
        rows = spark.table(f"{base_dir[len(CATALOG):]}.{name}")
        if declared is None:
            return rows
        check_schema(name, rows.schema, declared)
        return rows.select(*[F.col(f"`{column}`") for column in declared.names])
    path = table_path(base_dir, name)
    if declared is None:
        return spark.read.parquet(path)
    key, stamp = (id(spark), path), files.modified(spark, path)
    if stamp is None or _CHECKED.get(key) != stamp:
        check_schema(name, spark.read.parquet(path).schema, declared)
        _CHECKED[key] = stamp
    return spark.read.schema(declared).parquet(path)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_date_window(ts: Column, start, end) -> Column:
    """``start <= date(ts) < end`` on the calendar date; null timestamps are outside.

    Written as bounds on the raw timestamp so that the Parquet scan receives the
    predicate as pushed filters (row-group skipping on min/max statistics).
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(dt.datetime.combine(as_date(start), dt.time())).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (ts < F.lit(dt.datetime.combine(as_date(end), dt.time())).cast("timestamp_ntz"))
    return cond & ts.isNotNull()


def feature_window_scan(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """All loan-feature rows whose calendar day lies in ``[start, end)``.

    Repeated and restated rows are all kept; every column is returned as stored.
    """
    if start is not None and end is not None and as_date(start) > as_date(end):
        raise ValueError(f"window start {start} is after its end {end}")
    df = read_table(spark, base_dir, "loan_features")
    return df.where(in_date_window(F.col("FULL_DATE"), start, end))


def read_csv_manifest(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headed CSV manifest (feature list or catalogue) with a fixed schema."""
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=False)
