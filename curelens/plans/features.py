"""Jobs over the wide loan-day feature table: scans, feature lists, cleaning,
validation, dictionaries and column profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curelens.operators import cleaning, dedup, encoding, profiles
from curelens.operators.features import (NUMERICAL, ROW_KEYS, feature_list_check,
                                         feature_type_resolution as resolve_types,
                                         ordered_feature_names, type_map)
from curelens.operators.feature_base import feature_table
from curelens.plans.common import SPLIT_DATE, spec, table
from curelens.session import fresh_path
from curelens.sinks.tables import replace_table, result_name
from curelens.sources import schemas
from curelens.sources.tables import as_date, feature_window_scan as window_scan, read_csv_manifest


def feature_window_scan(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Loan-day rows with ``start <= date(FULL_DATE) < end``, all 279 columns as stored.
    A limit that is not given leaves that side open."""
    return window_scan(spark, base_dir, start, end)


def feature_list_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's feature list in position order, each name checked against the table."""
    features = table(spark, base_dir, "loan_features")
    return feature_list_check(table(spark, base_dir, "model_features"), features.columns)


def feature_type_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature-table column with its logical type (catalogue) and stored type."""
    out = resolve_types(table(spark, base_dir, "loan_features"), table(spark, base_dir, "feature_catalogue"))
    return out.orderBy("ordinal").drop("ordinal")


def model_feature_select(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Window rows projected onto LOAN_ID, FULL_DATE, LOADED_AT and the listed features
    in position order; an unknown name fails before anything is read."""
    rows = window_scan(spark, base_dir, start, end)
    names = ordered_feature_names(table(spark, base_dir, "model_features"), rows.columns)
    return rows.select(*ROW_KEYS, *[F.col(f"`{n}`") for n in names if n not in ROW_KEYS])


def time_split(spark: SparkSession, base_dir: str, split=SPLIT_DATE) -> DataFrame:
    """Rows tagged 'train' (FULL_DATE <= split instant) or 'oot' (after); null dates dropped."""
    instant = dt.datetime.combine(as_date(split), dt.time())
    rows = table(spark, base_dir, "loan_features").select(*ROW_KEYS)
    return split_parts(rows, instant)


def split_parts(rows: DataFrame, instant: dt.datetime) -> DataFrame:
    cut = F.lit(instant).cast("timestamp_ntz")
    return (rows.where(F.col("FULL_DATE").isNotNull())
            .withColumn("part", F.when(F.col("FULL_DATE") <= cut, F.lit("train")).otherwise(F.lit("oot"))))


def loan_day_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per (LOAN_ID, FULL_DATE): the latest load."""
    return dedup.loan_day_dedup(table(spark, base_dir, "loan_features"))


def coerce_numeric(spark: SparkSession, base_dir: str, coerce_all: bool = False) -> DataFrame:
    """Non-categorical (or all) model features as doubles in long form; bad text becomes null."""
    return cleaning.coerce_numeric(table(spark, base_dir, "loan_features"), spec(spark, base_dir), coerce_all)


def impute_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numerical model features in long form, missing filled with -99999."""
    return cleaning.impute_numeric(table(spark, base_dir, "loan_features"), spec(spark, base_dir))


def impute_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical model features in long form, null and '--' replaced by 'missing'."""
    return cleaning.impute_categorical(table(spark, base_dir, "loan_features"), spec(spark, base_dir))


def feature_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model feature cleaned by its logical type, in long form."""
    return cleaning.feature_cleaning(table(spark, base_dir, "loan_features"), spec(spark, base_dir))


def validate_rows(features: DataFrame, catalogue: DataFrame, quarantine: str) -> DataFrame:
    """Write the quarantined values (text in catalogue-numerical string columns that
    is not a number) with their row keys, and pass every row on unchanged."""
    types = type_map(catalogue)
    checked = [f.name for f in features.schema.fields
               if f.dataType.simpleString() == "string" and types.get(f.name) == NUMERICAL]
    replace_table(cleaning.numeric_text_violations(features, checked), quarantine)
    return features


def feature_row_validation(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Text values of catalogue-numerical string columns that are not numbers: the
    quarantine table written by :func:`validate_rows`, read back."""
    quarantine = quarantine or result_name("quarantine", base_dir)
    validate_rows(table(spark, base_dir, "loan_features"), table(spark, base_dir, "feature_catalogue"), quarantine)
    return spark.table(quarantine)


def categorical_encode(spark: SparkSession, base_dir: str, table_name: str | None = None) -> DataFrame:
    """Code dictionary of each categorical model feature over the whole table,
    stored beside the models so that scoring can use it instead of its own batch."""
    return replace_table(encoding.fit_dictionary(impute_categorical(spark, base_dir)), table_name or result_name("dictionary", base_dir))


def feature_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column and day: rows, missing values and missing share."""
    return profiles.null_profile(table(spark, base_dir, "loan_features"))


def feature_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finite/infinite/null counts and min, max, mean, stddev of every numeric column."""
    return profiles.summary_stats(table(spark, base_dir, "loan_features"))


def wide_feature_unpivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric feature columns in long form, one non-missing value per row."""
    return profiles.numeric_unpivot(table(spark, base_dir, "loan_features"))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: rows loaded after that day's scoring run, and the worst delay."""
    return profiles.late_arrivals(table(spark, base_dir, "loan_features"))


def approx_distinct_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily distinct loans and borrowers (exact on small days)."""
    return profiles.approx_distinct_per_day(table(spark, base_dir, "loan_features"),
                                            {"loans": "LOAN_ID", "users": "USER_ID"})


def label_rate_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed daily auto-cure rate over the current loan-day rows."""
    rows = dedup.loan_day_dedup(table(spark, base_dir, "loan_features").select(
        "LOAN_ID", "FULL_DATE", "LOADED_AT", "AUTO_CURE_FLAG"))
    agg = rows.groupBy(F.to_date("FULL_DATE").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count("AUTO_CURE_FLAG").cast("long").alias("labelled"),
        F.count_if(F.col("AUTO_CURE_FLAG") == 1).cast("long").alias("cured"))
    return agg.withColumn("cure_rate", F.when(F.col("labelled") > 0, F.col("cured") / F.col("labelled")))


# Expected-result SQL (DuckDB) for the jobs above.
TIME_SPLIT_SQL = """
SELECT LOAN_ID, FULL_DATE, LOADED_AT,
       CASE WHEN FULL_DATE <= TIMESTAMP '2026-05-15 00:00:00' THEN 'train' ELSE 'oot' END AS part
FROM loan_features WHERE FULL_DATE IS NOT NULL"""

LOAN_DAY_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY LOAN_ID, FULL_DATE ORDER BY LOADED_AT DESC) AS rn
  FROM loan_features) WHERE rn = 1"""

FEATURE_WINDOW_SCAN_SQL = """
SELECT * FROM loan_features
WHERE FULL_DATE IS NOT NULL"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(FULL_DATE AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE CAST(LOADED_AT AS DATE) > CAST(FULL_DATE AS DATE) + 1) AS BIGINT) AS late,
       CAST(max(CAST(LOADED_AT AS DATE) - CAST(FULL_DATE AS DATE)) AS INTEGER) AS max_delay_days,
       max(LOADED_AT) AS last_loaded_at
FROM loan_features GROUP BY 1"""

LABEL_RATE_BY_DAY_SQL = "WITH cur AS (" + LOAN_DAY_DEDUP_SQL + """)
SELECT CAST(FULL_DATE AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(AUTO_CURE_FLAG) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE AUTO_CURE_FLAG = 1) AS BIGINT) AS cured,
       CASE WHEN count(AUTO_CURE_FLAG) > 0
            THEN count(*) FILTER (WHERE AUTO_CURE_FLAG = 1) / count(AUTO_CURE_FLAG) END AS cure_rate
FROM cur GROUP BY 1"""

_SPARK_TYPE = """CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
  WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date'
  WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(column_type) END"""

FEATURE_TYPE_RESOLUTION_SQL = f"""
WITH cols AS (SELECT column_name, {_SPARK_TYPE} AS physical_type
              FROM (DESCRIBE SELECT * FROM loan_features)),
cat AS (SELECT variables, bool_or(Type = 'Categorical') AS c, bool_or(Type = 'Numerical') AS n
        FROM feature_catalogue GROUP BY variables)
SELECT cols.column_name,
       CASE WHEN cat.c THEN 'Categorical' WHEN cat.n THEN 'Numerical' ELSE 'Others' END AS logical_type,
       physical_type
FROM cols LEFT JOIN cat ON cat.variables = cols.column_name"""

FEATURE_LIST_LOAD_SQL = """
WITH cols AS (SELECT column_name FROM (DESCRIBE SELECT * FROM loan_features))
SELECT m.position, m.variables, EXISTS (SELECT 1 FROM cols WHERE cols.column_name = m.variables) AS in_table
FROM model_features m"""


def feature_base_build(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Rebuild the overdue loan-day feature rows from their sources: the schedule, repayments,
    messages and customer ledgers.  Without limits the days run from the first repayment to
    the last day on which an instalment falls due."""
    loans, instalments = table(spark, base_dir, "loans"), table(spark, base_dir, "instalments")
    reps = dedup.repayment_dedup(table(spark, base_dir, "repayments"))
    first, last = reps.agg(F.to_date(F.min("paid_at"))).first()[0], instalments.agg(F.to_date(F.max("due_date"))).first()[0]
    if first is None or last is None:
        raise ValueError("the repayment feed or the schedule is empty")
    return feature_table(loans, reps, instalments, as_date(start or first), as_date(end or last + dt.timedelta(days=1)),
                         table(spark, base_dir, "messages"), table(spark, base_dir, "ledger_entries"))


def csv_manifest_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Round trip of the model's manifests through headed CSV, as they are kept in
    object storage: the feature list and catalogue are written as CSV and read
    back with fixed schemas; the feature list comes back in file order."""
    root = fresh_path(spark, "manifests")
    flist = table(spark, base_dir, "model_features").orderBy("position").coalesce(1)
    flist.select("variables", "position").write.option("header", True).csv(f"{root}/feature_list")
    table(spark, base_dir, "feature_catalogue").coalesce(1).write.option("header", True).csv(f"{root}/catalogue")
    back = read_csv_manifest(spark, f"{root}/feature_list", schemas.MODEL_FEATURES)
    cat = read_csv_manifest(spark, f"{root}/catalogue", schemas.FEATURE_CATALOGUE)
    types = resolve_types(table(spark, base_dir, "loan_features"), cat).select(
        F.col("column_name").alias("variables"), "logical_type")
    return (back.withColumn("file_order", F.monotonically_increasing_id())
            .join(F.broadcast(types), "variables", "left")
            .select("file_order", "position", "variables",
                    F.coalesce("logical_type", F.lit("Others")).alias("logical_type")))
