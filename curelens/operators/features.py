"""Feature metadata: the model's ordered feature list and the logical-type catalogue.

Both are small manifests (one row per feature name).  Their names decide the
shape of every later projection, so they are read to the driver once; their
size is bounded by the number of columns of the feature table, not by data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATEGORICAL, NUMERICAL, OTHERS = "Categorical", "Numerical", "Others"
# The identity columns every long-form feature output carries.
ROW_KEYS = ("LOAN_ID", "FULL_DATE", "LOADED_AT")


def logical_types(catalogue: DataFrame) -> DataFrame:
    """``(variables, logical_type)``: Categorical wins when a name is listed under both."""
    return (catalogue.groupBy("variables")
            .agg(F.max((F.col("Type") == CATEGORICAL).cast("int")).alias("_cat"),
                 F.max((F.col("Type") == NUMERICAL).cast("int")).alias("_num"))
            .select("variables",
                    F.when(F.col("_cat") == 1, F.lit(CATEGORICAL))
                    .when(F.col("_num") == 1, F.lit(NUMERICAL))
                    .otherwise(F.lit(OTHERS)).alias("logical_type")))


def feature_type_resolution(features: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per feature-table column: logical type from the catalogue, stored type name."""
    spark = features.sparkSession
    cols = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(features.schema.fields)],
        "ordinal int, column_name string, physical_type string")
    types = logical_types(catalogue).withColumnRenamed("variables", "column_name")
    return (cols.join(types, "column_name", "left")
            .select("ordinal", "column_name",
                    F.coalesce("logical_type", F.lit(OTHERS)).alias("logical_type"), "physical_type"))


def type_map(catalogue: DataFrame) -> dict[str, str]:
    """Logical type per catalogued name, collected to the driver (a manifest)."""
    return {r["variables"]: r["logical_type"] for r in logical_types(catalogue).collect()}


@dataclass(frozen=True)
class FeatureSpec:
    """The model's features in the order it expects, with their types."""

    names: tuple[str, ...]
    logical: dict
    physical: dict

    def of_type(self, logical_type: str) -> list[str]:
        return [n for n in self.names if self.logical[n] == logical_type]

    def not_of_type(self, logical_type: str) -> list[str]:
        return [n for n in self.names if self.logical[n] != logical_type]


def feature_list_check(feature_list: DataFrame, table_columns: list[str]) -> DataFrame:
    """``(position, variables, in_table)`` ordered by position; in_table is an exact,
    case-sensitive match against the table's column names."""
    spark = feature_list.sparkSession
    cols = spark.createDataFrame([(c,) for c in table_columns], "variables string")
    known = cols.withColumn("in_table", F.lit(True))
    return (feature_list.join(F.broadcast(known), "variables", "left")
            .select("position", "variables", F.coalesce("in_table", F.lit(False)).alias("in_table"))
            .orderBy("position"))


def ordered_feature_names(feature_list: DataFrame, table_columns: list[str]) -> list[str]:
    """The listed names in position order; fails on an unknown, repeated name or position."""
    rows = feature_list.select("position", "variables").orderBy("position").collect()
    names = [r["variables"] for r in rows]
    positions = [r["position"] for r in rows]
    if len(set(names)) != len(names):
        raise ValueError("feature list repeats a name")
    if len(set(positions)) != len(positions) or any(p is None for p in positions):
        raise ValueError("feature list repeats or misses a position")
    unknown = [n for n in names if n not in set(table_columns)]
    if unknown:
        raise ValueError(f"feature list names columns the table does not have: {unknown}")
    return names


def feature_spec(features: DataFrame, feature_list: DataFrame, catalogue: DataFrame) -> FeatureSpec:
    names = ordered_feature_names(feature_list, features.columns)
    types = type_map(catalogue)
    physical = {f.name: f.dataType for f in features.schema.fields}
    return FeatureSpec(tuple(names), {n: types.get(n, OTHERS) for n in names},
                       {n: physical[n] for n in names})


def long_form(wide: DataFrame, keys, value_cols: list[str], value_type: str,
              feature_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Unpivot ``value_cols`` of a wide frame into (keys..., feature, value) rows.

    Unpivot is a generator inside one projection: no shuffle, row order within a
    task kept.  An empty column list gives an empty frame of the right shape.
    """
    keys = list(keys)
    if not value_cols:
        return wide.select(*keys, F.lit(None).cast("string").alias(feature_col),
                           F.lit(None).cast(value_type).alias(value_col)).where(F.lit(False))
    return wide.select(*keys, *[F.col(f"`{c}`").cast(value_type).alias(c) for c in value_cols]) \
        .unpivot(keys, value_cols, feature_col, value_col)


STRING = T.StringType()
