"""From raw documents to token records for training, in five stages.

``run(spark, tables_dir)`` reads the ``documents`` table, applies the stages in order and
returns the last one's result.  Each stage's result is written to the shared folder before the
next one reads it, so a lost executor never sends the work back to an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curelens.llm import benchmark_overlap, jobs, language, mixing, simhash
from curelens.llm.components import stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are in one of the languages that the corpus is labelled with."""
    return language.in_known_languages(docs, language.train(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return benchmark_overlap.without_benchmark(docs, benchmark, edit_rate=0.1)


def source_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Use every document once and those of smaller sources up to twice."""
    return mixing.mix(docs, mixing.mix_plan(docs, most_repeats=2.0)).select(docs.columns)


def token_records(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token ids to record files; one row for each record, read back from them."""
    return jobs.round_trip(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("benchmark", benchmark_leaks),
    ("mixture", source_mixture),
    ("token_records", token_records),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
