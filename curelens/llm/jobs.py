"""Jobs over a folder of text tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from curelens.llm import (benchmark_overlap, block_labeller, fill_in_middle, importance, language, line_dedup, mixing, personal_data, quality,
                          simhash, sketch, token_records)
from curelens.llm.components import stored
from curelens.session import fresh_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-copies of documents: one row per document with its group's smallest id."""
    groups = simhash.near_duplicates(_documents(spark, tables_dir), shingle_words=3, max_distance=2)
    return groups.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop boilerplate lines that three or more documents share, but for their last holder."""
    documents = _documents(spark, tables_dir)
    kept = line_dedup.kept_lines(documents, line_dedup.drop_bitmaps(documents, least_chars=20, least_documents=3))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _fold(folds: int = 3) -> Column:
    """The part of the documents that one belongs to; one part is held out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name every document's main language, learned from the labels of two thirds of them."""
    documents = _documents(spark, tables_dir)
    model = language.train(documents.filter(_fold() != 1))
    found = language.identify(documents, model)
    return found.select("doc_id", (_fold() == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score", "known", "proportions")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain, with up to a tenth of their characters edited."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return benchmark_overlap.find_passages(_documents(spark, tables_dir), benchmark, edit_rate=0.1)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even out the sources until the smallest is used twice as often as the largest.

    One row for each use of a document: its source, tokens (words), pass over the source and
    the source's weight in the mixture.
    """
    documents = _documents(spark, tables_dir)
    mixed = mixing.mix(documents, mixing.mix_plan(documents, most_repeats=2.0))
    return mixed.select("doc_id", "source", mixing.word_count().alias("n_tokens"), "mix_copy", "mix_weight")


def token_id_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to record files and read them back."""
    return round_trip(_documents(spark, tables_dir))


def round_trip(documents: DataFrame) -> DataFrame:
    """Encode documents with the byte-level vocabulary in TOKENIZER_DIR into a new folder of
    records, each ending in id 2, and return what the files hold."""
    folder = fresh_path(documents.sparkSession, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_records.write_records(documents, folder, tokenizer, end_id=2)
    return token_records.read_records(documents.sparkSession, folder)


def edited_copy_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a copy with its last third replaced, and compare them."""
    return sketch.edited_copies(_documents(spark, tables_dir)).withColumnRenamed("edited", "edited_sha256")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document, with a digest of the spans of the base kinds."""
    found = personal_data.find_personal_data(_documents(spark, tables_dir))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "n_address", "n_account")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = block_labeller.extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, learned from the labels of four fifths of them."""
    figures = stored(quality.all_figures(_documents(spark, tables_dir)), "figures")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(_fold(5) != 0)
    scored = quality.score(figures, quality.train(figures, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange nine of ten documents for fill-in-the-middle training; digests of the result
    and of the text that is restored from it."""
    made = fill_in_middle.fill_in_middle(_documents(spark, tables_dir), percent=90, suffix_first=20, seed=1)
    own = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(own, 256).alias("restored_sha256"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those that resemble the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    drawn = importance.resample(_documents(spark, tables_dir), benchmark, percent=25, least_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
