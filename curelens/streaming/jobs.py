"""Streaming jobs: current-state feature table, repayment positions and score
monitor.

Each job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint folder below the shared folder, and merges every micro-batch into a
partitioned published table inside ``foreachBatch``, rewriting only the
partitions the batch touches.  A micro-batch that is replayed after
a stop produces the same merge (the merges depend only on the rows), so a
restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curelens.session import dataset_key as _key, work_path
from curelens.sinks.tables import merge_latest, merged_table, result_name
from curelens.sources import schemas


def table_stream(spark: SparkSession, folder: str, name: str, max_bytes: int = 256 << 30) -> DataFrame:
    """Stream table ``name`` from ``folder``: every ``name*.parquet``, be it a file or
    a folder of part files.  A micro-batch takes files up to ``max_bytes``."""
    return (spark.readStream.schema(schemas.TABLES[name])
            .option("maxBytesPerTrigger", max_bytes)
            .parquet(f"{folder.rstrip('/')}/{name}*.parquet"))


# Streaming state (seen repayment ids, running aggregates) lives in RocksDB on
# local disk with its changes checkpointed, so it can outgrow executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(query_df: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    spark = query_df.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def handle_once(batch: DataFrame, batch_id: int) -> None:
        # The merge looks at a batch several times; compute it once.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    q = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(handle_once).trigger(availableNow=True).start())
    q.awaitTermination()


def stream_paths(spark: SparkSession, job: str, folder: str, root: str | None = None) -> tuple[str, str]:
    """The job's checkpoint folder and the name of its table; ``root`` sets both apart."""
    base = root or work_path(spark, "streaming_jobs", f"{job}-{_key(folder)}")
    return f"{base}/merged", result_name(job, root or folder)


FEATURE_KEYS = ["LOAN_ID", "FULL_DATE"]


def streaming_feature_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest loan-feature files into a current-state table: the latest load of each
    (LOAN_ID, FULL_DATE).  Late rows and restatements replace older rows whatever
    their delay; each batch rewrites only the days it touches."""
    checkpoint, out = stream_paths(spark, "feature_dedup", folder, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.take(1):
            merge_latest(batch, out, FEATURE_KEYS, ["LOADED_AT"], F.to_date("FULL_DATE"))

    _run(table_stream(spark, folder, "loan_features"), merge, checkpoint)
    return merged_table(spark, out, schemas.LOAN_FEATURES)


POSITION_COLUMNS = ["loan_id", "paid_amount", "bounces", "last_paid_at"]
POSITION_SCHEMA = "loan_id long, paid_amount double, bounces long, last_paid_at timestamp_ntz, _batch long"
# Position rows are spread over this many hash buckets of loan_id, so a batch
# that changes few loans rewrites few buckets.
POSITION_BUCKETS = 256


def repayment_positions(stream: DataFrame) -> DataFrame:
    """Streaming positions per loan from repayments, each repayment_id counted once."""
    unique = stream.dropDuplicates(["repayment_id"])
    st = F.col("status")
    return unique.groupBy("loan_id").agg(
        F.sum(F.when(st.isin("SUCCESS", "REVERSED"), F.col("amount")).otherwise(0.0)).alias("paid_amount"),
        F.count_if(st == "BOUNCED").cast("long").alias("bounces"),
        F.max(F.when(st == "SUCCESS", F.col("paid_at"))).alias("last_paid_at"))


def _merge_latest_batch(batch: DataFrame, batch_id: int, out: str, keys: list[str], part) -> None:
    # The aggregation state emits a changed key's complete new row; a later
    # batch's row replaces the earlier one, and a replayed batch re-writes the
    # same rows, so the merge is idempotent.
    rows = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
    merge_latest(rows, out, keys, ["_batch"], part)


def streaming_repayment_status(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each loan's repayment position, maintained from the repayment feed stream.

    Re-deliveries are dropped by the stream's de-duplication state (all seen
    repayment ids, kept across batches and restarts); the aggregation state
    emits the new position of every loan a batch changed, which replaces that
    loan's row in the published table (only the touched hash buckets are
    rewritten).
    """
    checkpoint, out = stream_paths(spark, "repayment_status", folder, root)
    bucket = F.pmod(F.xxhash64("loan_id"), F.lit(POSITION_BUCKETS))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.take(1):
            _merge_latest_batch(batch.select(*POSITION_COLUMNS), batch_id, out, ["loan_id"], bucket)

    _run(repayment_positions(table_stream(spark, folder, "repayments")), merge, checkpoint, "update")
    return merged_table(spark, out, POSITION_SCHEMA).select(*POSITION_COLUMNS)


MONITOR_COLUMNS = ["model_name", "day", "rows", "scored", "mean_pd", "last_scored_at"]
MONITOR_SCHEMA = ("model_name string, day date, rows long, scored long, mean_pd double, "
                  "last_scored_at timestamp_ntz, _batch long")


def score_monitor(stream: DataFrame) -> DataFrame:
    usable = F.col("pred_pd").isNotNull() & ~F.isnan("pred_pd")
    return stream.groupBy("model_name", F.to_date("full_date").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_if(usable).cast("long").alias("scored"),
        F.sum(F.when(usable, F.col("pred_pd"))).alias("_sum"), F.max("scored_at").alias("last_scored_at"))


def streaming_score_monitor(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running per-model, per-day score counts and means over a stream of score
    batches; no watermark, so no row is dropped for arriving late.  Each batch
    rewrites only the days it changed."""
    checkpoint, out = stream_paths(spark, "score_monitor", folder, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.take(1):
            rows = batch.select("model_name", "day", "rows", "scored",
                                F.when(F.col("scored") > 0, F.col("_sum") / F.col("scored")).alias("mean_pd"),
                                "last_scored_at")
            _merge_latest_batch(rows, batch_id, out, ["model_name", "day"], F.col("day"))

    _run(score_monitor(table_stream(spark, folder, "model_scores")), merge, checkpoint, "update")
    return merged_table(spark, out, MONITOR_SCHEMA).select(*MONITOR_COLUMNS)
