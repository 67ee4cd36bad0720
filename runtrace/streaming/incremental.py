"""Incremental and streaming jobs over arriving run rows and scoring messages.

Every job here is a Structured Streaming query whose sink is `foreachBatch`.
Each micro-batch writes its output under `batch_id=N` with overwrite, so a
batch replayed after a restart replaces its own output and nothing is counted
twice; the streaming checkpoint records which batches are done.  Tables that
hold one row per key are stored as a log of per-batch updates and read back as
the latest update per key (`latest_per_key`), which needs no in-place merge.

State lives in Spark's state store: exact-copy removal keys its state by the
whole row and per-run aggregates by run id, both hash-partitioned, so one long
run costs one aggregate row of state, not its samples.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runtrace.functions.numeric import finite_or_null, is_finite
from runtrace.operators import balances
from runtrace.operators import requests as rq
from runtrace.roles import DEFAULT_ROLES, RunRoles
from runtrace.session import ensure_checkpoint_dir
from runtrace.sources.run_table import clean_runs

BATCH = "batch_id"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None
                ) -> DataFrame:
    """A parquet table as a stream of its files, oldest first.  A table stored
    as a single file is read from its folder with a file-name filter."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables and checkpoint under the session's
    checkpoint folder (shared storage on a cluster)."""
    return os.path.join(ensure_checkpoint_dir(spark), "streams", f"{name}-{uuid.uuid4().hex}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows under `batch_id=N`, replacing an earlier
    attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{table_dir}/{BATCH}={batch_id}")


def latest_per_key(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key in a table of per-batch updates."""
    log = spark.read.parquet(table_dir)
    cols = [c for c in log.columns if c != BATCH]
    newest = F.max_by(F.struct(*[c for c in cols if c not in keys]), F.col(BATCH))
    return log.groupBy(*keys).agg(newest.alias("_r")).select(*keys, "_r.*").select(*cols)


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of a per-batch table, without the batch column."""
    log = spark.read.parquet(table_dir)
    return log.drop(BATCH)


# ---------------------------------------------------------------- static features
def static_feature_updates(raw: DataFrame, roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Streaming per-run statics: exact copies once, rows without a finite time
    dropped; each static's first non-NULL value in (time, row id) order, the
    largest time and the row count."""
    measures = roles.measurements(raw.columns)
    kept = raw.dropDuplicates().filter(is_finite(roles.time)).select(
        roles.key, roles.row_id, F.col(roles.time).cast("double").alias(roles.time),
        *[finite_or_null(F.col(c).cast("double")).alias(c) for c in measures])
    order = F.struct(roles.time, roles.row_id)
    aggs = [F.min_by(F.col(z), F.when(F.col(z).isNotNull(), order)).alias(z)
            for z in roles.statics(raw.columns)]
    aggs += [F.max(roles.time).alias("duration_observed"),
             F.count(F.lit(1)).cast("double").alias("n_timepoints")]
    return kept.groupBy(roles.key).agg(*aggs)


def start_static_feature_stream(spark: SparkSession, source: str, store: str,
                                files_per_trigger: int | None = None,
                                available_now: bool = True,
                                roles: RunRoles = DEFAULT_ROLES) -> StreamingQuery:
    """Maintain per-run statics from `source` read as a stream; late rows
    update their run.  Updates go to `{store}/features`."""
    updates = static_feature_updates(read_stream(spark, source, files_per_trigger), roles)

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{store}/features", batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{store}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def static_features_table(spark: SparkSession, store: str,
                          roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    return latest_per_key(spark, f"{store}/features", [roles.key])


# ---------------------------------------------------------------- request validation
def start_request_stream(spark: SparkSession, source: str, store: str,
                         expected: Sequence[str] | None, run_columns: Sequence[str],
                         files_per_trigger: int | None = None, available_now: bool = True,
                         scorer=None) -> StreamingQuery:
    """Validate arriving scoring messages.

    Every micro-batch answers the earliest copy of each message it holds and writes
    `{store}/results` (msg_id, received_at, valid, reason, n_timepoints), `{store}/rejects`
    and `{store}/run_rows` (requests_to_runs of accepted messages); with `scorer`, a
    function from accepted messages and their run rows to responses, also
    `{store}/responses`.  `first_answers` reads these tables by the earliest copy over all
    batches, so a message delivered again, in whatever batch, changes no answer unless the
    copy is the earlier one, and the stream needs to remember no ids.
    Fails before consuming anything when the expected variables are unknown."""
    if not expected:
        raise ValueError("the model's expected variables are not available")
    expected = list(expected)
    messages = read_stream(spark, source, files_per_trigger)

    def sink(df: DataFrame, batch_id: int) -> None:
        checked = rq.validate(rq.parsed_first_deliveries(df), expected).persist()
        try:
            write_batch(checked.select("msg_id", "received_at", "valid", "reason", "n_timepoints"),
                        f"{store}/results", batch_id)
            write_batch(checked.filter(~F.col("valid")).select("msg_id", "received_at", "reason"),
                        f"{store}/rejects", batch_id)
            accepted = checked.filter("valid")
            rows = rq.requests_to_runs(accepted, run_columns)
            write_batch(rows, f"{store}/run_rows", batch_id)
            if scorer is not None:
                write_batch(scorer(accepted, rows), f"{store}/responses", batch_id)
        finally:
            checked.unpersist()

    writer = (messages.writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{store}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def first_answers(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The rows of `{store}/{table}` that belong to each message's earliest copy."""
    first = (spark.read.parquet(f"{store}/results").groupBy("msg_id")
             .agg(F.min(F.struct("received_at", BATCH))[BATCH].alias(BATCH)))
    return spark.read.parquet(f"{store}/{table}").join(first, ["msg_id", BATCH], "left_semi").drop(BATCH)


# ---------------------------------------------------------------- feature upserts
def upsert_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int,
                 roles: RunRoles = DEFAULT_ROLES) -> None:
    """Merge one batch of raw run rows into the per-run feature table.

    The batch's rows are appended to `{store}/rows`; runs that received rows
    get their features recomputed over every row received so far and written
    to `{store}/features` for this batch.  Replaying a batch rewrites the same
    output, and exact copies count once, so a replay changes nothing."""
    key = roles.key
    write_batch(batch, f"{store}/rows", batch_id)
    touched = spark.read.parquet(f"{store}/rows/{BATCH}={batch_id}").select(key).distinct()
    history = read_batches(spark, f"{store}/rows").join(touched, key, "left_semi")
    cleaned = clean_runs(history, roles)
    features = balances.balance_table(cleaned.rows, cleaned.edge_chunk_rows, roles)
    write_batch(features, f"{store}/features", batch_id)


def start_feature_upserts(spark: SparkSession, source: str, store: str,
                          files_per_trigger: int | None = None, available_now: bool = True,
                          roles: RunRoles = DEFAULT_ROLES) -> StreamingQuery:
    """Keep per-run balance features current as run rows arrive in files."""
    def sink(df: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, store, df, batch_id, roles)

    writer = (read_stream(spark, source, files_per_trigger).writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{store}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def feature_table(spark: SparkSession, store: str, roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    return latest_per_key(spark, f"{store}/features", [roles.key])


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

