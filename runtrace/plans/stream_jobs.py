"""Streaming and incremental jobs run to completion over a folder of tables.

Each job starts its stream over the table's files with an available-now
trigger, waits for it, and returns the table the stream maintains.  Stores
and checkpoints go to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runtrace.operators import requests as rq
from runtrace.plans.tables import read_table, table_path
from runtrace.streaming import incremental as inc


def stream_static_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run statics maintained from run_obs read as a stream."""
    store = inc.new_store(spark, "static-features")
    inc.run_to_completion(inc.start_static_feature_stream(
        spark, table_path(tables_dir, "run_obs"), store))
    return inc.static_features_table(spark, store)


def validate_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation result of every distinct message of score_requests read as a stream."""
    columns = read_table(spark, tables_dir, "run_obs").columns
    store = inc.new_store(spark, "request-validation")
    inc.run_to_completion(inc.start_request_stream(
        spark, table_path(tables_dir, "score_requests"), store,
        rq.expected_variables(columns), columns))
    return inc.first_answers(spark, store, "results").drop("received_at")


def upsert_run_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run balance features kept current as run_obs rows arrive."""
    store = inc.new_store(spark, "run-features")
    inc.run_to_completion(inc.start_feature_upserts(spark, table_path(tables_dir, "run_obs"),
                                                    store))
    return inc.feature_table(spark, store)
