"""Locating and reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from runtrace.functions.ordering import DEFAULT_CHUNK_ROWS
from runtrace.roles import DEFAULT_ROLES
from runtrace.sources.run_table import CleanRuns, clean_runs


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def runs(spark: SparkSession, tables_dir: str, fill_statics: bool = False,
         persist: bool = False, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> CleanRuns:
    """The cleaned run table of a data folder, whose row ids tell copies."""
    return clean_runs(read_table(spark, tables_dir, "run_obs"), DEFAULT_ROLES,
                      chunk_rows=chunk_rows, fill_statics=fill_statics, persist=persist,
                      row_ids=True)


def titers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_titers")
