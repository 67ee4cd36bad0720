"""Reading and cleaning the long run table.

`clean_runs` is the entry of every run-based job.  It checks the columns,
counts exact copies once, quarantines rows without a finite time, turns NaN
and infinities into NULL, numbers the samples of each run in time order and
fills the static columns within each run.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runtrace.functions.numeric import finite_or_null, is_finite
from runtrace.functions.ordering import (CHUNK, DEFAULT_CHUNK_ROWS, GROUP_N, POS,
                                         chunk_window, order_within_groups, with_chunk_edges)
from runtrace.roles import DEFAULT_ROLES, RunRoles
from runtrace.session import materialize, shuffle_partitions

TASK_ROWS = 1 << 16  # rows of ordinary runs that a task takes, on average


@dataclass
class CleanRuns:
    """Cleaned rows plus the rows set aside.

    `rows` keeps the input columns in file order plus `pos` (0-based position
    in the run), `run_n` (rows in the run) and `chunk` (`pos div chunk_rows`).
    `quarantine` holds distinct input rows without a finite time and a
    `reason`.  `parts` holds the same rows as `rows` in one or two parts, each with the
    chunk size for the edge helpers: ordinary runs, which lie whole in their tasks, and runs
    that are spread over tasks.
    """

    rows: DataFrame
    quarantine: DataFrame
    roles: RunRoles
    chunk_rows: int
    long_runs: bool
    parts: list[tuple[DataFrame, int | None]]

    @property
    def edge_chunk_rows(self) -> int | None:
        """Chunk size for the edge helpers; None when every run is one chunk."""
        return self.chunk_rows if self.long_runs else None

    @property
    def columns(self) -> list[str]:
        return [c for c in self.rows.columns if c not in (POS, GROUP_N, CHUNK)]

    def by_part(self, job: Callable[[DataFrame, int | None], DataFrame]) -> DataFrame:
        """The result of `job`, which takes rows and their chunk size and looks at each run by
        itself.  Ordinary runs stay in their tasks, however long others are."""
        return functools.reduce(DataFrame.unionByName, [job(*part) for part in self.parts])

    def table(self) -> DataFrame:
        """The cleaned table with `pos` as int, in file column order."""
        return self.rows.select(*self.columns, F.col(POS).cast("int").alias(POS))


def read_run_table(spark: SparkSession, path: str, fmt: str = "parquet",
                   roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Load a run table from parquet, or from CSV with a header.

    CSV columns get their types from the roles: the key is a string, the row
    number a long and every other column a double.
    """
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        fields = []
        for c in header:
            if c == roles.key:
                fields.append(T.StructField(c, T.StringType()))
            elif c == roles.row_id:
                fields.append(T.StructField(c, T.LongType()))
            else:
                fields.append(T.StructField(c, T.DoubleType()))
        return spark.read.option("header", True).schema(T.StructType(fields)).csv(path)
    return spark.read.format(fmt).load(path)


def dedupe_rows(raw: DataFrame, roles: RunRoles = DEFAULT_ROLES, row_ids: bool = False) -> DataFrame:
    """Exact copies (all columns equal) once.  `row_ids` states that rows with the same id
    are copies, so that columns which nobody reads need not be compared."""
    return raw.dropDuplicates([roles.key, roles.time, roles.row_id]) if row_ids else raw.distinct()


def clean_runs(raw: DataFrame, roles: RunRoles = DEFAULT_ROLES,
               chunk_rows: int = DEFAULT_CHUNK_ROWS, fill_statics: bool = True,
               persist: bool = False, row_ids: bool = False) -> CleanRuns:
    """Clean a raw run table (see the module docstring).

    `persist` checkpoints the cleaned rows; use it when several stages read
    them.  `row_ids` states that rows with the same row id are copies: then only
    the columns that a job reads are moved.
    """
    roles.check(raw.columns)
    measures = roles.measurements(raw.columns)
    distinct = dedupe_rows(raw, roles)
    quarantine = (distinct.filter(~is_finite(roles.time))
                  .withColumn("reason", F.lit("time_missing")))

    def kept(part: DataFrame) -> DataFrame:
        return dedupe_rows(part, roles, row_ids).filter(is_finite(roles.time)).select(
            *[F.col(c).cast("double").alias(c) if c == roles.time
              else finite_or_null(F.col(c).cast("double")).alias(c) if c in measures
              else F.col(c) for c in raw.columns])

    # Ordinary runs are dealt out once, by run, for both the copies and the numbering.  Only
    # runs with more rows than a chunk, copies counted, are spread over tasks.
    order = [roles.time] + ([roles.row_id] if roles.row_id in raw.columns else [])
    # Every later window and aggregation of a run stays in its task, so tasks get few enough rows
    # to hold them in memory however large the table is.
    sizes = raw.groupBy(roles.key).agg(F.count(F.lit(1)).alias(GROUP_N))
    found = sizes.agg(F.sum(GROUP_N).alias("rows"), F.collect_list(
        F.when(F.col(GROUP_N) > chunk_rows, F.col(roles.key))).alias("large")).first()
    large_ids = [(k,) for k in found["large"]]
    tasks = max(shuffle_partitions(raw.sparkSession), -(-(found["rows"] or 0) // TASK_ROWS))
    ordinary, long_runs = raw, False
    if large_ids:
        large = F.broadcast(raw.sparkSession.createDataFrame(large_ids, raw.select(roles.key).schema))
        ordinary = raw.join(large, roles.key, "left_anti").select(raw.columns)
    ordered, _ = order_within_groups(kept(ordinary.repartition(tasks, roles.key)), [roles.key], order,
                                     chunk_rows=chunk_rows, checkpoint=False, one_chunk=True)

    def finished(part: DataFrame, edge_chunk_rows: int | None) -> tuple[DataFrame, int | None]:
        if fill_statics:
            part = fill_within_runs(part, roles.statics(raw.columns), roles.key, edge_chunk_rows)
        return materialize(part) if persist else part, edge_chunk_rows

    parts = [finished(ordered, None)]
    rows = parts[0][0]
    if large_ids:
        # Read several times while they are numbered.
        long_rows = materialize(kept(raw.join(large, roles.key, "left_semi").select(raw.columns)))
        spread, long_runs = order_within_groups(long_rows, [roles.key], order,
                                                chunk_rows=chunk_rows, checkpoint=False)
        parts.append(finished(spread, chunk_rows if long_runs else None))
        # Stated as a filter, so that jobs which pick out the long runs don't read the others again.
        rows = rows.filter(F.col(GROUP_N) <= chunk_rows).unionByName(parts[1][0])
    return CleanRuns(rows=rows, quarantine=quarantine, roles=roles, chunk_rows=chunk_rows,
                     long_runs=long_runs, parts=parts)


def fill_within_runs(rows: DataFrame, cols: list[str], key: str,
                     chunk_rows: int | None) -> DataFrame:
    """Forward-fill, then back-fill, each column within its run, never across runs.

    A NULL takes the last non-NULL value at an earlier position, else the first
    non-NULL value of the run; a run without any value stays NULL.
    """
    if not cols:
        return rows
    w = chunk_window([key])
    edged = with_chunk_edges(rows, [key], {c: F.col(c) for c in cols}, chunk_rows)
    filled = {}
    for c in cols:
        ffill = F.last(c, True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        local_first = F.first(c, True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        filled[c] = F.coalesce(ffill, F.col(f"{c}__before"), F.col(f"{c}__first"),
                               local_first).alias(c)
    return edged.select(*[filled.get(c, F.col(c)) for c in rows.columns])
