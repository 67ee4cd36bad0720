"""Loading final titers: one usable target per run.

A titer is valid when it is not NULL, finite and above zero.  A run id with
two or more rows has no usable target, even when the rows agree; such ids are
reported as duplicates, and invalid values are reported with a reason.
Ids are compared exactly as stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtrace.functions.numeric import INF, is_finite

KEY = "exp_id"
TARGET = "y_titer"


@dataclass
class Titers:
    valid: DataFrame        # exp_id, y_titer: one usable target per run
    duplicates: DataFrame   # exp_id, n_rows, n_values
    invalid: DataFrame      # exp_id, y_titer, reason


def is_valid_titer(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return is_finite(c) & (c > 0)


def invalid_targets(titers: DataFrame, key: str = KEY, target: str = TARGET) -> DataFrame:
    """Every titer row whose value cannot serve as a target, with a reason."""
    y = F.col(target)
    reason = (F.when(y.isNull() | F.isnan(y), "missing")
              .when(F.abs(y) == F.lit(INF), "not_finite")
              .otherwise("not_positive"))
    return (titers.filter(~is_valid_titer(target))
            .select(key, target, reason.alias("reason")))


def duplicate_targets(titers: DataFrame, key: str = KEY, target: str = TARGET) -> DataFrame:
    """Run ids with more than one titer row and how many distinct values they carry."""
    y = F.col(target)
    return (titers.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.when(~F.isnan(y), y)).alias("n_values"))
            .filter(F.col("n_rows") > 1))


def valid_targets(titers: DataFrame, key: str = KEY, target: str = TARGET) -> DataFrame:
    """One row per run id with exactly one titer row, when that titer is valid."""
    return (titers.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"), F.first(target).alias(target))
            .filter((F.col("_n") == 1) & is_valid_titer(target))
            .select(key, target))


def load_titers(titers: DataFrame, key: str = KEY, target: str = TARGET) -> Titers:
    return Titers(valid=valid_targets(titers, key, target),
                  duplicates=duplicate_targets(titers, key, target),
                  invalid=invalid_targets(titers, key, target))


def run_id(key: str) -> Column:
    """An id without outer spaces, tabs and line breaks, and with a-z as A-Z."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_replace(key, r"^[ \t\r\n]+|[ \t\r\n]+$", ""), lower, lower.upper())


def reconciled_ids(obs: DataFrame, titers: DataFrame, key: str = KEY, target: str = TARGET) -> DataFrame:
    """One row per `run_id` of the run table: its `spellings` in either table, its rows (copies
    once) and titer rows under all of them, its titer if it has one usable one, and the
    rows whose own spelling lacked that titer."""
    rows = obs.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    assays = titers.groupBy(key).agg(F.count(F.lit(1)).alias("assays"), F.first(target).alias("y"))
    spelled = rows.join(assays, key, "full").na.fill(0, ["rows", "assays"])
    merged = spelled.groupBy(run_id(key).alias("run_id")).agg(
        F.array_sort(F.collect_list(key)).alias("spellings"), F.sum("rows").alias("n_rows"),
        F.sum("assays").alias("n_titers"), F.max(F.when(F.col("assays") > 0, F.col("y"))).alias("y"),
        F.sum(F.when(F.col("assays") == 0, F.col("rows"))).alias("without"))
    usable = (F.col("n_titers") == 1) & is_valid_titer("y")
    return merged.filter("n_rows > 0").select(
        "run_id", "spellings", "n_rows", "n_titers", F.when(usable, F.col("y")).alias("y_titer"),
        F.when(usable, F.coalesce("without", F.lit(0))).otherwise(0).cast("long").alias("n_rows_gained"))
