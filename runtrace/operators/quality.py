"""Data-quality checks over raw run and titer tables.

Every check is a grouped aggregation (partial aggregation first, so a run with
many rows costs one pre-aggregated row per task) followed by joins of per-run
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtrace.functions.numeric import is_finite
from runtrace.roles import DEFAULT_ROLES, RunRoles
from runtrace.sources.run_table import dedupe_rows
from runtrace.sources.titers import is_valid_titer


def static_conflicts(raw: DataFrame, roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Runs and static columns holding two or more distinct finite values."""
    statics = roles.statics(raw.columns)
    long = raw.select(roles.key, F.explode(F.array(*[
        F.struct(F.lit(z).alias("column"), F.col(z).cast("double").alias("value"))
        for z in statics])).alias("s")).select(roles.key, "s.column", "s.value")
    finite = long.filter(is_finite("value")).dropDuplicates([roles.key, "column", "value"])
    return (finite.groupBy(roles.key, "column")
            .agg(F.count(F.lit(1)).alias("n_values"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"))
            .filter(F.col("n_values") >= 2))


def duplicate_sample_times(raw: DataFrame, roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Finite times sampled in two or more rows of a run, with the number of
    distinct readings among them (row number ignored, NULL equal to NULL)."""
    others = [c for c in raw.columns if c not in (roles.key, roles.time, roles.row_id)]
    timed = raw.filter(is_finite(roles.time))
    readings = timed.groupBy(roles.key, roles.time, *others).agg(F.count(F.lit(1)).alias("_c"))
    return (readings.groupBy(roles.key, roles.time)
            .agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .filter(F.col("n_rows") >= 2)
            .withColumn("conflicting", F.col("n_distinct") > 1))


def missing_targets(raw: DataFrame, titers: DataFrame, roles: RunRoles = DEFAULT_ROLES,
                    target: str = "y_titer") -> DataFrame:
    """Observed runs with no titer row holding a valid value, with their row count
    (exact copies once)."""
    per_run = dedupe_rows(raw, roles).groupBy(roles.key).agg(F.count(F.lit(1)).alias("n_rows"))
    usable = titers.filter(is_valid_titer(target)).select(roles.key)
    return per_run.join(usable, roles.key, "left_anti")


def run_quality_report(raw: DataFrame, titers: DataFrame, roles: RunRoles = DEFAULT_ROLES,
                       target: str = "y_titer") -> DataFrame:
    """One line per run counting copies, missing times, repeated times, bad and
    NULL cells, conflicting statics and titer rows."""
    key = roles.key
    channels = roles.channels(raw.columns)
    distinct = dedupe_rows(raw, roles)
    raw_n = raw.groupBy(key).agg(F.count(F.lit(1)).alias("_raw"))
    bad = sum((F.col(c).isNotNull() & ~is_finite(c)).cast("long") for c in channels)
    null = sum(F.col(c).isNull().cast("long") for c in channels)
    per_run = distinct.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~is_finite(roles.time)).alias("n_missing_time"),
        F.sum(bad).alias("n_bad_cells"), F.sum(null).alias("n_null_cells"))
    repeated = (distinct.filter(is_finite(roles.time)).groupBy(key, roles.time)
                .agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") > 1)
                .groupBy(key).agg(F.count(F.lit(1)).alias("n_repeated_times")))
    conflicts = (static_conflicts(raw, roles).groupBy(key)
                 .agg(F.count(F.lit(1)).alias("n_static_conflicts")))
    tit = titers.groupBy(key).agg(F.count(F.lit(1)).alias("n_titers"),
                                  F.first(target).alias("_y"))
    out = (per_run.join(raw_n, key).join(repeated, key, "left").join(conflicts, key, "left")
           .join(tit, key, "left"))
    return out.select(
        key, "n_rows", (F.col("_raw") - F.col("n_rows")).alias("n_copies"), "n_missing_time",
        F.coalesce("n_repeated_times", F.lit(0)).alias("n_repeated_times"),
        F.coalesce("n_bad_cells", F.lit(0)).alias("n_bad_cells"),
        F.coalesce("n_null_cells", F.lit(0)).alias("n_null_cells"),
        F.coalesce("n_static_conflicts", F.lit(0)).alias("n_static_conflicts"),
        F.coalesce("n_titers", F.lit(0)).alias("n_titers"),
        F.coalesce((F.col("n_titers") == 1) & is_valid_titer("_y"), F.lit(False))
        .alias("has_valid_titer"))


def dataset_profile(rows: DataFrame, targets: DataFrame, observed_ids: DataFrame,
                    roles: RunRoles = DEFAULT_ROLES, target: str = "y_titer") -> DataFrame:
    """Runs, rows, shortest and longest run, and the range of valid targets of
    observed runs; one row."""
    lengths = rows.groupBy(roles.key).agg(F.count(F.lit(1)).alias("_len"))
    sizes = lengths.agg(F.count(F.lit(1)).alias("n_runs"), F.sum("_len").alias("n_rows"),
                        F.min("_len").alias("min_run_length"),
                        F.max("_len").alias("max_run_length"))
    observed = targets.join(observed_ids, roles.key, "left_semi")
    stats = observed.agg(F.count(F.lit(1)).alias("n_targets"), F.min(target).alias("target_min"),
                         F.max(target).alias("target_max"), F.avg(target).alias("target_mean"))
    return sizes.crossJoin(stats).select(
        F.col("n_runs").cast("long"), F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
        .alias("n_rows"), F.col("min_run_length").cast("long"),
        F.col("max_run_length").cast("long"), "n_targets", "target_min", "target_max",
        "target_mean")
