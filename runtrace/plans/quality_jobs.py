"""Data-quality jobs over the run and titer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runtrace.operators import quality
from runtrace.plans import sql_text
from runtrace.plans.tables import read_table, runs, titers
from runtrace.roles import DEFAULT_ROLES
from runtrace.sources import titers as titer_ops
from runtrace.streaming.incremental import new_store


def load_titers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One usable titer per run id (exactly one row, finite, above zero).

    Ids with several rows are reported in `{out}/duplicates`, unusable titers in
    `{out}/invalid`; `out` is by default a new folder in the session's shared one.
    """
    out = out or new_store(spark, "titers")
    loaded = titer_ops.load_titers(titers(spark, tables_dir))
    loaded.duplicates.write.parquet(f"{out}/duplicates")
    loaded.invalid.write.parquet(f"{out}/invalid")
    return loaded.valid


def duplicate_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ids with more than one titer row."""
    return titer_ops.duplicate_targets(titers(spark, tables_dir))


def invalid_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titer rows whose value cannot serve as a target, with a reason."""
    return titer_ops.invalid_targets(titers(spark, tables_dir))


def missing_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed runs without a titer row holding a valid value."""
    return quality.missing_targets(read_table(spark, tables_dir, "run_obs"),
                                   titers(spark, tables_dir))


def static_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose static columns carry more than one distinct finite value."""
    return quality.static_conflicts(read_table(spark, tables_dir, "run_obs"))


def duplicate_sample_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times sampled more than once within a run: exact copies or conflicting."""
    return quality.duplicate_sample_times(read_table(spark, tables_dir, "run_obs"))


def run_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data-quality line per run."""
    return quality.run_quality_report(read_table(spark, tables_dir, "run_obs"),
                                      titers(spark, tables_dir))


def reconcile_run_ids(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per run id without regard to case and outer white space: its spellings, its rows and
    titers under all of them, and how many rows gain a titer that way.

    Writes both tables with `run_id` in place of `exp_id` to `{out}/run_obs` and
    `{out}/run_titers`, and ids with several titer rows to `{out}/several_titers`; `out` is by
    default a new folder in the session's shared one.
    """
    out = out or new_store(spark, "reconciled-ids")
    obs, assays = read_table(spark, tables_dir, "run_obs"), read_table(spark, tables_dir, "run_titers")
    for name, table in (("run_obs", obs), ("run_titers", assays)):
        (table.withColumn("exp_id", titer_ops.run_id("exp_id")).withColumnRenamed("exp_id", "run_id")
         .write.parquet(f"{out}/{name}"))
    report = titer_ops.reconciled_ids(obs, assays)
    report.filter("n_titers > 1").write.parquet(f"{out}/several_titers")
    return report


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, rows, run lengths and target range of the cleaned data set."""
    raw = read_table(spark, tables_dir, "run_obs")
    rows = runs(spark, tables_dir).rows
    return quality.dataset_profile(rows, titer_ops.valid_targets(titers(spark, tables_dir)),
                                   raw.select(DEFAULT_ROLES.key).distinct())


# Plain SQL restating the jobs above, used by the tests.
_RUN_ID = """translate(regexp_replace(exp_id, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'),
  'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""
RECONCILE_RUN_IDS_SQL = f"""WITH o AS (SELECT {_RUN_ID} AS run_id, exp_id FROM (SELECT DISTINCT * FROM run_obs)),
t AS (SELECT {_RUN_ID} AS run_id, exp_id, y_titer FROM run_titers),
n AS (SELECT run_id, count(*) AS n_titers, any_value(exp_id) AS titer_id,
        CASE WHEN count(*) = 1 AND bool_and(isfinite(y_titer) AND y_titer > 0) THEN any_value(y_titer) END AS y_titer
      FROM t GROUP BY run_id),
s AS (SELECT run_id, list(exp_id ORDER BY exp_id) AS spellings
      FROM (SELECT run_id, exp_id FROM o UNION SELECT run_id, exp_id FROM t) GROUP BY run_id)
SELECT o.run_id, any_value(s.spellings) AS spellings, count(*) AS n_rows,
  coalesce(any_value(n.n_titers), 0) AS n_titers, any_value(n.y_titer) AS y_titer,
  count(*) FILTER (WHERE n.y_titer IS NOT NULL AND o.exp_id <> n.titer_id) AS n_rows_gained
FROM o JOIN s USING (run_id) LEFT JOIN n USING (run_id) GROUP BY o.run_id"""
_VALID = "y_titer IS NOT NULL AND isfinite(y_titer) AND y_titer > 0"
LOAD_TITERS_SQL = f"WITH {sql_text.valid_titer_cte()} SELECT exp_id, y_titer FROM titer"
DUPLICATE_TARGETS_SQL = """SELECT exp_id, count(*) AS n_rows,
  count(DISTINCT CASE WHEN isfinite(y_titer) OR isinf(y_titer) THEN y_titer END) AS n_values
FROM run_titers GROUP BY exp_id HAVING count(*) >= 2"""
INVALID_TARGETS_SQL = f"""SELECT exp_id, y_titer,
  CASE WHEN y_titer IS NULL OR NOT (isfinite(y_titer) OR isinf(y_titer)) THEN 'missing'
       WHEN isinf(y_titer) THEN 'not_finite' ELSE 'not_positive' END AS reason
FROM run_titers WHERE NOT ({_VALID})"""
MISSING_TARGETS_SQL = f"""SELECT exp_id, count(*) AS n_rows FROM (SELECT DISTINCT * FROM run_obs) d
WHERE NOT EXISTS (SELECT 1 FROM run_titers t WHERE t.exp_id = d.exp_id AND {_VALID})
GROUP BY exp_id"""
_STATIC_CONFLICTS = f"""SELECT exp_id, col AS "column", count(DISTINCT v) AS n_values,
  min(v) AS min_value, max(v) AS max_value
FROM (UNPIVOT (SELECT exp_id, {", ".join(sql_text.STATICS)} FROM run_obs)
      ON {", ".join(sql_text.STATICS)} INTO NAME col VALUE v) u
WHERE isfinite(v) GROUP BY exp_id, col HAVING count(DISTINCT v) >= 2"""
STATIC_CONFLICTS_SQL = _STATIC_CONFLICTS
_OTHERS = ", ".join(sql_text.MEASURES)
DUPLICATE_SAMPLE_TIMES_SQL = f"""SELECT exp_id, time_day, sum(c) AS n_rows, count(*) AS n_distinct,
  count(*) > 1 AS conflicting
FROM (SELECT exp_id, time_day, {_OTHERS}, count(*) AS c FROM run_obs
      WHERE isfinite(time_day) GROUP BY exp_id, time_day, {_OTHERS}) g
GROUP BY exp_id, time_day HAVING sum(c) >= 2"""
_BAD = " + ".join(f"CAST({c} IS NOT NULL AND NOT isfinite({c}) AS BIGINT)"
                  for c in sql_text.CHANNELS)
_NULL = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in sql_text.CHANNELS)
RUN_QUALITY_REPORT_SQL = f"""WITH d AS (SELECT DISTINCT * FROM run_obs),
raw_n AS (SELECT exp_id, count(*) AS raw FROM run_obs GROUP BY exp_id),
per AS (SELECT exp_id, count(*) AS n_rows,
          count(*) FILTER (WHERE NOT coalesce(isfinite(time_day), false)) AS n_missing_time,
          sum({_BAD}) AS n_bad_cells, sum({_NULL}) AS n_null_cells
        FROM d GROUP BY exp_id),
rep AS (SELECT exp_id, count(*) AS n FROM (SELECT exp_id, time_day FROM d
        WHERE isfinite(time_day) GROUP BY exp_id, time_day HAVING count(*) > 1) r GROUP BY exp_id),
conf AS (SELECT exp_id, count(*) AS n FROM ({_STATIC_CONFLICTS}) s GROUP BY exp_id),
tit AS (SELECT exp_id, count(*) AS n, max(y_titer) AS y FROM run_titers GROUP BY exp_id)
SELECT per.exp_id, n_rows, raw - n_rows AS n_copies, n_missing_time,
  coalesce(rep.n, 0) AS n_repeated_times, coalesce(n_bad_cells, 0) AS n_bad_cells,
  coalesce(n_null_cells, 0) AS n_null_cells, coalesce(conf.n, 0) AS n_static_conflicts,
  coalesce(tit.n, 0) AS n_titers,
  coalesce(tit.n = 1 AND isfinite(tit.y) AND tit.y > 0, false) AS has_valid_titer
FROM per JOIN raw_n USING (exp_id) LEFT JOIN rep USING (exp_id) LEFT JOIN conf USING (exp_id)
LEFT JOIN tit USING (exp_id)"""
DATASET_PROFILE_SQL = f"""WITH {sql_text.clean_cte()}, {sql_text.valid_titer_cte()},
len AS (SELECT exp_id, count(*) AS l FROM clean GROUP BY exp_id),
obs AS (SELECT * FROM titer WHERE exp_id IN (SELECT exp_id FROM run_obs))
SELECT (SELECT count(*) FROM len) AS n_runs,
  CAST((SELECT coalesce(sum(l), 0) FROM len) AS BIGINT) AS n_rows,
  (SELECT min(l) FROM len) AS min_run_length, (SELECT max(l) FROM len) AS max_run_length,
  (SELECT count(*) FROM obs) AS n_targets, (SELECT min(y_titer) FROM obs) AS target_min,
  (SELECT max(y_titer) FROM obs) AS target_max, (SELECT avg(y_titer) FROM obs) AS target_mean"""
