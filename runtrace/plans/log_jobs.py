"""Jobs over the training and tuning logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runtrace.operators import training_logs as logs
from runtrace.plans.tables import read_table
from runtrace.streaming.incremental import new_store


def best_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trial and seed, the checkpoint kept by early stopping."""
    return logs.best_checkpoint(read_table(spark, tables_dir, "cde_history"))


def learning_curve_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trial and epoch, the band of training and validation curves across seeds."""
    return logs.learning_curve_bands(read_table(spark, tables_dir, "cde_history"))


def sequence_trial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trial, mean and spread across seeds of the best-checkpoint metrics."""
    return logs.sequence_trial_summary(read_table(spark, tables_dir, "cde_history"))


def best_tree_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tuning sweep, the best trial by mean cross-validated R²."""
    return logs.best_tree_config(read_table(spark, tables_dir, "tree_trials"))


def tree_sweep_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tuning sweep, counts, best and median R², gain and total time."""
    return logs.tree_sweep_summary(read_table(spark, tables_dir, "tree_trials"))


def trial_report_json(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The tuning log as JSON objects, NaN written as null.  Written as JSON lines to
    `out`, by default a new folder in the session's shared one."""
    report = logs.trial_report_json(read_table(spark, tables_dir, "tree_trials"))
    write_json_lines(report, out or new_store(spark, "trial-report"))
    return report


def write_json_lines(report: DataFrame, path: str) -> None:
    """Write the `json` column as a JSON-lines text dataset."""
    report.select("json").write.text(path)


# Plain SQL restating the jobs above, used by the tests.
_M = ["train_mse", "train_rmse", "train_mae", "train_r2", "val_rmse", "val_mae", "val_r2"]
_HIST = ("hist AS (SELECT DISTINCT trial_id, seed, epoch, "
         + ", ".join(f"CASE WHEN isfinite({m}) OR isinf({m}) THEN {m} END AS {m}" for m in _M)
         + " FROM cde_history)")
_BEST = f"""{_HIST},
best AS (SELECT trial_id, seed, epoch, train_mse, val_rmse, val_mae, val_r2 FROM (
  SELECT *, row_number() OVER (PARTITION BY trial_id, seed ORDER BY val_rmse, epoch) AS rn
  FROM hist WHERE val_rmse IS NOT NULL) b WHERE rn = 1)"""
BEST_CHECKPOINT_SQL = f"WITH {_BEST} SELECT * FROM best"
LEARNING_CURVE_BANDS_SQL = f"""WITH {_HIST}
SELECT trial_id, epoch, count(DISTINCT seed) AS n_seeds,
  {", ".join(f"avg({m}) AS {m}_mean, min({m}) AS {m}_min, max({m}) AS {m}_max"
             for m in ("train_rmse", "val_rmse", "val_r2"))}
FROM hist GROUP BY trial_id, epoch"""
SEQUENCE_TRIAL_SUMMARY_SQL = f"""WITH {_BEST}
SELECT trial_id, count(*) AS n_seeds,
  {", ".join(f"avg({m}) AS {m}_mean, stddev_pop({m}) AS {m}_std"
             for m in ("train_mse", "val_rmse", "val_mae", "val_r2"))}
FROM best GROUP BY trial_id"""
_TRIALS = """trials AS (SELECT DISTINCT sweep_id, run_index, n_estimators, max_depth, learning_rate,
  subsample, colsample_bytree, min_child_weight, reg_lambda,
  CASE WHEN isfinite(xgb_r2) OR isinf(xgb_r2) THEN xgb_r2 END AS xgb_r2,
  CASE WHEN isfinite(xgb_rmse) OR isinf(xgb_rmse) THEN xgb_rmse END AS xgb_rmse,
  CASE WHEN isfinite(baseline_r2) OR isinf(baseline_r2) THEN baseline_r2 END AS baseline_r2,
  CASE WHEN isfinite(runtime_s) OR isinf(runtime_s) THEN runtime_s END AS runtime_s FROM tree_trials),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sweep_id
  ORDER BY xgb_r2 DESC, run_index) AS rn FROM trials WHERE xgb_r2 IS NOT NULL) t WHERE rn = 1)"""
BEST_TREE_CONFIG_SQL = f"""WITH {_TRIALS}
SELECT sweep_id, run_index, n_estimators, max_depth, learning_rate, subsample, colsample_bytree,
  min_child_weight, reg_lambda, xgb_r2, xgb_rmse FROM top"""
TREE_SWEEP_SUMMARY_SQL = f"""WITH {_TRIALS}
SELECT t.sweep_id, count(DISTINCT t.run_index) AS n_trials,
  count(*) FILTER (WHERE t.xgb_r2 IS NULL) AS n_failed, max(t.xgb_r2) AS best_r2,
  median(t.xgb_r2) AS median_r2, any_value(top.xgb_r2 - top.baseline_r2) AS best_gain,
  sum(t.runtime_s) AS runtime_s
FROM trials t LEFT JOIN top USING (sweep_id) GROUP BY t.sweep_id"""
