"""Summaries of model training and tuning logs.

The sequence-model log has one row per trial, seed and checkpoint epoch; the
tree tuning log one row per sweep and trial.  Logged copies are counted once
and NaN metrics are treated as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtrace.functions.numeric import finite_or_null, nan_to_null

HISTORY_KEYS = ["trial_id", "seed", "epoch"]
HISTORY_METRICS = ["train_mse", "train_rmse", "train_mae", "train_r2",
                   "val_rmse", "val_mae", "val_r2"]
TRIAL_KEYS = ["sweep_id", "run_index"]
TREE_PARAMS = ["n_estimators", "max_depth", "learning_rate", "subsample",
               "colsample_bytree", "min_child_weight", "reg_lambda"]


def clean_history(history: DataFrame) -> DataFrame:
    """Checkpoint log with copies once and NaN metrics as NULL."""
    return history.dropDuplicates(HISTORY_KEYS).select(
        *[nan_to_null(F.col(c)).alias(c) if c in HISTORY_METRICS else F.col(c)
          for c in history.columns])


def clean_trials(trials: DataFrame) -> DataFrame:
    """Tuning log with copies once and NaN as NULL."""
    doubles = [f.name for f in trials.schema.fields if f.dataType.typeName() == "double"]
    return trials.dropDuplicates(TRIAL_KEYS).select(
        *[nan_to_null(F.col(c)).alias(c) if c in doubles else F.col(c) for c in trials.columns])


def best_checkpoint(history: DataFrame) -> DataFrame:
    """Per trial and seed, the checkpoint with the lowest validation RMSE; the
    earliest epoch wins ties.  Seeds without validation values give no row."""
    h = clean_history(history).filter(F.col("val_rmse").isNotNull())
    best = F.min_by(F.struct("epoch", "train_mse", "val_rmse", "val_mae", "val_r2"),
                    F.struct("val_rmse", "epoch"))
    return (h.groupBy("trial_id", "seed").agg(best.alias("b"))
            .select("trial_id", "seed", "b.*"))


def learning_curve_bands(history: DataFrame) -> DataFrame:
    """Per trial and epoch, mean, minimum and maximum across seeds of the
    training RMSE, validation RMSE and validation R²."""
    h = clean_history(history)
    aggs = [F.count_distinct("seed").alias("n_seeds")]
    for m in ("train_rmse", "val_rmse", "val_r2"):
        aggs += [F.avg(m).alias(f"{m}_mean"), F.min(m).alias(f"{m}_min"),
                 F.max(m).alias(f"{m}_max")]
    return h.groupBy("trial_id", "epoch").agg(*aggs)


def sequence_trial_summary(history: DataFrame) -> DataFrame:
    """Per trial, mean and population spread across seeds of the metrics of
    each seed's best checkpoint."""
    best = best_checkpoint(history)
    aggs = [F.count(F.lit(1)).alias("n_seeds")]
    for m in ("train_mse", "val_rmse", "val_mae", "val_r2"):
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std")]
    return best.groupBy("trial_id").agg(*aggs)


def best_tree_config(trials: DataFrame) -> DataFrame:
    """Per sweep, the trial with the highest cross-validated R²; the first trial
    wins ties."""
    t = clean_trials(trials).filter(F.col("xgb_r2").isNotNull())
    best = F.max_by(F.struct("run_index", *TREE_PARAMS, "xgb_r2", "xgb_rmse"),
                    F.struct("xgb_r2", -F.col("run_index")))
    return t.groupBy("sweep_id").agg(best.alias("b")).select("sweep_id", "b.*")


def tree_sweep_summary(trials: DataFrame) -> DataFrame:
    """Per sweep: trials run and failed, best and median R², the best trial's
    gain over the baseline and the total run time."""
    t = clean_trials(trials)
    r2 = F.col("xgb_r2")
    best = F.max_by(F.struct(r2.alias("r2"), F.col("baseline_r2").alias("base")),
                    F.when(r2.isNotNull(), F.struct(r2, -F.col("run_index"))))
    return (t.groupBy("sweep_id")
            .agg(F.count_distinct("run_index").alias("n_trials"),
                 F.count_if(r2.isNull()).alias("n_failed"),
                 F.max(r2).alias("best_r2"), F.median(r2).alias("median_r2"),
                 best.alias("_b"), F.sum("runtime_s").alias("runtime_s"))
            .select("sweep_id", "n_trials", "n_failed", "best_r2", "median_r2",
                    (F.col("_b.r2") - F.col("_b.base")).alias("best_gain"), "runtime_s"))


def trial_report_json(trials: DataFrame) -> DataFrame:
    """Every logged trial as one JSON object with all columns in table order;
    NaN, NULL and infinities are written as null."""
    doubles = {f.name for f in trials.schema.fields if f.dataType.typeName() == "double"}
    row = F.struct(*[finite_or_null(F.col(c)).alias(c) if c in doubles else F.col(c)
                     for c in trials.columns])
    return trials.select("sweep_id", "run_index",
                         F.to_json(row, {"ignoreNullFields": "false"}).alias("json"))
