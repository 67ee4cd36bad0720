"""Splitting runs for evaluation, regression metrics and the mean baseline.

Shuffles are seeded hashes of (seed, repeat, run id), so an assignment depends
only on the seed and the ids, never on partitioning.  Positions in a shuffled
order come from `global_order_index` (range partitions plus offsets), so no
single task sorts all runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtrace.functions.ordering import global_order_index

KEY = "exp_id"
TARGET = "y_titer"
MAPE_EPS = 2.220446049250313e-16


def seeded_hash(seed: int, *parts) -> Column:
    return F.xxhash64(F.lit(int(seed)), *parts)


def repeated_folds(ids: DataFrame, folds: int = 5, repeats: int = 5, seed: int = 0,
                   key: str = KEY) -> DataFrame:
    """One row per run and repeat with its fold.  Within a repeat, runs are
    shuffled by a seeded hash and cut in order into folds whose sizes differ by
    at most one, the first `N mod folds` folds being the larger ones."""
    if folds < 2 or repeats < 1:
        raise ValueError("need at least 2 folds and 1 repeat")
    rep = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat")
    tagged = ids.select(key).distinct().select(key, rep)
    tagged = tagged.withColumn("_h", seeded_hash(seed, F.col("repeat"), F.col(key)))
    ranked = global_order_index(tagged, ["repeat", "_h", key], index_col="_i")
    n = ranked.agg((F.count(F.lit(1)) / repeats).cast("long").alias("_n"))
    p = F.col("_i") - F.col("repeat") * F.col("_n")
    q, rem = F.floor(F.col("_n") / folds), F.col("_n") % folds
    big = rem * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(
        rem + F.floor(F.try_divide(p - big, q)))
    return ranked.crossJoin(F.broadcast(n)).select(
        key, F.col("repeat").cast("int").alias("repeat"), fold.cast("int").alias("fold"))


def holdout_split(ids: DataFrame, val_frac: float = 0.2, seed: int = 0,
                  key: str = KEY) -> DataFrame:
    """One row per run; the first max(1, round(val_frac * N)) runs of a seeded
    shuffle are the validation set (halves round to even)."""
    tagged = ids.select(key).distinct().withColumn("_h", seeded_hash(seed, F.col(key)))
    ranked = global_order_index(tagged, ["_h", key], index_col="_i")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    n_val = F.greatest(F.lit(1), F.bround(F.col("_n") * F.lit(float(val_frac)), 0))
    return ranked.crossJoin(F.broadcast(n)).select(key, (F.col("_i") < n_val).alias("is_validation"))


def regression_metrics(df: DataFrame, group: Sequence[str], y: str = TARGET,
                       p: str = "prediction") -> DataFrame:
    """Per group: n, RMSE, MAE, MAPE (a fraction, denominator max(|y|, eps))
    and R² = 1 - SSres/SStot (1 if both are 0, 0 if only SStot is 0, NULL
    below two rows)."""
    yc, pc = F.col(y), F.col(p)
    err = yc - pc
    stats = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_ssr"),
        F.avg(err * err).alias("_mse"), F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(err) / F.greatest(F.abs(yc), F.lit(MAPE_EPS))).alias("mape"),
        (F.var_pop(yc) * F.count(F.lit(1))).alias("_sst"))
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
          .when(F.col("_sst") == 0, F.when(F.col("_ssr") == 0, 1.0).otherwise(0.0))
          .otherwise(1 - F.col("_ssr") / F.col("_sst")))
    return stats.select(*group, "n", F.sqrt("_mse").alias("rmse"), "mae", "mape", r2.alias("r2"))


def baseline_fold_predictions(targets: DataFrame, folds: DataFrame, key: str = KEY,
                              y: str = TARGET) -> DataFrame:
    """For every run, repeat and fold, the mean-baseline prediction made without
    its fold: (total - fold sum) / (N - fold size)."""
    rows = folds.join(targets.select(key, y), key)
    per_fold = rows.groupBy("repeat", "fold").agg(F.sum(y).alias("_fs"), F.count(y).alias("_fn"))
    per_rep = per_fold.groupBy("repeat").agg(F.sum("_fs").alias("_ts"), F.sum("_fn").alias("_tn"))
    fold_means = per_fold.join(per_rep, "repeat").select(
        "repeat", "fold", F.try_divide(F.col("_ts") - F.col("_fs"), F.col("_tn") - F.col("_fn"))
        .alias("prediction"))
    return rows.join(F.broadcast(fold_means), ["repeat", "fold"])


def summarise_folds(per_fold: DataFrame, metrics: Sequence[str] = ("rmse", "mae", "mape", "r2")
                    ) -> DataFrame:
    """Per-fold metric rows (`scope = 'fold'`) followed by their mean and
    population standard deviation (`scope = 'mean'` / `'std'`)."""
    folds = per_fold.select(F.lit("fold").alias("scope"), "repeat", "fold", "n", *metrics)
    mean = per_fold.agg(*[F.avg(m).alias(m) for m in metrics], F.avg("n").alias("n"))
    std = per_fold.agg(*[F.stddev_pop(m).alias(m) for m in metrics], F.stddev_pop("n").alias("n"))
    empty = [F.lit(None).cast("int").alias("repeat"), F.lit(None).cast("int").alias("fold")]
    return folds.select("scope", "repeat", "fold", F.col("n").cast("double").alias("n"),
                        *metrics).unionByName(
        mean.select(F.lit("mean").alias("scope"), *empty, "n", *metrics)).unionByName(
        std.select(F.lit("std").alias("scope"), *empty, "n", *metrics))
