"""Boosted regression trees on the feature matrix, grown on Spark.

Training target is ln(1 + titer); predictions are mapped back with expm1 and
metrics are computed on the titer scale.  Missing feature values stay missing:
every split learns on which side they go.

Runs are binned once and dealt into blocks of up to `BLOCK_RUNS`.  A task takes one
block and grows some of the models that are wanted (folds, repeats) on it, so a
cross-validation is a single Spark job.  Where a table has several blocks, a model is
the mean of the forests grown on each, so that every run is learned from and no task
holds more than one block.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtrace.functions.numeric import finite_or_null
from runtrace.models import boosting
from runtrace.models.bundle import MODEL, Predictor, write_manifest
from runtrace.operators import evaluation as ev
from runtrace.roles import TARGET_NAME
from runtrace.session import materialize, ship_package

KEY = "exp_id"
TARGET = "y_titer"
BLOCK_RUNS = 200_000
METRICS = ("rmse", "mae", "mape", "r2")


@dataclass(frozen=True)
class TreeParams:
    """Boosting settings; defaults follow the project's tuned model."""

    n_estimators: int = 300
    max_depth: int = 3
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    min_child_weight: int = 3
    reg_lambda: float = 1.0


class TreeModel(NamedTuple):
    """A fitted model: the features' bin edges and one forest per block of runs."""
    features: list[str]
    edges: list[np.ndarray]
    forests: list[boosting.Forest]


# The tuning grid: every combination of these values.
GRID = {
    "n_estimators": (200, 300, 500),
    "max_depth": (2, 3, 4),
    "learning_rate": (0.03, 0.05, 0.08),
    "subsample": (0.7, 0.9),
    "colsample_bytree": (0.7, 0.9),
    "min_child_weight": (1, 3, 5),
    "reg_lambda": (0.5, 1.0, 3.0),
}


def grid_configs(**values: Sequence) -> list[TreeParams]:
    """All combinations of the grid, with other values for the parameters named."""
    grid = {**GRID, **values}
    return [TreeParams(**dict(zip(grid, v))) for v in itertools.product(*grid.values())]


def bin_edges(runs: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Per feature the quantiles that its bins end at."""
    clean = runs.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in features])
    at = [i / (boosting.BINS - 1) for i in range(1, boosting.BINS - 1)]
    return [np.unique(q) for q in clean.approxQuantile(list(features), at, 0.002)]


def _binned(features: Sequence[str], edges: list[np.ndarray]) -> Column:
    """One byte per feature: the bin of its value."""
    @F.arrow_udf("binary")
    def binned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(edges))
            yield pa.array([row.tobytes() for row in boosting.bin_values(values, edges)], pa.binary())
    nan = F.lit(float("nan"))
    return binned(F.array(*[F.coalesce(F.col(c).cast("double"), nan) for c in features]))


def training_rows(labelled: DataFrame, features: Sequence[str],
                  assignment: DataFrame | None = None) -> tuple[DataFrame, list[np.ndarray]]:
    """The binned runs with their target and, per repeat, their fold, written out once."""
    ship_package(labelled.sparkSession)
    edges = bin_edges(labelled, features)
    rows = labelled.select(KEY, TARGET, _binned(features, edges).alias("bins"))
    if assignment is None:
        return materialize(rows.withColumn("folds", F.array().cast("array<int>"))), edges
    folds = assignment.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("repeat", "fold"))).alias("f"))
    return materialize(rows.join(folds.select(KEY, F.col("f.fold").alias("folds")), KEY)), edges


def _grown(rows: DataFrame, params: TreeParams, models: list[tuple[int, int]], seed: int,
           output, schema: str) -> DataFrame:
    """`output` of every model (repeat and held-out fold) on every block of runs."""
    blocks = max(1, -(-rows.count() // BLOCK_RUNS))
    groups = min(len(models), max(1, rows.sparkSession.sparkContext.defaultParallelism // blocks))
    dealt = rows.select("*", F.xxhash64(KEY).alias("draw"), F.explode(
        F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    task = F.col("group") * blocks + F.pmod("draw", F.lit(blocks))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if not own:
            return
        table = pa.Table.from_batches(own).sort_by("draw")
        bins = np.frombuffer(b"".join(table["bins"].to_pylist()), np.uint8).reshape(len(table), -1)
        target, draw = np.log1p(table[TARGET].to_numpy().astype(float)), table["draw"].to_numpy().view(np.uint64)
        folds = np.array(table["folds"].to_pylist()).reshape(len(table), -1)
        for repeat, fold in models[table["group"][0].as_py()::groups]:
            held_out = np.zeros(len(table), bool) if fold < 0 else folds[:, repeat] == fold
            known = ~held_out & np.isfinite(target)
            started = time.perf_counter()
            if known.any():
                forest, value = boosting.grow(bins, target, known, draw, params, seed + repeat)
                yield output(table, repeat, fold, held_out, forest, value, time.perf_counter() - started)

    return dealt.repartitionById(groups * blocks, task.cast("int")).mapInArrow(grow, schema)


def fit(labelled: DataFrame, features: Sequence[str], params: TreeParams, seed: int = 0) -> TreeModel:
    """Fit on all rows, which must have a target."""
    rows, edges = training_rows(labelled, features)

    def forest(table, repeat, fold, held_out, forest, value, seconds):
        return pa.record_batch({"forest": pa.array([_packed(forest)], pa.string())})

    grown = _grown(rows, params, [(0, -1)], seed, forest, "forest string").collect()
    if not grown:
        raise ValueError("no run has a target to learn from")
    return TreeModel(list(features), edges, [_unpacked(r["forest"]) for r in grown])


def _packed(forest: boosting.Forest) -> str:
    return json.dumps([np.asarray(part).tolist() for part in forest])


def _unpacked(text: str) -> boosting.Forest:
    base, *parts = json.loads(text)
    return boosting.Forest(base, *[np.array(p) for p in parts])


def score(model: TreeModel, df: DataFrame) -> DataFrame:
    """(key, [target,] prediction) with predictions on the titer scale."""
    ship_package(df.sparkSession)
    width, forests = len(model.features), model.forests

    @F.arrow_udf("double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            bins = np.frombuffer(b"".join(batch.to_pylist()), np.uint8).reshape(len(batch), width)
            yield pa.array(np.mean([boosting.predict(f, bins) for f in forests], axis=0))

    extra = [c for c in (KEY, TARGET) if c in df.columns]
    return df.select(*extra, F.expm1(predicted(_binned(model.features, model.edges))).alias("prediction"))


def cv_predictions(rows: DataFrame, params: TreeParams, folds: int = 5, repeats: int = 1,
                   seed: int = 0) -> DataFrame:
    """Out-of-fold predictions over `training_rows` with an assignment to folds: one row per
    run and repeat with its fold, target, `prediction`, the `baseline` (mean titer of the
    other folds) and the `seconds` that the fold's model took.  Runs without a target are
    predicted too, but nothing is learned from them."""
    def held_out(table, repeat, fold, held_out, forest, value, seconds):
        n = int(held_out.sum())
        return pa.record_batch({
            "repeat": pa.array([repeat] * n, pa.int32()), "fold": pa.array([fold] * n, pa.int32()),
            KEY: table[KEY].filter(held_out).combine_chunks(), TARGET: table[TARGET].filter(held_out).combine_chunks(),
            "prediction": np.expm1(value[held_out]), "seconds": np.full(n, seconds)})

    models = [(r, k) for r in range(repeats) for k in range(folds)]
    preds = materialize(_grown(rows, params, models, seed, held_out, f"repeat int, fold int, {KEY} string, "
                               f"{TARGET} double, prediction double, seconds double"))
    assignment = rows.select(KEY, F.posexplode("folds").alias("repeat", "fold"))
    baseline = (ev.baseline_fold_predictions(rows.select(KEY, TARGET), assignment)
                .groupBy("repeat", "fold").agg(F.first("prediction").alias("baseline")))
    return preds.join(baseline, ["repeat", "fold"])


def folded_rows(matrix: DataFrame, features: Sequence[str], folds: int, repeats: int,
                seed: int = 0) -> DataFrame:
    """The labelled runs of a feature matrix, binned and assigned to folds."""
    labelled = matrix.filter(F.col(TARGET).isNotNull())
    return training_rows(labelled, features, ev.repeated_folds(labelled.select(KEY), folds, repeats, seed))[0]


def fold_metrics(preds: DataFrame) -> DataFrame:
    """Metrics per repeat and fold for the trees and the baseline."""
    trees = ev.regression_metrics(preds, ["repeat", "fold"]).withColumn("model", F.lit("trees"))
    base = ev.regression_metrics(preds.withColumn("prediction", F.col("baseline")),
                                 ["repeat", "fold"]).withColumn("model", F.lit("mean_baseline"))
    return trees.unionByName(base).select("model", "repeat", "fold", "n", "rmse", "mae",
                                          "mape", "r2")


def cross_validate(matrix: DataFrame, features: Sequence[str], params: TreeParams,
                   folds: int = 5, repeats: int = 5, seed: int = 0) -> DataFrame:
    """Per repeat and fold, metrics of the trees and of the mean baseline on the
    same held-out runs."""
    rows = folded_rows(matrix, features, folds, repeats, seed)
    return fold_metrics(cv_predictions(rows, params, folds, repeats, seed))


def metric_summary(per_fold: DataFrame) -> DataFrame:
    """Mean and population std of each metric across folds, per model."""
    aggs = []
    for m in METRICS:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std")]
    return per_fold.groupBy("model").agg(F.count(F.lit(1)).alias("n_folds"), *aggs)


def save(spark: SparkSession, path: str, model: TreeModel, params: TreeParams,
         extra: dict | None = None) -> None:
    """Save the forests and bin edges under `path/model`, and the manifest."""
    edges = json.dumps([e.tolist() for e in model.edges])
    spark.createDataFrame([(edges, _packed(f)) for f in model.forests], "edges string, forest string"
                          ).write.parquet(f"{path}/{MODEL}")
    manifest = {"model_type": "trees", "target": TARGET_NAME, "features": model.features,
                "params": params.__dict__, "created_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    write_manifest(spark, path, manifest | (extra or {}))


def load(spark: SparkSession, path: str, features: Sequence[str]) -> TreeModel:
    """Read a saved model back; fails on a missing or damaged one."""
    try:
        parts = spark.read.parquet(f"{path}/{MODEL}").collect()
        edges = [np.array(e) for e in json.loads(parts[0]["edges"])]
        if len(edges) != len(features):
            raise ValueError("features and bins differ in number")
        return TreeModel(list(features), edges, [_unpacked(p["forest"]) for p in parts])
    except Exception as exc:
        raise ValueError(f"corrupt or missing tree model at {path}") from exc


def predict(predictor: Predictor, df: DataFrame) -> DataFrame:
    """Score a feature table with a loaded tree model."""
    return score(predictor.model, predictor.align(df))


def importances(model: TreeModel) -> list[tuple[str, float]]:
    """(feature, importance): its share of the gain of all splits."""
    gain = sum(np.bincount(f.feature.reshape(-1), f.gain.reshape(-1), len(model.features))
               for f in model.forests)
    return list(zip(model.features, (gain / (gain.sum() or 1.0)).tolist(), strict=True))
