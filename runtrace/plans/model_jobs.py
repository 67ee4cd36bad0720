"""Training, evaluating, saving and scoring the tree model, over a folder of tables.

Trees are grown with the project's settings (`TreeParams()`) and judged on five folds,
five times over.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtrace.functions.numeric import finite_or_null
from runtrace.functions.ordering import global_order_index
from runtrace.models import bundle, sequence_model, trees
from runtrace.operators import requests as rq
from runtrace.plans import feature_jobs
from runtrace.plans.request_jobs import observed_targets, write_prediction_file
from runtrace.plans.tables import read_table, runs, table_path
from runtrace.roles import DEFAULT_ROLES, TARGET_NAME
from runtrace.session import materialize
from runtrace.sources.run_table import clean_runs
from runtrace.streaming import incremental as inc

KEY = DEFAULT_ROLES.key
PARAMS = trees.TreeParams()
FOLDS, REPEATS, SEED = 5, 5, 0
TOP_K = 15
IMPORTANCE = "feature string, importance double"
SWEEP_CONFIGS = 10


def training_matrix(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The feature matrix with valid titers of observed runs, checkpointed
    once, and its feature columns in model order."""
    r = runs(spark, tables_dir, persist=True)
    features = [f for f, _ in feature_jobs.feature_names(r.columns, r.roles)]
    targets = observed_targets(spark, tables_dir)
    matrix = feature_jobs.feature_table(r).join(targets, KEY, "left")
    return materialize(matrix), features


def fit_and_save(spark: SparkSession, matrix: DataFrame, features: list[str], path: str,
                 params: trees.TreeParams = PARAMS, seed: int = SEED,
                 extra: dict | None = None) -> trees.TreeModel:
    """Fit on all labelled runs and save; the importance of every feature is written
    to `{path}/importances`."""
    model = trees.fit(matrix.filter(F.col(trees.TARGET).isNotNull()), features, params, seed)
    trees.save(spark, path, model, params, extra)
    spark.createDataFrame(trees.importances(model), IMPORTANCE).write.parquet(f"{path}/importances")
    return model


def _summary_rows(per_fold: DataFrame) -> DataFrame:
    """Per-fold rows plus, per model, the mean and population spread."""
    metrics = ("rmse", "mae", "mape", "r2")
    folds = per_fold.select("model", F.lit("fold").alias("scope"), "repeat", "fold",
                            F.col("n").cast("double").alias("n"), *metrics)
    nul = [F.lit(None).cast("int").alias("repeat"), F.lit(None).cast("int").alias("fold")]
    mean = per_fold.groupBy("model").agg(F.avg("n").alias("n"), *[F.avg(m).alias(m) for m in metrics])
    std = per_fold.groupBy("model").agg(F.stddev_pop("n").alias("n"),
                                        *[F.stddev_pop(m).alias(m) for m in metrics])
    return folds.unionByName(mean.select("model", F.lit("mean").alias("scope"), *nul, "n",
                                         *metrics)).unionByName(
        std.select("model", F.lit("std").alias("scope"), *nul, "n", *metrics))


def cross_validate_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold, tree and mean-baseline metrics on the same folds, with their
    mean and population spread."""
    matrix, features = training_matrix(spark, tables_dir)
    return _summary_rows(trees.cross_validate(matrix, features, PARAMS, FOLDS, REPEATS, SEED))


def fit_tree_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validate, refit on all labelled runs and save with a manifest;
    returns the cross-validated summary per model and the saved path."""
    matrix, features = training_matrix(spark, tables_dir)
    summary = trees.metric_summary(
        trees.cross_validate(matrix, features, PARAMS, FOLDS, REPEATS, SEED))
    summary = materialize(summary.select(*[
        finite_or_null(F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in summary.dtypes]))
    cv = {r["model"]: {k: v for k, v in r.asDict().items() if k != "model"}
          for r in summary.collect()}
    path = inc.new_store(spark, "tree-model")
    fit_and_save(spark, matrix, features, path, extra={"cv": cv})
    return summary.withColumn("model_path", F.lit(path))


def oof_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One out-of-fold tree prediction per labelled run with its residual."""
    matrix, features = training_matrix(spark, tables_dir)
    preds = trees.cv_predictions(trees.folded_rows(matrix, features, FOLDS, 1, SEED), PARAMS, FOLDS, 1, SEED)
    return preds.select(KEY, "fold", trees.TARGET, "prediction",
                        (F.col(trees.TARGET) - F.col("prediction")).alias("residual"))


def predict_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a tree model, load it back, and score every run of run_obs."""
    matrix, features = training_matrix(spark, tables_dir)
    path = inc.new_store(spark, "tree-model")
    fit_and_save(spark, matrix, features, path)
    predictor = bundle.load_predictor(spark, path)
    return predictor.predict(matrix)


def top_features(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most important features of a tree model fitted on all labelled
    runs, with readable labels; importances over all features sum to 1."""
    matrix, features = training_matrix(spark, tables_dir)
    model = trees.fit(matrix.filter(F.col(trees.TARGET).isNotNull()), features, PARAMS, SEED)
    imp = spark.createDataFrame(trees.importances(model), IMPORTANCE)
    return (imp.orderBy(F.desc("importance"), "feature").limit(k)
            .select("feature", feature_jobs.feature_label(F.col("feature")).alias("label"),
                    "importance"))


def sample_configs(spark: SparkSession, n: int, seed: int,
                   tree_counts: Sequence[int] = trees.GRID["n_estimators"]) -> list[tuple[int, trees.TreeParams]]:
    """`n` distinct configurations drawn from the grid in a seeded hash order, numbered from 1."""
    grid = trees.grid_configs(n_estimators=tree_counts)
    if n > len(grid):
        raise ValueError(f"cannot draw {n} configurations from a grid of {len(grid)}")
    table = spark.createDataFrame([(i,) for i in range(len(grid))], "i int")
    picked = (table.withColumn("_h", F.xxhash64(F.lit(seed), "i")).orderBy("_h", "i").limit(n)
              .collect())
    return [(j, grid[row["i"]]) for j, row in enumerate(picked, 1)]


def sweep_trees(spark: SparkSession, tables_dir: str, n_configs: int = SWEEP_CONFIGS,
                seed: int = SEED, tree_counts: Sequence[int] = trees.GRID["n_estimators"]) -> DataFrame:
    """Cross-validate sampled configurations on the same folds, logging each trial as it
    ends in the layout of the tuning log (so `best_tree_config` and `tree_sweep_summary`
    read it); select the highest mean R² (the first on ties), refit it on all labelled
    runs and save it with the log.  The sweep id is the seed."""
    matrix, features = training_matrix(spark, tables_dir)
    rows = trees.folded_rows(matrix, features, FOLDS, REPEATS, seed)
    store = inc.new_store(spark, "tree-sweep")
    for run_index, params in sample_configs(spark, n_configs, seed, tree_counts):
        preds = materialize(trees.cv_predictions(rows, params, FOLDS, REPEATS, seed))
        runtime = preds.groupBy("repeat", "fold").agg(F.first("seconds").alias("s")).agg(F.sum("s")).first()[0]
        per_fold = trees.fold_metrics(preds)
        spread = [aggregate(F.when(F.col("model") == model, F.col(m))).alias(f"{tag}_{m}{suffix}")
                  for model, tag in (("trees", "xgb"), ("mean_baseline", "baseline")) for m in trees.METRICS
                  for aggregate, suffix in ((F.avg, ""), (F.stddev_pop, "_std"))]
        settings = [F.lit(v).cast("int" if isinstance(v, int) else "double").alias(k)
                    for k, v in params.__dict__.items()]
        trial = per_fold.agg(*spread).select(
            F.lit(seed).cast("long").alias("sweep_id"), F.lit(run_index).alias("run_index"),
            F.lit(seed).alias("seed"), *settings, "*", F.lit(runtime).cast("double").alias("runtime_s"))
        inc.write_batch(trial, f"{store}/trials", run_index)

    log = inc.read_batches(spark, f"{store}/trials")
    best = log.filter(F.col("xgb_r2").isNotNull()).orderBy(F.desc("xgb_r2"), "run_index").first()
    if best is not None:
        params = trees.TreeParams(**{k: best[k] for k in PARAMS.__dict__})
        fit_and_save(spark, matrix, features, f"{store}/model", params, seed,
                     extra={"selected_run_index": best["run_index"], "cv_r2": best["xgb_r2"]})
    return log


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a tree model and the mean baseline, load both back through the one
    scoring interface and score every run with the saved and loaded copies."""
    matrix, features = training_matrix(spark, tables_dir)
    path = inc.new_store(spark, "tree-model")
    model = fit_and_save(spark, matrix, features, path)
    before = trees.score(model, matrix.drop(trees.TARGET))
    after = bundle.load_predictor(spark, path).predict(matrix)
    base_path = inc.new_store(spark, "baseline-model")
    mean = observed_targets(spark, tables_dir).agg(F.avg("y_titer")).first()[0]
    bundle.save_mean_baseline(spark, base_path, mean, features)
    base = bundle.load_predictor(spark, base_path).predict(matrix)
    trees_rows = before.join(after.withColumnRenamed("prediction", "reloaded"), KEY).select(
        KEY, F.lit("trees").alias("model_type"), "prediction", "reloaded")
    base_rows = base.select(KEY, F.lit("mean_baseline").alias("model_type"), "prediction",
                            F.col("prediction").alias("reloaded"))
    return trees_rows.unionByName(base_rows)


def _model_inputs(predictor: bundle.Predictor, cleaned) -> DataFrame:
    """What the model reads of cleaned runs: their ids, their rows or their features."""
    if predictor.model_type == "mean_baseline":
        return cleaned.rows.select(KEY).distinct()
    return cleaned.rows if predictor.model_type == "sequence" else feature_jobs.feature_table(cleaned)


def score_runs(spark: SparkSession, rows_raw: DataFrame, predictor: bundle.Predictor,
               inputs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Score every run of a raw run table with any loaded model, from `inputs` where the
    model's inputs for these runs exist already.

    Returns the predictions file rows (row_id over run ids in binary order, last time,
    prediction) and the runs without one: those without any finite time
    (`time_missing`) and, for sequence models, those with gaps in their series
    (`series_incomplete`).  Missing measurements keep no run from the other models.
    """
    cleaned = clean_runs(rows_raw, persist=True)
    pred = predictor.predict(_model_inputs(predictor, cleaned) if inputs is None else inputs)
    last = cleaned.rows.groupBy(KEY).agg(F.max(DEFAULT_ROLES.time).alias(DEFAULT_ROLES.time))
    scored = materialize(last.join(pred, KEY, "left"))
    out = global_order_index(
        scored.filter(F.col("prediction").isNotNull())
        .select(KEY, DEFAULT_ROLES.time, F.col("prediction").alias("y_titer")), [KEY],
        index_col="row_id").select("row_id", KEY, DEFAULT_ROLES.time, "y_titer")
    rejects = rows_raw.select(KEY).distinct().join(scored, KEY, "left").filter(
        F.col("prediction").isNull()).select(KEY, F.when(
            F.col(DEFAULT_ROLES.time).isNull(), "time_missing").otherwise("series_incomplete").alias("reason"))
    return out, rejects


def batch_score_runs(spark: SparkSession, tables_dir: str,
                     params: trees.TreeParams = PARAMS) -> DataFrame:
    """Predictions of every run of run_obs, scored with a saved tree model.

    The predictions file and the rejected runs are written beside the model.
    """
    matrix, features = training_matrix(spark, tables_dir)
    path = inc.new_store(spark, "tree-model")
    fit_and_save(spark, matrix, features, path, params)
    pred, rejects = score_runs(spark, read_table(spark, tables_dir, "run_obs"),
                               bundle.load_predictor(spark, path), matrix)
    write_prediction_file(pred, f"{path}/predictions")
    rejects.write.parquet(f"{path}/rejects")
    return pred


def request_scorer(predictor: bundle.Predictor):
    """A scorer for the request stream: responses for accepted messages,
    computing each request's features apart (keyed by message id)."""
    def score(accepted: DataFrame, rows: DataFrame) -> DataFrame:
        if predictor.model_type == "mean_baseline":  # needs no measurements
            inputs = accepted.select(F.col("msg_id").cast("string").alias(KEY))
        else:
            keyed = rows.withColumn(KEY, F.col("msg_id").cast("string")).drop("msg_id")
            inputs = _model_inputs(predictor, clean_runs(keyed, persist=True))
        pred = predictor.predict(inputs).select(F.col(KEY).cast("long").alias("msg_id"),
                                               "prediction")
        return accepted.join(pred, "msg_id").select(
            "msg_id", "prediction", F.lit(TARGET_NAME).alias("target"),
            F.lit(predictor.model_type).alias("model_type"), "n_timepoints", "experiment_id")
    return score


def score_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses to score_requests read as a stream, scored with a saved tree
    model fitted on the run tables; rejects and run rows are written beside them."""
    matrix, features = training_matrix(spark, tables_dir)
    path = inc.new_store(spark, "tree-model")
    fit_and_save(spark, matrix, features, path)
    predictor = bundle.load_predictor(spark, path)
    columns = read_table(spark, tables_dir, "run_obs").columns
    store = inc.new_store(spark, "request-scoring")
    inc.run_to_completion(inc.start_request_stream(
        spark, table_path(tables_dir, "score_requests"), store, rq.expected_variables(columns),
        columns, scorer=request_scorer(predictor)))
    return inc.first_answers(spark, store, "responses")


def request_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses of the saved mean-titer model to score_requests read as a stream: one for
    every accepted message, with the experiment id as sent."""
    path, store = inc.new_store(spark, "baseline-model"), inc.new_store(spark, "request-responses")
    columns = read_table(spark, tables_dir, "run_obs").columns
    expected = rq.expected_variables(columns)
    mean = observed_targets(spark, tables_dir).agg(F.avg("y_titer")).first()[0]
    bundle.save_mean_baseline(spark, path, mean, expected)
    inc.run_to_completion(inc.start_request_stream(
        spark, table_path(tables_dir, "score_requests"), store, expected, columns,
        scorer=request_scorer(bundle.load_predictor(spark, path))))
    return inc.first_answers(spark, store, "responses")



# ---------------------------------------------------------------- sequence model
SEQ_PARAMS = sequence_model.SequenceParams(epochs=20, lr=1e-2)
SWEEP_SEQ_EPOCHS = 10
SWEEP_SEQ_CONFIGS = 1
SWEEP_SEEDS = 3


def _ready_tables(spark: SparkSession, tables_dir: str):
    r = runs(spark, tables_dir, persist=True)
    return r.rows, observed_targets(spark, tables_dir)


def train_sequence_model(spark: SparkSession, tables_dir: str,
                         params: sequence_model.SequenceParams = SEQ_PARAMS,
                         refit_all: bool = False) -> DataFrame:
    """Train the sequence model with a holdout and train-only scaling, save it (with
    `refit_all`, trained anew on all runs for as many epochs as were best), and return its
    checkpoint history with the best epoch flagged, also written beside the model."""
    rows, targets = _ready_tables(spark, tables_dir)
    trained = sequence_model.train(rows, targets, params, SEED, refit_all)
    path = inc.new_store(spark, "sequence-model")
    sequence_model.save(spark, path, trained)
    hist = sequence_model.history_frame(spark, trained["history"], trial_id=0, seed=SEED)
    hist = hist.withColumn("best", F.col("epoch") == F.lit(trained["best_epoch"])).withColumn(
        "model_path", F.lit(path))
    hist.write.parquet(f"{path}/history")
    return hist


def refitted_sequence_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checkpoint history of a sequence model with the project's settings (200 epochs),
    which is then refitted on all runs for use."""
    return train_sequence_model(spark, tables_dir, sequence_model.SequenceParams(), refit_all=True)


def predict_sequence_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a sequence model, load it back and score every
    model-ready run of run_obs."""
    rows, targets = _ready_tables(spark, tables_dir)
    trained = sequence_model.train(rows, targets, SEQ_PARAMS, SEED)
    path = inc.new_store(spark, "sequence-model")
    sequence_model.save(spark, path, trained)
    return bundle.load_predictor(spark, path).predict(rows)


def sweep_sequence_model(spark: SparkSession, tables_dir: str,
                         n_configs: int = SWEEP_SEQ_CONFIGS, seed: int = SEED) -> DataFrame:
    """Score the anchor and sampled configurations on consecutive seeds,
    select the highest mean validation R² (first on ties) and refit it on all
    runs; returns one row per configuration with the seeds' mean and spread."""
    rows, targets = _ready_tables(spark, tables_dir)
    grid = [c for c in sequence_model.grid_configs() if c != sequence_model.ANCHOR]
    table = spark.createDataFrame([(i,) for i in range(len(grid))], "i int")
    picked = (table.withColumn("_h", F.xxhash64(F.lit(seed), "i")).orderBy("_h", "i")
              .limit(n_configs).collect())
    configs = [sequence_model.ANCHOR] + [grid[p["i"]] for p in picked]
    store = inc.new_store(spark, "sequence-sweep")
    def run_trial(job):
        trial_id, cfg, s = job
        params = sequence_model.SequenceParams(**{**SEQ_PARAMS.__dict__, **cfg,
                                                  "epochs": SWEEP_SEQ_EPOCHS})
        trained = sequence_model.train(rows, targets, params, s)
        best = [h for h in trained["history"] if h["epoch"] == trained["best_epoch"]]
        hist = sequence_model.history_frame(spark, best, trial_id=trial_id, seed=s)
        trial = hist.select(*[F.lit(v).alias(k) for k, v in cfg.items()], "*")
        inc.write_batch(trial, f"{store}/trials", trial_id * 1000 + s)

    # Trials are independent: their Spark jobs run side by side from driver threads.
    jobs = [(t, cfg, s) for t, cfg in enumerate(configs) for s in range(seed, seed + SWEEP_SEEDS)]
    with ThreadPoolExecutor(max_workers=SWEEP_SEEDS) as pool:
        list(pool.map(run_trial, jobs))
    log = inc.read_batches(spark, f"{store}/trials")
    aggs = [F.count(F.lit(1)).alias("n_seeds")]
    for m in ("train_mse", "val_rmse", "val_mae", "val_r2"):
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std")]
    summary = log.groupBy("trial_id", *sequence_model.GRID).agg(*aggs)
    best = summary.orderBy(F.desc_nulls_last("val_r2_mean"), "trial_id").first()
    cfg = {k: best[k] for k in sequence_model.GRID}
    params = sequence_model.SequenceParams(**{**SEQ_PARAMS.__dict__, **cfg,
                                              "epochs": SWEEP_SEQ_EPOCHS})
    trained = sequence_model.train(rows, targets, params, seed, refit_all=True)
    sequence_model.save(spark, f"{store}/model", trained)
    return summary.withColumn("selected", F.col("trial_id") == F.lit(best["trial_id"]))
