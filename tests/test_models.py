import pytest
from pyspark.sql import functions as F

from runtrace.models import trees
from runtrace.plans import model_jobs as mj


@pytest.fixture(scope="module")
def matrix(spark, sf001):
    return mj.training_matrix(spark, sf001)


def test_trees_beat_the_mean_baseline(matrix):
    m, features = matrix
    per_fold = trees.cross_validate(m, features, mj.PARAMS, 3, 1, 0)
    s = {r["model"]: r for r in trees.metric_summary(per_fold).collect()}
    assert s["trees"]["n_folds"] == 3
    assert s["trees"]["r2_mean"] > s["mean_baseline"]["r2_mean"] + 0.1


def test_importances_sum_to_one(spark, matrix):
    m, features = matrix
    model = trees.fit(m.filter(F.col("y_titer").isNotNull()), features, mj.PARAMS)
    imp = trees.importances(model)
    assert sum(v for _, v in imp) == pytest.approx(1.0)


def test_sampled_configs_are_seeded_and_distinct(spark):
    a = mj.sample_configs(spark, 5, 1)
    assert a == mj.sample_configs(spark, 5, 1)
    assert a != mj.sample_configs(spark, 5, 2)
    assert len({p for _, p in a}) == 5
    with pytest.raises(ValueError):
        mj.sample_configs(spark, 10**6, 1)


def test_sweep_log_has_the_tuning_log_layout(spark, small_dir):
    from runtrace.operators import training_logs
    log = mj.sweep_trees(spark, small_dir, n_configs=2, seed=3, tree_counts=(20, 30))
    layout = spark.read.parquet(f"{small_dir}/tree_trials.parquet")
    assert log.columns == layout.columns
    assert [f.dataType for f in log.schema] == [f.dataType for f in layout.schema]
    assert log.count() == 2
    drawn = {j: p.n_estimators for j, p in mj.sample_configs(spark, 2, 3, (20, 30))}
    assert {r["run_index"]: r["n_estimators"] for r in log.collect()} == drawn
    best = training_logs.best_tree_config(log).collect()
    assert len(best) == 1 and best[0]["xgb_r2"] == max(r["xgb_r2"] for r in log.collect())
