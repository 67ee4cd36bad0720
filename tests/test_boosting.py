"""Boosted trees on made-up rows: what each setting does, and splits against a full search."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from runtrace.models import boosting, trees
from runtrace.plans import feature_jobs

PLAIN = trees.TreeParams(n_estimators=1, max_depth=1, learning_rate=1.0, subsample=1.0,
                         colsample_bytree=1.0, min_child_weight=1, reg_lambda=0.0)


def grown(values, target, params):
    values, target = np.array(values, float).reshape(len(target), -1), np.array(target, float)
    edges = [np.unique(c[np.isfinite(c)])[:-1] for c in values.T]
    bins = boosting.bin_values(values, edges)
    draw = np.random.default_rng(1).integers(1 << 63, size=len(target), dtype=np.uint64)
    return boosting.grow(bins, target, np.ones(len(target), bool), draw, params, 0)


def test_first_split_is_the_best_of_all():
    random = np.random.default_rng(5)
    values, target = random.integers(0, 9, (60, 4)), random.normal(size=60)
    for penalty in (0.0, 3.0):
        forest, value = grown(values, target, replace(PLAIN, reg_lambda=penalty))
        residual, best = target - target.mean(), None
        for f in range(4):
            for cut in range(8):
                left = values[:, f] <= cut
                if 0 < left.sum() < 60:
                    gain = sum(residual[s].sum() ** 2 / (s.sum() + penalty) for s in (left, ~left))
                    best = max(best or (0,), (gain, f, cut), key=lambda b: b[0])
        left = values[:, best[1]] <= best[2]
        want = target.mean() + np.where(left, residual[left].sum() / (left.sum() + penalty),
                                        residual[~left].sum() / ((~left).sum() + penalty))
        assert forest.feature[0, 0] == best[1] and np.allclose(value, want, atol=1e-4)


def test_missing_values_take_the_side_that_fits():
    values, target = [0.0] * 9 + [1.0] * 9 + [np.nan] * 9, [0] * 9 + [6] * 18
    for wanted in (target, [6] * 9 + [0] * 9 + [6] * 9):
        assert np.allclose(grown(values, wanted, PLAIN)[1], wanted, atol=1e-3)


def test_deep_trees_count_children_rightly():
    random = np.random.default_rng(2)
    values = random.integers(0, 2, (400, 3))
    target = values[:, 0] * 4 + (values[:, 1] ^ values[:, 0]) * 2 + values[:, 2]
    assert np.allclose(grown(values, target, replace(PLAIN, max_depth=3))[1], target, atol=1e-2)


def test_more_trees_fit_closer_and_a_constant_target_stays():
    random = np.random.default_rng(3)
    values, target = random.normal(size=(25, 2)), random.normal(size=25)
    errors = [np.var(target - grown(values, target, replace(PLAIN, n_estimators=n, learning_rate=0.3))[1])
              for n in (1, 10, 60)]
    assert errors[0] > errors[1] > errors[2]
    assert np.allclose(grown(values, [2.0] * 25, PLAIN)[1], 2.0)
    assert np.allclose(grown(values, target, replace(PLAIN, min_child_weight=20))[1], target.mean(), atol=1e-4)


def test_several_blocks_learn_from_all_rows(spark, monkeypatch):
    monkeypatch.setattr(trees, "BLOCK_RUNS", 150)
    table = spark.range(400).select(
        F.col("id").cast("string").alias("exp_id"), (F.col("id") % 7).cast("double").alias("a"),
        F.lit(None).cast("double").alias("empty"), F.expm1((F.col("id") % 7).cast("double") / 3).alias("y_titer"))
    params = replace(PLAIN, n_estimators=30, max_depth=2, learning_rate=0.5)
    model = trees.fit(table, ["a", "empty"], params)
    assert len(model.forests) == 3
    rows = trees.score(model, table).collect()
    assert all(r.prediction == pytest.approx(r.y_titer, abs=0.05) for r in rows)
    folded = trees.folded_rows(table, ["a", "empty"], 4, 2)
    got = trees.cv_predictions(folded, params, 4, 2).toPandas()
    assert len(got) == 800 and set(got.groupby("repeat").exp_id.nunique()) == {400}
    assert np.allclose(got.prediction, got.y_titer, atol=0.1)


def test_feature_labels_are_readable(spark):
    names = {"tsfel_x_vcd_Mean": "vcd Mean", "gompertz_x_vcd_k_g": "Gompertz vcd k g", "z_ph_end": "z ph end",
             "bio_x_glc_final": "Glc final", "bio_total_cell_density_auc": "Total cell density auc"}
    table = spark.createDataFrame([(n,) for n in names], "name string")
    got = table.select("name", feature_jobs.feature_label(F.col("name")).alias("label")).collect()
    assert {r["name"]: r["label"] for r in got} == names


@pytest.mark.parametrize("width", [4, 5])
def test_features_counted_in_pairs_have_their_own_sums(width):
    rng = np.random.default_rng(2)
    bins = rng.integers(boosting.BINS, size=(300, width)).astype(np.uint8)
    weight, node = rng.integers(1, 99, 300).astype(float), rng.integers(2, size=300)
    want = np.zeros((2, width, boosting.BINS))
    np.add.at(want, (node[:, None], np.arange(width), bins), weight[:, None])
    got = boosting._histogram(boosting._pairs(bins), weight, node, 2, width)
    np.testing.assert_array_equal(got, want)


def test_rows_go_down_one_level_at_a_time():
    forest = boosting.Forest(0.0, np.array([[0, 1, 1]]), np.array([[3, 2, 5]]), np.array([[True, False, True]]),
                             np.zeros((1, 3)), np.zeros((1, 4)))
    lines = np.array([[0, 3, 4, 9, 2], [0, 2, 5, 6, 3]], np.uint8)  # feature by feature; bin 0 is missing
    first = boosting.descend(forest, 0, 0, np.zeros(5, np.uint8), lines)
    assert first.tolist() == [0, 0, 1, 1, 0]
    assert boosting.descend(forest, 0, 1, first, lines).tolist() == [1, 0, 2, 3, 1]
