import math

import numpy as np
import pytest

from runtrace.functions import gompertz as gz
from runtrace.operators import growth
from runtrace.plans import feature_jobs as fj
from runtrace.sources.run_table import clean_runs
from tests.runs import run_table


def _clean_points(spark, d):
    r = clean_runs(spark.read.parquet(f"{d}/run_obs.parquet"))
    pdf = r.rows.select("exp_id", "pos", "x_vcd").toPandas()
    return {e: g.sort_values("pos") for e, g in pdf.groupby("exp_id")}, r


def _seed_by_hand(g):
    g = g.dropna(subset=["x_vcd"])
    t = g["pos"].to_numpy(float)
    y = np.maximum(g["x_vcd"].to_numpy(float), 1e-3)
    n = len(t)
    if n < 6 or t.max() <= t.min():
        return None
    rng = max(y.max() - y.min(), 1e-3)
    base = 0.9 * y.min()
    k = math.floor(0.05 * n)
    top = np.sort(y)[::-1][k]
    cut = int(np.flatnonzero(y >= top)[0])
    slope = 0.01 if cut == 0 else np.polyfit(t[:cut + 1], np.log(y[:cut + 1] - base + 1e-3), 1)[0]
    return dict(a=rng, b=1.0, t_i=t[cut], k_g=min(max(max(slope, 0.01), 1e-3), 5), y0=base,
                a_lo=0.1 * rng, a_hi=3 * rng, t_lo=t.min(), t_hi=t.max(), y0_hi=y.min(), n_points=n)


def test_seed_matches_hand_rule(spark, odd_dir):
    pts, r = _clean_points(spark, odd_dir)
    got = {x["exp_id"]: x for x in growth.growth_seed(r.rows).collect()}
    assert set(got) == set(pts)
    for e, g in pts.items():
        want = _seed_by_hand(g)
        if want is None:
            assert got[e]["eligible"] is False and got[e]["a"] is None
            continue
        assert got[e]["eligible"] is True
        for c, v in want.items():
            assert got[e][c] == pytest.approx(v, rel=1e-9, abs=1e-12), (e, c)


def test_planted_curves_are_recovered(spark):
    truth = {"A": (5.0, 2.0, 4.0, 0.6, 0.3), "B": (12.0, 1.0, 7.0, 0.35, 0.5),
             "C": (2.0, 5.0, 3.0, 1.2, 0.1)}
    t = np.arange(15.0)
    runs = {e: {"x_vcd": list(gz.curve(t, *p))} for e, p in truth.items()}
    r = clean_runs(run_table(spark, runs))
    got = {x["exp_id"]: x for x in growth.growth_fit(r.rows).collect()}
    for e, p in truth.items():
        assert got[e]["ok"] == 1.0
        assert got[e]["r2"] > 0.9999
        fitted = gz.curve(t, *(got[e][c] for c in growth.PARAMS))
        assert np.allclose(fitted, gz.curve(t, *p), atol=1e-3 * p[0])


def test_fits_are_near_best_within_bounds(spark, small_dir):
    pts, r = _clean_points(spark, small_dir)
    seed = {x["exp_id"]: x for x in growth.growth_seed(r.rows).collect() if x["eligible"]}
    got = {x["exp_id"]: x for x in growth.growth_fit(r.rows).collect()}
    for e, s in list(seed.items())[:40]:
        g = pts[e].dropna(subset=["x_vcd"])
        t = g["pos"].to_numpy(float)[None, :]
        y = np.maximum(g["x_vcd"].to_numpy(float), 1e-3)[None, :]
        m = np.ones_like(t)
        lo = np.array([[s["a_lo"], gz.B_LO, s["t_lo"], gz.K_LO, 0.0]])
        hi = np.array([[s["a_hi"], gz.B_HI, s["t_hi"], gz.K_HI, s["y0_hi"]]])
        starts = [np.array([[a, b, ti, k, s["y0"]]]) for a in (s["a"], s["a_hi"] / 2)
                  for b in (0.1, 1.0, 10.0) for ti in np.linspace(s["t_lo"], s["t_hi"], 4)
                  for k in (0.05, 0.3, 1.5)]
        _, best = gz.fit_best(t, y, m, starts, lo, hi, max_iter=400)
        p = np.array([[got[e][c] for c in growth.PARAMS]])
        assert (p >= lo - 1e-9).all() and (p <= hi + 1e-9).all()
        sse = float(((y - gz.curve(t, *(p[:, j:j + 1] for j in range(5)))) ** 2).sum())
        assert sse <= best[0] * 1.01 + 1e-9, (e, sse, best[0])


def test_catalog(spark, small_dir):
    cat = fj.feature_catalog(spark, small_dir).orderBy("position").collect()
    assert len(cat) == 186
    assert cat[0]["feature"] == "z_feed_start" and cat[0]["label"] == "z feed start"
    fam = [c["family"] for c in cat]
    assert fam.count("signal") == 150 and fam.count("growth") == 7
    last = cat[-1]
    assert last["feature"] == "bio_total_cell_density_auc"
    assert last["label"] == "Total cell density auc"
    glc = [c for c in cat if c["feature"] == "bio_x_glc_total_fed"][0]
    assert glc["label"] == "Glc total fed"


def test_feature_matrix_shape(spark, small_dir):
    fm = fj.feature_matrix(spark, small_dir)
    assert len(fm.columns) == 1 + 186 + 1
    n_runs = clean_runs(spark.read.parquet(f"{small_dir}/run_obs.parquet")).rows.select(
        "exp_id").distinct().count()
    assert fm.count() == n_runs


def test_long_runs_are_fitted_by_aggregation(spark):
    truth = {"A": (5.0, 2.0, 9.0, 0.4, 0.3), "B": (12.0, 1.0, 14.0, 0.25, 0.5)}
    t = np.arange(30.0)
    rng = np.random.default_rng(4)
    runs_ = {e: {"x_vcd": list(gz.curve(t, *p) + rng.normal(0, 0.05, t.size))}
             for e, p in truth.items()}
    runs_["C"] = {"x_vcd": [1.0, 2.0, 3.0]}
    r = clean_runs(run_table(spark, runs_))
    short = {x["exp_id"]: x for x in growth.growth_fit(r.rows).collect()}
    long_ = {x["exp_id"]: x for x in growth.growth_fit(r.rows, array_rows=10).collect()}
    assert long_["C"]["ok"] == 0.0 and long_["C"]["a"] is None
    for e in truth:
        assert long_[e]["ok"] == 1.0
        y = np.asarray(runs_[e]["x_vcd"])
        sse = {k: float(((y - gz.curve(t, *(d[e][c] for c in growth.PARAMS))) ** 2).sum())
               for k, d in (("short", short), ("long", long_))}
        assert sse["long"] <= sse["short"] * 1.01 + 1e-9
        assert long_[e]["r2"] == pytest.approx(short[e]["r2"], abs=1e-3)


def test_long_runs_are_fitted_in_few_jobs(spark, monkeypatch):
    monkeypatch.setattr(growth, "BLOCK_POINTS", 50, raising=False)
    t = np.arange(120.0)
    y = gz.curve(t, 12.0, 1.0, 50.0, 0.1, 0.5) + np.random.default_rng(4).normal(0, 0.3, t.size)
    rows = clean_runs(run_table(spark, {"long": {"x_vcd": list(y)}}), persist=True).rows
    spark.sparkContext.setJobGroup("long-fit", "")
    got = growth.growth_fit(rows, array_rows=10).first()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("long-fit"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got["r2"] > 0.99
    assert jobs < 100


def test_seed_matches_sql(spark, odd_dir):
    from tests.compare import assert_same
    assert_same(fj.growth_seed(spark, odd_dir), fj.GROWTH_SEED_SQL, odd_dir, "exp_id")


@pytest.mark.parametrize("array_rows", [growth.DEFAULT_ARRAY_ROWS, 5])
def test_a_constant_signal_has_no_fit_quality(spark, array_rows):
    rows = clean_runs(run_table(spark, {"flat": {"x_vcd": [0.3] * 10}})).rows
    assert [r["r2"] for r in growth.growth_fit(rows, array_rows=array_rows).collect()] == [None]


def test_fits_at_a_bound_settle_in_few_turns():
    t = np.tile(np.arange(14.0), (3, 1))
    y = np.array([0.2 + 0.3 * t[0] ** 1.5, 1 + 2.0 * t[1], np.where(t[2] < 6, 0.3, 9.0) + 0.1 * np.sin(t[2])])
    low, high = y.min(axis=1), y.max(axis=1)
    rng, one = high - low, np.ones(3)
    start = np.column_stack([rng, one, 7 * one, 0.3 * one, 0.9 * low])
    lo = np.column_stack([0.1 * rng, gz.B_LO * one, 0 * one, gz.K_LO * one, 0 * one])
    hi = np.column_stack([3 * rng, gz.B_HI * one, 13 * one, gz.K_HI * one, low])
    few, whole = (gz.fit(t, y, np.ones_like(t), start, lo, hi, max_iter=n)[1] for n in (40, 2000))
    np.testing.assert_allclose(few, whole, rtol=1e-3)
    alone = gz.fit(t[:1], y[:1], np.ones((1, 14)), start[:1], lo[:1], hi[:1])[1]
    np.testing.assert_allclose(alone, gz.fit(t, y, np.ones_like(t), start, lo, hi)[1][:1], rtol=1e-9)
