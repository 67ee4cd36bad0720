import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from runtrace.operators import signals as sig
from runtrace.plans import signal_jobs as sj
from runtrace.sources.run_table import clean_runs
from tests.compare import assert_same
from tests.runs import run_table

CASES = [
    ("signal_summary_stats", sj.SIGNAL_SUMMARY_STATS_SQL),
    ("signal_shape_stats", sj.SIGNAL_SHAPE_STATS_SQL),
    ("signal_difference_stats", sj.SIGNAL_DIFFERENCE_STATS_SQL),
    ("signal_turning_stats", sj.SIGNAL_TURNING_STATS_SQL),
    ("signal_entropy", sj.SIGNAL_ENTROPY_SQL),
    ("signal_autocorrelation", sj.SIGNAL_AUTOCORRELATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_dir, name, sql):
    assert_same(getattr(sj, name)(spark, odd_dir), sql, odd_dir, ["exp_id", "channel"], tol=1e-7)


def _long_clean(spark, odd_dir, chunk_rows):
    raw = spark.read.parquet(f"{odd_dir}/run_obs.parquet")
    return clean_runs(raw, chunk_rows=chunk_rows)


@pytest.mark.parametrize("stats,sql", [
    (sj.SUMMARY, sj.SIGNAL_SUMMARY_STATS_SQL),
    (sj.DIFFERENCE, sj.SIGNAL_DIFFERENCE_STATS_SQL),
    (sj.TURNING, sj.SIGNAL_TURNING_STATS_SQL),
], ids=["summary", "difference", "turning"])
def test_long_runs_in_chunks(spark, odd_dir, stats, sql):
    r = _long_clean(spark, odd_dir, chunk_rows=40)
    assert r.long_runs
    ch = r.roles.states(r.columns)
    wide = sig.signal_table(r.rows, ch, stats, r.chunk_rows, r.long_runs)
    assert_same(sig.stack_channels(wide, ch, stats), sql, odd_dir, ["exp_id", "channel"],
                tol=1e-7)


@pytest.mark.parametrize("block", [16, 8192])
def test_long_run_autocorrelation_by_blocks(spark, odd_dir, block):
    r = _long_clean(spark, odd_dir, chunk_rows=1 << 20)
    got = sig.autocorrelation_long(r.rows, ["x_vcd", "x_glc"], r.chunk_rows, array_rows=50,
                                   block=block)
    want_sql = sj.SIGNAL_AUTOCORRELATION_SQL + " WHERE channel IN ('x_vcd', 'x_glc')"
    assert_same(got, want_sql, odd_dir, ["exp_id", "channel"])


def _one(spark, values, stats):
    df = run_table(spark, {"A": {"x_vcd": values, "w_temp": [37.0] * len(values),
                                 "z_stir": [1.0] + [None] * (len(values) - 1)}})
    r = clean_runs(df)
    wide = sig.signal_table(r.rows, ["x_vcd"], stats, r.chunk_rows, r.long_runs)
    return sig.stack_channels(wide, ["x_vcd"], stats).collect()[0]


def test_hand_values(spark):
    row = _one(spark, [1, 2, 4], sj.SUMMARY + sj.SHAPE + sj.DIFFERENCE)
    assert row["mean"] == pytest.approx(2.333333, abs=1e-6)
    assert row["variance"] == pytest.approx(1.555556, abs=1e-6)
    assert row["iqr"] == pytest.approx(1.5)
    assert row["mean_abs_deviation"] == pytest.approx(1.111111, abs=1e-6)
    assert row["skewness"] == pytest.approx(0.381802, abs=1e-6)
    assert row["kurtosis"] == pytest.approx(-1.5)
    got = [row[s] for s in sj.DIFFERENCE]
    assert got == pytest.approx([1.5, 1.5, 3.650282, 4.5, 1.5, 1.714286], abs=1e-6)
    turn = _one(spark, [2, -1, 0, 3, 3, -4, 1, 0, 2], sj.TURNING)
    assert [turn[s] for s in sj.TURNING] == [1.0, 3.0, 7.0, 0.0]


def test_hand_entropy_and_lag(spark):
    df = run_table(spark, {
        "A": {"x_vcd": [1, 2, 4]},
        "B": {"x_vcd": [5, 5, 5, 5]},
        "C": {"x_vcd": [2, -1, 0, 3, 3, -4, 1, 0, 2]},
        "D": {"x_vcd": list(range(11)) + list(range(9, -1, -1))},
        "E": {"x_vcd": [1, None, 3]},
    })
    r = clean_runs(df)
    ent = {x["exp_id"]: x["entropy"] for x in sig.signal_entropy_long(r.rows, ["x_vcd"]).collect()}
    assert ent["A"] == pytest.approx(1.0)
    assert ent["B"] == 0.0
    assert ent["C"] == pytest.approx(0.789690, abs=1e-6)
    assert ent["E"] is None
    lag = {x["exp_id"]: x["first_lag"]
           for x in sig.autocorrelation_long(r.rows, ["x_vcd"], r.chunk_rows).collect()}
    assert lag["A"] == 1.0 and lag["B"] == 1.0 and lag["D"] == 4.0 and lag["E"] is None
    assert not math.isnan(lag["C"] or 0.0)


def test_wide_features(spark, small_dir):
    df = sj.signal_features(spark, small_dir)
    assert len(df.columns) == 1 + 6 * 25
    assert df.columns[1] == "tsfel_x_vcd_Absolute energy"
    raw_runs = spark.read.parquet(f"{small_dir}/run_obs.parquet")
    assert df.count() == clean_runs(raw_runs).rows.select("exp_id").distinct().count()


def test_fft_lag_matches_direct_sums():
    import numpy as np
    rng = np.random.default_rng(0)
    for n in (5, 40, 300, 1000):
        for a in (np.cumsum(rng.normal(size=n)), rng.normal(size=n), np.sin(np.arange(n) / 7)):
            d = a - a.mean()
            v = np.mean(d * d)
            want = None
            for k in range(1, n // 3 + 1):
                if np.dot(d[:n - k], d[k:]) / (n - k) / v < np.exp(-1):
                    want = float(k)
                    break
            assert sig.first_lag_fft(a) == want


def test_slow_signals_of_long_runs_take_few_rounds(spark, monkeypatch):
    n, written = 90_000, []
    rows = spark.range(n).select(F.lit("a").alias("exp_id"), F.col("id").alias("pos"), F.lit(n).alias("run_n"),
                                 F.col("id").cast("double").alias("x"))
    write = sig.materialize
    monkeypatch.setattr(sig, "materialize", lambda df: written.append(df) or write(df))
    got = sig.autocorrelation_long(rows, ["x"], 1 << 20).collect()
    want = sig.first_lag_fft(np.arange(n, dtype=float))
    assert want > 2 * 8192 and [(r.n, r.first_lag) for r in got] == [(n, want)]
    assert len(written) <= 5
