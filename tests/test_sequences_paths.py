import pytest
from pyspark.sql import functions as F

from runtrace.operators import paths
from runtrace.plans import sequence_jobs as qj
from runtrace.sources.run_table import clean_runs
from tests.compare import assert_same
from tests.runs import run_table

CASES = [
    ("build_sequences", qj.BUILD_SEQUENCES_SQL, "exp_id"),
    ("fit_standardizer", qj.FIT_STANDARDIZER_SQL, "quantity"),
    ("target_scaling", qj.TARGET_SCALING_SQL, "exp_id"),
    ("pad_sequences", qj.PAD_SEQUENCES_SQL, "exp_id"),
    ("initial_inputs", qj.INITIAL_INPUTS_SQL, "exp_id"),
    ("mixed_path", qj.MIXED_PATH_SQL, ["exp_id", "s"]),
    ("path_segments", qj.PATH_SEGMENTS_SQL, ["exp_id", "s"]),
    ("path_integral", qj.PATH_INTEGRAL_SQL, ["exp_id", "s"]),
    ("resample_runs", qj.RESAMPLE_RUNS_SQL, ["exp_id", "k"]),
    ("labelled_timecourses", qj.LABELLED_TIMECOURSES_SQL, ["row_id", "channel"]),
    ("rank_spread_sample", qj.RANK_SPREAD_SAMPLE_SQL, "j"),
    ("target_distribution", qj.TARGET_DISTRIBUTION_SQL, "k"),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_dir, name, sql, key):
    assert_same(getattr(qj, name)(spark, odd_dir), sql, odd_dir, key, tol=1e-7)


@pytest.mark.parametrize("name,sql,key", [c for c in CASES if c[0] in (
    "mixed_path", "path_segments", "path_integral", "resample_runs")], ids=lambda c: str(c))
def test_paths_across_chunks(spark, odd_dir, name, sql, key):
    raw = spark.read.parquet(f"{odd_dir}/run_obs.parquet")
    r = clean_runs(raw, chunk_rows=50)
    assert r.long_runs
    if name == "resample_runs":
        got = paths.resample_runs(r.rows, qj.RESAMPLE_STEP, r.edge_chunk_rows)
    else:
        got = getattr(paths, name)(r.rows, r.edge_chunk_rows)
    assert_same(got, sql, odd_dir, key, tol=1e-7)


def test_mixed_path_example(spark):
    df = run_table(spark, {"A": {"w_temp": [0, 0, 5], "x_vcd": [10, 12, 14]}})
    r = clean_runs(df)
    got = (paths.mixed_path(r.rows, None).orderBy("s")
           .select("time_day", "w_temp", "x_vcd").collect())
    assert [tuple(x) for x in got] == [(0, 0, 10), (1, 0, 12), (1, 0, 12), (2, 0, 14), (2, 5, 14)]


def test_path_integral_example(spark):
    df = run_table(spark, {"A": {"w_temp": [0, 0, 5, 5, 0, 0], "x_vcd": [1, 2, 4, 6, 7, 7.5]}})
    r = clean_runs(df)
    rows = r.rows.select("exp_id", "time_day", "w_temp", "x_vcd", "row_id", "pos", "run_n",
                         "chunk")
    got = paths.path_integral(rows, None, [0.2, 0.5, 0.3]).orderBy("s").collect()
    want = [0, 0.5, 0.5, 1.3, 3.8, 4.6, 4.6, 5.1, 2.6, 2.95, 2.95]
    assert [x["h"] for x in got] == pytest.approx(want)


def test_resample_holds_controls_and_interpolates_states(spark):
    df = run_table(spark, {"A": {"w_temp": [1, 2, 3], "x_vcd": [0, None, 4]}},
                   times={"A": [0.0, 1.0, 2.0]})
    r = clean_runs(df)
    got = paths.resample_runs(r.rows, 0.5, None).orderBy("k").collect()
    assert [x["w_temp"] for x in got] == [1, 1, 2, 2, 3]
    assert [x["x_vcd"] for x in got] == pytest.approx([0, 1, 2, 3, 4])


def test_rank_spread_example(spark, tmp_path):
    rows = [(f"r{i:03d}", float(i + 1)) for i in range(100)]
    df = spark.createDataFrame(rows, "exp_id string, y_titer double")
    df.write.parquet(str(tmp_path / "run_titers.parquet"))
    got = qj.rank_spread_sample(spark, str(tmp_path)).orderBy("j").collect()
    assert [x["rank"] for x in got] == [0, 20, 40, 59, 79, 99]


def test_padding_repeats_last_step(spark, odd_dir):
    got = qj.pad_sequences(spark, odd_dir)
    sizes = got.select(F.size("rows").alias("L")).distinct().collect()
    assert len(sizes) == 1
    one = got.filter(F.col("n_real") < sizes[0]["L"]).first()
    assert all(r == one["rows"][one["n_real"] - 1] for r in one["rows"][one["n_real"]:])
