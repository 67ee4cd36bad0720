import json

import pytest

from runtrace.plans import log_jobs as lj
from runtrace.plans import quality_jobs as qj
from runtrace.sources import titers
from tests.compare import assert_same

CASES = [
    (qj, "load_titers", qj.LOAD_TITERS_SQL, "exp_id"),
    (qj, "duplicate_targets", qj.DUPLICATE_TARGETS_SQL, "exp_id"),
    (qj, "invalid_targets", qj.INVALID_TARGETS_SQL, []),
    (qj, "missing_targets", qj.MISSING_TARGETS_SQL, "exp_id"),
    (qj, "static_conflicts", qj.STATIC_CONFLICTS_SQL, ["exp_id", "column"]),
    (qj, "duplicate_sample_times", qj.DUPLICATE_SAMPLE_TIMES_SQL, ["exp_id", "time_day"]),
    (qj, "run_quality_report", qj.RUN_QUALITY_REPORT_SQL, "exp_id"),
    (qj, "reconcile_run_ids", qj.RECONCILE_RUN_IDS_SQL, "run_id"),
    (qj, "dataset_profile", qj.DATASET_PROFILE_SQL, []),
    (lj, "best_checkpoint", lj.BEST_CHECKPOINT_SQL, ["trial_id", "seed"]),
    (lj, "learning_curve_bands", lj.LEARNING_CURVE_BANDS_SQL, ["trial_id", "epoch"]),
    (lj, "sequence_trial_summary", lj.SEQUENCE_TRIAL_SUMMARY_SQL, "trial_id"),
    (lj, "best_tree_config", lj.BEST_TREE_CONFIG_SQL, "sweep_id"),
    (lj, "tree_sweep_summary", lj.TREE_SWEEP_SUMMARY_SQL, "sweep_id"),
]


@pytest.mark.parametrize("mod,name,sql,key", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, odd_dir, mod, name, sql, key):
    assert_same(getattr(mod, name)(spark, odd_dir), sql, odd_dir, key)


def test_trial_json_round_trip(spark, odd_dir):
    rows = lj.trial_report_json(spark, odd_dir).collect()
    raw = spark.read.parquet(f"{odd_dir}/tree_trials.parquet")
    assert len(rows) == raw.count()
    cols = raw.columns
    originals = {}
    for r in raw.collect():
        originals.setdefault((r["sweep_id"], r["run_index"]), r)
    for r in rows:
        obj = json.loads(r["json"])
        assert list(obj) == cols
        src = originals[(r["sweep_id"], r["run_index"])]
        for c in cols:
            v = src[c]
            if isinstance(v, float) and (v != v or v in (float("inf"), float("-inf"))):
                assert obj[c] is None
            else:
                assert obj[c] == v


def test_titer_reports_and_json_lines_are_written(spark, odd_dir, tmp_path):
    qj.load_titers(spark, odd_dir, str(tmp_path / "titers"))
    for name, job in (("duplicates", qj.duplicate_targets), ("invalid", qj.invalid_targets)):
        written = spark.read.parquet(str(tmp_path / "titers" / name))
        assert written.count() == job(spark, odd_dir).count() > 0
    report = lj.trial_report_json(spark, odd_dir, str(tmp_path / "trials"))
    lines = [r["value"] for r in spark.read.text(str(tmp_path / "trials")).collect()]
    assert sorted(lines) == sorted(r["json"] for r in report.collect())


def test_spellings_of_a_run_come_together(spark):
    # Rows made up for the test.
    obs = spark.createDataFrame([(i, "AB-1") for i in range(9)] + [(9, "ab-1 "), (9, "ab-1 "), (10, "é x"), (11, "b")],
                                "row_id long, exp_id string")
    assays = spark.createDataFrame([("AB-1", 500.0), ("B", 1.0), ("\tb", 1.0), ("never", 3.0), ("É X", 2.0)],
                                   "exp_id string, y_titer double")
    got = {r.run_id: tuple(r)[1:] for r in titers.reconciled_ids(obs, assays).collect()}
    assert got == {"AB-1": (["AB-1", "ab-1 "], 10, 1, 500.0, 1), "é X": (["é x"], 1, 0, None, 0),
                   "B": (["\tb", "B", "b"], 1, 2, None, 0)}
