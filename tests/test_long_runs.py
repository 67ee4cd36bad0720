"""Runs longer than one chunk must give the same results as short ones.

A small chunk size sends the long monitoring run through the
range-partitioned numbering and the chunk-edge carries.
"""

import functools
import os

from pandas.testing import assert_frame_equal
from pyspark.sql import functions as F

from runtrace.operators import balances, gaps, integrals
from runtrace.plans import feature_jobs, sequence_jobs, signal_jobs, tables
from runtrace.plans import run_reports as rr
from runtrace.sources import run_table
from runtrace.sources.run_table import clean_runs
from tests.compare import assert_same
from tests.runs import run_table as table_of

SPLIT_JOBS = {"path_integral": sequence_jobs.path_integral, "resample_runs": sequence_jobs.resample_runs,
              "substrate_balance": rr.substrate_balance,
              "signal_difference_stats": signal_jobs.signal_difference_stats}


def _runs(spark, d, chunk_rows):
    raw = spark.read.parquet(os.path.join(d, "run_obs.parquet"))
    return clean_runs(raw, chunk_rows=chunk_rows)


def test_positions_and_fill_with_tiny_chunks(spark, odd_dir):
    r = _runs(spark, odd_dir, chunk_rows=30)
    assert r.rows.filter(F.col("chunk") > 10).count() > 0
    assert_same(r.table(), rr.CLEAN_RUN_TABLE_SQL, odd_dir, "row_id")


def test_balances_with_tiny_chunks(spark, odd_dir):
    r = _runs(spark, odd_dir, chunk_rows=40)
    got = balances.substrate_balance(r.rows, r.chunk_rows)
    assert_same(got, rr.SUBSTRATE_BALANCE_SQL, odd_dir, "exp_id")
    got = integrals.run_auc(r.rows, r.chunk_rows)
    assert_same(got, rr.RUN_AUC_SQL, odd_dir, ["exp_id", "channel"])


def test_gaps_with_tiny_chunks(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "run_obs.parquet"))
    r = clean_runs(raw, chunk_rows=30, persist=True)
    got = gaps.fill_gaps(r).select(*r.columns, gaps.N_FILLED)
    assert_same(got, rr.FILL_RUN_GAPS_SQL, odd_dir, "row_id")


def test_ordinary_runs_are_dealt_out_once(spark):
    raw = table_of(spark, {"a": {"x_vcd": [1, 2, 3]}, "b": {"x_vcd": [4, 5]}})
    rows = clean_runs(raw.union(raw), fill_statics=False).rows
    assert rows.count() == 5
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(run_table, "TASK_ROWS", 100)
    raw = table_of(spark, {f"run{k}": {"x_vcd": range(10)} for k in range(500)})
    rows = clean_runs(raw, fill_statics=False).rows
    assert rows.rdd.getNumPartitions() == 50
    assert rows.agg(F.max("pos"), F.count("*")).first()[:] == (9, 5000)


def test_only_the_columns_that_are_read_are_moved(spark, tmp_path):
    raw = table_of(spark, {"a": {"x_vcd": [1, 2, 3], "x_glc": [4, 5, 6]}, "b": {"x_vcd": [4, 5], "x_glc": [7, 8]}})
    raw.union(raw).write.parquet(str(tmp_path / "run_obs.parquet"))
    seeds = feature_jobs.growth_seed(spark, str(tmp_path))
    plan = seeds._jdf.queryExecution().executedPlan().toString()
    assert "x_vcd" in plan and "x_glc" not in plan
    assert plan.count("FileScan parquet") == 1
    assert seeds.count() == 2 and tables.runs(spark, str(tmp_path)).rows.count() == 5


def test_picking_out_long_runs_does_not_read_the_others(spark):
    raw = table_of(spark, {"long": {"x_vcd": range(9)}, "short": {"x_vcd": [4, 5]}})
    rows = clean_runs(raw, chunk_rows=4, fill_statics=False).rows
    picked = rows.filter(F.col("run_n") > 4)
    assert {r["exp_id"] for r in picked.collect()} == {"long"} and rows.count() == 11
    assert "Union" not in picked._jdf.queryExecution().optimizedPlan().toString()


def test_a_long_run_does_not_move_the_ordinary_ones_again(spark, tmp_path, monkeypatch):
    channels = {c: range(9) for c in ("x_vcd", "x_glc", "w_feed_glc")}
    raw = table_of(spark, {"long": channels, **{f"run{k}": {c: [4, 5] for c in channels} for k in range(3)}})
    raw.write.parquet(str(tmp_path / "run_obs.parquet"))
    whole = {name: job(spark, str(tmp_path)).toPandas() for name, job in SPLIT_JOBS.items()}
    for module in (rr, sequence_jobs, signal_jobs):
        monkeypatch.setattr(module, "runs", functools.partial(tables.runs, chunk_rows=4))
    for name, job in SPLIT_JOBS.items():
        got = job(spark, str(tmp_path))
        above_union = got._jdf.queryExecution().executedPlan().toString().split("Union")[0]
        assert "Exchange" not in above_union, name
        order = list(got.columns[:2])
        left, right = (x.sort_values(order, ignore_index=True) for x in (got.toPandas(), whole[name]))
        assert_frame_equal(left, right)
