import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from runtrace.plans import run_reports
from runtrace.streaming import incremental as inc


def _split(spark, src, out_dir, parts, order_col):
    """Write a table as `parts` files; rows go to files by a hash, so rows of
    one run arrive in several files and some arrive after other runs."""
    df = spark.read.parquet(src).withColumn("_p", F.abs(F.xxhash64(order_col)) % parts)
    for i in range(parts):
        (df.filter(F.col("_p") == i).drop("_p").coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(out_dir, f"part{i}")))
    return [os.path.join(out_dir, f"part{i}") for i in range(parts)]


def _move_files(src_dirs, dest):
    os.makedirs(dest, exist_ok=True)
    for i, d in enumerate(src_dirs):
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                os.replace(os.path.join(d, f), os.path.join(dest, f"{i:03d}-{f}"))


def _same(a, b, key):
    cols = b.columns
    a = a.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_static_stream_with_late_rows_and_restart(spark, odd_dir, tmp_path):
    parts = _split(spark, f"{odd_dir}/run_obs.parquet", str(tmp_path / "staging"), 4, "row_id")
    source = str(tmp_path / "source")
    store = str(tmp_path / "store")
    _move_files(parts[:2], source)
    inc.run_to_completion(inc.start_static_feature_stream(spark, source, store, 1))
    _move_files(parts[2:], source)
    inc.run_to_completion(inc.start_static_feature_stream(spark, source, store, 1))
    got = inc.static_features_table(spark, store)
    want = run_reports.static_features(spark, odd_dir)
    _same(got, want, "exp_id")


def test_upserts_match_whole_table_and_replays_change_nothing(spark, odd_dir, tmp_path):
    parts = _split(spark, f"{odd_dir}/run_obs.parquet", str(tmp_path / "staging"), 3, "row_id")
    store = str(tmp_path / "store")
    batches = [spark.read.parquet(p) for p in parts]
    for i, b in enumerate(batches):
        inc.upsert_batch(spark, store, b, i)
    first = inc.feature_table(spark, store)
    want = run_reports.run_balance_report(spark, odd_dir).drop("y_titer")
    _same(first, want, "exp_id")
    inc.upsert_batch(spark, store, batches[1], 1)
    _same(inc.feature_table(spark, store), want, "exp_id")
