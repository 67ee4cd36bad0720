import pytest

from runtrace.plans import run_reports as rr
from tests.compare import assert_same

CASES = [
    ("run_balance_report", rr.RUN_BALANCE_REPORT_SQL, "exp_id"),
    ("substrate_balance", rr.SUBSTRATE_BALANCE_SQL, "exp_id"),
    ("cell_density_features", rr.CELL_DENSITY_FEATURES_SQL, "exp_id"),
    ("total_cell_density", rr.TOTAL_CELL_DENSITY_SQL, "row_id"),
    ("static_features", rr.STATIC_FEATURES_SQL, "exp_id"),
    ("run_auc", rr.RUN_AUC_SQL, ["exp_id", "channel"]),
    ("clean_run_table", rr.CLEAN_RUN_TABLE_SQL, "row_id"),
    ("fill_run_gaps", rr.FILL_RUN_GAPS_SQL, "row_id"),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_dir, name, sql, key):
    assert_same(getattr(rr, name)(spark, odd_dir), sql, odd_dir, key)


def test_csv_run_table_reads_like_parquet(spark, small_dir, tmp_path):
    from runtrace.sources.run_table import clean_runs, read_run_table
    raw = spark.read.parquet(f"{small_dir}/run_obs.parquet")
    (raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "runs_csv")))
    from_csv = read_run_table(spark, str(tmp_path / "runs_csv"), fmt="csv")
    assert from_csv.schema == raw.schema
    a = clean_runs(from_csv).table()
    b = clean_runs(raw).table()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_run_table_is_written_in_order_with_its_quarantine(spark, odd_dir, tmp_path):
    out = str(tmp_path / "runs")
    assert rr.clean_run_table(spark, odd_dir, out).count() == spark.read.parquet(f"{out}/rows").count()
    raw = spark.read.parquet(f"{odd_dir}/run_obs.parquet").distinct()
    aside = spark.read.parquet(f"{out}/quarantine")
    assert {r["reason"] for r in aside.collect()} == {"time_missing"}
    assert aside.count() + spark.read.parquet(f"{out}/rows").count() == raw.count()
    for file in spark.read.parquet(f"{out}/rows").inputFiles():
        keys = [(r["exp_id"].encode(), r["pos"]) for r in spark.read.parquet(file).coalesce(1).collect()
                if r["exp_id"] is not None]
        assert keys == sorted(keys)


def test_run_table_without_a_needed_column_fails_before_writing(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/run_obs.parquet")
    raw.drop("time_day").write.parquet(str(tmp_path / "run_obs.parquet"))
    with pytest.raises(ValueError):
        rr.clean_run_table(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_balance_report_is_written(spark, small_dir, tmp_path):
    got = rr.run_balance_report(spark, small_dir, str(tmp_path / "report"))
    assert got.count() == spark.read.parquet(str(tmp_path / "report")).count() > 0


def test_filled_runs_are_usable_and_stay_as_they_are(spark, small_dir, tmp_path):
    first = rr.fill_run_gaps(spark, small_dir, str(tmp_path / "first"))
    usable = spark.read.parquet(str(tmp_path / "first" / "usable_runs")).first()
    assert usable["after"] > usable["before"] > 0
    first.drop("n_filled").write.parquet(str(tmp_path / "run_obs.parquet"))
    spark.read.parquet(f"{small_dir}/run_titers.parquet").write.parquet(str(tmp_path / "run_titers.parquet"))
    again = rr.fill_run_gaps(spark, str(tmp_path), str(tmp_path / "second"))
    assert again.filter("n_filled > 0").count() == 0
    assert again.drop("n_filled").exceptAll(first.drop("n_filled")).count() == 0
