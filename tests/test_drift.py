import pytest

from runtrace.operators import drift
from runtrace.sources.run_table import clean_runs
from tests.runs import COLUMNS, run_table

TRAINING_VALUES = """WITH rows AS (SELECT DISTINCT * FROM run_obs WHERE isfinite(time_day) AND exp_id IN (
  SELECT exp_id FROM run_titers GROUP BY exp_id
  HAVING count(*) = 1 AND isfinite(max(y_titer)) AND max(y_titer) > 0))
SELECT count(x_glc) AS n, avg(x_glc) AS mean, stddev_pop(x_glc) AS std, min(x_glc) AS lo, max(x_glc) AS hi
FROM rows WHERE isfinite(x_glc)"""


def test_served_values_against_training_values(spark):
    # Runs and requests are made up for the test.
    runs = clean_runs(run_table(spark, {"a": {"z_do": [None, 40], "x_glc": [1, 3], "x_gln": [2, 2]},
                                        "b": {"z_do": [60, 99], "x_glc": [5, None], "x_gln": [2, 2]}}))
    values = {c: 2.0 for c in COLUMNS}
    served = spark.createDataFrame([
        {"msg_id": 1, "time_day": 1.0, **values, "z_do": 70.0, "x_glc": 9.0},
        {"msg_id": 1, "time_day": 0.0, **values, "z_do": 50.0, "x_glc": 0.5},
        {"msg_id": 2, "time_day": 0.0, **values, "z_do": 60.0, "x_glc": 2.5},
        {"msg_id": 3, "time_day": 5.0, **values, "z_do": 61.0, "x_glc": 5.0, "x_gln": 3.0}])
    got = {r["variable"]: tuple(r)[1:] for r in drift.request_drift(runs.rows, served).collect()}
    assert list(got) == COLUMNS
    assert got["z_do"] == pytest.approx((2, 50.0, 10.0, 40.0, 60.0, 3, 57.0, 0.7, 1))
    spread = (8 / 3) ** 0.5
    assert got["x_glc"] == pytest.approx((3, 3.0, spread, 1.0, 5.0, 4, 4.25, 1.25 / spread, 1))
    assert got["x_gln"] == (4, 2.0, 0.0, 2.0, 2.0, 4, 2.25, None, 1)  # equal training values: no spread
    assert got["x_lac"] == (0, None, None, None, None, 4, 2.0, None, None)  # never measured
    none = {r["variable"]: r for r in drift.request_drift(runs.rows, served.limit(0)).collect()}
    assert (none["z_do"]["served_n"], none["z_do"]["served_mean"], none["z_do"]["n_requests_outside"]) == (0, None, 0)
