import json

import pytest

from runtrace.operators import evaluation as ev
from runtrace.roles import COLUMN_TO_PROJECT

EXPECTED = list(COLUMN_TO_PROJECT.values())


def _body(n=3, drop=(), extra=None, ts=None, **override):
    values = {v: ([1.0] if v.startswith("Z:") else [float(i) for i in range(n)]) for v in EXPECTED
              if v not in drop}
    values.update(extra or {})
    return json.dumps({"timestamps": ts if ts is not None else [float(i) for i in range(n)],
                       "values": values, **override})


# Request bodies below are made up for the test.
CASES = [
    (_body(), None),
    ("not json", "malformed"),
    ("[]", "malformed"),
    ('{"timestamps": [0, 1], "values": {"X:VCD": ["a", 2]}}', "malformed"),
    (_body(ts="[0, 1, 2]"), "malformed"),
    (_body(ts=[0, "1d", 2]), "malformed"),
    (json.dumps({"timestamps": [0], "values": '{"X:VCD": [1]}'}), "malformed"),
    (_body() + " more", "malformed"),
    (_body() + "," + _body(), "malformed"),
    (_body(ts=[0, "1", 2]), None),
    (_body(ts=[]), "empty_timestamps"),
    (_body(ts=[0, "NaN", 2]).replace('"NaN"', "NaN"), "timestamps_not_finite"),
    (_body(ts=[0, 2, 1]), "timestamps_not_increasing"),
    (_body(ts=[0, 1, 1]), "timestamps_not_increasing"),
    (_body(extra={"Q:Other": [1, 2, 3]}), "unknown_prefix"),
    (_body(extra={"X:VCD": [1, None, 3]}), "values_not_finite"),
    (_body(extra={"X:VCD": [1, 2]}), "wrong_length"),
    (_body(extra={"Z:DO": [1, 2]}), "wrong_length"),
    (_body(extra={"Z:DO": [1, 2, 3], "X:Extra": [1, 2, 3]}), None),
    (_body(drop=[v for v in EXPECTED if v.startswith("W:")]), "missing_role"),
    (_body(drop=["X:Lac"]), "missing_variable"),
    (_body(ts=["0", "1", "2.5"]), None),
]


def test_repeated_folds_partition_runs(spark):
    ids = spark.createDataFrame([(f"r{i}",) for i in range(12)], "exp_id string")
    a = ev.repeated_folds(ids, 5, 3, seed=7)
    sizes = a.groupBy("repeat", "fold").count().orderBy("repeat", "fold").collect()
    assert [x["count"] for x in sizes if x["repeat"] == 0] == [3, 3, 2, 2, 2]
    assert a.groupBy("exp_id", "repeat").count().filter("count > 1").count() == 0
    b = ev.repeated_folds(ids.repartition(5), 5, 3, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    c = ev.repeated_folds(ids, 5, 3, seed=8)
    assert sorted(a.collect()) != sorted(c.collect())
    per_rep = {r: sorted((x["exp_id"], x["fold"]) for x in a.collect() if x["repeat"] == r)
               for r in range(3)}
    assert per_rep[0] != per_rep[1]


def test_holdout_size(spark):
    ids = spark.createDataFrame([(f"r{i}",) for i in range(25)], "exp_id string")
    assert ev.holdout_split(ids, 0.2, 1).filter("is_validation").count() == 5
    assert ev.holdout_split(ids, 0.01, 1).filter("is_validation").count() == 1
    ids = spark.createDataFrame([(f"r{i}",) for i in range(10)], "exp_id string")
    assert ev.holdout_split(ids, 0.25, 1).filter("is_validation").count() == 2
