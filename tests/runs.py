"""Building small run tables by hand for tests."""

from pyspark.sql import types as T

from runtrace.roles import COLUMN_TO_PROJECT

COLUMNS = list(COLUMN_TO_PROJECT)


def run_table(spark, runs: dict, times: dict | None = None):
    """A run table from `{exp_id: {column: [values...]}}`; absent columns are
    NULL, times default to 0, 1, 2, ... and row ids count up from 1."""
    fields = [T.StructField("row_id", T.LongType()), T.StructField("exp_id", T.StringType()),
              T.StructField("time_day", T.DoubleType())]
    fields += [T.StructField(c, T.DoubleType()) for c in COLUMNS]
    rows, rid = [], 1
    for exp, cols in runs.items():
        n = max(len(v) for v in cols.values())
        ts = (times or {}).get(exp, [float(i) for i in range(n)])
        for i in range(n):
            vals = [None if cols.get(c) is None else cols[c][i] for c in COLUMNS]
            rows.append((rid, exp, ts[i], *[None if v is None else float(v) for v in vals]))
            rid += 1
    return spark.createDataFrame(rows, T.StructType(fields))
