"""Jobs building model inputs, control paths and target views from the tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtrace.functions.ordering import POS, global_order_index
from runtrace.operators import paths, sequences
from runtrace.plans import sql_text
from runtrace.plans.tables import read_table, runs, titers
from runtrace.roles import DEFAULT_ROLES
from runtrace.session import materialize
from runtrace.sources.titers import valid_targets

KEY = DEFAULT_ROLES.key
RESAMPLE_STEP = 0.5
SPREAD_K = 6
GRID_POINTS = 100


def observed_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid titers (one row per id, finite, above 0) of runs present in run_obs."""
    raw_ids = read_table(spark, tables_dir, "run_obs").select(KEY).distinct()
    return valid_targets(titers(spark, tables_dir)).join(raw_ids, KEY, "left_semi")


def _model_ready(spark: SparkSession, tables_dir: str):
    """The cleaned runs, and the rows and targets of those that models can use, written out
    once with the columns that sequences are scaled from."""
    r = runs(spark, tables_dir)
    targets = valid_targets(titers(spark, tables_dir))
    k, statics = r.roles, [z for z in sequences.INITIAL_STATICS if z in r.columns]
    columns = [k.key, POS, k.time, *k.channels(r.columns), *statics]
    ids = materialize(r.by_part(lambda rows, _: sequences.model_ready(rows.select(columns), targets, k)[1]))
    rows = materialize(r.by_part(lambda rows, _: rows.select(columns).join(ids.select(k.key), k.key, "left_semi")))
    return r, rows, ids


def build_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested sequence row per run with its optional valid titer."""
    r = runs(spark, tables_dir)
    return sequences.build_sequences(r.rows, valid_targets(titers(spark, tables_dir)), r.roles)


def fit_standardizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaling statistics over model-ready runs."""
    r, rows, ids = _model_ready(spark, tables_dir)
    return sequences.fit_standardizer(rows, ids, r.roles)


def pad_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled, equal-length step arrays of every model-ready run."""
    r, rows, ids = _model_ready(spark, tables_dir)
    stats = sequences.fit_standardizer(rows, ids, r.roles)
    return sequences.pad_sequences(rows, ids, stats, r.roles)


def initial_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-state input vector of every model-ready run."""
    r, rows, ids = _model_ready(spark, tables_dir)
    stats = sequences.fit_standardizer(rows, ids, r.roles)
    return sequences.initial_inputs(rows, ids, stats, r.roles)


def target_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run with a valid titer: log scale and standardised log scale."""
    return sequences.target_scaling(valid_targets(titers(spark, tables_dir)))


def mixed_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Knots of every run's control path."""
    r = runs(spark, tables_dir)
    return r.by_part(lambda rows, chunk_rows: paths.mixed_path(rows, chunk_rows, r.roles))


def path_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increments between consecutive knots, flagged as jumps or flat."""
    r = runs(spark, tables_dir)
    return r.by_part(lambda rows, chunk_rows: paths.path_segments(rows, chunk_rows, r.roles))


def path_integral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running weighted sum of path increments with the default weights."""
    r = runs(spark, tables_dir)
    return r.by_part(lambda rows, chunk_rows: paths.path_integral(rows, chunk_rows, roles=r.roles))


def resample_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run on a half-day grid."""
    r = runs(spark, tables_dir)
    return r.by_part(lambda rows, chunk_rows: paths.resample_runs(rows, RESAMPLE_STEP, chunk_rows, r.roles))


def labelled_timecourses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long (row, channel, value) table labelled with the run's min-max scaled titer."""
    r = runs(spark, tables_dir)
    k = r.roles
    channels = k.channels(r.columns)
    targets = observed_targets(spark, tables_dir)
    bounds = targets.agg(F.min("y_titer").alias("_lo"), F.max("y_titer").alias("_hi"))
    scaled = targets.crossJoin(F.broadcast(bounds)).select(
        KEY, F.when(F.col("_hi") == F.col("_lo"), F.lit(0.5))
        .otherwise((F.col("y_titer") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
        .alias("scaled_target"))
    long = r.rows.select(k.row_id, KEY, k.time, F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(c).alias("value")) for c in channels]))
        .alias("v")).select(k.row_id, KEY, k.time, "v.channel", "v.value")
    return long.join(scaled, KEY, "left").select(k.row_id, KEY, k.time, "channel", "value",
                                                 "scaled_target")


def rank_spread_sample(spark: SparkSession, tables_dir: str, k: int = SPREAD_K) -> DataFrame:
    """`k` runs at evenly spread ranks of the titer ranking (all runs if at most k)."""
    if k < 2:
        raise ValueError("k must be at least 2")
    targets = valid_targets(titers(spark, tables_dir))
    ranked = global_order_index(targets, ["y_titer", KEY], index_col="rank")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    picks = (spark.range(k).crossJoin(F.broadcast(n))
             .select(F.col("id").cast("int").alias("j"), "_n",
                     F.bround(F.col("id") * (F.col("_n") - 1) / F.lit(k - 1), 0)
                     .cast("long").alias("rank")))
    chosen = ranked.join(F.broadcast(picks), "rank").filter(F.col("_n") > k)
    small = ranked.crossJoin(F.broadcast(n)).filter(F.col("_n") <= k).select(
        F.col("rank").cast("int").alias("j"), "rank", KEY, "y_titer")
    return chosen.select("j", "rank", KEY, "y_titer").unionByName(small)


def target_distribution(spark: SparkSession, tables_dir: str,
                        points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of the valid titers on an even grid from the
    smallest to the largest titer (bandwidth: sample std * n^-1/5), with the
    count, mean and median on every row."""
    targets = valid_targets(titers(spark, tables_dir))
    y = F.col("y_titer")
    summary = targets.agg(F.count(y).alias("n"), F.avg(y).alias("mean"),
                          F.median(y).alias("median"), F.min(y).alias("_lo"),
                          F.max(y).alias("_hi"), F.stddev_samp(y).alias("_sd"))
    summary = summary.withColumn("_h", F.col("_sd") * F.pow(F.col("n").cast("double"), -0.2))
    grid_k = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k")
    grid = summary.select("*", grid_k).withColumn(
        "grid", F.col("_lo") + F.col("k") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1))
    u = F.try_divide(F.col("grid") - y, F.col("_h"))
    kernel = F.try_divide(F.exp(-u * u / 2), F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    dens = (targets.crossJoin(F.broadcast(grid.select("k", "grid", "_h")))
            .groupBy("k").agg(F.avg(kernel).alias("_d")))
    ok = (F.col("n") >= 2) & (F.col("_h") > 0)
    return (grid.join(dens, "k", "left")
            .select(F.col("k").cast("int").alias("k"), "grid",
                    F.when(ok, F.col("_d")).alias("density"), "n", "mean", "median"))


# Plain SQL restating the jobs above, used by the tests.
_C = sql_text.CHANNELS
_READY = f"""ready AS (SELECT exp_id FROM clean GROUP BY exp_id
  HAVING sum({" + ".join(f"CAST({c} IS NULL AS INT)" for c in _C)}) = 0
  AND exp_id IN (SELECT exp_id FROM titer)),
rc AS (SELECT * FROM clean WHERE exp_id IN (SELECT exp_id FROM ready))"""
BUILD_SEQUENCES_SQL = f"""WITH {sql_text.clean_cte()}, {sql_text.valid_titer_cte()}
SELECT exp_id, list(time_day ORDER BY pos) AS times,
  [{", ".join(f"'{c}'" for c in _C)}] AS channels,
  list([{", ".join(_C)}] ORDER BY pos) AS "values",
  [{", ".join(f"arg_min({z}, pos)" for z in sql_text.STATICS)}] AS statics,
  any_value(titer.y_titer) AS target
FROM clean LEFT JOIN titer USING (exp_id) GROUP BY exp_id"""
_STAT_Q = ["time_day", *_C]
_STANDARDIZER = f"""{_READY},
firsts AS (SELECT exp_id, arg_min(z_stir, pos) AS z_stir, arg_min(z_do, pos) AS z_do
           FROM rc GROUP BY exp_id),
runs AS (SELECT f.*, ln(1 + t.y_titer) AS log_target FROM firsts f JOIN titer t USING (exp_id)),
stats AS ({" UNION ALL ".join(
    f"SELECT '{q}' AS quantity, count({q}) AS n, avg({q}) AS mean, stddev_pop({q}) + 1e-8 AS std "
    f"FROM rc" for q in _STAT_Q)} UNION ALL {" UNION ALL ".join(
    f"SELECT '{q}', count({q}), avg({q}), stddev_pop({q}) + 1e-8 FROM runs"
    for q in ("z_stir", "z_do", "log_target"))})"""
FIT_STANDARDIZER_SQL = f"""WITH {sql_text.clean_cte()}, {sql_text.valid_titer_cte()}, {_STANDARDIZER}
SELECT * FROM stats"""
TARGET_SCALING_SQL = f"""WITH {sql_text.valid_titer_cte()},
l AS (SELECT exp_id, y_titer, ln(1 + y_titer) AS log_target FROM titer)
SELECT exp_id, y_titer, log_target,
  (log_target - (SELECT avg(log_target) FROM l)) / ((SELECT stddev_pop(log_target) FROM l) + 1e-8)
    AS z
FROM l"""


def _scaled(q: str) -> str:
    return (f"({q} - (SELECT mean FROM stats WHERE quantity = '{q}')) / "
            f"(SELECT std FROM stats WHERE quantity = '{q}')")


_STEPS = f"""steps AS (SELECT exp_id, count(*) AS n_real,
  list([{", ".join(_scaled(q) for q in _STAT_Q)}] ORDER BY pos) AS r FROM rc GROUP BY exp_id)"""
PAD_SEQUENCES_SQL = f"""WITH {sql_text.clean_cte()}, {sql_text.valid_titer_cte()}, {_STANDARDIZER},
{_STEPS}
SELECT exp_id, CAST(n_real AS INTEGER) AS n_real,
  list_concat(r, [r[-1] FOR i IN range((SELECT max(n_real) FROM steps) - n_real)]) AS rows,
  {_scaled("log_target").replace("log_target - ", "ln(1 + y_titer) - ", 1)} AS y_scaled
FROM steps JOIN titer USING (exp_id)"""
INITIAL_INPUTS_SQL = f"""WITH {sql_text.clean_cte()}, {sql_text.valid_titer_cte()}, {_STANDARDIZER},
{_STEPS}
SELECT exp_id, list_concat([{_scaled("z_stir")}, {_scaled("z_do")}], r[1]) AS x0
FROM steps JOIN firsts USING (exp_id)"""
_W = ", ".join(sql_text.CONTROLS)
_X = ", ".join(sql_text.STATES)
_PREV = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in ["time_day", *_C])
_LAGGED = f"""lg AS (SELECT *, {_PREV} FROM clean WINDOW w AS (PARTITION BY exp_id ORDER BY pos))"""
MIXED_PATH_SQL = f"""WITH {sql_text.clean_cte()}, {_LAGGED}
SELECT exp_id, CAST(2 * pos AS INTEGER) AS s, time_day, {_W}, {_X} FROM lg
UNION ALL
SELECT exp_id, CAST(2 * pos - 1 AS INTEGER), time_day,
  {", ".join(f"p_{c}" for c in sql_text.CONTROLS)}, {_X} FROM lg WHERE pos >= 1"""


def _seg_sql(flow: bool) -> str:
    if flow:
        dt = "time_day - p_time_day"
        dw = [f"p_{c} - p_{c}" for c in sql_text.CONTROLS]
        dx = [f"{c} - p_{c}" for c in sql_text.STATES]
        s = "2 * pos - 1"
    else:
        dt = "time_day - time_day"
        dw = [f"{c} - p_{c}" for c in sql_text.CONTROLS]
        dx = [f"{c} - {c}" for c in sql_text.STATES]
        s = "2 * pos"
    jump = " OR ".join(f"coalesce(abs({d}) > 1e-9, false)" for d in dw)
    flat = " AND ".join(f"coalesce(({d}) = 0, false)" for d in [dt, *dw, *dx])
    cols = ", ".join(f"{d} AS d_{c}" for d, c in zip(dw + dx, sql_text.CONTROLS + sql_text.STATES))
    return (f"SELECT exp_id, CAST({s} AS INTEGER) AS s, {dt} AS dt, {cols}, ({jump}) AS "
            f"control_jump, ({flat}) AS flat FROM lg WHERE pos >= 1")


PATH_SEGMENTS_SQL = f"""WITH {sql_text.clean_cte()}, {_LAGGED}
{_seg_sql(True)} UNION ALL {_seg_sql(False)}"""


def _path_integral_sql() -> str:
    ws = [0.2] + [0.5] * len(sql_text.CONTROLS) + [0.3] * len(sql_text.STATES)
    segs = f"""segs AS ({_seg_sql(True)} UNION ALL {_seg_sql(False)}
      UNION ALL SELECT exp_id, 0, {", ".join(["0.0"] * (1 + len(_C)))}, false, false FROM clean
      WHERE pos = 0)"""
    inc = " + ".join(f"coalesce({d}, 0) * {w}" for d, w in
                     zip(["dt", *[f"d_{c}" for c in _C]], ws))
    return f"""WITH {sql_text.clean_cte()}, {_LAGGED}, {segs}
SELECT exp_id, s, sum({inc}) OVER (PARTITION BY exp_id ORDER BY s) AS h FROM segs"""


PATH_INTEGRAL_SQL = _path_integral_sql()


def _interp_sql(c: str) -> str:
    def near(fn: str, col: str, cond: str) -> str:
        return (f"(SELECT {fn}(r.{col}, r.pos) FROM clean r WHERE r.exp_id = g.exp_id "
                f"AND r.{c} IS NOT NULL AND r.time_day {cond} g.g)")
    bt, bx = near("arg_max", "time_day", "<="), near("arg_max", c, "<=")
    at, ax = near("arg_min", "time_day", ">"), near("arg_min", c, ">")
    return (f"CASE WHEN {bt} = g.g THEN {bx} WHEN {at} IS NOT NULL AND {bt} IS NOT NULL "
            f"THEN {bx} + (g.g - {bt}) * ({ax} - {bx}) / ({at} - {bt}) END AS {c}")


RESAMPLE_RUNS_SQL = f"""WITH {sql_text.clean_cte()},
span AS (SELECT exp_id, arg_min(time_day, pos) AS t0, max(time_day) AS t1 FROM clean
         GROUP BY exp_id),
g AS (SELECT exp_id, k, t0 + k * {RESAMPLE_STEP} AS g FROM span,
      unnest(range(0, CAST(floor((t1 - t0) / {RESAMPLE_STEP}) AS BIGINT) + 2)) AS u(k)
      WHERE t0 + k * {RESAMPLE_STEP} <= t1)
SELECT g.exp_id, CAST(g.k AS INTEGER) AS k, g.g AS time_day,
  {", ".join(f"(SELECT arg_max_null(r.{c}, r.pos) FROM clean r WHERE r.exp_id = g.exp_id AND "
             f"r.time_day <= g.g) AS {c}" for c in sql_text.CONTROLS)},
  {", ".join(_interp_sql(c) for c in sql_text.STATES)}
FROM g"""
LABELLED_TIMECOURSES_SQL = f"""WITH {sql_text.clean_cte()}, {sql_text.valid_titer_cte()},
obs AS (SELECT * FROM titer WHERE exp_id IN (SELECT exp_id FROM clean)),
b AS (SELECT min(y_titer) AS lo, max(y_titer) AS hi FROM obs),
sc AS (SELECT exp_id, CASE WHEN hi = lo THEN 0.5 ELSE (y_titer - lo) / (hi - lo) END
         AS scaled_target FROM obs, b)
{" UNION ALL ".join(f"SELECT row_id, exp_id, time_day, '{c}' AS channel, {c} AS value, "
                    f"scaled_target FROM clean LEFT JOIN sc USING (exp_id)" for c in _C)}"""
RANK_SPREAD_SAMPLE_SQL = f"""WITH {sql_text.valid_titer_cte()},
r AS (SELECT exp_id, y_titer, row_number() OVER (ORDER BY y_titer, exp_id) - 1 AS rank
      FROM titer),
n AS (SELECT count(*) AS n FROM r),
p AS (SELECT CAST(j AS INTEGER) AS j, CAST(round_even(j * (n - 1) / {SPREAD_K - 1}, 0) AS BIGINT)
        AS rank FROM n, range({SPREAD_K}) AS u(j) WHERE n > {SPREAD_K})
SELECT p.j, r.rank, r.exp_id, r.y_titer FROM p JOIN r USING (rank)
UNION ALL
SELECT CAST(rank AS INTEGER), rank, exp_id, y_titer FROM r, n WHERE n <= {SPREAD_K}"""
TARGET_DISTRIBUTION_SQL = f"""WITH {sql_text.valid_titer_cte()},
s AS (SELECT count(*) AS n, avg(y_titer) AS mean, median(y_titer) AS median, min(y_titer) AS lo,
        max(y_titer) AS hi, stddev_samp(y_titer) * pow(count(*), -0.2) AS h FROM titer),
g AS (SELECT CAST(k AS INTEGER) AS k, lo + k * (hi - lo) / {GRID_POINTS - 1} AS grid, h, n, mean,
        median FROM s, range({GRID_POINTS}) AS u(k))
SELECT k, grid,
  CASE WHEN n >= 2 AND h > 0 THEN (SELECT avg(exp(-((g.grid - t.y_titer) / g.h)
    * ((g.grid - t.y_titer) / g.h) / 2) / (g.h * sqrt(2 * pi()))) FROM titer t) END AS density,
  n, mean, median
FROM g"""
