"""Per-run signal statistics of the state channels, long and wide."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtrace.operators import signals as sig
from runtrace.plans import sql_text
from runtrace.plans.tables import runs
from runtrace.sources.run_table import CleanRuns

SUMMARY = ["mean", "variance", "std", "min", "max", "peak_to_peak", "median", "iqr", "rms",
           "abs_energy", "mean_abs_deviation"]
SHAPE = ["skewness", "kurtosis"]
DIFFERENCE = ["mean_diff", "mean_abs_diff", "signal_distance", "area", "slope", "centroid"]
TURNING = ["positive_turning", "negative_turning", "zero_crossings", "neighbourhood_peaks"]


def _states(r: CleanRuns) -> list[str]:
    return r.roles.states(r.columns)


def _long_stats(spark: SparkSession, tables_dir: str, stats: list[str]) -> DataFrame:
    r = runs(spark, tables_dir)
    ch = _states(r)
    wide = r.by_part(lambda rows, edge_chunk_rows: sig.signal_table(
        rows, ch, stats, r.chunk_rows, edge_chunk_rows is not None))
    return sig.stack_channels(wide, ch, stats)


def signal_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and state channel: mean, population variance and std, extremes,
    median, interquartile range, RMS, energy and mean absolute deviation."""
    return _long_stats(spark, tables_dir, SUMMARY)


def signal_shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and state channel: population skewness and excess kurtosis."""
    return _long_stats(spark, tables_dir, SHAPE)


def signal_difference_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and state channel: statistics of the steps between samples."""
    return _long_stats(spark, tables_dir, DIFFERENCE)


def signal_turning_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and state channel: turning points, sign changes, neighbourhood peaks."""
    return _long_stats(spark, tables_dir, TURNING)


def signal_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and state channel: normalised Shannon entropy of the exact values."""
    r = runs(spark, tables_dir)
    return sig.signal_entropy_long(r.rows, _states(r))


def signal_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and state channel: first lag whose autocorrelation is below 1/e."""
    r = runs(spark, tables_dir)
    return sig.autocorrelation_long(r.rows, _states(r), r.chunk_rows)


def feature_column(channel: str, name: str) -> str:
    return f"tsfel_{channel}_{name}"


def signal_feature_table(r: CleanRuns, channels: Sequence[str] | None = None) -> DataFrame:
    """One row per run with the 25 statistics of every state channel, columns
    `tsfel_{channel}_{Name}`, channel by channel in file order."""
    channels = list(channels or _states(r))
    return r.by_part(lambda rows, edge_chunk_rows: part_signal_features(
        rows, channels, r.chunk_rows, edge_chunk_rows is not None, r.roles.key))


def part_signal_features(rows: DataFrame, channels: Sequence[str], chunk_rows: int, long_runs: bool,
                         key: str) -> DataFrame:
    """`signal_feature_table` of one part of the cleaned runs."""
    plain = [s for s in sig.SHORT_NAMES.values() if s not in ("entropy", "first_lag")]
    wide = sig.signal_table(rows, channels, plain, chunk_rows, long_runs)
    ent = sig.signal_entropy_long(rows, channels)
    lag = sig.autocorrelation_long(rows, channels, chunk_rows)
    extra = (ent.join(lag.drop("n"), [key, "channel"], "full")
             .groupBy(key).agg(*[F.max(F.when(F.col("channel") == c, F.col(s))).alias(f"{s}__{c}")
                                 for c in channels for s in ("entropy", "first_lag")]))
    both = wide.join(extra, key, "left")
    cols = [F.col(key)]
    for c in channels:
        for name in sig.FEATURE_NAMES:
            cols.append(F.col(f"{sig.SHORT_NAMES[name]}__{c}").alias(feature_column(c, name)))
    return both.select(*cols)


def signal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 25 signal statistics for every run and state channel, in one wide table."""
    return signal_feature_table(runs(spark, tables_dir, persist=True))


def apply_reducers(r: CleanRuns, channel: str,
                   reducers: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Apply named reducers to each run's ordered channel, one column per reducer.

    A reducer maps the run's value array (in sample order, NULLs kept) to one
    value, written with built-in array functions, e.g.
    `lambda a: F.array_max(a) - F.element_at(a, 1)`.  The array is built per
    run, so reducers suit runs up to the array bound; statistics of longer runs
    belong in `signal_table`.
    """
    key = r.roles.key
    arr = F.transform(F.array_sort(F.collect_list(F.struct(F.col(sig.POS), F.col(channel)))),
                      lambda s: s[channel])
    per = r.rows.groupBy(key).agg(arr.alias("_a"))
    return per.select(key, *[fn(F.col("_a")).alias(name) for name, fn in reducers.items()])


# Reducers used by the `custom_signal_feature` job: the rise from the first
# to the largest value, and the share of steps that go up.
def _rise(a: Column) -> Column:
    return F.array_max(a) - F.element_at(a, 1)


def _up_share(a: Column) -> Column:
    steps = F.sequence(F.lit(1), F.greatest(F.size(a) - 1, F.lit(1)))
    ups = F.size(F.filter(steps, lambda i: F.get(a, i) > F.get(a, i - 1)))
    return F.when(F.size(a) >= 2, F.try_divide(ups.cast("double"), F.size(a) - 1))


EXAMPLE_REDUCERS = {"x_vcd_rise": _rise, "x_vcd_up_share": _up_share}


def custom_signal_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named user reducers applied to each run's ordered viable-cell-density signal."""
    return apply_reducers(runs(spark, tables_dir), "x_vcd", EXAMPLE_REDUCERS)


# Plain SQL restating the jobs above, used by the tests.
def _long_cte() -> str:
    parts = [f"SELECT exp_id, pos, n, '{c}' AS channel, {c} AS x FROM cn"
             for c in sql_text.STATES]
    return (f"{sql_text.clean_cte()},\n"
            "cn AS (SELECT *, count(*) OVER (PARTITION BY exp_id) AS n FROM clean),\n"
            "long AS (" + " UNION ALL ".join(parts) + "),\n"
            "lx AS (SELECT *, avg(x) OVER (PARTITION BY exp_id, channel) AS m,\n"
            "  lag(x) OVER (PARTITION BY exp_id, channel ORDER BY pos) AS p,\n"
            "  lead(x) OVER (PARTITION BY exp_id, channel ORDER BY pos) AS q,\n"
            "  max(x) OVER (PARTITION BY exp_id, channel ORDER BY pos ROWS BETWEEN 10 PRECEDING"
            " AND 1 PRECEDING) AS lmax,\n"
            "  max(x) OVER (PARTITION BY exp_id, channel ORDER BY pos ROWS BETWEEN 1 FOLLOWING"
            " AND 10 FOLLOWING) AS rmax FROM long)")


def _ok(expr: str) -> str:
    return f"CASE WHEN count(x) = max(n) THEN {expr} END"


SIGNAL_SUMMARY_STATS_SQL = f"""WITH {_long_cte()}
SELECT exp_id, channel, CAST(max(n) AS BIGINT) AS n, {_ok('avg(x)')} AS mean,
  {_ok('var_pop(x)')} AS variance, {_ok('stddev_pop(x)')} AS std, {_ok('min(x)')} AS min,
  {_ok('max(x)')} AS max, {_ok('max(x) - min(x)')} AS peak_to_peak,
  {_ok('quantile_cont(x, 0.5)')} AS median,
  {_ok('quantile_cont(x, 0.75) - quantile_cont(x, 0.25)')} AS iqr,
  {_ok('sqrt(avg(x * x))')} AS rms, {_ok('sum(x * x)')} AS abs_energy,
  {_ok('avg(abs(x - m))')} AS mean_abs_deviation
FROM lx GROUP BY exp_id, channel"""
SIGNAL_SHAPE_STATS_SQL = f"""WITH {_long_cte()}
SELECT exp_id, channel, CAST(max(n) AS BIGINT) AS n,
  {_ok('CASE WHEN max(x) > min(x) THEN avg(pow(x - m, 3)) / pow(avg(pow(x - m, 2)), 1.5) END')}
    AS skewness,
  {_ok('CASE WHEN max(x) > min(x) THEN avg(pow(x - m, 4)) / pow(avg(pow(x - m, 2)), 2) - 3 END')}
    AS kurtosis
FROM lx GROUP BY exp_id, channel"""
SIGNAL_DIFFERENCE_STATS_SQL = f"""WITH {_long_cte()}
SELECT exp_id, channel, CAST(max(n) AS BIGINT) AS n, {_ok('avg(x - p)')} AS mean_diff,
  {_ok('avg(abs(x - p))')} AS mean_abs_diff,
  {_ok('coalesce(sum(sqrt(1 + (x - p) * (x - p))), 0)')} AS signal_distance,
  {_ok('coalesce(sum(abs(x + p) / 2), 0)')} AS area, {_ok('regr_slope(x, pos)')} AS slope,
  {_ok('coalesce(sum(pos * x * x) / nullif(sum(x * x), 0), 0)')} AS centroid
FROM lx GROUP BY exp_id, channel"""
SIGNAL_TURNING_STATS_SQL = f"""WITH {_long_cte()}
SELECT exp_id, channel, CAST(max(n) AS BIGINT) AS n,
  {_ok('CAST(count(*) FILTER (WHERE x > p AND x > q) AS DOUBLE)')} AS positive_turning,
  {_ok('CAST(count(*) FILTER (WHERE x < p AND x < q) AS DOUBLE)')} AS negative_turning,
  {_ok('CAST(count(*) FILTER (WHERE sign(x) <> sign(p)) AS DOUBLE)')} AS zero_crossings,
  {_ok('CAST(count(*) FILTER (WHERE pos >= 10 AND pos < n - 10 AND x > lmax AND x > rmax) '
       'AS DOUBLE)')} AS neighbourhood_peaks
FROM lx GROUP BY exp_id, channel"""
SIGNAL_ENTROPY_SQL = f"""WITH {_long_cte()},
cnt AS (SELECT exp_id, channel, x, count(*) AS c, max(n) AS n FROM long GROUP BY exp_id, channel, x)
SELECT exp_id, channel, CAST(max(n) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE x IS NULL) > 0 THEN NULL WHEN max(n) <= 2 THEN 0.0
       ELSE -sum(c / n * log2(c / n)) / log2(max(n)) END AS entropy
FROM cnt GROUP BY exp_id, channel"""
SIGNAL_AUTOCORRELATION_SQL = f"""WITH {_long_cte()},
st AS (SELECT exp_id, channel, max(n) AS n, count(x) AS nn, avg(x) AS m, var_pop(x) AS v,
         min(x) AS lo, max(x) AS hi FROM long GROUP BY exp_id, channel),
lags AS (SELECT exp_id, channel, unnest(range(1, n // 3 + 1)) AS k FROM st
         WHERE nn = n AND hi > lo AND n // 3 >= 1),
r AS (SELECT l.exp_id, l.channel, l.k,
        sum((a.x - st.m) * (b.x - st.m)) / (st.n - l.k) / st.v AS r
      FROM lags l JOIN st USING (exp_id, channel)
      JOIN long a ON a.exp_id = l.exp_id AND a.channel = l.channel
      JOIN long b ON b.exp_id = l.exp_id AND b.channel = l.channel AND b.pos = a.pos + l.k
      GROUP BY l.exp_id, l.channel, l.k, st.n, st.v),
f AS (SELECT exp_id, channel, min(k) AS k FROM r WHERE r < exp(-1) GROUP BY exp_id, channel)
SELECT st.exp_id, st.channel, CAST(st.n AS BIGINT) AS n,
  CASE WHEN st.nn < st.n THEN NULL WHEN st.hi = st.lo THEN 1.0 ELSE CAST(f.k AS DOUBLE) END
    AS first_lag
FROM st LEFT JOIN f USING (exp_id, channel)"""
