"""Per-run statistics of each state channel, read as an ordered signal.

A run's signal for a channel is its values in sample order at positions
`i = 0..n-1` (real time is ignored).  When any value of the channel is NULL,
every statistic of that run and channel is NULL; only `n` is reported.

Everything is computed on the wide run table in one window pass over
`(run, chunk)` ordered by position, followed by one grouped aggregation per
run, so the common case costs a single exchange on the run id.  Runs longer
than one chunk get the values across their chunk edges (neighbours, the run
mean) from tables bounded by `total_rows / chunk_rows` rows, which are
broadcast.  Three statistics need more than one pass:

* median and interquartile range: `percentile` for runs of one chunk; longer
  runs rank their values through the range-partitioned numbering of
  `order_within_groups` and read the order statistics from the ranks;
* entropy: counts of (run, channel, value), then a sum per run and channel;
* autocorrelation: in-array for runs up to 256 samples, evaluating lags in
  order and stopping at the first one found; up to `array_rows` samples by an
  FFT in `mapInPandas`; longer runs are cut into blocks, which are spread over
  all tasks and correlated pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtrace.functions.ordering import (CHUNK, GROUP_N, POS, chunk_tails, chunk_window,
                                         order_within_groups)
from runtrace.roles import DEFAULT_ROLES, RunRoles
from runtrace.session import materialize, python_partitions

# Names of the 25 signal statistics, as used in feature column names
# `tsfel_{channel}_{Name}`: the statistical group, then the temporal group.
STATISTICAL_NAMES = (
    "Absolute energy", "Entropy", "Interquartile range", "Kurtosis", "Max", "Mean",
    "Mean absolute deviation", "Median", "Min", "Peak to peak distance",
    "Root mean square", "Skewness", "Standard deviation", "Variance",
)
TEMPORAL_NAMES = (
    "Area under the curve", "Autocorrelation", "Centroid", "Mean diff",
    "Mean absolute diff", "Slope", "Positive turning points", "Negative turning points",
    "Zero crossing rate", "Signal distance", "Neighbourhood peaks",
)
FEATURE_NAMES = STATISTICAL_NAMES + TEMPORAL_NAMES

# Short statistic names used by the long-form reports, keyed by feature name.
SHORT_NAMES = {
    "Absolute energy": "abs_energy", "Entropy": "entropy", "Interquartile range": "iqr",
    "Kurtosis": "kurtosis", "Max": "max", "Mean": "mean",
    "Mean absolute deviation": "mean_abs_deviation", "Median": "median", "Min": "min",
    "Peak to peak distance": "peak_to_peak", "Root mean square": "rms",
    "Skewness": "skewness", "Standard deviation": "std", "Variance": "variance",
    "Area under the curve": "area", "Autocorrelation": "first_lag", "Centroid": "centroid",
    "Mean diff": "mean_diff", "Mean absolute diff": "mean_abs_diff", "Slope": "slope",
    "Positive turning points": "positive_turning",
    "Negative turning points": "negative_turning", "Zero crossing rate": "zero_crossings",
    "Signal distance": "signal_distance", "Neighbourhood peaks": "neighbourhood_peaks",
}

PEAK_WIDTH = 10
DEFAULT_ARRAY_ROWS = 1 << 16
LAG_BLOCK = 1 << 18  # samples of a long run that one transform takes
INV_E = math.exp(-1.0)

_UNB_PRE, _UNB_FOL = Window.unboundedPreceding, Window.unboundedFollowing

# Statistics computed by each pass; callers ask only for what they report.
_NEIGHBOUR_STATS = {"mean_diff", "mean_abs_diff", "signal_distance", "area",
                    "positive_turning", "negative_turning", "zero_crossings"}
_PEAK_STATS = {"neighbourhood_peaks"}
_QUANTILE_STATS = {"median", "iqr"}
_MEAN_STATS = {"mean_abs_deviation"}


def _v(ch: str, what: str) -> str:
    return f"_{what}__{ch}"


def _with_neighbours(rows: DataFrame, channels: Sequence[str], key: str, chunk_rows: int,
                     long_runs: bool, peaks: bool) -> DataFrame:
    """Add the previous and next value and, with `peaks`, the largest of the
    10 values on each side, crossing chunk edges through `chunk_tails`."""
    w = chunk_window([key])
    width = PEAK_WIDTH if peaks else 1
    if long_runs:
        tails = chunk_tails(rows, [key], {c: F.col(c) for c in channels}, width, chunk_rows)
        rows = rows.join(F.broadcast(tails), [key, CHUNK], "left")
    local = F.col(POS) - F.col(CHUNK) * F.lit(chunk_rows)
    chunk_len = F.least(F.lit(chunk_rows), F.col(GROUP_N) - F.col(CHUNK) * F.lit(chunk_rows))
    cols = []
    for c in channels:
        prev, nxt = F.lag(c).over(w), F.lead(c).over(w)
        if long_runs:
            prev = F.when(local == 0, F.element_at(F.col(f"{c}__prev_tail"), -1)).otherwise(prev)
            nxt = F.when(local == chunk_len - 1,
                         F.element_at(F.col(f"{c}__next_head"), 1)).otherwise(nxt)
        cols += [prev.alias(_v(c, "p")), nxt.alias(_v(c, "q"))]
        if peaks:
            left = F.max(c).over(w.rowsBetween(-PEAK_WIDTH, -1))
            right = F.max(c).over(w.rowsBetween(1, PEAK_WIDTH))
            if long_runs:
                lt = F.col(f"{c}__prev_tail")
                nh = F.col(f"{c}__next_head")
                left = F.greatest(left, F.when(
                    local < PEAK_WIDTH,
                    F.array_max(F.slice(lt, local.cast("int") + 1,
                                        (F.lit(PEAK_WIDTH) - local).cast("int")))))
                over = local + PEAK_WIDTH + 1 - chunk_len
                right = F.greatest(right, F.when(
                    over >= 1, F.array_max(F.slice(nh, 1, over.cast("int")))))
            cols += [left.alias(_v(c, "lmax")), right.alias(_v(c, "rmax"))]
    keep = [c for c in rows.columns if "__prev_tail" not in c and "__next_head" not in c]
    return rows.select(*keep, *cols)


def _with_run_mean(rows: DataFrame, channels: Sequence[str], key: str, chunk_rows: int,
                   long_runs: bool) -> DataFrame:
    """Add the run mean of each channel: a window mean within one-chunk runs,
    a broadcast per-run mean for the (boundedly many) multi-chunk runs."""
    whole = Window.partitionBy(key, CHUNK)
    cols = [F.avg(c).over(whole).alias(_v(c, "m")) for c in channels]
    if not long_runs:
        return rows.select("*", *cols)
    big = (rows.filter(F.col(GROUP_N) > chunk_rows).groupBy(key)
           .agg(*[F.avg(c).alias(_v(c, "bm")) for c in channels]))
    out = rows.join(F.broadcast(big), key, "left").select(
        *rows.columns,
        *[F.coalesce(F.col(_v(c, "bm")), F.avg(c).over(whole)).alias(_v(c, "m"))
          for c in channels])
    return out


def _aggregates(c: str, stats: set[str], chunk_rows: int) -> list[Column]:
    """Aggregates for channel `c` over rows carrying the neighbour columns."""
    x = F.col(c)
    i = F.col(POS).cast("double")
    out: list[Column] = [F.count(x).alias(_v(c, "nn"))]
    p, q = F.col(_v(c, "p")), F.col(_v(c, "q"))
    d = x - p
    if "mean" in stats:
        out.append(F.avg(x).alias(_v(c, "mean")))
    if "variance" in stats:
        out.append(F.var_pop(x).alias(_v(c, "variance")))
    if "std" in stats:
        out.append(F.stddev_pop(x).alias(_v(c, "std")))
    if stats & {"min", "peak_to_peak", "skewness", "kurtosis", "first_lag"}:
        out.append(F.min(x).alias(_v(c, "min")))
    if stats & {"max", "peak_to_peak", "skewness", "kurtosis", "first_lag"}:
        out.append(F.max(x).alias(_v(c, "max")))
    if "rms" in stats:
        out.append(F.sqrt(F.avg(x * x)).alias(_v(c, "rms")))
    if "abs_energy" in stats:
        out.append(F.sum(x * x).alias(_v(c, "abs_energy")))
    if "mean_abs_deviation" in stats:
        out.append(F.avg(F.abs(x - F.col(_v(c, "m")))).alias(_v(c, "mean_abs_deviation")))
    if "skewness" in stats:
        out.append(F.skewness(x).alias(_v(c, "skewness")))
    if "kurtosis" in stats:
        out.append(F.kurtosis(x).alias(_v(c, "kurtosis")))
    if stats & _QUANTILE_STATS:
        small = F.when(F.col(GROUP_N) <= chunk_rows, x)
        out.append(F.percentile(small, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
                   .alias(_v(c, "quant")))
    if "mean_diff" in stats:
        out.append(F.avg(d).alias(_v(c, "mean_diff")))
    if "mean_abs_diff" in stats:
        out.append(F.avg(F.abs(d)).alias(_v(c, "mean_abs_diff")))
    if "signal_distance" in stats:
        out.append(F.coalesce(F.sum(F.sqrt(1 + d * d)), F.lit(0.0))
                   .alias(_v(c, "signal_distance")))
    if "area" in stats:
        out.append(F.coalesce(F.sum(F.abs(x + p) / 2), F.lit(0.0)).alias(_v(c, "area")))
    if "slope" in stats:
        out.append(F.regr_slope(x, i).alias(_v(c, "slope")))
    if "centroid" in stats:
        out.append(F.coalesce(F.try_divide(F.sum(i * x * x), F.sum(x * x)), F.lit(0.0))
                   .alias(_v(c, "centroid")))
    if "positive_turning" in stats:
        out.append(F.count_if((x > p) & (x > q)).cast("double").alias(_v(c, "positive_turning")))
    if "negative_turning" in stats:
        out.append(F.count_if((x < p) & (x < q)).cast("double").alias(_v(c, "negative_turning")))
    if "zero_crossings" in stats:
        out.append(F.count_if(F.signum(x) != F.signum(p)).cast("double")
                   .alias(_v(c, "zero_crossings")))
    if "neighbourhood_peaks" in stats:
        n = F.col(GROUP_N)
        inner = (F.col(POS) >= PEAK_WIDTH) & (F.col(POS) < n - PEAK_WIDTH)
        peak = inner & (x > F.col(_v(c, "lmax"))) & (x > F.col(_v(c, "rmax")))
        out.append(F.count_if(peak).cast("double").alias(_v(c, "neighbourhood_peaks")))
    return out


def _finish(c: str, stats: set[str]) -> dict[str, Column]:
    """Final per-channel columns; every statistic is NULL when a value is NULL."""
    complete = F.col(_v(c, "nn")) == F.col(GROUP_N)
    constant = F.col(_v(c, "max")) == F.col(_v(c, "min"))
    out: dict[str, Column] = {}
    for s in stats:
        if s in ("median", "iqr", "entropy", "first_lag"):
            continue
        if s == "peak_to_peak":
            e = F.col(_v(c, "max")) - F.col(_v(c, "min"))
        elif s in ("skewness", "kurtosis"):
            e = F.when(~constant, F.col(_v(c, s)))
        else:
            e = F.col(_v(c, s))
        out[s] = F.when(complete, e)
    if "median" in stats:
        out["median"] = F.when(complete, F.col(_v(c, "quant"))[1])
    if "iqr" in stats:
        out["iqr"] = F.when(complete, F.col(_v(c, "quant"))[2] - F.col(_v(c, "quant"))[0])
    return out


def _long_quantiles(rows: DataFrame, channels: Sequence[str], key: str,
                    chunk_rows: int) -> DataFrame:
    """Median and quartiles of the multi-chunk runs, from value ranks."""
    big = rows.filter(F.col(GROUP_N) > chunk_rows)
    long = big.select(key, POS, F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(c).alias("x")) for c in channels])).alias("s")
    ).select(key, POS, "s.channel", "s.x").filter(F.col("x").isNotNull())
    ranked, _ = order_within_groups(long, [key, "channel"], ["x", POS], chunk_rows=chunk_rows,
                                    pos_col="_rank", n_col="_m", chunk_col=None)
    aggs = []
    for label, q in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
        h = F.lit(q) * (F.col("_m") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [F.max(F.when(F.col("_rank") == lo, F.col("x"))).alias(f"{label}_lo"),
                 F.max(F.when(F.col("_rank") == hi, F.col("x"))).alias(f"{label}_hi"),
                 F.max(h - lo).alias(f"{label}_f")]
    per = ranked.groupBy(key, "channel").agg(*aggs)
    qs = [F.col(f"{lb}_lo") + F.col(f"{lb}_f") * (F.col(f"{lb}_hi") - F.col(f"{lb}_lo"))
          for lb in ("q1", "q2", "q3")]
    return per.select(key, "channel", F.array(*qs).alias("_bigquant"))


def signal_entropy_long(rows: DataFrame, channels: Sequence[str],
                        roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Per run and channel: `entropy`, the Shannon entropy of exact-value
    frequencies over log2(n), 0 when n <= 2; NULL when a value is NULL.

    Counting by (run, channel, value) is a partial aggregation, so a run of any
    length spreads over all tasks.
    """
    key = roles.key
    long = rows.select(key, GROUP_N, F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(c).alias("x")) for c in channels])).alias("s")
    ).select(key, GROUP_N, "s.channel", "s.x")
    counts = long.groupBy(key, "channel", "x").agg(F.count(F.lit(1)).alias("_c"),
                                                   F.max(GROUP_N).alias("_n"))
    n = F.col("_n").cast("double")
    p = F.col("_c") / n
    per = counts.groupBy(key, "channel").agg(
        F.max("_n").alias("n"), F.count_if(F.col("x").isNull()).alias("_nulls"),
        F.sum(-p * F.log2(p)).alias("_h"))
    ent = (F.when(F.col("_nulls") > 0, F.lit(None).cast("double"))
           .when(F.col("n") <= 2, F.lit(0.0))
           .otherwise(F.col("_h") / F.log2(F.col("n").cast("double"))))
    return per.select(key, "channel", F.col("n").cast("long").alias("n"), ent.alias("entropy"))


def _first_lag_expr(pts: str) -> Column:
    """First lag in 1..floor(n/3) whose autocorrelation is below 1/e, on a
    complete array of (position, value) structs in order; lags are tried in
    order and the inner sum is evaluated only until one is found."""
    return F.expr(f"""
      CASE WHEN size({pts}) div 3 < 1 THEN NULL ELSE
        aggregate(sequence(1, size({pts}) div 3), CAST(NULL AS BIGINT), (found, k) ->
          CASE WHEN found IS NOT NULL THEN found
               WHEN aggregate(sequence(0, size({pts}) - k - 1), 0D,
                              (s, i) -> s + ({pts}[i].x - _m) * ({pts}[i + k].x - _m))
                    / (size({pts}) - k) / _var < {INV_E!r} THEN k END)
      END""")


EXPRESSION_ROWS = 256
_LAG_SCHEMA = "_key string, channel string, n long, first_lag double"


def first_lag_fft(a: np.ndarray) -> float | None:
    """First lag in 1..n//3 with autocorrelation below 1/e, from an FFT of the
    centred signal; lags within 1e-9 of the threshold are re-checked with
    exact sums."""
    n = len(a)
    if n // 3 < 1:
        return None
    d = a - a.mean()
    v = float(np.mean(d * d))
    size = 1 << int(np.ceil(np.log2(2 * n)))
    f = np.fft.rfft(d, size)
    raw = np.fft.irfft(f * np.conj(f), size)[:n]
    ks = np.arange(1, n // 3 + 1)
    r = raw[ks] / (n - ks) / v
    for k, rk in zip(ks, r):
        if abs(rk - INV_E) <= 1e-9:
            rk = float(np.dot(d[:n - k], d[k:])) / (n - k) / v
        if rk < INV_E:
            return float(k)
    return None


def _fft_lag_batches(batches):
    for pdf in batches:
        lags = [b if b is not None and not pd.isna(b) else
                (None if a is None else first_lag_fft(np.asarray(a, dtype=float)))
                for a, b in zip(pdf["_a"], pdf["_base"])]
        yield pd.DataFrame({"_key": pdf["_key"], "channel": pdf["channel"], "n": pdf["n"],
                            "first_lag": lags})


def autocorrelation_long(rows: DataFrame, channels: Sequence[str], chunk_rows: int,
                         roles: RunRoles = DEFAULT_ROLES,
                         array_rows: int = DEFAULT_ARRAY_ROWS, block: int = LAG_BLOCK) -> DataFrame:
    """Per run and channel: `first_lag` (double), the smallest lag k in
    1..floor(n/3) where sum_i d_i d_(i+k) / (n-k) / variance < 1/e with
    d = x - mean; 1 for a constant signal; NULL if none or a value is NULL."""
    key = roles.key
    # Runs are gathered with all channels side by side, so that each row moves once.
    wide = rows.filter(F.col(GROUP_N) <= array_rows).groupBy(key).agg(
        F.max(GROUP_N).alias("n"),
        F.array_sort(F.collect_list(F.struct(POS, *channels))).alias("_all"),
        *[e.alias(_v(c, s)) for c in channels for s, e in _lag_stats(c).items()])
    arrays = wide.select(key, "n", F.explode(F.array(*[F.struct(
        F.lit(c).alias("channel"), *[F.col(_v(c, s)).alias(s) for s in _lag_stats(c)],
        F.arrays_zip(F.col("_all")[POS].alias(POS), F.col("_all")[c].alias("x")).alias("_pts"))
        for c in channels])).alias("_s")).select(key, "n", "_s.*")
    base = (F.when(F.col("_nn") < F.col("n"), F.lit(None).cast("double"))
            .when(F.col("_max") == F.col("_min"), F.lit(1.0)))
    arrays = arrays.withColumn("_a", F.transform("_pts", lambda s: s["x"]))
    short = arrays.filter(F.col("n") <= EXPRESSION_ROWS).select(
        key, "channel", F.col("n").cast("long").alias("n"),
        F.coalesce(base, F.when(F.col("_nn") == F.col("n"),
                                _first_lag_expr("_pts").cast("double"))).alias("first_lag"))
    mid = arrays.filter(F.col("n") > EXPRESSION_ROWS).select(
        F.col(key).alias("_key"), "channel", F.col("n").cast("long").alias("n"),
        base.alias("_base"), F.when((F.col("_nn") == F.col("n")) & base.isNull(), F.col("_a"))
        .alias("_a"))
    mid = (mid.repartition(python_partitions(rows.sparkSession), "_key")
           .mapInPandas(_fft_lag_batches, _LAG_SCHEMA).withColumnRenamed("_key", key))
    small = short.unionByName(mid)
    big = materialize(rows.filter(F.col(GROUP_N) > array_rows).select(key, POS, GROUP_N, *channels))
    if big.isEmpty():
        return small
    long = big.select(key, POS, GROUP_N, F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(c).alias("x")) for c in channels])).alias("s")
    ).select(key, POS, GROUP_N, "s.channel", "s.x")
    stats = long.groupBy(key, "channel").agg(
        F.max(GROUP_N).alias("n"), *[e.alias(s) for s, e in _lag_stats("x").items()])
    return small.unionByName(_long_run_lags(long, stats, key, block))


def _lag_stats(c: str) -> dict[str, Column]:
    return {"_nn": F.count(c), "_m": F.avg(c), "_var": F.var_pop(c), "_min": F.min(c), "_max": F.max(c)}


def _long_run_lags(long: DataFrame, stats: DataFrame, key: str, block: int = LAG_BLOCK) -> DataFrame:
    """First lags of long runs, cut into blocks of `block` samples.

    Each round tries the next `block` lags: every block meets the one or two blocks that
    lie that far ahead, an FFT sums the products for all these lags at once, and the sums
    of a run's blocks are added.  Runs leave at the first lag found, so a run costs its
    length times the rounds, not times the lags.
    """
    stats = materialize(stats)
    done = stats.filter((F.col("_nn") < F.col("n")) | (F.col("_max") == F.col("_min"))
                        | (F.floor(F.col("n") / 3) < 1))
    result = done.select(key, "channel", F.col("n").cast("long").alias("n"),
                         F.when((F.col("_nn") == F.col("n")) & (F.col("_max") == F.col("_min")),
                                F.lit(1.0)).alias("first_lag"))
    todo = stats.join(done.select(key, "channel"), [key, "channel"], "left_anti")
    point = F.struct(POS, (F.col("x") - F.col("_m")).alias("d"))
    blocks = materialize(
        long.join(todo.select(key, "channel", "_m"), [key, "channel"])
        .groupBy(key, "channel", F.floor(F.col(POS) / block).alias("at"))
        .agg(F.array_sort(F.collect_list(point)).alias("_p"))
        .select(key, "channel", "at", F.transform("_p", lambda p: p["d"]).alias("d")))
    parts = python_partitions(long.sparkSession)
    ahead = 0
    while not todo.isEmpty():
        own = blocks.join(todo.select(key, "channel"), [key, "channel"], "left_semi")
        near = own.select(key, "channel", (F.col("at") - ahead).alias("at"), F.col("d").alias("near"))
        far = own.select(key, "channel", (F.col("at") - ahead - 1).alias("at"), F.col("d").alias("far"))
        met = (own.join(near.hint("merge"), [key, "channel", "at"])
               .join(far.hint("merge"), [key, "channel", "at"], "left")
               .select(F.col(key).alias("_key"), "channel", "at", "d", "near", "far"))
        # A few blocks in a row go to one task, which adds up their sums.
        sums = (met.repartition(parts, "_key", "channel", F.floor(F.col("at") / 8)).mapInPandas(_block_products(block), _PRODUCT_SCHEMA)
                .groupBy(F.col("_key").alias(key), "channel", (F.col("shift") + ahead * block).alias("k"))
                .agg(F.sum("s").alias("_s")))
        r = (sums.join(todo.select(key, "channel", "n", "_var"), [key, "channel"])
             .filter((F.col("k") >= 1) & (F.col("k") <= F.floor(F.col("n") / 3)))
             .filter(F.col("_s") / (F.col("n") - F.col("k")) / F.col("_var") < INV_E))
        found = materialize(r.groupBy(key, "channel").agg(F.min("k").alias("_k")))
        tried = todo.join(found, [key, "channel"], "left")
        over = F.col("_k").isNotNull() | (F.floor(F.col("n") / 3) < (ahead + 1) * block)
        result = result.unionByName(tried.filter(over).select(
            key, "channel", F.col("n").cast("long").alias("n"),
            F.col("_k").cast("double").alias("first_lag")))
        todo = materialize(tried.filter(~over).drop("_k"))
        ahead += 1
    return result


_PRODUCT_SCHEMA = "_key string, channel string, shift long, s double"


def _block_products(block: int, held: int = 1 << 22):
    """Sums over i of d[i] * later[i + shift], where `later` is the near block and the far
    one behind it, for every shift below `block`; added up per run before they leave.
    At most about `held` sums are kept."""
    def flush(totals):
        for (key, channel), s in totals.items():
            yield pd.DataFrame({"_key": key, "channel": channel, "shift": np.arange(len(s)), "s": s})

    def run(batches):
        totals: dict[tuple[str, str], np.ndarray] = {}
        for pdf in batches:
            for key, channel, _, d, near, far in pdf.itertuples(index=False, name=None):
                later = near if far is None else np.concatenate((near, far))
                shifts = min(block, len(later))
                size = 1 << (len(d) + len(later) - 1).bit_length()
                s = np.fft.irfft(np.conj(np.fft.rfft(d, size)) * np.fft.rfft(later, size), size)[:shifts]
                before = totals.get((key, channel))
                if before is not None:
                    short, s = sorted((before, s), key=len)
                    s[:len(short)] += short
                elif sum(map(len, totals.values())) + shifts > held:
                    yield from flush(totals)
                    totals = {}
                totals[key, channel] = s
        yield from flush(totals)
    return run


def signal_table(rows: DataFrame, channels: Sequence[str], stats: Sequence[str],
                 chunk_rows: int, long_runs: bool, roles: RunRoles = DEFAULT_ROLES
                 ) -> DataFrame:
    """Wide per-run table with column `{stat}__{channel}` for each requested
    short statistic name (not entropy or first_lag, see the long helpers),
    plus `n`."""
    key = roles.key
    stats = set(stats)
    base = rows.select(key, POS, GROUP_N, CHUNK, *channels)
    if stats & (_NEIGHBOUR_STATS | _PEAK_STATS):
        base = _with_neighbours(base, channels, key, chunk_rows, long_runs,
                                peaks=bool(stats & _PEAK_STATS))
    else:
        base = base.select("*", *[F.lit(None).cast("double").alias(_v(c, w))
                                  for c in channels for w in ("p", "q")])
    if stats & _MEAN_STATS:
        base = _with_run_mean(base, channels, key, chunk_rows, long_runs)
    aggs = [F.max(GROUP_N).alias(GROUP_N)]
    for c in channels:
        aggs += _aggregates(c, stats, chunk_rows)
    per_run = base.groupBy(key).agg(*aggs)
    if stats & _QUANTILE_STATS and long_runs:
        for c in channels:
            bq = (_long_quantiles(rows, [c], key, chunk_rows)
                  .select(key, F.col("_bigquant").alias(f"_bq__{c}")))
            per_run = per_run.join(bq, key, "left").withColumn(
                _v(c, "quant"), F.coalesce(F.col(f"_bq__{c}"), F.col(_v(c, "quant"))))
    out = [F.col(key), F.col(GROUP_N).cast("long").alias("n")]
    for c in channels:
        fin = _finish(c, stats)
        out += [e.alias(f"{s}__{c}") for s, e in sorted(fin.items())]
    return per_run.select(*out)


def stack_channels(wide: DataFrame, channels: Sequence[str], stats: Sequence[str],
                   key: str = DEFAULT_ROLES.key) -> DataFrame:
    """Long form of a wide per-run table: one row per run and channel with
    `n` and the statistics in the given order (no exchange)."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col("n"),
                 *[F.col(f"{s}__{c}").alias(s) for s in stats]) for c in channels]))
    return wide.select(key, rows.alias("_s")).select(key, "_s.*")
