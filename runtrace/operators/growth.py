"""Gompertz growth-curve features of viable cell density, per run.

The seed (eligibility, starting values, bounds) is plain DataFrame work: one
grouped aggregation for counts and extremes, then the winsorised cut point and
the early log-slope from the run's ordered points.  The fit itself runs in
`mapInPandas`: each run becomes one row holding its point arrays, and each
Arrow batch of runs is fitted together by `runtrace.functions.gompertz`.
The curve is fitted against sample position (t = position in the run), and
NULL values are left out with their positions kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runtrace.functions import gompertz as gz
from runtrace.functions.ordering import POS, order_within_groups
from runtrace.roles import DEFAULT_ROLES, RunRoles
from runtrace.session import materialize, python_partitions, ship_package

MIN_POINTS = 6
BLOCK_POINTS, SLICE_POINTS = 1 << 17, 1 << 13  # of a long run: that one task takes, and looks at at a time
PARAMS = ("a", "b", "t_i", "k_g", "y0")
SEED_COLUMNS = ["eligible", "n_points", "a", "b", "t_i", "k_g", "y0", "a_lo", "a_hi", "t_lo",
                "t_hi", "y0_hi"]


def _points(rows: DataFrame, channel: str, key: str, every_run: bool = False) -> DataFrame:
    """Per run, its non-NULL points in order: arrays `t` (positions) and `y`.  Runs without
    any are left out, unless `every_run`."""
    known = F.col(channel).isNotNull()
    point = F.struct(F.col(POS).cast("double").alias("t"), F.col(channel).alias("y"))
    pts = (rows if every_run else rows.filter(known)).groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(known, point))).alias("_p"))
    return pts.select(key, F.transform("_p", lambda p: p["t"]).alias("t"),
                      F.transform("_p", lambda p: p["y"]).alias("y"))


def _with_seed(pts: DataFrame) -> DataFrame:
    """Add the seed columns (see `growth_seed`) to rows holding ordered point
    arrays `t` and `y`.  Per-run scalars are computed in their own projection
    before any per-element lambda uses them, so each is evaluated once per run."""
    c = F.col
    df = pts.withColumn("_yf", F.transform("y", lambda v: F.greatest(v, F.lit(gz.Y_FLOOR))))
    df = df.select("*", F.size("t").alias("_n"), F.array_min("_yf").alias("_ymin"),
                   F.array_max("_yf").alias("_ymax"), F.array_min("t").alias("_tmin"),
                   F.array_max("t").alias("_tmax"))
    # The winsorised maximum is the (k+1)-th largest value, k = floor(0.05 n);
    # the cut is the first point reaching it.
    df = df.select("*", F.get(F.sort_array("_yf", asc=False),
                              F.floor(c("_n") * F.lit(0.05)).cast("int")).alias("_top"),
                   (c("_ymin") * 0.9).alias("_base"),
                   F.greatest(c("_ymax") - c("_ymin"), F.lit(gz.Y_FLOOR)).alias("_rng"))
    # Scalars reach the per-element lambdas as repeated arrays, so the
    # optimizer cannot inline a whole-array expression into every element.
    reached = F.zip_with("_yf", F.array_repeat(c("_top"), c("_n")), lambda v, tp: v >= tp)
    df = df.withColumn("_cut", F.array_position(reached, F.lit(True)) - 1)
    head = F.slice("_yf", 1, c("_cut") + 1)
    df = df.select("*", F.slice("t", 1, c("_cut") + 1).alias("_lx"),
                   F.zip_with(head, F.array_repeat(c("_base"), F.size(head)),
                              lambda v, b: F.log(v - b + F.lit(gz.Y_FLOOR))).alias("_ly"))
    m = F.size("_lx").cast("double")
    sums = {"_sx": F.aggregate("_lx", F.lit(0.0), lambda s_, v: s_ + v),
            "_sy": F.aggregate("_ly", F.lit(0.0), lambda s_, v: s_ + v),
            "_sxx": F.aggregate("_lx", F.lit(0.0), lambda s_, v: s_ + v * v),
            "_sxy": F.aggregate(F.zip_with("_lx", "_ly", lambda x, y: x * y), F.lit(0.0),
                                lambda s_, v: s_ + v)}
    df = df.select("*", m.alias("_m"), *[e.alias(k) for k, e in sums.items()])
    slope = F.when(c("_cut") == 0, F.lit(0.01)).otherwise(
        F.try_divide(c("_m") * c("_sxy") - c("_sx") * c("_sy"),
                     c("_m") * c("_sxx") - c("_sx") * c("_sx")))
    eligible = (c("_n") >= MIN_POINTS) & (c("_tmax") > c("_tmin"))

    def clip(v, lo, hi):
        return F.least(F.greatest(v, lo), hi)

    cols = {
        "n_points": c("_n").cast("long"),
        "a": clip(c("_rng"), c("_rng") * 0.1, c("_rng") * 3), "b": F.lit(1.0),
        "t_i": clip(F.get("t", c("_cut")), c("_tmin"), c("_tmax")),
        "k_g": clip(F.greatest(slope, F.lit(0.01)), F.lit(gz.K_LO), F.lit(gz.K_HI)),
        "y0": clip(c("_base"), F.lit(0.0), c("_ymin")),
        "a_lo": c("_rng") * 0.1, "a_hi": c("_rng") * 3, "t_lo": c("_tmin"),
        "t_hi": c("_tmax"), "y0_hi": c("_ymin"),
    }
    keep = [x for x in pts.columns]
    return df.select(*keep, eligible.alias("eligible"),
                     *[F.when(eligible, e).alias(k) for k, e in cols.items()])


def growth_seed(rows: DataFrame, channel: str = "x_vcd",
                roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Per run: `eligible` (at least 6 non-NULL points over more than one
    position), the number of points, clipped starting values and bounds."""
    key = roles.key
    return _with_seed(_points(rows, channel, key, every_run=True)).select(
        key, F.coalesce(F.col("eligible"), F.lit(False)).alias("eligible"),
        *[F.col(c) for c in SEED_COLUMNS[1:]])


_FIT_SCHEMA = T.StructType([T.StructField("exp_id", T.StringType())] + [
    T.StructField(c, T.DoubleType()) for c in (*PARAMS, "r2", "ok")])


def _starts(seed: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> list[np.ndarray]:
    """The seeds of the runs, and three more starts each."""
    mid, starts = (lo[:, 2] + hi[:, 2]) / 2, [seed]
    for kg, ti in ((0.3, mid), (1.0, mid), (0.1, lo[:, 2])):
        s = seed.copy()
        s[:, 2], s[:, 3] = ti, kg
        starts.append(s)
    return starts


def _fit_group(sub: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit runs of similar length together; returns parameters, r2 and ok."""
    width = int(sub["t"].map(len).max())
    runs = len(sub)
    t = np.zeros((runs, width))
    y_raw = np.zeros((runs, width))
    m = np.zeros((runs, width))
    for i, (tt, yy) in enumerate(zip(sub["t"], sub["y"])):
        n = len(tt)
        t[i, :n], y_raw[i, :n], m[i, :n] = tt, yy, 1.0
        t[i, n:] = tt[-1]
    y = np.maximum(y_raw, gz.Y_FLOOR) * m
    start = sub[list(PARAMS)].to_numpy(float)
    lo = np.column_stack([sub["a_lo"], np.full(runs, gz.B_LO), sub["t_lo"],
                          np.full(runs, gz.K_LO), np.zeros(runs)])
    hi = np.column_stack([sub["a_hi"], np.full(runs, gz.B_HI), sub["t_hi"],
                          np.full(runs, gz.K_HI), sub["y0_hi"]])
    params, _ = gz.fit_best(t, y, m, _starts(start, lo, hi), lo, hi)
    fitted = gz.curve(t, *(params[:, j:j + 1] for j in range(5)))
    mean = (y_raw * m).sum(1) / m.sum(1)
    ss_res = (((y_raw - fitted) * m) ** 2).sum(1)
    ss_tot = (((y_raw - mean[:, None]) * m) ** 2).sum(1)
    ok = np.isfinite(params).all(1)
    # Rounding leaves a constant signal a tiny spread about its mean.
    varies = np.where(m > 0, y_raw, -np.inf).max(1) > np.where(m > 0, y_raw, np.inf).min(1)
    with np.errstate(divide="ignore", invalid="ignore"):
        r2 = np.where(ok & varies, 1 - ss_res / ss_tot, np.nan)
    return params, r2, ok


def _fit_batches(batches):
    """mapInPandas body: fit the eligible runs of each batch, grouped into
    power-of-two length buckets so padding at most doubles the work."""
    for pdf in batches:
        pdf = pdf.reset_index(drop=True)
        out = pd.DataFrame({"exp_id": pdf["exp_id"]})
        for c in (*PARAMS, "r2"):
            out[c] = np.nan
        out["ok"] = 0.0
        elig = pdf["eligible"].fillna(False).to_numpy(bool)
        lengths = pdf["t"].map(lambda a: 0 if a is None else len(a)).to_numpy()
        bucket = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for b in np.unique(bucket[elig]):
            idx = np.flatnonzero(elig & (bucket == b))
            params, r2, ok = _fit_group(pdf.iloc[idx])
            for j, c in enumerate(PARAMS):
                out.loc[idx, c] = np.where(ok, params[:, j], np.nan)
            out.loc[idx, "r2"] = r2
            out.loc[idx, "ok"] = ok.astype(float)
        yield out


DEFAULT_ARRAY_ROWS = 1 << 16


def growth_fit(rows: DataFrame, channel: str = "x_vcd", roles: RunRoles = DEFAULT_ROLES,
               array_rows: int = DEFAULT_ARRAY_ROWS) -> DataFrame:
    """Per run: fitted parameters `a, b, t_i, k_g, y0`, `r2` against the
    unfloored points and `ok` (1 for a fit within bounds, else 0 with NULL
    parameters; ineligible runs give 0).

    Runs with up to `array_rows` points are fitted in Arrow batches; longer
    runs (at most total_rows / array_rows of them) are fitted by
    `long_run_fit`, whose sums run as Spark aggregations over their points."""
    key = roles.key
    counts = rows.filter(F.col(channel).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_np"))
    long_ids = counts.filter(F.col("_np") > array_rows).select(key)
    found = [tuple(r) for r in long_ids.collect()]
    short_rows = rows
    if found:
        long_ids = F.broadcast(rows.sparkSession.createDataFrame(found, long_ids.schema))
        short_rows = rows.join(long_ids, key, "left_anti")
    # Runs without points stay, with empty arrays, so the fits need not be joined to the runs.
    seeded = _with_seed(_points(short_rows, channel, key, every_run=True))
    # By a hash, as a second exchange by the key alone would be left out and its tasks merged.
    seeded = seeded.repartition(python_partitions(rows.sparkSession), F.xxhash64(key))
    fitted = seeded.select(F.col(key).alias("exp_id"), "t", "y", *SEED_COLUMNS).mapInPandas(
        _fit_batches, _FIT_SCHEMA)
    if key != "exp_id":
        fitted = fitted.withColumnRenamed("exp_id", key)
    if found:
        long_rows = rows.join(long_ids, key, "left_semi")
        fits = long_run_fit(long_rows, channel, key)
        fitted = fitted.unionByName(long_rows.select(key).distinct().join(fits, key, "left"))
    return fitted.select(key, *[F.col(c) for c in (*PARAMS, "r2")],
                         F.coalesce(F.col("ok"), F.lit(0.0)).alias("ok"))


def _long_points(rows: DataFrame, channel: str, key: str) -> DataFrame:
    y = F.col(channel)
    return materialize(rows.filter(y.isNotNull()).select(
        key, F.col(POS).cast("double").alias("t"), y.alias("y_raw"),
        F.greatest(y, F.lit(gz.Y_FLOOR)).alias("y")))


def long_run_seeds(points: DataFrame, key: str) -> pd.DataFrame:
    """Seeds of the long runs (one row each) from aggregations and a value rank."""
    base = points.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("tmin"), F.max("t").alias("tmax"),
        F.min("y").alias("ymin"), F.max("y").alias("ymax"))
    ranked, _ = order_within_groups(points.withColumn("_neg", -F.col("y")), [key],
                                    ["_neg", "t"], pos_col="_r", n_col="_n", chunk_col=None,
                                    checkpoint=False)
    top = ranked.filter(F.col("_r") == F.floor(F.col("_n") * F.lit(0.05))).select(
        key, F.col("y").alias("top"))
    cut = points.join(top, key).filter(F.col("y") >= F.col("top")).groupBy(key).agg(
        F.min("t").alias("t_cut"))
    withcut = base.join(cut, key)
    lb = F.log(F.col("y") - F.col("ymin") * 0.9 + F.lit(gz.Y_FLOOR))
    slope = (points.join(withcut, key).filter(F.col("t") <= F.col("t_cut"))
             .groupBy(key).agg(F.regr_slope(lb, F.col("t")).alias("slope"),
                               F.count(F.lit(1)).alias("_m")))
    pdf = withcut.join(slope, key).toPandas()
    rng = np.maximum(pdf["ymax"] - pdf["ymin"], gz.Y_FLOOR)
    sl = np.where(pdf["_m"] <= 1, 0.01, pdf["slope"].fillna(0.01))
    return pd.DataFrame({
        key: pdf[key], "eligible": (pdf["n"] >= MIN_POINTS) & (pdf["tmax"] > pdf["tmin"]),
        "a": rng, "b": 1.0, "t_i": np.clip(pdf["t_cut"], pdf["tmin"], pdf["tmax"]),
        "k_g": np.clip(np.maximum(sl, 0.01), gz.K_LO, gz.K_HI),
        "y0": np.clip(0.9 * pdf["ymin"], 0.0, pdf["ymin"]), "a_lo": 0.1 * rng, "a_hi": 3 * rng,
        "t_lo": pdf["tmin"], "t_hi": pdf["tmax"], "y0_hi": pdf["ymin"]})


def _blocks(points: DataFrame, key: str) -> DataFrame:
    """The points of long runs as arrays `t` and `y` of up to `BLOCK_POINTS`, one to a task."""
    at = F.floor(F.col("t") / BLOCK_POINTS)
    blocks = points.groupBy(key, at.alias("at")).agg(F.collect_list("t").alias("t"), F.collect_list("y").alias("y"))
    blocks = materialize(blocks)
    return materialize(blocks.repartitionByRange(max(1, blocks.count()), key, "at"))


def _block_sums(blocks: DataFrame, key: str):
    """Sums for `gompertz.settle` over the points of long runs: every task adds up its own
    blocks for all starts of their runs, the driver only the tasks' sums."""
    ship_package(blocks.sparkSession)

    def sums(ids: np.ndarray, theta: np.ndarray):
        def add(batches):
            for pdf in batches:
                for run, t, y in zip(pdf[key], pdf["t"], pdf["y"]):
                    own = np.flatnonzero(ids == run)
                    if len(own) == 0:
                        continue
                    total = [0.0, 0.0, 0.0]
                    for i in range(0, len(t), SLICE_POINTS):
                        tt, yy = t[None, i:i + SLICE_POINTS], y[None, i:i + SLICE_POINTS]
                        parts = gz.curve_sums(tt, yy, np.ones_like(tt), theta[own])
                        total = [a + b for a, b in zip(total, parts)]
                    yield pd.DataFrame({"i": own, "jtj": list(total[0].reshape(-1, 25)), "jtr": list(total[1]),
                                        "sse": total[2]})

        n = len(ids)
        jtj, jtr, sse = np.zeros((n, 5, 5)), np.zeros((n, 5)), np.zeros(n)
        for row in blocks.mapInPandas(add, "i long, jtj array<double>, jtr array<double>, sse double").collect():
            jtj[row["i"]] += np.reshape(row["jtj"], (5, 5))
            jtr[row["i"]] += row["jtr"]
            sse[row["i"]] += row["sse"]
        return jtj, jtr, sse
    return sums


def long_run_fit(rows: DataFrame, channel: str, key: str,
                 max_iter: int = gz.MAX_ITER) -> DataFrame:
    """Bounded Levenberg–Marquardt fits of long runs, all from several starts at once.
    Each turn is one Spark job over blocks of the runs' points; the driver
    holds five parameters per run and start."""
    spark = rows.sparkSession
    points = _long_points(rows, channel, key)
    seeds = long_run_seeds(points, key)
    seeds = seeds[seeds["eligible"]].reset_index(drop=True)
    out_schema = f"{key} string, a double, b double, t_i double, k_g double, y0 double, " \
                 "r2 double, ok double"
    if seeds.empty:
        return spark.createDataFrame([], out_schema)
    n = len(seeds)
    lo = np.column_stack([seeds["a_lo"], np.full(n, gz.B_LO), seeds["t_lo"],
                          np.full(n, gz.K_LO), np.zeros(n)])
    hi = np.column_stack([seeds["a_hi"], np.full(n, gz.B_HI), seeds["t_hi"],
                          np.full(n, gz.K_HI), seeds["y0_hi"]])
    starts = _starts(seeds[list(PARAMS)].to_numpy(float), lo, hi)
    k = len(starts)
    theta, sse = gz.settle(_block_sums(_blocks(points, key), key), (np.tile(seeds[key].to_numpy(object), k),),
                           np.vstack(starts), np.vstack([lo] * k), np.vstack([hi] * k), max_iter)
    sse = np.where(np.isfinite(sse), sse, np.inf)
    chosen = theta.reshape(k, n, 5)[sse.reshape(k, n).argmin(0), np.arange(n)]
    fit = pd.DataFrame({key: seeds[key], **{c: chosen[:, j] for j, c in enumerate(PARAMS)}})
    fit_df = spark.createDataFrame(fit, f"{key} string, a double, b double, t_i double, "
                                        "k_g double, y0 double")
    curve = F.col("y0") + F.col("a") * F.exp(-F.col("b") * F.exp(
        -F.col("k_g") * (F.col("t") - F.col("t_i"))))
    quality = points.join(F.broadcast(fit_df), key).groupBy(key).agg(
        F.sum((F.col("y_raw") - curve) ** 2).alias("_ssr"),
        (F.var_pop("y_raw") * F.count(F.lit(1))).alias("_sst"),
        (F.max("y_raw") > F.min("y_raw")).alias("_varies"))
    ok = F.lit(True)
    for c in PARAMS:
        ok = ok & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return fit_df.join(quality, key).select(
        key, *PARAMS, F.when(ok & F.col("_varies"), 1 - F.col("_ssr") / F.col("_sst")).alias("r2"),
        ok.cast("double").alias("ok"))


def growth_features(rows: DataFrame, channel: str = "x_vcd",
                    roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """The seven growth columns `gompertz_{channel}_{a,b,t_i,k_g,y0,r2,ok}`."""
    fit = growth_fit(rows, channel, roles)
    return fit.select(roles.key, *[F.col(c).alias(f"gompertz_{channel}_{c}")
                                   for c in (*PARAMS, "r2", "ok")])


def growth_curve_grid(fit: DataFrame, bounds: DataFrame, points: int = 100,
                      key: str = DEFAULT_ROLES.key) -> DataFrame:
    """The fitted curve of every successfully fitted run on `points` evenly
    spaced positions from its first to its last point."""
    j = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j")
    both = fit.filter(F.col("ok") == 1).join(bounds, key)
    grid = both.select("*", j).withColumn(
        "t", F.col("t_lo") + F.col("j") * (F.col("t_hi") - F.col("t_lo")) / F.lit(points - 1))
    value = F.col("y0") + F.col("a") * F.exp(-F.col("b") * F.exp(-F.col("k_g") * (F.col("t") - F.col("t_i"))))
    return grid.select(key, F.col("j").cast("int").alias("j"), "t", value.alias("fitted"))
