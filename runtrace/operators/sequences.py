"""Nested per-run sequences and their scaling, as sequence models consume them.

A sequence row holds one run: its times, the channel names, one inner array
of channel values per sample, the statics and the optional target.  Scaling
statistics are global aggregates (a handful of rows) and are joined back as a
one-row broadcast, so no run is ever compared with another run's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtrace.functions.ordering import POS
from runtrace.operators.balances import first_non_null
from runtrace.roles import DEFAULT_ROLES, RunRoles

STD_EPS = 1e-8
INITIAL_STATICS = ("z_stir", "z_do")


def log_target(y) -> Column:
    """ln(1 + titer), the scale the models are trained on."""
    y = F.col(y) if isinstance(y, str) else y
    return F.log1p(y)


def titer_from_log(v) -> Column:
    """Inverse of `log_target`."""
    v = F.col(v) if isinstance(v, str) else v
    return F.expm1(v)


def complete_runs(rows: DataFrame, roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Run ids with no NULL in any control or state cell."""
    channels = roles.channels(rows.columns)
    nulls = sum(F.col(c).isNull().cast("int") for c in channels)
    return (rows.groupBy(roles.key).agg(F.sum(nulls).alias("_nulls"))
            .filter(F.col("_nulls") == 0).select(roles.key))


def model_ready(rows: DataFrame, targets: DataFrame, roles: RunRoles = DEFAULT_ROLES,
                target: str = "y_titer") -> tuple[DataFrame, DataFrame]:
    """Rows and targets of the runs that have a valid target and complete
    channels.  The id table is one row per run and is joined by run id."""
    ids = complete_runs(rows, roles).join(targets.select(roles.key, target), roles.key)
    return rows.join(ids.select(roles.key), roles.key, "left_semi"), ids


def build_sequences(rows: DataFrame, targets: DataFrame | None = None,
                    roles: RunRoles = DEFAULT_ROLES, target: str = "y_titer") -> DataFrame:
    """One row per run: `times`, `channels` (controls then states), `values`
    (one inner array per sample, NULL kept), `statics` (first non-NULL value of
    each static in order) and `target` (NULL without a valid one)."""
    key = roles.key
    channels = roles.channels(rows.columns)
    statics = roles.statics(rows.columns)
    sample = F.struct(F.col(POS).alias("p"), F.col(roles.time).alias("t"),
                      F.array(*[F.col(c) for c in channels]).alias("v"))
    per = rows.groupBy(key).agg(F.array_sort(F.collect_list(sample)).alias("_s"),
                                *[first_non_null(F.col(z)).alias(z) for z in statics])
    out = per.select(key, F.transform("_s", lambda s: s["t"]).alias("times"),
                     F.array(*[F.lit(c) for c in channels]).alias("channels"),
                     F.transform("_s", lambda s: s["v"]).alias("values"),
                     F.array(*[F.col(z) for z in statics]).alias("statics"))
    if targets is None:
        return out.withColumn("target", F.lit(None).cast("double"))
    return (out.join(targets.select(key, F.col(target).alias("target")), key, "left"))


def fit_standardizer(rows: DataFrame, ids: DataFrame, roles: RunRoles = DEFAULT_ROLES,
                     target: str = "y_titer",
                     statics: Sequence[str] = INITIAL_STATICS) -> DataFrame:
    """Mean and population std + 1e-8 of time and every channel pooled over
    sample rows, of the chosen statics pooled over runs (first non-NULL value
    per run) and of ln(1 + titer) pooled over runs.  `rows` and `ids` must
    hold the same runs.  One row per quantity."""
    key = roles.key
    channels = [roles.time] + roles.channels(rows.columns)
    statics = [z for z in statics if z in rows.columns]

    def stats(df: DataFrame, names: Sequence[str], exprs: dict[str, Column]) -> DataFrame:
        aggs = []
        for q in names:
            e = exprs.get(q, F.col(q))
            aggs += [F.count(e).alias(f"{q}__n"), F.avg(e).alias(f"{q}__m"),
                     F.stddev_pop(e).alias(f"{q}__s")]
        one = df.agg(*aggs)
        return one.select(F.explode(F.array(*[
            F.struct(F.lit(q).alias("quantity"), F.col(f"{q}__n").alias("n"),
                     F.col(f"{q}__m").alias("mean"), (F.col(f"{q}__s") + STD_EPS).alias("std"))
            for q in names])).alias("r")).select("r.*")

    pooled = stats(rows, channels, {})
    per_run = rows.groupBy(key).agg(*[first_non_null(F.col(z)).alias(z) for z in statics])
    per_run = per_run.join(ids.select(key, log_target(target).alias("log_target")), key)
    runs = stats(per_run, [*statics, "log_target"], {})
    return pooled.unionByName(runs)


def _stat(stats: DataFrame, q: str, what: str) -> Column:
    return F.col(f"{what}__{q}")


def quantities(columns, roles: RunRoles = DEFAULT_ROLES,
               statics: Sequence[str] = INITIAL_STATICS) -> list[str]:
    """Names of the standardizer's quantities for a run table's columns."""
    return ([roles.time] + roles.channels(columns) + [z for z in statics if z in columns]
            + ["log_target"])


def wide_stats(stats: DataFrame, names: Sequence[str]) -> DataFrame:
    """The standardizer as one row with `mean__{q}` and `std__{q}` columns."""
    return stats.agg(*[F.max(F.when(F.col("quantity") == q, F.col(w))).alias(f"{w}__{q}")
                       for q in names for w in ("mean", "std")])


def scaled_steps(rows: DataFrame, stats_row: DataFrame, roles: RunRoles = DEFAULT_ROLES
                 ) -> DataFrame:
    """Per run, the array of scaled inner arrays `[t, controls..., states...]`
    in sample order, with `n_real` its length."""
    key = roles.key
    channels = [roles.time] + roles.channels(rows.columns)
    scaled = rows.crossJoin(F.broadcast(stats_row)).select(
        key, POS, F.array(*[(F.col(c) - _stat(stats_row, c, "mean")) / _stat(stats_row, c, "std")
                            for c in channels]).alias("v"))
    per = scaled.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(POS).alias("p"), "v"))).alias("_s"))
    return per.select(key, F.transform("_s", lambda s: s["v"]).alias("rows"),
                      F.size("_s").alias("n_real"))


def pad_sequences(rows: DataFrame, ids: DataFrame, stats: DataFrame,
                  roles: RunRoles = DEFAULT_ROLES, target: str = "y_titer") -> DataFrame:
    """Scaled steps padded to the longest run by repeating each run's last inner
    array, with `n_real` and the standardised log target `y_scaled`."""
    key = roles.key
    st = wide_stats(stats, quantities(rows.columns, roles))
    steps = scaled_steps(rows, st, roles)
    longest = steps.agg(F.max("n_real").alias("_L"))
    padded = steps.crossJoin(F.broadcast(longest)).crossJoin(F.broadcast(st)).join(
        ids.select(key, target), key)
    pad = F.array_repeat(F.element_at("rows", -1), F.col("_L") - F.col("n_real"))
    y = (log_target(target) - F.col("mean__log_target")) / F.col("std__log_target")
    return padded.select(key, F.col("n_real").cast("int").alias("n_real"),
                         F.concat("rows", pad).alias("rows"), y.alias("y_scaled"))


def initial_inputs(rows: DataFrame, ids: DataFrame, stats: DataFrame,
                   roles: RunRoles = DEFAULT_ROLES,
                   statics: Sequence[str] = INITIAL_STATICS) -> DataFrame:
    """Per run, the start-state input: the scaled statics that exist, followed
    by the first scaled inner array."""
    key = roles.key
    present = [z for z in statics if z in rows.columns]
    if not present:
        raise ValueError(f"run table has none of the initial statics {list(statics)}")
    st = wide_stats(stats, quantities(rows.columns, roles, statics))
    steps = scaled_steps(rows, st, roles)
    firsts = rows.groupBy(key).agg(*[first_non_null(F.col(z)).alias(z) for z in present])
    both = steps.join(firsts, key).crossJoin(F.broadcast(st))
    head = F.array(*[(F.col(z) - F.col(f"mean__{z}")) / F.col(f"std__{z}") for z in present])
    return both.select(key, F.concat(head, F.element_at("rows", 1)).alias("x0"))


def target_scaling(targets: DataFrame, key: str = DEFAULT_ROLES.key,
                   target: str = "y_titer") -> DataFrame:
    """Per run: the titer, ln(1 + titer) and its z-score over all given runs
    (population std + 1e-8)."""
    lt = targets.select(key, target, log_target(target).alias("log_target"))
    m = lt.agg(F.avg("log_target").alias("_m"), F.stddev_pop("log_target").alias("_s"))
    return lt.crossJoin(F.broadcast(m)).select(
        key, target, "log_target",
        ((F.col("log_target") - F.col("_m")) / (F.col("_s") + STD_EPS)).alias("z"))
