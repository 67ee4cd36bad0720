"""How the values that scoring requests bring differ from those that models learned from.

Each side comes down to one row of statistics, so only that row is joined to the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtrace.operators.balances import first_non_null
from runtrace.roles import DEFAULT_ROLES, RunRoles
from runtrace.session import materialize


def _value_stats(c: str) -> Column:
    lo, hi = F.min(c), F.max(c)
    # The mean of equal values may differ from them in its last digit, and so their spread from 0.
    return F.struct(F.count(c).alias("n"), F.when(lo == hi, lo).otherwise(F.avg(c)).alias("mean"),
                    F.when(lo == hi, 0.0).otherwise(F.stddev_pop(c)).alias("std"),
                    lo.alias("min"), hi.alias("max")).alias(c)


def training_ranges(rows: DataFrame, roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """One row with a struct (n, mean, std, min, max) for every variable of cleaned run rows.

    Controls and states count every sample, statics one value per run.
    """
    statics = roles.statics(rows.columns)
    per_run = rows.groupBy(roles.key).agg(*[first_non_null(F.col(z)).alias(z) for z in statics])
    return rows.agg(*[_value_stats(c) for c in roles.channels(rows.columns)]).crossJoin(
        per_run.agg(*[_value_stats(z) for z in statics]))


def request_drift(training: DataFrame, served: DataFrame, roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Per variable, training and served values side by side: `shift` is the difference of
    their means in training spreads, `n_requests_outside` the number of requests with a value
    beyond the training range.

    `training` holds cleaned run rows, `served` the rows of accepted requests (`msg_id`, the
    time and the variables); of a static, the value at a request's first time counts.
    Statistics that need training values are NULL without any, and `shift` also where all
    of them are equal.
    """
    statics, variables = roles.statics(training.columns), roles.measurements(training.columns)
    ranges = materialize(training_ranges(training, roles).select(
        *[F.col(c).alias(f"train_{c}") for c in variables]))

    def one_request(c: str) -> Column:
        if c in statics:
            first = F.min_by(c, roles.time)
            return F.struct(first.alias("min"), first.alias("max"), first.alias("sum"),
                            first.isNotNull().cast("long").alias("n")).alias(c)
        return F.struct(F.min(c).alias("min"), F.max(c).alias("max"), F.sum(c).alias("sum"),
                        F.count(c).alias("n")).alias(c)

    def all_requests(c: str) -> Column:
        own, known = F.col(c), F.col(f"train_{c}")
        outside = (own["min"] < known["min"]) | (own["max"] > known["max"])
        return F.struct(F.coalesce(F.sum(own["n"]), F.lit(0)).alias("n"),
                        F.try_divide(F.sum(own["sum"]), F.sum(own["n"])).alias("mean"),
                        F.count_if(outside).alias("outside")).alias(c)

    requests = served.groupBy("msg_id").agg(*[one_request(c) for c in variables])
    totals = requests.crossJoin(ranges).agg(*[all_requests(c) for c in variables])
    each = totals.crossJoin(ranges).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(f"train_{c}").alias("train"), F.col(c).alias("served"))
        for c in variables])).alias("v")).select("v.*")
    shift = F.try_divide(F.col("served.mean") - F.col("train.mean"), F.col("train.std"))
    return each.select(
        "variable", *[F.col(f"train.{s}").alias(f"train_{s}") for s in ("n", "mean", "std", "min", "max")],
        F.col("served.n").alias("served_n"), F.col("served.mean").alias("served_mean"), shift.alias("shift"),
        F.when(F.col("train.n") > 0, F.col("served.outside")).alias("n_requests_outside"))
