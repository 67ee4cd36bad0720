"""Trapezoid integrals over real time within each run.

The integral of a channel bridges NULL samples: each non-NULL point is paired
with the previous non-NULL point of the same run.  The pairing is an ordered
window over `(run, chunk)`; the previous point of a chunk's first sample comes
from the bounded chunk-edge table, so a very long run never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtrace.functions.ordering import chunk_window, with_chunk_edges
from runtrace.roles import DEFAULT_ROLES, RunRoles


def point(time: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(F.col(time).alias("t"), value.alias("x")))


def with_trapezoid_terms(rows: DataFrame, values: dict[str, Column], chunk_rows: int | None,
                         roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Add `_trap_{name}`: the trapezoid from the previous non-NULL point to
    this one (NULL at the first point and at NULL samples), and `_pt_{name}`,
    the point itself."""
    key, time = roles.key, roles.time
    with_pts = rows.select("*", *[point(time, v).alias(f"_pt_{n}") for n, v in values.items()])
    edged = with_chunk_edges(with_pts, [key], {n: F.col(f"_pt_{n}") for n in values}, chunk_rows)
    w = chunk_window([key]).rowsBetween(Window.unboundedPreceding, -1)
    terms = []
    for n in values:
        cur = F.col(f"_pt_{n}")
        prev = F.coalesce(F.last(f"_pt_{n}", True).over(w), F.col(f"{n}__before"))
        terms.append(((cur["t"] - prev["t"]) * (cur["x"] + prev["x"]) / 2).alias(f"_trap_{n}"))
    drop = [c for c in edged.columns if "__" in c]
    return edged.select(*[c for c in edged.columns if c not in drop], *terms)


def trapezoid_aggs(name: str, out: str, n_out: str | None = None) -> list[Column]:
    """Aggregates over rows carrying `_trap_{name}`: the integral (NULL below
    two points) and optionally the point count."""
    n_pts = F.count(f"_pt_{name}")
    aggs = [F.when(n_pts >= 2, F.sum(f"_trap_{name}")).alias(out)]
    if n_out:
        aggs.append(n_pts.alias(n_out))
    return aggs


def run_auc(rows: DataFrame, chunk_rows: int | None, roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Per run and channel (controls then states), the signed trapezoid integral
    over real time and the number of non-NULL points."""
    channels = roles.channels(rows.columns)
    terms = with_trapezoid_terms(rows, {c: F.col(c) for c in channels}, chunk_rows, roles)
    aggs = []
    for c in channels:
        aggs += trapezoid_aggs(c, f"{c}__auc", f"{c}__n")
    wide = terms.groupBy(roles.key).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"{c}__n").cast("long").alias("n_points"),
                 F.col(f"{c}__auc").alias("auc")) for c in channels]))
    return wide.select(roles.key, stacked.alias("s")).select(roles.key, "s.*")
