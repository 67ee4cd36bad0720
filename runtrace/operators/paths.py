"""Control paths of runs: knots, increments, running integrals and resampling.

The control path of a run with samples `0..T-1` has knots `s = 0..2T-2`.
Knot `s` takes time and states from sample `ceil(s/2)` and controls from
sample `floor(s/2)`, so a control jump shows between knots `2k-1` and `2k`
while time and states hold.  Every sample `i` yields its knots `2i-1` and
`2i` from itself and the previous sample, so the path needs no second sort:
one window over `(run, chunk)` by position gives the previous sample, and
for runs longer than one chunk the sample before a chunk comes from the
bounded `chunk_tails` table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtrace.functions.ordering import (CHUNK, GROUP_N, POS, chunk_tails, chunk_window,
                                         with_chunk_edges)
from runtrace.roles import DEFAULT_ROLES, RunRoles

JUMP_EPS = 1e-9
_UNB_PRE, _UNB_FOL = Window.unboundedPreceding, Window.unboundedFollowing


def _with_neighbour_rows(rows: DataFrame, cols: Sequence[str], key: str,
                         chunk_rows: int | None, prev: bool = True,
                         nxt: bool = False) -> DataFrame:
    """Add `_prev_{c}` / `_next_{c}`: the value on the previous / next sample
    of the run (NULL kept), crossing chunk edges when `chunk_rows` is set."""
    w = chunk_window([key])
    if chunk_rows is not None:
        tails = chunk_tails(rows, [key], {c: F.col(c) for c in cols}, 1, chunk_rows)
        rows = rows.join(F.broadcast(tails), [key, CHUNK], "left")
    local = F.col(POS) - F.col(CHUNK) * F.lit(chunk_rows or 0)
    chunk_len = F.least(F.lit(chunk_rows or 0), F.col(GROUP_N) - F.col(CHUNK) * F.lit(chunk_rows or 0))
    added = []
    for c in cols:
        if prev:
            e = F.lag(c).over(w)
            if chunk_rows is not None:
                e = F.when(local == 0, F.element_at(F.col(f"{c}__prev_tail"), -1)).otherwise(e)
            added.append(e.alias(f"_prev_{c}"))
        if nxt:
            e = F.lead(c).over(w)
            if chunk_rows is not None:
                e = F.when(local == chunk_len - 1,
                           F.element_at(F.col(f"{c}__next_head"), 1)).otherwise(e)
            added.append(e.alias(f"_next_{c}"))
    keep = [c for c in rows.columns if "__prev_tail" not in c and "__next_head" not in c]
    return rows.select(*keep, *added)


def mixed_path(rows: DataFrame, chunk_rows: int | None,
               roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """One row per run and knot `s`: time, controls and states of the knot."""
    key, time = roles.key, roles.time
    controls, states = roles.controls(rows.columns), roles.states(rows.columns)
    base = _with_neighbour_rows(rows, controls, key, chunk_rows)

    def knot(s: Column, w_src: str) -> Column:
        return F.struct(s.cast("int").alias("s"), F.col(time).alias(time),
                        *[F.col(f"{w_src}{c}").alias(c) for c in controls],
                        *[F.col(c).alias(c) for c in states])

    i = F.col(POS)
    knots = F.when(i == 0, F.array(knot(2 * i, ""))).otherwise(
        F.array(knot(2 * i - 1, "_prev_"), knot(2 * i, "")))
    return base.select(key, F.explode(knots).alias("k")).select(key, "k.*")


def path_segments(rows: DataFrame, chunk_rows: int | None,
                  roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """One row per run and knot `s >= 1`: `dt` and `d_{channel}` increments from
    knot s-1, `control_jump` (some control moves by more than 1e-9) and `flat`
    (time and every channel still)."""
    key, time = roles.key, roles.time
    controls, states = roles.controls(rows.columns), roles.states(rows.columns)
    base = _with_neighbour_rows(rows, [time, *controls, *states], key, chunk_rows)

    def seg(s: Column, flow: bool) -> Column:
        if flow:   # knot 2i-1: time and states move, controls hold at sample i-1
            dt = F.col(time) - F.col(f"_prev_{time}")
            dw = [F.col(f"_prev_{c}") - F.col(f"_prev_{c}") for c in controls]
            dx = [F.col(c) - F.col(f"_prev_{c}") for c in states]
        else:      # knot 2i: controls jump from sample i-1 to i
            dt = F.col(time) - F.col(time)
            dw = [F.col(c) - F.col(f"_prev_{c}") for c in controls]
            dx = [F.col(c) - F.col(c) for c in states]
        jump = F.lit(False)
        for d in dw:
            jump = jump | F.coalesce(F.abs(d) > JUMP_EPS, F.lit(False))
        flat = F.coalesce(dt == 0, F.lit(False))
        for d in dw + dx:
            flat = flat & F.coalesce(d == 0, F.lit(False))
        return F.struct(s.cast("int").alias("s"), dt.alias("dt"),
                        *[d.alias(f"d_{c}") for d, c in zip(dw, controls)],
                        *[d.alias(f"d_{c}") for d, c in zip(dx, states)],
                        jump.alias("control_jump"), flat.alias("flat"))

    i = F.col(POS)
    segs = F.array(seg(2 * i - 1, True), seg(2 * i, False))
    return (base.filter(i >= 1).select(key, F.explode(segs).alias("g")).select(key, "g.*"))


def default_weights(columns, roles: RunRoles = DEFAULT_ROLES) -> list[float]:
    """Weights on (time, controls..., states...) increments: 0.2 on time, 0.5
    on each control and 0.3 on each state."""
    return ([0.2] + [0.5] * len(roles.controls(columns)) + [0.3] * len(roles.states(columns)))


def running_sum(rows: DataFrame, value: str, out: str, key: str,
                chunk_rows: int | None) -> DataFrame:
    """Add `out`, the sum of `value` over the run's samples up to this one,
    with earlier chunks' totals carried from a per-chunk table (bounded by
    `total_rows / chunk_rows` rows, broadcast)."""
    w = chunk_window([key]).rowsBetween(_UNB_PRE, 0)
    local = F.sum(value).over(w)
    if chunk_rows is None:
        return rows.withColumn(out, local)
    totals = (rows.filter(F.col(GROUP_N) > chunk_rows).groupBy(key, CHUNK)
              .agg(F.sum(value).alias("_t")))
    wc = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(_UNB_PRE, -1)
    carry = totals.select(key, CHUNK, F.coalesce(F.sum("_t").over(wc), F.lit(0.0)).alias("_c"))
    return (rows.join(F.broadcast(carry), [key, CHUNK], "left")
            .withColumn(out, local + F.coalesce(F.col("_c"), F.lit(0.0))).drop("_c"))


def path_integral(rows: DataFrame, chunk_rows: int | None, weights: Sequence[float] | None = None,
                  roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """One row per run and knot `s`: h(0) = 0 and h(s) = h(s-1) + the weighted
    sum of increments from knot s-1 to s (NULL increments count as 0)."""
    key, time = roles.key, roles.time
    controls, states = roles.controls(rows.columns), roles.states(rows.columns)
    weights = list(weights or default_weights(rows.columns, roles))
    if len(weights) != 1 + len(controls) + len(states):
        raise ValueError("one weight per path channel: time, controls, states")
    wt, ww, wx = weights[0], weights[1:1 + len(controls)], weights[1 + len(controls):]
    base = _with_neighbour_rows(rows, [time, *controls, *states], key, chunk_rows)

    def z(e: Column) -> Column:
        return F.coalesce(e, F.lit(0.0))

    flow = z(F.col(time) - F.col(f"_prev_{time}")) * wt
    for c, a in zip(states, wx):
        flow = flow + z(F.col(c) - F.col(f"_prev_{c}")) * a
    for c, a in zip(controls, ww):   # zero, or NULL when the control is missing
        flow = flow + z(F.col(f"_prev_{c}") - F.col(f"_prev_{c}")) * a
    jump = F.lit(0.0)
    for c, a in zip(controls, ww):
        jump = jump + z(F.col(c) - F.col(f"_prev_{c}")) * a
    for c, a in zip(states, wx):
        jump = jump + z(F.col(c) - F.col(c)) * a
    first = F.col(POS) == 0
    stepped = base.select(key, POS, GROUP_N, CHUNK,
                          F.when(first, 0.0).otherwise(flow).alias("_flow"),
                          F.when(first, 0.0).otherwise(jump).alias("_jump"))
    stepped = stepped.withColumn("_inc", F.col("_flow") + F.col("_jump"))
    summed = running_sum(stepped, "_inc", "_h", key, chunk_rows)
    i = F.col(POS)
    knots = F.when(i == 0, F.array(F.struct((2 * i).cast("int").alias("s"),
                                            F.col("_h").alias("h")))).otherwise(
        F.array(F.struct((2 * i - 1).cast("int").alias("s"), (F.col("_h") - F.col("_jump")).alias("h")),
                F.struct((2 * i).cast("int").alias("s"), F.col("_h").alias("h"))))
    return summed.select(key, F.explode(knots).alias("k")).select(key, "k.*")


def resample_runs(rows: DataFrame, step: float, chunk_rows: int | None,
                  roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Each run on the grid `g = t_first + k*step` while `g <= t_last`.

    Each sample owns the grid points in `[t_i, t_(i+1))` (the last sample only
    its own time), so controls hold the value of the last sample at or before
    `g`.  States interpolate linearly between the nearest samples before and
    after `g` with a value; exact at a sample time; NULL outside them.
    """
    if not step > 0:
        raise ValueError("step must be positive")
    key, time = roles.key, roles.time
    controls, states = roles.controls(rows.columns), roles.states(rows.columns)
    pts = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(time).alias("t"), F.col(c).alias("x")))
           for c in states}
    edge_values = {**pts, time: F.col(time)}
    base = _with_neighbour_rows(rows, [time], key, chunk_rows, prev=False, nxt=True)
    base = with_chunk_edges(base, [key], edge_values, chunk_rows)
    w = chunk_window([key])
    # The nearest later point is the last one seen walking the run backwards:
    # a growing frame, computed in one pass.
    w_back = Window.partitionBy(key, CHUNK).orderBy(F.desc(POS)).rowsBetween(_UNB_PRE, -1)
    t0 = F.coalesce(F.col(f"{time}__first"),
                    F.first(time).over(w.rowsBetween(_UNB_PRE, _UNB_FOL)))
    extra = [t0.alias("_t0")]
    for c, p in pts.items():
        before = F.coalesce(F.last(p, True).over(w.rowsBetween(_UNB_PRE, 0)),
                            F.col(f"{c}__before"))
        after = F.coalesce(F.last(p, True).over(w_back), F.col(f"{c}__after"))
        extra += [before.alias(f"_b_{c}"), after.alias(f"_a_{c}")]
    base = base.select(key, time, F.col(f"_next_{time}").alias("_tn"), *controls, *extra)
    t, tn, t0c = F.col(time), F.col("_tn"), F.col("_t0")
    lo = F.ceil((t - t0c) / step).cast("long")
    hi = F.when(tn.isNull(), lo).otherwise(F.floor((tn - t0c) / step).cast("long"))
    grid = base.select("*", F.explode(F.sequence(lo - 1, hi + 1)).alias("_k"))
    g = t0c + F.col("_k") * F.lit(step)
    owned = (F.col("_k") >= 0) & (g >= t) & F.when(tn.isNull(), g <= t).otherwise(g < tn)
    grid = grid.withColumn("_g", g).filter(owned)

    def interp(c: str) -> Column:
        b, a, gg = F.col(f"_b_{c}"), F.col(f"_a_{c}"), F.col("_g")
        return (F.when(b["t"] == gg, b["x"])
                .when(a.isNotNull() & b.isNotNull(),
                      b["x"] + (gg - b["t"]) * (a["x"] - b["x"]) / (a["t"] - b["t"])))

    return grid.select(key, F.col("_k").cast("int").alias("k"), F.col("_g").alias(time),
                       *[F.col(c) for c in controls], *[interp(c).alias(c) for c in states])
