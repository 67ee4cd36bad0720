"""Filling gaps in the readings of a run from the run's own other readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtrace.functions.ordering import CHUNK, POS, chunk_window, with_chunk_edges
from runtrace.roles import RunRoles
from runtrace.sources.run_table import CleanRuns, fill_within_runs

N_FILLED = "n_filled"


def fill_gaps(r: CleanRuns) -> DataFrame:
    """Cleaned rows without the gaps that their runs can fill, and `n_filled`, the number of
    cells filled in the row.

    A control keeps the value set last, or takes the first one later on.  A state lies on
    the straight line over time between its readings before and after; beside only one
    reading, or between two of the same time, it takes the earlier one there is.  A column
    without any reading in a run stays NULL.
    """
    controls, states = r.roles.controls(r.columns), r.roles.states(r.columns)

    def fill(rows: DataFrame, chunk_rows: int | None) -> DataFrame:
        gaps = rows.withColumn("_gaps", _missing(controls + states))
        filled = fill_within_runs(gaps, controls, r.roles.key, chunk_rows)
        filled = _between_readings(filled, states, r.roles, chunk_rows)
        return filled.withColumn(N_FILLED, (F.col("_gaps") - _missing(controls + states)).cast("int")).drop("_gaps")

    return r.by_part(fill)


def _missing(columns: list[str]) -> Column:
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def _between_readings(rows: DataFrame, states: list[str], roles: RunRoles, chunk_rows: int | None) -> DataFrame:
    key, time = roles.key, F.col(roles.time)
    readings = {c: F.when(F.col(c).isNotNull(), F.struct(time.alias("t"), F.col(c).alias("v"))) for c in states}
    edged = with_chunk_edges(rows, [key], readings, chunk_rows)
    so_far = chunk_window([key]).rowsBetween(Window.unboundedPreceding, 0)
    # The next reading is the last one seen walking backwards, so that both frames only grow.
    from_end = Window.partitionBy(key, CHUNK).orderBy(F.desc(POS)).rowsBetween(Window.unboundedPreceding, 0)
    known = edged.select("*", *[F.coalesce(F.last(e, True).over(so_far), F.col(f"{c}__before")).alias(f"{c}__past")
                                for c, e in readings.items()])
    known = known.select("*", *[F.coalesce(F.last(e, True).over(from_end), F.col(f"{c}__after")).alias(f"{c}__next")
                                for c, e in readings.items()])

    def filled(c: str) -> Column:
        past, following = F.col(f"{c}__past"), F.col(f"{c}__next")
        share = F.try_divide(time - past["t"], following["t"] - past["t"])
        line = past["v"] + (following["v"] - past["v"]) * share
        return F.coalesce(F.col(c), line, past["v"], following["v"]).alias(c)

    return known.select(*[filled(c) if c in states else F.col(c) for c in rows.columns])
