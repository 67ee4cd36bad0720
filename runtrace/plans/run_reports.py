"""Per-run reports built from the cleaned run table.

Jobs that publish files take the folder as `out`; without it they make a new one in the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtrace.operators import balances, gaps, integrals, sequences
from runtrace.plans import sql_text
from runtrace.plans.tables import runs, titers
from runtrace.roles import DEFAULT_ROLES
from runtrace.sources.titers import valid_targets
from runtrace.streaming.incremental import new_store


def clean_run_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The cleaned run table: copies once, rows with a finite time, NaN and
    infinities as NULL, statics filled within each run, and `pos`, the 0-based
    position of the sample in its run.  Written to `{out}/rows`; distinct input rows
    that the cleaning set aside go to `{out}/quarantine` with a reason."""
    out = out or new_store(spark, "clean-runs")
    r = runs(spark, tables_dir, fill_statics=True)
    write_clean_run_table(r.table(), f"{out}/rows")
    write_run_report(r.quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/rows")


def fill_run_gaps(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The cleaned run table with missing control and state readings filled within each run,
    and `n_filled`, the cells filled per row.  Written to `{out}/rows` in the order of runs
    and samples; `{out}/usable_runs` tells how many runs with a valid titer the sequence
    model can use before and after."""
    out = out or new_store(spark, "filled-runs")
    r = runs(spark, tables_dir, fill_statics=True)
    write_clean_run_table(gaps.fill_gaps(r).select(*r.columns, gaps.N_FILLED, "pos"), f"{out}/rows")
    filled = spark.read.parquet(f"{out}/rows").drop("pos")
    targets = valid_targets(titers(spark, tables_dir))
    usable = sequences.model_ready(filled, targets, r.roles)[1]
    touched = filled.filter(F.col(gaps.N_FILLED) > 0).select(r.roles.key).distinct()
    before = usable.join(touched, r.roles.key, "left_anti").agg(F.count("*").alias("before"))
    after = usable.agg(F.count("*").alias("after"))
    write_run_report(before.crossJoin(after), f"{out}/usable_runs")
    return filled


def static_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: design scalars (first non-NULL value in time order), observed
    duration (largest time) and number of samples."""
    return balances.static_features(runs(spark, tables_dir).rows)


def run_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and channel: signed trapezoid integral over real time."""
    r = runs(spark, tables_dir)
    return r.by_part(integrals.run_auc)


def substrate_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: glucose and glutamine initial, final, fed and consumed."""
    r = runs(spark, tables_dir)
    return r.by_part(balances.substrate_balance)


def total_cell_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: viable cell density corrected for the lysed fraction."""
    rows = runs(spark, tables_dir).rows
    k = DEFAULT_ROLES
    return rows.select(k.row_id, k.key, k.time, balances.total_cell_density().alias("tcd"))


def cell_density_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: initial, final, maximum and time integral of total cell density."""
    r = runs(spark, tables_dir)
    return r.by_part(balances.cell_density_features)


def run_balance_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per run: duration, sample count, substrate balances, cell density and
    the run's titer when it has exactly one valid titer row.  Written to `out`."""
    out = out or new_store(spark, "run-balance-report")
    r = runs(spark, tables_dir)
    report = r.by_part(balances.balance_table)
    targets = valid_targets(titers(spark, tables_dir))
    write_run_report(report.join(targets, DEFAULT_ROLES.key, "left"), out)
    return spark.read.parquet(out)


def write_run_report(report: DataFrame, path: str) -> None:
    """Publish a per-run report table as parquet."""
    report.write.parquet(path)


def write_clean_run_table(table: DataFrame, path: str) -> None:
    """Write the cleaned table range-partitioned and sorted by run and position,
    so readers get runs in order without a global sort on one task."""
    (table.repartitionByRange(DEFAULT_ROLES.key, "pos")
     .sortWithinPartitions(DEFAULT_ROLES.key, "pos")
     .write.parquet(path))


# Plain SQL restating the jobs above, used by the tests.
RUN_BALANCE_REPORT_SQL = sql_text.balance_sql(with_meta=True, with_target=True)
SUBSTRATE_BALANCE_SQL = sql_text.balance_sql(with_meta=False, with_target=False,
                                             cell_density=False)
CELL_DENSITY_FEATURES_SQL = sql_text.balance_sql(with_meta=False, with_target=False,
                                                 substrate=False)
TOTAL_CELL_DENSITY_SQL = f"""WITH {sql_text.clean_cte()}
SELECT row_id, exp_id, time_day, {sql_text.tcd_expr()} AS tcd FROM clean"""
STATIC_FEATURES_SQL = f"""WITH {sql_text.clean_cte()}
SELECT exp_id, {", ".join(f"arg_min({z}, pos) AS {z}" for z in sql_text.STATICS)},
       max(time_day) AS duration_observed, CAST(count(*) AS DOUBLE) AS n_timepoints
FROM clean GROUP BY exp_id"""
RUN_AUC_SQL = f"""WITH {sql_text.clean_cte()}
""" + "\nUNION ALL\n".join(
    f"""SELECT r.exp_id, '{c}' AS channel, coalesce(n_{c}, 0) AS n_points, auc_{c} AS auc
FROM (SELECT DISTINCT exp_id FROM clean) r LEFT JOIN {sql_text.trapezoid_subquery('clean', c, c)}
USING (exp_id)""" for c in sql_text.CHANNELS)
CLEAN_RUN_TABLE_SQL = f"""WITH {sql_text.clean_cte()}
SELECT row_id, exp_id, time_day,
       {", ".join(
           f"coalesce(last_value({z} IGNORE NULLS) OVER (PARTITION BY exp_id ORDER BY pos "
           f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({z} IGNORE NULLS) "
           f"OVER (PARTITION BY exp_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND "
           f"UNBOUNDED FOLLOWING)) AS {z}" for z in sql_text.STATICS)},
       {", ".join(sql_text.CHANNELS)}, CAST(pos AS INTEGER) AS pos
FROM clean"""


def _filled_sql(c: str) -> str:
    """A control or state with its gaps filled, from the cleaned rows `c` with windows over them."""
    time = f"CASE WHEN {c} IS NOT NULL THEN time_day END"
    past, following = f"last_value({c} IGNORE NULLS) OVER past", f"first_value({c} IGNORE NULLS) OVER next"
    if c in sql_text.CONTROLS:
        return f"coalesce({past}, {following})"
    t0, t1 = f"last_value({time} IGNORE NULLS) OVER past", f"first_value({time} IGNORE NULLS) OVER next"
    return f"""CASE WHEN {c} IS NOT NULL THEN {c} WHEN {t0} IS NULL THEN {following}
         WHEN {t1} IS NULL OR {t1} = {t0} THEN {past}
         ELSE {past} + ({following} - {past}) * (time_day - {t0}) / ({t1} - {t0}) END"""


FILL_RUN_GAPS_SQL = f"""WITH clean AS ({CLEAN_RUN_TABLE_SQL}),
filled AS (SELECT row_id, exp_id, time_day, {", ".join(sql_text.STATICS)},
    {", ".join(f"{_filled_sql(c)} AS {c}" for c in sql_text.CHANNELS)},
    {" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in sql_text.CHANNELS)} AS gaps
  FROM clean WINDOW past AS (PARTITION BY exp_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    next AS (PARTITION BY exp_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT * EXCLUDE (gaps), CAST(gaps - ({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in sql_text.CHANNELS)})
  AS INTEGER) AS n_filled FROM filled"""
