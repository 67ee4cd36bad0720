"""Building blocks for the plain-SQL statements that restate jobs for testing.

The statements run on DuckDB over the input tables registered as views under
their own names.  They state what a job returns in the simplest row-at-a-time
form, without any of the job's partitioning, so tests can compare the two.
"""

from __future__ import annotations

from runtrace.roles import COLUMN_TO_PROJECT

MEASURES = list(COLUMN_TO_PROJECT)
STATICS = [c for c in MEASURES if c.startswith("z_")]
CONTROLS = [c for c in MEASURES if c.startswith("w_")]
STATES = [c for c in MEASURES if c.startswith("x_")]
CHANNELS = CONTROLS + STATES


def clean_cte(name: str = "clean") -> str:
    """Cleaned run rows: copies once, finite time, NaN and infinities as NULL,
    with `pos`, the 0-based position in the run by time then row id."""
    cells = ",\n         ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in MEASURES)
    return f"""{name} AS (
  SELECT row_id, exp_id, time_day,
         {cells},
         row_number() OVER (PARTITION BY exp_id ORDER BY time_day, row_id) - 1 AS pos
  FROM (SELECT DISTINCT * FROM run_obs) d
  WHERE time_day IS NOT NULL AND isfinite(time_day))"""


def valid_titer_cte(name: str = "titer") -> str:
    """Runs with exactly one titer row whose value is finite and above zero."""
    return f"""{name} AS (
  SELECT exp_id, max(y_titer) AS y_titer FROM run_titers GROUP BY exp_id
  HAVING count(*) = 1 AND isfinite(max(y_titer)) AND max(y_titer) > 0)"""


def tcd_expr() -> str:
    return ("CASE WHEN x_vcd IS NOT NULL AND x_lysed IS NOT NULL AND x_lysed >= 0 "
            "AND x_lysed < 1 THEN x_vcd / (1 - x_lysed) END")


def trapezoid_subquery(src: str, expr: str, label: str) -> str:
    """Per run: `n_{label}` non-NULL points and `auc_{label}`, the trapezoid
    integral over time between consecutive non-NULL points."""
    return f"""(SELECT exp_id, count(*) AS n_{label},
          CASE WHEN count(*) >= 2 THEN sum((t - pt) * (x + px) / 2) END AS auc_{label}
   FROM (SELECT exp_id, time_day AS t, {expr} AS x,
                lag(time_day) OVER w AS pt, lag({expr}) OVER w AS px
         FROM {src} WHERE {expr} IS NOT NULL
         WINDOW w AS (PARTITION BY exp_id ORDER BY pos)) q
   GROUP BY exp_id) AS tr_{label}"""


def balance_sql(with_meta: bool, with_target: bool, substrate: bool = True,
                cell_density: bool = True) -> str:
    """Per-run substrate balances and cell-density features."""
    joins, cols = [], ["c.exp_id"]
    aggs = ["exp_id", "max(time_day) AS duration_observed",
            "CAST(count(*) AS DOUBLE) AS n_timepoints"]
    if with_meta:
        cols += ["duration_observed", "n_timepoints"]
    if substrate:
        for s, f in (("x_glc", "w_feed_glc"), ("x_gln", "w_feed_gln")):
            aggs += [f"arg_min_null({s}, pos) AS {s}_ini", f"arg_max_null({s}, pos) AS {s}_fin"]
            joins.append(f"LEFT JOIN {trapezoid_subquery('clean', f, f)} USING (exp_id)")
            cols += [f"{s}_ini AS bio_{s}_initial", f"{s}_fin AS bio_{s}_final",
                     f"auc_{f} AS bio_{s}_total_fed",
                     f"{s}_ini + auc_{f} AS bio_{s}_initial_plus_fed",
                     f"{s}_ini + auc_{f} - {s}_fin AS bio_{s}_apparent_consumed"]
    if cell_density:
        tcd = tcd_expr()
        aggs += [f"arg_min_null({tcd}, pos) AS tcd_ini", f"arg_max_null({tcd}, pos) AS tcd_fin",
                 f"max({tcd}) AS tcd_max"]
        joins.append(f"LEFT JOIN {trapezoid_subquery('clean', tcd, 'tcd')} USING (exp_id)")
        cols += ["tcd_ini AS bio_total_cell_density_initial",
                 "tcd_fin AS bio_total_cell_density_final",
                 "tcd_max AS bio_total_cell_density_max",
                 "auc_tcd AS bio_total_cell_density_auc"]
    ctes = [clean_cte()]
    if with_target:
        ctes.append(valid_titer_cte())
        joins.append("LEFT JOIN titer USING (exp_id)")
        cols.append("titer.y_titer")
    body = "\n".join(joins)
    return f"""WITH {",\n".join(ctes)},
per_run AS (SELECT {", ".join(aggs)} FROM clean GROUP BY exp_id)
SELECT {", ".join(cols)}
FROM per_run c
{body}"""
