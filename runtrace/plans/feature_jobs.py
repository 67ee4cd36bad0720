"""Growth-curve jobs, the model feature matrix and its catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runtrace.operators import balances, growth
from runtrace.operators import signals as sig
from runtrace.plans import sql_text
from runtrace.plans.signal_jobs import feature_column, part_signal_features
from runtrace.plans.tables import read_table, runs, titers
from runtrace.roles import DEFAULT_ROLES, RunRoles
from runtrace.sources.run_table import CleanRuns
from runtrace.sources.titers import valid_targets

GROWTH_CHANNEL = "x_vcd"
BALANCE_PARTS = ("initial", "final", "total_fed", "initial_plus_fed", "apparent_consumed")
DENSITY_PARTS = ("initial", "final", "max", "auc")

# Readable feature labels: these replacements, in this order, then every
# underscore becomes a space.
LABEL_REPLACEMENTS = (
    ("bio_total_cell_density_", "Total cell density "),
    ("bio_x_glc_", "Glc "),
    ("bio_x_gln_", "Gln "),
    ("tsfel_x_", ""),
    ("gompertz_x_", "Gompertz "),
)


def feature_label(name: Column) -> Column:
    """Readable label of a feature-name column."""
    out = name
    for old, new in LABEL_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.replace(out, F.lit("_"), F.lit(" "))


def feature_names(columns: Sequence[str], roles: RunRoles = DEFAULT_ROLES
                  ) -> list[tuple[str, str]]:
    """(feature, family) pairs a run table with these columns yields, in model order."""
    out = [(z, "static") for z in roles.statics(columns)]
    out += [("duration_observed", "static"), ("n_timepoints", "static")]
    for c in roles.states(columns):
        out += [(feature_column(c, n), "signal") for n in sig.FEATURE_NAMES]
    if GROWTH_CHANNEL in columns:
        out += [(f"gompertz_{GROWTH_CHANNEL}_{p}", "growth")
                for p in (*growth.PARAMS, "r2", "ok")]
    for s, _ in balances.feed_pairs(columns):
        out += [(f"bio_{s}_{p}", "substrate") for p in BALANCE_PARTS]
    if balances.has_cell_density(columns):
        out += [(f"{balances.TCD}_{p}", "cell_density") for p in DENSITY_PARTS]
    return out


def feature_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature columns the run table yields, in model order, with family and label."""
    columns = read_table(spark, tables_dir, "run_obs").columns
    rows = [(i, f, fam) for i, (f, fam) in enumerate(feature_names(columns))]
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("family", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    return df.select("position", "feature", "family", feature_label(F.col("feature")).alias("label"))


def feature_table(r: CleanRuns) -> DataFrame:
    """One row per run with every model feature, in model order."""
    key = r.roles.key

    def features(rows: DataFrame, edge_chunk_rows: int | None) -> DataFrame:
        statics = balances.static_features(rows, r.roles)
        signals = part_signal_features(rows, r.roles.states(r.columns), r.chunk_rows,
                                       edge_chunk_rows is not None, key)
        grown = growth.growth_features(rows, GROWTH_CHANNEL, r.roles)
        bal = balances.balance_table(rows, edge_chunk_rows, r.roles, with_meta=False)
        joined = statics.join(signals, key).join(grown, key).join(bal, key)
        return joined.select(key, *[f for f, _ in feature_names(r.columns, r.roles)])

    return r.by_part(features)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model features of every run and its valid titer (NULL without one)."""
    r = runs(spark, tables_dir, persist=True)
    targets = valid_targets(titers(spark, tables_dir))
    return feature_table(r).join(targets, r.roles.key, "left")


def growth_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligibility, starting values and bounds of each run's growth-curve fit."""
    r = runs(spark, tables_dir)
    return growth.growth_seed(r.rows, GROWTH_CHANNEL, r.roles)


def growth_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted growth curve of viable cell density per run, with fit quality."""
    r = runs(spark, tables_dir, persist=True)
    return growth.growth_features(r.rows, GROWTH_CHANNEL, r.roles)


def growth_curve_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted growth curves on 100 evenly spaced positions per run."""
    r = runs(spark, tables_dir, persist=True)
    fit = growth.growth_fit(r.rows, GROWTH_CHANNEL, r.roles)
    bounds = growth.growth_seed(r.rows, GROWTH_CHANNEL, r.roles).select(
        r.roles.key, "t_lo", "t_hi")
    return growth.growth_curve_grid(fit, bounds)


# Plain SQL restating `growth_seed`, used by the tests.
GROWTH_SEED_SQL = f"""WITH {sql_text.clean_cte()},
pts AS (SELECT exp_id, CAST(pos AS DOUBLE) AS t, greatest(x_vcd, 1e-3) AS yf FROM clean
        WHERE x_vcd IS NOT NULL),
agg AS (SELECT exp_id, count(*) AS n, min(t) AS tmin, max(t) AS tmax, min(yf) AS ymin,
          max(yf) AS ymax, list(yf ORDER BY t) AS ys, list(t ORDER BY t) AS ts FROM pts
        GROUP BY exp_id),
cut AS (SELECT *, list_position(list_transform(ys, lambda v: v >= top), true) - 1 AS cut FROM (
          SELECT *, list_sort(ys, 'DESC')[CAST(floor(0.05 * n) AS BIGINT) + 1] AS top FROM agg)),
slope AS (SELECT c.exp_id, regr_slope(ln(p.yf - 0.9 * c.ymin + 1e-3), p.t) AS s
          FROM cut c JOIN pts p ON p.exp_id = c.exp_id AND p.t <= c.ts[c.cut + 1]
          GROUP BY c.exp_id),
seed AS (SELECT c.*, greatest(ymax - ymin, 1e-3) AS rng,
           CASE WHEN cut = 0 THEN 0.01 ELSE s.s END AS slope,
           n >= 6 AND tmax > tmin AS eligible
         FROM cut c JOIN slope s USING (exp_id))
SELECT r.exp_id, coalesce(eligible, false) AS eligible,
  CASE WHEN eligible THEN n END AS n_points,
  CASE WHEN eligible THEN least(greatest(rng, 0.1 * rng), 3 * rng) END AS a,
  CASE WHEN eligible THEN 1.0 END AS b,
  CASE WHEN eligible THEN least(greatest(ts[cut + 1], tmin), tmax) END AS t_i,
  CASE WHEN eligible THEN least(greatest(greatest(slope, 0.01), 0.001), 5.0) END AS k_g,
  CASE WHEN eligible THEN least(greatest(0.9 * ymin, 0.0), ymin) END AS y0,
  CASE WHEN eligible THEN 0.1 * rng END AS a_lo, CASE WHEN eligible THEN 3 * rng END AS a_hi,
  CASE WHEN eligible THEN tmin END AS t_lo, CASE WHEN eligible THEN tmax END AS t_hi,
  CASE WHEN eligible THEN ymin END AS y0_hi
FROM (SELECT DISTINCT exp_id FROM clean) r LEFT JOIN seed USING (exp_id)"""
