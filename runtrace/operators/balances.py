"""Per-run static features, substrate balances and cell-population features.

All of these are one window pass (for the trapezoid integrals) followed by one
grouped aggregation per run, so a run report needs a single exchange on the
run id plus a small partial-aggregate exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtrace.functions.ordering import POS
from runtrace.operators.integrals import trapezoid_aggs, with_trapezoid_terms
from runtrace.roles import DEFAULT_ROLES, RunRoles

# Substrate state column and the control column that feeds it.
FEED_PAIRS = (("x_glc", "w_feed_glc"), ("x_gln", "w_feed_gln"))
VCD, LYSED = "x_vcd", "x_lysed"
TCD = "bio_total_cell_density"


def total_cell_density(vcd: str = VCD, lysed: str = LYSED) -> Column:
    """Viable density corrected for the lysed fraction: vcd / (1 - lysed) when
    both are present and 0 <= lysed < 1, else NULL."""
    v, l_ = F.col(vcd), F.col(lysed)
    ok = v.isNotNull() & l_.isNotNull() & (l_ >= 0) & (l_ < 1)
    return F.when(ok, v / (F.lit(1.0) - l_))


def first_in_order(c: Column) -> Column:
    """Value on the run's first row, NULL kept."""
    return F.min_by(c, F.col(POS))


def last_in_order(c: Column) -> Column:
    return F.max_by(c, F.col(POS))


def first_non_null(c: Column) -> Column:
    return F.min_by(c, F.when(c.isNotNull(), F.col(POS)))


def static_aggs(rows: DataFrame, roles: RunRoles = DEFAULT_ROLES) -> list[Column]:
    cols = [first_non_null(F.col(z)).alias(z) for z in roles.statics(rows.columns)]
    return cols + meta_aggs(roles)


def meta_aggs(roles: RunRoles = DEFAULT_ROLES) -> list[Column]:
    return [F.max(roles.time).alias("duration_observed"),
            F.count(F.lit(1)).cast("double").alias("n_timepoints")]


def feed_pairs(columns) -> list[tuple[str, str]]:
    return [(s, f) for s, f in FEED_PAIRS if s in columns and f in columns]


def has_cell_density(columns) -> bool:
    return VCD in columns and LYSED in columns


def integral_inputs(columns) -> dict[str, Column]:
    """Series integrated by the balance features: the feeds and the total cell density."""
    values = {f: F.col(f) for _, f in feed_pairs(columns)}
    if has_cell_density(columns):
        values[TCD] = total_cell_density()
    return values


def balance_aggs(columns) -> list[Column]:
    """Substrate and cell-density aggregates over rows carrying trapezoid terms."""
    aggs: list[Column] = []
    for s, f in feed_pairs(columns):
        aggs.append(first_in_order(F.col(s)).alias(f"bio_{s}_initial"))
        aggs.append(last_in_order(F.col(s)).alias(f"bio_{s}_final"))
        aggs += trapezoid_aggs(f, f"bio_{s}_total_fed")
    if has_cell_density(columns):
        tcd = F.col(f"_pt_{TCD}")["x"]
        aggs += [first_in_order(tcd).alias(f"{TCD}_initial"),
                 last_in_order(tcd).alias(f"{TCD}_final"),
                 F.max(tcd).alias(f"{TCD}_max")]
        aggs += trapezoid_aggs(TCD, f"{TCD}_auc")
    return aggs


def balance_columns(columns) -> list[Column]:
    """Final projection of the balance families in model order."""
    out: list[Column] = []
    for s, _ in feed_pairs(columns):
        ini, fed = F.col(f"bio_{s}_initial"), F.col(f"bio_{s}_total_fed")
        out += [ini.alias(f"bio_{s}_initial"), F.col(f"bio_{s}_final"), fed,
                (ini + fed).alias(f"bio_{s}_initial_plus_fed"),
                (ini + fed - F.col(f"bio_{s}_final")).alias(f"bio_{s}_apparent_consumed")]
    if has_cell_density(columns):
        out += [F.col(f"{TCD}_{p}") for p in ("initial", "final", "max", "auc")]
    return out


def balance_table(rows: DataFrame, chunk_rows: int | None, roles: RunRoles = DEFAULT_ROLES,
                  with_meta: bool = True) -> DataFrame:
    """Per run: duration and sample count, substrate balances and cell density."""
    terms = with_trapezoid_terms(rows, integral_inputs(rows.columns), chunk_rows, roles)
    aggs = (meta_aggs(roles) if with_meta else []) + balance_aggs(rows.columns)
    per_run = terms.groupBy(roles.key).agg(*aggs)
    meta = [F.col("duration_observed"), F.col("n_timepoints")] if with_meta else []
    return per_run.select(roles.key, *meta, *balance_columns(rows.columns))


def substrate_balance(rows: DataFrame, chunk_rows: int | None, roles: RunRoles = DEFAULT_ROLES):
    cols = [c for c in rows.columns if not (c == VCD or c == LYSED)]
    return balance_table(rows.select(*cols), chunk_rows, roles, with_meta=False)


def cell_density_features(rows: DataFrame, chunk_rows: int | None, roles: RunRoles = DEFAULT_ROLES):
    feeds = {f for _, f in FEED_PAIRS}
    cols = [c for c in rows.columns if c not in feeds]
    return balance_table(rows.select(*cols), chunk_rows, roles, with_meta=False)


def static_features(rows: DataFrame, roles: RunRoles = DEFAULT_ROLES) -> DataFrame:
    """Per run: first non-NULL value of each static in time order, the largest
    time and the number of samples (repeated times included)."""
    return rows.groupBy(roles.key).agg(*static_aggs(rows, roles))
