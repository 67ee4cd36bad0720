"""Positions and ordered scans within runs that stay balanced under skew.

Most per-run work needs the samples of a run in time order: positions, the
previous sample, a forward fill, a running sum.  A plain window partitioned by
the run id sends a whole run to one task, which fails when one run holds a
large share of all rows.  The helpers here bound every window partition:

* `order_within_groups` gives each row its 0-based position and its group
  size.  Groups up to `chunk_rows` rows use an ordinary window.  Larger groups
  (at most `total_rows / chunk_rows` of them, so their ids are a bounded
  broadcast) are range-partitioned over their sort key, numbered inside each
  range partition, and shifted by the sizes of the earlier partitions.
* Every ordered window then runs over `(group, chunk)` with
  `chunk = pos div chunk_rows`.  Values that cross a chunk edge (the last
  non-NULL value before a chunk, the first after it, the rows next to its
  edges) come from a per-chunk summary of the multi-chunk groups, which holds
  at most `total_rows / chunk_rows` rows and is broadcast.

For ordinary runs (a few hundred samples) every run is one chunk and the plan
is a single window exchange.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtrace.session import materialize, shuffle_partitions

DEFAULT_CHUNK_ROWS = 1 << 20

POS = "pos"
GROUP_N = "run_n"
CHUNK = "chunk"

_UNB_PRE = Window.unboundedPreceding
_UNB_FOL = Window.unboundedFollowing


def order_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                        chunk_rows: int = DEFAULT_CHUNK_ROWS, pos_col: str = POS,
                        n_col: str = GROUP_N, chunk_col: str | None = CHUNK,
                        checkpoint: bool = True, one_chunk: bool = False) -> tuple[DataFrame, bool]:
    """Add the 0-based position of each row within its group and the group size.

    Returns the rows and whether any group spans more than one chunk.
    `order` must make rows unique within a group (end it with a unique id).
    Large groups are numbered through a range partitioning; the numbered rows
    are checkpointed so that positions never change on recomputation.
    `one_chunk` states that no group exceeds `chunk_rows`, which saves counting them.
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    large = large_groups(df, keys, chunk_rows, n_col)
    large_rows = 0 if one_chunk else large.agg(F.sum(n_col).alias("rows")).first()["rows"] or 0

    w = Window.partitionBy(*keys).orderBy(*order)
    small = (df.join(F.broadcast(large.select(*keys)), keys, "left_anti") if large_rows
             else df)
    small = (small.withColumn(pos_col, (F.row_number().over(w) - 1).cast("long"))
             .withColumn(n_col, F.count(F.lit(1)).over(w.rowsBetween(_UNB_PRE, _UNB_FOL))))
    if not large_rows:
        out = small.select(*df.columns, pos_col, n_col)
        if checkpoint:
            out = materialize(out)
    else:
        parts = max(shuffle_partitions(spark), math.ceil(large_rows / chunk_rows))
        big = (df.join(F.broadcast(large), keys, "inner")
               .repartitionByRange(parts, *keys, *order)
               .sortWithinPartitions(*keys, *order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_ord", F.monotonically_increasing_id()))
        big = materialize(big)
        segments = (big.groupBy("_part", *keys)
                    .agg(F.min("_ord").alias("_first"), F.count(F.lit(1)).alias("_size")))
        ws = Window.partitionBy(*keys).orderBy("_part")
        segments = segments.withColumn(
            "_offset", F.coalesce(F.sum("_size").over(ws.rowsBetween(_UNB_PRE, -1)), F.lit(0)))
        big = (big.join(F.broadcast(segments.select("_part", *keys, "_first", "_offset")),
                        ["_part", *keys])
               .withColumn(pos_col, (F.col("_ord") - F.col("_first") + F.col("_offset")).cast("long"))
               .drop("_part", "_ord", "_first", "_offset"))
        # Stated as a filter, so that jobs which pick out the large groups don't read the others again.
        out = small.filter(F.col(n_col) <= chunk_rows).unionByName(big.select(*small.columns))
        out = out.select(*df.columns, pos_col, n_col)
        if checkpoint:
            out = materialize(out)
    if chunk_col:
        out = out.withColumn(chunk_col, F.floor(F.col(pos_col) / F.lit(chunk_rows)).cast("long"))
    return out, bool(large_rows)


def large_groups(df: DataFrame, keys: Sequence[str], chunk_rows: int, n_col: str = GROUP_N) -> DataFrame:
    """The groups of more than `chunk_rows` rows and their sizes."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n_col)).filter(F.col(n_col) > chunk_rows)


def chunk_window(keys: Sequence[str], chunk_col: str = CHUNK, pos_col: str = POS):
    return Window.partitionBy(*keys, chunk_col).orderBy(pos_col)


def chunk_edges(rows: DataFrame, keys: Sequence[str], values: dict[str, Column],
                chunk_rows: int, n_col: str = GROUP_N, chunk_col: str = CHUNK,
                pos_col: str = POS) -> DataFrame:
    """Per chunk of the multi-chunk groups, non-NULL values across its edges.

    For each named expression: `{name}__before` is its last non-NULL value in
    earlier chunks, `{name}__after` its first non-NULL value in later chunks and
    `{name}__first` its first non-NULL value in the whole group.  The result
    has at most `total_rows / chunk_rows` rows.
    """
    keys = list(keys)
    multi = rows.filter(F.col(n_col) > chunk_rows)
    aggs = []
    for name, expr in values.items():
        aggs.append(F.max_by(expr, F.when(expr.isNotNull(), F.col(pos_col))).alias(f"{name}__last"))
        aggs.append(F.min_by(expr, F.when(expr.isNotNull(), F.col(pos_col))).alias(f"{name}__head"))
    summary = multi.groupBy(*keys, chunk_col).agg(*aggs)
    w = Window.partitionBy(*keys).orderBy(chunk_col)
    # The first value after a chunk is the last one seen walking backwards
    # (a growing frame, one pass).
    w_back = Window.partitionBy(*keys).orderBy(F.desc(chunk_col)).rowsBetween(_UNB_PRE, -1)
    cols = [*keys, chunk_col]
    out = summary
    for name in values:
        out = (out
               .withColumn(f"{name}__before",
                           F.last(f"{name}__last", True).over(w.rowsBetween(_UNB_PRE, -1)))
               .withColumn(f"{name}__after",
                           F.last(f"{name}__head", True).over(w_back))
               .withColumn(f"{name}__first",
                           F.first(f"{name}__head", True).over(w.rowsBetween(_UNB_PRE, _UNB_FOL))))
        cols += [f"{name}__before", f"{name}__after", f"{name}__first"]
    return out.select(*cols)


def with_chunk_edges(rows: DataFrame, keys: Sequence[str], values: dict[str, Column],
                     chunk_rows: int | None, chunk_col: str = CHUNK) -> DataFrame:
    """Join `chunk_edges` onto the rows; rows of one-chunk groups get NULLs.

    `chunk_rows=None` states that every group is a single chunk, so the edge
    columns are NULL without a summary job.
    """
    if chunk_rows is None:
        return rows.select("*", *[F.lit(None).cast(expr_type(rows, e)).alias(f"{n}__{s}")
                                  for n, e in values.items()
                                  for s in ("before", "after", "first")])
    edges = chunk_edges(rows, keys, values, chunk_rows, chunk_col=chunk_col)
    return rows.join(F.broadcast(edges), [*keys, chunk_col], "left")


def expr_type(df: DataFrame, expr: Column):
    return df.select(expr.alias("_t")).schema["_t"].dataType


def chunk_tails(rows: DataFrame, keys: Sequence[str], values: dict[str, Column],
                width: int, chunk_rows: int, n_col: str = GROUP_N,
                chunk_col: str = CHUNK, pos_col: str = POS) -> DataFrame:
    """For the multi-chunk groups, the first and last `width` rows of each chunk.

    Output per (group, chunk): `{name}__prev_tail`, the last `width` values of
    the previous chunk in order, and `{name}__next_head`, the first `width`
    values of the next chunk.  Bounded by `total_rows / chunk_rows` rows.
    """
    keys = list(keys)
    multi = rows.filter(F.col(n_col) > chunk_rows)
    local = F.col(pos_col) - F.col(chunk_col) * F.lit(chunk_rows)
    chunk_len = F.least(F.lit(chunk_rows), F.col(n_col) - F.col(chunk_col) * F.lit(chunk_rows))
    aggs = []
    for name, expr in values.items():
        item = F.struct(F.col(pos_col).alias("p"), expr.alias("v"))
        aggs.append(F.array_sort(F.collect_list(F.when(local < width, item)))
                    .alias(f"{name}__head"))
        aggs.append(F.array_sort(F.collect_list(F.when(local >= chunk_len - width, item)))
                    .alias(f"{name}__tail"))
    summary = multi.groupBy(*keys, chunk_col).agg(*aggs)
    prev = summary.select(*keys, (F.col(chunk_col) + 1).alias(chunk_col),
                          *[F.transform(f"{n}__tail", lambda s: s["v"]).alias(f"{n}__prev_tail")
                            for n in values])
    nxt = summary.select(*keys, (F.col(chunk_col) - 1).alias(chunk_col),
                         *[F.transform(f"{n}__head", lambda s: s["v"]).alias(f"{n}__next_head")
                           for n in values])
    return prev.join(nxt, [*keys, chunk_col], "full")


def global_order_index(df: DataFrame, order: Sequence[str], index_col: str = "row_index",
                       checkpoint: bool = True) -> DataFrame:
    """Dense 0-based index of every row in a total order, without one-task sorts.

    Rows are range-partitioned on `order` (which must be unique), numbered
    within each partition, and shifted by the row counts of the earlier
    partitions; that table has one row per partition.
    """
    spark = df.sparkSession
    parts = shuffle_partitions(spark)
    r = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
         .withColumn("_part", F.spark_partition_id())
         .withColumn("_ord", F.monotonically_increasing_id()))
    r = materialize(r)
    sizes = r.groupBy("_part").agg(F.min("_ord").alias("_first"),
                                   F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_part")
    sizes = sizes.withColumn("_offset", F.coalesce(
        F.sum("_size").over(w.rowsBetween(_UNB_PRE, -1)), F.lit(0)))
    out = (r.join(F.broadcast(sizes.select("_part", "_first", "_offset")), "_part")
           .withColumn(index_col, (F.col("_ord") - F.col("_first") + F.col("_offset")).cast("long"))
           .drop("_part", "_ord", "_first", "_offset"))
    return materialize(out) if checkpoint else out
