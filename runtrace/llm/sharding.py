"""Deal documents into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash inside each source, placed at their
fractional rank there (the middle row of every source at 0.5), and the sources
are merged by that fraction.  Any contiguous cut of the merged order then holds
each source in its overall proportion, so equal cuts make equal mixtures.

No source is sorted in one piece.  Ranks come from counts: rows fall into
`slices` ranges of their sort key, a row's rank is the number of rows in earlier
ranges plus its number inside its own range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interleave_shards(docs: DataFrame, shards: int, key: str = "doc_id",
                      stratum: str = "source", seed: int = 17,
                      slices: int = 1024) -> DataFrame:
    """Add `shard` (0 to `shards`-1) and `slot` (gapless from 0 in each shard).

    Shard sizes differ by one row at most.  A NULL source is a source of its own;
    rows with equal keys are ordered by their other columns, and rows equal in all
    columns are interchangeable.  With fewer rows than shards some shards stay
    empty; an empty table gives an empty result.  Input columns named `shard` or
    `slot` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.col(f"`{key}`").alias("key"),
        F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias("shuffled"),
        F.xxhash64(F.col(f"`{stratum}`")).alias("stratum"),
        F.xxhash64(*[F.col(f"`{c}`") for c in kept]).alias("tie"))
    bits = max(1, (slices - 1).bit_length())
    rows = rows.withColumn("slice", F.shiftrightunsigned("shuffled", 64 - bits))
    within = _ranked(rows, ["stratum"], ["shuffled", "key", "tie"])
    placed = within.select(
        "row", "key", "tie", "stratum", "shuffled",
        ((2 * F.col("rank") + 1) / (2 * F.col("total"))).alias("fraction"))
    placed = (placed.withColumn("slice", F.floor(F.col("fraction") * slices))
              .withColumn("all", F.lit(0)))
    merged = _ranked(placed, ["all"], ["fraction", "stratum", "shuffled", "key", "tie"])
    shard = F.expr(f"rank * {shards} div total")
    return merged.select(
        "row.*", shard.cast("int").alias("shard"),
        (F.col("rank") - F.expr(f"((rank * {shards} div total) * total + {shards - 1}) div {shards}"))
        .alias("slot"))


def _ranked(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add each row's 0-based `rank` in its group and the group's `total`; `slice`
    must not decrease along `order`."""
    by_slice = Window.partitionBy(*groups).orderBy("slice")
    offsets = (rows.groupBy(*groups, "slice").agg(F.count(F.lit(1)).alias("n"))
               .select(*groups, "slice",
                       (F.sum("n").over(by_slice) - F.col("n")).alias("before"),
                       F.sum("n").over(Window.partitionBy(*groups)).alias("total")))
    inside = Window.partitionBy(*groups, "slice").orderBy(*order)
    return (rows.withColumn("rank", F.row_number().over(inside) - 1)
            .join(offsets, [*groups, "slice"])
            .withColumn("rank", F.col("rank") + F.col("before")).drop("before", "slice"))
