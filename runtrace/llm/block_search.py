"""Compare query vectors with all rows, block by block.

Rows are packed into blocks of bounded size and queries into batches; each batch meets
each block of its cell in a task of its own, which returns only the best few rows per
query.  Nothing is compared row by row in Spark, and no task holds more than a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtrace.session import ship_package

#: (query ids, queries, row ids, rows, k) to (query positions, row positions, scores).
Kernel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int],
                  tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """`id` and `vector` (doubles) of the rows whose vector is complete and finite.

    Vectors whose length is not the table's most common one are left out too.
    """
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"),
                          F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.coalesce(bad, F.lit(True)))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (sizes["n"] if sizes else 0))


def best_matches(queries: DataFrame, rows: DataFrame, kernel: Kernel, k: int, score_type: str,
                 descending: bool, block: int = 8192, batch: int = 1024) -> DataFrame:
    """The `k` best rows of each query: `query_id`, `rank` from 1, `vec_id`, `score`.

    Both tables have `id`, `vector` and a `cell`; a query meets the rows of its cells.
    There may be few cells only: their sizes come to the driver.  Ties go to the smaller
    id.  Queries that meet no row but their own have no result.
    """
    ship_package(rows.sparkSession)

    def parts(table, size):
        return {r["cell"]: math.ceil(r["count"] / size) for r in table.groupBy("cell").count().collect()}

    def dealt(table, of, salt):
        if not of:
            return F.lit(0)
        pieces = F.element_at(F.create_map(*[F.lit(x) for p in of.items() for x in p]), F.col("cell"))
        return F.pmod(F.xxhash64(F.lit(salt), "id"), pieces.cast("long")).cast("int")

    blocks, batches = parts(rows, block), parts(queries, batch)
    member = F.collect_list(F.struct("id", "vector"))
    packed = (rows.withColumn("block", dealt(rows, blocks, 1)).groupBy("cell", "block")
              .agg(member.alias("rows")))
    asked = (queries.filter(F.col("cell").isin(list(blocks)))
             .withColumn("batch", dealt(queries, batches, 2)).groupBy("cell", "batch")
             .agg(member.alias("queries")))
    last = F.element_at(F.create_map(*[F.lit(x) for c, n in blocks.items() for x in (c, n - 1)]),
                        F.col("cell")) if blocks else F.lit(0)
    asked = asked.select("cell", "queries", F.explode(F.sequence(F.lit(0), last)).alias("block"))

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for q, r in zip(part.column("queries"), part.column("rows"), strict=True):
                (query_ids, q), (ids, r) = _unpack(q), _unpack(r)
                at, found, scores = kernel(query_ids, q, ids, r, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[at]), pa.array(ids[found]), pa.array(scores)],
                    ["query_id", "vec_id", "score"])

    # Queries are copied to every block here: far too much to broadcast, though Spark takes
    # it for as little as the queries before they were copied.
    found = (asked.join(packed.hint("merge"), ["cell", "block"]).select("queries", "rows")
             .mapInArrow(search, f"query_id long, vec_id long, score {score_type}"))
    order: Column = F.desc("score") if descending else F.asc("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _unpack(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    values = members.values
    ids = values.field("id").to_numpy()
    return ids, values.field("vector").flatten().to_numpy().reshape(len(ids), -1)


def smallest(values: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k smallest values, ties to the smaller id."""
    if len(values) > k:
        near = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    else:
        near = np.arange(len(values))
    return near[np.lexsort((ids[near], values[near]))[:k]]
