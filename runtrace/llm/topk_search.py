"""Exact search for the rows with the largest inner products, skipping most blocks.

Within a task, rows that lie close together form small blocks, each with the largest
and smallest value of every dimension.  Summed over a query's dimensions, these bound
the score of any row in the block.  A query visits its blocks from the highest bound
down, scores their rows, and stops once the next bound is below its k-th best score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtrace.llm.block_search import best_matches, smallest, usable

SMALL_BLOCK = 64


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                     key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row with `is_query` (a condition on `id`) the `k` other rows with the
    largest inner product, over components turned into floor(`scale` * x).

    Returns `query_id`, `rank` from 1, `vec_id` and `score` (long); ties go to the smaller
    id.  NULL vectors and those with NULL or non-finite components take no part.  Rows
    that share a query's id are not among its results.  Scores must fit 63 bits.
    """
    rows = usable(vectors, key, vector).select(
        "id", F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector"),
        F.lit(0).alias("cell"))
    return best_matches(rows.filter(is_query), rows, pruned_products, k, "long", descending=True)


def pruned_products(query_ids, queries, ids, rows, k):
    """The k rows with the largest products per query, as positions and scores."""
    # Floating-point products of integers are exact below 2^53 and much faster.
    reach = float(np.abs(queries).max()) * float(np.abs(rows).max()) * rows.shape[1]
    kind = np.float64 if reach < 2 ** 53 else np.int64
    order = _coherent_order(rows)
    ids, forward, queries = ids[order], rows[order].astype(kind), queries.astype(kind)
    starts = np.arange(0, len(ids), SMALL_BLOCK)
    bounds = (np.maximum(queries, 0) @ np.maximum.reduceat(forward, starts).T
              + np.minimum(queries, 0) @ np.minimum.reduceat(forward, starts).T)
    inside, found = np.arange(SMALL_BLOCK), []
    for i, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
        visits = np.argsort(-bounds[i])
        best, scores, at, step = np.empty(0, dtype=np.int64), np.empty(0, dtype=kind), 0, 2
        while at < len(visits) and (len(best) < k or bounds[i, visits[at]] >= scores[-1]):
            new = (starts[visits[at:at + step], None] + inside).ravel()
            new = new[new < len(ids)]
            new = new[ids[new] != query_id]
            seen = np.concatenate((best, new))
            products = np.concatenate((scores, forward[new] @ query))
            top = smallest(-products, ids[seen], k)
            best, scores = seen[top], products[top]
            at, step = at + step, step * 2
        found.append((np.full(len(best), i), order[best], scores.astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _coherent_order(rows: np.ndarray, pivots: int = 128) -> np.ndarray:
    """An order in which rows near the same one of some evenly picked rows are together."""
    near = rows.astype(np.float64)
    near /= max(1.0, np.abs(near).max())
    chosen = near[np.linspace(0, len(near) - 1, min(pivots, len(near))).astype(int)]
    return np.argsort((near @ chosen.T - (chosen ** 2).sum(axis=1) / 2).argmax(axis=1), kind="stable")
