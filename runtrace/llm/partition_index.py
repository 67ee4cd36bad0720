"""Approximate nearest neighbours over partitions learned from a neighbour graph.

On a bounded sample, each vector is linked to its nearest neighbours, and the graph is
split into parts of equal size that cut few links.  A small classifier learns in which
parts a vector and its neighbours lie.  It then places every row of the table in its most probable part
and sends a query to the few most probable ones, where rows are compared exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtrace.llm.block_search import best_matches, smallest, usable
from runtrace.session import ship_package


class Router(NamedTuple):
    """A network with one hidden layer; its outputs are the parts' log odds."""
    centre: np.ndarray
    spread: float
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    def odds(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.centre) / self.spread @ self.w1 + self.b1, 0)
        return hidden @ self.w2 + self.b2


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, partitions: int = 32,
            probes: int = 22, sample: int = 8192, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """For every row with `is_query` (a condition on `id`) the `k` nearest other rows found.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`, the Euclidean distance; ties
    go to the smaller id.  The index is fitted on at most about `sample` rows and holds
    all rows; each query sees the rows of `probes` of the `partitions`.  NULL and zero
    vectors and those with NULL or non-finite components take no part.  Small tables are
    one partition, which makes the search exact.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors, key, vector).filter(F.exists("vector", lambda x: x != 0))
    n = rows.count()
    if n <= 64 * partitions:
        rows = rows.withColumn("cell", F.lit(0))
        return best_matches(rows.filter(is_query), rows, exact_distances, k, "double", False)
    drawn = F.pmod(F.xxhash64("id", F.lit("index sample")), F.lit(1 << 30))
    seen = rows.filter(drawn < min(1.0, sample / n) * (1 << 30))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pd.concat(batches).sort_values("id")
        if len(own):
            yield pd.DataFrame({"router": [pickle.dumps(fit_router(np.stack(own["vector"]), partitions))]})

    # The sample is bounded, so one task can fit the index; only the classifier comes back.
    router = pickle.loads(seen.repartition(1).mapInPandas(fit, "router binary").first()["router"])

    def routed(count: int):
        @F.pandas_udf("array<int>")
        def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                odds = router.odds(np.stack(batch.to_numpy()))
                yield pd.Series(list(np.argsort(-odds, axis=1, kind="stable")[:, :count].astype(np.int32)))
        return F.explode(route("vector")).alias("cell")

    # Some queries' parts may hold fewer than k rows; parts are of equal size, so that
    # takes a table of a few rows, which is searched whole above.
    return best_matches(rows.filter(is_query).select("id", "vector", routed(probes)),
                        rows.select("id", "vector", routed(1)), exact_distances, k, "double", False)


def exact_distances(query_ids, queries, ids, rows, k):
    """The k nearest rows per query, as positions and distances."""
    lengths = (rows ** 2).sum(axis=1)
    found = []
    for i, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
        own = (query ** 2).sum()
        rough = lengths - 2 * (rows @ query) + own
        rough[ids == query_id] = np.inf
        count = min(k, int((ids != query_id).sum()))
        if not count:
            continue
        # Rounding may swap near ties; all rows that could be among the k are measured.
        limit = np.partition(rough, count - 1)[count - 1]
        near = np.flatnonzero(rough <= limit + 1e-12 * (own + lengths.max()))
        exact = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
        top = smallest(exact, ids[near], count)
        found.append((np.full(count, i), near[top], exact[top]))
    if not found:
        return np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def fit_router(vectors: np.ndarray, partitions: int, neighbours: int = 50) -> Router:
    """Partition the sample's neighbour graph and learn the parts."""
    graph = _neighbour_graph(vectors, neighbours)
    return _learn(vectors, graph, balanced_parts(vectors, graph, partitions), partitions)


def _neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """The positions of each vector's nearest others."""
    lengths, out = (vectors ** 2).sum(axis=1), []
    for at in range(0, len(vectors), 1024):
        rough = lengths - 2 * vectors[at:at + 1024] @ vectors.T
        rough[np.arange(len(rough)), at + np.arange(len(rough))] = np.inf
        out.append(np.argpartition(rough, neighbours, axis=1)[:, :neighbours])
    return np.concatenate(out)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, partitions: int,
                   turns: int = 20, slack: float = 1.1) -> np.ndarray:
    """Split the graph into parts of nearly equal size with few links between them.

    It starts from halves along the direction of largest spread, halved again.  Then
    vectors move to the part that most of their links lead to, those that gain most
    first, as long as that part has room.
    """
    n = len(vectors)
    parts = np.zeros(n, dtype=np.int64)
    queue = [(np.arange(n), 0, partitions)]
    while queue:
        members, first, count = queue.pop()
        if count == 1:
            parts[members] = first
            continue
        own = vectors[members] - vectors[members].mean(axis=0)
        along = own @ np.linalg.eigh(own.T @ own)[1][:, -1]
        low = count // 2
        order, cut = members[np.argsort(along, kind="stable")], len(members) * low // count
        queue += [(order[:cut], first, low), (order[cut:], first + low, count - low)]
    links = np.concatenate((np.stack((np.repeat(np.arange(n), graph.shape[1]), graph.ravel())),
                            np.stack((graph.ravel(), np.repeat(np.arange(n), graph.shape[1])))), axis=1)
    room = int(slack * n / partitions) + 1
    for _ in range(turns):
        votes = np.bincount(links[0] * partitions + parts[links[1]],
                            minlength=n * partitions).reshape(n, partitions)
        wanted = votes.argmax(axis=1)
        gain = votes[np.arange(n), wanted] - votes[np.arange(n), parts]
        sizes, moved = np.bincount(parts, minlength=partitions), 0
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[wanted[i]] < room:
                sizes[parts[i]] -= 1
                sizes[wanted[i]] += 1
                parts[i] = wanted[i]
                moved += 1
        if not moved:
            break
    return parts


def _learn(vectors: np.ndarray, graph: np.ndarray, parts: np.ndarray, partitions: int,
           hidden: int = 128, epochs: int = 10, rate: float = 0.003) -> Router:
    """Minibatch training with Adam on the cross entropy to the parts in which a vector
    and its neighbours lie."""
    places = np.column_stack((parts, parts[graph]))
    rows = np.repeat(np.arange(len(parts)), places.shape[1])
    wanted = np.bincount(rows * partitions + places.ravel(),
                         minlength=len(parts) * partitions).reshape(-1, partitions) / places.shape[1]
    random = np.random.default_rng(5)
    centre, spread = vectors.mean(axis=0), float(vectors.std()) or 1.0
    x, d = (vectors - centre) / spread, vectors.shape[1]
    w = [random.normal(0, (2 / d) ** 0.5, (d, hidden)), np.zeros(hidden),
         random.normal(0, (1 / hidden) ** 0.5, (hidden, partitions)), np.zeros(partitions)]
    first, second, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(x), 256):
            some = order[at:at + 256]
            inner = np.maximum(x[some] @ w[0] + w[1], 0)
            odds = inner @ w[2] + w[3]
            error = np.exp(odds - odds.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error = (error - wanted[some]) / len(some)
            back = (error @ w[2].T) * (inner > 0)
            step += 1
            for p, m, v, g in zip(w, first, second, (x[some].T @ back, back.sum(axis=0),
                                                     inner.T @ error, error.sum(axis=0)), strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Router(centre, spread, *w)
