"""Vector searches against brute force; token files against the tokenizer itself."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runtrace.llm import partition_index, token_files, topk_search


def vectors(spark, n):
    random = np.random.default_rng(3)
    values = random.normal(0, 1, (n, 8)) + random.integers(0, 4, (n, 1))
    values[n // 2:n // 2 + 30] = values[0]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(n, None), (n + 1, [float("nan")] * 8), (n + 2, [None] + [1.0] * 7), (n + 3, [1.0])]
    return values, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_largest_products_equal_brute_force(spark):
    values, table = vectors(spark, 700)
    whole = np.floor(values * 256).astype(int)
    want = set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want |= {(q, k, int(i), int(scores[i])) for k, i in enumerate(best, 1)}
    got = topk_search.largest_products(table, F.col("id") % 50 == 0).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert topk_search.largest_products(table.limit(0), F.col("id") % 50 == 0).count() == 0


def test_copied_queries_are_not_broadcast(spark):
    _, table = vectors(spark, 700)
    plan = topk_search.largest_products(table, F.col("id") % 50 == 0)._jdf.queryExecution()
    assert plan.toRdd().count() == 14 * 5
    assert "BroadcastHashJoin" not in plan.executedPlan().toString()


def test_nearest_rows_are_mostly_found(spark):
    values, table = vectors(spark, 3000)
    got = {}
    for r in partition_index.nearest(table, F.col("id") % 100 == 0, partitions=8, probes=4).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((values - values[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), far)) if i != q][:10]
        hits += sum(i in got[q] for i in best)
        assert len(got[q]) == 10 and all(np.isclose(far[i], s, atol=1e-12) for i, s in got[q].items())
    assert hits >= 0.9 * 300
    assert partition_index.nearest(table.limit(0), F.col("id") % 100 == 0).count() == 0


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's a TEST\n\tof  words", None, "", "Été à Σας İ", "<|endoftext|> a", "w " * 5000, "x y"]
    rows = [(30 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write(docs, str(tmp_path / "ids"), path, end_id=1, segment_ids=40)
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    got = token_files.read(spark, str(tmp_path / "ids")).orderBy("key").collect()
    for r, (key, text) in zip(got, sorted(rows), strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.key, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (key, start, len(want), want)
        start += len(want)
