"""Collocations, near duplicates and whitening on small rows against plain restatements."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runtrace.llm import collocations, jobs, minhash, whitening


def counted_phrases(rows, least, absorbed=80, top=2000):
    """The collocations by listing every phrase of one to four words."""
    found, totals, out = defaultdict(Counter), Counter(), set()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang or "und"] += len(words)
            for at, n in itertools.product(range(len(words)), range(1, 5)):
                if at + n <= len(words):
                    found[lang or "und"][tuple(words[at:at + n])] += 1
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p))
                  for i in range(len(p) - n + 1) if 100 * a >= absorbed * counts[p[i:i + n]]}
        scored = []
        for p, a in frequent.items():
            score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), a, counts[p[:k]], counts[p[k:]], score))
        out |= {(lang, i, s[2].decode(), *s[3:6], totals[lang], s[6]) for i, s in enumerate(sorted(scored)[:top], 1)}
    return out


def test_collocations_match_a_count_of_all_phrases(spark):
    draw = random.Random(4)
    words = ["New", "york", "city", "Hall", "é", "ß", "a", "the", "of"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(300))
             for _ in range(12)] + ["new york city hall " * 40, None, "", " \t ", "ÀB " * 50, "a"]
    rows = [(t, draw.choice(["en", "fr", None])) for t in texts] * 2
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("x"))
    for least, top in ((3, 2000), (30, 5)):
        got = collocations.collocations(docs, least=least, top=top).collect()
        want = counted_phrases(rows, least, top=top)
        assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    base = [f"w{i}" for i in range(90)]
    texts = [None, "", " \n", "One two", "one TWO", "x " * 40, "x " * 50]
    for _ in range(60):
        own = list(base)
        for _ in range(draw.randrange(4)):
            own[draw.randrange(90)] = f"v{draw.randrange(9)}"
        texts.append(" ".join(own[draw.randrange(6):]))
    rows = [*enumerate(texts, 5), (9, texts[4]), (None, texts[-1]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit(1))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    linked = [[j for j, b in enumerate(sets) if i == j or a and 100 * len(a & b) >= 85 * len(a | b)]
              for i, a in enumerate(sets)]
    for _ in group:
        group = [min(group[j] for j in near) for near in linked]
    assert len(set(group)) < len(group) - 10
    got = minhash.near_duplicates(docs, similarity=85).collect()
    want = [(i + 5, len(s), g + 5, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]
    want += [want[4], (None, len(sets[-1]), group[-1] + 5, False), (None, 0, None, False)]
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, want))
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_texts_have_the_same_shingles_in_blocks():
    text = "some words that Repeat and é " * 50
    assert (minhash.shingle_hashes(text, 5, block=7) == minhash.shingle_hashes(text, 5)).all()


@pytest.mark.parametrize("matrix", [
    np.zeros((4, 4)), np.ones((5, 5)), np.diag([2.0, 2.0, 1.0, 2.0, 0.0]), np.array([[3.0]]),
    np.kron(np.eye(6), [[2.0, 1.0], [1.0, 2.0]]), np.cov(np.random.default_rng(1).normal(size=(30, 90)))])
def test_eigenpairs_solve_their_equation(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, len(matrix))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(matrix)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-7)


def test_whitened_embeddings_are_uncorrelated(spark, tmp_path):
    values = np.random.default_rng(0).normal(size=(400, 6)) @ np.random.default_rng(1).normal(size=(6, 40))
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(values)] + [(0, [0.5] * 40)]
    odd = [(900, None), (901, [None] + [1.0] * 39), (902, [float("inf")] * 40), (903, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("n", F.lit(1))
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()

    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64) + 1000000
    away = x * len(x) - x.sum(axis=0)
    eigenvalues, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 401 * 32 and set(got.n) == {401} and got.identity_error.max() < 1e-6
    assert set(got.deviation) == set((away ** 2).sum(axis=1).tolist())
    for k in (1, 2, 6):
        own = got[(got.component == k) & (got.vec_id > 0)].sort_values("vec_id")
        want = away[1:-1] / len(x) @ vectors[:, -k] / np.sqrt(eigenvalues[-k])
        assert np.allclose(abs(own.whitened), abs(want), atol=1e-7)
        assert np.allclose(own.explained, eigenvalues[-k] / eigenvalues.sum(), rtol=1e-6)


def test_whitening_tables_without_spread(spark, tmp_path):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "id long, vector array<double>")
    fitted = whitening.fit(same)
    assert fitted.count == 3 and len(fitted.eigenvalues) == 0
    assert [r.whitened for r in whitening.whiten(same, fitted).collect()] == [[]] * 3
    same.limit(0).toDF("vec_id", "embedding").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="length"):
        whitening.fit(same.union(spark.createDataFrame([(9, [1.0])], same.schema)))
