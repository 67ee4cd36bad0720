"""The corpus pipeline on small tables with odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "nth string, tokens string, score string, row string, `a.b` string")


def documents(spark):
    """Made-up texts in two languages; further columns named like those that operators add."""
    english = [f"the river {w} runs slowly under the old bridge near the {w} mill" for w in "abcdefgh"]
    german = [f"der Fluss {w} fließt langsam unter der alten Brücke bei der {w} Mühle" for w in "abcdefgh"]
    shared = "a passage that\nmany documents\nhold word for word"
    texts = [*((t, "en") for t in english), *((t, "de") for t in german), (english[0], "en"), (None, "en"), ("", None),
             ("12 -- !", "de"), (f"{english[1]} again\n{shared}", None), (f"{german[1]} noch einmal\n{shared}", "de"),
             (shared, "en"), ("the old river mill " * 30_000, "en")]
    rows = [(i, t, lang, "web" if i % 3 else None, len(t or ""), *[f"own {i}"] * 5) for i, (t, lang) in enumerate(texts)]
    return rows, spark.createDataFrame([*rows, rows[3], (None, *rows[4][1:]), (5, None, None, None, None, *[None] * 5)], COLUMNS)


def test_every_stage_takes_odd_rows_and_keeps_further_columns(spark):
    rows, docs = documents(spark)
    given = {r[0]: r for r in rows}
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, ""))
        left[name] = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "nth", "tokens", "score", "row", "a.b"]
        assert all(set(r[5:]) == {given[4 if r.doc_id is None else r.doc_id][5]} for r in left[name])
    found = left["identify languages"]
    assert {r.doc_id for r in found} == set(given) - {17, 18, 19, None} | {None}
    assert all(r.lang == ("de" if 8 <= r.doc_id < 16 else "en") for r in found if r.doc_id is not None and r.doc_id < 17)
    lines = {r.doc_id: r for r in left["remove repeated lines"]}
    assert lines[20].text == given[20][1] and lines[21].text == given[21][1].split("\n")[0] and 22 not in lines
    assert lines[21].n_chars == len(lines[21].text)
    single = [r.doc_id for r in left["keep one of near copies"]]
    assert len(single) == len(set(single)) and 0 in single and 16 not in single
    ids = corpus_pipeline.encode_tokens(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.n_bytes) for r in ids) == sorted(
        (str(r.doc_id), len(r.text.encode())) for r in left["sample mixture"])


def test_documents_without_labels_stay(spark):
    rows, docs = documents(spark)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.identify_languages(spark, unlabelled, "")
    assert found.columns == docs.columns
    assert {(r.doc_id, r.lang) for r in found.collect()} == {
        (i, None) for i in {r[0] for r in rows} - {17, 18, 19} | {None}}


def test_different_texts_that_share_an_id_stay(spark):
    first, other = "the river runs slowly under the old bridge", "a quite different text about mills and bread"
    rows = [(1, first), (1, other), (1, first), (2, first), (3, other), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [("1", other), ("1", first), ("None", first)]


@pytest.mark.parametrize("rows", [[], [(None,) * 10, *[(1, "", None, None, None, *[None] * 5)] * 2]])
def test_tables_without_any_text(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() <= len(rows)
        docs = corpus_pipeline.materialize(docs)
