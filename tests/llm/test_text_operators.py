"""Corpus operators on small rows against plain restatements, with odd rows among them."""

import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from runtrace.llm import (bpe, components, id_coder, language_id, line_dedup, mixing, pseudonyms,
                          sharding, simhash)

DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: missing, empty, very long words, long blanks and repeats."""
    return [None, "", "x " * 900, "it's  a\n\n\nb " * 100, "a" * 3000 + " end" * 300,
            " " * 5000 + "x", "ab\n\n" * 700, "'s" * 3000, "é ñ 12,5 " * 400, "hello"]


def test_long_texts_encode_as_whole_ones_and_decode_to_their_bytes(spark, odd_texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [*enumerate(odd_texts), (7, odd_texts[7]), (None, odd_texts[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(0))
    got = bpe.decode(bpe.encode(docs, ranks, chunk=500, overlap=40), ranks).collect()
    whole = bpe.encoding(ranks)
    want = [(str(i), whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded))
                  for r in got) == sorted(want)


def test_repeated_passages_keep_their_first_occurrence(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "a\na\na\na\na\na\nb"), (4, None), (5, "a\nb\nc\nd"),
            (5, "a\nb\nc\nd"), (6, ""), (7, "\n\n\n\n"), (8, "\n\n\n\n"), (None, "p\nq\nr"), (9, "p\nq\nr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", F.lit("kept"))
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert sorted((str(r.doc_id), str(r.text), r.lines_removed, r["at"]) for r in got) == sorted(
        (str(i), str(t), n, "kept") for i, t, n in [
            (1, "a\nb\nc\nd", 0), (2, "x\ny", 3), (3, "a\na\na\nb", 3), (4, None, 0), (5, "", 4), (5, "", 4),
            (6, "", 0), (7, "\n\n\n\n", 0), (8, "\n\n\n\n", 0), (None, "p\nq\nr", 0), (9, "", 3)])
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_texts_are_compared_as_a_whole(spark):
    texts = ["one line", "one line", "two\nlines", "two\nlines", "one line\n", "two\nlines\nmore", " ", " ", "lines"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {i: (t, 0) for i, t in enumerate(texts)} | {1: ("", 1), 3: ("", 2)}


def test_pseudonyms_keep_form_checks_and_links(spark):
    # Numbers and addresses made up for the test, some of them deliberately invalid.
    rows = [(1, "card 4111 1111 1111 1111, 4111111111111111 2 x"), (2, "000-12-1234 and 4111111111111112"),
            (3, "call +1 (614) 555-8001 or 614-555-8001."), (4, "on 1980-02-29, 1981-02-29 or 29.02.1980"),
            (5, "DE89 3704 0044 0532 0130 00"), (6, "at a.b@x.example.com!"), (7, None), (8, "")]
    got = {r.doc_id: r for r in pseudonymised(spark, rows)}
    spaced, plain = got[1].text.split(", ")
    assert plain.split()[0] == spaced.removeprefix("card ").replace(" ", "") != "4111111111111111"
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(plain.split()[0][::-1])) % 10 == 0
    assert (got[2].text, got[2].replaced) == (rows[1][1], 0)
    assert got[3].text[8:].replace(") ", "-").split("(")[1].split(" or ")[0] == got[3].text[-13:-1]
    first, invalid, last = got[4].text[3:].replace(" or ", ", ").split(", ")
    assert invalid == "1981-02-29" and first.split("-") == last.split(".")[::-1]
    iban = got[5].text.replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert "a.b@" not in got[6].text and got[6].text.endswith("!")
    assert (got[7].text, got[8].text) == (None, "")


def test_ibans_end_where_their_country_says(spark):
    # Numbers from public examples of the formats, the texts made up for the test.
    rows = [(1, "ES9121000418450200051332 BIC", 1), (2, "AT61 1904 3002 3457 3201 EUR", 1),
            (3, "BE68 5390 0754 7034 4111 1111 1111 1111", 2), (4, "DE89370400440532013000 12 A", 1)]
    got = {r.doc_id: r for r in pseudonymised(spark, [r[:2] for r in rows])}
    for i, text, replaced in rows:
        assert got[i].replaced == replaced and len(got[i].text) == len(text)
        assert text[4:14] not in got[i].text
    assert [got[i].text[-4:] for i in (1, 2, 4)] == [" BIC", " EUR", "12 A"]


def pseudonymised(spark, rows):
    return pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "s").collect()


def test_permutation_has_no_collisions(spark):
    moved = spark.range(17 * 19).select(pseudonyms.permute(F.col("id"), 17, 19, "t", "s").alias("v"))
    assert sorted(r.v for r in moved.collect()) == list(range(17 * 19))


def test_shards_are_even_and_share_the_mixture(spark):
    rows = [(i, "t", None if i % 9 == 0 else "big" if i % 3 else "small") for i in range(200)] + [(5, "t", "big")] * 2
    docs = spark.createDataFrame(rows, DOCS).withColumn("slice", F.lit(1))
    got = sharding.interleave_shards(docs, 7, slices=8).collect()
    assert len(got) == len(rows)
    shards = [[r for r in got if r.shard == s] for s in range(7)]
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards)
    sizes, big = [len(s) for s in shards], [sum(r.source == "big" for r in s) for s in shards]
    assert max(sizes) - min(sizes) <= 1 and max(big) - min(big) <= 2
    assert sharding.interleave_shards(docs.limit(0), 7).count() == 0


def test_near_copies_match_a_comparison_of_all_pairs(spark):
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words[k:] + words[:k]) for k in range(0, 120, 3)] + [" ".join(words[:-1]), None, "", "One two", "one TWO"]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")
    prints = [simhash.fingerprint(t) & (1 << 64) - 1 for t in texts]
    assert prints[-1] == prints[-2] == xxhash.xxh64_intdigest("one two", 42) and prints[-3] == prints[-4] == 0
    assert simhash.fingerprint(texts[0], block=7) == simhash.fingerprint(texts[0])
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2)
                 for i in range(len(texts))]
    for crowded in (64, 1):
        got = simhash.near_copies(docs, crowded=crowded).collect()
        assert len(got) == len(texts) + 1 and all(r.component_id == group[r.doc_id] for r in got)


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components.smallest_reachable(chain).collect()
    assert len(got) == 41 and {r.smallest for r in got} == {0}


def test_mixture_reaches_its_targets(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "a").when(F.col("id") % 10 < 9, "b").alias("source"),
        (F.col("id") % 3).alias("lang"), F.lit(10).alias("tokens"), F.lit(9).alias("draw"))
    got = mixing.mix(docs, ("source", "lang"), "tokens", power=0.5, kept=0.3).toPandas()
    share = got.groupby("source", dropna=False).probability.sum() / got.probability.sum()
    roots = np.sqrt([0.7, 0.2, 0.1])
    assert np.allclose(share, roots / roots.sum(), atol=0.01) and abs(got.probability.mean() - 0.3) < 0.01
    assert abs(got.sampled.mean() - 0.3) < 0.05
    assert mixing.mix(docs.limit(0), ("source", "lang"), "tokens").count() == 0


def test_languages_are_told_apart_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    languages = language_id.learn(docs.filter(~held_out))
    got = language_id.predict(docs.filter(held_out), languages)
    assert got.filter("lang = lang_pred").count() > 0.97 * got.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 -- !",), ("x" * 3000,)], "text string")
    assert [r.lang_pred == "und" for r in language_id.predict(odd, languages).collect()] == [True, True, True, False]
    assert language_id.learn(docs.limit(0)).labels == ()


def test_languages_of_large_scripts_are_told_apart():
    """Each made-up language has its own order of the same 600 letters, and texts that start anywhere in it."""
    letters = [chr(0x4E00 + i) for i in range(600)]
    orders = ["".join(letters[i * step % 600] for i in range(600)) for step in (1, 7, 11)]
    languages = language_id.Languages(("a", "b", "c"), tuple(orders))
    texts = [order[at:at + 40] for order in orders for at in range(0, 560, 40)]
    phrases, _, _ = language_id.count_phrases(texts, language_id.build_automata(languages))
    assert phrases.tolist() == [[1 if i // 14 == k else 40 for k in range(3)] for i in range(len(texts))]


@pytest.mark.parametrize("n", [0, 1, 5, id_coder.BLOCK, id_coder.BLOCK + 1])
def test_packed_ids_come_back_and_damage_is_found(n):
    ids = np.random.default_rng(n).integers(0, 65536, n)
    packed = id_coder.pack(ids)
    assert (id_coder.unpack(packed) == ids).all()
    if n > 4:
        with pytest.raises(ValueError):
            id_coder.unpack(packed[:-9] + bytes([packed[-9] ^ 255]) + packed[-8:])
