"""Corpus jobs over a folder of tables: each reads the whole `documents` or
`embeddings` table and applies one operator with the settings used in production."""

from __future__ import annotations

import os
import secrets
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtrace.llm import (bpe, collocations, language_id, line_dedup, minhash, mixing,
                          partition_index, pseudonyms, sharding, simhash, token_files, topk_search,
                          whitening)
from runtrace.session import ensure_checkpoint_dir, materialize

#: Where pseudonyms must be linked between jobs but not be guessed, set this variable.
SECRET_VARIABLE = "PSEUDONYM_SECRET"


#: Holds the tokenizer files, on every machine.
TOKENIZER_VARIABLE = "TOKENIZER_DIR"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ[TOKENIZER_VARIABLE], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def personal_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same form.

    Without a secret in `PSEUDONYM_SECRET` a random one is drawn, which links equal values
    in this result only.
    """
    return pseudonyms.pseudonymise(_table(spark, tables_dir, "documents"),
                                   os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32))


def proportional_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text.

    `size` is the text's bytes in UTF-8 and one more; a NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.interleave_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its byte-pair ids, a digest of the ids as little-endian
    32-bit integers, and a digest of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    ids = bpe.encode(_table(spark, tables_dir, "documents"), ranks)
    return bpe.decode(ids, ranks).select(
        "doc_id", F.call_function("div", F.octet_length("ids"), F.lit(4)).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id that it reaches
    over fingerprints at most two bits apart."""
    return simhash.near_copies(_table(spark, tables_dir, "documents"), words=3, distance=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def calibrated_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its topic, the probability that brings sources, languages and
    topics to their target shares, and whether it is drawn."""
    docs = mixing.with_topics(_table(spark, tables_dir, "documents"))
    return mixing.mix(docs, ("source", "lang", "topic"), "tokens")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones;
    `held_out` marks the quarter that nothing was learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, tables_dir, "documents")
    languages = language_id.learn(docs.filter(~held_out))
    return language_id.predict(docs.select("doc_id", "text", held_out.alias("held_out")),
                               languages).drop("text")


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the largest inner product."""
    return topk_search.largest_products(_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding the ten nearest others that the index finds."""
    return partition_index.nearest(_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0)


def token_files_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files in the shared folder and read
    them again: per document where its ids start, their number and their checksum."""
    path = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write(_table(spark, tables_dir, "documents"), path,
                      _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two to four words that belong together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group over shared shingles of five words (85 % and more), and
    whether it is the one of its group to keep."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), similarity=85)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one row each.

    Vectors are first rounded down to 64ths and shifted to whole numbers, which makes their
    sums exact.  `deviation` is the vector's squared distance from the mean times the
    square of `n`; `explained` is the component's share of the variance, and
    `identity_error` tells how far all whitened vectors are from being uncorrelated.
    """
    rows = whitening.finite_vectors(_table(spark, tables_dir, "embeddings"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1000000)
    rows = materialize(rows.select("vec_id", whole.alias("x")))  # five passes read it
    fitted = whitening.fit(rows, "x", 32)
    if fitted.count == 0:
        return spark.createDataFrame([], WHITENED)
    sums = [r["s"] for r in rows.select(F.posexplode("x").alias("at", "v")).groupBy("at")
            .agg(F.sum("v").alias("s")).orderBy("at").collect()]
    apart = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in sums]), lambda x, s: x * fitted.count - s)
    whitened = materialize(whitening.whiten(
        rows.select("vec_id", "x", F.aggregate(apart, F.lit(0).cast("long"), lambda t, d: t + d * d)
                    .alias("deviation")), fitted, "x"))
    size = len(fitted.eigenvalues)
    _, _, covariance = whitening.moments(whitened, "whitened")
    error = float(abs(covariance - np.eye(size)).max(initial=0))
    explained = F.array(*[F.lit(float(e / fitted.trace)) for e in fitted.eigenvalues]).cast("array<double>")
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))


WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")
