"""From raw documents to token ids for training, in five stages.

`run` applies them to a folder's `documents` table; `STAGES` lets a scheduler run and
store them one by one.  Each stage takes the documents that the one before it kept and,
but for the last, returns the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtrace.llm import bpe, language_id, line_dedup, mixing, simhash
from runtrace.session import materialize

#: The columns that stages read or change; documents may have others, which stay as they are.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set `lang` to the language found in the text, learned from the labelled documents.

    Documents without text or letters go.  If none with text is labelled, there is nothing
    to learn from, and the others stay as they are.
    """
    languages = language_id.learn(docs)
    if not languages.labels:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(_with_one_extra(docs), languages)
    return _columns_of(docs, found.filter(F.col("lang_pred") != language_id.UNDETERMINED),
                       lang=F.col("lang_pred"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go."""
    left = line_dedup.drop_repeated_lines(_with_one_extra(docs))
    left = left.filter((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return _columns_of(docs, left, n_chars=F.when(F.col("lines_removed") > 0, F.length("text"))
                       .otherwise(F.col("n_chars")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once.

    Different texts that share an id are compared like those of different documents.
    Documents without an id stay, since nothing could name them as copies.
    """
    own = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("version")))
    named = _with_one_extra(docs).withColumn("own", own)
    groups = simhash.near_copies(named, key="own", words=3, distance=2)
    first = groups.filter("own = component_id").select("own").distinct()
    once = Window.partitionBy("own").orderBy(F.xxhash64("*"))
    kept = named.join(first, "own").withColumn("nth", F.row_number().over(once))
    return _columns_of(docs, kept.filter("nth = 1")).unionByName(docs.filter(F.col("doc_id").isNull()))


def sample_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents holding four fifths of the tokens, with smaller sources, languages
    and topics better represented than they are."""
    drawn = mixing.mix(mixing.with_topics(_with_one_extra(docs)), ("source", "lang", "topic"), "tokens", kept=0.8)
    return _columns_of(docs, drawn.filter("sampled"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's id, `ids` (little-endian 32-bit integers), their number, and the
    number of bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id", "ids", F.call_function("div", F.octet_length("ids"), F.lit(4)).alias("n_tokens"),
        F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("identify languages", identify_languages),
    ("remove repeated lines", remove_repeated_lines),
    ("keep one of near copies", keep_one_of_near_copies),
    ("sample mixture", sample_mixture),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages; what each returns is stored before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)


def _with_one_extra(docs: DataFrame) -> DataFrame:
    """Documents with all columns that no stage reads in one, `extra`, so that their names
    cannot clash with those that operators add."""
    further = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*[c for c in docs.columns if c in READ],
                       *([F.struct(*further).alias("extra")] if further else []))


def _columns_of(docs: DataFrame, result: DataFrame, **new) -> DataFrame:
    """The columns of `docs` from the result, some of them with new values."""
    return result.select(*[
        new[c].cast(docs.schema[c].dataType).alias(c) if c in new
        else F.col(c) if c in READ else F.col("extra")[c].alias(c) for c in docs.columns])
