"""Encode texts into byte-pair ids and decode them, in pieces of bounded length.

Most texts are encoded as they are.  A long text is cut into overlapping chunks that
are split into pre-tokens in parallel.  Two neighbours may disagree at first where the
second starts in the middle of a word, but soon share a boundary; from there on they
agree, since a pre-token depends only on what follows its start.  The text is cut at
these shared boundaries, the pieces are encoded in parallel, and their ids are joined.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from runtrace.llm.slices import slices
from runtrace.session import ship_package

#: How the vocabularies' texts are split before pairs are merged.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
           chunk: int = 1 << 15, overlap: int = 1 << 10) -> DataFrame:
    """Key and `ids`, the token ids of every whole text as little-endian 32-bit integers.

    `ranks_path` names a rank file that all machines can read.  NULL and empty texts
    give no ids.  Rows that repeat a key and text give a row each.  Where two chunks
    share no boundary in their overlap (a word longer than that), the whole text is
    encoded in one piece.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    # One scan each; a length is cheap beside the encoding.
    whole = _encoded(rows.filter(F.coalesce(F.length("text"), F.lit(0)) <= chunk + overlap), ranks_path)
    long = _encode_long(rows.filter(F.length("text") > chunk + overlap), ranks_path, chunk, overlap)
    return whole.unionByName(long).withColumnRenamed("key", key)


def decode(ids: DataFrame, ranks_path: str, column: str = "ids") -> DataFrame:
    """Add `decoded`, the bytes that the ids stand for: their tokens' bytes in a row.

    Ids that are not in the vocabulary fail.  No ids give no bytes, NULL gives NULL.
    An input column `decoded` is replaced.
    """
    def join():
        vocabulary = encoding(ranks_path)
        return lambda x: None if x is None else vocabulary.decode_bytes(
            np.frombuffer(x, dtype="<u4").tolist())
    return _converted(ids, column, "decoded", join)


def _converted(rows: DataFrame, source: str, name: str, make: Callable[[], Callable],
               keep: bool = True) -> DataFrame:
    """Add the binary column `name`, made from `source` value by value.

    Results leave a few rows at a time, so a task never holds those of a whole batch.
    """
    ship_package(rows.sparkSession)
    kept = [f for f in rows.schema.fields if f.name != name and (keep or f.name != source)]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for batch in batches:
            for part in (batch.slice(at, 128) for at in range(0, batch.num_rows, 128)):
                made = pa.array([of(x.as_py()) for x in part.column(source)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), made], [*(f.name for f in kept), name])

    return rows.mapInArrow(convert, StructType([*kept, StructField(name, BinaryType())]))


@functools.lru_cache(maxsize=4)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(ranks_path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _encoded(rows: DataFrame, ranks_path: str) -> DataFrame:
    """`ids` in place of `text`."""
    def encode_text():
        vocabulary = encoding(ranks_path)
        return lambda x: vocabulary.encode_to_numpy(x, disallowed_special=()).astype(
            "<u4").tobytes() if x else b""
    return _converted(rows, "text", "ids", encode_text, keep=False)


def boundaries(text: str, margin: int) -> tuple[list[int], list[int]]:
    """Where pre-tokens end in the first and in the last `margin` characters.

    Only ends after a visible character count: a text can be cut there without
    changing how it is split before.  The last pre-token may go on beyond the text and
    has no end yet.
    """
    head, tail = [], []
    for m in regex.finditer(PATTERN, text):
        at = m.end()
        if (at < margin or at >= len(text) - margin) and at < len(text) and not text[at - 1].isspace():
            if at < margin:
                head.append(at)
            if at >= len(text) - margin:
                tail.append(at)
    return head, tail


def _encode_long(rows: DataFrame, ranks_path: str, chunk: int, overlap: int) -> DataFrame:
    """Encode texts longer than a chunk and its overlap in pieces."""
    ship_package(rows.sparkSession)

    @F.arrow_udf("head array<int>, tail array<int>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [boundaries(t, overlap) for part in slices(batch) for t in part]
            yield pa.StructArray.from_arrays([
                pa.array([x[i] for x in found], pa.list_(pa.int32())) for i in (0, 1)], ["head", "tail"])

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([b"".join(x) for part in slices(batch) for x in part], pa.binary())

    # A struct, so that NULL keys meet in joins too.
    doc = F.struct("key", F.xxhash64("text").alias("version")).alias("doc")
    last = F.call_function("div", F.length("text") - overlap - 1, F.lit(chunk)).cast("int")
    chunks = (rows.select(doc, "text", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("k"))
              .select("doc", "last", "k", F.substring(
                  "text", F.col("k") * chunk + 1,
                  F.when(F.col("k") < F.col("last"), chunk + overlap).otherwise(F.length("text")))
                  .alias("part"))
              .repartition("doc", "k"))

    # Positions are counted from the start of the chunk; a repeated row's chunks are alike.
    scanned = (chunks.select("doc", "last", "k", scan("part").alias("ends"))
               .groupBy("doc", "k").agg(F.first("last").alias("last"), F.first("ends").alias("ends")))
    in_order = Window.partitionBy("doc").orderBy("k")
    shared = F.array_min(F.array_intersect("ends.head", F.transform(
        F.lag("ends.tail").over(in_order), lambda at: at - chunk)))
    cuts = scanned.select("doc", "k", F.when(F.col("k") == 0, 0).otherwise(shared).alias("start"))
    cuts = cuts.select("doc", "k", "start", F.lead("start").over(in_order).alias("next"),
                       (F.count("start").over(Window.partitionBy("doc"))
                        < F.count(F.lit(1)).over(Window.partitionBy("doc"))).alias("apart"))
    cut = chunks.join(cuts, ["doc", "k"])

    pieces = cut.filter("not apart").select("doc", "k", F.substring(
        "part", F.col("start") + 1,
        F.coalesce(F.col("next") + chunk, F.length("part")) - F.col("start")).alias("text"))
    own = F.when(F.col("k") < F.col("last"), F.substring("part", 1, chunk)).otherwise(F.col("part"))
    unbroken = (cut.filter("apart").select("doc", F.struct("k", own.alias("own")).alias("part"))
                .groupBy("doc").agg(F.array_sort(F.collect_set("part")).alias("parts"),
                                    F.count(F.lit(1)).alias("n"))
                .select("doc", F.explode(F.sequence(F.lit(1), F.call_function(
                    "div", F.col("n"), F.size("parts")).cast("int"))), F.array_join("parts.own", "").alias("text"))
                .select("doc", F.lit(0).alias("k"), "text"))
    ids = (_encoded(pieces.unionByName(unbroken), ranks_path)
           .select("doc", F.struct("k", "ids").alias("piece"))
           .groupBy("doc").agg(F.array_sort(F.collect_set("piece")).alias("pieces"),
                               F.count(F.lit(1)).alias("n")))
    copies = F.call_function("div", F.col("n"), F.size("pieces")).cast("int")
    return (ids.select("doc.key", joined("pieces.ids").alias("ids"), copies.alias("copies"))
            .select("key", "ids", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .drop("copy"))
