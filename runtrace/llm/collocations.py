"""Phrases whose words occur together far more often than apart, per language.

Every word starts one window: itself and the words that follow it in its piece of text,
padded to the length of the longest phrase.  Only these windows are counted.  A ROLLUP
over their columns then sums them to ever shorter prefixes, which gives the count of
every phrase and word without an n-gram listing for each length.

Most windows hold rare words or phrases.  A first pass therefore counts all phrases in a
hash table with at least one entry per word of the corpus, and windows end where they get too
rare, so that few different windows remain.  Phrases share table entries, which can only
keep a window longer: counts of frequent phrases are exact at every table size.  The table
is added up in slices and reaches the tasks as one bit an entry, 128 MB at most.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtrace.session import materialize, ship_package

BREAKS = r"[.,;:!?\x0A-\x0D]"
LEAST_BITS, MOST_BITS = 20, 30  # entries of the table, as powers of two
SLICES = 64
WORDS = 1 << 20  # words that a task holds at a time


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4,
                 least: int = 30, absorbed: int = 80, top: int = 2000) -> DataFrame:
    """Each language's `top` phrases of 2 to `longest` words that occur `least` times or more.

    Texts are split at `.,;:!?` and line ends; words are separated by blanks and tabs, with
    A-Z lower-cased.  A phrase is cut in two where that scores lowest (first such cut):
    `score` is 2,000,000 times its count `a` over the sum of the counts `l` and `r` of its
    parts, rounded down.  Phrases inside a longer one that has `absorbed` percent of
    their count or more are left out.  `n` is the language's number of words; `rank` goes
    by score, then count, then the phrase's bytes.

    A NULL language is `und`.  NULL and empty texts have no words; repeated rows count
    each time; an empty table has no phrases.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    pieces = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"),
                         F.explode(F.split(F.col(f"`{text}`"), BREAKS)).alias("piece")).filter("piece <> ''")
    letters = docs.agg(F.sum(F.length(F.col(f"`{text}`")))).first()[0] or 0
    bits = min(max(math.ceil(math.log2(letters / 6 + 1)), LEAST_BITS), MOST_BITS)
    counts = phrase_counts(pieces, frequent_entries(pieces, bits, longest, least), longest, least)
    return _ranked(_scored(counts, longest), counts, longest, absorbed, top)


def frequent_entries(pieces: DataFrame, bits: int, longest: int, least: int) -> np.ndarray:
    """A bit per table entry: set if its words and phrases occur `least` times together."""
    stop = min(least, 127)  # counts end here, so that they take one byte
    size = (1 << bits) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _word_lists(batches):
            found, n = np.unique(np.concatenate([e[whole] for e, whole in words.entries(bits, longest)]),
                                 return_counts=True)
            n, edges = np.minimum(n, stop).astype(np.uint8), np.searchsorted(found, np.arange(SLICES + 1) * size)
            packed = [zlib.compress(np.diff(found[a:b], prepend=i * size).astype("<u4").tobytes()
                                    + n[a:b].tobytes(), 1)
                      for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            yield pa.record_batch({"part": pa.array(range(SLICES), pa.int32()), "counts": packed})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                raw = zlib.decompress(packed.as_buffer())
                at = np.cumsum(np.frombuffer(raw, "<u4", len(raw) // 5))
                own = sums.setdefault(part, np.zeros(size, np.uint8))
                own[at] = np.minimum(own[at] + np.frombuffer(raw, np.uint8, len(at), 4 * len(at)), stop)
        yield pa.record_batch({"part": pa.array(sums, pa.int32()), "bits": pa.array(
            [np.packbits(s >= stop).tobytes() for s in sums.values()], pa.binary())})

    parts = (pieces.mapInArrow(count, "part int, counts binary").repartition(SLICES, "part")
             .mapInArrow(total, "part int, bits binary").collect())
    table = np.zeros((SLICES, size // 8), np.uint8)
    for row in parts:
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def phrase_counts(pieces: DataFrame, frequent: np.ndarray, longest: int, least: int) -> DataFrame:
    """(`lang`, `size`, `phrase`, `count`) of all words and phrases that occur `least` times;
    size 0 has the number of words of the language."""
    shared = pieces.sparkSession.sparkContext.broadcast(frequent)
    names, bits = [f"w{i}" for i in range(1, longest + 1)], len(frequent).bit_length() + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _word_lists(batches):
            columns, kept = {"lang": words.langs}, True
            for i, (entry, whole) in enumerate(words.entries(bits, longest)):
                kept = kept & whole & (shared.value[entry >> 3] >> (7 - (entry & 7)) & 1).astype(bool)
                columns[names[i]] = np.where(kept, _ahead(words.codes, i), -1)
            windows = pa.table(columns).group_by(list(columns)).aggregate([([], "count_all")])
            spelled = pc.binary_join_element_wise(*[words.spelling(windows[n]) for n in names], " ")
            found = {"lang": words.lang_names.take(windows["lang"]), "window": spelled, "n": windows["count_all"]}
            yield from pa.table(found).combine_chunks().to_batches(1 << 16)

    # Windows travel as one text, which takes less room than a column per word.
    windows = pieces.mapInArrow(count, "lang string, window string, n long")
    longest_only = windows.groupBy("lang", "window").agg(F.sum("n").alias("n")).withColumn(
        "words", F.split("window", " ")).select("lang", "n", *[F.get("words", F.lit(i)).alias(n)
                                                               for i, n in enumerate(names)])
    level = F.lit(longest) - F.bit_count(F.grouping_id())
    summed = (longest_only.rollup("lang", *names).agg(F.sum("n").alias("count"), level.alias("size"))
              .filter("size >= 0"))
    # A prefix that ends in padding is a shorter phrase, which has its own sum.
    whole = reduce(lambda c, i: c.when(F.col("size") == i, F.col(names[i - 1]) != ""),
                   range(1, longest + 1), F.when(F.col("size") == 0, True))
    phrase = F.concat_ws(" ", *names)
    return materialize(summed.filter(whole & ((F.col("count") >= least) | (F.col("size") == 0)))
                       .select("lang", "size", phrase.alias("phrase"), "count"))


def _scored(counts: DataFrame, longest: int) -> DataFrame:
    """Every phrase with the counts and score of its weakest cut."""
    words = F.split("phrase", " ")
    cuts = counts.filter("size > 1").select(
        "lang", "size", "phrase", F.col("count").alias("a"),
        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ")).withColumn(
        "rest", F.array_join(F.slice(words, F.col("cut") + 1, F.lit(longest)), " "))
    parts = counts.filter("size > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")),
                     ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")),
                     ["lang", "rest"])
    score = F.call_function("div", _wide("a") * F.lit(2000000), _wide("l") + _wide("r"))
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    return cuts.groupBy("lang", "size", "phrase", "a").agg(weakest.alias("weakest")).select(
        "lang", "size", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def _ranked(scored: DataFrame, counts: DataFrame, longest: int, absorbed: int, top: int) -> DataFrame:
    words = F.split("phrase", " ")
    inner = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(n).alias("n"))
                      for n in range(2, longest) for at in range(1, longest - n + 2)])
    inner = F.filter(inner, lambda x: (x["n"] < F.col("size")) & (x["at"] + x["n"] - 1 <= F.col("size")))
    around = counts.filter("size > 2").select("lang", "count", F.explode(F.transform(
        inner, lambda x: F.array_join(F.slice(words, x["at"], x["n"]), " "))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    left = scored.join(around, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (_wide("longer") * 100 < _wide("a") * absorbed))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counts.filter("size = 0").select("lang", F.col("count").alias("n"))
    return (left.withColumn("rank", place).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _wide(column: str) -> Column:
    """A count whose products may pass 64 bits."""
    return F.col(column).cast("decimal(20,0)")


class _Words:
    """The words of some pieces in their order, as codes into the list of distinct words."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        lowered = pc.ascii_lower(table["piece"].combine_chunks())
        lists = pc.split_pattern(pc.replace_substring(lowered, "\t", " "), " ")
        words, pieces = lists.flatten(), pc.list_parent_indices(lists)
        filled = pc.not_equal(words, "")
        encoded = words.filter(filled).dictionary_encode()
        self.spellings, self.codes = encoded.dictionary, encoded.indices.to_numpy()
        self.pieces = pieces.filter(filled).to_numpy()
        langs = table["lang"].combine_chunks().dictionary_encode()
        self.lang_names, self.langs = langs.dictionary, langs.indices.to_numpy()[self.pieces]

    def entries(self, bits: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1, 2, ... words: the table entry of the one that starts at each word,
        and whether it lies in one piece."""
        own = _hashes(self.spellings)[self.codes]
        mixed = _hashes(self.lang_names)[self.langs]
        for i in range(longest):
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + _ahead(own, i)
            spread = mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - bits)
            yield spread.astype(np.int64), _ahead(self.pieces, i, -1) == self.pieces

    def spelling(self, codes: pa.ChunkedArray) -> pa.Array:
        """The words with these codes; padding (-1) is the empty word."""
        codes = codes.combine_chunks().to_numpy()
        known = pa.array(codes, mask=codes < 0)
        return pc.fill_null(self.spellings.take(known), "")


def _ahead(values: np.ndarray, places: int, end: int = 0) -> np.ndarray:
    """For every place the value so many places on."""
    out = np.full(len(values), end, values.dtype)
    out[:max(0, len(values) - places)] = values[places:]
    return out


def _hashes(names: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, names.to_pylist()), np.uint64, len(names))


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    """The pieces of a task, as many at a time as hold about `WORDS` words."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            held.append(part)
            size += pc.sum(pc.binary_length(part["piece"])).as_py() // 6
            if size >= WORDS:
                yield _Words(held)
                held, size = [], 0
    if held:
        yield _Words(held)
