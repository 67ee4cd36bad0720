"""Group near copies of texts: MinHash finds candidates, whole shingle sets decide.

A text's distinct shingles are hashed once and dealt by their hash into bins; each bin
keeps its smallest (one-permutation hashing).  An empty bin borrows from another,
in an order of its own, so that borrowed bins of two texts agree as often as the texts'
shingles do (optimal densification).  Bins are grouped in bands, and texts with an equal
band meet in a bucket.

A bucket does not list its pairs.  Its members are compared with a few centres: the text
that meets most others over all bands, the one with most exact copies, and some drawn by
chance for that bucket.  Near copies thus link over their common centre, and pairs grow
with the members alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtrace.llm.components import smallest_reachable
from runtrace.llm.slices import slices
from runtrace.session import materialize, ship_package


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    similarity: int = 80, bands: int = 24, rows: int = 4, drawn: int = 3) -> DataFrame:
    """Per row its key, `n_shingles`, `component_id` and `kept`.

    Two texts link if their sets of shingles (`words` words in a row, A-Z lower-cased) share
    `similarity` percent or more of all they hold together.  `component_id` is the
    smallest key reachable over links, and `kept` marks the row with that key.  A
    shorter text is one shingle; texts without words have none and link with nothing.
    Rows with a NULL key take their group's id and are never kept; repeated rows come back
    repeated.  An empty table gives an empty result.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    content = F.col(f"`{text}`").alias("text")
    marked = materialize(docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(content).alias("text_hash"),
                                     _sketched(words, bands, rows)(content).alias("s"))
                         .select("key", "text_hash", "s.*"))
    sets = marked.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("key").alias("first_key"), F.min("text_hash").alias("text_hash"),
        F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("size"),
        F.first("bands").alias("bands"))
    sets = materialize(sets)
    pairs = materialize(candidates(sets, similarity, drawn))
    compared = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
    texts = docs.select(F.xxhash64(content).alias("text_hash"), content).join(
        sets.join(compared, "digest").select("text_hash"), "text_hash").dropDuplicates(["text_hash"])
    groups = smallest_reachable(_confirmed(texts, pairs, words, similarity))
    led = sets.select("digest", "first_key").join(groups, F.col("digest") == F.col("node"), "left").select(
        "digest", "first_key", F.coalesce("smallest", "digest").alias("group"))
    leaders = led.groupBy("group").agg(F.min("first_key").alias("component_id"))
    # Written out, so that a text with very many copies can be split below.
    named = materialize(led.join(leaders, "group").select("digest", "component_id"))
    component = F.when(F.col("n_shingles") == 0, F.col("key")).otherwise(F.col("component_id"))
    return (marked.join(named, "digest", "left")
            .select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("key") == component, F.lit(False)).alias("kept")))


def candidates(sets: DataFrame, similarity: int, drawn: int) -> DataFrame:
    """Pairs (`a`, `b`) of different sets that share a band with one of its centres and
    whose sizes allow the similarity."""
    keyed = sets.select("digest", "size", "copies", F.posexplode("bands").alias("band", "bucket"))
    shared = keyed.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = materialize(keyed.join(shared, ["band", "bucket"]))
    mates = met.groupBy("digest").agg(F.sum("n").alias("mates"))
    met = materialize(met.drop("n").join(mates, "digest"))
    own = F.struct("digest", "size")
    centres = [F.max(F.struct("mates", own.alias("own")))["own"],
               F.max(F.struct("copies", "mates", own.alias("own")))["own"]]
    for i in range(drawn):
        chance = F.xxhash64("digest", "band", "bucket", F.lit(i))
        centres.append(F.min(F.struct(chance.alias("chance"), own.alias("own")))["own"])
    stars = met.groupBy("band", "bucket").agg(F.array_distinct(F.array(*centres)).alias("centres"))
    pairs = met.join(materialize(stars), ["band", "bucket"]).select(
        "digest", "size", F.explode("centres").alias("centre"))
    alike = (F.least("size", "centre.size") * 100 >= F.greatest("size", "centre.size") * similarity)
    return pairs.filter(alike & (F.col("digest") != F.col("centre.digest"))).select(
        F.least("digest", "centre.digest").alias("a"), F.greatest("digest", "centre.digest").alias("b")).distinct()


def _confirmed(texts: DataFrame, pairs: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    whole = materialize(texts.select(_listed(words)(F.col("text")).alias("s")).select("s.*"))
    both = (pairs.join(whole.select(F.col("digest").alias("a"), F.col("shingles").alias("one")), "a")
            .join(whole.select(F.col("digest").alias("b"), F.col("shingles").alias("other")), "b"))
    common = F.size(F.array_intersect("one", "other"))
    together = F.size("one") + F.size("other") - common
    return both.filter(common * 100 >= together * similarity).select("a", "b")


def _sketched(words: int, bands: int, rows: int):
    order = borrowing_order(bands * rows)

    @F.arrow_udf("n_shingles long, digest binary, bands array<long>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [shingle_hashes(t, words) for part in slices(batch) for t in part]
            yield pa.StructArray.from_arrays([
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([digest(s) for s in sets], pa.binary()),
                pa.array([band_keys(signature(s, order), bands) if len(s) else [] for s in sets],
                         pa.list_(pa.int64()))], ["n_shingles", "digest", "bands"])
    return sketched


def _listed(words: int):
    @F.arrow_udf("digest binary, shingles array<long>")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [shingle_hashes(t, words) for part in slices(batch) for t in part]
            yield pa.StructArray.from_arrays([
                pa.array([digest(s) for s in sets], pa.binary()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["digest", "shingles"])
    return listed


def shingle_hashes(text: str | None, words: int, block: int = 1 << 20) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles, each mixed from its words' hashes.

    The text is read in blocks that end between words, so that few words are held at once.
    """
    data = (text or "").encode().lower()  # of bytes, only A-Z have a lower case
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = at + block
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        own = data[at:end].split()
        found.append(np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own)))
        at = end
    each = np.concatenate(found)
    words = min(words, len(each))
    if words == 0:
        return each
    mixed = np.zeros(len(each) - words + 1, np.uint64)
    for i in range(words):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[i:len(each) - words + 1 + i]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def digest(hashes: np.ndarray) -> bytes:
    """Names a set of shingles; equal for equal sets."""
    return xxhash.xxh128_digest(hashes.tobytes())


def borrowing_order(bins: int) -> np.ndarray:
    """For every bin all bins in an order of its own."""
    return np.argsort(np.random.default_rng(0).random((bins, bins)), axis=1)


def signature(hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin; empty bins have that of the first filled one in their order."""
    bins = len(order)
    at = (hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    filled, first = np.unique(at.astype(np.int64), return_index=True)
    smallest, full = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    smallest[filled], full[filled] = hashes[first], True
    lender = order[np.arange(bins), full[order].argmax(axis=1)]
    return smallest[np.where(full, np.arange(bins), lender)]


def band_keys(smallest: np.ndarray, bands: int) -> list[int]:
    """A hash of every band of the signature."""
    return [xxhash.xxh64_intdigest(b.tobytes()) - (1 << 63) for b in np.split(smallest, bands)]
