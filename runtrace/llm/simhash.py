"""Group near copies of texts by SimHash fingerprints a few bits apart.

Two 64-bit fingerprints that differ in at most `k` bits, cut into `m` segments in a
ring, have a segment from which every run of following segments stays within its
share of the differences: the first `l` segments differ in at most `l * k / m` bits
together.  While that share is below one bit the segments are equal, so they serve as
the key of a join; the longer runs then prune candidates, and the count of all bits
decides.

Fingerprints are compared once, however many documents share them.  Where very many
different ones share a key (near copies of one text), their pairs are not listed:
fingerprints at most two bits apart meet at a common neighbour one bit from both, and
all that meet at a neighbour are linked to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtrace.llm.components import smallest_reachable
from runtrace.llm.slices import slices
from runtrace.session import materialize, ship_package

BITS = 64
SEED = 42


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                distance: int = 2, segments: int = 5, crowded: int = 64) -> DataFrame:
    """Per row its key, `fingerprint` (long) and `component_id`, the smallest key
    reachable over fingerprints that differ in at most `distance` bits (2 at most).

    Shingles are `words` words in a row, with A-Z lower-cased; a shorter text is one
    shingle, and a NULL text or one without words has fingerprint 0.  Repeated rows
    come back repeated; rows with a NULL key take the smallest key of their group.
    Keys shared by over `crowded` fingerprints are resolved over neighbours, with the
    same links.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    ship_package(docs.sparkSession)
    marked = materialize(docs.select(F.col(f"`{key}`").alias("key"),
                                     _fingerprint(words)(F.col(f"`{text}`")).alias("fingerprint")))
    owners = marked.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    links = near_fingerprints(owners.select("fingerprint"), distance, segments, crowded)
    groups = smallest_reachable(links)
    led = owners.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_key", F.coalesce("smallest", "fingerprint").alias("group"))
    leaders = led.groupBy("group").agg(F.min("first_key").alias("component_id"))
    # Written out, so that a fingerprint with very many documents can be split below.
    named = materialize(led.join(leaders, "group").select("fingerprint", "component_id"))
    return (marked.join(named, "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component_id"))


def near_fingerprints(prints: DataFrame, distance: int, segments: int, crowded: int) -> DataFrame:
    """Links (`a`, `b`) between different fingerprints that connect exactly those at
    most `distance` bits apart, directly or over one another."""
    if distance == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [[masks[(i + j) % segments] for j in range(segments)] for i in range(segments)]
    equal = next(n for n in range(segments, 0, -1) if n * distance < segments)
    fp = F.col("fingerprint")
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("chain"), fp.bitwiseAND(_long(sum(own[:equal]))).alias("same"))
        for i, own in enumerate(masks)])).alias("key")).select("fingerprint", "key.*")
    sizes = (keyed.groupBy("chain", "same").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    shared = materialize(keyed.join(sizes, ["chain", "same"]))

    few = shared.filter(F.col("n") <= crowded)
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differ) <= distance
    for i, own in enumerate(masks):
        for n in range(equal + 1, segments):
            within = ((F.col("chain") != i) | (F.bit_count(differ.bitwiseAND(_long(sum(own[:n]))))
                                               <= n * distance // segments)) & within
    pairs = (few.select("chain", "same", fp.alias("a"))
             .join(few.select("chain", "same", fp.alias("b")), ["chain", "same"])
             .filter(F.col("a") < F.col("b")).filter(within).select("a", "b"))
    return pairs.unionByName(_over_neighbours(
        shared.filter(F.col("n") > crowded).select("fingerprint").distinct(), distance))


def _over_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Links between all of these fingerprints, without listing pairs."""
    fp = F.col("fingerprint")
    if distance == 2:  # the fingerprint and all that differ in one bit
        meet = [fp] + [fp.bitwiseXOR(_long(1 << i)) for i in range(BITS)]
        places = F.transform(F.array(*meet), lambda x: F.struct(x.alias("at"), F.lit(0).alias("bit")))
    else:  # without one bit, and which
        places = F.array(*[F.struct(fp.bitwiseAND(_long(~(1 << i))).alias("at"), F.lit(i).alias("bit"))
                           for i in range(BITS)])
    met = prints.select("fingerprint", F.explode(places).alias("m")).select("fingerprint", "m.*")
    least = (met.groupBy("at", "bit").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").drop("n"))
    return met.join(least, ["at", "bit"]).filter("a < fingerprint").select(
        "a", fp.alias("b")).distinct()


def _long(value: int) -> Column:
    """A 64-bit pattern as a signed literal."""
    value &= (1 << BITS) - 1
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("long")


def _fingerprint(words: int):
    @F.arrow_udf("long")
    def marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t, words) for part in slices(batch) for t in part], pa.int64())
    return marked


def fingerprint(text: str | None, words: int = 3, block: int = 1 << 20) -> int:
    """A bit is 1 if over half of the shingles' hashes have it; signed.

    The text is read in blocks that end between words, so that memory stays bounded.
    """
    data = (text or "").encode().lower()  # of bytes, only A-Z have a lower case
    totals, count, carried, at = np.zeros(BITS, dtype=np.int64), 0, [], 0
    while at < len(data):
        end = at + block
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        own = carried + data[at:end].split()
        at = end
        if len(own) >= words:
            hashes = [xxhash.xxh64_intdigest(b" ".join(own[i:i + words]), SEED)
                      for i in range(len(own) - words + 1)]
            totals += _ones(hashes)
            count += len(hashes)
            carried = own[len(own) - words + 1:]
        else:
            carried = own
    if count == 0 and carried:
        totals, count = _ones([xxhash.xxh64_intdigest(b" ".join(carried), SEED)]), 1
    bits = np.packbits(totals * 2 > count, bitorder="little")
    return int(bits.view("<i8")[0])


def _ones(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit."""
    packed = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(packed, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
