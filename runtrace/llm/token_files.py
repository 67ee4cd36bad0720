"""Write a collection's token ids in document order to compressed files, and read them.

The files are a Parquet table, so any store that Spark can write to holds them.  A row is
a segment: the keys and lengths of some documents in order, and their ids packed into
blocks that can be decoded alone (see `id_coder`).
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runtrace.llm import id_coder
from runtrace.session import ship_package

SEGMENT = "part string, first_key long, keys array<long>, lengths array<long>, ids long, packed binary"


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id",
          text: str = "text", segment_ids: int = 1 << 22) -> None:
    """Encode every whole text, append `end_id` to each, and write them by ascending key.

    `tokenizer_path` names a tokenizer file that all machines can read.  NULL and empty
    texts are the end id alone.  Documents stay whole in a segment, which ends once it
    holds `segment_ids`.  Repeated keys are all written; a NULL key comes first.  An
    existing `path` fails.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found, size = [], [], 0

        def segment():
            lengths = [len(x) for x in found]
            row = {"part": uuid.uuid4().hex, "first_key": keys[0], "keys": keys, "lengths": lengths, "ids": size,
                   "packed": id_coder.pack(np.concatenate(found))}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.string()), ("first_key", pa.int64()), ("keys", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("ids", pa.int64()), ("packed", pa.binary())]))

        words = _words(tokenizer_path)
        for batch in batches:
            for own, whole in zip(batch.column("key"), batch.column("text"), strict=True):
                keys.append(own.as_py())
                found.append(np.append(words.encode(whole.as_py() or ""), np.uint32(end_id)))
                size += len(found[-1])
                if size >= segment_ids:
                    yield segment()
                    keys, found, size = [], [], 0
        if keys:
            yield segment()

    (docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
     .mapInArrow(pack, SEGMENT).write.parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Per document `key`, `start` (ids of all documents before it), `n_tokens` and `ids`
    (little-endian 32-bit integers), decoded from the files."""
    ship_package(spark)
    segments = spark.read.parquet(path)
    # Counts alone give each segment its place: one small row per segment.
    place = F.struct(F.col("first_key").isNotNull(), "first_key", F.element_at("keys", -1), "part")
    order = Window.orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    starts = segments.select("part", (F.sum("ids").over(order) - F.col("ids")).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, keys, lengths, packed in zip(*batch.columns, strict=True):
                ids = id_coder.unpack(packed.as_py())
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                for at in range(0, len(sizes), 1024):
                    some = slice(at, at + 1024)
                    yield pa.RecordBatch.from_arrays([
                        keys.values[some], pa.array(start.as_py() + ends[some] - sizes[some]),
                        pa.array(sizes[some]),
                        pa.array([ids[e - n:e].tobytes() for e, n in zip(ends[some], sizes[some], strict=True)],
                                 pa.binary())], ["key", "start", "n_tokens", "ids"])

    return (segments.join(starts, "part").select("start", "keys", "lengths", "packed")
            .mapInArrow(unpack, "key long, start long, n_tokens long, ids binary"))


class _Words:
    """A tokenizer that remembers the ids of words between spaces.

    For tokenizers that drop white space, a text's ids are those of its words in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # in a text, their strings are text
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            self._learn(new)
        ids = np.frombuffer(b"".join([self.known[w] for w in words]), dtype="<u4")
        if len(self.known) > 300_000:
            self.known = {"": b""}
        return ids

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), 10_000):
            some = words[at:at + 10_000]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0] + [len(w) + 1 for w in some])
            first = np.array([o[0] for o in found.offsets], dtype=np.int64)
            cuts = np.searchsorted(first, starts)
            ids = np.array(found.ids, dtype="<u4")
            for word, a, b in zip(some, cuts, cuts[1:], strict=False):
                self.known[word] = ids[a:b].tobytes()


@functools.lru_cache(maxsize=2)
def _words(path: str) -> _Words:
    return _Words(path)
