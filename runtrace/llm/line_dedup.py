"""Remove passages that repeat across a collection, at the grain of lines.

Every run of three consecutive lines is hashed.  The earliest occurrence of a
window (by document id, then position) stays; lines covered by a later occurrence
go.  Overlapping windows merge, so a long shared passage disappears as a whole.
A text of fewer lines is one window of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtrace.session import materialize


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        window: int = 3) -> DataFrame:
    """The same rows with repeated passages cut from the text, plus `lines_removed`.

    Lines are split at newlines and compared exactly.  Windows of blank lines
    only do not count.  Inside one document a repeat that overlaps the kept
    occurrence loses only the lines beyond it.  A text of fewer lines than the
    window goes if an earlier document has the same text.  NULL and empty texts
    come back as they are.  Rows that repeat a document (same id and text) are one
    document: all come back, cut alike.  Documents that are all repeats come back
    with an empty text.  An input column `lines_removed` is replaced.
    """
    kept = [c for c in docs.columns if c != "lines_removed"]
    id_ = F.col(f"`{key}`").alias("id")
    version = F.xxhash64(F.col(f"`{text}`")).alias("version")
    lines = docs.select(id_, version, F.split(F.col(f"`{text}`"), "\n", -1).alias("lines"))
    windows = _windows(lines.filter(F.col("lines").isNotNull()), window)

    place = F.struct("id", "version", "at")
    firsts = (windows.groupBy("h1", "h2")
              .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    # Written out, so that the join below deals both of its sides anew and a window
    # that very many documents share can be split over tasks.
    firsts = materialize(firsts)
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    later = (windows.join(firsts, ["h1", "h2"]).filter(place > F.col("first"))
             .select("id", "version",
                     F.when(same, F.greatest("at", F.col("first.at") + window))
                     .otherwise(F.col("at")).alias("start"),
                     (F.col("at") + window - 1).alias("end"))
             .filter("start <= end"))
    covered = later.groupBy("id", "version").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))))
        .alias("covered"))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), id_, version)
    joined = rows.alias("d").join(
        covered.alias("c"),
        F.col("d.id").eqNullSafe(F.col("c.id")) & (F.col("d.version") == F.col("c.version")),
        "left").select("row", "covered")
    whole = F.col("row")[text]
    # The window of a short text reaches beyond its last line.
    removed = F.least(F.size("covered"), F.size(F.split(whole, "\n", -1)))
    return joined.select(
        *[(F.when(F.col("covered").isNull(), whole)
           .otherwise(_without(whole, F.col("covered"))).alias(c) if c == text
           else F.col("row")[c].alias(c)) for c in kept],
        F.when(F.col("covered").isNull(), 0).otherwise(removed).alias("lines_removed"))


def _windows(lines: DataFrame, window: int) -> DataFrame:
    """One row per window: two independent 64-bit hashes and its first line's number."""
    def hashed(at):
        own = [F.get("lines", at + i) for i in range(window)]
        return F.struct(F.xxhash64(*own).alias("h1"), F.xxhash64(F.lit("window"), *own).alias("h2"),
                        (F.trim(F.concat_ws("", *own)) != "").alias("filled"))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("lines") - window))
    return (lines.select("id", "version", F.posexplode(F.transform(starts, hashed)).alias("at", "w"))
            .filter("w.filled").select("id", "version", "at", "w.h1", "w.h2"))


def _without(text, covered):
    """The text without its covered lines, in time linear in its lines: the sorted
    positions become a string of marks, one a line, which is zipped to the lines."""
    marks = F.array_join(F.transform(covered, lambda at, j: F.concat(
        F.repeat(F.lit("0"), at - F.coalesce(F.get(covered, j - 1), F.lit(-1)) - 1),
        F.lit("1"))), "")
    marked = F.arrays_zip(F.split(text, "\n", -1).alias("line"), F.split(marks, "").alias("mark"))
    left = F.filter(marked, lambda x: x["line"].isNotNull()
                    & (F.coalesce(x["mark"], F.lit("")) != "1"))
    return F.array_join(F.transform(left, lambda x: x["line"]), "\n")
