"""Sample documents so that sources, languages and topics reach target shares.

Tokens are summed per cell, a combination of source, language and topic.  Iterative
proportional fitting then scales the cells to each margin's targets in turn until all
hold at once; a cell's share of its tokens is the probability with which each of its
documents is kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtrace.llm.slices import slices
from runtrace.session import materialize, ship_package

#: Cells are sent to every executor up to this number, and joined by key beyond it.
BROADCAST_CELLS = 100_000


def smoothed_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Shares of a margin's values in proportion to a power of their tokens: below 1,
    large values give way to small ones.  Without any tokens, no value has a share."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    return sums.select(margin, F.try_divide("part", F.sum("part").over(Window.partitionBy())).alias("share"))


def rake(cells: DataFrame, margins: Sequence[str], targets: Mapping[str, DataFrame],
         kept: float, sweeps: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """Add `probability` to cells with their `tokens`, and drop nothing.

    `targets` names for each margin a table of its values and their `share` of the
    tokens that are kept; all margins together are to hold `kept` of all tokens.  No
    document can be kept more than once, so probabilities stop at 1, and targets that
    would need more than there is are met as nearly as that allows.  Values without a
    target get none; NULL is a value like any other.
    """
    total = F.sum("tokens").over(Window.partitionBy())
    goal = cells.select("*", (total * kept).alias("goal"))
    for m in margins:
        wanted = targets[m].select(F.col(m).alias("value"), F.col("share").alias(f"share_{m}"))
        goal = goal.join(wanted, F.col(m).eqNullSafe(F.col("value")), "left").drop("value")
    state = materialize(goal.withColumn("weight", F.col("tokens") * kept))
    step = 5
    for _ in range(0, sweeps, step):
        for _ in range(step):
            for m in margins:
                scale = F.coalesce(F.col(f"share_{m}"), F.lit(0.0)) * F.col("goal") / F.nullif(
                    F.sum("weight").over(Window.partitionBy(m)), F.lit(0.0))
                state = state.withColumn("weight", F.least(
                    F.col("tokens").cast("double"), F.coalesce(F.col("weight") * scale, F.lit(0.0))))
        state = materialize(state)
        far = F.lit(0.0)
        for m in margins:
            reached = F.try_divide(F.sum("weight").over(Window.partitionBy(m)), F.col("goal"))
            far = F.greatest(far, F.abs(reached - F.coalesce(F.col(f"share_{m}"), F.lit(0.0))))
        if (state.select(far.alias("far")).agg(F.max("far")).first()[0] or 0.0) <= tolerance:
            break
    return state.select(*cells.columns, F.coalesce(
        F.col("weight") / F.nullif(F.col("tokens"), F.lit(0)), F.lit(0.0)).alias("probability"))


def mix(docs: DataFrame, margins: Sequence[str], tokens: str, key: str = "doc_id",
        power: float = 0.7, kept: float = 0.6, seed: int = 23) -> DataFrame:
    """Add `probability` and `sampled` to every row.

    Margins' targets are their `smoothed_targets`.  The draw is a hash of the key, so it
    repeats; rows that share a key share their fate.  NULL margins are values of their
    own, and rows with NULL or negative tokens weigh nothing and follow their cell, which
    has probability 0 if it holds no tokens at all.  An empty table gives an empty result.  Input columns of these names are replaced.
    """
    given = [c for c in docs.columns if c not in ("probability", "sampled")]
    names = [f"m{i}" for i in range(len(margins))]
    of = [F.col(f"`{m}`").alias(n) for m, n in zip(margins, names, strict=True)]
    weight = F.greatest(F.coalesce(F.col(f"`{tokens}`"), F.lit(0)), F.lit(0)).cast("long")
    cells = materialize(docs.select(*of, weight.alias("tokens")).groupBy(*names)
                        .agg(F.sum("tokens").alias("tokens")))
    raked = materialize(rake(cells, names, {n: smoothed_targets(cells, n, power) for n in names}, kept))
    raked = raked.select(*[F.col(n).alias(f"c{i}") for i, n in enumerate(names)], "probability")
    if raked.count() <= BROADCAST_CELLS:
        raked = F.broadcast(raked)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in given]).alias("row"), *of,
                       _draw(F.col(f"`{key}`"), seed).alias("draw"))
    meets = F.lit(True)
    for i, n in enumerate(names):
        meets = F.col(n).eqNullSafe(F.col(f"c{i}")) & meets if i else F.col(n).eqNullSafe(F.col(f"c{i}"))
    return rows.join(raked, meets).select(
        "row.*", "probability", (F.col("draw") < F.col("probability")).alias("sampled"))


def _draw(key: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on key and seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)


def with_topics(docs: DataFrame, text: str = "text", topics: int = 8, letters: int = 7) -> DataFrame:
    """Add `tokens`, the number of words, and `topic`, for tables that name no topic.

    Words of at least `letters` letters, which carry a text's subject, are dealt into
    `topics` groups by a hash; the topic is the group that the text uses most, the
    smallest on ties, and NULL for texts without such words.  The same vocabulary gives
    the same topic everywhere.  NULL and empty texts have 0 tokens.  Input columns of
    these names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("tokens long, topic int")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        for batch in batches:
            found = [_topic(t, topics, letters, known) for part in slices(batch) for t in part]
            yield pa.StructArray.from_arrays([
                pa.array([tokens for tokens, _ in found], pa.int64()),
                pa.array([topic for _, topic in found], pa.int32())], ["tokens", "topic"])

    given = [F.col(f"`{c}`") for c in docs.columns if c not in ("tokens", "topic")]
    found = docs.select(F.struct(*given).alias("row"), read(F.col(f"`{text}`")).alias("found"))
    return found.select("row.*", "found.*")


def _topic(text: str | None, topics: int, letters: int, known: dict[str, int]):
    if len(known) > 200_000:
        known.clear()
    words, uses = (text or "").split(), [0] * topics
    for word in words:
        if len(word) >= letters:
            group = known.get(word)
            if group is None:
                plain = word.strip(".,;:!?\"'()").lower()
                group = known[word] = (crc32(plain.encode()) % topics
                                       if len(plain) >= letters and plain.isalpha() else -1)
            if group >= 0:
                uses[group] += 1
    most = max(uses)
    return len(words), uses.index(most) if most else None
