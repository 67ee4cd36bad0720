"""Predict the language of texts by how well each language's own text spells them.

A suffix automaton of some labelled text per language knows every string in it.
Reading a text through the automaton, each phrase runs as long as the labelled text
holds it somewhere; the language that needs the fewest phrases, in bits per
character, wins.  This estimates the cross entropy of the text under each language
without words, n-gram sizes or weights to choose.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtrace.llm.slices import slices
from runtrace.session import ship_package

UNDETERMINED = "und"

#: Characters that are read side by side; every phrase ends at the end of its piece.
PIECE = 256
PAD, GAP, UNSEEN, FIRST = 0, 1, 2, 3


class Languages(NamedTuple):
    """Labels and, for each, the labelled text its automaton is built from."""
    labels: tuple[str, ...]
    texts: tuple[str, ...]


class Table(NamedTuple):
    """The transitions of an automaton, whose states are numbers at least 0, the start.

    A state has one for a class if `owner[state + class]` is the state, and it leads to
    `following[state + class]`.  Otherwise a new phrase starts, at `again[class]`.
    """
    owner: np.ndarray
    following: np.ndarray
    again: np.ndarray


class Automata(NamedTuple):
    """The class of every code point, and one transition table per language."""
    classes: np.ndarray
    tables: list[Table]


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          documents: int = 200, characters: int = 250) -> Languages:
    """Take labelled text of every language: from up to `documents` documents, chosen
    by a hash of their id, a passage of up to `characters` characters each.

    The sample does not grow with the table.  Rows without a label or text are left
    out; a table without any labelled text gives no languages.
    """
    rows = labelled.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                           F.col(f"`{lang}`").alias("lang")).filter(
        F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return Languages((), ())
    chance = F.element_at(F.create_map(*[F.lit(x) for label, n in counts.items()
                                         for x in (label, min(1.0, (2.0 * documents + 20) / n))]),
                          F.col("lang"))
    drawn = F.xxhash64("key", F.lit("language sample"))
    at = F.pmod(drawn, F.greatest(F.lit(1), F.length("text") - characters + 1)) + 1
    sample = (rows.filter(F.pmod(drawn, F.lit(1 << 30)) < chance * (1 << 30))
              .select("lang", drawn.alias("drawn"),
                      F.substring("text", at.cast("int"), F.lit(characters)).alias("passage")).collect())
    texts: dict[str, list[str]] = {}
    for r in sorted(sample):
        if len(own := texts.setdefault(r["lang"], [])) < documents:
            own.append(r["passage"])
    labels = tuple(sorted(texts))
    return Languages(labels, tuple("\n".join(texts[x]) for x in labels))


def predict(docs: DataFrame, languages: Languages, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` and `phrase_length` to every row.

    `score` (0 to 1) is how much fewer bits the winner needs than the next language,
    `phrase_length` the mean number of characters in the winner's phrases.  NULL texts,
    texts without a letter, and all texts when no language was learned get `und` and
    0.  Ties go to the label that sorts first.  Input columns of these names are
    replaced.
    """
    ship_package(docs.sparkSession)
    added = ("lang_pred", "score", "phrase_length")
    # Their size is bound by the labelled text.  Workers let go of a broadcast value once
    # they turn to another stage.
    automata = docs.sparkSession.sparkContext.broadcast(build_automata(languages))

    @F.arrow_udf("lang_pred string, score double, phrase_length double")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_predict(texts, languages, automata.value) for texts in slices(batch)]
            columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [[], [], []]
            yield pa.StructArray.from_arrays([
                pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
                pa.array(columns[2], pa.float64())], list(added))

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    found = docs.select(F.struct(*kept).alias("row"), read(F.col(f"`{text}`")).alias("found"))
    return found.select("row.*", "found.*")


def _predict(texts: list[str | None], languages: Languages, automata: Automata):
    phrases, read, letters = count_phrases(texts, automata)
    known = (letters > 0) & (len(languages.labels) > 0)
    label = np.full(len(texts), UNDETERMINED, dtype=object)
    score, length = np.zeros(len(texts)), np.zeros(len(texts))
    if known.any():
        bits = phrases[known] * np.array([math.log2(len(t) + 1) for t in languages.texts])
        best = bits.argmin(axis=1)
        label[known] = np.array(languages.labels, dtype=object)[best]
        rest = np.sort(bits, axis=1)
        score[known] = 1 - rest[:, 0] / rest[:, 1] if bits.shape[1] > 1 else 1.0
        length[known] = read[known] / phrases[known, best]
    return label, score, length


def count_phrases(texts: list[str | None], automata: Automata, at_once: int = 1 << 20):
    """Phrases per text and language, characters per text, and letters per text.

    Texts are read in pieces of `PIECE` characters, all pieces side by side, and in
    groups of `at_once` characters, so a long text needs no more memory than others.
    """
    classes, tables = automata
    phrases = np.zeros((len(texts), len(tables)))
    read, letters = np.zeros(len(texts)), np.zeros(len(texts))
    group, size = [], 0
    slices = ((i, t[k:k + at_once]) for i, t in enumerate(texts) if t
              for k in range(0, len(t), at_once))
    for i, part in slices:
        group.append((i, part))
        size += len(part)
        if size >= at_once:
            _read_group(group, classes, tables, phrases, read, letters)
            group, size = [], 0
    if group:
        _read_group(group, classes, tables, phrases, read, letters)
    return phrases, read, letters


def _read_group(group, classes, tables, phrases, read, letters):
    owner = np.array([i for i, _ in group])
    lengths = np.array([len(t) for _, t in group])
    lanes = -(-lengths // PIECE)
    signs = classes[np.frombuffer("".join(t for _, t in group).encode("utf-32-le", "replace"),
                                  dtype=np.uint32)]
    starts = np.concatenate(([0], np.cumsum(lanes)[:-1])) * PIECE
    shift = starts - np.concatenate(([0], np.cumsum(lengths)[:-1]))
    laid = np.zeros(lanes.sum() * PIECE, dtype=np.int32)
    laid[np.arange(len(signs)) + np.repeat(shift, lengths)] = signs
    columns = np.ascontiguousarray(laid.reshape(-1, PIECE).T)
    lane_owner = np.repeat(owner, lanes)
    n = len(read)
    used = (columns != PAD).sum(axis=0)
    for k, (owner_of, following, again) in enumerate(tables):
        state = np.zeros(columns.shape[1], dtype=np.int32)
        # No state has a transition for padding, so each sign of it counts as a phrase.
        count = used - PIECE
        for column in columns:
            at = state + column
            new = owner_of.take(at) != state
            count += new
            state = np.where(new, again.take(column), following.take(at))
        phrases[:, k] += np.bincount(lane_owner, weights=count, minlength=n)
    read += np.bincount(owner, weights=lengths, minlength=n)
    letters += np.bincount(lane_owner, weights=(columns >= UNSEEN).sum(axis=0), minlength=n)


def build_automata(languages: Languages) -> Automata:
    """Turn every language's labelled text into a table that reads texts.

    Letters count without regard to case.  Each letter of any labelled text has a class
    of its own; letters that none has share one, and so do all signs that are no letters.
    """
    folded = {i: chr(i).lower()[0] for i in range(0x110000) if chr(i).isalpha()}
    seen = Counter(folded[ord(c)] for t in languages.texts for c in t if c.isalpha())
    own = {c: k for k, c in enumerate(sorted(seen, key=lambda c: (-seen[c], c)), FIRST)}
    classes = np.full(0x110000, GAP, dtype=np.int32)
    classes[list(folded)] = [own.get(c, UNSEEN) for c in folded.values()]
    return Automata(classes, [_table(suffix_automaton(classes[np.frombuffer(
        t.encode("utf-32-le", "replace"), dtype=np.uint32)].tolist()), FIRST + len(own))
        for t in languages.texts])


def suffix_automaton(signs: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of
    `signs`; state 0 is the start."""
    steps, link, length, last = [{}], [-1], [0], 0
    for sign in signs:
        new, at = len(steps), last
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and sign not in steps[at]:
            steps[at][sign] = new
            at = link[at]
        if at >= 0:
            to = steps[at][sign]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(steps)
                steps.append(dict(steps[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(sign) == to:
                    steps[at][sign] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return steps


def _table(steps: list[dict[int, int]], width: int) -> Table:
    """Lay the states' transitions into one another's gaps, so that the table grows with
    their number and not with the number of classes.

    States with many transitions are placed first, each at the next number that no other
    state has and where all its transitions find room.  Whenever the states have half as
    many, the search starts over, to fill the gaps left.
    """
    places, taken, filled = [0] * len(steps), {0}, {}
    at, size = 1, 0
    for state in sorted(range(1, len(steps)), key=lambda s: -len(steps[s])):
        own = steps[state]
        if len(own).bit_length() != size:
            at, size = 1, len(own).bit_length()
        while at in taken or any(at + sign in filled for sign in own):
            at += 1
        places[state] = at
        taken.add(at)
        filled.update((at + sign, (at, to)) for sign, to in own.items())
    owner = np.full(max(taken) + width, -1, dtype=np.int32)
    following, again = np.zeros_like(owner), np.zeros(width, dtype=np.int32)
    for place, (state, to) in filled.items():
        owner[place], following[place] = state, places[to]
    for sign, to in steps[0].items():
        again[sign] = places[to]
    return Table(owner, following, again)
