"""Stretches of text that say the same words over and over.

A run is a stretch of words in which each word equals the one `period` words
before it, and which no neighbouring word extends. They come from loops of
generators, broken scrapers and padded pages.

Runs are found with a dictionary of basic factors. All stretches of 1, 2, 4,
8, ... words get names, so that equal stretches share one; the names of one
length come from pairs of names of half that length. Where a stretch starts
again no further on than its own length, its places make up an arithmetic
progression, whose step is a period. Neighbouring places with the same step
belong to the same run, and their number says how far it reaches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from courtside.llm.rows import map_text

#: A run counts if it holds its period so many times, and so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Text searched at once, in bytes; one longer text is searched alone.
STEP_BYTES = 4 << 20

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_ADDED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)),
                       T.StructField("collapsed_text", T.StringType())])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of `texts`, and the text each is from. ASCII white space stands between words."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    owner = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy(zero_copy_only=False))
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)  # white space at the ends leaves empty words
    return words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]


def find_runs(words: np.ndarray, owner: np.ndarray, repeats: int = LEAST_REPEATS,
              least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start and period.

    `words` holds a number for each word, and `owner` the text it is from, in
    ascending order. A run has the smallest period that its words allow.
    """
    if repeats < 3:
        raise ValueError("a run must hold its period three times or more")
    found = [np.empty((3, 0), np.int64)]
    place, size = np.arange(len(words)), 1
    name = owner.astype(np.int64) * (int(words.max(initial=0)) + 1) + words  # of one text only
    longest = np.bincount(owner).max(initial=0)
    while len(place) and 2 * size <= max(longest, 2):
        order = np.argsort(name, kind="stable")
        at, again = place[order], np.diff(name[order]) == 0
        step = np.diff(at)
        # A period is looked for where stretches are as long as it, but not twice as long: each run turns up once.
        near = again & (step <= size) & (2 * step > size)
        first, step = at[:-1][near], step[near]
        order = np.argsort(first)
        first, step = first[order], step[order]
        breaks = np.flatnonzero((np.diff(first) != 1) | (np.diff(step) != 0)) + 1
        begin = np.concatenate(([0], breaks)) if len(first) else breaks
        count = np.diff(np.append(begin, len(first)))
        start, period = first[begin], step[begin]
        length = count - 1 + size + period
        keep = length >= np.maximum(least, repeats * period)
        found.append(np.stack((start, length, period))[:, keep])
        # Longer stretches can only repeat where both halves do.
        repeated = np.concatenate((again, [False])) | np.concatenate(([False], again))
        names = np.full(len(words) + size, -1, np.int64)
        names[at[repeated]] = np.cumsum(np.concatenate(([0], ~again)))[repeated]
        place = np.flatnonzero((names[:-size] >= 0) & (names[size:] >= 0))
        name = names[place] * (len(words) + 1) + names[place + size]
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(docs: DataFrame, *, text: str = "text", repeats: int = LEAST_REPEATS,
                  least: int = LEAST_WORDS) -> DataFrame:
    """`docs` with the runs of each text, and the text with each run cut down to its first period.

    Adds n_words, runs (start, length and period in words, counted from 0, by
    start and period) and collapsed_text: the words that stay, with one space
    between them. Columns of these names are replaced. Null, empty and blank
    texts have no words, no runs and an empty collapsed_text. Each row is
    searched by itself, so repeated rows give equal results, and an empty
    table an empty one.
    """
    at = docs.columns.index(text)

    def run(part: pa.RecordBatch) -> list:
        words, owner = split_words(part.column(at))
        bounds = np.searchsorted(owner, np.arange(part.num_rows + 1))
        codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        start, length, period = find_runs(codes, owner, repeats, least)
        said_again = np.zeros(len(words) + 1, np.int64)
        np.add.at(said_again, start + period, 1)
        np.add.at(said_again, start + length, -1)
        stays = np.cumsum(said_again)[:-1] == 0
        left = np.concatenate(([0], np.cumsum(stays)))[bounds]
        kept = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(stays)))
        runs = pa.StructArray.from_arrays([pa.array(start - bounds[owner[start]]), pa.array(length), pa.array(period)],
                                          fields=[pa.field(n, pa.int64()) for n in _RUN.names])
        of_text = pa.array(np.searchsorted(start, bounds), pa.int32())
        return [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(of_text, runs), pc.binary_join(kept, " ")]

    return map_text(docs, text, _ADDED, run, STEP_BYTES)


def summarise_runs(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document, the number of runs, the run that repeats most often, and digests to compare results by.

    start, length, period and exponent_milli (a thousand times length by
    period, rounded down) belong to the run with the greatest length by
    period; of equal ones, to that with the least start, then period. They are
    null without a run. runs_sha256 covers a line `start,length,period` for
    each run, and collapsed_sha256 the collapsed text.
    """
    found = collapse_runs(docs.select(key, text), text=text)
    # Runs are in order, so the first of equal ones stays.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        key, "n_words", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
