"""Deletes later copies of repeated runs of lines, with a distributed suffix array.

Every line of every document starts a suffix: the sequence of lines from it
on. Suffixes are ranked by their first line, then by their first two, four
and so on: a block of lines is ranked by the ranks of its two halves. Suffixes
that share their prefix with no other leave the table, which soon gets small.

The ranks of two overlapping blocks rank a prefix of any length. Suffixes that
share a prefix are an interval of the suffix array, and their places are the
copies of one run. It is enough to look at the shortest prefixes that hold
enough words, and at the shortest runs that end at each line: every longer
repeated run is made up of them, line by line, so they cover the maximal runs.

Lines without words are not compared. They belong to the line before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.llm.rows import free_name, quoted

#: A repeated run counts from so many words on.
LEAST_WORDS = 5

_PLACE = ("key", "version", "line")


def _lines(text: Column) -> Column:
    """Lines with words, each with the blank lines behind it; blank lines at the start are an entry of their own."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def _ranked(blocks: DataFrame, name: list[str]) -> DataFrame:
    """Blocks that stand in several places, with their rank in the order of `name`.

    Ranks rise with the sorted order, over all tasks. `later` is false at the
    first place of a run alone.
    """
    place = F.struct(*_PLACE)
    runs = (blocks.groupBy(*name).agg(F.min(place).alias("first"), F.max(place).alias("last"))
            .where(~F.col("first").eqNullSafe(F.col("last"))).drop("last"))
    ranks = runs.orderBy(*name).withColumn("rank", F.monotonically_increasing_id()).checkpoint()
    later = ~place.eqNullSafe(F.col("first"))
    return blocks.join(ranks, name).withColumn("later", later).drop("first", "a", "b").checkpoint()


def _shortest_runs(lines: DataFrame, least_words: int) -> DataFrame:
    """(key, version, line, size): for every line of few words, the shortest runs from it on and up to it that hold enough."""
    doc = Window.partitionBy("key", "version").orderBy("line")

    def size(step: int) -> Column:
        held = [F.sum("words").over(doc.rangeBetween(min(0, step * n), max(0, step * n))) for n in range(1, least_words)]
        return F.coalesce(*(F.when(words >= least_words, n + 2) for n, words in enumerate(held)))

    sized = lines.select(*_PLACE, "words", size(1).alias("on"), size(-1).alias("back")).where(F.col("words") < least_words)
    both = F.array(F.struct("line", F.col("on").alias("size")),
                   F.struct((F.col("line") - F.col("back") + 1).alias("line"), F.col("back").alias("size")))
    return sized.select("key", "version", F.inline(both)).where("size is not null").distinct().checkpoint()


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(key, version, lines): numbers, from 0, of the entries of `_lines` to delete from `docs` (key, text).

    A line goes if it is in any run of lines that holds `least_words` words
    and starts at an earlier place too, by key and line.
    """
    version = F.xxhash64("text").alias("version")
    lines = docs.select("key", version, F.posexplode(_lines(F.col("text"))).alias("line", "content"))
    lines = lines.select(*_PLACE, F.substring_index("content", "\n", 1).alias("content")).where(F.col("content").rlike(r"\S"))
    lines = lines.select(*_PLACE, F.xxhash64("content").alias("a"), F.xxhash64(F.lit(1), "content").alias("b"),
                         F.regexp_count("content", F.lit(r"\S+")).cast("long").alias("words"))
    blocks, length = _ranked(lines, ["a", "b"]), 1
    gone = blocks.where(F.col("later") & (F.col("words") >= least_words)).select(*_PLACE)
    if least_words > 1:
        # Rows that repeat key and text are one document; dealt out by document once for all that follows.
        blocks = blocks.repartition("key", "version").dropDuplicates(list(_PLACE))
        runs = _shortest_runs(blocks, least_words)
    while length * 2 <= least_words:  # every line has a word, so no shortest run has more lines
        half = Window.partitionBy("key", "version").orderBy("line").rangeBetween(length, length)
        few = F.col("words") < least_words
        pairs = blocks.select(*_PLACE, F.col("rank").alias("a"), F.first("rank").over(half).alias("b"),
                              (F.col("words") + F.first("words").over(half)).alias("words"),
                              (few | F.first(few).over(half)).alias("short")).where("b is not null and short")
        blocks, length = _ranked(pairs.drop("short"), ["a", "b"]), length * 2
        # Runs of up to twice the length: one block at their start, one at their end.
        named = runs.where(F.col("size").between(length, 2 * length - 1))
        for name, at in (("a", F.col("line")), ("b", F.col("line") + F.col("size") - length)):
            block = blocks.select(F.col("key").alias("of_key"), F.col("version").alias("of_version"),
                                  F.col("line").alias("at"), F.col("rank").alias(name))
            same = F.col("key").eqNullSafe(F.col("of_key")) & (F.col("version") == F.col("of_version")) & (at == F.col("at"))
            named = named.join(block, same).drop("of_key", "of_version", "at")
        copies = _ranked(named, ["size", "a", "b"]).where("later")
        gone = gone.unionByName(copies.select(
            "key", "version", F.explode(F.sequence("line", F.col("line") + F.col("size") - 1)).alias("line")))
    return gone.groupBy("key", "version").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def _without(entries: Column, lines: Column) -> Column:
    """The text of `entries` without the given ones: a flag for each, in one pass."""
    flags = F.flatten(F.transform(lines, lambda n, i: F.concat(
        F.array_repeat(F.lit(False), n - F.coalesce(F.get(lines, i - 1), F.lit(-1)) - 1), F.array(F.lit(True)))))
    kept = F.zip_with(entries, flags, lambda line, gone: F.when(~F.coalesce(gone, F.lit(False)), line))
    return F.array_join(kept, "\n")


def drop_repeated_lines(docs: DataFrame, *, text: str = "text", key: str = "doc_id",
                        least_words: int = LEAST_WORDS) -> DataFrame:
    """`docs` without later copies of repeated runs of lines.

    A last column, removed_lines, counts the lines taken out. The first copy
    of a run stays: that of the least key, null first, and in it the first
    line. Copies may overlap: of one line many times over, the first stays.
    Runs of fewer than `least_words` words stay. Blank lines neither part
    copies nor make them differ, and go with the line before them. Null and
    empty texts stay as they are; a document of copies alone keeps an empty
    text; rows that repeat key and text count as one document and lose the
    same lines.
    """
    gone = repeated_lines(docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text")), least_words)
    names = [free_name(docs, n) for n in ("of_key", "of_version", "gone", "split")]
    gone = gone.select(*(F.col(c).alias(n) for c, n in zip(("key", "version", "lines"), names)))
    of_key, of_version, lines = map(F.col, names[:3])
    body = F.col(quoted(text))
    joined = docs.join(gone, F.col(quoted(key)).eqNullSafe(of_key) & (F.xxhash64(body) == of_version), "left")
    entries = F.transform(lines, lambda n: F.regexp_count(F.get(F.col(names[3]), n), F.lit("\n")) + 1)
    removed = F.aggregate(entries, F.lit(0), lambda total, n: total + n)
    return (joined.withColumn(names[3], F.when(lines.isNotNull(), _lines(body)))
            .withColumn(free_name(docs, "removed_lines"), F.coalesce(removed, F.lit(0)))
            .withColumn(text, F.when(lines.isNull(), body).otherwise(_without(F.col(names[3]), lines)))
            .drop(*names))
