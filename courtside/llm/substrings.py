"""Removes passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the text, and the least hash of every stretch of 64
bytes makes a cut: cuts depend on the text around them alone, so a passage is
cut alike wherever it stands, whatever was inserted before it. The text from a
cut to a later one is a chunk, of no fixed length. Chunks of equal digest are
copies, and comparing the text around them finds where each copy begins and
ends.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from courtside.llm.rows import chunks, free_name, map_text, mix64, quoted
from courtside.operators.sizing import bounded_broadcast

#: Every stretch of so many bytes has a cut, as a power of two.
CUT_BITS = 6
#: Bytes that the hash covers, as a power of two.
SPAN_BITS = 4
#: A chunk ends at the first cut that is so many bytes behind its start, or with the text.
CHUNK_BYTES = 80
#: Passages of fewer characters stay.
LEAST_CHARS = 120
#: Characters compared before and after a copy; its true ends are nearer.
REACH = 127
STEP_BYTES = 4 << 20
#: Keys that every task may hold to pick texts before they are shuffled.
MOST_PICKED = 1_000_000

_GEAR = (mix64(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_LETTERS = mix64(np.arange(257, 513, dtype=np.uint64))


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte.

    It adds up a random number for each byte, shifted left once for each byte
    since. Adding in doubled steps covers 16 bytes in four passes.
    """
    rolled = _GEAR[data]
    for step in (1 << k for k in range(SPAN_BITS)):
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    return rolled


def _least_around(values: np.ndarray) -> np.ndarray:
    """Whether each value is the last least one of some stretch of 2 ** CUT_BITS values."""
    n = len(values)
    # The place makes equal values differ; later ones are less.
    order = (values.astype(np.uint64) << np.uint64(32)) + np.arange(n, 0, -1, dtype=np.uint64)
    least = order
    for step in (1 << k for k in range(CUT_BITS)):
        least = np.minimum(least[:-step], least[step:])
    marked = np.zeros(n, bool)
    marked[n - (np.unique(least) & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
    return marked


def chunk_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, digest, start, end) of the chunk from every cut on; start and end in characters."""
    # Zeros around each text keep its neighbours out of the hash.
    gap = bytes(1 << CUT_BITS)
    raw = [gap + (t or "").encode("utf-8", "surrogatepass") for t in texts] + [gap]
    stop = np.cumsum([len(r) for r in raw])
    begin = np.concatenate(([0], stop[:-1])) + len(gap)
    data = np.frombuffer(b"".join(raw), np.uint8)
    opens = (data & 0xC0) != 0x80
    # A cut stands before a byte: never within a character, nor within a run of one character.
    rolled = gear_hash(data)
    usable = np.append(opens[1:], False)
    usable[1:] &= rolled[1:] != rolled[:-1]
    cuts = np.flatnonzero(_least_around(np.where(usable, rolled, np.uint32(0xFFFFFFFF))) & usable) + 1
    doc = np.searchsorted(stop, cuts, side="right")
    inside = (cuts >= begin[doc]) & (cuts + CHUNK_BYTES <= stop[doc])
    start, doc = cuts[inside], doc[inside]
    end = np.minimum(np.append(cuts, len(data))[np.searchsorted(cuts, start + CHUNK_BYTES)], stop[doc])
    # Sums of letters times powers, of which the part before each chunk is taken off and its power divided out.
    odd = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.full(len(data), odd, np.uint64), dtype=np.uint64)
    inverse = np.cumprod(np.full(len(data), pow(odd, -1, 1 << 64), np.uint64), dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * powers, dtype=np.uint64)))
    digest = mix64((sums[end] - sums[start]) * inverse[start])
    chars = np.concatenate(([0], np.cumsum(opens)))
    return doc, digest.view(np.int64), chars[start] - chars[begin[doc]], chars[end] - chars[begin[doc]]


def chunk_table(docs: DataFrame) -> DataFrame:
    """(key, digest, place) of every chunk of `docs` (key, text); place holds start and end."""
    kind = docs.schema["key"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for part in chunks(batch, "text", STEP_BYTES):
                doc, digest, start, end = chunk_texts(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), pa.array(digest), pa.array((start << 32) + end)],
                    names=["key", "digest", "place"])

    return docs.mapInArrow(run, f"key {kind}, digest long, place long")


def _copied_runs(docs: DataFrame) -> DataFrame:
    """(key, start, end, head, tail) of stretches of `docs` (key, text) whose chunks are copies of one earlier stretch.

    head and tail (key, at) are where the earlier stretch begins and ends.
    """
    found = chunk_table(docs)
    # Stored first, so that Spark can split the chunks of one frequent digest over several tasks of the joins.
    several = found.groupBy("digest").count().where("count > 1").select("digest").checkpoint()
    shared = found.join(several, "digest").checkpoint()
    here = F.struct("key", "place")
    firsts = shared.groupBy("digest").agg(F.min(here).alias("first")).checkpoint()
    start, end = (lambda p: F.shiftright(p, 32).cast("int")), (lambda p: p.bitwiseAND(0xFFFFFFFF).cast("int"))
    copies = shared.join(firsts, "digest").where(~here.eqNullSafe(F.col("first"))).select(
        "key", start(F.col("place")).alias("start"), end(F.col("place")).alias("end"),
        F.struct(F.col("first.key").alias("key"), start(F.col("first.place")).alias("at")).alias("head"),
        F.struct(F.col("first.key").alias("key"), end(F.col("first.place")).alias("at")).alias("tail"))
    found = copies.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end", "head", "tail"))).alias("found"))

    def goes_on(one: Column, two: Column) -> Column:
        """Whether chunk `two` reaches `one`, here and in the same earlier text."""
        same = one["head"]["key"].eqNullSafe(two["head"]["key"])
        apart = two["start"] - one["start"] == two["head"]["at"] - one["head"]["at"]
        return F.coalesce((one["end"] >= two["start"]) & same & apart, F.lit(False))

    begins = F.filter("found", lambda c, i: ~goes_on(F.get("found", i - 1), c))
    ends = F.filter("found", lambda c, i: ~goes_on(c, F.get("found", i + 1)))
    runs = F.zip_with(begins, ends, lambda a, b: F.struct(a["start"], b["end"], a["head"], b["tail"]))
    return found.select("key", F.inline(runs).alias("start", "end", "head", "tail")).checkpoint()


def _around(text: str, at: int) -> tuple[str, str]:
    """Up to REACH characters before `at`, the nearest first, and after it."""
    return text[max(at - REACH, 0):at][::-1], text[at:at + REACH]


def _passages(text: str, runs: list[dict], least: int) -> list[dict]:
    """The spans that copied runs of `text` grow to, those that touch as one; runs have the text around their originals."""
    grown = []
    for r in runs:
        start = r["start"] - len(commonprefix((_around(text, r["start"])[0], r["before"])))
        end = r["end"] + len(commonprefix((_around(text, r["end"])[1], r["after"])))
        if end - start >= least:
            grown.append({"start": start, "end": end, "copy_of": r["copy_of"]})
    spans = []
    for s in sorted(grown, key=lambda s: (s["start"], s["end"])):
        if spans and s["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], s["end"])
        else:
            spans.append(s)
    return spans


def _without(text: str, spans: list[dict]) -> str:
    """`text` with a line break in place of each span."""
    ends = [0, *(s["end"] for s in spans)]
    return "\n".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(text)]))


def _with_passages(docs: DataFrame, text: str, key: str, least: int, name: str, rest: str) -> DataFrame:
    """`docs` with the spans of repeated passages in the column `name`, null where there are none, and the text left in `rest`."""
    plain = docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text"))
    runs = _copied_runs(plain)
    # The text around the earlier copies, each place once.
    wanted = runs.select("head.*").union(runs.select("tail.*")).distinct().groupBy(F.col("key").alias("of")).agg(
        F.collect_list("at").alias("places")).checkpoint()
    # Few texts hold earlier copies; where their keys fit every task, only these texts are shuffled.
    keys = bounded_broadcast(wanted.select(F.col("of").alias("held")), MOST_PICKED)
    earlier = plain.join(keys, F.col("key").eqNullSafe(F.col("held")), "left_semi")
    held = earlier.join(wanted, F.col("key").eqNullSafe(F.col("of"))).select("of", F.col("text").alias("around"), "places")

    def look(part: pa.RecordBatch) -> list:
        return [[[{"at": at, "before": b, "after": a} for at in places for b, a in [_around(t or "", at)]]
                 for t, places in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]]

    sides = T.ArrayType(T.StructType().add("at", "integer").add("before", "string").add("after", "string"))
    around = map_text(held, "around", T.StructType().add("around", sides), look)
    around = around.select("of", F.inline("around")).dropDuplicates(["of", "at"]).checkpoint()
    for side, part in (("head", "before"), ("tail", "after")):
        near = around.select("of", "at", part)
        runs = runs.join(near, F.col(f"{side}.key").eqNullSafe(F.col("of")) & (F.col(f"{side}.at") == F.col("at"))).drop("of", "at")
    of = free_name(docs, "of_key")
    runs = runs.groupBy(F.col("key").alias(of)).agg(F.sort_array(F.collect_list(F.struct(
        "start", "end", F.col("head.key").alias("copy_of"), "before", "after"))).alias(name))
    joined = docs.join(runs, F.col(quoted(key)).eqNullSafe(F.col(of)), "left").drop(of)
    at = [joined.columns.index(c) for c in (text, name)]

    def cut(part: pa.RecordBatch) -> list:
        texts, copied = (part.column(i).to_pylist() for i in at)
        spans = [_passages(t, c, least) or None if t and c else None for t, c in zip(texts, copied)]
        return [spans, [_without(t, s) if s else t for t, s in zip(texts, spans)]]

    span = T.StructType().add("start", "integer").add("end", "integer").add("copy_of", docs.schema[key].dataType)
    return map_text(joined, text, T.StructType().add(name, T.ArrayType(span)).add(rest, "string"), cut)


def repeated_passages(docs: DataFrame, *, text: str = "text", key: str = "doc_id",
                      least: int = LEAST_CHARS) -> DataFrame:
    """Passages of each document that stand earlier in the table, or in the document, too.

    Returns (key, spans), a row per document with any. A span has start and
    end, in characters, and copy_of: the key where its beginning stands first.
    Earlier means a lesser key. A span is one copy of `least` characters or
    more, or several that touch: shorter phrases from several places don't add
    up to a passage.
    """
    rows = docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text"))
    found = _with_passages(rows, "text", "key", least, "spans", "rest")
    return found.where("spans is not null").select("key", "spans").distinct()


def remove_repeats(docs: DataFrame, *, text: str = "text", key: str = "doc_id",
                   least: int = LEAST_CHARS) -> DataFrame:
    """`docs` without the later copies of repeated passages.

    Each passage taken out leaves a line break. A last column, removed_spans,
    tells what was taken out (null: nothing). The first copy stays, in the
    document with the least key. Null and empty texts stay as they are; rows
    that repeat a key are one document and lose the same spans; documents
    with a null key come first.
    """
    name, rest = free_name(docs, "removed_spans"), free_name(docs, "remaining_text")
    return _with_passages(docs, text, key, least, name, rest).withColumn(text, F.col(rest)).drop(rest)
