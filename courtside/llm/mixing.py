"""Mixes sources to target weights by pivotal dependent rounding.

Every document of a source is due the same, usually fractional, number of
copies. A document and the shorter ones of its group trade their fractions,
word for word, until one side has whole numbers of copies; the other side
goes on to the next trade. What stays open in a group moves up a reduction
tree, where groups are 64 times as large, until each source has one open
document, which a last draw decides. So each source takes its target to
within about one document, most often a short one, and each document is taken
as often as it is due on average.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from courtside.llm.rows import free_name, quoted

#: Documents in a leaf of the reduction tree, about.
LEAF_ROWS = 2000
#: Groups that meet in a node one level up.
FAN_IN = 64
#: No document is taken more often.
MAX_COPIES = 3

#: What counts as a word: a run of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"

_UNIT = "source string, leaf long, unit long, size long, due double, copies long, open boolean"


def word_count(text):
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   most: int = MAX_COPIES) -> DataFrame:
    """Target words of each source, from columns source and source_size.

    Sources in code point order, null last, weigh `weights` in turn and share
    all words. A target stops at `most` times its source's size, and what is
    over is shared again by weight. Each turn of the loop brings one row of
    sums to the driver, whatever the number of sources.
    """
    # A running number over sorted ranges: counts per range first, then places inside each.
    ranged = (sizes.repartitionByRange(F.col("source").isNull(), "source")
              .withColumn("range", F.spark_partition_id())).checkpoint()
    counts = ranged.groupBy("range").count()
    before = counts.select("range", (F.sum("count").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))).alias("before"))
    place = F.coalesce("before", F.lit(0)) + F.row_number().over(
        Window.partitionBy("range").orderBy(F.col("source").isNull(), "source")) - 1
    table = F.array(*map(F.lit, weights))
    weighed = ranged.join(before, "range").select(
        "source", "source_size", table[(place % len(weights)).cast("int")].alias("weight"))
    weighed = weighed.checkpoint()
    limit = F.col("source_size") * most
    share, capped = 0.0, -1
    while True:
        full = F.col("weight") * share >= limit
        got = weighed.agg(F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))),
                          F.count(F.when(full, 1))).first()
        total, held, open_weight, n = got[0] or 0, got[1] or 0, got[2] or 0, got[3]
        if n == capped or not open_weight:
            break
        share, capped = (total - held) / open_weight, n
    return weighed.withColumn("target", F.least(F.col("weight") * share, limit).cast("double"))


def _draw(*parts: int) -> float:
    """A number in [0, 1) that depends on `parts` alone."""
    x = 0x9E3779B97F4A7C15
    for p in parts:
        x = (x ^ (p & 0xFFFFFFFFFFFFFFFF)) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
        x = (x ^ x >> 29) * 0x94D049BB133111EB & 0xFFFFFFFFFFFFFFFF
        x ^= x >> 32
    return (x >> 11) / (1 << 53)


def _trading(seed: int, last: bool):
    """The function that trades within one group; `last` leaves nothing open."""
    return lambda units: _trade(units, seed, last)


def _trade(units: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Gives each unit but one per source a whole number of copies.

    From the longest unit on, each is paired with all shorter ones together:
    words move from one side to the other, in a direction drawn so that every
    unit keeps its expected copies, until the unit or the whole other side is
    whole. The shorter ones' shares change alike, as scale * due + shift.
    """
    units = units.sort_values(["source", "size", "unit"], ascending=[True, False, True], ignore_index=True)
    due = units["due"].to_numpy(float).copy()
    size, name = units["size"].tolist(), units["unit"].tolist()
    source = units["source"].fillna("").tolist()
    null = units["source"].isna().tolist()
    start = 0
    while start < len(units):
        stop = start + 1
        while stop < len(units) and (source[stop], null[stop]) == (source[start], null[start]):
            stop += 1
        words = float(sum(size[start:stop]))
        mass = float(sum(s * d for s, d in zip(size[start:stop], due[start:stop])))
        scale, shift = 1.0, 0.0
        for i in range(start, stop):
            p = min(1.0, max(0.0, scale * due[i] + shift))
            words, mass = words - size[i], mass - p * size[i]
            up, down = min((1 - p) * size[i], mass), min(p * size[i], words - mass)
            if i + 1 == stop or min(up, down) < 1e-9:
                due[i] = p if 1e-9 < p < 1 - 1e-9 else round(p)
                continue
            moved = up if _draw(seed, name[i]) * (up + down) < down else -down
            factor = 1 - moved / (mass if moved > 0 else mass - words)
            scale, shift = scale * factor, shift * factor + (0 if moved > 0 else 1 - factor)
            mass -= moved
            p += moved / size[i]
            due[i] = p if 1e-9 < p < 1 - 1e-9 else round(p)
        start = stop
    is_open = (due > 0) & (due < 1)
    if last:
        for i in np.flatnonzero(is_open):
            due[i] = float(_draw(seed, name[i], 1) < due[i])
        is_open[:] = False
    units["copies"] = units["copies"] + np.where(is_open, 0, due).astype("int64")
    units["due"] = due
    units["open"] = is_open
    return units


def mix_sources(docs: DataFrame, *, text: str = "text", source: str = "source", key: str = "doc_id",
                weights: tuple[int, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per `key` and source: the key column, source, size (its
    words), source_size, target (its source's words in the mix), copies and
    taken (size times copies). Sizes are counted in words.

    The same rows give the same mix, however they are split among tasks. Null
    texts and texts without words have size 0 and are not taken; null sources
    form a source of their own; rows that repeat a key within a source count
    as one document, with the size of all of them; an empty table gives no rows.
    """
    sized = docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(source)).cast("string").alias("source"),
                        word_count(F.col(quoted(text))).alias("size"))
    sized = sized.groupBy("key", "source").agg(F.sum("size").alias("size")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    rows = sizes.agg(F.sum("n")).first()[0] or 0
    targets = source_targets(sizes.select("source", "source_size"), weights).checkpoint()
    leaves, levels = max(1, -(-rows // LEAF_ROWS)), 1
    while FAN_IN ** levels < leaves:
        levels += 1

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumnRenamed("source", "of_source")
    # A few sources, each found by many documents: a join that Spark may split where one source is hot.
    due = (sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
           .select("key", "source", "size", "source_size", "target",
                   F.xxhash64("key", "source").alias("unit"), rate.alias("rate")))
    due = due.withColumn("whole", F.when(F.col("size") > 0, F.floor("rate")).otherwise(0)).checkpoint()
    units = due.where("size > 0").select(
        "source", F.pmod("unit", F.lit(leaves)).alias("leaf"), "unit", "size",
        (F.col("rate") - F.col("whole")).alias("due"), F.lit(0).cast("long").alias("copies"), F.lit(True).alias("open"))
    traded = units.groupBy("leaf").applyInPandas(_trading(seed, False), _UNIT).checkpoint()
    decided = traded.where("not open")
    for level in range(1, levels + 1):
        still = traded.where("open").withColumn("leaf", F.floor(F.col("leaf") / FAN_IN))
        traded = still.groupBy("source", "leaf").applyInPandas(_trading(seed + level, level == levels), _UNIT)
        decided = decided.unionByName(traded.where("not open"))
    extra = decided.groupBy("unit").agg(F.max("copies").alias("extra"))
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return (due.join(extra, "unit", "left")
            .select(F.col("key").alias(key), "source", "size", "source_size", "target",
                    copies.cast("long").alias("copies"), (copies * F.col("size")).cast("long").alias("taken")))


def take_mix(docs: DataFrame, *, text: str = "text", source: str = "source", key: str = "doc_id",
             weights: tuple[int, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """The mixed table: each document as often as the mix takes it.

    A new last column, copy_number, tells the copies of a document apart. Rows
    that repeat a key are taken together.
    """
    plan = mix_sources(docs, text=text, source=source, key=key, weights=weights, seed=seed).where("copies > 0")
    plan = plan.select(F.col(quoted(key)).alias("mix_key"), F.col("source").alias("mix_source"), "copies")
    packed = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"))
    same = (F.col("row")[key].eqNullSafe(F.col("mix_key"))
            & F.col("row")[source].cast("string").eqNullSafe(F.col("mix_source")))
    return (packed.join(plan, same)
            .select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
                    .alias(free_name(docs, "copy_number"))))
