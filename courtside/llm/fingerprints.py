"""Fingerprints of texts by consistent weighted sampling.

A text is a set of word pairs, each weighing as often as it occurs. A pair
falls into one of 128 bins by its hash, and draws a sample there from its
weight and from gamma and uniform numbers that depend on the pair alone. Each
bin keeps the pair with the least sample, and how high it drew. Two texts
agree in a bin about as often as their weighted sets overlap (the generalised
Jaccard similarity), so the share of bins in which they agree estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from courtside.llm.rows import quoted

#: Bins: the estimate is off by up to 0.044, in the middle of its range.
BINS = 128


def _uniform(hashed: Column, upper: bool) -> Column:
    """One of two numbers between 0 and 1 from the halves of a 64-bit hash."""
    half = F.shiftrightunsigned(hashed, 32) if upper else hashed.bitwiseAND(0xFFFFFFFF)
    return (half + 0.5) / 4294967296.0


def _sample(term: Column, weight: Column) -> Column:
    """The sample of a weighted term, and the term and its level as a 16-bit name."""
    one, two, three = (F.xxhash64(term, F.lit(n)) for n in range(3))
    r = -F.log(_uniform(one, False) * _uniform(one, True))
    c = -F.log(_uniform(two, False) * _uniform(two, True))
    shift = _uniform(three, False)
    level = F.floor(F.log(weight) / r + shift)
    return F.struct((F.log(c) - r * (level - shift + 1)).alias("value"),
                    F.xxhash64(term, level).bitwiseAND(0xFFFF).cast("int").alias("name"))


def fingerprints(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, version, fingerprint), a row for each different text of a key.

    version is xxhash64 of the text. The fingerprint holds a number for each
    filled bin, in order, which stands for the bin and what it keeps. Words
    stand between white space and are lower-cased; the last word is a term of
    its own. Equal texts have equal fingerprints; null texts count as empty,
    and texts without words have an empty fingerprint.

    The text is shuffled once, by key, or not at all where it already is
    divided by key. Terms are then counted and sampled where they are.
    """
    body = F.coalesce(F.col(quoted(text)), F.lit(""))
    plain = docs.select(F.col(quoted(key)).alias("key"), F.xxhash64(body).alias("version"), body.alias("text"))
    plain = plain.dropDuplicates(["key", "version"])
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), F.lit(0))
    pairs = plain.select("key", "version", words.alias("words")).select("key", "version", F.explode_outer(F.zip_with(
        "words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))).alias("term"))
    terms = pairs.groupBy("key", "version", "term").agg(F.count("*").alias("weight"))
    place = F.pmod("term", F.lit(BINS)).cast("int")
    kept = (terms.select("key", "version", place.alias("bin"), _sample(F.col("term"), F.col("weight")).alias("s"))
            .select("key", "version", "bin", "s.value", "s.name")
            .groupBy("key", "version", "bin").agg(F.min_by("name", "value").alias("name")))
    return kept.groupBy("key", "version").agg(
        F.sort_array(F.collect_list(F.col("bin") * 65536 + F.col("name"))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two fingerprints, 0 to 1; two empty ones are alike."""
    same = F.size(F.array_intersect(a, b))
    # Bins filled in both, by different terms, count once.
    filled = F.size(F.array_union(F.transform(a, lambda s: F.shiftright(s, 16)),
                                  F.transform(b, lambda s: F.shiftright(s, 16))))
    return F.when(filled == 0, 1.0).otherwise(same / filled)


def as_text(fingerprint: Column) -> Column:
    """Six hexadecimal digits per filled bin."""
    return F.array_join(F.transform(fingerprint, lambda s: F.lpad(F.hex(s), 6, "0")), "")
