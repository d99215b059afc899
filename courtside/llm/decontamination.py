"""Finds benchmark passages in training text with an FM-index per shard.

Each task gathers the text of its documents into shards, numbers the words
that benchmark phrases use and builds an FM-index over them: a suffix array,
its Burrows-Wheeler transform in a wavelet matrix, and sampled suffix
positions. Every phrase is looked up by backward search; where it occurs is
found by walking to the next sampled position. Overlapping finds merge into
spans that can be cut from the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from courtside.llm.rows import map_text, quoted

#: Benchmark text that one pass over the documents looks for, in characters.
BLOCK_CHARS = 8_000_000
#: Words in a shard's index; a longer run of words has a shard of its own.
SHARD_WORDS = 500_000
#: One suffix position in so many is kept.
SAMPLE_EVERY = 8

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and blanks every other ASCII byte outside 0-9 and a-z.
_FOLD = bytes(b if b >= 128 or chr(b).isdigit() or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32
              for b in range(256))

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("found_items", T.ArrayType(T.StringType())),
    T.StructField("found_spans", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
])


def fold_words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and anything beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


@dataclass
class Phrases:
    """Distinct word windows of a block of benchmark items, by length."""

    vocabulary: dict[bytes, int]
    items: list[str]
    by_length: dict[int, tuple[np.ndarray, list[list[int]]]]

    @classmethod
    def of(cls, rows: list[tuple[str, str]], window: int) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        items: dict[str, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in rows:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in fold_words(text)]
            n = min(window, len(ids))
            for i in range(len(ids) - n + 1 if n else 0):
                owners.setdefault(tuple(ids[i:i + n]), set()).add(items.setdefault(item, len(items)))
        by_length = {}
        for n in sorted({len(p) for p in owners}):
            own = [p for p in owners if len(p) == n]
            by_length[n] = (np.array(own, np.int64).reshape(-1, n), [sorted(owners[p]) for p in own])
        return cls(vocabulary, list(items), by_length)


class WaveletMatrix:
    """Counts of any symbol in any prefix of a sequence, one bit plane per level."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        first = np.zeros(size, np.int64)
        names = np.arange(size)
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            zeros_before = np.concatenate(([0], np.cumsum(1 - ones))).astype(np.int32)
            self.levels.append((bit, zeros_before))
            first = self._step(first, names, bit, zeros_before)
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))
        self.first = first

    @staticmethod
    def _step(at: np.ndarray, symbol: np.ndarray, bit: int, zeros_before: np.ndarray) -> np.ndarray:
        zeros = zeros_before[at]
        return np.where((symbol >> bit) & 1, zeros_before[-1] + at - zeros, zeros)

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each end."""
        for bit, zeros_before in self.levels:
            end = self._step(end, symbol, bit, zeros_before)
        return end - self.first[symbol]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sorted suffixes by prefix doubling; each 0 ends a run and is like no other."""
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum()))
    _, rank = np.unique(rank, return_inverse=True)
    step = 1
    while True:
        key = rank.astype(np.int64) * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        changed = np.concatenate(([0], np.diff(key[order]) != 0))
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(changed)
        if rank[order[-1]] == n - 1 or step >= n:
            return order
        step *= 2


class FmIndex:
    """Backward search over runs of word numbers, each run ended by a 0."""

    def __init__(self, symbols: np.ndarray, size: int):
        order = suffix_array(symbols)
        self.n = len(symbols)
        self.last = symbols[order - 1]
        self.ranks = WaveletMatrix(self.last, size)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size))))[:size]
        starts = np.concatenate(([True], symbols[:-1] == 0))
        self.sampled = (order % SAMPLE_EVERY == 0) | starts[order]
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def _before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the phrases that occur and, for each occurrence, its position."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            low, high = self._before(symbol, low), self._before(symbol, high)
            live = low < high
            which, low, high = which[live], low[live], high[live]
        count = high - low
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(which, count), self.locate(np.repeat(low, count) + within)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: steps back to a sampled suffix, added to its position."""
        position = np.zeros(len(rows), np.int64)
        todo, at, steps = np.arange(len(rows)), rows, 0
        while len(todo):
            known = self.sampled[at]
            position[todo[known]] = self.samples[self.sample_at[at[known]]] + steps
            todo, at = todo[~known], at[~known]
            at = self._before(self.last[at], at)
            steps += 1
        return position


def _finds(ids: np.ndarray, doc_ends: np.ndarray, phrases: Phrases) -> Iterator[tuple[int, int, int, list[int]]]:
    """(document, first word, length, items) of each phrase found in a batch of documents."""
    shortest = min(phrases.by_length)
    opens = np.zeros(len(ids) + 1, bool)
    opens[doc_ends] = True
    opens[0] = True
    known = np.concatenate((ids > 0, [False]))
    before = np.concatenate(([False], known[:-1]))
    starts = np.flatnonzero(known & (opens | ~before))
    stops = np.flatnonzero(before & (opens | ~known))
    long = stops - starts >= shortest
    starts, stops = starts[long], stops[long]
    shard = np.cumsum(stops - starts + 1) // SHARD_WORDS
    for s in np.unique(shard):
        a, b = starts[shard == s], stops[shard == s]
        size = b - a + 1
        offset = np.cumsum(size) - size
        source = np.arange(size.sum()) - np.repeat(offset - a, size)
        symbols = np.where(source < np.repeat(b, size), ids[np.minimum(source, len(ids) - 1)], 0)
        index = FmIndex(symbols, len(phrases.vocabulary) + 1)
        for n, (matrix, owners) in phrases.by_length.items():
            which, position = index.search(matrix)
            first = source[position]
            for w, word, doc in zip(which, first, np.searchsorted(doc_ends, first, side="right")):
                yield int(doc), int(word), n, owners[w]


def _search(phrases: Phrases, texts: list[str | None], earlier: list[tuple] | None) -> list[list]:
    number = phrases.vocabulary.get
    ids, counts = array("q"), []
    for text in texts:
        words = fold_words(text)
        ids.extend([number(w, 0) for w in words])
        counts.append(len(words))
    ends = np.cumsum(counts, dtype=np.int64)
    found: dict[int, tuple[list, set]] = {}
    if phrases.by_length and len(ids):
        for doc, word, n, owners in _finds(np.frombuffer(ids, np.int64), ends, phrases):
            spans, items = found.setdefault(doc, ([], set()))
            spans.append((word - int(ends[doc] - counts[doc]), n))
            items.update(phrases.items[o] for o in owners)
    out = [[], [], [], []]
    for i, (text, n_words) in enumerate(zip(texts, counts)):
        spans, items = found.get(i, ([], set()))
        old_items, old_spans = earlier[i] if earlier else ([], [])
        n_hit, merged = 0, []
        if spans or old_spans:
            at = np.array([m.span() for m in _WORD.finditer(text)])
            change = np.zeros(n_words + 1, np.int64)
            for first, n in spans:
                change[first] += 1
                change[first + n] -= 1
            for old in old_spans:
                change[np.searchsorted(at[:, 0], old["start"])] += 1
                change[np.searchsorted(at[:, 0], old["end"])] -= 1
            hit = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
            n_hit = int(hit.sum())
            edges = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
            merged = [{"start": int(at[a, 0]), "end": int(at[b - 1, 1])} for a, b in edges]
        for column, value in zip(out, (n_words, n_hit, sorted(items.union(old_items)), merged)):
            column.append(value)
    return out


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    held, block = 0, []
    rows = benchmark.select(F.col(quoted(item)).cast("string"), F.col(quoted(text)))
    for row in rows.toLocalIterator():
        if held and held + len(row[1] or "") > limit:
            yield block
            held, block = 0, []
        held += len(row[1] or "")
        block.append((row[0] or "", row[1] or ""))
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs` with the benchmark passages that each text holds.

    A passage is any `window` consecutive words of an item, or all of a
    shorter item. Adds n_words, n_hit (words inside passages), found_items
    (sorted ids) and found_spans (merged, in characters, end exclusive), in
    place of columns with these names. The benchmark is sent out in blocks of
    at most `block_chars` characters, each with a pass of its own.

    Null or empty texts have no words and no finds; an item without words is
    never found; items without id count as one with an empty id; repeated
    rows are each treated alike; an empty benchmark finds nothing.
    """
    sc = docs.sparkSession.sparkContext
    for k, block in enumerate(_blocks(benchmark, item, item_text, block_chars)):
        shared = sc.broadcast(Phrases.of(block, window))
        at, earlier = docs.columns.index(text), k > 0 and docs.columns.index("found_items")

        def run(part: pa.RecordBatch, shared=shared, at=at, earlier=earlier) -> list[list]:
            old = earlier and list(zip(part.column(earlier).to_pylist(), part.column(earlier + 1).to_pylist()))
            return _search(shared.value, part.column(at).to_pylist(), old)

        docs = map_text(docs, text, FOUND, run)
    return docs


def cut_spans(text: Column, spans: Column) -> Column:
    """`text` without the given spans, a line break in place of each."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text)))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a))
    return F.when(F.size(spans) > 0, F.array_join(kept, "\n")).otherwise(text)
