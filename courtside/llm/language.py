"""Finds the languages of a text as a mixture, by expectation-maximisation.

A model holds how often each language uses each three-byte sequence. A text
is cut into short stretches of words; how likely each language makes each
stretch gives, turn by turn, the shares of the languages in the text. A
language leaves the mixture when the text is nearly as likely without it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from courtside.llm.rows import map_text, quoted

#: Three-byte sequences are hashed to so many cells.
CELLS = 1 << 16
#: Labelled documents to learn from, per language, about: a bounded sample by hash.
FIT_ROWS = 4000
#: Words in a stretch, which counts as being in one language.
STRETCH = 8
#: Turns of expectation-maximisation for a set of languages.
TURNS = 8
#: Bytes of text times languages that are scored at once.
STEP_CELLS = 8 << 20

UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
#: Blanks ASCII bytes that aren't letters.
_BLANK = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))

FOUND = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("languages", T.MapType(T.StringType(), T.DoubleType()))])


def _cells(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, the cell of the three bytes around each, and where each text starts."""
    raw = [b"  " + (t or "").lower().encode("utf-8", "surrogatepass").translate(_BLANK) for t in texts]
    size = np.array([len(r) for r in raw], np.int64)
    data = np.frombuffer(b"".join(raw) + b"  ", np.uint8)
    wide = data.astype(np.uint32)
    cell = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA77) ^ wide[2:] * np.uint32(0xC2B2AE3D))
    cell = (cell * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    return data, np.concatenate(([0], cell, [0])), np.cumsum(size) - size


@dataclass
class Model:
    languages: list[str]
    #: Log-likelihood of each cell in each language.
    table: np.ndarray

    def mixtures(self, texts: list[str | None]) -> np.ndarray:
        """Shares of the languages in each text; 0 for those that aren't needed."""
        data, cell, doc_at = _cells(texts)
        inside = data != 32
        edge = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
        starts, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        shares = np.zeros((len(texts), len(self.languages)))
        if not len(starts):
            return shares
        doc = np.searchsorted(doc_at, starts, side="right") - 1
        bounds = np.stack((starts, stops), axis=1).ravel()
        word = np.add.reduceat(self.table[cell], bounds, axis=0)[::2]
        begins = np.concatenate(([True], np.diff(doc) != 0))
        nth = np.arange(len(doc)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
        cut = np.flatnonzero(nth % STRETCH == 0)
        part, part_doc = np.add.reduceat(word, cut, axis=0).astype(np.float64), doc[cut]
        first = np.flatnonzero(np.concatenate(([True], np.diff(part_doc) != 0)))
        top = part.max(axis=1, keepdims=True)
        shares[part_doc[first]] = self._select(np.exp(part - top), first)
        return shares

    @staticmethod
    def _fit(likely: np.ndarray, first: np.ndarray, size: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(TURNS):
            joint = likely * np.repeat(share, size, axis=0)
            total = joint.sum(axis=1, keepdims=True) + 1e-300
            share = np.add.reduceat(joint / total, first, axis=0) / size[:, None]
        total = (likely * np.repeat(share, size, axis=0)).sum(axis=1) + 1e-300
        return share, np.add.reduceat(np.log(total), first)

    def _select(self, likely: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Drops the weakest language as long as the penalised likelihood gains by it."""
        size = np.diff(np.append(first, len(likely)))
        price = 1 + np.log(size + 1)
        allowed = np.ones((len(first), likely.shape[1]))
        best, fit = self._fit(likely, first, size, allowed)
        todo = np.arange(len(first))
        while len(todo):
            todo = todo[allowed[todo].sum(axis=1) > 1]
            if not len(todo):
                break
            weakest = np.where(allowed[todo] > 0, best[todo], np.inf).argmin(axis=1)
            trial = allowed[todo].copy()
            trial[np.arange(len(todo)), weakest] = 0
            n = size[todo]
            at = np.cumsum(n) - n
            rows = np.arange(n.sum()) + np.repeat(first[todo] - at, n)
            share, now = self._fit(likely[rows], at, n, trial)
            gains = now + price[todo] >= fit[todo]
            todo = todo[gains]
            allowed[todo], best[todo], fit[todo] = trial[gains], share[gains], now[gains]
        return best


def learn(labelled: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
          rows: int = FIT_ROWS) -> Model:
    """A model from labelled documents: about `rows` of each language, picked by a hash of the key.

    Rows without label or text teach nothing.
    """
    known = labelled.select(F.col(quoted(key)).alias("key"), F.col(quoted(lang)).cast("string").alias("lang"),
                            F.col(quoted(text)).alias("text")).where("lang is not null")
    # As many rows as languages, which the model holds in memory anyway.
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().toLocalIterator()}
    share = F.try_element_at(F.create_map(*(F.lit(x) for n, c in counts.items() for x in (n, rows / c))), F.col("lang"))
    drawn = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(drawn < share if counts else F.lit(False)).select("lang", "text")

    def count(batches):
        for batch in batches:
            langs = batch.column(0).to_pylist()
            texts = batch.column(1).to_pylist()
            for name in set(langs):
                _, cell, _ = _cells([t for t, n in zip(texts, langs) if n == name])
                n = np.bincount(cell, minlength=CELLS)
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(n[at])],
                                                 names=["lang", "cell", "n"])

    counted = (sample.mapInArrow(count, "lang string, cell long, n long")
               .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counted["lang"].to_pylist()))
    seen = np.zeros((CELLS, len(names)))
    if names:
        column = np.searchsorted(names, counted["lang"].to_numpy().astype(str))
        seen[counted["cell"].to_numpy(), column] = counted["n"].to_numpy()
    seen += 0.1
    return Model(names, np.log(seen / seen.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: Model, *, text: str = "text") -> DataFrame:
    """`docs` with lang_pred, score and languages, in place of columns with these names.

    lang_pred is the language with the largest share of the text, score that
    share, and languages holds every language found, with its share. Texts
    that are null or have no letter are `und`, with score 0; so is every text
    under a model without languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def run(part: pa.RecordBatch) -> list:
        model, texts = shared.value, part.column(at).to_pylist()
        found = [[], [], []]
        shares = model.mixtures(texts) if model.languages else np.zeros((len(texts), 0))
        for t, row in zip(texts, shares):
            if not row.any() or not _LETTER.search(t):
                values = UNKNOWN, 0.0, []
            else:
                values = (model.languages[row.argmax()], float(min(1.0, row.max())),
                          [(model.languages[i], float(row[i])) for i in np.flatnonzero(row)])
            for column, value in zip(found, values):
                column.append(value)
        return found

    return map_text(docs, text, FOUND, run, STEP_CELLS // max(1, len(model.languages)))
