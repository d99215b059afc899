"""Helpers for operators that add columns to whole tables of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, types as T

#: Bytes of text that a Python step holds at once; one longer row is held alone.
CHUNK_BYTES = 16 << 20


def without(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of `df` but those called like `names`, whatever their case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def free_name(df: DataFrame, base: str) -> str:
    """A column name that `df` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most `limit` bytes of text, one row at least."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = held = 0
    for i, n in enumerate(sizes):
        if held and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(sizes):
        yield batch.slice(start)


def map_text(df: DataFrame, column: str, added: T.StructType,
             fn: Callable[[pa.RecordBatch], list], limit: int = CHUNK_BYTES) -> DataFrame:
    """`df` with the columns `added`, which `fn` makes from slices of bounded size.

    Columns of `df` with the same names are replaced. Rows keep their order
    and nothing is shuffled; a lost task is simply run again.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    keep = without(df, added.fieldNames())
    schema = T.StructType([df.schema[c] for c in keep] + list(added))
    arrow = to_arrow_schema(added)
    at = df.columns.index(column)
    kept = [df.columns.index(c) for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, batch.schema.names[at], limit):
                made = [pa.array(v, f.type) if not isinstance(v, pa.Array) else v.cast(f.type)
                        for v, f in zip(fn(part), arrow)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + made,
                                                 names=keep + arrow.names)

    return df.mapInArrow(run, schema)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly; the same on every machine."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0, up to 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)
