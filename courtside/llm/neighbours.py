"""Nearest neighbours of embeddings along shifted space-filling curves.

Vectors that lie close together are close on a Hilbert curve too, most of the
time. Each of several curves runs through a random projection of its own,
shifted by a random amount, so that close vectors which one curve tears apart
meet on another. Spark orders all vectors along every curve and cuts the order
into windows. A query is compared, by whole vectors, with the window it falls
into and the ones beside it, and its nearest from all curves are merged.

How long a window must be depends on the data. It is measured: for some of the
queries the true neighbours are searched among all vectors, and windows are
made as long as it takes to hold the wanted share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.llm.rows import mix64, quoted
from courtside.operators.ranking import with_position
from courtside.session import work_root

CURVES = 3
#: Numbers in a projection, and bits for each: 256 steps that hold equally many vectors, and as much again for shifts.
AXES, BITS = 6, 9
#: Vectors that projections are fitted to, and queries that the length of windows is measured with.
SAMPLE, PROBES = 2048, 256
#: The share of true neighbours that windows must hold.
RECALL = 0.95
#: Vectors in the shortest window, and windows on a curve at most.
LEAST_WINDOW, MOST_WINDOWS = 1024, 65536
#: Vectors, and queries, that are compared in one group.
TILE = 4096

_PAIR = "query long, id long, distance double"


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of `cells`, whole numbers of so many bits."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            turned = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x ^ flips:
            place = place << 1 | (axis >> bit & 1)
    return place


class Curves:
    """Several curves through the space of a sample of vectors."""

    def __init__(self, sample: np.ndarray):
        rng, size = np.random.default_rng(0), sample.shape[1]
        self.projections = [np.linalg.qr(rng.standard_normal((size, min(AXES, size))))[0] for _ in range(CURVES)]
        steps = np.arange(1, 1 << (BITS - 1)) / (1 << (BITS - 1))
        self.steps = [np.quantile(sample @ p, steps, axis=0) for p in self.projections]
        self.shifts = rng.integers(0, 1 << (BITS - 1), (CURVES, AXES))

    def places(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """A row per vector with its place on each curve; a hash of its id parts those in the same cell."""
        spread = (mix64(ids.astype(np.uint64)) >> np.uint64(55)).astype(np.int64)
        out = np.empty((len(ids), CURVES), np.int64)
        for c, (projection, steps, shift) in enumerate(zip(self.projections, self.steps, self.shifts)):
            flat = vectors @ projection
            cells = np.stack([np.searchsorted(steps[:, i], flat[:, i]) + shift[i] for i in range(flat.shape[1])], axis=1)
            out[:, c] = hilbert(cells, BITS) << 9 | spread
        return out


def _numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def compare(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """The k nearest `vectors` of each query but its own, as (query, id, distance); ties go to smaller ids."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    length = (vectors ** 2).sum(1)
    for i in range(0, len(queries) if len(ids) else 0, 256):
        some, names = queries[i:i + 256], query_ids[i:i + 256]
        rough = length - 2 * some @ vectors.T + (some ** 2).sum(1)[:, None]
        own = names[:, None] == ids
        rough[own] = np.inf
        last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        # Rounding can't hide a neighbour within this margin; the distances of those are then taken exactly.
        margin = 1e-9 * (length.max() + (some ** 2).sum(1))
        row, at = np.nonzero((rough <= (last + margin)[:, None]) & ~own)
        distance = np.sqrt(((some[row] - vectors[at]) ** 2).sum(1))
        order = np.lexsort((ids[at], distance, row))
        row, at, distance = row[order], at[order], distance[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((names[row[kept]], ids[at[kept]], distance[kept]))
    return pa.table([np.concatenate(column) for column in zip(*found)], names=["query", "id", "distance"])


def _closest(pairs: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query, with their rank. What several curves found counts once."""
    once = pairs.groupBy("query", "id").agg(F.min("distance").alias("distance"))
    nearest_first = Window.partitionBy("query").orderBy("distance", "id")
    return once.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)


def _sampled(vectors: DataFrame, n: int) -> pa.Table:
    """At most n rows, the same ones each time."""
    return vectors.orderBy(F.xxhash64("id"), "id").limit(n).select("id", "vector").toArrow()


def _window_length(vectors: DataFrame, order: DataFrame, n: int, k: int, recall: float) -> int:
    """How many vectors a window must hold for that share of true neighbours to lie in it or beside it."""
    probes = _sampled(vectors.where("asks"), PROBES)
    names, queries = probes["id"].to_numpy(), _numbers(probes["vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from compare(names, queries, batch.column(0).to_numpy(), _numbers(batch.column(1)), k).to_batches()

    true = _closest(vectors.select("id", "vector").mapInArrow(search, _PAIR), k).select("query", "id").checkpoint()
    # At most PROBES * (k + 1) ids.
    wanted = true.select("id").union(true.select("query")).distinct()
    placed = order.join(F.broadcast(wanted), "id").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("curve", "position"))).getField("position").alias("at")).toArrow()
    at = dict(zip(placed["id"].to_pylist(), placed["at"].to_pylist()))
    apart = sorted(min(abs(a - b) for a, b in zip(at[r.query], at[r.id])) for r in true.collect())
    needed = apart[min(int(recall * len(apart)), len(apart) - 1)] if apart else 0
    return max(needed, LEAST_WINDOW, -(-n // MOST_WINDOWS))


def nearest(vectors: DataFrame, asks: Column, k: int = 10, *, key: str = "vec_id", column: str = "embedding",
            recall: float = RECALL) -> DataFrame:
    """The k nearest rows of each row for which `asks` is true: (query, id, distance, rank).

    Nearness is Euclidean distance in double precision; ties go to the smaller
    key, a whole number. A query with fewer than k others gets all of them.
    About `recall` or more of the true neighbours are found; on small tables,
    all.

    Vectors that are null or zero, or hold nulls or numbers that aren't
    finite, take no part, nor do rows without a key. Vectors of unlike length
    raise an error. A key that several rows share stands for all of them.
    """
    numbers = F.col(quoted(column))
    sound = F.forall(numbers, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    known = vectors.select(F.col(quoted(key)).cast("long").alias("id"), numbers.alias("vector"),
                           F.coalesce(asks, F.lit(False)).alias("asks"))
    known = known.where(F.col("id").isNotNull() & sound & F.exists("vector", lambda c: c != 0))
    # Of many equal vectors, only those with the smallest keys can be among a query's nearest.
    equal = Window.partitionBy(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).orderBy("id")
    work_root(vectors.sparkSession)
    candidates = known.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1).drop("nth").checkpoint()
    sample = _sampled(candidates, SAMPLE)
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], f"{_PAIR}, rank int")
    curves = Curves(_numbers(sample["vector"]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            places = curves.places(ids.to_numpy(), _numbers(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids.to_numpy(), CURVES)), pa.array(np.tile(np.arange(CURVES), len(ids))),
                 pa.array(places.ravel())], names=["id", "curve", "place"])

    order = candidates.select("id", "vector").mapInArrow(place, "id long, curve long, place long")
    order = with_position(order, [F.col("curve"), F.col("place"), F.col("id")]).checkpoint()
    n = order.count() // CURVES
    length = _window_length(candidates, order, n, k, recall)
    within = F.col("position") - 1 - F.col("curve") * n
    # At most MOST_WINDOWS rows for each curve.
    starts = order.where(within % length == 0).select("curve", "place").orderBy("curve", "place").toArrow()
    starts = [starts["place"].to_numpy()[starts["curve"].to_numpy() == c] for c in range(CURVES)]

    def in_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = curves.places(batch.column(0).to_numpy(), _numbers(batch.column(1)))
            windows = np.stack([np.searchsorted(s, places[:, c], "right") for c, s in enumerate(starts)], axis=1)
            at = pa.array(np.arange(len(places) + 1) * CURVES, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(at, pa.array(windows.ravel()))],
                                             names=["id", "vector", "windows"])

    kind = known.schema["vector"].dataType.simpleString()
    windowed = [df.select("id", "vector").mapInArrow(in_windows, f"id long, vector {kind}, windows array<long>")
                .select("id", "vector", F.posexplode("windows").alias("curve", "window"))
                for df in (candidates, known.where("asks"))]
    # Long windows are compared in parts, each part of the vectors with each part of the queries.
    parts, query_parts = -(-length // TILE), -(-min(3 * length, known.where("asks").count()) // TILE)

    def copies(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1))).alias(name)

    def part(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(max(count, 1))).cast("int").alias(name)

    group = ["curve", "window", "part", "query_part"]
    held = windowed[0].select("id", "vector", "curve", "window", part("part", parts), copies("query_part", query_parts))
    beside = F.explode(F.array(*(F.col("window") + i for i in (-1, 0, 1)))).alias("window")
    asked = windowed[1].select("id", "vector", "curve", beside, part("query_part", query_parts))
    asked = asked.select("id", "vector", "curve", "window", copies("part", parts), "query_part")

    def tile(here: pa.Table, queries: pa.Table) -> pa.Table:
        return compare(queries["id"].to_numpy(), _numbers(queries["vector"]), here["id"].to_numpy(),
                       _numbers(here["vector"]), k)

    return _closest(held.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(tile, _PAIR), k)
