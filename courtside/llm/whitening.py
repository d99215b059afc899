"""Whitening of embeddings along their principal components.

Whitened vectors have components that are uncorrelated and vary equally, so
that distances between them aren't ruled by a few strong directions.

The components are eigenvectors of the covariance of all different vectors.
A Jacobi-Davidson search finds them without forming that matrix: Spark
multiplies the centred vectors with a few directions at a time, and only sums
of that size come back. Each turn takes the best directions that the subspace
holds (Rayleigh-Ritz), solves a projected correction equation for those that
aren't exact yet by a few steps of MINRES, and adds the corrections to the
subspace. Directions that are exact to double precision are locked.

Vectors are fixed-point numbers, so sums over them are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from courtside.llm.rows import quoted, without
from courtside.session import new_run_dir

COMPONENTS = 16
#: Steps of MINRES for each correction, and turns after which the search gives up.
INNER_STEPS = 3
TURNS = 200
#: Vectors in a block, the unit that Spark hands to numpy.
BLOCK = 4096


class Whitening(NamedTuple):
    """What a fit gives: with n different vectors of sums `sums`, `directions` holds a column per component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def fixed_point(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Numbers as whole `steps`, rounded down, plus `offset`; null if a number is missing or not finite."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(finite & (F.size(numbers) > 0), F.transform(numbers, lambda c: F.floor(c * steps) + offset))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) != len(column) * size:
        raise ValueError(f"all vectors must have {size} numbers")
    return flat.reshape(len(column), size)


def precision(size: int) -> float:
    """What rounding can leave of a residual, beside the largest eigenvalue."""
    return max(size, 64) * np.finfo(float).eps


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """The different vectors of a one-column table as blocks of 64-bit numbers, stored in the work folder."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                rows = _matrix(batch.column(0).slice(i, BLOCK), size)
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], names=["block"])

    path = new_run_dir(vectors.sparkSession, "whitening")
    vectors.distinct().mapInArrow(pack, "block binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _sum_over(blocks: DataFrame, size: int, kind: str, fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what `fn` makes of each block, a list of fixed length. Empty without blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = fn(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    parts = blocks.mapInArrow(run, f"at long, value {kind}")
    # As many rows as the list is long: directions times numbers in a vector.
    return np.array([r[1] for r in parts.groupBy("at").agg(F.sum("value")).orderBy("at").collect()])


def _minres(product: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, steps: int) -> np.ndarray:
    """Solves product(x) = wanted roughly, each column by itself but all in the same passes."""
    def along(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = (b * b).sum(0)
        return np.divide((a * b).sum(0), size, out=np.zeros_like(size), where=size > 0)

    x, rest = np.zeros_like(wanted), wanted.copy()
    past = []  # the last two directions and their products
    ahead, image = rest, product(rest)
    for step in range(steps):
        past = [(ahead, image), *past[:1]]
        share = along(rest, image)
        x, rest = x + share * ahead, rest - share * image
        if step + 1 < steps:
            ahead, image = image, product(image)
            for direction, made in past:
                share = along(image, made)
                ahead, image = ahead - share * direction, image - share * made
    return x


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int,
                       wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix without negative ones, falling, and their vectors as columns.

    `product` multiplies the matrix with a few columns at once; nothing else
    is known of it. Raises an error if the search doesn't end.
    """
    held = min(size, wanted + 4)  # a few more than wanted keep close eigenvalues apart
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, held)))[0]
    image = product(basis)
    for _ in range(TURNS):
        values, mix = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        best, best_image = basis @ mix[:, :wanted], image @ mix[:, :wanted]
        rest = best_image - best * values[:wanted]
        open_ones = np.linalg.norm(rest, axis=0) > precision(size) * max(values[0], 0)
        if not open_ones.any():
            return values[:wanted], best
        if basis.shape[1] == size:  # the subspace is everything: only rounding is left, so take products anew
            basis, image = best, product(best)
            continue
        if basis.shape[1] + open_ones.sum() > 4 * held:
            basis, image = basis @ mix[:, :held], image @ mix[:, :held]

        def project(x: np.ndarray) -> np.ndarray:
            return x - best @ (best.T @ x)

        shift = values[:wanted][open_ones]
        more = _minres(lambda x: project(product(x) - shift * x), project(-rest[:, open_ones]), INNER_STEPS)
        more /= np.maximum(np.linalg.norm(more, axis=0), np.finfo(float).tiny)
        for _ in range(2):  # once more for what rounding left
            more, kept = np.linalg.qr(more - basis @ (basis.T @ more))
        more = more[:, np.abs(np.diag(kept)) > 0.5][:, :size - basis.shape[1]]
        basis, image = np.hstack((basis, more)), np.hstack((image, product(more)))
    raise ArithmeticError(f"no {wanted} exact components after {TURNS} turns")


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Learns from all different vectors of a column of whole numbers.

    Null vectors don't count. Vectors of unlike length raise an error. There
    are no more components than numbers in a vector, and none without vectors.
    """
    known = vectors.select(F.col(quoted(column)).cast("array<bigint>").alias("x")).where("x is not null")
    first = known.first()
    if first is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    size = len(first.x)
    blocks = _blocks(known, size)
    moments = _sum_over(blocks, size, "long", lambda x: np.append(x.sum(0), len(x)))
    n, sums = int(moments[-1]), moments[:-1]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # exact up to the division

    total = float(_sum_over(blocks, size, "double", lambda x: np.array([(centred(x) ** 2).sum() / n]))[0])

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return (c.T @ (c @ directions) / n).ravel()

        return _sum_over(blocks, size, "double", part).reshape(directions.shape)

    variances, directions = largest_eigenpairs(product, size, min(components, size))
    varied = variances > precision(size) * total
    variances = np.where(varied, variances, 0)
    scaled = directions[:, varied] / np.sqrt(variances[varied])
    error = 0.0
    if varied.any():
        covariance = _sum_over(blocks, size, "double", lambda x: ((w := centred(x) @ scaled).T @ w / n).ravel())
        error = float(np.abs(covariance.reshape(scaled.shape[1], -1) - np.eye(scaled.shape[1])).max())
    return Whitening(n, sums, directions, variances, total, error)


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """`vectors` with deviation and whitened; columns of these names are replaced.

    whitened has a number for each component of the model, the strongest
    first; null where all vectors are equal along it. deviation is the exact
    squared distance from the mean, times n squared; where that is too large
    for a 64-bit number, an error is raised. Both are null for null vectors.
    """
    keep = without(vectors, ["deviation", "whitened"])
    schema = T.StructType([vectors.schema[c] for c in keep] + [
        T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    n, sums, size = model.n, model.sums, len(model.sums)
    varied = model.variances > 0
    scaled = model.directions / np.sqrt(np.where(varied, model.variances, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(batch.num_columns - 1)
            known = given.is_valid().to_numpy(zero_copy_only=False)
            apart = n * _matrix(given.drop_null(), size) - sums
            if ((apart / 2.0 ** 31) ** 2).sum(1).max(initial=0) >= 2:
                raise OverflowError("a vector's deviation doesn't fit into 64 bits")
            made = apart / n @ scaled
            flat = pa.array(made.ravel(), mask=np.tile(~varied, len(made)))
            deviation, at = np.zeros(len(known), np.int64), np.concatenate(([0], np.cumsum(known))) * len(varied)
            deviation[known] = (apart * apart).sum(1)
            whitened = pa.ListArray.from_arrays(pa.array(at, pa.int32()), flat, mask=pa.array(~known))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(keep))] + [pa.array(deviation, mask=~known), whitened],
                names=schema.names)

    given = F.col(quoted(column)).cast("array<bigint>")
    return vectors.select(*map(quoted, keep), given.alias("given vector")).mapInArrow(run, schema)
