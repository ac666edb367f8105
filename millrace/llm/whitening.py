"""Whitening of vectors: their leading components, each with unit variance and none correlated with another.

The covariance matrix is never built.  It is known only by its products with a few directions at a time, each the sum over
all vectors of the centred vector times its length along the direction.  Such a product is one pass over the stored
vectors, and only sums as long as a vector reach Spark's driver.  There, the Jacobi-Davidson method finds the components:

1. Rayleigh-Ritz: the best directions within a small subspace, and how far each is from a component, its residual.
2. Directions whose residuals are as small as double precision allows are locked, and all others stay orthogonal to them.
3. For the next ones, MINRES solves the correction equation, projected to be orthogonal to what is known.  The
   solutions widen the subspace.  All directions are worked on together, so they share the passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import scratch_path

Product = Callable[[np.ndarray], np.ndarray]


def _apart(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """``vectors`` less their parts along the orthonormal ``known``."""
    for _ in range(2):  # the second time removes what rounding left
        vectors = vectors - known @ (known.T @ vectors)
    return vectors


def _new_directions(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal directions that ``vectors`` add to ``known``."""
    found = known
    for vector in vectors.T:
        length = np.linalg.norm(vector)
        rest = _apart(vector[:, None] / (length or 1), found)
        if np.linalg.norm(rest) > 1e-10:
            found = np.hstack([found, _apart(rest / np.linalg.norm(rest), found)])
            found[:, -1] /= np.linalg.norm(found[:, -1])
    return found[:, known.shape[1]:]


def solve_corrections(product: Product, vectors: np.ndarray, values: np.ndarray, residuals: np.ndarray, locked: np.ndarray, steps: int) -> np.ndarray:
    """For each of the ``vectors``, what to add to it: the correction equation's solution by ``steps`` steps of MINRES.

    The solution is the combination of a Krylov space's vectors that leaves the least residual.
    """
    known = [np.hstack([locked, vectors[:, [k]]]) for k in range(len(values))]
    bases = [_new_directions(residuals[:, [k]], known[k]) for k in range(len(values))]
    images = [np.zeros((len(vectors), 0)) for _ in values]
    for _ in range(steps):
        open_ones = [k for k, image in enumerate(images) if image.shape[1] < bases[k].shape[1]]
        if not open_ones:
            break
        heads = np.hstack([bases[k][:, -1:] for k in open_ones])
        shifted = product(heads) - heads * values[open_ones]
        for k, image in zip(open_ones, shifted.T, strict=True):
            images[k] = np.hstack([images[k], _apart(image[:, None], known[k])])
            found = _new_directions(images[k][:, -1:], np.hstack([known[k], bases[k]]))
            bases[k] = np.hstack([bases[k], found])
    return np.hstack([bases[k][:, :image.shape[1]] @ np.linalg.lstsq(image, -residuals[:, k], rcond=None)[0][:, None] for k, image in enumerate(images)])


def leading_components(product: Product, dimensions: int, count: int, tolerance: float = 2e-14, steps: int = 5, max_rounds: int = 100,
                       seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix by the columns of another.  An eigenvector is done once its residual is at most
    ``tolerance`` times the largest eigenvalue.  Raises when ``max_rounds`` rounds don't suffice.
    """
    count = min(count, dimensions)
    locked, locked_values = np.zeros((dimensions, 0)), np.zeros(0)
    start = np.random.default_rng(seed).standard_normal((dimensions, min(2 * count, dimensions)))
    space = np.linalg.qr(start)[0]
    space = _new_directions(np.hstack([product(space), start]), locked)[:, :start.shape[1]]
    images = product(space)
    for _ in range(max_rounds):
        inner = space.T @ images
        values, turns = np.linalg.eigh((inner + inner.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors, images = space @ turns, images @ turns
        residuals = _apart(images - vectors * values, locked)
        scale = max(np.abs(values).max(initial=0), locked_values.max(initial=0))
        done = np.linalg.norm(residuals, axis=0) <= tolerance * scale
        ready = min(int(np.argmin(np.r_[done, False])), count - len(locked_values))  # only behind all larger ones
        locked, locked_values = np.hstack([locked, vectors[:, :ready]]), np.r_[locked_values, values[:ready]]
        left = count - len(locked_values)
        if not left:
            order = np.argsort(-locked_values, kind="stable")
            return locked_values[order], locked[:, order]
        keep = slice(ready, None if len(values) <= 5 * count else ready + 2 * count)
        space, images = vectors[:, keep], images[:, keep]
        wanted = slice(ready, ready + left)
        corrections = solve_corrections(product, vectors[:, wanted], values[wanted], residuals[:, wanted], locked, steps)
        added = _new_directions(corrections, np.hstack([locked, space]))
        if not added.shape[1]:  # the space is whole, or as good as rounding allows: take its directions anew
            space = _new_directions(space, locked)
            images = product(space)
            tolerance *= 2
            continue
        space, images = np.hstack([space, added]), np.hstack([images, product(added)])
    raise RuntimeError(f"components didn't reach the tolerance in {max_rounds} rounds")


class StoredVectors:
    """Whole-number vectors, stored in blocks below the session's checkpoint folder, with their number and sums."""

    def __init__(self, vectors: DataFrame, id_col: str, vector_col: str, block_rows: int = 4_096):
        own = F.col(vector_col)
        rows = vectors.select(F.col(id_col).alias("id"), own.cast("array<bigint>").alias("vector")).where(own.isNotNull() & ~F.exists(own, F.isnull))
        usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        self.dimensions = dimensions = usual["size"] if usual else 0
        self.spark = vectors.sparkSession
        self.id_type = rows.schema["id"].dataType.simpleString()

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin in range(0, len(batch), block_rows):
                    part = batch.slice(begin, block_rows)
                    ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["id"])
                    yield pa.RecordBatch.from_arrays([ids, pa.array([part["vector"].flatten().to_numpy(zero_copy_only=False).astype("<i8").tobytes()], pa.binary())], ["ids", "block"])

        path = scratch_path(self.spark, "vectors")
        (rows.where(F.size("vector") == dimensions).mapInArrow(packed, f"ids array<{self.id_type}>, block binary")
         .write.parquet(path, compression="zstd"))
        self.blocks = self.spark.read.parquet(path)
        self.n, self.sums = 0, np.zeros(dimensions, np.int64)
        whole = self._total(lambda block: np.r_[len(block), block.sum(axis=0)], np.int64)
        if whole is not None:
            self.n, self.sums = int(whole[0]), whole[1:]
        most = max(2 ** 62 // max(self.n, 1), 1)
        if self.n and np.abs(self._total(lambda block: np.abs(block).max(axis=0), np.int64, np.maximum)).max() > most:
            raise ValueError("the vectors' entries are too large to be centred exactly")

    def _total(self, measure: Callable[[np.ndarray], np.ndarray], kind: type, combine: Callable = np.add) -> np.ndarray | None:
        """``measure`` of every block, combined within each task, then within a few tasks, then here; null without blocks."""
        dimensions = self.dimensions

        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _combined((measure(np.frombuffer(x.as_buffer(), "<i8").reshape(-1, dimensions)) for batch in batches for x in batch["block"]), combine)

        def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _combined((np.frombuffer(x.as_buffer(), kind) for batch in batches for x in batch["total"]), combine)

        totals = self.blocks.select("block").mapInArrow(measured, "total binary")
        tasks = math.isqrt(self.blocks.rdd.getNumPartitions())
        if tasks > 8:  # fewer results fit the driver by themselves
            totals = totals.repartition(tasks).mapInArrow(joined, "total binary")
        found = [np.frombuffer(row["total"], kind) for row in totals.collect()]
        return combine.reduce(found) if found else None

    def covariance_product(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``directions``, by one pass over the vectors."""
        n, sums = self.n, self.sums

        def along(block: np.ndarray) -> np.ndarray:
            centred = (n * block - sums) / n
            return (centred.T @ (centred @ directions)).ravel()

        return self._total(along, np.float64).reshape(directions.shape) / n

    def variance(self) -> float:
        """The sum of all dimensions' variances."""
        n, sums = self.n, self.sums
        return float(self._total(lambda block: np.array([(((n * block - sums) / n) ** 2).sum()]), np.float64)[0]) / n


def _combined(found: Iterator[np.ndarray], combine: Callable) -> Iterator[pa.RecordBatch]:
    total = None
    for own in found:
        total = own if total is None else combine(total, own)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(total).tobytes()], pa.binary())], ["total"])


def whiten_vectors(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, component, n, deviation, whitened, explained, identity_error``: a row for each vector and component.

    Vectors hold whole numbers, for instance embeddings times a fixed scale, so their means are known exactly and a large
    common offset costs no precision.  ``component`` counts from 1 by falling variance.  ``whitened`` is the centred vector's
    length along the component over the component's standard deviation, and ``explained`` the component's share of the whole
    variance.  ``n`` is the number of vectors, ``deviation`` the exact sum of squares of n times the vector less the sum of all,
    and ``identity_error`` the largest difference between the whitened values' covariance matrix and the identity.

    A null vector, one that holds a null, or one of another size than most is left out.  Repeated rows count as often as they
    are there.  Components without variance are left out, so equal vectors, or a single one, give no rows.  Ids may repeat or be
    null; other columns are ignored.
    """
    stored = StoredVectors(vectors, id_col, vector_col)
    values, axes, explained, error = np.zeros(0), np.zeros((stored.dimensions, 0)), np.zeros(0), 0.0
    whole = stored.variance() if stored.n and stored.dimensions else 0.0
    if whole:
        values, axes = leading_components(stored.covariance_product, stored.dimensions, components)
        real = values > whole * 1e-13
        values, axes = values[real], axes[:, real]
        scaled = axes / np.sqrt(values)
        error = float(np.abs(scaled.T @ stored.covariance_product(scaled) - np.eye(len(values))).max())
        explained = values / whole
    n, sums, dimensions, count = stored.n, stored.sums, stored.dimensions, len(values)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, held in zip(batch["ids"], batch["block"], strict=True):
                apart = n * np.frombuffer(held.as_buffer(), "<i8").reshape(-1, dimensions) - sums
                exact = apart if dimensions * float(np.abs(apart).max()) ** 2 < 2 ** 62 else apart.astype(object)
                deviation = pa.array((exact ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0))
                owners = pa.array(np.repeat(np.arange(len(apart)), count))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(owners), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(apart))), pa.array(np.full(len(owners), n)), deviation.take(owners),
                     pa.array(((apart / n) @ scaled).ravel()), pa.array(np.tile(explained, len(apart))), pa.array(np.full(len(owners), error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    scaled = axes / np.sqrt(values)
    blocks = stored.blocks if count else stored.blocks.limit(0)
    return blocks.mapInArrow(whitened, f"id {stored.id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
                             ).withColumnRenamed("id", id_col)
