"""Embedding whitening with exact, bit-sliced covariances.

Coordinates are put on a whole-number grid.  The scatter of all pairs of dimensions
is then counted instead of multiplied: every dimension is shifted to start at zero
and cut into bit planes, each plane is packed over 64 rows into one word, and the
ones that two planes share, weighted by the planes' values, add up to the exact
cross-products.  One more dimension that is always one gives the sums and the number
of rows.  Tasks return one number for each pair of dimensions, however many
rows they read; the sums are centred as integers before the eigendecomposition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import stored

LIMB = 31
CHUNK_ROWS = 1 << 16


def on_grid(vectors: DataFrame, id_col: str, vector_col: str, scale: float, offset: int) -> DataFrame:
    """(id, x) with ``x = floor(scale * c) + offset`` for rows whose vector is whole and finite."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"),
        F.transform(value, lambda c: F.floor(c * F.lit(float(scale))).cast("bigint") + F.lit(offset)).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cross_products(rows: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums over ``rows`` of all products of two dimensions, as (high, low): high * 2**31 + low.

    ``rows`` holds whole numbers from 0 to below ``2**bits``, one row for each vector.
    """
    count, width = rows.shape
    padded = np.zeros((-(-count // 64) * 64, width), np.int64)
    padded[:count] = rows
    planes = np.stack([
        np.packbits(((padded >> b) & 1).astype(np.uint8).T.copy(), axis=1).view(np.uint64) for b in range(bits)])
    high, low = np.zeros((width, width), np.int64), np.zeros((width, width), np.int64)
    for one in range(bits):
        for two in range(bits):
            power = one + two
            into = low if power < LIMB else high
            for dim in range(width):
                shared = np.bitwise_count(planes[one, dim] & planes[two, dim:]).sum(axis=1, dtype=np.int64)
                into[dim, dim:] += shared << (power % LIMB)
    return high, low


@dataclass(frozen=True)
class Whitening:
    """Fitted means and directions: ``axes`` has one unit eigenvector in each column."""

    n: int
    low: np.ndarray
    sums: np.ndarray
    axes: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float

    def transform(self, rows: DataFrame) -> DataFrame:
        """(id, component, n, deviation, whitened, explained, identity_error) for rows (id, x)."""
        n, low, sums = self.n, self.low, self.sums
        scaled = self.axes / np.sqrt(self.eigenvalues)
        parts, error = self.explained, self.identity_error
        kept, width = scaled.shape[1], len(low)
        names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        square = int((sums.astype(object) ** 2).sum())

        def run(batches):
            for batch in batches:
                x = _matrix(batch.column(1), width) - low
                # (n * x - S) squared and summed, from parts that each fit a long.
                own, mixed = (x * x).sum(axis=1).tolist(), (x.astype(object) @ sums.astype(object)).tolist()
                far = [str(n * n * a - 2 * n * b + square) for a, b in zip(own, mixed)]
                white = ((n * x - sums) / n) @ scaled
                times = np.repeat(np.arange(len(x)), kept)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(times)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(times), n)), pa.array(far, pa.string()).take(pa.array(times)),
                    pa.array(white.ravel()), pa.array(np.tile(parts, len(x))), pa.array(np.full(len(times), error)),
                ], names=names)

        kind = rows.schema["id"].dataType.simpleString()
        out = rows.select("id", "x").mapInArrow(run, (
            f"id {kind}, component int, n bigint, deviation string, whitened double, explained double, "
            "identity_error double"))
        return out.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Whitening of the distinct vectors ``x`` (one column of equally long integer arrays).

    Directions without variance cannot be scaled to one and are left out, so there
    may be fewer than ``components``; without rows, or where all rows are equal, there
    is none and the result is None.  In each dimension the values may span fewer
    than 2**31 steps.
    """
    fit = stored(vectors.select("x").distinct(), "fit-vectors")
    spans = fit.select(F.posexplode("x")).groupBy("pos").agg(F.min("col"), F.max("col")).orderBy("pos").collect()
    if not spans:
        return None
    low = np.array([r[1] for r in spans], np.int64)
    bits = max(1, max(r[2] - r[1] for r in spans).bit_length())
    width = len(low)
    if bits > LIMB:
        raise ValueError("the vectors span 2**31 steps or more in a dimension; choose a coarser scale")

    def run(batches):
        high, less = np.zeros((width + 1, width + 1), object), np.zeros((width + 1, width + 1), object)
        for batch in batches:
            x = _matrix(batch.column(0), width) - low
            for start in range(0, len(x), CHUNK_ROWS):
                part = x[start:start + CHUNK_ROWS]
                a, b = cross_products(np.hstack([part, np.ones((len(part), 1), np.int64)]), bits)
                high, less = high + a, less + b
        one, two = np.triu_indices(width + 1)
        total = [str(v) for v in high[one, two] * (1 << LIMB) + less[one, two]]
        yield pa.RecordBatch.from_arrays([pa.array(one.astype(np.int32)), pa.array(two.astype(np.int32)),
                                          pa.array(total, pa.string())], names=["one", "two", "total"])

    counted = fit.mapInArrow(run, "one int, two int, total string").groupBy("one", "two").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    scatter = np.zeros((width + 1, width + 1), object)
    for one, two, total in counted.collect():
        scatter[one, two] = scatter[two, one] = int(total)
    n, sums = scatter[width, width], scatter[width, :width]
    centred = n * scatter[:width, :width] - np.outer(sums, sums)
    covariance = centred.astype(np.float64) / float(n * n)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values[-1], 0.0) * width * np.finfo(np.float64).eps]
    if not len(order):
        return None
    values, axes = values[order], axes[:, order]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max())
    return Whitening(n, low, sums.astype(np.int64), axes, values, values / np.trace(covariance), error)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16,
           scale: float = 64.0, offset: int = 0) -> DataFrame:
    """One row per vector and principal component: whitened coordinates, largest variance first.

    Columns: the id, ``component`` (from 1), ``n`` (distinct vectors fitted),
    ``deviation`` (n squared times the squared distance from the mean, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the fitted rows' whitened
    covariance and the identity).

    Coordinates are rounded down to a grid of ``1 / scale``, moved by ``offset``
    steps.  Vectors that are null or empty, or hold a null, infinite or undefined
    entry, are left out, as are those that are not as long as most.  Repeated
    vectors count once in the fit and each give their own rows.  The result is
    empty where there is nothing to fit.
    """
    grid = on_grid(vectors, id_col, vector_col, scale, offset).where(F.size("x") > 0)
    lengths = grid.groupBy(F.size("x").alias("length")).agg(F.count(F.lit(1)).alias("rows"))
    usual = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    kind = grid.schema["id"].dataType.simpleString()
    model = None
    if usual:
        grid = grid.where(F.size("x") == usual[0])
        model = fit_whitening(grid, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], (
            f"{id_col} {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double"))
    return model.transform(grid).withColumnRenamed("id", id_col)
