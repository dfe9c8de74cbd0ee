"""Whitened embeddings from an exact covariance.

Entries become integers, and every task packs its vectors bit by bit: one word
holds the same bit of the same dimension of 64 vectors.  The number of ones two
such words share, weighted by the bits' values, gives sums of products without
rounding.  They are added up as integers over the whole table and centred as
integers; only then does the covariance become floating point for its
eigenvectors.  A constant dimension of ones yields row count and sums alongside.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotbook.llm.storage import stored

SCALE, SHIFT = 1024, 100_000
LARGEST = 2.0**40
BLOCK_ROWS = 1 << 16


def whole_numbers(column: pa.ListArray, dimensions: int) -> np.ndarray:
    """Entries as floor(SCALE * entry) + SHIFT, one row per vector."""
    entries = np.asarray(column.flatten(), float).reshape(-1, dimensions)
    if len(entries) and np.abs(entries).max() > LARGEST:
        raise ValueError(f"entries of vectors must lie between -{LARGEST:g} and {LARGEST:g}")
    return np.floor(SCALE * entries).astype(np.int64) + SHIFT


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, the last column being ones, as Python integers."""
    low = x.min(0)
    y = np.column_stack((x - low, np.ones(len(x), np.int64)))
    y = np.pad(y, ((0, -len(y) % 64), (0, 0)))
    n_bits, n_columns = max(int(y.max()).bit_length(), 1), y.shape[1]
    bits = (y[:, None, :] >> np.arange(n_bits)[:, None]) & 1
    packed = np.packbits(bits.astype(np.uint8).reshape(len(y), -1), axis=0)
    planes = np.ascontiguousarray(packed.T).view(np.uint64)  # one row per bit and column
    used = np.flatnonzero(planes.any(1))
    common = np.zeros((n_bits * n_columns,) * 2, np.int64)
    for k, plane in enumerate(used):
        ones = np.bitwise_count(planes[used[k:]] & planes[plane]).sum(1, dtype=np.int64)
        common[plane, used[k:]] = common[used[k:], plane] = ones
    common = common.reshape(n_bits, n_columns, n_bits, n_columns)
    total = np.zeros((n_columns, n_columns), object)
    for a in range(n_bits):
        for b in range(n_bits):
            total += common[a, :, b].astype(object) * (1 << (a + b))

    # Undo the shift by each column's minimum: x = y + low.
    low = np.append(low, 0).astype(object)
    sums = total[-1]
    return total + np.outer(low, sums) + np.outer(sums, low) + np.outer(low, low) * len(x)


def scatter(vectors: DataFrame, dimensions: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(number of vectors, sum of each dimension, sums of products), exact."""
    upper = np.triu_indices(dimensions + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                total += cross_products(whole_numbers(batch.column("embedding").slice(start, BLOCK_ROWS), dimensions))
        if isinstance(total, np.ndarray):
            values = pa.array([Decimal(v) for v in total[upper]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*(pa.array(i, pa.int32()) for i in upper), values], ["i", "j", "total"])

    parts = vectors.select("embedding").mapInArrow(add, "i int, j int, total decimal(38,0)")
    products = np.zeros((dimensions + 1,) * 2, object)
    for row in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        products[row.i, row.j] = products[row.j, row.i] = int(row.total)
    return products[-1, -1], products[-1, :-1], products[:-1, :-1]


def principal_axes(n: int, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """(variance and direction of each component by falling variance, total variance).

    Components without variance beyond rounding get the variance 0.
    """
    centred = products * n - np.outer(sums, sums)
    covariance = (centred / n**2).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    noise = len(variances) * np.finfo(float).eps * max(variances[0], 0)
    return np.where(variances > noise, variances, 0), axes, float(np.trace(covariance))


def whiten(frame: DataFrame, components: int = 8) -> DataFrame:
    """The columns of ``frame`` but ``embedding``, with each vector's whitened coordinates.

    Per row, ``whitened`` and ``explained`` are arrays over the first ``components``
    principal components: the vector's coordinate in units of the component's
    standard deviation, and the component's share of the variance.  ``deviation`` is the
    exact sum over dimensions of (n * x - sum of x) squared.  ``identity_error``
    is how far the covariance of all coordinates is from the identity, measured on the result.

    Rows whose ``embedding`` is null, empty or holds null or non-finite entries are
    dropped; so are vectors of another length than most (of equally many, the
    longer).  Coordinates of components without variance are null.  Columns of
    ``frame`` with the names of added columns are replaced.  Entries beyond
    2**40 raise an error.

    One sum per pair of dimensions reaches the driver.
    """
    added = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>"
    names = ["n", "deviation", "whitened", "explained", "identity_error"]
    kept = [c for c in frame.columns if c.lower() not in names and c != "embedding"]
    finite = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = frame.select(*kept, "embedding").where(finite)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = common.length if common else 1
    vectors = vectors.where(F.size("embedding") == dimensions)
    n, sums, products = scatter(vectors, dimensions)
    variances, axes, total = principal_axes(n, sums, products) if n else (np.zeros(1), np.zeros((1, 1)), 0.0)
    variances, axes = variances[:components], axes[:, :components]
    has_variance = variances > 0
    scaled = axes / np.sqrt(np.where(has_variance, variances, 1)) / max(n, 1)
    explained = (variances / total if total else variances).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column("embedding"), dimensions)
            largest = n * int(np.abs(x).max(initial=0)) + max(abs(s) for s in sums)
            exact = np.int64 if largest**2 * dimensions < 2**63 else object
            centred = x.astype(exact) * n - sums.astype(exact)
            deviation = (centred**2).sum(1)
            whitened = centred.astype(float) @ scaled
            whitened = [[v if known else None for v, known in zip(row, has_variance)] for row in whitened.tolist()]
            columns = [
                pa.array([n] * len(x), pa.int64()),
                pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)),
                pa.array(whitened, pa.list_(pa.float64())),
                pa.array([explained] * len(x), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + columns, [*kept, *names[:-1]])

    schema = StructType(vectors.select(*kept).schema.fields + StructType.fromDDL(added).fields)
    result = stored(vectors.mapInArrow(project, schema), "whitened")
    known = np.flatnonzero(has_variance).tolist()
    errors = [
        F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i in known for j in known if i <= j
    ]
    error = result.agg(F.greatest(*errors, F.lit(0.0), F.lit(0.0))).first()[0] if errors else 0.0
    return result.withColumn("identity_error", F.lit(error))
