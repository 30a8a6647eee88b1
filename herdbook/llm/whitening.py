"""Whitening of embedding vectors with an exact scatter matrix.

Every vector entry becomes a whole number.  The products that the covariance
needs are counted in bits: the numbers of a dimension, shifted to start at zero,
are laid out as bit planes, 64 rows to a word.  The bits that planes a and b of
two dimensions have in common, weighted by 2^(a + b), add up to the sum of the
products.  All sums stay whole numbers, over any number of rows and in any
order, until they are centred; only then does ``eigh`` see them as doubles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from herdbook.sources.parquet import read_table

# An entry c counts as floor(SCALE * c) + OFFSET.
SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8

# Entries beyond this count as this, so that every number fits into a long.
LARGEST = float(1 << 62)

# Rows counted at a time, and the 32-bit limbs in which sums travel.
BLOCK_ROWS = 1 << 13
LIMBS = 5


class Whitening(NamedTuple):
    """A fitted transformation.  ``sums`` and ``mean`` leave the offset out, as
    do the numbers that it is applied to.  ``axes`` has one column per component,
    already divided by the root of its variance."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def whole_numbers(vectors: pa.Array, dims: int, scale: float) -> np.ndarray:
    """The vectors' entries as whole numbers, without the offset."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(entries * scale), -LARGEST, LARGEST).astype(np.int64)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Bits of non-negative numbers as [bit, column, word of 64 rows]."""
    rows, columns = numbers.shape
    bits = int(numbers.max(initial=0)).bit_length()
    planes = np.zeros((bits, columns, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((numbers >> np.uint64(bit)).astype(np.uint8) & 1, axis=0)
        planes[bit, :, : len(packed)] = packed.T
    return planes.view(np.uint64)


def scatter(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each column and of the products of every two columns, as
    Python integers."""
    low = numbers.min(axis=0)
    planes = bit_planes((numbers - low).view(np.uint64))
    bits, columns = planes.shape[:2]
    sums = np.zeros(columns, object)
    products = np.zeros((columns, columns), object)
    for a in range(bits):
        sums += np.bitwise_count(planes[a]).sum(axis=1, dtype=np.int64).astype(object) << a
        for b in range(a, bits):
            common = np.bitwise_count(planes[a][:, None] & planes[b][None]).sum(axis=2, dtype=np.int64)
            products += (common if a == b else common + common.T).astype(object) << (a + b)
    low = low.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + len(numbers) * np.outer(low, low)
    return sums + len(numbers) * low, products


def _totals(batches: Iterator[pa.RecordBatch], dims: int, scale: float) -> Iterator[pa.RecordBatch]:
    """A task's sums: place (the number of rows, then the sums of the columns, then
    the upper triangle of the products) and limbs."""
    n, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
    for batch in batches:
        numbers = whole_numbers(batch.column(0), dims, scale)
        for i in range(0, len(numbers), BLOCK_ROWS):
            more = scatter(numbers[i : i + BLOCK_ROWS])
            sums, products = sums + more[0], products + more[1]
        n += len(numbers)
    if n:
        totals = np.concatenate([np.array([n], object), sums, products[np.triu_indices(dims)]])
        limbs = [(totals >> (32 * i)) & 0xFFFFFFFF for i in range(LIMBS - 1)] + [totals >> (32 * (LIMBS - 1))]
        columns = [pa.array(np.arange(len(totals))), *(pa.array(limb.astype(np.int64)) for limb in limbs)]
        yield pa.RecordBatch.from_arrays(columns, ["place", *(f"limb{i}" for i in range(LIMBS))])


def fitted(n: int, sums: np.ndarray, products: np.ndarray, components: int) -> Whitening:
    """The transformation for exact sums.  Directions in which the vectors don't
    vary have no variance to divide by; their axes are NaN."""
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[value / n**2 for value in row] for row in centred.tolist()], float)
    variances, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    trace = float(np.trace(covariance))
    variances, vectors = variances[order], vectors[:, order]
    flat = variances <= len(sums) * np.finfo(float).eps * max(trace, 0.0)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    axes = vectors * signs / np.sqrt(np.where(flat, np.nan, variances))
    explained = np.where(flat, 0.0, variances) / trace if trace > 0 else np.zeros(len(order))
    return Whitening(n, sums, np.array([value / n for value in sums.tolist()], float), axes, explained)


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def fit(vectors: DataFrame, vector_col: str, dims: int, scale: float = SCALE, components: int = COMPONENTS) -> Whitening | None:
    """Fit to vectors of ``dims`` finite entries; None without any.  Each task
    hands on one number per pair of dimensions, and their sums reach the driver."""
    names = [f"limb{i}" for i in range(LIMBS)]
    schema = ", ".join(f"{name} long" for name in ["place", *names])
    totals = vectors.select(vector_col).mapInArrow(lambda rows: _totals(rows, dims, scale), schema)
    rows = totals.groupBy("place").agg(*[F.sum(name).alias(name) for name in names]).orderBy("place").collect()
    if not rows:
        return None
    n, *rest = (sum(row[name] << (32 * i) for i, name in enumerate(names)) for row in rows)
    products = np.zeros((dims, dims), object)
    products[np.triu_indices(dims)] = rest[dims:]
    products = np.where(np.tri(dims, k=-1, dtype=bool), products.T, products)
    return fitted(n, np.array(rest[:dims], object), products, components)


def deviations(numbers: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Per row the exact sum of (n * number - sum)^2; null where it doesn't fit into
    a long.  Arithmetic on longs wraps, so it is exact for every result that fits;
    an estimate in doubles tells which ones do."""
    as_double = n * numbers.astype(float)
    about = ((as_double - sums.astype(float)) ** 2).sum(axis=1)
    wrapped = np.array([value % 2**64 for value in [n, *sums.tolist()]], np.uint64)
    differences = numbers.view(np.uint64) * wrapped[0] - wrapped[1:]
    exact = (differences * differences).sum(axis=1, dtype=np.uint64).view(np.int64)
    unsure = (np.abs(as_double).max(axis=1, initial=0) > 2.0**70) | ((about > 2.0**62) & (about < 2.0**64))
    lost = about >= 2.0**64
    for i in np.flatnonzero(unsure):
        value = sum((n * x - s) ** 2 for x, s in zip(numbers[i].tolist(), sums.tolist()))
        exact[i], lost[i] = (0, True) if value >= 2**63 else (value, False)
    return pa.array(exact, mask=lost)


def _identity_error(vectors: DataFrame, vector_col: str, model: Whitening, scale: float) -> float:
    """Largest distance between the covariance of the whitened vectors and the
    identity, over the components that have one."""
    live = np.flatnonzero(~np.isnan(model.axes[0]))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch.column(0), len(model.mean), scale)
            white = (numbers - model.mean) @ model.axes[:, live]
            both = np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(both))), pa.array(both)], ["place", "total"])

    totals = vectors.select(vector_col).mapInArrow(moments, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.array([row.total for row in totals.orderBy("place").collect()]) / model.n
    mean, products = found[: len(live)], found[len(live) :].reshape(len(live), len(live))
    return float(np.abs(products - np.outer(mean, mean) - np.eye(len(live))).max(initial=0.0))


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = SCALE, components: int = COMPONENTS
) -> DataFrame:
    """One row per vector and component: id, ``component`` (from 1, by falling
    variance), ``n`` (vectors fitted), ``deviation`` (exact squared distance from the
    mean, times n^2), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the whitened covariance is from the
    identity).

    Vectors that are null, or have null or non-finite entries, are left out.  Should
    lengths differ, the most frequent one counts (of equally frequent ones the
    longest), and vectors of other lengths are left out too.  Repeated rows all
    count and all come back, as do rows without an id.  ``deviation`` is null where a
    long can't hold it, ``whitened`` where vectors don't vary along a component.
    Without usable vectors there are no rows.  Other columns are ignored.
    """
    known = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(_usable(F.col("vector")) & (F.size("vector") > 0))
    kept = [
        StructField(id_col, vectors.schema[id_col].dataType), StructField("component", IntegerType()), StructField("n", LongType()),
        StructField("deviation", LongType()), StructField("whitened", DoubleType()), StructField("explained", DoubleType()),
        StructField("identity_error", DoubleType()),
    ]
    length = known.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], StructType(kept))
    known = known.where(F.size("vector") == length.dims)
    model = fit(known, "vector", length.dims, scale, components)
    error = _identity_error(known, "vector", model, scale)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = model.axes.shape[1]
        for batch in batches:
            numbers = whole_numbers(batch.column(1), length.dims, scale)
            white = ((numbers - model.mean) @ model.axes).ravel()
            rows = pa.array(np.repeat(np.arange(len(numbers)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(numbers))),
                    pa.array(np.full(len(rows), model.n)),
                    deviations(numbers, model.n, model.sums).take(rows),
                    pa.array(white, mask=np.isnan(white)),
                    pa.array(np.tile(model.explained, len(numbers))),
                    pa.array(np.full(len(rows), error)),
                ],
                [field.name for field in kept],
            )

    return known.mapInArrow(project, StructType(kept))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All usable vectors of ``embeddings`` on their eight main components."""
    return whiten(read_table(spark, base_dir, "embeddings"))
