"""Whitened embeddings: principal components of equal variance, from an exact covariance.

Components become whole numbers, and their cross-products are counted in bits.
Each dimension is shifted to start at zero and cut into bit planes; the bits
of one plane over many rows are packed into 64-bit words. The rows where both
of two planes have a one are counted by AND and popcount, and weighted by the
planes' powers of two these counts add up to the exact cross-products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.vectors import finite_vectors, matrix

#: Scaled components beyond this count as this, so that sums stay exact.
LARGEST = 1 << 52
#: Sums leave a task in two halves, the lower one of so many bits.
LOW_BITS = 40
#: A direction with less than this share of the variance counts as having none.
NO_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """A fitted projection: vectors counted, each dimension's least value and sum above it, and components by falling variance."""

    n: int
    lows: np.ndarray
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _scaled(vectors: pa.Array, length: int, scale: int) -> np.ndarray:
    return np.clip(np.floor(matrix(vectors, length) * scale), -LARGEST, LARGEST).astype(np.int64)


def _ranges(batches: Iterator[pa.RecordBatch], length: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            values = _scaled(batch.column("vector"), length, scale)
            columns = [pa.array(np.arange(length)), pa.array(values.min(axis=0)), pa.array(values.max(axis=0))]
            yield pa.RecordBatch.from_arrays(columns, ["dimension", "low", "high"])


def _packed(batches: Iterator[pa.RecordBatch], lows: np.ndarray, width: str, scale: int) -> Iterator[pa.RecordBatch]:
    """Each vector as bytes: its values above the lows, in the least width that holds them all."""
    for batch in batches:
        if batch.num_rows:
            values = (_scaled(batch.column("vector"), len(lows), scale) - lows).astype(width)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in values], pa.binary())], ["key"])


def bit_planes(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Packed bit planes of every column, ``bits[j]`` of column ``j``, lowest first; rows fill 64-bit words."""
    rows = -(-len(values) // 64) * 64
    planes = np.zeros((int(bits.sum()), rows), np.uint8)
    at = 0
    for column, own in zip(values.T.astype(np.uint64), bits):
        for bit in range(own):
            planes[at, : len(values)] = (column >> np.uint64(bit)) & np.uint64(1)
            at += 1
    return np.packbits(planes, axis=1).view(np.uint64)


def _plane_counts(batches: Iterator[pa.RecordBatch], bits: np.ndarray, width: str) -> Iterator[pa.RecordBatch]:
    """A task's row count, sums and cross-products (``i <= j``), numbered in this order, in two halves."""
    n, planes_in_all = 0, int(bits.sum())
    both = np.zeros((planes_in_all, planes_in_all), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("key").to_pylist()), width).reshape(batch.num_rows, len(bits))
        planes = bit_planes(values, bits)
        for plane in range(planes_in_all):
            both[plane, plane:] += np.bitwise_count(planes[plane] & planes[plane:]).sum(axis=1, dtype=np.int64)
        n += batch.num_rows
    both += np.triu(both, 1).T
    weights = np.array([1 << bit for own in bits for bit in range(own)], object)
    dimension = np.repeat(np.arange(len(bits)), bits)
    sums, products = np.zeros(len(bits), object), np.zeros((len(bits), len(bits)), object)
    np.add.at(sums, dimension, both.diagonal() * weights)
    np.add.at(products, (dimension[:, None], dimension[None, :]), both * weights[:, None] * weights[None, :])
    totals = [n, *sums, *products[np.triu_indices(len(bits))]]
    halves = [[int(t) >> LOW_BITS for t in totals], [int(t) & (1 << LOW_BITS) - 1 for t in totals]]
    columns = [pa.array(np.arange(len(totals))), *(pa.array(half, pa.int64()) for half in halves)]
    yield pa.RecordBatch.from_arrays(columns, ["place", "high", "low"])


def _fit(vectors: DataFrame, length: int, scale: int) -> Whitening | None:
    ranges = vectors.mapInArrow(partial(_ranges, length=length, scale=scale), "dimension long, low long, high long")
    found = ranges.groupBy("dimension").agg(F.min("low"), F.max("high")).orderBy("dimension").collect()
    if not found:
        return None
    lows, highs = (np.array([row[i] for row in found]) for i in (1, 2))
    bits = np.array([int(high - low).bit_length() for low, high in zip(lows, highs)])
    width = next(f"<u{size}" for size in (1, 2, 4, 8) if bits.max() <= 8 * size)
    keys = vectors.mapInArrow(partial(_packed, lows=lows, width=width, scale=scale), "key binary").distinct()
    counts = keys.mapInArrow(partial(_plane_counts, bits=bits, width=width), "place long, high long, low long")
    totals = [0] * (1 + length + length * (length + 1) // 2)
    for place, high, low in counts.groupBy("place").agg(F.sum("high"), F.sum("low")).collect():
        totals[place] = (high << LOW_BITS) + low
    n, sums = totals[0], totals[1 : length + 1]
    covariance = np.zeros((length, length))
    for i, j, product in zip(*np.triu_indices(length), totals[length + 1 :]):
        covariance[i, j] = covariance[j, i] = (n * product - sums[i] * sums[j]) / (n * n)
    variances, components = np.linalg.eigh(covariance)
    variances, components = variances[::-1], components.T[::-1]
    components = components * np.sign(components[np.arange(length), np.abs(components).argmax(axis=1)])[:, None]
    trace = covariance.trace()
    variances = np.where(variances > NO_VARIANCE * trace, variances, 0)
    held = variances > 0
    unit = components[held] / np.sqrt(variances[held])[:, None]
    error = np.abs(unit @ covariance @ unit.T - np.eye(len(unit))).max(initial=0)
    return Whitening(n, lows, np.array(sums, object), components, variances, variances / (trace or 1), float(error))


def _projected(batches: Iterator[pa.RecordBatch], fitted: Whitening, most: int, scale: int) -> Iterator[pa.RecordBatch]:
    length = len(fitted.lows)
    used = min(most, length)
    variances = fitted.variances[:used]
    divisor = np.where(variances > 0, np.sqrt(variances), np.nan)
    for batch in batches:
        if not batch.num_rows:
            continue
        values = _scaled(batch.column("vector"), length, scale) - fitted.lows
        largest = fitted.n * int(values.max(initial=0)) + int(max(fitted.sums))
        fits = largest * largest * length < 1 << 63
        centred = values.astype(np.int64 if fits else object) * fitted.n - fitted.sums.astype(np.int64 if fits else object)
        deviation = (centred**2).sum(axis=1).tolist()
        whitened = (centred / fitted.n).astype(float) @ fitted.components[:used].T / divisor
        rows = np.repeat(np.arange(batch.num_rows), used)
        size = len(rows)
        columns = {
            "vec_id": batch.column("vec_id").take(pa.array(rows)),
            "component": pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), batch.num_rows)),
            "n": pa.array(np.full(size, fitted.n)),
            "deviation": pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64()).take(pa.array(rows)),
            "whitened": pa.array(whitened.ravel(), from_pandas=True),
            "explained": pa.array(np.tile(fitted.explained[:used], batch.num_rows)),
            "identity_error": pa.array(np.full(size, fitted.identity_error)),
        }
        yield pa.RecordBatch.from_pydict(columns)


def whitened(
    embeddings: DataFrame, most: int = 16, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Project every vector on the ``most`` strongest components, each scaled to variance 1.

    Components of vectors become ``floor(scale * x)``. The projection is fitted
    on each distinct vector once, so copies don't shift it, and applied to all
    rows. Returns, per row and component: ``vec_id``, ``component`` (from 1 by
    falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance
    of ``n`` times the vector from the sum of all; null beyond a long),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (how far the covariance of the whitened vectors is from the identity).

    Rows with a null vector, or a null or non-finite component, are left out;
    shorter vectors are extended with zeros. A component without variance has a
    null ``whitened``. Repeated ids and null ids keep all their rows. Only sums
    for each pair of dimensions reach the driver.
    """
    rows = embeddings.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    vectors, length = finite_vectors(rows, "vector")
    schema = (
        f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    fitted = _fit(vectors, length, scale)
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    return vectors.mapInArrow(partial(_projected, fitted=fitted, most=most, scale=scale), schema)
