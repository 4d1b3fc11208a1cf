"""Vectors compressed to one byte a part: product quantisation in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook. The nearest entry is found by
slices of sorted coordinates: for every dimension, prefix ``k`` of the entries
sorted by that coordinate is a 64-bit mask, so the entries within a radius of
a point are the difference of two prefixes. The masks of all dimensions are
ANDed, and only entries left in the box are measured. The radius is the
distance to some entry, so the nearest one is always in the box.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.vectors import finite_vectors, matrix
from cohortlens.sources.workspace import staged

#: Entries of a codebook at most: one bit each of a mask.
MAX_ENTRIES = 64
#: Scaled components beyond this count as this, so that squared distances stay exact.
LARGEST = 1 << 27


class Codebook:
    """Entries of one part position, indexed for exact nearest-entry search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, self.order, axis=0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.prefixes = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        np.bitwise_or.accumulate(bits, axis=0, out=self.prefixes[1:])

    def _boxed(self, points: np.ndarray) -> np.ndarray:
        """Mask of the entries that can be nearest to each point."""
        bound = np.full(len(points), np.iinfo(np.int64).max)
        for d, at in enumerate(points.T):
            beside = np.minimum(np.searchsorted(self.coordinates[:, d], at), len(self.entries) - 1)
            bound = np.minimum(bound, ((points - self.entries[self.order[beside, d]]) ** 2).sum(axis=1))
        radius = np.sqrt(bound).astype(np.int64) + 1
        masks = np.full(len(points), np.iinfo(np.uint64).max)
        for d, at in enumerate(points.T):
            low = np.searchsorted(self.coordinates[:, d], at - radius, "left")
            high = np.searchsorted(self.coordinates[:, d], at + radius, "right")
            masks &= self.prefixes[high, d] ^ self.prefixes[low, d]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of every point, the lowest at ties, and its squared distance."""
        masks = self._boxed(points)
        best, error = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        left = np.arange(len(points))
        while len(left):
            lowest = masks[left] & (~masks[left] + np.uint64(1))
            entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
            distance = ((points[left] - self.entries[entry]) ** 2).sum(axis=1)
            closer = distance < error[left]
            best[left[closer]], error[left[closer]] = entry[closer], distance[closer]
            masks[left] ^= lowest
            left = left[masks[left] != 0]
        return best, error


class PartCodes(NamedTuple):
    """Encoded vectors (``vec_id``, ``label``, ``code``, ``error``) and each part position's entries."""

    vectors: DataFrame
    codebooks: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all entries in decimal, joined by commas: by part, entry, then position within the part."""
        numbers = (str(x) for entries in self.codebooks for x in entries.ravel().tolist())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def _scaled(vectors: pa.Array, length: int, scale: int) -> np.ndarray:
    return np.clip(np.floor(matrix(vectors, length) * scale), -LARGEST, LARGEST).astype(np.int64)


def _nearest(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], scale: int) -> Iterator[tuple]:
    """Each batch with its scaled parts, their entries and the squared distances, by part position."""
    width = books[0].shape[1]
    indexed = [Codebook(entries) for entries in books]
    for batch in batches:
        if batch.num_rows:
            points = _scaled(batch.column("vector"), width * len(books), scale).reshape(batch.num_rows, len(books), width)
            yield batch, points, [book.nearest(points[:, part]) for part, book in enumerate(indexed)]


def _entry_totals(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], scale: int) -> Iterator[pa.RecordBatch]:
    """A task's parts for each entry: how many there are and their componentwise sum."""
    entries, width = books[0].shape
    totals = np.zeros((len(books), entries, width + 1), np.int64)
    for _, points, found in _nearest(batches, books, scale):
        for part, (entry, _) in enumerate(found):
            np.add.at(totals[part, :, 0], entry, 1)
            np.add.at(totals[part, :, 1:], entry, points[:, part])
    place = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "total"])


def _encoded(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], scale: int) -> Iterator[pa.RecordBatch]:
    for batch, _, found in _nearest(batches, books, scale):
        entries = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
        codes = pa.array([row.tobytes().hex() for row in entries])
        error = pa.array(np.sum([distance for _, distance in found], axis=0))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), codes, error], ["vec_id", "label", "code", "error"])


def part_codes(
    embeddings: DataFrame,
    parts: int = 16,
    entries: int = MAX_ENTRIES,
    rounds: int = 2,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> PartCodes:
    """Fit a codebook for each part position and encode every vector with them.

    Components become ``floor(scale * x)``. The codebooks start as the parts of
    the ``entries`` vectors with the smallest ids and are refined ``rounds``
    times over all vectors: every part goes to its nearest entry, ties to the
    lower number, and an entry becomes the componentwise floor of its parts'
    mean; an entry without parts stays. Two hexadecimal digits a part form the
    code; ``error`` sums the squared distances of its parts.

    Rows with a null vector, or a null or non-finite component, are left out.
    Shorter vectors are extended with zeros to the longest length, rounded up to
    a multiple of ``parts``; equal ids are ordered by vector, null ids come last.
    With fewer vectors than ``entries`` the codebooks are smaller, and without
    any both results are empty. Only the codebooks reach the driver.
    """
    if not 0 < entries <= MAX_ENTRIES:
        raise ValueError(f"a codebook has 1 to {MAX_ENTRIES} entries, not {entries}")
    rows = embeddings.select(
        F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    vectors, length = finite_vectors(rows, "vector", parts)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    schema = vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    if not first.num_rows:
        return PartCodes(embeddings.sparkSession.createDataFrame([], schema), [])
    start = _scaled(first.column("vector").combine_chunks(), length, scale)
    books = np.split(start, parts, axis=1)
    for _ in range(rounds):
        totals = np.zeros((parts, len(start), length // parts + 1), np.int64)
        task_totals = vectors.select("vector").mapInArrow(partial(_entry_totals, books=books, scale=scale), "place long, total long")
        for place, total in task_totals.groupBy("place").agg(F.sum("total")).collect():
            totals.ravel()[place] = total
        count = totals[:, :, :1]
        means = totals[:, :, 1:] // np.maximum(count, 1)
        books = [np.where(count[part] > 0, means[part], books[part]) for part in range(parts)]
    return PartCodes(staged(vectors.mapInArrow(partial(_encoded, books=books, scale=scale), schema), "part-codes"), books)


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the errors summed over all rows of a label; null labels count as one."""
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
