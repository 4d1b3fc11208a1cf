"""Documents packed into training sequences of several permitted lengths.

Documents are cut into pieces of at most the longest length, and pieces go
best-fit into bins. Before a bin is opened, each permitted length is filled on
trial with the pieces left, and the one that costs least for each token in it
is taken. A finished bin shrinks to the shortest length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import arrays
from cohortlens.sources.workspace import staged

LENGTHS = (512, 1024, 2048, 4096)
#: Cost of one more sequence, in tokens, on top of its length.
SEQUENCE_COST = 16
#: Pieces that one task packs together; more pieces make more groups.
GROUP = 20_000


def _fill(room: int, negative: list[int], first: int) -> int:
    """Tokens that go into ``room``, always taking the largest piece left from ``first`` on that fits."""
    filled = 0
    at = bisect_left(negative, -room, first)
    while room and at < len(negative):
        room += negative[at]
        filled -= negative[at]
        at = bisect_left(negative, -room, at + 1)
    return filled


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Pack sizes given in descending order; returns each one's bin and offset, and the bins' lengths."""
    negative = [-size for size in sizes]
    used: list[int] = []
    room: list[tuple[int, int]] = []
    bins, offsets = [], []
    for i, size in enumerate(sizes):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, bin_ = room.pop(at)
        else:
            fitting = [length for length in lengths if length >= size]
            free = min(fitting, key=lambda length: ((length + SEQUENCE_COST) / (size + _fill(length - size, negative, i + 1)), length))
            bin_ = len(used)
            used.append(0)
        bins.append(bin_)
        offsets.append(used[bin_])
        used[bin_] += size
        if free > size:
            insort(room, (free - size, bin_))
    return bins, offsets, [lengths[bisect_left(lengths, total)] for total in used]


def _packed(batches: Iterator[pa.RecordBatch], lengths: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    for table in arrays.whole_keys(batches, "group"):
        groups = table.column("group").to_numpy()
        sizes = table.column("n_tokens").to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
        for start, end in zip(bounds[:-1], bounds[1:]):
            bins, offsets, capacity = best_fit(sizes[start:end].tolist(), lengths)
            part = table.slice(start, end - start)
            columns = {name: part.column(name) for name in ("doc_id", "piece", "start", "n_tokens")}
            columns["bin_id"] = pa.array((int(groups[start]) << 32) + np.array(bins, np.int64))
            columns["bin_offset"] = pa.array(np.array(offsets, np.int64))
            columns["bin_length"] = pa.array(np.array(capacity, np.int64)[bins])
            yield from pa.table(columns).to_batches()


def pack(documents: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Place every token of ``doc_id, n_tokens`` rows in a bin of one of ``lengths``.

    Returns one row per piece: ``doc_id, piece, start, n_tokens, bin_id,
    bin_offset, bin_length``. A document longer than the longest length is cut
    into full pieces and a rest. Rows with no tokens, or a null count, have no
    piece; repeated rows are packed each. Pieces are dealt into groups of about
    ``GROUP`` by a hash, each packed by itself, longest pieces first.
    """
    lengths = tuple(sorted(lengths))
    # Counting tokens may be the costly part, and both steps below need them.
    documents = staged(documents.select("doc_id", "n_tokens"), "token-counts")
    most = F.lit(lengths[-1]).cast("long")
    pieces = (
        documents.where("n_tokens > 0")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("n_tokens").cast("long").alias("all"))
        .select("doc_id", "all", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("all") - 1) / most))).alias("piece"))
        .withColumn("start", F.col("piece") * most)
        .withColumn("n_tokens", F.least(most, F.col("all") - F.col("start")))
    )
    count = documents.agg(F.sum(F.ceil(F.col("n_tokens") / most))).first()[0] or 0
    groups = int(-(-count // GROUP)) or 1
    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .select("group", "doc_id", "piece", "start", "n_tokens")
        .repartition("group")
        .sortWithinPartitions("group", F.desc("n_tokens"), "doc_id", "piece")
        .mapInArrow(
            partial(_packed, lengths=lengths),
            "doc_id long, piece long, start long, n_tokens long, bin_id long, bin_offset long, bin_length long",
        )
    )
