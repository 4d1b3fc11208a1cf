"""Near-duplicate documents by the share of word shingles they have in common.

A document's MinHash signature has one value per coordinate, and the number of
equal coordinates of two documents follows their Jaccard similarity. Documents
are posted under every (coordinate, value) pair. Two documents that agree in at
least ``m`` of ``k`` coordinates must meet in one of the rarest ``k - m + 1``
postings of each, so only that prefix is merged and postings that half the
corpus shares are skipped. Full shingle sets then confirm every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import arrays
from cohortlens.llm.graph import connected, group_labels
from cohortlens.llm.membership import likely_among
from cohortlens.sources.workspace import staged

COORDINATES = 32
#: Chance to overlook a link at exactly the similarity asked for.
MISS = 1e-6
#: Documents of a block; larger groups are compared block by block.
BLOCK = 512
_FACTORS = arrays.mixed(np.arange(1, COORDINATES + 1)) | np.uint64(1)


def needed_matches(percent: int) -> int:
    """Most coordinates that can be required while a link is missed with chance ``MISS``."""
    p, missed = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        missed += comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)
        if missed > MISS:
            return max(1, matches)
    return COORDINATES


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    found = arrays.words(texts, lower=True)
    counts = np.diff(found.bounds)
    starts = found.bounds[:-1]
    windows = arrays.window_hashes(found.hashes, size)
    short = (counts > 0) & (counts < size)
    whole = arrays.slice_hashes(found.hashes, starts[short], found.bounds[1:][short])
    sets = [np.unique(windows[s : s + n - size + 1]) if n >= size else windows[:0] for s, n in zip(starts, counts)]
    for row, value in zip(np.flatnonzero(short), whole):
        sets[row] = np.array([value])
    return sets


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in arrays.slices(batch.column("text")):
            sets = shingle_sets(batch.column("text").slice(start, end - start).to_pylist(), size)
            lengths = np.array([len(s) for s in sets])
            full = np.flatnonzero(lengths)
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
            at = (np.cumsum(lengths) - lengths)[full]
            values = np.zeros((len(sets), COORDINATES), np.int32)
            prints = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                for k, factor in enumerate(_FACTORS):
                    values[full, k] = (arrays.mixed(np.minimum.reduceat(flat * factor, at)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                prints[0, full] = np.add.reduceat(flat, at)
                prints[1, full] = np.add.reduceat(arrays.mixed(flat), at)
            offsets = np.arange(0, values.size + 1, COORDINATES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(start, end - start),
                    pa.array(lengths, pa.int64()),
                    pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)),
                    pa.ListArray.from_arrays(offsets, values.ravel()),
                ],
                ["id", "n_shingles", "print1", "print2", "signature"],
            )
    arrays.give_back()


def _links(batches: Iterator[pa.RecordBatch], column: str, linked) -> Iterator[pa.RecordBatch]:
    """Links that join what ``linked`` finds connected in each meeting: a tree, not all pairs."""
    for table in arrays.whole_keys(batches, "meeting"):
        keys = table.column("meeting").to_numpy()
        ids = table.column("id").to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        values = table.column(column)
        found_a, found_b = [], []
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start > 1:
                labels = group_labels(linked(values.slice(start, end - start)))
                far = labels != np.arange(len(labels))
                found_a.append(ids[start:end][far])
                found_b.append(ids[start:end][labels[far]])
        if found_a:
            a, b = np.concatenate(found_a), np.concatenate(found_b)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    arrays.give_back()


def _matching(signatures: pa.ChunkedArray, matches: int) -> np.ndarray:
    """Which signatures agree in at least ``matches`` coordinates."""
    rows = np.concatenate([c.flatten().to_numpy() for c in signatures.chunks]).reshape(-1, COORDINATES)
    equal = np.zeros((len(rows), len(rows)), np.uint8)
    for values in rows.T:
        equal += values[:, None] == values[None, :]
    return equal >= matches


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members every two sorted sets have in common."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times > 1
    new = np.cumsum(common) - 1
    held = common[column]
    owner, column = owner[held], new[column[held]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, int(common.sum()), 2048):
        start, end = np.searchsorted(column, (first, first + 2048))
        part = np.zeros((len(sets), 2048), np.float32)
        part[owner[start:end], column[start:end] - first] = 1
        shared += part @ part.T
    return shared


def _similar(texts: pa.ChunkedArray, size: int, percent: int) -> np.ndarray:
    """Which texts have shingle sets with a Jaccard similarity of ``percent`` or more."""
    sets = [
        found
        for chunk in texts.chunks
        for start, end in arrays.slices(chunk)
        for found in shingle_sets(chunk.slice(start, end - start).to_pylist(), size)
    ]
    lengths = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    return (100 * shared >= percent * (lengths[:, None] + lengths[None, :] - shared)) & (shared > 0)


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are ``percent`` % alike or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest id reachable over links. Words are runs
    of characters other than ASCII white space with A-Z folded; a text shorter
    than ``size`` words is a single shingle, and a null or blank text has none
    and links with nothing. Rows with equal sets are compared once, so copies
    cost nothing more. Rows that share an id are texts of one document. A null
    id takes part through its copies only and else has a null component.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    matches = needed_matches(percent)
    rows = staged(
        source.mapInArrow(
            partial(_signatures, size=size),
            "id long, n_shingles long, print1 long, print2 long, signature array<int>",
        ),
        "signatures",
    )
    same_set = ["n_shingles", "print1", "print2"]
    classes = staged(
        rows.where("n_shingles > 0 and id is not null")
        .groupBy(same_set)
        .agg(F.min("id").alias("class_id"), F.min("signature").alias("signature")),
        "shingle-classes",
    )

    postings = classes.select("class_id", F.posexplode("signature").alias("coordinate", "value"))
    shared = postings.groupBy("coordinate", "value").agg(F.count("*").alias("times")).where("times > 1")
    rarest = F.sort_array(F.collect_list(F.struct("times", "coordinate", "value")))
    # Postings of one document come first in the order of rarity, so they shorten the prefix.
    prefix = (
        postings.join(shared, ["coordinate", "value"])
        .groupBy("class_id")
        .agg(rarest.alias("postings"))
        .where(F.size("postings") >= matches)
        .select("class_id", F.explode(F.slice("postings", F.lit(1), F.size("postings") - matches + 1)).alias("p"))
        .select(F.col("class_id").alias("id"), F.xxhash64("p.coordinate", "p.value").alias("posting"))
    )
    alike = partial(_links, column="signature", linked=partial(_matching, matches=matches))
    signatures = classes.select(F.col("class_id").alias("id"), "signature")
    candidates = staged(connected(prefix, "posting", signatures, alike, BLOCK), "candidates")
    similar = partial(_links, column="text", linked=partial(_similar, size=size, percent=percent))
    texts = source.where("id is not null").where(likely_among(F.col("id"), candidates, "node"))
    found = connected(candidates.withColumnRenamed("node", "id"), "component", texts, similar, BLOCK)
    found = found.withColumnRenamed("node", "class_id")
    return (
        rows.join(classes.drop("signature"), same_set, "left")
        .join(found, "class_id", "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "class_id", "id").alias("component_id"),
        )
    )
