"""Benchmark passages in documents, found by spaced seeds that tolerate changed words.

A seed is a run of words of which a mask ignores some positions. Passages and
documents are hashed under the same masks, so a shared seed is found even if
the ignored words were changed. Around each hit the two texts are laid over
each other and the equal words counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import arrays

#: Which words of a seed count (1) and which are ignored (0).
MASKS = ("11111", "1101011", "1100111", "1011101")
#: A document holds a passage if, of so many words laid over each other, so many are equal.
WINDOW, EQUAL = 13, 10
#: Passage seeds that are sent to every task at once; a larger benchmark takes more passes.
BLOCK_SEEDS = 1 << 21


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words that count at every place where the mask fits."""
    places = [i for i, kind in enumerate(mask) if kind == "1"]
    count = max(0, len(hashes) - len(mask) + 1)
    total = np.full(count, len(mask) * 1000 + int(mask, 2), np.uint64)
    for place in places:
        total = arrays.mixed(total) + hashes[place : place + count]
    return arrays.mixed(total)


class PassageIndex:
    """Seeds of a block of passages, sorted, with the passage and place of each."""

    def __init__(self, ids: list[int], texts: list[str], equal: int, window: int):
        found = arrays.words(texts, lower=True)
        self.ids, self.equal, self.window = np.array(ids, np.int64), equal, window
        self.hashes, self.bounds = found.hashes, found.bounds
        passage = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
        keys, places = [], []
        for mask in MASKS:
            own = seeds(found.hashes, mask)
            inside = passage[: len(own)] == passage[len(mask) - 1 :][: len(own)]
            keys.append(own[inside])
            places.append(np.flatnonzero(inside))
        keys, places = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places, self.passage = keys[order], places[order], passage
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.keys >> np.uint64(42)] = True

    def overlaps(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """``(text, passage) -> (equal words, first word, end)`` of the best overlap of each pair."""
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        laid = []
        for mask in MASKS:
            own = seeds(hashes, mask)
            at = np.flatnonzero(self.maybe[own >> np.uint64(42)])
            first, last = np.searchsorted(self.keys, own[at]), np.searchsorted(self.keys, own[at], "right")
            times = last - first
            at, first = np.repeat(at, times), np.repeat(first, times)
            step = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
            place = self.places[first + step]
            laid.append(np.stack([text[at], self.passage[place], at - place]))
        laid = np.unique(np.concatenate(laid, axis=1), axis=1)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, passage, shift, start, end in self._verified(laid, hashes, bounds).T:
            places = np.flatnonzero(hashes[start + shift : end + shift] == self.hashes[start:end])
            found = (len(places), int(start + shift + places[0] - bounds[row]), int(start + shift + places[-1] + 1 - bounds[row]))
            best[row, passage] = max(best.get((row, passage), found), found)
        return best

    def _verified(self, laid: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Of texts laid over passages, those with enough equal words in line, and the passage words they share.

        All are compared together, so passages that merely share an opener cost
        an array entry a word each.
        """
        row, passage, shift = laid
        start = np.maximum(self.bounds[passage], bounds[row] - shift)
        end = np.minimum(self.bounds[passage + 1], bounds[row + 1] - shift)
        length = np.minimum(self.window, self.bounds[passage + 1] - self.bounds[passage])
        long = end - start >= length
        laid, start, end, length = np.vstack([laid, start, end])[:, long], start[long], end[long], length[long]
        sizes = end - start
        total = np.cumsum(sizes)
        held, first = np.zeros(len(sizes), bool), 0
        while first < len(sizes):
            last = max(first + 1, int(np.searchsorted(total, total[first] + arrays.SLICE_CHARS)))
            part = slice(first, last)
            size, needs = sizes[part], length[part]
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            word = np.repeat(start[part], size) + step
            sums = np.concatenate(([0], np.cumsum(hashes[word + np.repeat(laid[2, part], size)] == self.hashes[word])))
            begins = np.flatnonzero(step + np.repeat(needs, size) <= np.repeat(size, size))
            equal = sums[begins + np.repeat(needs, size - needs + 1)] - sums[begins]
            windows = size - needs + 1
            most = np.maximum.reduceat(equal, np.cumsum(windows) - windows)
            held[part] = most >= -(-self.equal * needs // self.window)
            first = last
        return laid[:, held]


def _found(batches: Iterator[pa.RecordBatch], index: PassageIndex) -> Iterator[pa.RecordBatch]:
    names = ["id", "item_id", "equal_words", "start", "end"]
    for batch in batches:
        ids = batch.column("id")
        for start, end in arrays.slices(batch.column("text")):
            found = arrays.words(batch.column("text").slice(start, end - start).to_pylist(), lower=True)
            rows = [
                (ids[start + int(row)].as_py(), int(index.ids[passage]), *overlap)
                for (row, passage), overlap in index.overlaps(found.hashes, found.bounds).items()
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def _clean(batches: Iterator[pa.RecordBatch], index: PassageIndex, text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.ones(batch.num_rows, bool)
        for start, end in arrays.slices(batch.column(text)):
            found = arrays.words(batch.column(text).slice(start, end - start).to_pylist(), lower=True)
            keep[[start + int(row) for row, _ in index.overlaps(found.hashes, found.bounds)]] = False
        yield batch.filter(pa.array(keep))


def passage_indexes(benchmark: DataFrame, window: int = WINDOW, equal: int = EQUAL) -> Iterator[PassageIndex]:
    """The benchmark's passages in blocks of about ``BLOCK_SEEDS`` seeds, however large it is.

    Null and blank passages are left out and repeated ones count once, under
    their smallest ``item_id``.
    """
    passages = (
        benchmark.where("item_id is not null and trim(text) <> ''")
        .groupBy("text")
        .agg(F.min("item_id").cast("long").alias("item_id"))
    )
    # Every second character starts a word at most, and each word one seed a mask.
    seeds_at_most = passages.agg(F.sum(F.length("text") * len(MASKS) / 2)).first()[0] or 0
    blocks = int(seeds_at_most // BLOCK_SEEDS) + 1
    for block in range(blocks):
        part = passages.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield PassageIndex([r.item_id for r in part], [r.text for r in part], equal, window)


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    equal: int = EQUAL,
) -> DataFrame:
    """Every document and benchmark passage that share ``equal`` of ``window`` words in line.

    Returns ``doc_id, item_id, equal_words, start, end``, the place counted in
    the document's words. Words are runs of characters other than ASCII white
    space with A-Z folded. A passage shorter than ``window`` needs the same
    share of its words; one shorter than the shortest mask is never found.
    Null and blank texts overlap with nothing, and repeated documents each count.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = None
    for index in passage_indexes(benchmark, window, equal):
        hits = source.where("text is not null").mapInArrow(
            partial(_found, index=index), "id long, item_id long, equal_words long, start long, end long"
        )
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnRenamed("id", "doc_id")


def without_benchmark(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = WINDOW, equal: int = EQUAL
) -> DataFrame:
    """The documents that hold no benchmark passage, by the rule of ``benchmark_overlaps``."""
    for index in passage_indexes(benchmark, window, equal):
        documents = documents.mapInArrow(partial(_clean, index=index, text=text_column), documents.schema)
    return documents
