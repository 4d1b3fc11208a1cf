"""Document quality as an ordered grade: a cumulative-link regression on hashed text.

One set of weights gives a document a score, and ordered thresholds cut the
score into grades: ``P(grade >= k) = sigmoid(score - threshold[k])``. A document
is selected by the chance that it reaches a grade, and ranked by its expected
grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import arrays

#: Labelled documents of each grade that a model is fitted on at most.
SAMPLE_PER_GRADE = 3000
#: A feature counts if this many fitted documents have it; so many are kept at most.
MIN_DOCUMENTS, MAX_FEATURES = 3, 1 << 20
PREFIX, SUFFIX = 5, 3
#: Gradient steps, and how strongly weights are drawn to zero for one document a grade.
STEPS, SPARSITY = 100, 0.05


class GradeModel(NamedTuple):
    """Sorted feature hashes with their weights, and the ordered thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for every grade above the lowest, one column each."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` for the distinct words, word beginnings and word ends of each text."""
    codes, starts, ends, bounds, _ = arrays.word_bounds(texts, lower=True)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    found = []
    for kind, (a, b) in enumerate(((starts, ends), (starts, np.minimum(ends, starts + PREFIX)), (np.maximum(starts, ends - SUFFIX), ends))):
        hashes = arrays.mixed(arrays.character_hashes(codes, a, b) + np.uint64(kind)) >> np.uint64(32)
        found.append(row << np.uint64(32) | hashes)
    distinct = np.unique(np.concatenate(found))
    return (distinct >> np.uint64(32)).astype(np.int64), distinct.astype(np.uint32)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in arrays.slices(batch.column("text")):
            row, feature = text_features(batch.column("text").slice(start, end - start).to_pylist())
            offsets = np.searchsorted(row, np.arange(end - start + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, feature.view(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("grade").slice(start, end - start), lists], ["grade", "features"])
    arrays.give_back()


def fit_grades(
    documents: DataFrame, graded: DataFrame, grades: int, id_column: str = "doc_id", text_column: str = "text"
) -> GradeModel:
    """Fit on up to ``SAMPLE_PER_GRADE`` documents of each grade ``0 .. grades - 1``.

    ``graded`` has the id and an integer ``grade``; rows with a null or other
    grade are left out. The sample is drawn by a hash of the id, so it is the
    same in every run. The top threshold follows the share of the top grade
    among all graded rows, so a text without any telling word reaches it with
    that chance; the others are fitted. Without graded documents every score
    is 0.
    """
    labels = graded.select(F.col(id_column).alias("id"), F.col("grade").cast("int").alias("grade"))
    counted = dict(labels.where(F.col("grade").between(0, grades - 1)).groupBy("grade").count().collect())
    sizes = np.array([counted.get(grade, 0) + 0.5 for grade in range(grades)])
    below = np.cumsum(sizes)[:-1]
    thresholds = np.log(below / (sizes.sum() - below))
    drawn = None
    for grade in range(grades):
        part = labels.where(F.col("grade") == grade).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_GRADE)
        drawn = part if drawn is None else drawn.unionByName(part)
    sample = (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(F.broadcast(drawn), "id")
        .select("text", "grade")
        .mapInArrow(_feature_lists, "grade int, features array<int>")
        .toArrow()
    )
    grade = sample.column("grade").to_numpy()
    lists = sample.column("features").combine_chunks()
    features = lists.flatten().to_numpy().view(np.uint32)
    lengths = np.diff(lists.offsets.to_numpy())
    model = _fitted(grade, np.repeat(np.arange(len(grade)), lengths), features, thresholds)
    # The sample was gathered here, and the jobs that follow need the memory.
    del sample, lists, features, grade, lengths
    arrays.give_back()
    return model


def _fitted(grade: np.ndarray, row: np.ndarray, features: np.ndarray, thresholds: np.ndarray) -> GradeModel:
    """Sparse weights by proximal gradient steps; every grade weighs the same."""
    grades = len(thresholds) + 1
    known, column, times = np.unique(features, return_inverse=True, return_counts=True)
    least = MIN_DOCUMENTS
    if len(known) > MAX_FEATURES:
        least = max(least, int(np.partition(times, -MAX_FEATURES)[-MAX_FEATURES]) + 1)
    used = times >= least
    new = np.cumsum(used) - 1
    held = used[column]
    row, column, known = row[held], new[column[held]], known[used]
    weights, seen = np.zeros(len(known)), np.full(len(known), 1e-8)
    gaps, gaps_seen = np.diff(thresholds), np.full(grades - 2, 1e-8)
    sizes = np.maximum(1, np.bincount(grade, minlength=grades))
    sparsity = SPARSITY / np.sqrt(sizes.min())
    every = np.arange(len(grade))
    for _ in range(STEPS if len(grade) else 0):
        score = np.bincount(row, weights=weights[column], minlength=len(grade))
        reach = np.column_stack([np.ones(len(grade)), _sigmoid(score[:, None] - thresholds), np.zeros(len(grade))])
        # Derivative of log(P(reach grade) - P(reach the next one)) by the score.
        at, above = reach[every, grade], reach[every, grade + 1]
        error = (1 - at - above) / sizes[grade]
        slope = np.bincount(column, weights=error[row], minlength=len(known))
        seen += slope**2
        step = 0.1 / np.sqrt(seen)
        weights += step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        # The top threshold stays; the others move down to give the middle grades room.
        share = 1 / np.maximum(at - above, 1e-9) / sizes[grade]
        lower = np.bincount(grade, weights=-at * (1 - at) * share, minlength=grades)[1:]
        upper = np.bincount(grade, weights=above * (1 - above) * share, minlength=grades)[:-1]
        gap_slope = -np.cumsum(lower + upper)[:-1]
        gaps_seen += gap_slope**2
        gaps = np.maximum(gaps + 0.1 * gap_slope / np.sqrt(gaps_seen), 1e-3)
        thresholds = thresholds[-1] - np.append(np.cumsum(gaps[::-1])[::-1], 0)
    told = weights != 0
    return GradeModel(known[told], weights[told].astype(np.float32), thresholds)


def _scored(batches: Iterator[pa.RecordBatch], model: GradeModel, text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = np.zeros(batch.num_rows)
        for start, end in arrays.slices(batch.column(text)):
            row, feature = text_features(batch.column(text).slice(start, end - start).to_pylist())
            if len(model.features) and len(row):
                at = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
                weight = np.where(model.features[at] == feature, model.weights[at], 0)
                scores[start:end] = np.bincount(row, weights=weight, minlength=end - start)
        chances = model.chances(scores)
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns["expected_grade"] = pa.array(chances.sum(axis=1))
        columns["grade_chances"] = pa.array(list(chances), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_pydict(columns)
    arrays.give_back()


def grade_documents(documents: DataFrame, model: GradeModel, text_column: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``grade_chances``, the chance of reaching each grade from 1 up.

    Columns of those names are replaced. The whole text counts, each distinct
    word once; a null or empty text has score 0.
    """
    kept = documents.drop("expected_grade", "grade_chances")
    schema = kept.select(
        "*", F.lit(0.0).alias("expected_grade"), F.array(F.lit(0.0)).alias("grade_chances")
    ).schema
    return kept.mapInArrow(partial(_scored, model=model, text=text_column), schema)
