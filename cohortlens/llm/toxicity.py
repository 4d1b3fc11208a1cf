"""Toxicity of documents: boosted trees over a few dense features, with calibrated scores.

A lexicon of telling words and word beginnings is learned from labelled
documents. A document's features say how dense and how strong its lexicon words
are, how near they stand to a second person, and how much of the text is in
capitals, punctuation or disguise. Gradient-boosted trees turn the features
into a margin, and an isotonic regression on documents that the trees have not
seen turns the margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import arrays
from cohortlens.sources.workspace import staged

#: Labelled documents of each class that a model is fitted on at most.
SAMPLE_PER_CLASS = 5000
#: Beginnings of words that can be telling, by length; whole words can be, too.
STEMS = (3, 4, 5, 6)
#: A lexicon entry stands in so many toxic documents at least, and is so much likelier there (natural logarithm).
LEAST_DOCUMENTS, LEAST_STRENGTH = 4, 2.0
#: Parts of the sample; each part's features come from a lexicon of the others, and the last one calibrates.
FOLDS = 4
TREES, DEPTH, RATE = 24, 3, 0.2

#: Words that address somebody, in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer eure "
    "tu toi te ton ta tes vous votre vos tú ti tus usted ustedes vosotros vuestro"
).split()

FEATURES = ("density", "strongest", "mean_strength", "marked", "address", "capitals", "punctuation", "disguised", "stretched", "words")

_CODES = range(0x3000)
_UPPER = np.array([chr(c).isupper() for c in _CODES])
_LETTER = np.array([chr(c).isalpha() for c in _CODES])
_SPACE = np.array([chr(c).isspace() for c in _CODES])
#: Digits that stand for letters.
_FOLDED = np.arange(0x3000, dtype=np.uint32)
_FOLDED[[ord(c) for c in "013457"]] = [ord(c) for c in "oieast"]


def _is(table: np.ndarray, codes: np.ndarray, beyond: bool) -> np.ndarray:
    return np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], beyond)


class Text(NamedTuple):
    """Words of several texts without punctuation, their hashes by kind, and counts a text."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    rates: np.ndarray


def read_texts(texts: list[str | None]) -> Text:
    """Words of all texts: punctuation inside a word is skipped, and digits count as the letters they look like.

    ``hashes`` has a row for each kind, the beginnings by length and then the
    whole word; a beginning longer than the word hashes to 0. ``rates`` has the
    share of capitals, punctuation, and disguised and stretched words.
    """
    plain, _ = arrays.code_points(texts)
    codes, starts, ends, bounds, text_starts = arrays.word_bounds([t and t.lower() for t in texts])
    letter, digit = _is(_LETTER, codes, True), (codes >= 48) & (codes <= 57)
    kept = letter | digit
    folded = np.where(codes < len(_FOLDED), _FOLDED[np.minimum(codes, len(_FOLDED) - 1)], codes)[kept]
    place = np.concatenate(([0], np.cumsum(kept)))
    first, last = place[starts], place[ends]
    length = last - first
    hashes = [
        np.where(length >= stem, arrays.mixed(arrays.character_hashes(folded, first, np.minimum(last, first + stem)) + np.uint64(stem)), 0)
        for stem in STEMS
    ]
    hashes.append(arrays.mixed(arrays.character_hashes(folded, first, last)))

    def per_word(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marks)))
        return total[ends] - total[starts]

    def per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marks)))
        return total[at[1:]] - total[at[:-1]]

    # A symbol or digit between two letters disguises a word; three equal letters in a row stretch it.
    odd = np.zeros(len(codes), bool)
    odd[1:-1] = ~letter[1:-1] & letter[:-2] & letter[2:]
    thrice = np.zeros(len(codes), bool)
    thrice[2:] = letter[2:] & (codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2])
    words = np.maximum(np.diff(bounds), 1)
    plain_starts = np.concatenate(([0], np.cumsum([len(t or "") + 1 for t in texts])))
    letters = per_text(_is(_LETTER, plain, True), plain_starts)
    solid = ~_is(_SPACE, codes, False)
    rates = np.column_stack([
        per_text(_is(_UPPER, plain, False), plain_starts) / np.maximum(letters, 1),
        per_text(solid & ~kept, text_starts) / np.maximum(per_text(solid, text_starts), 1),
        per_text(per_word(odd) > 0, bounds) / words,
        per_text(per_word(thrice) > 0, bounds) / words,
    ])
    return Text(np.vstack(hashes), length, bounds, rates)


class Lexicon(NamedTuple):
    """Sorted hashes of telling words and beginnings, with their strengths."""

    hashes: np.ndarray
    strengths: np.ndarray

    def strength(self, hashes: np.ndarray) -> np.ndarray:
        """Strength of each word: that of its most telling kind, 0 if the lexicon has none."""
        if not len(self.hashes):
            return np.zeros(hashes.shape[1])
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.strengths[at], 0).max(axis=0)


_ADDRESS = np.unique(read_texts([" ".join(SECOND_PERSON)]).hashes[-1])


def dense_features(text: Text, lexicon: Lexicon) -> np.ndarray:
    """``FEATURES`` of every text, one row each; a text without words has zeros."""
    strength = lexicon.strength(text.hashes)
    marked = np.flatnonzero(strength)
    n = len(text.bounds) - 1
    row = np.repeat(np.arange(n), np.diff(text.bounds))
    words = np.diff(text.bounds)
    count = np.bincount(row[marked], minlength=n)
    total = np.bincount(row, weights=strength, minlength=n)
    strongest, nearest = np.zeros(n), np.zeros(n)
    np.maximum.at(strongest, row[marked], strength[marked])
    address = np.flatnonzero(np.isin(text.hashes[-1], _ADDRESS))
    if len(address) and len(marked):
        right = np.searchsorted(address, marked)
        for beside in (np.maximum(right - 1, 0), np.minimum(right, len(address) - 1)):
            same = row[address[beside]] == row[marked]
            near = same / (1.0 + np.abs(address[beside] - marked))
            np.maximum.at(nearest, row[marked], near)
    return np.column_stack([
        count / np.maximum(words, 1), strongest, total / np.maximum(count, 1), np.log1p(count), nearest, text.rates, np.log1p(words)
    ])


def _kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and beginnings of each text, as hashes."""
    for batch in batches:
        for start, end in arrays.slices(batch.column("text")):
            text = read_texts(batch.column("text").slice(start, end - start).to_pylist())
            lists = [np.unique(text.hashes[:, a:b]) for a, b in zip(text.bounds[:-1], text.bounds[1:])]
            lists = [found[found != 0].view(np.int64) for found in lists]
            columns = [batch.column(c).slice(start, end - start) for c in ("toxic", "fold")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lists, pa.list_(pa.int64()))], ["toxic", "fold", "kinds"])


def _lexicons(sample: DataFrame) -> list[Lexicon]:
    """For every fold the lexicon of the other folds, and last that of all."""
    found = sample.select("text", "toxic", "fold").mapInArrow(_kinds, "toxic int, fold int, kinds array<long>").where("toxic = 1")
    telling = (
        found.select("fold", F.explode("kinds").alias("kind")).groupBy("kind").agg(F.count("*").alias("times"))
        .where(F.col("times") >= LEAST_DOCUMENTS).select("kind")
    )
    # Entries in several toxic documents of a bounded sample: a bounded list.
    known = np.sort(telling.toArrow().column("kind").to_numpy().view(np.uint64))
    counts = sample.select("text", "toxic", "fold").mapInArrow(partial(_kind_counts, known=known), "place long, times long")
    times = np.zeros((2, FOLDS, len(known)), np.int64)
    for place, number in counts.groupBy("place").agg(F.sum("times")).toArrow().to_pandas().itertuples(index=False):
        times.ravel()[place] = number
    sizes = np.zeros((2, FOLDS))
    for toxic, fold, number in sample.groupBy("toxic", "fold").count().collect():
        sizes[toxic, fold] = number
    lexicons = []
    for left_out in range(FOLDS + 1):
        used = np.arange(FOLDS) != left_out
        clean, toxic = times[:, used].sum(axis=1)
        clean_size, toxic_size = sizes[:, used].sum(axis=1)
        strength = np.log((toxic + 0.5) / (toxic_size + 1)) - np.log((clean + 0.5) / (clean_size + 1))
        telling_here = (toxic >= LEAST_DOCUMENTS) & (strength >= LEAST_STRENGTH)
        lexicons.append(Lexicon(known[telling_here], strength[telling_here]))
    return lexicons


def _kind_counts(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many of a task's texts hold each known kind, by class and fold."""
    times = np.zeros((2, FOLDS, len(known)), np.int64)
    for batch in _kinds(batches):
        if not len(known):
            continue
        for toxic, fold, kinds in zip(batch.column("toxic").to_pylist(), batch.column("fold").to_pylist(), batch.column("kinds")):
            hashes = kinds.values.to_numpy().view(np.uint64)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            times[toxic, fold, at[known[at] == hashes]] += 1
    place = np.flatnonzero(times)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(times.ravel()[place])], ["place", "times"])


def _featured(batches: Iterator[pa.RecordBatch], lexicons: list[Lexicon], text: str, fold: str | None, name: str) -> Iterator[pa.RecordBatch]:
    """Add the features of each text: by the lexicon without its own fold, or the last lexicon where no fold is given."""
    for batch in batches:
        rows = np.zeros((batch.num_rows, len(FEATURES)))
        for start, end in arrays.slices(batch.column(text)):
            read = read_texts(batch.column(text).slice(start, end - start).to_pylist())
            if fold is None:
                rows[start:end] = dense_features(read, lexicons[-1])
            else:
                own = batch.column(fold).slice(start, end - start).to_numpy()
                for one in np.unique(own):
                    rows[start:end][own == one] = dense_features(read, lexicons[one])[own == one]
        features = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32), rows.ravel())
        yield pa.RecordBatch.from_arrays([*batch.columns, features], [*batch.schema.names, name])


def with_features(
    documents: DataFrame, lexicons: list[Lexicon], text_column: str = "text", fold_column: str | None = None, name: str = "features"
) -> DataFrame:
    """Add the dense features of each text as an array."""
    schema = documents.select("*", F.array(F.lit(0.0)).alias(name)).schema
    return documents.mapInArrow(partial(_featured, lexicons=lexicons, text=text_column, fold=fold_column, name=name), schema)


class ToxicityModel(NamedTuple):
    """The lexicon, the trees and the calibration; without trees every score is ``rate``."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float


def _margins(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    scored = trees.transform(rows.withColumn("features", array_to_vector("features")))
    return scored.select(*(c for c in rows.columns if c != "features"), vector_to_array("rawPrediction")[1].alias("margin"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Fit on up to ``SAMPLE_PER_CLASS`` labelled documents of each class.

    ``labels`` has the id and ``toxic`` (1 or 0); other values are left out, and
    an id with both counts as toxic. The sample is drawn by a hash of the id.
    Its rows are weighted so that both classes count as in all labels. With
    fewer than two labelled documents of a class, every score is the share of
    toxic labels, 0 without labels.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    counted = dict(marks.groupBy("toxic").count().collect())
    clean, toxic = counted.get(0, 0), counted.get(1, 0)
    drawn = None
    for mark in (0, 1):
        part = marks.where(F.col("toxic") == mark).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_CLASS)
        drawn = part if drawn is None else drawn.unionByName(part)
    sample = staged(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(F.broadcast(drawn), "id")
        .select("id", "toxic", "text", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")),
        "labelled-texts",
    )
    held = {(r.toxic, r.fold < FOLDS - 1) for r in sample.select("toxic", "fold").distinct().collect()}
    if len(held) < 4:
        return ToxicityModel(Lexicon(np.array([], np.uint64), np.array([])), None, None, toxic / ((clean + toxic) or 1))
    lexicons = _lexicons(sample)
    weight = F.when(F.col("toxic") == 1, max(1, toxic / SAMPLE_PER_CLASS)).otherwise(max(1, clean / SAMPLE_PER_CLASS))
    featured = staged(
        with_features(sample, lexicons, fold_column="fold").select(
            "id", "fold", "features", F.col("toxic").cast("double").alias("label"), weight.alias("weight")
        ),
        "toxicity-features",
    )
    # One small partition in a fixed order: the trees don't depend on how the sample was read.
    rows = featured.where(F.col("fold") < FOLDS - 1).coalesce(1).sortWithinPartitions("id", "features")
    trees = GBTClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, stepSize=RATE, seed=1
    ).fit(rows.withColumn("features", array_to_vector("features")))
    unseen = _margins(featured.where(F.col("fold") == FOLDS - 1), trees)
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="weight").fit(unseen)
    return ToxicityModel(lexicons[-1], trees, calibration, toxic / (clean + toxic))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The chance that each document is toxic: ``doc_id`` and ``score``.

    The whole text counts, however long; a null or empty one has no words and
    scores like a clean text. Repeated rows each get a score.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    if model.trees is None:
        return rows.select("doc_id", F.lit(model.rate).alias("score"))
    featured = with_features(rows, [model.lexicon]).select("doc_id", "features")
    scored = model.calibration.transform(_margins(featured, model.trees))
    return scored.select("doc_id", F.col("prediction").alias("score"))
