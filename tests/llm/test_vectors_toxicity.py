"""Part codes, whitening and toxicity scores against brute force and held-out labels."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import queries
from cohortlens.llm.part_codes import Codebook, part_codes, with_label_error
from cohortlens.llm.toxicity import fit_toxicity, read_texts, score_toxicity
from cohortlens.llm.whitening import whitened
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: copies, repeated and null ids, null labels and vectors that can't be used."""
    random = np.random.default_rng(5)
    points = random.normal(0, 0.3, (150, 32)).astype(np.float32)
    points[20:40] = points[0]
    rows = [(i % 140, p.tolist(), None if i % 7 == 0 else i % 3, "clash") for i, p in enumerate(points)]
    broken = [None, [None] * 32, [math.nan] * 32, [math.inf] + [0.0] * 31]
    return rows, [(1000 + i, v, 1, None) for i, v in enumerate(broken)] + [(None, points[3].tolist(), 0, None)]


def test_nearest_entry_is_exact_with_ties():
    random = np.random.default_rng(1)
    for entries in (1, 2, 64):
        book = random.integers(-4, 5, (entries, 3))
        points = random.integers(-9, 10, (500, 3))
        distance = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        entry, error = Codebook(book).nearest(points)
        assert (entry == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def test_part_codes_equal_brute_force(spark, vectors):
    good, broken = vectors
    codes = part_codes(spark.createDataFrame(good + broken, SCHEMA).repartition(3))
    got = with_label_error(codes.vectors).collect()
    kept = sorted(good, key=lambda r: (r[0], r[1])) + broken[-1:]
    points = np.floor(np.array([r[1] for r in kept], float) * 256).astype(int).reshape(len(kept), 16, 2)
    books = points[:64].copy()

    def nearest():
        distance = ((points[:, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(2):
        entry, _ = nearest()
        for part in range(16):
            for e in set(entry[:, part]):
                own = points[entry[:, part] == e, part]
                books[e, part] = own.sum(axis=0) // len(own)
    entry, error = nearest()
    expected = sorted((str(r[0]), bytes(e.tolist()).hex(), int(x.sum())) for r, e, x in zip(kept, entry, error))
    assert sorted((str(r.vec_id), r.code, r.error) for r in got) == expected
    by_label = {label: sum(int(x.sum()) for r, x in zip(kept, error) if r[2] == label) for label in (None, 0, 1, 2)}
    assert all(r.label_error == by_label[r.label] for r in got)
    numbers = ",".join(str(x) for x in books.transpose(1, 0, 2).ravel())
    assert codes.digest() == hashlib.sha256(numbers.encode()).hexdigest()


def test_whitening_equals_plain_algebra(spark, vectors):
    good, broken = vectors
    rows = [r for r in good + broken[-1:] if r[0] is not None] + broken[:-1]
    got = whitened(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    points = np.floor(np.array([r[1] for r in good], float) * 64).astype(int) + 1000000
    fit = np.unique(points, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    plain = (points - sums / n) @ components[:, ::-1][:, :16] / np.sqrt(variances[::-1][:16])
    deviations = ((n * points - sums) ** 2).sum(axis=1)
    assert len(got) == 16 * len(good)
    assert sorted((r.vec_id, r.deviation) for r in got if r.component == 1) == sorted((r[0], d) for r, d in zip(good, deviations))
    for component in range(1, 17):
        own = sorted(abs(r.whitened) for r in got if r.component == component)
        assert np.allclose(own, np.sort(np.abs(plain[:, component - 1])), atol=1e-8)
    shares = {r.component: r.explained for r in got}
    assert np.allclose([shares[c] for c in range(1, 17)], variances[::-1][:16] / variances.sum())
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1, None)], SCHEMA)
    assert with_label_error(part_codes(none).vectors).count() == 0 and whitened(none).count() == 0
    one = spark.createDataFrame([(1, [0.5, -2.0, 3.0], 1, None), (2, [0.5], None, None), (3, [], None, None)], SCHEMA)
    assert part_codes(one.where("vec_id = 1")).vectors.first().error == 0
    assert part_codes(one).vectors.count() == 3
    single = whitened(one.where("vec_id = 1")).collect()
    assert [(r.component, r.deviation, r.whitened) for r in single] == [(1, 0, None), (2, 0, None), (3, 0, None)]


def test_words_are_read_through_punctuation_and_digits():
    """Made-up spellings of one word."""
    text = read_texts(["idiot", "Id.10t!!!", "other", None, ""])
    assert (text.hashes[:, 0] == text.hashes[:, 1]).all() and text.hashes[-1, 0] != text.hashes[-1, 2]
    assert np.diff(text.bounds).tolist() == [1, 1, 1, 0, 0]


def test_toxicity_is_learned_from_labels(spark):
    """Made-up texts in which invented words stand for insults."""
    random = np.random.default_rng(2)
    plain = ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(300)]
    rows = []
    for i in range(900):
        words = list(random.choice(plain, 60))
        if i % 3 == 0:
            for at in random.integers(0, 60, 5):
                words[at] = "zorky" + str(random.choice(["ta", "ne", "lu"]))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "you zorkylo " * 30000)], "doc_id long, text string")
    model = fit_toxicity(table, table.where("doc_id < 600").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(table.select("doc_id", "text").unionByName(odd), model).collect()}
    right = [(scores[i] >= 0.5) == (toxic == 1) for i, _, toxic in rows[600:]]
    assert np.mean(right) > 0.97 and all(0 <= s <= 1 for s in scores.values())
    assert scores[-1] < 0.5 and scores[-2] < 0.5 and scores[-3] > 0.5


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    scores = score_toxicity(documents, fit_toxicity(documents, labels)).collect()
    assert [r.score for r in scores] == [0.0, 0.0]


def test_registered_queries_on_odd_tables(spark):
    root = data_dir("odd")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    scored = queries.toxicity_scores(spark, root)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"] and scored.count() == documents.count()
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic is not null").dropDuplicates(["doc_id"])
    clean = scored.where("held_out").join(labels.where("toxic = 0"), "doc_id").agg(F.avg("predicted")).first()[0]
    assert clean < 0.05
    codes = queries.compressed_embeddings(spark, root)
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert codes.where("length(code) != 32 or label_error < error").count() == 0
    assert queries.whitened_embeddings(spark, root).count() == 16 * codes.count()
