"""Evaluation on a small hand-made set with a tie across classes and a score on the threshold."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import evaluation as ev

ROWS = [
    (1, 0.9), (1, 0.8), (1, 0.7), (1, 0.6), (0, 0.6), (0, 0.55), (1, 0.5),
    (0, 0.4), (0, 0.3), (0, 0.2), (0, 0.1), (0, 0.05),
]


@pytest.fixture()
def scored(spark):
    df = spark.createDataFrame([(7, "m", y, s) for y, s in ROWS], "run_id long, model_key string, label int, score double")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def test_counts_and_metrics(scored):
    m = ev.binary_metrics(ev.confusion_counts(scored, ["run_id"], ["model_key"]), ["run_id"], ["model_key"]).first()
    assert m["n"] == 12
    assert m["accuracy"] == pytest.approx(0.75)
    assert m["precision"] == pytest.approx(4 / 6)
    assert m["recall"] == pytest.approx(0.8)


def test_classification_report(scored):
    rep = {r["row_name"]: r for r in ev.classification_report(ev.confusion_counts(scored, ["run_id"]), ["run_id"]).collect()}
    assert rep["0"]["precision"] == pytest.approx(0.833333, abs=1e-6)
    assert rep["0"]["recall"] == pytest.approx(0.714286, abs=1e-6)
    assert rep["1"]["f1"] == pytest.approx(0.727273, abs=1e-6)
    assert rep["macro avg"]["recall"] == pytest.approx(0.757143, abs=1e-6)
    assert rep["weighted avg"]["precision"] == pytest.approx(0.763889, abs=1e-6)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.751748, abs=1e-6)
    assert rep["accuracy"]["support"] == 12 and rep["accuracy"]["precision"] is None


@pytest.mark.parametrize("buckets", [1, 3, 1024])
def test_roc_curve_and_auc(scored, buckets):
    curve = ev.roc_curve(scored, ["run_id"], n_buckets=buckets, min_bucket_rows=1).orderBy("point").collect()
    assert [(r["fp"], r["tp"]) for r in curve] == [(0, 0), (0, 1), (0, 3), (1, 4), (2, 4), (2, 5), (7, 5)]
    full = ev.roc_curve(scored, ["run_id"], drop_intermediate=False, n_buckets=buckets, min_bucket_rows=1).count()
    assert full == 12
    auc = ev.roc_auc(scored, ["run_id"]).first()["auc"]
    assert auc == pytest.approx(0.928571, abs=1e-6)


def test_one_class_gives_null_auc_and_zero_precision(spark):
    df = spark.createDataFrame([(1, 0, 0.2, 0), (1, 0, 0.7, 0)], "run_id long, label int, score double, prediction int")
    assert ev.roc_auc(df, ["run_id"]).first()["auc"] is None
    m = ev.binary_metrics(ev.confusion_counts(df, ["run_id"]), ["run_id"]).first()
    assert m["precision"] == 0.0 and m["recall"] == 0.0 and m["f1"] == 0.0


def test_binned_auc_close_to_exact(scored):
    approx = ev.roc_auc_binned(scored, ["run_id"]).first()["auc_approx"]
    assert approx == pytest.approx(0.928571, abs=0.01)


def test_summary_text(spark):
    df = spark.createDataFrame([("XGBoost", 0.75, 2 / 3, 0.8, 0.727272, None)],
                               "m string, a double, p double, r double, f double, u double")
    text = df.select(ev.summary_text(*[F.col(c) for c in df.columns]).alias("t")).first()["t"]
    assert text == ("Model: XGBoost\nAccuracy:  0.7500\nPrecision: 0.6667\nRecall:    0.8000\n"
                    "F1 Score:  0.7273\nAUC:       nan\n")


def brute_roc(rows, drop_intermediate=True):
    """ROC points by definition: cumulative (fp, tp) at each distinct score, highest first."""
    pts = []
    for s in sorted({s for _, s in rows}, reverse=True):
        pts.append((sum(1 for y, t in rows if t >= s and y == 0), sum(1 for y, t in rows if t >= s and y == 1)))
    def step(a, b):
        return b[0] - a[0], b[1] - a[1]

    if drop_intermediate and len(pts) > 2:
        inner = [i for i in range(1, len(pts) - 1) if step(pts[i - 1], pts[i]) != step(pts[i], pts[i + 1])]
        pts = [pts[i] for i in [0, *inner, len(pts) - 1]]
    return [(0, 0), *pts]


def brute_auc(rows):
    """Share of (positive, negative) pairs ranked right, ties counting one half."""
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 7, 1024])
def test_roc_and_auc_match_brute_force_on_tied_groups(spark, buckets):
    rng = np.random.default_rng(5)
    groups = {}
    for g, n in enumerate([1, 2, 40, 300]):
        labels = rng.integers(0, 2, n)
        # Scores rounded to two decimals so that many rows tie, within and across classes.
        scores = np.round(np.clip(rng.normal(0.35 + 0.3 * labels, 0.2), 0, 1), 2)
        groups[g] = [(int(y), float(s)) for y, s in zip(labels, scores)]
    df = spark.createDataFrame([(g, y, s) for g, rows in groups.items() for y, s in rows], "g int, label int, score double")
    curve = ev.roc_curve(df, ["g"], n_buckets=buckets, min_bucket_rows=1).collect()
    full = ev.roc_curve(df, ["g"], drop_intermediate=False, n_buckets=buckets, min_bucket_rows=1).collect()
    auc = {r["g"]: r["auc"] for r in ev.roc_auc(df, ["g"]).collect()}
    for g, rows in groups.items():
        got = [(r["fp"], r["tp"]) for r in sorted((r for r in curve if r["g"] == g), key=lambda r: r["point"])]
        assert got == brute_roc(rows), g
        assert len([r for r in full if r["g"] == g]) == len({s for _, s in rows}) + 1
        if {y for y, _ in rows} == {0, 1}:
            assert auc[g] == pytest.approx(brute_auc(rows), abs=1e-12)
        else:
            assert auc[g] is None


def test_auc_matches_mllib_evaluator_without_binning(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import array_to_vector

    rng = np.random.default_rng(11)
    labels = rng.integers(0, 2, 500)
    scores = np.round(rng.random(500) * 0.5 + 0.4 * labels, 3)
    df = spark.createDataFrame([(0, int(y), float(s)) for y, s in zip(labels, scores)], "g int, label int, score double")
    ours = ev.roc_auc(df, ["g"]).first()["auc"]
    raw = df.select(F.col("label").cast("double").alias("label"),
                    array_to_vector(F.array(-F.col("score"), F.col("score"))).alias("raw"))
    mllib = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0).evaluate(raw)
    assert ours == pytest.approx(mllib, abs=1e-12)


def test_score_buckets_spread_crowded_scores(spark):
    # Distinct scores all within a width of 1e-4, the case where equal-width buckets put everything in one bucket.
    df = spark.range(20000).select((F.lit(0.3) + F.col("id") * 5e-9).alias("score"))
    sizes = [r["count"] for r in ev.score_buckets(df, "score", 16, min_rows=1).groupBy("_b").count().collect()]
    assert sum(sizes) == 20000
    assert len(sizes) >= 12 and max(sizes) <= 3 * 20000 / 16
    ordered = ev.score_buckets(df, "score", 16, min_rows=1).groupBy("_b").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    spans = sorted((r["_b"], r["lo"], r["hi"]) for r in ordered.collect())
    assert all(prev[1] > nxt[2] for prev, nxt in zip(spans, spans[1:]))


def test_binned_auc_holds_for_crowded_scores_and_large_ties(spark):
    # Run 1: perfect order within a sliver of the range. Run 2: one tie above all of class 1. Run 3: random.
    crowded = [(1, int(i >= 1500), 0.5 + i * 1e-9) for i in range(3000)]
    tie = [(2, 0, 0.9)] * 3000 + [(2, 1, 0.9 - i * 1e-6) for i in range(1, 4)]
    mixed = [(3, (i * 7919) % 3 // 2, ((i * 104729) % 3001) / 3001) for i in range(3000)]
    df = spark.createDataFrame(crowded + tie + mixed, "run_id long, label int, score double")
    both = ev.roc_auc_binned(df, ["run_id"]).join(ev.roc_auc(df, ["run_id"]), "run_id").collect()
    assert len(both) == 3 and all(abs(r["auc_approx"] - r["auc"]) < 0.01 for r in both), both
