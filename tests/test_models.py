"""Model checks: the logistic fit against an exact Newton solve, tree models on the planted signal."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import forest
from cohortlens.operators import models as ml


def newton_logistic(x, y, w, iters=50):
    """Minimiser of sum w * logloss + 0.5 |beta|^2 with a free intercept (exact Newton steps)."""
    xa = np.hstack([np.ones((x.shape[0], 1)), x])
    theta = np.zeros(xa.shape[1])
    pen = np.ones(xa.shape[1])
    pen[0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xa @ theta))
        grad = xa.T @ (w * (p - y)) + pen * theta
        hess = xa.T @ (xa * (w * p * (1 - p))[:, None]) + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("store"))


def test_same_rows_give_the_same_forest_in_any_layout(spark):
    rows = [(f"p{i}", i % 90, "F" if i % 2 else "M", "white", 20.0 + i % 17, 120.0, 80.0, 60.0 + i % 40, int(i % 90 + i % 7 > 60)) for i in range(300)]
    schema = "Id string, AGE int, GENDER string, RACE string, bmi double, systolic_bp double, diastolic_bp double, heart_rate double, label int"
    people = spark.createDataFrame(rows, schema)
    scores = []
    for layout in (people.coalesce(1), people.repartition(13, "bmi")):
        model = ml.fit_model(layout, ml.FOREST, num_trees=5)
        scores.append({r["Id"]: r["score"] for r in ml.score(model, people).collect()})
    assert scores[0] == scores[1]


def test_forest_keeps_its_nodes_in_tables_and_splits_large_nodes_in_parts(spark, tmp_path, monkeypatch):
    rows = [(i % 90, "F" if i % 2 else "M", "white", 20.0 + i % 17, 120.0, 80.0, 60.0 + i % 41, int(i % 90 > 50)) for i in range(2000)]
    schema = "AGE int, GENDER string, RACE string, bmi double, systolic_bp double, diastolic_bp double, heart_rate double, label int"
    people = spark.createDataFrame(rows, schema).withColumn("Id", F.lit("same"))
    monkeypatch.setattr(forest, "BLOCK", 700)
    fitted = ml.fit_model(people, ml.FOREST, num_trees=3)
    trees = fitted.stage("classifier")
    assert trees.subtrees.count() > 3 and trees.tops.count() > 3
    assert trees.featureImportances.toArray().sum() == pytest.approx(1.0)
    ml.save_pipeline(spark, fitted, str(tmp_path / "forest"))
    scores = ml.score(ml.load_model(ml.FOREST, str(tmp_path / "forest")), people).collect()
    assert len(scores) == 2000
    assert sum(r["label"] == r["prediction"] for r in scores) > 1980
