"""Mortality classifiers as Spark ML pipelines and the workflow that trains, scores and publishes them.

Three model kinds, with the sizes of the original study as defaults:

* ``logistic_regression``: class-weighted (balanced) logistic regression with
  a ridge penalty ``0.5 |beta|^2`` on the summed weighted log-loss and a free
  intercept, at most 1,000 iterations.  MLlib averages the loss over the
  weights and penalises standardised coefficients by default, so the penalty
  is set to ``1 / sum(weights)`` on unstandardised coefficients, which gives
  the same minimiser.
* ``random_forest``: 200 class-weighted trees of unlimited depth,
  ``floor(sqrt(d))`` features tried per split.  MLlib keeps all nodes of a
  forest in the driver, so these trees come from ``operators.forest``.
* ``xgboost``: 300 unweighted boosted trees of depth 4, learning rate 0.05,
  0.8 row and column sampling, log-loss.  It is MLlib's gradient-boosted
  trees (first-order steps, per-node column sampling), the closest built-in
  counterpart of the second-order booster the name refers to.

Every model is a ``Pipeline`` of the preparation stage, the class-weight
stage where used, and the classifier, fitted on training rows only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.forest import FullDepthForest
from cohortlens.operators.preparation import (
    NUMERIC_FEATURES, BalancedClassWeights, ClassWeightModel, FeaturePreparation, class_counts,
)

STAGE_NAMES = ("preprocessor", "class_weights", "classifier")
DEFAULT_BINS = 64
#: Partitions of the training rows: one for so many rows, and at least so many.
ROWS_PER_PARTITION, LEAST_PARTITIONS = 500_000, 8


@dataclass(frozen=True)
class ModelSpec:
    """One kind of mortality model: folder key, display name and whether rows are class-weighted."""

    key: str
    name: str
    weighted: bool


LOGISTIC = ModelSpec("logistic_regression", "Logistic Regression", True)
FOREST = ModelSpec("random_forest", "Random Forest", True)
BOOSTED = ModelSpec("xgboost", "XGBoost", False)
MODELS = {m.key: m for m in (LOGISTIC, FOREST, BOOSTED)}


def make_classifier(spec: ModelSpec, n_slots: int, weight_sum: float, *, num_trees: int | None = None,
                    max_iter: int | None = None, seed: int = 42):
    """The classifier of a model kind, reading ``features``, ``label`` and ``weight``."""
    common = dict(featuresCol="features", labelCol="label")
    if spec.key == LOGISTIC.key:
        return LogisticRegression(
            **common, weightCol="weight", family="binomial", maxIter=max_iter or 1000,
            regParam=1.0 / weight_sum, elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-12,
        )
    if spec.key == FOREST.key:
        return FullDepthForest(numTrees=num_trees or 200, tries=max(1, math.isqrt(n_slots)), seed=seed)
    if spec.key == BOOSTED.key:
        return GBTClassifier(
            **common, maxIter=max_iter or 300, stepSize=0.05, maxDepth=4, subsamplingRate=0.8,
            featureSubsetStrategy="0.8", lossType="logistic", maxBins=DEFAULT_BINS, seed=seed,
            checkpointInterval=10,
        )
    raise ValueError(f"unknown model kind {spec.key!r}")


@dataclass
class FittedModel:
    spec: ModelSpec
    pipeline: PipelineModel

    def stage(self, name: str):
        """A fitted stage by name: ``preprocessor``, ``class_weights`` or ``classifier``."""
        return self.pipeline.stages[STAGE_NAMES.index(name)]


def spread(train: DataFrame, rows: int) -> DataFrame:
    """Training rows in partitions and an order that depend on the rows alone.

    Learners draw samples by partition, so the same rows give the same model
    on any number of cores and from any file layout.
    """
    partitions = max(LEAST_PARTITIONS, math.ceil(rows / ROWS_PER_PARTITION))
    return train.repartition(partitions, *train.columns).sortWithinPartitions(*train.columns)


def fit_model(train: DataFrame, spec: ModelSpec, numeric: Sequence[str] = NUMERIC_FEATURES, **sizes) -> FittedModel:
    """Fit preparation, class weights and classifier, in order, on the training rows."""
    counts = class_counts(train, "label")
    train = spread(train, sum(counts.values()))
    prep_model = FeaturePreparation(numericCols=list(numeric)).fit(train)
    n_slots = prep_model.n_slots()
    weights_est = BalancedClassWeights()
    if spec.weighted:
        weights_model = weights_est.fit(train)
        weight_sum = weights_model.weight_sum(counts)
    else:
        weight_sum = float(sum(counts.values()))
    classifier = make_classifier(spec, n_slots, weight_sum, **sizes)
    stages = [prep_model, weights_model if spec.weighted else _unit_weights(), classifier]
    pipeline = Pipeline(stages=stages).fit(train)
    return FittedModel(spec, pipeline)


def _unit_weights() -> ClassWeightModel:
    """Weight 1.0 for every row, for models trained unweighted."""
    return ClassWeightModel(labels=[], weights=[])


def score(model: FittedModel, rows: DataFrame, keep=("Id", "label")) -> DataFrame:
    """Probability of class 1 and the class (1 exactly when the score is above 0.5)."""
    out = model.pipeline.transform(rows)
    p1 = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, p1.alias("score"), (p1 > 0.5).cast("int").alias("prediction"))


def importances(spark: SparkSession, model: FittedModel) -> DataFrame:
    """``rank``, ``feature`` and ``importance`` by importance descending, ties by slot descending."""
    values = model.stage("classifier").featureImportances.toArray().tolist()
    order = sorted(range(len(values)), key=lambda i: (-values[i], -i))
    ranked = spark.createDataFrame([(i, r + 1, float(values[i])) for r, i in enumerate(order)], "slot int, rank int, importance double")
    return ranked.join(model.stage("preprocessor").slots(spark), "slot").select("rank", "feature", "importance")


def coefficients(spark: SparkSession, model: FittedModel) -> DataFrame:
    """``slot``, ``feature`` and ``coefficient`` of a logistic model, with slot -1 for the intercept."""
    lr = model.stage("classifier")
    values = spark.createDataFrame(list(enumerate(lr.coefficients.toArray().tolist())), "slot int, coefficient double")
    intercept = spark.createDataFrame([(-1, "intercept", float(lr.intercept))], "slot int, feature string, coefficient double")
    named = values.join(model.stage("preprocessor").slots(spark), "slot").select("slot", "feature", "coefficient")
    return intercept.unionByName(named)


def save_pipeline(spark: SparkSession, model: FittedModel, path: str) -> None:
    """Persist the fitted stages with their names next to them."""
    model.pipeline.write().overwrite().save(path)
    spark.createDataFrame(list(enumerate(STAGE_NAMES)), "stage int, name string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/stage_names")


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def load_model(spec: ModelSpec, path: str) -> FittedModel:
    """A model saved by ``save_pipeline``, ready to score."""
    return FittedModel(spec, load_pipeline(path))
