"""Jobs over stored model runs: the hold-out predictions kept in ``test_scores``.

Rows with a null label, prediction or score are left out; every other row
counts, duplicates included.  Results are per ``run_id``; ``model_key`` is
the run's folder name in the artifact store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.missing import null_if_missing
from cohortlens.operators import evaluation as ev
from cohortlens.plans.common import load
from cohortlens.sources.store import publish_tables, publish_texts
from cohortlens.sources.workspace import new_work_dir, staged

BY = ["run_id"]
CARRY = ["model_key"]


def scored(spark: SparkSession, root: str) -> DataFrame:
    return ev.scored_rows(load(spark, root, "test_scores"))


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_counts(scored(spark, root), BY, CARRY)


def run_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Four confusion cells (actual x predicted) per run, zeros kept."""
    return ev.confusion_matrix_long(_counts(spark, root), BY, CARRY)


def run_binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 for class 1 per run."""
    return ev.binary_metrics(_counts(spark, root), BY, CARRY)


def run_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class rows plus accuracy, macro and weighted averages per run."""
    return ev.classification_report(_counts(spark, root), BY)


def run_confusion_grid(spark: SparkSession, root: str) -> DataFrame:
    """The Alive/Dead grid behind the confusion chart, per run."""
    return ev.confusion_grid(_counts(spark, root), BY)


def run_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC points per run, ties as one point, collinear points dropped."""
    return ev.roc_curve(scored(spark, root), BY)


def run_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid AUC per run; null when the run lacks a class."""
    return ev.roc_auc(scored(spark, root), BY, CARRY)


def run_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """Approximate AUC per run from at most 1,000 score bins."""
    return ev.roc_auc_binned(scored(spark, root), BY)


def run_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean negative log-likelihood of the stored scores per run."""
    return ev.log_loss(scored(spark, root), BY)


def run_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted risk against the observed death rate in ten score bands per run."""
    return ev.calibration(scored(spark, root), BY)


def run_metrics_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Whether each run serves all genders and races equally well."""
    groups = load(spark, root, "patients").select(
        F.col("Id").alias("patient_id"), *[null_if_missing(F.col(c)).alias(c) for c in ("GENDER", "RACE")])
    return ev.metrics_by_group(scored(spark, root).join(groups, "patient_id", "left"), BY, ("GENDER", "RACE"))


def run_metric_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95 % confidence intervals of every run's accuracy, precision, recall, F1 and AUC."""
    return ev.metric_intervals(scored(spark, root), BY, CARRY)


def run_roc_series(spark: SparkSession, root: str) -> DataFrame:
    """ROC chart points per run, labelled with the AUC, plus the chance diagonal."""
    rows = scored(spark, root)
    return ev.roc_series(ev.roc_curve(rows, BY), ev.roc_auc(rows, BY), BY)


def _summaries(rows: DataFrame, auc: DataFrame) -> DataFrame:
    metrics = ev.binary_metrics(ev.confusion_counts(rows, BY, CARRY), BY, CARRY)
    return metrics.join(auc, BY).select(
        *BY, *CARRY,
        ev.summary_text(F.col("model_key"), F.col("accuracy"), F.col("precision"), F.col("recall"),
                        F.col("f1"), F.col("auc")).alias("summary"),
    )


def run_metrics_summary_text(spark: SparkSession, root: str) -> DataFrame:
    """The six-line stored summary text of each run."""
    rows = scored(spark, root)
    return _summaries(rows, ev.roc_auc(rows, BY)).select(*BY, "summary")


def publish_run_summaries(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write each model's latest run summary, confusion grid and ROC series to the store.

    Per ``model_key`` the run with the greatest ``run_id`` wins.  Files go to
    ``<store_root>/ml_outputs/<model_key>/``: ``metrics_summary.txt`` (text),
    ``confusion_grid`` and ``roc_series`` (Parquet), each replacing the last.
    Returns one row per model with the summary path (relative to the store)
    and text.
    """
    store_root = store_root or new_work_dir(spark, "artifact-store")
    rows = scored(spark, root)
    latest = rows.groupBy("model_key").agg(F.max("run_id").alias("run_id"))
    rows = staged(rows.join(latest, ["model_key", "run_id"], "left_semi"), "latest-runs")

    path = F.concat(F.lit("ml_outputs/"), F.col("model_key"), F.lit("/metrics_summary.txt"))
    areas = staged(ev.roc_auc(rows, BY, CARRY), "areas")
    auc = areas.select(*BY, "auc")
    summaries = staged(_summaries(rows, auc).select("model_key", path.alias("path"), "summary"), "summaries")
    keys = [r["model_key"] for r in summaries.select("model_key").collect()]  # names of folders only
    grid = ev.confusion_grid(ev.confusion_counts(rows, BY, CARRY), [*BY, *CARRY])
    publish_tables(grid, "model_key", keys, store_root, "confusion_grid")
    series = ev.roc_series(ev.roc_curve(rows, BY), auc, BY).join(areas.select(*BY, *CARRY), BY)
    publish_tables(series, "model_key", keys, store_root, "roc_series")
    publish_texts(summaries, "model_key", keys, "summary", store_root, "metrics_summary.txt")
    return summaries
