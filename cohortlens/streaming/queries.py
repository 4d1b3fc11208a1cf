"""Streaming jobs over a folder of tables: each takes ``(spark, root)``.

The table ``<root>/<table>.parquet``, a file or a folder of part files, is
read as a file stream; files added to such a folder later arrive as new
micro-batches.  State, progress and results go under a fresh folder of the
session's checkpoint root unless ``out_root`` names one (pass the same
``out_root`` again to resume a stopped job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import models as ml
from cohortlens.plans.common import load
from cohortlens.sources.workspace import new_work_dir
from cohortlens.streaming import jobs


def latest_vitals_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Latest four vitals per patient, kept current over the streaming measurement log."""
    out_root = out_root or new_work_dir(spark, "latest-vitals-stream")
    return jobs.stream_latest_vitals(spark, root, "observations.parquet", out_root)


def vital_reading_counts_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Daily reading counts per vital over the streaming measurement log."""
    out_root = out_root or new_work_dir(spark, "vital-counts-stream")
    return jobs.stream_vital_reading_counts(spark, root, "observations.parquet", out_root)


def run_metrics_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Running class metrics per stored run over the streaming predictions."""
    out_root = out_root or new_work_dir(spark, "run-metrics-stream")
    return jobs.stream_run_metrics(spark, root, "test_scores.parquet", out_root)


def patient_features_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Feature table upserted from the streaming log and patient table (observations first)."""
    out_root = out_root or new_work_dir(spark, "feature-refresh")
    refresh = jobs.FeatureRefresh(spark, out_root)
    refresh.process_observations(root, "observations.parquet")
    refresh.process_patients(root, "patients.parquet")
    return refresh.table()


def icu_alerts_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Alerts during intensive care, kept current over the streaming measurement log."""
    out_root = out_root or new_work_dir(spark, "icu-alerts")
    return jobs.stream_icu_alerts(spark, root, "observations.parquet", load(spark, root, "encounters"), out_root)
