"""Data-quality jobs over the raw exports and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import quality as q
from cohortlens.plans.cohort import patient_features
from cohortlens.plans.common import load
from cohortlens.sources.workspace import new_work_dir


def observation_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement name: missing fields, non-numeric values, unknown patients, duplicates."""
    return q.quality_report(load(spark, root, "observations"), load(spark, root, "patients"))


def orphan_observations(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Quarantine observations with a missing or unknown patient into their own table."""
    out_path = out_path or new_work_dir(spark, "orphan-observations")
    q.orphan_observations(load(spark, root, "observations"), load(spark, root, "patients")).write.mode(
        "overwrite"
    ).parquet(out_path)
    return spark.read.parquet(out_path)


def duplicate_observations(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows of the measurement log and how often each occurs."""
    return q.duplicate_rows(load(spark, root, "observations"))


def vital_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Measurement names that equal a vital only after trimming and case-folding."""
    return q.vital_name_variants(load(spark, root, "observations"))


def vital_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Patients having each vital, and having none, as a share of the cohort."""
    return q.vital_coverage(load(spark, root, "observations"), load(spark, root, "patients"))


def mortality_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Cohort size, deaths and death rate by gender and race."""
    return q.mortality_by_group(load(spark, root, "patients"))


def deathdate_audit(spark: SparkSession, root: str) -> DataFrame:
    """How death dates are written, so that missing tokens are not taken for deaths."""
    return q.deathdate_audit(load(spark, root, "patients"))


def latest_vital_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the latest vital values across patients."""
    return q.latest_vital_summary(patient_features(spark, root))


def approx_vital_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of each latest vital across the cohort."""
    return q.approx_quantiles(patient_features(spark, root))


def approx_patients_per_measurement(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct patients per measurement name."""
    return q.approx_patients_per_measurement(load(spark, root, "observations"))
