"""Cohort jobs: the patient feature table and the steps it is made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import features as feat
from cohortlens.operators import ordering
from cohortlens.plans.common import load
from cohortlens.sources.tables import read_table, require_columns


def patient_features(spark: SparkSession, root: str, as_of: str = feat.DEFAULT_AS_OF) -> DataFrame:
    """One labelled feature row per patient: age, gender, race, latest vitals, mortality."""
    return feat.patient_features(load(spark, root, "patients"), load(spark, root, "observations"), as_of)


def patient_features_from_csv(spark: SparkSession, folder: str, as_of: str = feat.DEFAULT_AS_OF) -> DataFrame:
    """The feature table straight from a folder of CSV exports (``patients.csv``, ``observations.csv``)."""
    patients, observations = (read_table(spark, folder, t, "csv") for t in ("patients", "observations"))
    return feat.patient_features(patients, observations, as_of)


def stored_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table that an earlier job stored at ``path``, its columns bound by name."""
    table = spark.read.parquet(path)
    require_columns(table, "features", feat.FEATURE_COLUMNS)
    return table.select(*feat.FEATURE_COLUMNS)


def mortality_label(spark: SparkSession, root: str) -> DataFrame:
    """Died or not per patient, from the presence of a death date."""
    return feat.mortality_label(load(spark, root, "patients"))


def patient_age(spark: SparkSession, root: str, as_of: str = feat.DEFAULT_AS_OF) -> DataFrame:
    """Age in whole 365-day years at ``as_of`` per patient."""
    return feat.patient_age(load(spark, root, "patients"), as_of)


def vital_readings(spark: SparkSession, root: str) -> DataFrame:
    """The four vital-sign readings out of the measurement log."""
    return feat.vital_readings(load(spark, root, "observations"))


def latest_vitals_long(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable value of each vital per patient, one row per pair."""
    return feat.latest_vitals_long(load(spark, root, "observations"))


def latest_observations_all(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable value of every measurement per patient."""
    return feat.latest_observations(load(spark, root, "observations"))


def vitals_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per observed patient, one numeric column per vital."""
    return feat.vitals_wide(load(spark, root, "observations"))


def patients_with_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Every patient joined with their latest vitals, both key columns kept."""
    return feat.patients_with_vitals(load(spark, root, "patients"), load(spark, root, "observations"))


def train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The shared seeded 80/20 split of the feature rows (``Id``, ``is_test``)."""
    return ordering.train_test_split(patient_features(spark, root), "Id", seed).select("Id", "is_test")


def feature_preview(spark: SparkSession, root: str) -> DataFrame:
    """The five feature rows with the smallest Id."""
    return feat.preview(patient_features(spark, root), "Id", 5)
