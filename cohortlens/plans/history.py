"""Jobs over visits, diagnoses and survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import evaluation as ev
from cohortlens.operators import models as ml
from cohortlens.operators import matching, risk, visits
from cohortlens.plans.common import load
from cohortlens.plans.modeling import cohort_features
from cohortlens.sources.workspace import new_work_dir, staged

#: Visits before the first date train the forecast; those from the second to before the third test it.
#: The year between lets every training outcome be known before the first test visit.
TRAIN_BEFORE, TEST_FROM, TEST_BEFORE = "2020-01-01", "2021-01-01", "2024-01-01"


def hospital_stays(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping inpatient and intensive-care visits as continuous stays, with readmission."""
    return visits.hospital_stays(load(spark, root, "encounters"))


def admission_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit with what was known when it began, and death within a year."""
    return visits.admission_features(*(load(spark, root, t) for t in ("encounters", "patients", "observations")))


def icu_hourly_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly series of the four vitals during each intensive-care visit."""
    return visits.icu_hourly_vitals(load(spark, root, "encounters"), load(spark, root, "observations"))


def patient_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Counts of visits, diagnoses and allergies per patient, as further model features."""
    return visits.patient_history(*(load(spark, root, t) for t in ("patients", "encounters", "conditions", "allergies")))


def survival_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Survival curve by age for each gender."""
    return risk.survival_by_age(load(spark, root, "patients"))


def condition_mortality_risk(spark: SparkSession, root: str) -> DataFrame:
    """How much more often patients with a diagnosis die than those without it."""
    return risk.condition_mortality_risk(load(spark, root, "conditions"), load(spark, root, "patients"))


def condition_death_hazard(spark: SparkSession, root: str) -> DataFrame:
    """How much each diagnosis raises the risk of death, comparing patients of the same age."""
    return risk.condition_death_hazard(*(load(spark, root, t) for t in ("conditions", "patients", "encounters")))


def diagnosis_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Orders in which diagnoses commonly follow each other."""
    return risk.diagnosis_sequences(load(spark, root, "conditions"))


def active_conditions_at_visit(spark: SparkSession, root: str) -> DataFrame:
    """Diagnoses that were active when each visit began, and for how long already."""
    return visits.active_conditions_at_visit(load(spark, root, "encounters"), load(spark, root, "conditions"))


def matched_diagnosis_groups(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """Patients with a diagnosis (by default the commonest) paired with similar patients without it."""
    conditions = load(spark, root, "conditions")
    code = code or matching.commonest_diagnosis(conditions, load(spark, root, "patients"))
    return matching.matched_groups(cohort_features(spark, root), conditions, code)


def admission_mortality_forecast(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Forecast death within a year of a visit: train on earlier visits, test on later ones.

    Writes the scored test visits to ``out_path`` and returns one row of metrics.
    """
    out_path = out_path or new_work_dir(spark, "scored-visits")
    rows = staged(admission_features(spark, root).where("DIED_365 is not null"), "admissions").withColumnRenamed(
        "DIED_365", "label")
    train = rows.where(F.col("START") < TRAIN_BEFORE)
    test = rows.where((F.col("START") >= TEST_FROM) & (F.col("START") < TEST_BEFORE))
    fitted = ml.fit_model(train, ml.LOGISTIC)
    ml.score(fitted, test, keep=("Id", "PATIENT", "START", "label")).withColumn("model", F.lit(ml.LOGISTIC.name)).write.mode(
        "overwrite").parquet(out_path)
    scored = spark.read.parquet(out_path)
    counts = ev.confusion_counts(scored, ["model"])
    return counts.join(ev.binary_metrics(counts, ["model"]).drop("n"), "model").join(ev.roc_auc(scored, ["model"]), "model").select(
        "model", F.lit(train.count()).cast("long").alias("n_train"), F.col("n").alias("n_test"),
        (F.col("tp") + F.col("fn")).alias("deaths_test"), "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1", "auc",
    )
