"""Patient feature table: label, age, demographics and latest vital signs.

The measurement log is entity-attribute-value: one row per reading.  The
latest reading of each vital per patient is found with one ``groupBy`` on the
patient and one conditional ``max_by`` per vital, so the log is shuffled once
(with a partial aggregate before the shuffle, which also absorbs a patient who
owns a large share of the log) and the wide result is already partitioned by
patient for the join with the patient table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import age_in_years, strict_date
from cohortlens.functions.missing import is_missing, is_present, null_if_missing
from cohortlens.functions.text import is_decimal, trim_ws
from cohortlens.sources.tables import require_columns

# The four vital signs used as features: measurement name as written in the
# log, and the feature column it becomes.
VITALS = (
    ("Body mass index (BMI) [Ratio]", "bmi"),
    ("Systolic Blood Pressure", "systolic_bp"),
    ("Diastolic Blood Pressure", "diastolic_bp"),
    ("Heart rate", "heart_rate"),
)
VITAL_COLUMNS = tuple(alias for _, alias in VITALS)
DEFAULT_AS_OF = "2025-01-01"

PATIENT_COLUMNS = ("Id", "BIRTHDATE", "DEATHDATE", "GENDER", "RACE")
OBSERVATION_COLUMNS = ("PATIENT", "DESCRIPTION", "DATE", "VALUE")
FEATURE_COLUMNS = ("Id", "AGE", "GENDER", "RACE", *VITAL_COLUMNS, "MORTALITY")


def mortality_flag(deathdate: Column) -> Column:
    """1 when a death date is present (any text but a missing token), else 0."""
    return is_present(deathdate).cast("int")


def reading_rank(date: Column, value: Column) -> Column:
    """Order of readings within one patient and measurement; the greatest wins.

    A missing date ranks above every date (an undated reading is taken as the
    newest); dates compare as text; at equal dates a number beats text and a
    greater number beats a smaller one; the trimmed text breaks what is left.
    """
    trimmed = trim_ws(value)
    return F.struct(
        is_missing(date).alias("undated"),
        null_if_missing(date).alias("date"),
        F.when(is_decimal(trimmed), trimmed.cast("double")).alias("number"),
        trimmed.alias("text"),
        value.alias("raw"),
    )


def filter_vitals(observations: DataFrame, vitals=VITALS) -> DataFrame:
    """Readings whose name equals a vital exactly (case and spaces count)."""
    names = [name for name, _ in vitals]
    return observations.where(F.col("DESCRIPTION").isin(*names))


def vital_readings(observations: DataFrame, vitals=VITALS) -> DataFrame:
    """The vital-sign rows of the log, unchanged, duplicates kept."""
    return filter_vitals(observations, vitals).select("DATE", "PATIENT", "DESCRIPTION", "VALUE")


def usable_readings(observations: DataFrame) -> DataFrame:
    """Readings with a patient and a value (missing tokens count as missing)."""
    return observations.where(is_present(F.col("PATIENT")) & is_present(F.col("VALUE")))


def latest_vitals_long(observations: DataFrame, vitals=VITALS) -> DataFrame:
    """Latest usable reading per patient and vital, one row per pair."""
    readings = usable_readings(filter_vitals(observations, vitals))
    winner = F.max_by(F.struct("DATE", "VALUE"), reading_rank(F.col("DATE"), F.col("VALUE")))
    return (
        readings.groupBy("PATIENT", "DESCRIPTION")
        .agg(winner.alias("w"))
        .select("PATIENT", "DESCRIPTION", null_if_missing(F.col("w.DATE")).alias("DATE"), F.col("w.VALUE").alias("VALUE"))
    )


def latest_observations(observations: DataFrame) -> DataFrame:
    """Latest usable reading of every measurement per patient, with the pair's reading count.

    The general form of the latest-vitals step: any measurement name, as
    stored.  DATE and VALUE are the winner's, as stored.
    """
    readings = usable_readings(observations)
    winner = F.max_by(F.struct("DATE", "VALUE"), reading_rank(F.col("DATE"), F.col("VALUE")))
    return readings.groupBy("PATIENT", "DESCRIPTION").agg(
        winner.alias("w"), F.count(F.lit(1)).alias("n_readings")
    ).select("PATIENT", "DESCRIPTION", F.col("w.DATE").alias("DATE"), F.col("w.VALUE").alias("VALUE"), "n_readings")


def vital_number(value: Column, name: str) -> Column:
    """A winning vital value as a double; text that is not a number fails the job."""
    trimmed = trim_ws(value)
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        is_decimal(trimmed), trimmed.cast("double")
    ).otherwise(F.raise_error(F.concat(F.lit(f"non-numeric latest {name} value: "), value)).cast("double"))


def vitals_wide(observations: DataFrame, vitals=VITALS) -> DataFrame:
    """One row per observed patient, one double column per vital (latest value).

    Every vital column exists even when the log has no reading of it.
    """
    require_columns(observations, "observations", OBSERVATION_COLUMNS)
    readings = usable_readings(filter_vitals(observations, vitals))
    rank = reading_rank(F.col("DATE"), F.col("VALUE"))
    latest = [
        F.max_by(F.col("VALUE"), F.when(F.col("DESCRIPTION") == F.lit(name), rank)).alias(alias)
        for name, alias in vitals
    ]
    wide = readings.groupBy("PATIENT").agg(*latest)
    return wide.select("PATIENT", *[vital_number(F.col(alias), alias).alias(alias) for _, alias in vitals])


def clean_patients(patients: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patient rows with label, parsed birth date and age; tokens become null."""
    require_columns(patients, "patients", PATIENT_COLUMNS)
    birth = strict_date(F.col("BIRTHDATE"), "BIRTHDATE")
    return patients.select(
        F.col("Id").cast("string").alias("Id"),
        birth.alias("BIRTHDATE"),
        age_in_years(birth, as_of).alias("AGE"),
        null_if_missing(F.col("GENDER")).alias("GENDER"),
        null_if_missing(F.col("RACE")).alias("RACE"),
        mortality_flag(F.col("DEATHDATE")).alias("MORTALITY"),
    )


def join_vitals(patients: DataFrame, wide: DataFrame) -> DataFrame:
    """Every patient with their latest vitals; both key columns are kept.

    No broadcast hint: both sides grow with the cohort, so the planner keeps
    a shuffle join that reuses the patient partitioning of ``wide``.
    """
    return patients.join(wide, patients["Id"] == wide["PATIENT"], "left")


def patient_features(patients: DataFrame, observations: DataFrame, as_of=DEFAULT_AS_OF, vitals=VITALS) -> DataFrame:
    """One labelled feature row per patient: AGE, GENDER, RACE, vitals, MORTALITY."""
    require_columns(observations, "observations", OBSERVATION_COLUMNS)
    people = clean_patients(patients, as_of)
    wide = vitals_wide(observations.select(*[F.col(c).cast("string").alias(c) for c in OBSERVATION_COLUMNS]), vitals)
    joined = join_vitals(people, wide)
    return joined.select(
        people["Id"], "AGE", "GENDER", "RACE", *[wide[alias] for _, alias in vitals], "MORTALITY"
    )


def mortality_label(patients: DataFrame) -> DataFrame:
    """Binary outcome per patient: 1 when the death date is present."""
    require_columns(patients, "patients", ("Id", "DEATHDATE"))
    return patients.select("Id", mortality_flag(F.col("DEATHDATE")).alias("MORTALITY"))


def patient_age(patients: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Birth date and age in whole 365-day years at ``as_of`` per patient."""
    require_columns(patients, "patients", ("Id", "BIRTHDATE"))
    birth = strict_date(F.col("BIRTHDATE"), "BIRTHDATE")
    return patients.select("Id", birth.alias("BIRTHDATE"), age_in_years(birth, as_of).alias("AGE"))


def patients_with_vitals(patients: DataFrame, observations: DataFrame, vitals=VITALS) -> DataFrame:
    """Left outer join of every patient with their latest vitals (both keys kept)."""
    wide = vitals_wide(observations, vitals)
    people = patients.select("Id")
    return join_vitals(people, wide).select(people["Id"], "PATIENT", *[alias for _, alias in vitals])


def preview(df: DataFrame, key: str = "Id", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key: a quick look that does not depend on file order."""
    return df.orderBy(F.col(key).asc()).limit(n)
