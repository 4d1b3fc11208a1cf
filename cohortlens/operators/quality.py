"""Data-quality views of the measurement log and the patient table.

The log is large and one patient may own a big share of it, so counts are
taken first (by all columns, or by measurement and patient) and the collapsed
rows are joined with the patient table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import DATE_PATTERN, try_date
from cohortlens.functions.missing import MISSING_TOKENS, is_missing, is_present, null_if_missing
from cohortlens.functions.text import is_decimal, trim_ws
from cohortlens.operators.features import VITALS, mortality_flag

OBSERVATION_FIELDS = ("DATE", "PATIENT", "ENCOUNTER", "CATEGORY", "CODE", "DESCRIPTION", "VALUE", "UNITS", "TYPE")


def row_copies(observations: DataFrame, columns=OBSERVATION_FIELDS) -> DataFrame:
    """Distinct rows (all columns equal, nulls equal) with their number of ``copies``."""
    return observations.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rows(observations: DataFrame, columns=OBSERVATION_FIELDS) -> DataFrame:
    """Rows that occur more than once, with how often.

    Rows are first counted by a hash, which takes far less memory than whole
    rows; only those whose hash repeats are then compared exactly.
    """
    hashed = observations.withColumn("_hash", F.xxhash64(*columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    return row_copies(hashed.join(repeated, "_hash", "left_semi"), columns).where(F.col("copies") > 1)


def quality_report(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Per measurement name: rows, missing fields, non-numeric values, unknown patients, duplicates."""
    distinct = row_copies(observations)
    c = F.col("copies")
    value = trim_ws(F.col("VALUE"))
    non_numeric = (F.col("TYPE") == "numeric") & is_present(F.col("VALUE")) & ~is_decimal(value)
    per_patient = distinct.groupBy("DESCRIPTION", "PATIENT").agg(
        F.sum(c).alias("n_rows"),
        F.sum(F.when(is_missing(F.col("DATE")), c).otherwise(0)).alias("missing_date"),
        F.sum(F.when(is_missing(F.col("VALUE")), c).otherwise(0)).alias("missing_value"),
        F.sum(F.when(non_numeric, c).otherwise(0)).alias("non_numeric"),
        F.sum(c - 1).alias("duplicate_rows"),
    )
    known = patients.select(F.col("Id").alias("PATIENT")).distinct().withColumn("known", F.lit(True))
    flagged = per_patient.join(known, "PATIENT", "left")
    return flagged.groupBy("DESCRIPTION").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("missing_date").alias("missing_date"),
        F.sum(F.when(is_missing(F.col("PATIENT")), F.col("n_rows")).otherwise(0)).alias("missing_patient"),
        F.sum("missing_value").alias("missing_value"),
        F.sum("non_numeric").alias("non_numeric"),
        F.sum(F.when(is_present(F.col("PATIENT")) & F.col("known").isNull(), F.col("n_rows")).otherwise(0)).alias("unknown_patient"),
        F.sum("duplicate_rows").alias("duplicate_rows"),
    )


def orphan_observations(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Observation rows that cannot be tied to a known patient, with the reason.

    One anti join straight on the log finds both kinds; adaptive execution
    splits a patient with a large share of the rows.
    """
    known = patients.select(F.col("Id").alias("PATIENT")).where(is_present(F.col("PATIENT")))
    reason = F.when(is_missing(F.col("PATIENT")), "missing patient").otherwise("unknown patient")
    return observations.join(known, "PATIENT", "left_anti").select(*observations.columns, reason.alias("reason"))


def vital_name_variants(observations: DataFrame, vitals=VITALS) -> DataFrame:
    """Names the exact vital filter misses but that equal a vital after trimming and lower-casing."""
    names = [n for n, _ in vitals]
    folded = {n.strip(" \t").lower(): n for n in names}
    key = F.lower(F.regexp_replace(F.col("DESCRIPTION"), r"^[ \t]+|[ \t]+$", ""))
    mapping = F.create_map(*[x for k, v in folded.items() for x in (F.lit(k), F.lit(v))])
    counts = observations.groupBy("DESCRIPTION").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(~F.col("DESCRIPTION").isin(*names)).select(
        "DESCRIPTION", F.element_at(mapping, key).alias("vital"), "n_rows"
    ).where(F.col("vital").isNotNull())


def vital_coverage(observations: DataFrame, patients: DataFrame, vitals=VITALS) -> DataFrame:
    """Patients having each vital (a known patient with a present value), and those with none."""
    names = [n for n, _ in vitals]
    readings = observations.where(
        F.col("DESCRIPTION").isin(*names) & is_present(F.col("PATIENT")) & is_present(F.col("VALUE"))
    )
    per_patient = readings.groupBy("PATIENT").agg(
        *[F.max((F.col("DESCRIPTION") == n).cast("int")).alias(alias) for n, alias in vitals]
    )
    cohort = patients.select(F.col("Id").alias("PATIENT")).distinct()
    joined = cohort.join(per_patient, "PATIENT", "left")
    any_vital = F.greatest(*[F.coalesce(F.col(a), F.lit(0)) for _, a in vitals])
    totals = joined.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.sum(F.coalesce(F.col(a), F.lit(0))).alias(a) for _, a in vitals],
        F.sum(1 - any_vital).alias("_none"),
    )
    rows = F.array(
        *[F.struct(F.lit(n).alias("vital"), F.col(a).cast("long").alias("patients")) for n, a in vitals],
        F.struct(F.lit("none").alias("vital"), F.col("_none").cast("long").alias("patients")),
    )
    return totals.select("_all", F.inline(rows)).select(
        "vital", F.coalesce("patients", F.lit(0)).alias("patients"),
        F.when(F.col("_all") > 0, F.coalesce("patients", F.lit(0)) / F.col("_all")).alias("share"),
    )


def mortality_by_group(patients: DataFrame) -> DataFrame:
    """Cohort size, deaths and death rate per (GENDER, RACE); missing values form a null group."""
    return (
        patients.select(
            null_if_missing(F.col("GENDER")).alias("GENDER"),
            null_if_missing(F.col("RACE")).alias("RACE"),
            mortality_flag(F.col("DEATHDATE")).alias("_dead"),
        )
        .groupBy("GENDER", "RACE")
        .agg(F.count(F.lit(1)).alias("patients"), F.sum("_dead").cast("long").alias("deaths"))
        .withColumn("death_rate", F.col("deaths") / F.col("patients"))
    )


def deathdate_audit(patients: DataFrame) -> DataFrame:
    """How death dates are written: null, missing token, valid date or other text."""
    d = F.col("DEATHDATE")
    is_date = d.rlike(DATE_PATTERN) & try_date(d).isNotNull()
    totals = patients.agg(
        F.count_if(d.isNull()).alias("null"),
        F.count_if(d.isin(*MISSING_TOKENS)).alias("token"),
        F.count_if(d.isNotNull() & ~d.isin(*MISSING_TOKENS) & is_date).alias("date"),
        F.count_if(d.isNotNull() & ~d.isin(*MISSING_TOKENS) & ~F.coalesce(is_date, F.lit(False))).alias("other"),
    )
    rows = F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(f"`{k}`").alias("n_patients"), F.lit(dead).alias("counted_as_dead"))
        for k, dead in (("null", False), ("token", False), ("date", True), ("other", True))
    ])
    return totals.select(F.inline(rows))


def latest_vital_summary(features: DataFrame, columns=tuple(a for _, a in VITALS)) -> DataFrame:
    """Count, mean, population std, min and max of each latest-vital column over non-null values."""
    stats = features.agg(*[
        F.struct(
            F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_pop(c).alias("std"),
            F.min(c).alias("min"), F.max(c).alias("max"),
        ).alias(c)
        for c in columns
    ])
    rows = F.array(*[F.struct(F.lit(c).alias("vital"), F.col(c).alias("s")) for c in columns])
    return stats.select(F.inline(rows)).select("vital", "s.n", "s.mean", "s.std", "s.min", "s.max")


def approx_quantiles(features: DataFrame, columns=tuple(a for _, a in VITALS), qs=(0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (actual values of the column) from mergeable sketches, per column."""
    stats = features.agg(*[F.percentile_approx(c, list(qs), accuracy).alias(c) for c in columns])
    rows = F.array(*[
        F.struct(F.lit(c).alias("vital"), F.lit(float(q)).alias("q"), F.col(c)[i].alias("value"))
        for c in columns for i, q in enumerate(qs)
    ])
    return stats.select(F.inline(rows))


def approx_patients_per_measurement(observations: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct patients per measurement name (HyperLogLog++ sketch)."""
    return observations.groupBy("DESCRIPTION").agg(F.approx_count_distinct("PATIENT", rsd).alias("approx_patients"))
