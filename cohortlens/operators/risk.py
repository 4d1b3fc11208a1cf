"""Who dies, and when: survival by age and the risk that goes with a diagnosis."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import strict_date, strict_timestamp
from cohortlens.functions.missing import null_if_missing
from cohortlens.operators.features import DEFAULT_AS_OF, mortality_flag
from cohortlens.sources.workspace import staged


def survival_by_age(patients: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier survival per gender at each age with a death.

    The dead are followed to their death and the living to ``as_of``.  Patients
    are counted per gender and age first, so the running values go over about a
    hundred rows a gender.
    """
    died = strict_date(F.col("DEATHDATE"), "DEATHDATE")
    followed = patients.select(
        null_if_missing(F.col("GENDER")).alias("GENDER"), died.isNotNull().alias("dead"),
        F.datediff(F.coalesce(died, F.lit(as_of).cast("date")), strict_date(F.col("BIRTHDATE"), "BIRTHDATE")).alias("days"),
    ).where("days >= 0")
    ages = followed.groupBy("GENDER", F.floor(F.col("days") / 365).cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("dead").alias("deaths")
    )
    older = Window.partitionBy("GENDER").orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    younger = Window.partitionBy("GENDER").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = ages.withColumn("at_risk", F.sum("n").over(older)).where("deaths > 0")
    return at_risk.select(
        "GENDER", "age", "at_risk", "deaths",
        F.product(1 - F.col("deaths") / F.col("at_risk")).over(younger).alias("survival"),
    )


def condition_mortality_risk(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Death rate of the patients with each diagnosis, and relative to all patients without it."""
    people = patients.select(F.col("Id").alias("PATIENT"), mortality_flag(F.col("DEATHDATE")).alias("dead"))
    codes = conditions.select("CODE", "PATIENT").distinct().join(people, "PATIENT", "left").groupBy("CODE").agg(
        F.count("dead").alias("patients"), F.coalesce(F.sum("dead"), F.lit(0)).alias("deaths")
    )
    everyone = people.agg(F.struct(F.count("dead").alias("patients"), F.sum("dead").alias("deaths"))).scalar()
    others = codes.withColumn("all", everyone).select(
        "*", (F.col("all.patients") - F.col("patients")).alias("n"), (F.col("all.deaths") - F.col("deaths")).alias("d")
    )
    rate = F.when(F.col("patients") > 0, F.col("deaths") / F.col("patients"))
    return others.select(
        "CODE", "patients", "deaths", rate.alias("death_rate"),
        F.when(F.col("d") > 0, rate / (F.col("d") / F.col("n"))).alias("relative_risk"),
    )


def followed_patients(patients: DataFrame, encounters: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Patients from their first visit to death or ``as_of``, in days of age: ``PATIENT``, ``born``, ``entry``, ``end``, ``dead``.

    Those without a birth date or a visit, or not followed for a day, are left out.
    """
    first = encounters.groupBy("PATIENT").agg(F.min(strict_timestamp(F.col("START"), "START")).alias("first"))
    born, died = strict_date(F.col("BIRTHDATE"), "BIRTHDATE"), strict_date(F.col("DEATHDATE"), "DEATHDATE")
    people = patients.select(F.col("Id").alias("PATIENT"), born.alias("born"), died.alias("died")).join(first, "PATIENT")
    return people.select(
        "PATIENT", "born", F.datediff(F.to_date("first"), "born").alias("entry"),
        F.datediff(F.coalesce("died", F.lit(as_of).cast("date")), "born").alias("end"), F.col("died").isNotNull().alias("dead"),
    ).where("end > entry")


def _risk_days(rows: DataFrame, start: Column, *by: str) -> DataFrame:
    """Per day of age: ``change`` in the number at risk, who are so from ``start`` to ``end``, and ``deaths``."""
    days = F.array(
        F.struct(start.alias("day"), F.lit(1).alias("change"), F.lit(0).alias("deaths")),
        F.struct((F.col("end") + 1).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("deaths")),
        F.struct(F.col("end").alias("day"), F.lit(0).alias("change"), F.col("dead").cast("int").alias("deaths")),
    )
    return rows.select(*by, F.inline(days)).groupBy(*by, "day").agg(F.sum("change").alias("change"), F.sum("deaths").alias("deaths"))


def _by_day(days: pd.DataFrame, first: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number at risk and deaths on each of ``n`` days from ``first``."""
    at = days["day"].to_numpy() - first
    change = np.bincount(at, weights=days["change"], minlength=n)
    return np.cumsum(change), np.bincount(at, weights=days["deaths"], minlength=n)


def _log_hazard_ratio(at_risk, deaths, exposed, exposed_deaths) -> float | None:
    """The maximum of the partial likelihood of one yes-or-no covariate; None if it isn't finite.

    The slope falls as the coefficient rises, so halving an interval finds its zero.
    """
    told = (deaths > 0) & (exposed > 0) & (exposed < at_risk)
    deaths, exposed, others = deaths[told], exposed[told], at_risk[told] - exposed[told]
    with_it = exposed_deaths[told].sum()
    if not 0 < with_it < deaths.sum():
        return None
    low, high = -60.0, 60.0
    for _ in range(80):
        middle = (low + high) / 2
        expected = (deaths * exposed / (exposed + others * np.exp(-middle))).sum()
        low, high = (middle, high) if with_it > expected else (low, middle)
    return (low + high) / 2


def condition_death_hazard(conditions: DataFrame, patients: DataFrame, encounters: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hazard ratio of death with each diagnosis against patients of the same age without it.

    A proportional-hazards model over age with the diagnosis as its only
    covariate, which turns on at the first onset.  Patients are reduced to
    counts per day of age before any model is fitted, so a fit sees as many
    rows as a long life has days, however many patients there are.  The ratio
    is null where the likelihood has no finite maximum.
    """
    people = staged(followed_patients(patients, encounters, as_of), "followed-patients")
    everyone = _risk_days(people, F.col("entry") + 1).toPandas()  # one row per day of age
    first = int(everyone["day"].min()) if len(everyone) else 0
    n = int(everyone["day"].max()) - first + 1 if len(everyone) else 0
    at_risk, deaths = _by_day(everyone, first, n)
    onset = conditions.groupBy("CODE", "PATIENT").agg(F.min(strict_date(F.col("START"), "START")).alias("onset"))
    having = onset.join(people, "PATIENT").withColumn("since", F.datediff("onset", "born")).where("since <= end")
    counted = having.groupBy("CODE").agg(F.count("*").alias("patients"), F.count_if("dead").alias("deaths"))

    def fitted(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        slope = _log_hazard_ratio(at_risk, deaths, *_by_day(days, first, n))
        return pd.DataFrame({"CODE": [key[0]], "hazard_ratio": [None if slope is None else float(np.exp(slope))]})

    days = _risk_days(having, F.greatest(F.col("entry") + 1, F.col("since")), "CODE")
    ratios = days.groupBy("CODE").applyInPandas(fitted, "CODE string, hazard_ratio double")
    none = F.lit(0).cast("long")
    return conditions.select("CODE").distinct().join(counted, "CODE", "left").join(ratios, "CODE", "left").select(
        "CODE", F.coalesce("patients", none).alias("patients"), F.coalesce("deaths", none).alias("deaths"), "hazard_ratio")


def diagnosis_sequences(conditions: DataFrame, least_share: float = 0.005, least_patients: int = 2) -> DataFrame:
    """Orders of two or more diagnoses that many patients share, others between them allowed.

    Found by prefix-projected pattern growth over each patient's days with a
    diagnosis.  Diagnoses of one day have no order, so patterns that need two on
    the same day are left out.  A patient's distinct diagnoses form one row.
    """
    days = conditions.groupBy("PATIENT", strict_date(F.col("START"), "START").alias("day")).agg(F.sort_array(F.collect_set("CODE")).alias("codes"))
    histories = days.groupBy("PATIENT").agg(F.sort_array(F.collect_list(F.struct("day", "codes"))).alias("days")).select(
        F.col("days.codes").alias("sequence"))
    histories = staged(histories, "histories")
    n = histories.count()
    least = max(least_patients, math.ceil(round(least_share * n, 6)))
    # Half a patient less, so that rounding the share can't raise the bound.
    miner = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(n, 1)), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(histories)
    return found.where((F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1) & (F.col("freq") >= least)).select(
        F.flatten("sequence").alias("codes"), F.col("freq").alias("patients"), (F.col("freq") / F.lit(n)).alias("share"))
