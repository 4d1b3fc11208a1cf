"""Visits over time: hospital stays, what was known at each admission, hourly vitals, patient history.

A patient under long intensive care may own a large share of visits and
readings, so nothing here orders a patient's whole record in one task: running
values are taken day by day (``ordering.running_max``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import strict_date, strict_timestamp
from cohortlens.functions.missing import is_missing, is_present, null_if_missing
from cohortlens.functions.text import parse_decimal
from cohortlens.operators.features import VITAL_COLUMNS, VITALS, filter_vitals, reading_rank, vital_number
from cohortlens.operators.ordering import running_max, running_totals

HOUR, DAY = 3600, 86_400
STAY_CLASSES = ("inpatient", "icu")
READMISSION_HOURS = 720


def hospital_stays(encounters: DataFrame) -> DataFrame:
    """Inpatient and intensive-care visits of a patient that overlap or touch, joined into stays.

    A visit starts a new stay when it begins after every earlier visit has
    ended.  Visits without an end, or ending before they start, are left out.
    """
    visits = encounters.where(F.col("ENCOUNTERCLASS").isin(*STAY_CLASSES)).select(
        "Id", "PATIENT", "ENCOUNTERCLASS", strict_timestamp(F.col("START"), "START").alias("start"),
        strict_timestamp(F.col("STOP"), "STOP").alias("stop"),
    ).where(F.col("stop") >= F.col("start")).withColumn("day", F.to_date("start"))
    order = [F.col("start"), F.col("stop"), F.col("Id")]
    seen = running_max(visits, ["PATIENT"], "day", order, ["stop"], "before_", inclusive=False)
    opens = F.coalesce(F.col("start") > F.col("before_stop"), F.lit(True)).cast("long")
    numbered = running_totals(seen.withColumn("stay", opens), ["PATIENT"], "day", order, ["stay"])
    stays = numbered.groupBy("PATIENT", "cum_stay").agg(
        F.min("start").alias("stay_start"), F.max("stop").alias("stay_stop"), F.count(F.lit(1)).alias("n_encounters"),
        F.max(F.col("ENCOUNTERCLASS") == "icu").alias("has_icu"),
    )
    start, stop = F.unix_timestamp("stay_start"), F.unix_timestamp("stay_stop")
    following = F.lead(start).over(Window.partitionBy("PATIENT").orderBy("stay_start"))
    return stays.select(
        "PATIENT", "stay_start", "stay_stop", "n_encounters", "has_icu", ((stop - start) / DAY).alias("days"),
        F.coalesce(following - stop <= READMISSION_HOURS * HOUR, F.lit(False)).alias("readmitted_30d"),
    )


def _ranked_vitals(readings: DataFrame, *keep) -> DataFrame:
    """One column per vital with the rank of the reading, null where the row is of another vital."""
    rank = reading_rank(F.col("DATE"), F.col("VALUE"))
    return readings.select(*keep, *[F.when(F.col("DESCRIPTION") == name, rank).alias(alias) for name, alias in VITALS])


def admission_features(encounters: DataFrame, patients: DataFrame, observations: DataFrame) -> DataFrame:
    """One row per visit with what was known before it began, and whether death followed within a year.

    A vital is the patient's latest reading dated before the visit's start;
    readings at the start or later never count, so a forecast built on these
    rows doesn't see the future.
    """
    dated = filter_vitals(observations).where(
        is_present(F.col("PATIENT")) & is_present(F.col("VALUE")) & is_present(F.col("DATE"))
    )
    readings = _ranked_vitals(dated, "PATIENT", F.col("DATE").alias("time"), F.lit(1).alias("kind"))
    visits = encounters.select("PATIENT", F.col("START").alias("time"), F.lit(0).alias("kind"), "Id", "ENCOUNTERCLASS")
    events = visits.unionByName(readings, allowMissingColumns=True).withColumn("day", F.substring("time", 1, 10))
    # Visits sort before readings of the same time, so those don't count for them.
    known = running_max(events, ["PATIENT"], "day", [F.col("time"), F.col("kind")], VITAL_COLUMNS, "latest_")
    people = patients.select(
        F.col("Id").alias("PATIENT"), strict_date(F.col("BIRTHDATE"), "BIRTHDATE").alias("born"),
        strict_date(F.col("DEATHDATE"), "DEATHDATE").alias("died"), null_if_missing(F.col("GENDER")).alias("GENDER"),
        null_if_missing(F.col("RACE")).alias("RACE"), F.lit(True).alias("known"),
    )
    began = F.to_date(strict_timestamp(F.col("time"), "START"))
    to_death = F.datediff("died", began)
    return known.where("kind = 0").join(people, "PATIENT", "left").select(
        "Id", "PATIENT", F.col("time").alias("START"), "ENCOUNTERCLASS",
        F.floor(F.datediff(began, "born") / 365).cast("int").alias("AGE"), "GENDER", "RACE",
        *[vital_number(F.col(f"latest_{v}.raw"), v).alias(v) for v in VITAL_COLUMNS],
        F.when(F.col("known") & (to_death.isNull() | (to_death >= 0)), F.coalesce((to_death <= 365).cast("int"), F.lit(0)))
        .alias("DIED_365"),
    )


def icu_hourly_vitals(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """The four vitals for every hour of each intensive-care visit; a value holds until a newer one comes.

    Readings are first reduced to the latest of each hour, so the running
    value goes over one row an hour, however dense the monitoring.
    """
    icu = encounters.where(F.col("ENCOUNTERCLASS") == "icu").select(
        F.col("Id").alias("encounter_id"), "PATIENT",
        F.unix_timestamp(strict_timestamp(F.col("START"), "START")).alias("start"),
        F.unix_timestamp(strict_timestamp(F.col("STOP"), "STOP")).alias("stop"),
    ).where(F.col("stop") > F.col("start"))
    at = F.unix_timestamp(strict_timestamp(F.col("DATE"), "DATE"))
    dated = filter_vitals(observations).where(is_present(F.col("VALUE")) & is_present(F.col("DATE"))).select(
        F.col("ENCOUNTER").alias("encounter_id"), "DESCRIPTION", "DATE", "VALUE", at.alias("at")
    )
    during = dated.join(icu.drop("PATIENT"), "encounter_id").where(F.col("at").between(F.col("start"), F.col("stop")))
    hour = F.floor((F.col("at") - F.col("start")) / HOUR).cast("int").alias("hour")
    hourly = _ranked_vitals(during, "encounter_id", hour).groupBy("encounter_id", "hour").agg(
        *[F.max(v).alias(v) for v in VITAL_COLUMNS]
    )
    last = F.ceil((F.col("stop") - F.col("start")) / HOUR).cast("int") - 1
    hours = icu.select("encounter_id", "PATIENT", F.explode(F.sequence(F.lit(0), last)).alias("hour"))
    so_far = Window.partitionBy("encounter_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    held = hours.join(hourly, ["encounter_id", "hour"], "left").select(
        "encounter_id", "PATIENT", "hour", *[F.max(v).over(so_far).alias(v) for v in VITAL_COLUMNS]
    )
    return held.select("encounter_id", "PATIENT", "hour", *[vital_number(F.col(f"{v}.raw"), v).alias(v) for v in VITAL_COLUMNS])


#: A systolic value up to this is low; a longer time without any vital sign is a silence.
LOW_SYSTOLIC, SILENCE = 100, 12 * HOUR


def open_icu_visits(encounters: DataFrame) -> DataFrame:
    """Intensive-care visits with ``start`` and ``stop`` in seconds; ``stop`` is null while a visit lasts."""
    return encounters.where(F.col("ENCOUNTERCLASS") == "icu").select(
        F.col("Id").alias("encounter_id"), "PATIENT",
        F.unix_timestamp(strict_timestamp(F.col("START"), "START")).alias("start"),
        F.unix_timestamp(strict_timestamp(F.col("STOP"), "STOP")).alias("stop"),
    ).where("stop is null or stop > start")


def icu_readings(icu: DataFrame, observations: DataFrame) -> DataFrame:
    """The time ``at`` of every vital sign taken during a visit, with the value where it is a systolic pressure.

    A systolic value that is not a number still shows that somebody measured.
    """
    dated = filter_vitals(observations).where(is_present(F.col("VALUE")) & is_present(F.col("DATE"))).select(
        F.col("ENCOUNTER").alias("encounter_id"), F.unix_timestamp(strict_timestamp(F.col("DATE"), "DATE")).alias("at"),
        F.when(F.col("DESCRIPTION") == "Systolic Blood Pressure", parse_decimal(F.col("VALUE"))).alias("systolic"),
    )
    during = (F.col("at") >= F.col("start")) & (F.col("stop").isNull() | (F.col("at") <= F.col("stop")))
    return dated.join(icu.drop("PATIENT"), "encounter_id").where(during).select("encounter_id", "at", "systolic")


def icu_alerts(icu: DataFrame, readings: DataFrame) -> DataFrame:
    """Alerts of each visit: systolic pressure falling low, or no vital sign for more than twelve hours.

    Of several systolic values at one time the greatest counts.  A silence is
    dated twelve hours after the last sign, the start and end of the visit included.
    """
    limits = icu.select("encounter_id", F.explode(F.array("start", "stop")).alias("at")).where("at is not null")
    moments = readings.unionByName(limits, allowMissingColumns=True).groupBy("encounter_id", "at").agg(F.max("systolic").alias("systolic"))
    moments = moments.select(
        "*", F.floor(F.col("at") / DAY).alias("day"), F.col("at").alias("sign"),
        F.when(F.col("systolic").isNotNull(), F.struct("at", "systolic")).alias("pressure"))
    seen = running_max(moments, ["encounter_id"], "day", [F.col("at")], ["sign", "pressure"], "last_", inclusive=False)
    falls = (F.col("systolic") <= LOW_SYSTOLIC) & (F.col("last_pressure").isNull() | (F.col("last_pressure.systolic") > LOW_SYSTOLIC))
    alerts = F.array_compact(F.array(
        F.when(falls, F.struct(F.lit("low pressure").alias("kind"), F.col("at"), F.col("systolic").alias("value"))),
        F.when(F.col("at") - F.col("last_sign") > SILENCE, F.struct(
            F.lit("silence").alias("kind"), (F.col("last_sign") + SILENCE).alias("at"), F.lit(None).cast("double").alias("value"))),
    ))
    return seen.select("encounter_id", F.inline(alerts)).join(icu.select("encounter_id", "PATIENT"), "encounter_id").select(
        "encounter_id", "PATIENT", "kind", F.timestamp_seconds("at").alias("at"), "value")


def patient_history(patients: DataFrame, encounters: DataFrame, conditions: DataFrame, allergies: DataFrame) -> DataFrame:
    """Visits, costs, diagnoses and allergies counted per patient; 0 for patients without any."""
    kind = F.col("ENCOUNTERCLASS")
    visits = encounters.groupBy("PATIENT").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        *[F.count_if(kind == k).alias(f"n_{k}") for k in ("emergency", "inpatient", "icu")],
        F.sum(F.col("TOTAL_CLAIM_COST").cast("double")).alias("claim_cost"), F.max("START").alias("last_start"),
    )
    codes = conditions.groupBy("PATIENT", "CODE").agg(F.max(is_missing(F.col("STOP"))).alias("active"))
    diagnoses = codes.groupBy("PATIENT").agg(F.count("CODE").alias("n_conditions"), F.count_if("active").alias("n_active"))
    reactions = allergies.select("PATIENT", "CODE").distinct().groupBy("PATIENT").agg(F.count("CODE").alias("n_allergies"))
    out = patients.select(F.col("Id").alias("PATIENT"))
    for part in (visits, diagnoses, reactions):
        out = out.join(part, "PATIENT", "left")
    counts = ("n_encounters", "n_emergency", "n_inpatient", "n_icu", "claim_cost", "n_conditions", "n_active", "n_allergies")
    return out.fillna(0, subset=list(counts)).select(
        F.col("PATIENT").alias("Id"), *counts[:5], "last_start", *counts[5:]
    )


#: Days of a bin in which visits and diagnoses meet.
BIN_DAYS = 365


def _active_spans(conditions: DataFrame) -> DataFrame:
    """Spans of days in which a diagnosis is active, with the earliest onset that still lasts; spans don't overlap."""
    start, stop = strict_date(F.col("START"), "START"), strict_date(F.col("STOP"), "STOP")
    rows = conditions.select("PATIENT", "CODE", start.alias("since"), F.coalesce(stop, F.lit("9999-12-31").cast("date")).alias("until"))
    longest = rows.where("until >= since").groupBy("PATIENT", "CODE", "since").agg(F.max("until").alias("until"))
    earlier = Window.partitionBy("PATIENT", "CODE").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    # A row counts from the day after all earlier ones have ended.
    seen = longest.withColumn("covered", F.max("until").over(earlier)).where("covered is null or until > covered")
    return seen.withColumn("start", F.greatest("since", F.date_add("covered", 1)))


def active_conditions_at_visit(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """Every diagnosis active on the day a visit began, with its onset and the days since.

    Visits and diagnoses of a patient meet in bins of a year, so the many visits
    of a long record don't all meet its many diagnoses; a diagnosis without end
    reaches to the last visit of all.
    """
    visits = encounters.select(
        F.col("Id").alias("encounter_id"), "PATIENT", F.to_date(strict_timestamp(F.col("START"), "START")).alias("day"))
    last = visits.agg(F.max("day")).scalar()

    def bin_of(day) -> Column:
        return F.floor(F.unix_date(day) / BIN_DAYS)

    spans = _active_spans(conditions).where(F.col("start") <= last).withColumn(
        "bin", F.explode(F.sequence(bin_of(F.col("start")), bin_of(F.least(F.col("until"), last)))))
    met = visits.withColumn("bin", bin_of(F.col("day"))).join(spans, ["PATIENT", "bin"])
    return met.where(F.col("day").between(F.col("start"), F.col("until"))).select(
        "encounter_id", "PATIENT", "CODE", "since", F.datediff("day", "since").alias("days"))
