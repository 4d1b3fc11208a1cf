"""Stays, hourly vitals, survival, references and group metrics on small tables with known answers."""

import pytest

from cohortlens.operators import evaluation as ev
from cohortlens.operators import quality, risk, visits
from cohortlens.plans import exports
from cohortlens.sources.exports import reference_check


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_a_short_visit_inside_a_long_one_does_not_end_the_stay(spark):
    enc = spark.createDataFrame([
        ("a", "p", "inpatient", "2020-01-01T00:00:00Z", "2020-01-10T00:00:00Z"),
        ("b", "p", "icu", "2020-01-02T00:00:00Z", "2020-01-03T00:00:00Z"),
        ("c", "p", "inpatient", "2020-01-10T00:00:00Z", "2020-01-11T12:00:00Z"),  # touches the first
        ("d", "p", "inpatient", "2020-02-10T12:00:00Z", "2020-02-10T12:00:00Z"),  # exactly 720 hours later
        ("e", "p", "inpatient", "2020-06-01T00:00:00Z", None),
        ("f", "p", "wellness", "2020-01-20T00:00:00Z", "2020-01-21T00:00:00Z"),
    ], "Id string, PATIENT string, ENCOUNTERCLASS string, START string, STOP string")
    got = rows(visits.hospital_stays(enc).select("n_encounters", "has_icu", "days", "readmitted_30d"), "days")
    assert got == [(1, False, 0.0, False), (3, True, 10.5, True)]


def test_hourly_vitals_hold_until_a_newer_value(spark):
    enc = spark.createDataFrame([
        ("a", "p", "icu", "2020-01-01T00:30:00Z", "2020-01-01T03:30:00Z"),
        ("b", "p", "icu", "2020-01-02T00:00:00Z", "2020-01-02T00:00:01Z"),
    ], "Id string, PATIENT string, ENCOUNTERCLASS string, START string, STOP string")
    obs = spark.createDataFrame([
        ("a", "Heart rate", "2020-01-01T00:29:59Z", "50"),  # before the visit
        ("a", "Heart rate", "2020-01-01T01:30:00Z", "70"),
        ("a", "Heart rate", "2020-01-01T01:30:00Z", "9"),
        ("a", "Heart rate", "2020-01-01T03:30:00Z", "99"),  # at the end: after the last full hour
        ("a", " Heart rate", "2020-01-01T00:40:00Z", "1"),
    ], "ENCOUNTER string, DESCRIPTION string, DATE string, VALUE string")
    got = rows(visits.icu_hourly_vitals(enc, obs).select("encounter_id", "hour", "heart_rate", "bmi"), "encounter_id", "hour")
    assert got == [("a", 0, None, None), ("a", 1, 70.0, None), ("a", 2, 70.0, None), ("b", 0, None, None)]


def test_survival_counts_the_living_up_to_the_fixed_date(spark):
    people = spark.createDataFrame([
        ("F", "2000-01-01", "2010-06-01"), ("F", "2000-01-01", "NA"), ("F", "2020-01-01", None),
        ("F", "2000-01-01", "2015-06-01"), ("F", None, "2010-06-01"), ("F", "2030-01-01", None), ("", "2000-01-01", "2000-01-02"),
    ], "GENDER string, BIRTHDATE string, DEATHDATE string")
    got = rows(risk.survival_by_age(people), "GENDER", "age")
    assert [r[:4] for r in got] == [(None, 0, 1, 1), ("F", 10, 3, 1), ("F", 15, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([0.0, 2 / 3, 1 / 3])


def test_references_count_rows_and_keys(spark):
    table = spark.createDataFrame([("a",), ("a",), ("x",), ("x",), ("y",), ("NA",), (None,), (" a",)], "PATIENT string")
    target = spark.createDataFrame([("a",), ("a",), ("b",)], "Id string")
    assert rows(reference_check("t", table, "PATIENT", "patients", target), "n_rows") == [("t", "PATIENT", "patients", 8, 2, 4, 3)]
    assert rows(reference_check("t", table.limit(0), "PATIENT", "patients", target), "n_rows") == [("t", "PATIENT", "patients", 0, 0, 0, 0)]


def test_metrics_by_group_keep_the_null_group(spark):
    scored = spark.createDataFrame([
        (1, 1, 1, 0.9, "F"), (1, 0, 0, 0.1, "F"), (1, 0, 1, 0.8, None), (1, 1, 0, 0.3, None), (1, 1, 1, 0.7, ""),
    ], "run_id long, label int, prediction int, score double, GENDER string")
    got = rows(ev.metrics_by_group(scored, ["run_id"], ["GENDER"]), "group")
    assert got == [
        (1, "GENDER", None, 2, 1, 0.0, 0.0, 1.0, 0.0),
        (1, "GENDER", "", 1, 1, 1.0, 1.0, 0.0, None),
        (1, "GENDER", "F", 2, 1, 1.0, 1.0, 0.0, 1.0),
    ]


def test_a_clean_log_still_has_an_empty_quarantine_table(spark, scratch_dir):
    spark.createDataFrame([("a",), ("a",)], "Id string").write.parquet(f"{scratch_dir}/patients.parquet")
    spark.createDataFrame([("2020-01-01", " a", "e", "Heart rate", "70")],
                          "DATE string, PATIENT string, ENCOUNTER string, DESCRIPTION string, VALUE string"
                          ).write.parquet(f"{scratch_dir}/observations.parquet")
    assert exports.typed_observations(spark, scratch_dir, f"{scratch_dir}/out").count() == 1
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 0


def test_orphans_take_one_pass_over_the_log(spark):
    log = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("NA", 4)], "PATIENT string, n int")
    people = spark.createDataFrame([("a",), ("NA",)], "Id string")
    assert rows(quality.orphan_observations(log, people), "n") == [
        ("b", 2, "unknown patient"), (None, 3, "missing patient"), ("NA", 4, "missing patient")]
