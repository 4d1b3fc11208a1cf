"""Reading exports by column name: CSV dialect, extra and reordered columns, missing tokens."""

import os

import pytest

from cohortlens.operators import features as feat
from cohortlens.operators import quality
from cohortlens.sources import exports
from cohortlens.sources.tables import read_table


def _write(folder, name, text):
    with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
        fh.write(text)


def test_csv_exports_bind_by_name(spark, scratch_dir):
    # Made-up records in the export dialect: header, empty field for null, extra and reordered columns.
    _write(scratch_dir, "patients",
           "RACE,Id,EXTRA,GENDER,DEATHDATE,BIRTHDATE\n"
           "white,p1,x,M,2020-03-01,1945-01-15\n"
           "black,p2,y,F,NA,1990-06-30\n"
           "\"asian, other\",p3,z,,,2000-02-29\n")
    _write(scratch_dir, "observations",
           "PATIENT,DATE,DESCRIPTION,VALUE,UNITS\n"
           "p1,2019-01-01T00:00:00Z,Heart rate,80,/min\n"
           "p2,2024-01-01T00:00:00Z,Heart rate, 72.0,/min\n")
    patients = read_table(spark, scratch_dir, "patients", "csv")
    obs = read_table(spark, scratch_dir, "observations", "csv")
    rows = {r["Id"]: r for r in feat.patient_features(patients, obs, "2025-01-01").collect()}
    assert rows["p1"]["MORTALITY"] == 1 and rows["p2"]["MORTALITY"] == 0 and rows["p3"]["MORTALITY"] == 0
    assert rows["p2"]["heart_rate"] == 72.0
    assert rows["p3"]["RACE"] == "asian, other" and rows["p3"]["GENDER"] is None


def test_schema_check_and_missing_table(spark):
    p = spark.createDataFrame([("a", "b")], "Id string, GENDER string")
    o = spark.createDataFrame([("a",)], "PATIENT string")
    rows = exports.schema_check({"patients": p, "observations": o, "encounters": o, "conditions": o})
    assert ("patients", "RACE", False) in rows and ("patients", "Id", True) in rows
    with pytest.raises(ValueError, match="RACE"):
        exports.assert_schema({"patients": p, "observations": o, "encounters": o, "conditions": o})
    with pytest.raises(ValueError, match="conditions"):
        exports.schema_check({"patients": p, "observations": o, "encounters": o, "conditions": None})


def test_malformed_timestamp_fails(spark):
    enc = spark.createDataFrame(
        [("e1", "2020-01-01 10:00", None, "p1", "o", "pay", "icu", "c", "d", 1.0, 2.0, 3.0, None)],
        "Id string, START string, STOP string, PATIENT string, ORGANIZATION string, PAYER string, "
        "ENCOUNTERCLASS string, CODE string, DESCRIPTION string, BASE_ENCOUNTER_COST double, "
        "TOTAL_CLAIM_COST double, PAYER_COVERAGE double, REASONDESCRIPTION string")
    with pytest.raises(Exception, match="malformed START"):
        exports.typed_encounters(enc).collect()


def test_null_profile_counts_tokens_only_in_text(spark):
    df = spark.createDataFrame([("NA", 1.0), ("x", None), ("x", 2.0), (None, 2.0)], "t string, d double")
    got = {r["column_name"]: (r["n_rows"], r["n_missing"], r["n_distinct"]) for r in exports.null_profile("t", df).collect()}
    assert got == {"t": (4, 2, 1), "d": (4, 1, 2)}


def test_only_csv_files_with_line_breaks_in_fields_are_read_whole(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "patients.csv")
    os.mkdir(folder)
    # Made-up rows: 5,000 plain ones in one file, and two with line breaks and quotes in another.
    with open(os.path.join(folder, "plain part.csv"), "w") as fh:
        fh.write("Id,NAME\n" + "".join(f"p{i},\" name, {i}\"\n" for i in range(5000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        plain = read_table(spark, scratch_dir, "patients", "csv")
        assert plain.rdd.getNumPartitions() > 2
        assert {r["NAME"] for r in plain.collect()} == {f" name, {i}" for i in range(5000)}
        with open(os.path.join(folder, "torn.csv"), "w") as fh:
            fh.write('Id,NAME\na,"two\nlines"\nb,"a ""quote""\n\nand more"\n')
        both = {r["Id"]: r["NAME"] for r in read_table(spark, scratch_dir, "patients", "csv").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(both) == 5002
    assert both["a"] == "two\nlines" and both["b"] == 'a "quote"\n\nand more' and both["p7"] == " name, 7"


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_file_with_line_breaks_in_fields_is_read_in_parts(spark, scratch_dir, end):
    # Made-up notes: line breaks, blank lines, quotes, commas and spaces within fields, some of them across parts.
    notes = {f"p{i}": (f" note, {i}", f'two "quoted"\n\n lines, {i} ', f"plain {i}", None)[i % 4] for i in range(4000)}
    notes["long"] = "a line\n" * 3000 + "end"
    quoted = {k: "" if v is None else '"' + v.replace('"', '""').replace("\n", end) + '"' for k, v in notes.items()}
    with open(os.path.join(scratch_dir, "notes.csv"), "w", newline="") as fh:
        fh.write(end.join([f'"first{end}name",Id,NOTE', *(f"x,{k},{v}" for k, v in quoted.items()), "", ""]))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        table = read_table(spark, scratch_dir, "notes", "csv")
        rows = table.collect()
        tasks = spark.read.parquet(*table.inputFiles()).select("block").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert table.columns[1:] == ["Id", "NOTE"] and len(rows) == len(notes)
    assert {r["Id"]: r["NOTE"] for r in rows} == notes
    assert tasks > 5


def test_log_is_typed_and_its_copies_are_found_without_moving_its_rows(spark):
    log = spark.createDataFrame(
        [("d", p, "e", "c", "1", "Heart rate", "80", "/min", "numeric") for p in ("a", "a", None, None, "b", " a")],
        "DATE string, PATIENT string, ENCOUNTER string, CATEGORY string, CODE string, DESCRIPTION string, VALUE string, UNITS string, TYPE string",
    )
    typed = exports.typed_observations(log, spark.createDataFrame([("a",), ("z",)], "Id string"))
    assert "SortMergeJoin" not in typed._jdf.queryExecution().executedPlan().toString()
    assert sorted((str(r["PATIENT"]), r["usable"]) for r in typed.collect()) == [
        ("None", False), ("None", False), ("a", True), ("a", True), ("a", True), ("b", False)]
    copies = quality.duplicate_rows(log)
    assert "xxhash64" in copies._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((str(r["PATIENT"]), r["copies"]) for r in copies.collect()) == [("None", 2), ("a", 2)]
