"""Streaming jobs over files arriving in several batches, with a stop and restart in between."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from cohortlens.operators import evaluation as ev
from cohortlens.operators import features as feat
from cohortlens.plans import cohort, runs
from cohortlens.streaming import jobs, queries
from cohortlens.streaming.incremental import BatchLoadedTable
from cohortlens.streaming.tables import GroupedUpdateLog, KeyedUpdateLog
from tests.conftest import data_dir


def _split_into_files(spark, df, folder, stem, parts):
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp-{stem}-{i}"))
        part = [f for f in os.listdir(os.path.join(folder, f"tmp-{stem}-{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"tmp-{stem}-{i}", part), os.path.join(folder, f"{stem}-{i}.parquet"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_vitals_stream_survives_restart(spark, scratch_dir):
    obs = spark.read.parquet(os.path.join(data_dir("odd"), "observations.parquet"))
    src = os.path.join(scratch_dir, "arrivals")
    os.makedirs(src)
    _split_into_files(spark, obs, src, "obs", 4)
    early = os.path.join(scratch_dir, "early")
    os.makedirs(early)
    for i in (2, 3):  # hold back two files: they arrive after the restart, late rows included
        os.rename(os.path.join(src, f"obs-{i}.parquet"), os.path.join(early, f"obs-{i}.parquet"))
    out = os.path.join(scratch_dir, "out")
    jobs.stream_latest_vitals(spark, src, "obs-*.parquet", out, max_files_per_trigger=1)
    for i in (2, 3):
        os.rename(os.path.join(early, f"obs-{i}.parquet"), os.path.join(src, f"obs-{i}.parquet"))
    final = jobs.stream_latest_vitals(spark, src, "obs-*.parquet", out, max_files_per_trigger=1)
    assert _same(final, feat.vitals_wide(obs))


def test_run_metrics_stream_matches_batch(spark, scratch_dir):
    scores = spark.read.parquet(os.path.join(data_dir("odd"), "test_scores.parquet"))
    src = os.path.join(scratch_dir, "scores")
    os.makedirs(src)
    _split_into_files(spark, scores, src, "scores", 3)
    got = jobs.stream_run_metrics(spark, src, "scores-*.parquet", os.path.join(scratch_dir, "out"), 1)
    rows = ev.scored_rows(scores)
    exp = ev.binary_metrics(ev.confusion_counts(rows, ["run_id"], ["model_key"]), ["run_id"], ["model_key"])
    assert _same(got, exp)


def test_feature_refresh_with_patients_after_observations(spark, scratch_dir):
    root = data_dir("sf0.001")
    patients = spark.read.parquet(os.path.join(root, "patients.parquet"))
    obs = spark.read.parquet(os.path.join(root, "observations.parquet"))
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    _split_into_files(spark, obs, src, "obs", 2)
    _split_into_files(spark, patients, src, "pat", 2)
    refresh = jobs.FeatureRefresh(spark, os.path.join(scratch_dir, "out"))
    refresh.process_observations(src, "obs-*.parquet", 1)
    refresh.process_patients(src, "pat-*.parquet", 1)
    table = refresh.table()
    assert table.groupBy("Id").count().where("count > 1").count() == 0
    assert _same(table, feat.patient_features(patients, obs))


def test_batch_loader_is_exactly_once(spark, scratch_dir):
    df = spark.createDataFrame([(i % 7, f"v{i % 3}") for i in range(50)], "k int, v string")
    batches = {b: df.where(F.col("k") % 3 == b) for b in range(3)}
    table = BatchLoadedTable(spark, os.path.join(scratch_dir, "t"), df.schema)
    assert table.load(batches[0], 0) and table.load(batches[1], 1)
    assert not table.load(batches[1], 1)
    restarted = BatchLoadedTable(spark, os.path.join(scratch_dir, "t"), df.schema)
    assert not restarted.load(batches[0], 0)
    assert restarted.load(batches[2], 2)
    assert _same(restarted.read(), df)


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    for table in ("observations", "patients", "test_scores"):
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
        df.repartition(3).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    assert _same(queries.latest_vitals_stream(spark, scratch_dir), cohort.vitals_wide(spark, scratch_dir))
    assert _same(queries.patient_features_refresh(spark, scratch_dir), cohort.patient_features(spark, scratch_dir))
    assert queries.vital_reading_counts_stream(spark, scratch_dir).count() > 0
    metrics = runs.run_binary_metrics(spark, scratch_dir)
    assert _same(queries.run_metrics_stream(spark, scratch_dir).select(metrics.columns), metrics)


def test_refresh_survives_a_text_reading_that_is_replaced(spark, scratch_dir):
    """A made-up pulse of "high" arrives first; the later reading of 80 takes its place."""
    people = spark.read.parquet(os.path.join(data_dir("sf0.001"), "patients.parquet")).limit(1)
    people.write.parquet(os.path.join(scratch_dir, "patients.parquet"))
    key = people.first()["Id"]
    refresh = jobs.FeatureRefresh(spark, os.path.join(scratch_dir, "out"))
    for day, value in ((1, "high"), (2, "80")):
        row = [(f"2020-01-0{day}T00:00:00Z", key, "Heart rate", value)]
        spark.createDataFrame(row, "DATE string, PATIENT string, DESCRIPTION string, VALUE string").write.mode("append").parquet(
            os.path.join(scratch_dir, "observations.parquet")
        )
        refresh.process_observations(scratch_dir, "observations.parquet")
    refresh.process_patients(scratch_dir, "patients.parquet")
    assert [r["heart_rate"] for r in refresh.table().collect()] == [80.0]


def test_tables_read_from_a_snapshot_equal_those_from_all_batches(spark, scratch_dir):
    """Seven batches, the third again after a failure; batch 0 gains a key when the job resumes."""
    schema = spark.createDataFrame([], "k string, v int").schema
    random = np.random.default_rng(1)
    batches = [[(str(k), int(random.integers(99))) for k in random.choice(6, 3, replace=False)] for _ in range(7)]
    for kind in (KeyedUpdateLog, GroupedUpdateLog):
        log = kind(os.path.join(scratch_dir, kind.__name__), ["k"], schema, snapshot_every=3)
        expected = {}
        for i, rows in enumerate(batches):
            expected.update(rows)
            for _ in range(2 if i == 3 else 1):
                log.write_batch(spark.createDataFrame(rows, schema), i)
            assert dict(map(tuple, log.read(spark).collect())) == expected
        assert log.history(spark).where("batch_id not in (0, 6)").count() == 0
        log.write_batch(spark.createDataFrame([*batches[0], ("new", 1)], schema), 0)
        assert dict(map(tuple, log.read(spark).collect())) == expected | {"new": 1}


def _alerts_by_hand(visits, readings):
    """Alerts of each visit from its readings in order of time."""
    found = set()
    for visit, patient, kind, start, stop in visits:
        if kind != "icu" or (stop and stop <= start):
            continue
        own = [(at, name, value) for who, name, at, value in readings if who == visit and at >= start and (not stop or at <= stop)]
        signs = sorted({start, *(at for at, _, _ in own), *([stop] if stop else [])})
        for a, b in zip(signs, signs[1:]):
            if b - a > dt.timedelta(hours=12):
                found.add((visit, patient, "silence", a + dt.timedelta(hours=12), None))
        pressure = {}
        for at, name, value in own:
            if name == "Systolic Blood Pressure":
                pressure[at] = max(value, pressure.get(at, 0))
        before = 999
        for at in sorted(pressure):
            if pressure[at] <= 100 < before:
                found.add((visit, patient, "low pressure", at, float(pressure[at])))
            before = pressure[at]
    return found


def test_icu_alerts_do_not_depend_on_batches_or_a_stop(spark, scratch_dir):
    """Made-up visits over days; readings come in any order, some twice, half of them after a stop."""
    random, day = np.random.default_rng(8), dt.datetime(2020, 3, 1)
    seen = [("a", "p", "icu", day, day + dt.timedelta(days=9)), ("b", "p", "icu", day, None), ("c", "q", "wellness", day, None),
            ("d", "q", "icu", day, day + dt.timedelta(hours=40)), ("e", "q", "icu", day, day), ("f", "q", "icu", day, None)]
    readings = [
        (str(random.choice(list("abce"))), str(random.choice(["Systolic Blood Pressure", "Heart rate"])),
         day + dt.timedelta(hours=int(random.integers(-20, 260))), int(random.integers(90, 112)))
        for _ in range(160)
    ]
    text = "%Y-%m-%dT%H:%M:%SZ"
    encounters = spark.createDataFrame(
        [(i, p, k, a.strftime(text), b.strftime(text) if b else "NA") for i, p, k, a, b in seen],
        "Id string, PATIENT string, ENCOUNTERCLASS string, START string, STOP string")
    rows = [(i, n, at.strftime(text), str(v)) for i, n, at, v in readings]
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for part in (rows[:40] + rows[:5], rows[40:80], rows[60:120], rows[120:]):
        spark.createDataFrame(part, "ENCOUNTER string, DESCRIPTION string, DATE string, VALUE string").coalesce(2).write.mode(
            "append").parquet(os.path.join(src, "observations.parquet"))
        table = jobs.stream_icu_alerts(spark, src, "observations.parquet", encounters, out, max_files_per_trigger=1)
    got = [tuple(r) for r in table.collect()]
    expected = _alerts_by_hand(seen, readings)
    assert len(got) == len(set(got)) and {(*r[:3], r[3].replace(tzinfo=None), r[4]) for r in got} == expected
    assert {r[2] for r in expected} == {"silence", "low pressure"}
