"""Hazards, diagnosis orders, active diagnoses and metric intervals against brute force on made-up rows."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlens.operators import evaluation as ev
from cohortlens.operators import risk, visits
from cohortlens.plans import history, runs
from tests.conftest import data_dir

BORN = dt.date(1950, 1, 1)


def _day(n):
    return (BORN + dt.timedelta(days=int(n))).isoformat()


def test_hazard_ratio_equals_a_direct_solve(spark):
    random = np.random.default_rng(3)
    people, encounters, conditions, followed = [], [], [], []
    for i in range(250):
        entry, end = sorted(random.integers(16000, 16060, 2))
        dead = bool(random.random() < 0.6)
        onset = int(random.integers(15990, 16060)) if random.random() < 0.5 else None
        died = _day(end) if dead else "NA"
        end = int(end) if dead else 27394  # 2025-01-01
        people.append((f"p{i}", _day(0), died))
        encounters += [(f"p{i}", f"{_day(entry)}T23:00:00Z"), (f"p{i}", f"{_day(entry + 3)}T00:00:00Z")]
        if onset is not None:
            conditions += [("C", f"p{i}", _day(onset)), ("C", f"p{i}", _day(onset + 5))]
        if end > entry:
            followed.append((int(entry), end, dead, onset))
    conditions += [("none", "unknown", _day(1)), ("all", "p0", _day(1))]
    got = {r["CODE"]: r for r in risk.condition_death_hazard(
        spark.createDataFrame(conditions, "CODE string, PATIENT string, START string"),
        spark.createDataFrame(people + [("x", None, None)], "Id string, BIRTHDATE string, DEATHDATE string"),
        spark.createDataFrame(encounters, "PATIENT string, START string"),
    ).collect()}

    def slope(b):
        total = 0.0
        for _, t, dead, onset in followed:
            if dead:
                at_risk = [o is not None and o <= t for e, end, _, o in followed if e < t <= end]
                total += (onset is not None and onset <= t) - sum(at_risk) * math.exp(b) / sum(math.exp(b * x) for x in at_risk)
        return total

    low, high = -10.0, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    having = [f for f in followed if f[3] is not None and f[3] <= f[1]]
    assert (got["C"]["patients"], got["C"]["deaths"]) == (len(having), sum(f[2] for f in having))
    assert got["C"]["hazard_ratio"] == pytest.approx(math.exp(low), rel=1e-9)
    assert (got["none"]["patients"], got["none"]["deaths"], got["none"]["hazard_ratio"]) == (0, 0, None)
    assert got["all"]["hazard_ratio"] is None or got["all"]["patients"] == 1


def test_diagnosis_orders_equal_brute_force(spark):
    random = np.random.default_rng(4)
    rows = [(f"p{random.integers(12)}", "abcd"[random.integers(4)], _day(random.integers(6))) for _ in range(60)]
    table = spark.createDataFrame(rows + rows[:9], "PATIENT string, CODE string, START string")
    holders = defaultdict(set)
    for patient in {r[0] for r in rows}:
        days = [sorted({c for p, c, d in rows if p == patient and d == day}) for day in sorted({d for p, _, d in rows if p == patient})]
        for size in range(2, len(days) + 1):
            for chosen in itertools.combinations(days, size):
                for codes in itertools.product(*chosen):
                    holders[codes].add(patient)
    n = len({r[0] for r in rows})
    expected = {codes: len(held) for codes, held in holders.items() if len(held) >= max(2, 0.3 * n)}
    got = risk.diagnosis_sequences(table, least_share=0.3).collect()
    assert {tuple(r["codes"]): r["patients"] for r in got} == expected and len(got) == len(expected)
    assert all(r["share"] == pytest.approx(r["patients"] / n) for r in got)


def test_active_diagnoses_equal_a_nested_loop(spark):
    """One patient has a diagnosis over 70 years; others last days, never end, or end before they begin."""
    random = np.random.default_rng(5)
    conditions = [("p0", "long", _day(0), _day(25600))]
    for _ in range(300):
        start = int(random.integers(15000, 22000))
        stop = random.choice([start - 5, start, start + 40, start + 900, -1])
        conditions.append((f"p{random.integers(4)}", "abc"[random.integers(3)], _day(start), None if stop == -1 else _day(stop)))
    seen = [(f"e{i}", f"p{random.integers(5)}", f"{_day(random.integers(14900, 23000))}T{random.integers(10, 24)}:00:00Z") for i in range(400)]
    expected = {}
    for visit, patient, began in seen:
        for who, code, start, stop in conditions:
            if who == patient and start <= began[:10] <= (stop or "9999"):
                expected[visit, patient, code] = min(start, expected.get((visit, patient, code), start))
    got = visits.active_conditions_at_visit(
        spark.createDataFrame(seen, "Id string, PATIENT string, START string"),
        spark.createDataFrame(conditions + conditions[:20], "PATIENT string, CODE string, START string, STOP string"),
    ).collect()
    assert {(r["encounter_id"], r["PATIENT"], r["CODE"]): r["since"].isoformat() for r in got} == expected and len(got) == len(expected)
    began = {visit: dt.date.fromisoformat(day[:10]) for visit, _, day in seen}
    assert all(r["days"] == (began[r["encounter_id"]] - r["since"]).days for r in got)


def test_metric_intervals_cover_the_truth(spark):
    """100 made-up runs of one model, whose accuracy and AUC are known."""
    random = np.random.default_rng(6)
    rows = []
    for run in range(100):
        label = random.random(300) < 0.4
        score = np.round(1 / (1 + np.exp(-random.normal(np.where(label, 0.8, -0.8), 1.6))), 4)
        rows += [(run, int(y), float(s), int(s > 0.5)) for y, s in zip(label, score)]
    table = spark.createDataFrame(rows, "run_id long, label int, score double, prediction int")
    got = ev.metric_intervals(table, ["run_id"]).collect()
    truth = {"Accuracy": 0.5 * (1 + math.erf(0.5 / math.sqrt(2))), "AUC": 0.5 * (1 + math.erf(0.5))}
    held = Counter(r["metric"] for r in got if r["metric"] in truth and r["low"] <= truth[r["metric"]] <= r["high"])
    assert len(got) == 500 and all(0 <= r["low"] <= r["value"] <= r["high"] <= 1 for r in got)
    assert 88 <= held["Accuracy"] and 88 <= held["AUC"]
    again = ev.metric_intervals(table.repartition(5), ["run_id"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


def test_registered_jobs_run_on_odd_tables(spark):
    root = data_dir("odd")
    intervals = runs.run_metric_intervals(spark, root)
    assert intervals.columns == ["run_id", "model_key", "metric", "value", "low", "high"]
    assert intervals.where("(value is null) != (low is null) or (low is null) != (high is null) or low > high").count() == 0
    hazards = history.condition_death_hazard(spark, root)
    assert hazards.count() == spark.read.parquet(f"{root}/conditions.parquet").select("CODE").distinct().count()
    orders = history.diagnosis_sequences(spark, root)
    assert orders.where("size(codes) < 2 or patients < 2 or share < 0.005").count() == 0
    assert history.active_conditions_at_visit(spark, root).where("days < 0").count() == 0


@pytest.mark.parametrize("counts", [[3, 1, 6, 2], [3000, 1000, 6000, 2000]])
def test_samples_of_a_run_have_its_size_and_shares(counts):
    drawn = np.concatenate([ev._drawn(np.array(counts), np.random.default_rng(seed)) for seed in range(30)])
    assert (drawn.sum(axis=1) == sum(counts)).all()
    assert drawn.mean(axis=0) == pytest.approx(counts, rel=0.1)
    assert drawn.var(axis=0) == pytest.approx([n * (1 - n / sum(counts)) for n in counts], rel=0.15)
