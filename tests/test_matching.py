"""Comparison groups: laws of the pairing on made-up log odds, ties and hot values included."""

import numpy as np
import pytest

from cohortlens.operators.matching import commonest_diagnosis, pairs_within
from cohortlens.plans import history
from tests.conftest import data_dir


def _check_laws(people, pairs, width):
    """No partner twice, all pairs within reach, and nobody left alone beside an unused partner."""
    at = {key: x for key, _, x in people}
    having = {key for key, has, _ in people if has}
    used = {b for _, b in pairs}
    assert len({a for a, _ in pairs}) == len(used) == len(pairs)
    assert {a for a, _ in pairs} <= having and not used & having
    assert all(abs(at[a] - at[b]) <= width + 1e-12 for a, b in pairs)
    alone = having - {a for a, _ in pairs}
    free = sorted(at[key] for key in set(at) - having - used)
    for key in alone:
        i = np.searchsorted(free, at[key])
        assert all(abs(x - at[key]) > width - 1e-12 for x in free[max(0, i - 1) : i + 1])


@pytest.mark.parametrize("share, width", [(0.2, 0.1), (0.5, 0.05), (0.8, 0.3), (0.5, 0.0)])
def test_pairs_keep_the_laws_in_any_row_order(spark, share, width):
    random = np.random.default_rng(int(share * 10))
    odds = np.where(random.random(600) < 0.3, 0.25, np.round(random.normal(0, 2, 600), 3))
    people = [(f"p{i}", bool(random.random() < share), float(x)) for i, x in enumerate(odds)]
    table = spark.createDataFrame(people, "Id string, having boolean, log_odds double")
    pairs = sorted(map(tuple, pairs_within(table, width).collect()))
    _check_laws(people, pairs, width)
    assert pairs == sorted(map(tuple, pairs_within(table.repartition(7, "log_odds"), width).collect()))


def test_commonest_diagnosis_counts_known_patients_once(spark):
    rows = [("b", "p"), ("b", "q"), ("a", "q"), ("a", "p"), ("c", "p"), ("c", "p"), ("c", "p"), ("d", "x"), ("d", "y"), ("d", "z")]
    conditions = spark.createDataFrame(rows, "CODE string, PATIENT string")
    people = spark.createDataFrame([("p",), ("q",)], "Id string")
    assert commonest_diagnosis(conditions, people) == "a"
    assert commonest_diagnosis(conditions.limit(0), people) is None


def test_groups_of_the_odd_tables(spark):
    got = history.matched_diagnosis_groups(spark, data_dir("odd"))
    assert got.columns == ["CODE", "Id", "score", "MORTALITY", "control_id", "control_score", "control_mortality"]
    rows = got.collect()
    controls = [r["control_id"] for r in rows if r["control_id"]]
    assert rows and len(controls) == len(set(controls)) and not set(controls) & {r["Id"] for r in rows}
    assert all((r["control_id"] is None) == (r["control_score"] is None) for r in rows)
