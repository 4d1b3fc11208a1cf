"""Small hand-made inputs with known answers: features, preparation and the split."""

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cohortlens.operators import features as feat
from cohortlens.operators import ordering
from cohortlens.operators.preparation import FeaturePreparation, FeaturePreparationModel, balanced_weights

PATIENTS = [
    ("p1", "1945-01-15", "2020-03-01", "M", "white"),
    ("p2", "1990-06-30", "", "F", "black"),
    ("p3", "2000-02-29", None, "F", "asian"),
    ("p4", "2025-01-02", None, "M", "white"),
    ("p5", None, "NA", "F", "other"),
]
OBSERVATIONS = [
    ("2018-01-01T00:00:00Z", "p1", "Heart rate", "70"),
    ("2019-01-01T00:00:00Z", "p1", "Heart rate", "80"),
    ("2020-01-01T00:00:00Z", "p1", "Heart rate", None),
    ("2019-01-01T00:00:00Z", "p1", "Body mass index (BMI) [Ratio]", "27.5"),
    ("2024-01-01T00:00:00Z", "p2", "Systolic Blood Pressure", "120"),
    (None, "p2", "Systolic Blood Pressure", "118"),
    ("2024-01-01T00:00:00Z", "p2", "Diastolic Blood Pressure", "78"),
    ("2024-01-01T00:00:00Z", "p2", "Diastolic Blood Pressure", "75"),
    ("2024-01-01T00:00:00Z", "p3", "Smoking status", "Never smoked"),
    ("2024-01-01T00:00:00Z", "p3", "heart rate", "99"),
    ("2024-01-01T00:00:00Z", "p9", "Heart rate", "60"),
    ("2024-01-01T00:00:00Z", None, "Heart rate", "61"),
]
EXPECTED = {
    "p1": (80, "M", "white", 27.5, None, None, 80.0, 1),
    "p2": (34, "F", "black", None, 118.0, 78.0, None, 0),
    "p3": (24, "F", "asian", None, None, None, None, 0),
    "p4": (-1, "M", "white", None, None, None, None, 0),
    "p5": (None, "F", "other", None, None, None, None, 0),
}


@pytest.fixture()
def patients(spark):
    return spark.createDataFrame(PATIENTS, "Id string, BIRTHDATE string, DEATHDATE string, GENDER string, RACE string")


@pytest.fixture()
def observations(spark):
    return spark.createDataFrame(OBSERVATIONS, "DATE string, PATIENT string, DESCRIPTION string, VALUE string")


def test_patient_features_golden(patients, observations):
    rows = feat.patient_features(patients, observations, "2025-01-01").collect()
    got = {r["Id"]: tuple(r)[1:] for r in rows}
    assert got == EXPECTED


def test_features_do_not_depend_on_partitioning(patients, observations):
    a = feat.patient_features(patients, observations.repartition(5), "2025-01-01")
    b = feat.patient_features(patients.coalesce(1), observations.orderBy(F.rand(3)).coalesce(1), "2025-01-01")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fused_pivot_equals_long_then_pivot(observations):
    wide = {r["PATIENT"]: r for r in feat.vitals_wide(observations).collect()}
    for r in feat.latest_vitals_long(observations).collect():
        alias = dict(feat.VITALS)[r["DESCRIPTION"]]
        assert wide[r["PATIENT"]][alias] == float(r["VALUE"].strip())


def test_malformed_birthdate_fails(spark, observations):
    bad = spark.createDataFrame([("q1", "1990/01/01", None, "F", "white")],
                                "Id string, BIRTHDATE string, DEATHDATE string, GENDER string, RACE string")
    with pytest.raises(Exception, match="malformed BIRTHDATE"):
        feat.patient_features(bad, observations, "2025-01-01").collect()


def test_non_numeric_winning_vital_fails(spark, patients):
    obs = spark.createDataFrame([("2024-01-01T00:00:00Z", "p1", "Heart rate", "fast")],
                                "DATE string, PATIENT string, DESCRIPTION string, VALUE string")
    with pytest.raises(Exception, match="non-numeric latest heart_rate"):
        feat.patient_features(patients, obs, "2025-01-01").collect()


def test_missing_column_fails_before_work(spark, observations):
    no_race = spark.createDataFrame([("p1", "1945-01-15", None, "M")],
                                    "Id string, BIRTHDATE string, DEATHDATE string, GENDER string")
    with pytest.raises(ValueError, match="RACE"):
        feat.patient_features(no_race, observations)


def _prep(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df, FeaturePreparation(numericCols=[c for c in df.columns if c.startswith("x")],
                                  categoricalCols=[c for c in df.columns if c.startswith("c")]).fit(df)


def _names(spark, model):
    return [r["feature"] for r in model.slots(spark).orderBy("slot").collect()]


def _vectors(model, df):
    return [r[0] for r in model.transform(df).select(vector_to_array("features")).collect()]


def test_impute_then_scale(spark):
    df, model = _prep(spark, [(1.0,), (3.0,), (None,)], "x double")
    (name, present, fill, std, scale), = model.statistics()
    assert (present, fill) == (2, 2.0)
    assert std == pytest.approx(0.816497, abs=1e-6)
    assert [v[0] for v in _vectors(model, df)] == pytest.approx([-1.224745, 1.224745, 0.0], abs=1e-6)


def test_integer_column_mean_is_real(spark):
    _, model = _prep(spark, [(1,), (2,), (None,)], "x int")
    assert model.statistics()[0][2] == 1.5


def test_constant_column_scale_one(spark):
    train, model = _prep(spark, [(5.0,), (5.0,)], "x double")
    test = spark.createDataFrame([(7.0,)], "x double")
    assert _vectors(model, test) == [[2.0]]


def test_all_null_column_is_dropped(spark):
    _, model = _prep(spark, [(None, 1.0), (None, 2.0)], "x1 double, x2 double")
    assert _names(spark, model) == ["num__x2"]


def test_one_hot_unseen_and_null(spark):
    _, model = _prep(spark, [("M",), ("F",), ("M",)], "c string")
    assert _names(spark, model) == ["cat__c_F", "cat__c_M"]
    probe = spark.createDataFrame([("F",), ("M",), ("X",), (None,)], "c string")
    assert _vectors(model, probe) == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]
    _, with_null = _prep(spark, [("M",), ("F",), (None,)], "c string")
    assert _names(spark, with_null) == ["cat__c_F", "cat__c_M", "cat__c_nan"]
    assert _vectors(with_null, probe)[3] == [0.0, 0.0, 1.0]


def test_balanced_weights():
    w = balanced_weights({0: 3, 1: 1})
    assert w[0] == pytest.approx(0.666667, abs=1e-6) and w[1] == 2.0


@pytest.mark.parametrize("n,expected", [(5, 1), (11, 3), (100, 20), (1, 1)])
def test_split_size_is_exact(spark, n, expected):
    df = spark.range(n).select(F.format_string("id-%d", "id").alias("Id"))
    split = ordering.train_test_split(df, "Id", 42, 0.2)
    assert split.where("is_test").count() == expected == math.ceil(0.2 * n)
    assert split.count() == n


def test_split_depends_only_on_ids_and_seed(spark):
    df = spark.range(500).select(F.format_string("id-%d", "id").alias("Id"))
    a = {r["Id"] for r in ordering.train_test_split(df.repartition(7), "Id", 42).where("is_test").collect()}
    b = {r["Id"] for r in ordering.train_test_split(df.orderBy(F.rand(1)).coalesce(1), "Id", 42).where("is_test").collect()}
    c = {r["Id"] for r in ordering.train_test_split(df, "Id", 7).where("is_test").collect()}
    assert a == b and len(a) == 100 and a != c


def test_running_totals_across_many_buckets(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("v"))
    df = df.withColumn("b", (F.col("v") / 37).cast("int")).withColumn("one", F.lit(1))
    out = ordering.running_totals(df, ["g"], "b", [F.col("v")], ["one", "v"])
    for r in out.collect():
        k = r["v"] // 3
        assert r["cum_one"] == k + 1
        assert r["cum_v"] == sum(range(int(r["g"]), int(r["v"]) + 1, 3))


def test_many_category_values_get_a_slot_each(spark, scratch_dir):
    """20,000 values, one of them in half of all rows, survive a round trip through storage."""
    n = 20_000
    value = F.when(F.col("id") < n, F.format_string("v%05d", "id")).otherwise("v00007")
    df = spark.range(2 * n).select(F.col("id"), value.alias("c1"), F.when(F.col("id") % 2 == 0, "even").alias("c2"))
    model = FeaturePreparation(numericCols=[], categoricalCols=["c2", "c1"]).fit(df)
    assert model.n_slots() == n + 2
    names = _names(spark, model)
    assert names[:3] == ["cat__c2_even", "cat__c2_nan", "cat__c1_v00000"] and names[-1] == "cat__c1_v19999"
    model.write().overwrite().save(f"{scratch_dir}/model")
    loaded = FeaturePreparationModel.load(f"{scratch_dir}/model")
    rows = loaded.transform(df).select("id", "features").collect()
    assert len(rows) == 2 * n
    for r in rows:
        expected = [r["id"] % 2, 2 + (r["id"] if r["id"] < n else 7)]
        assert r["features"].size == n + 2 and r["features"].indices.tolist() == expected
