"""The artifact store: discovery and parsing rules, and a publish-then-compare round trip."""

import os

import pytest
from cohortlens.plans import runs

LISTING = [
    ("ml_outputs/xgboost/metrics_summary.txt", "Model: XGBoost\nAccuracy:  0.7500\nAUC:       0.9286\n"),
    ("ml_outputs/random_forest/metrics_summary.txt", "junk\nAUC: 0.1\nAUC: 0.8\nNote: a:b\n"),
    ("ml_outputs/empty_run/metrics_summary.txt", ""),
    ("ml_outputs/stale/old/metrics_summary.txt", "AUC: 0.5\n"),
    ("ml_outputs/metrics_summary.txt", "AUC: 0.5\n"),
    ("ml_outputs/plots/roc_curve.png", None),
    ("ml_outputs/_hidden/metrics_summary.txt", "AUC: 0.5\n"),
    ("ml_outputs/folder_form/metrics_summary.txt/part-00000.txt", "Accuracy:\t0.6\r\nAUC: nan\r\n"),
    ("ml_outputs/folder_form/old/metrics_summary.txt", "AUC: 0.1\n"),
    ("ml_outputs/chart_only/metrics_summary.txt", None),
]


@pytest.fixture()
def listing(spark):
    rows = [(p, c, len(c or "x"), None) for p, c in LISTING]
    return spark.createDataFrame(rows, "path string, content string, size long, modified timestamp_ntz")


def test_title_case_after_any_non_letter(spark):
    df = spark.createDataFrame([("rf_deep-v2a",), ("gbt_small-Run_000.00007",)], "k string")
    from cohortlens.functions.text import display_name_from_key
    assert [r[0] for r in df.select(display_name_from_key(df.k)).collect()] == ["Rf Deep-V2A", "Gbt Small-Run 000.00007"]


def _score_table(spark, models, folder, flip):
    rows = [(i, f"m{i}", f"p{j}", j % 2, (j + i + flip) % 5 / 5, int((j + i + flip) % 5 > 2)) for i in range(models) for j in range(12)]
    schema = "run_id long, model_key string, patient_id string, label int, score double, prediction int"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "test_scores.parquet"))
    return folder


def test_publishing_takes_as_many_jobs_for_any_number_of_models_and_replaces_old_results(spark, scratch_dir):
    jobs, target = [], os.path.join(scratch_dir, "store")
    for flip, models in enumerate((3, 40)):
        source = _score_table(spark, models, os.path.join(scratch_dir, f"in{models}"), flip)
        spark.sparkContext.setJobGroup(f"publish-{models}", "publish")
        published = runs.publish_run_summaries(spark, source, target)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"publish-{models}")))
        spark.sparkContext.setJobGroup("tests", "tests")
        assert published.count() == models
        series = runs.run_roc_series(spark, source).where("run_id = 1").drop("run_id")
        stored = spark.read.parquet(os.path.join(target, "ml_outputs", "m1", "roc_series")).select(series.columns)
        assert series.exceptAll(stored).count() == 0 and stored.exceptAll(series).count() == 0
    assert abs(jobs[1] - jobs[0]) <= 3, jobs
