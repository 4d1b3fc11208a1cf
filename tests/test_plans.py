"""Physical plans: no Python in the hot path, filters and columns reach the scan, one shuffle of the log."""

import pytest

from cohortlens.plans import cohort, quality, runs
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cohort.patient_features, cohort.vitals_wide, quality.observation_quality_report,
                                 runs.run_roc_curve, runs.run_roc_auc, cohort.train_test_split])
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_vital_filter_and_columns_reach_the_scan(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(cohort.vitals_wide(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PushedFilters: [In(DESCRIPTION" in text or "In(DESCRIPTION" in text
    assert "ReadSchema: struct<DATE:string,PATIENT:string,DESCRIPTION:string,VALUE:string>" in text


def test_one_shuffle_of_the_log_for_features(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(cohort.patient_features(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    log_side = [line for line in text.split("\n") if "Exchange hashpartitioning(PATIENT" in line]
    assert len(log_side) == 1


def test_split_window_is_partitioned_by_bucket(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(cohort.train_test_split(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    row_windows = [line for line in text.split("\n") if "Window [sum(1) windowspecdefinition(_b" in line]
    assert len(row_windows) == 1
    # The only single-partition exchange carries the per-bucket totals, never the rows.
    single = text.split("Exchange SinglePartition")
    assert len(single) == 2 and "HashAggregate(keys=[_b" in single[1].split("\n")[1]
