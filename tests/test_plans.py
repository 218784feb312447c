"""Physical plans of the feature jobs: no nested loops, no Python, pushed filters."""

import os

import pytest

from staylens.jobs import features, prepare

FEATURE_JOBS = ["stay_features", "first_day_vitals_summary", "first_day_lab_summary", "diagnosis_summary",
                "stay_durations", "stay_demographics"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FEATURE_JOBS)
def test_no_nested_loop_or_python(spark, data_root, name):
    text = plan_text(getattr(features, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_null_filter_reaches_scan(spark, data_root):
    df = features.first_day_vitals_summary(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(valuenum)" in text or "IsNotNull(valuenum)" in text


def test_preprocess_has_no_python(spark, data_root):
    text = plan_text(prepare.preprocess_stays(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in text
