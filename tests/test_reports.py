"""The reports that no reference SQL states: errors per label bin and feature drift."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.jobs.modeling import prediction_error_by_los_bin
from staylens.jobs.prepare import materialized_features, stratified_split_counts
from staylens.jobs.reports import feature_drift_report
from staylens.plans.audit import drift
from staylens.plans.prepare import label_filter


def test_error_by_bin_covers_every_validation_stay(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    report = {r["bin"]: r for r in prediction_error_by_los_bin(spark, base).collect()}
    counts = {r["bin"]: r for r in stratified_split_counts(spark, base).collect() if r["val_stays"] > 0}
    assert set(report) == set(counts)
    for b, r in report.items():
        assert r["stays"] == counts[b]["val_stays"]
        # The model's label is FLOAT, so its range matches the stored hours to float precision.
        assert counts[b]["min_los_hours"] - 1e-4 <= r["min_los_hours"] <= r["mean_los_hours"] <= r["max_los_hours"]
        assert r["max_los_hours"] <= counts[b]["max_los_hours"] + 1e-4
        assert abs((r["mean_prediction"] - r["mean_los_hours"]) - r["mean_error"]) < 1e-6
        assert r["rmse"] + 1e-9 >= r["mae"] >= abs(r["mean_error"]) - 1e-9


def _stays(spark):
    """Made-up stays: a late period with higher ages, and NaN, NULL and one-sided columns."""
    rows = [(False, 1.0, "a", None), (False, 2.0, "a", None), (False, float("nan"), "b", None), (False, 3.0, None, None),
            (True, 3.0000001, "b", 1.0), (True, 4.0, "c", 2.0), (True, None, "c", 2.0)]
    return spark.createDataFrame(rows, "late boolean, age double, kind string, new double")


def test_drift_of_made_up_stays(spark):
    got = {r["column_name"]: tuple(r)[1:] for r in drift(_stays(spark), F.col("late"), ["age", "new"], ["kind"]).collect()}
    assert got["age"] == pytest.approx((1 / 4, 1 / 3, 2 / 3))
    assert got["kind"] == pytest.approx((1 / 4, 0.0, 2 / 3))
    assert got["new"] == (1.0, 0.0, None)
    none = drift(_stays(spark).limit(0), F.col("late"), ["age"], ["kind"]).collect()
    assert {tuple(r) for r in none} == {("age", None, None, None), ("kind", None, None, None)}


def test_drift_report_against_sorted_values(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    stays = label_filter(materialized_features(spark, base, keep_times=True)).toPandas()
    late = stays["intime"] >= "2106-01-01"
    got = {r["column_name"]: r for r in feature_drift_report(spark, base).collect()}
    assert len(got) == 17
    for name in ("los_hours", "age", "avg_heart_rate"):
        values = stays[name].astype(float).round(6)
        early, later = np.sort(values[~late].dropna()), np.sort(values[late].dropna())
        at = np.concatenate([early, later])
        gaps = np.searchsorted(early, at, "right") / len(early) - np.searchsorted(later, at, "right") / len(later)
        assert got[name]["distance"] == pytest.approx(np.abs(gaps).max())
        assert got[name]["early_missing"] == pytest.approx(values[~late].isna().mean())
