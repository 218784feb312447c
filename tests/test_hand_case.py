"""A small hand-worked warehouse whose expected feature rows follow from the rules.

All rows are made up for this test.
"""

import datetime as dt
import math

import pytest

from staylens.plans import features as feat
from staylens.plans.prepare import Preprocessor

TS = "%Y-%m-%d %H:%M:%S"


def ts(text):
    return dt.datetime.strptime(text, TS) if text else None


@pytest.fixture(scope="module")
def tables(spark):
    patients = spark.createDataFrame(
        [(1, "M", ts("2050-12-31 00:00:00")), (2, "F", ts("1800-01-01 00:00:00")), (3, None, ts("2060-06-15 00:00:00"))],
        "subject_id bigint, gender string, dob timestamp_ntz",
    )
    admissions = spark.createDataFrame(
        [(1, 10, ts("2100-01-01 00:00:00"), "WHITE", "EMERGENCY", "Medicare", "MARRIED"),
         (2, 20, ts("2100-03-01 00:00:00"), "UNKNOWN", "ELECTIVE", "Private", None),
         (3, 30, ts("2100-06-01 00:00:00"), "ASIAN", "URGENT", "Medicaid", "SINGLE")],
        "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, ethnicity string, admission_type string, "
        "insurance string, marital_status string",
    )
    icustays = spark.createDataFrame(
        [(1, 10, 100, ts("2100-01-01 02:00:00"), ts("2100-01-03 02:00:00")),
         (1, 10, 101, ts("2100-01-05 00:00:00"), ts("2100-01-05 00:08:42")),
         (2, 20, 200, ts("2100-03-01 00:00:00"), ts("2100-03-31 00:00:17")),
         (2, 20, 201, ts("2100-04-01 00:00:00"), ts("2100-05-01 00:00:18")),
         (3, 30, 300, ts("2100-06-01 00:00:00"), ts("2100-06-01 00:00:17")),
         (3, 30, 301, ts("2100-06-02 00:00:00"), None),
         (9, 30, 302, ts("2100-06-03 00:00:00"), ts("2100-06-03 12:00:00"))],
        "subject_id bigint, hadm_id bigint, icustay_id bigint, intime timestamp_ntz, outtime timestamp_ntz",
    )
    diagnoses = spark.createDataFrame(
        [(10, "25000"), (10, "25000"), (10, "41401"), (10, "4139"), (10, "V1582"), (10, "99999"),
         (20, "25099"), (20, "XYZ")],
        "hadm_id bigint, icd9_code string",
    )
    dictionary = spark.createDataFrame(
        [("25000",), ("25099",), ("41401",), ("4139",), ("V1582",), ("XYZ",)], "icd9_code string"
    )
    labs = spark.createDataFrame(
        [(10, 50983, ts("2100-01-01 00:00:00"), 140.0), (10, 50983, ts("2100-01-02 00:00:00"), 130.0),
         (10, 50983, ts("2100-01-02 00:00:01"), 999.0), (10, 50868, ts("2099-12-31 23:59:59"), 999.0),
         (10, 50912, ts("2100-01-01 05:00:00"), None), (10, 1, ts("2100-01-01 06:00:00"), 5.0),
         (20, 50912, ts("2100-03-01 01:00:00"), 1.5), (None, 50983, ts("2100-01-01 01:00:00"), 999.0)],
        "hadm_id bigint, itemid int, charttime timestamp_ntz, valuenum double",
    )
    chart = spark.createDataFrame(
        [(100, 211, ts("2100-01-01 02:00:00"), 80.0), (100, 220045, ts("2100-01-02 02:00:00"), 100.0),
         (100, 211, ts("2100-01-01 01:00:00"), 999.0), (100, 51, ts("2100-01-01 03:00:00"), 120.0),
         (101, 678, ts("2100-01-05 10:00:00"), 98.5), (200, 456, ts("2100-03-01 01:00:00"), 70.0)],
        "icustay_id bigint, itemid int, charttime timestamp_ntz, valuenum double",
    )
    return dict(icustays=icustays, patients=patients, admissions=admissions, diagnoses_icd=diagnoses,
                d_icd_diagnoses=dictionary, labevents=labs, chartevents=chart)


EXPECTED = {
    100: (48.0, 50, 1, 4, 2, 1, 135, None, None, 90, 120, None, None),
    101: (0.15, 50, 1, 4, 2, 1, 135, None, None, None, None, None, 98.5),
    200: (720.0, 300, 0, 2, 1, 0, None, None, 1.5, None, None, 70, None),
    201: (720.01, 300, 0, 2, 1, 0, None, None, 1.5, None, None, None, None),
    300: (0.0, 40, 0, None, None, None, None, None, None, None, None, None, None),
    302: (12.0, None, None, None, None, None, None, None, None, None, None, None, None),
}
NUMERIC = ["los_hours", "age", "is_male", "num_diagnoses", "has_diabetes", "has_cardiac", "avg_glucose",
           "avg_lactate", "avg_creatinine", "avg_heart_rate", "avg_sbp", "avg_dbp", "avg_temp"]


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)


def test_stay_features_hand_case(tables):
    out = feat.stay_features(**tables, broadcast_max_rows=0).collect()
    got = {r["icustay_id"]: tuple(r[c] for c in NUMERIC) for r in out}
    assert set(got) == set(EXPECTED)
    for stay, values in EXPECTED.items():
        assert all(same(a, b) for a, b in zip(got[stay], values)), (stay, got[stay], values)


def test_categories_are_copied_as_stored(tables):
    out = feat.demographics(tables["patients"], tables["admissions"])
    columns = ["hadm_id", "subject_id", "age", "is_male", "ethnicity", "admission_type", "insurance", "marital_status"]
    assert {tuple(r[c] for c in columns) for r in out.collect()} == {
        (10, 1, 50, 1, "WHITE", "EMERGENCY", "Medicare", "MARRIED"),
        (20, 2, 300, 0, "UNKNOWN", "ELECTIVE", "Private", None),
        (30, 3, 40, 0, "ASIAN", "URGENT", "Medicaid", "SINGLE")}


def test_first_day_counts(tables):
    labs = {r["hadm_id"]: r["lab_count_24h"] for r in feat.lab_summary(tables["labevents"], tables["admissions"]).collect()}
    assert labs == {10: 3, 20: 1}
    vitals = {r["icustay_id"]: r["vitals_count_24h"]
              for r in feat.vitals_summary(tables["chartevents"], tables["icustays"]).collect()}
    assert vitals == {100: 3, 101: 1, 200: 1}


@pytest.mark.parametrize("method,fill", [("median", 50.0), ("mean", 400.0 / 3.0)])
def test_preprocess_hand_case(tables, method, fill):
    features = feat.stay_features(**tables)
    model = Preprocessor(numeric_fill=method).fit(features)
    rows = {r["icustay_id"]: r for r in model.filled(features).collect()}
    assert set(rows) == {100, 101, 200, 302}
    assert math.isclose(rows[302]["age"], fill)
    assert rows[100]["avg_lactate"] is None
    assert rows[200]["marital_status"] == "Unknown"
    assert rows[200]["ethnicity"] == "UNKNOWN"
