"""Clinical constants of the length-of-stay feature table.

The item ids and code ranges below define the feature values and are kept as
given.  The column names are historical: in public data dictionaries item
50983 is sodium and 50868 the anion gap rather than glucose and lactate, and
items 456 and 443 are mean (not diastolic) pressures.  The names are kept so
that downstream consumers see the familiar column layout; they make no claim
about what the items measure.
"""

from __future__ import annotations

# Lab items averaged over the first day of an admission (output name: item ids).
LAB_ITEMS: dict[str, tuple[int, ...]] = {
    "avg_glucose": (50983,),
    "avg_lactate": (50868,),
    "avg_creatinine": (50912,),
}

# Charted items pooled over the first day of an ICU stay (output name: item ids).
VITAL_ITEMS: dict[str, tuple[int, ...]] = {
    "avg_heart_rate": (211, 220045),
    "avg_sbp": (51, 442, 455, 6701, 220179, 220050),
    "avg_dbp": (456, 443, 220180, 220051),
    "avg_temp": (223761, 678),
}

# The same vital groups under the short names used by monitoring outputs.
VITAL_GROUPS: dict[str, tuple[int, ...]] = {
    "heart_rate": VITAL_ITEMS["avg_heart_rate"],
    "sbp": VITAL_ITEMS["avg_sbp"],
    "dbp": VITAL_ITEMS["avg_dbp"],
    "temp": VITAL_ITEMS["avg_temp"],
}

# Diagnosis code ranges over the integer of a code's digits (inclusive bounds).
CODE_RANGES: dict[str, tuple[int, int]] = {
    "has_diabetes": (25000, 25099),
    "has_cardiac": (41000, 41499),
}

# First-day windows: hours after the anchor time, both ends inclusive.
FIRST_DAY_HOURS = 24

# Label and its default cap (hours); stays above the cap are dropped.
LABEL = "los_hours"
LABEL_CAP_HOURS = 720.0

ID_COLUMNS = ("icustay_id", "subject_id", "hadm_id")

NUMERIC_FEATURES = (
    "age", "is_male", "num_diagnoses", "has_diabetes", "has_cardiac",
    "avg_glucose", "avg_lactate", "avg_creatinine",
    "avg_heart_rate", "avg_sbp", "avg_dbp", "avg_temp",
)

CATEGORY_FEATURES = ("ethnicity", "admission_type", "insurance", "marital_status")

# Never used as model inputs.
EXCLUDED_FROM_FEATURES = ("icustay_id", "subject_id", "hadm_id", "intime", "outtime", "los_hours")

STAY_FEATURE_COLUMNS = (
    "icustay_id", "subject_id", "hadm_id", "los_hours",
    "age", "is_male", "ethnicity", "admission_type", "insurance", "marital_status",
    "num_diagnoses", "has_diabetes", "has_cardiac",
    "avg_glucose", "avg_lactate", "avg_creatinine",
    "avg_heart_rate", "avg_sbp", "avg_dbp", "avg_temp",
)
