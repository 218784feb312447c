"""Declared column types of the seven warehouse tables.

Every reader applies these schemas instead of inferring types, so a file whose
column types differ fails the read rather than silently changing the results.
Timestamps carry no time zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PATIENTS = _schema(
    ("subject_id", _L), ("gender", _S), ("dob", _TS), ("dod", _TS), ("expire_flag", _I),
)

ADMISSIONS = _schema(
    ("hadm_id", _L), ("subject_id", _L), ("admittime", _TS), ("dischtime", _TS),
    ("deathtime", _TS), ("admission_type", _S), ("admission_location", _S),
    ("insurance", _S), ("language", _S), ("marital_status", _S), ("ethnicity", _S),
    ("diagnosis", _S), ("hospital_expire_flag", _I),
)

ICUSTAYS = _schema(
    ("icustay_id", _L), ("subject_id", _L), ("hadm_id", _L), ("dbsource", _S),
    ("first_careunit", _S), ("last_careunit", _S), ("intime", _TS), ("outtime", _TS),
)

DIAGNOSES_ICD = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I), ("icd9_code", _S),
)

D_ICD_DIAGNOSES = _schema(("icd9_code", _S), ("short_title", _S), ("long_title", _S))

LABEVENTS = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("itemid", _I), ("charttime", _TS),
    ("value", _S), ("valuenum", _D), ("valueuom", _S), ("flag", _S),
)

CHARTEVENTS = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L), ("itemid", _I),
    ("charttime", _TS), ("storetime", _TS), ("cgid", _L), ("value", _S), ("valuenum", _D),
    ("valueuom", _S), ("error", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "icustays": ICUSTAYS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "d_icd_diagnoses": D_ICD_DIAGNOSES,
    "labevents": LABEVENTS,
    "chartevents": CHARTEVENTS,
}
