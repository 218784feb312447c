"""The stay feature table and its building blocks.

Each builder is a function from DataFrames to a lazy DataFrame.  The plan
aggregates every measurement table down to one row per key *before* the final
left joins, so no join fans out, and the first-day windows are applied in the
interval join (see :mod:`staylens.operators.joins`), not by a nested loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.expressions import (
    code_digits,
    elapsed_seconds,
    flag_equals,
    hours_half_up,
    in_closed_range,
    year_difference,
)
from staylens.operators.aggregates import pooled_item_means
from staylens.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, interval_join, size_checked, sized_broadcast
from staylens.plans import preset

HOUR = 3600


def stay_durations(icustays: DataFrame) -> DataFrame:
    """Closed stays with their length in hours, the prediction label.

    Open stays (NULL ``outtime``) are dropped.  ``los_hours`` is the whole
    seconds from ``intime`` to ``outtime`` over 3600, rounded to two decimals
    with halves away from zero; zero and negative lengths are kept.
    """
    closed = icustays.where(F.col("outtime").isNotNull())
    return closed.select(
        "icustay_id", "subject_id", "hadm_id", "intime", "outtime",
        hours_half_up(elapsed_seconds(F.col("intime"), F.col("outtime"))).alias("los_hours"),
    )


def demographics(patients: DataFrame, admissions: DataFrame, *, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per admission of a known person: age, sex flag, four categories.

    ``age`` is the calendar-year difference between admission and birth (no
    birthday adjustment, no cap); ``is_male`` is 1 only for gender exactly 'M'.
    """
    people = patients.select("subject_id", "gender", "dob")
    small = sized_broadcast(people, broadcast_max_rows)
    people = small if small is not None else people
    adm = admissions.select(
        "subject_id", "hadm_id", "admittime", "ethnicity", "admission_type", "insurance", "marital_status"
    )
    joined = adm.join(people, "subject_id", "inner")
    return joined.select(
        "subject_id", "hadm_id",
        year_difference(F.col("admittime"), F.col("dob")).alias("age"),
        flag_equals(F.col("gender"), "M").alias("is_male"),
        "ethnicity", "admission_type", "insurance", "marital_status",
    )


def dictionary_copies(dictionary: DataFrame) -> DataFrame:
    """``(icd9_code, _copies)``: how many dictionary rows list each code."""
    return dictionary.where(F.col("icd9_code").isNotNull()).groupBy("icd9_code").agg(
        F.count(F.lit(1)).alias("_copies")
    )


def dictionary_matches(diagnoses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Diagnosis rows whose code is in the dictionary, as exact text.

    A code listed ``k`` times in the dictionary yields ``k`` copies of each of
    its rows, as an inner join would.  The dictionary is first reduced to
    ``(code, copies)`` so the join is many-to-one; the copies are restored
    with ``explode`` only where a code really is repeated.
    """
    copies = dictionary_copies(dictionary)
    small = sized_broadcast(copies, DEFAULT_BROADCAST_MAX_ROWS)
    copies = small if small is not None else copies
    joined = diagnoses.join(copies, "icd9_code", "inner")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")


def diagnosis_summary(
    diagnoses: DataFrame,
    dictionary: DataFrame,
    code_ranges: Mapping[str, tuple[int, int]] = preset.CODE_RANGES,
) -> DataFrame:
    """Per admission: distinct dictionary-known codes and per-range row counts.

    Each (diagnosis row, dictionary row) pair counts once in the range sums,
    so repeated rows and repeated dictionary entries both add up; the range
    columns are counts, not flags.  Codes are compared as the integer of
    their digits, so four-digit codes never fall in a five-digit range.
    """
    copies = dictionary_copies(dictionary)
    small = sized_broadcast(copies, DEFAULT_BROADCAST_MAX_ROWS)
    copies = small if small is not None else copies
    pairs = diagnoses.select("hadm_id", "icd9_code").join(copies, "icd9_code", "inner")
    pairs = pairs.withColumn("_digits", code_digits(F.col("icd9_code")))
    aggs = [F.count_distinct("icd9_code").alias("num_diagnoses")]
    for name, (low, high) in code_ranges.items():
        hit = in_closed_range(F.col("_digits"), low, high)
        aggs.append(F.sum(F.when(hit, F.col("_copies")).otherwise(F.lit(0))).cast("long").alias(name))
    return pairs.groupBy("hadm_id").agg(*aggs)


def window_events(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    anchor_time: str,
    start_hours: float,
    end_hours: float,
    *,
    event_time: str = "charttime",
    valued_only: bool = True,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Events of each anchor key charted within ``[start, end]`` hours of its anchor time."""
    ev = events.where(F.col("valuenum").isNotNull()) if valued_only else events
    an = anchors.select(key, anchor_time)
    return interval_join(
        ev, an, key, event_time, anchor_time,
        int(round(start_hours * HOUR)), int(round(end_hours * HOUR)),
        broadcast_max_rows=broadcast_max_rows,
    )


def lab_summary(
    labevents: DataFrame,
    admissions: DataFrame,
    *,
    start_hours: float = 0,
    end_hours: float = preset.FIRST_DAY_HOURS,
    items: Mapping[str, Sequence[int]] = preset.LAB_ITEMS,
    count_name: str = "lab_count_24h",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Per admission: pooled lab means and the count of valued results in a window.

    The window runs from ``admittime + start`` to ``admittime + end`` hours,
    both ends inclusive; it is not cut at discharge.
    """
    ev = labevents.select("hadm_id", "itemid", "charttime", "valuenum")
    rows = window_events(ev, admissions, "hadm_id", "admittime", start_hours, end_hours,
                         broadcast_max_rows=broadcast_max_rows)
    return pooled_item_means(rows, "hadm_id", "itemid", "valuenum", items, count_name)


def vitals_summary(
    chartevents: DataFrame,
    icustays: DataFrame,
    *,
    start_hours: float = 0,
    end_hours: float = preset.FIRST_DAY_HOURS,
    items: Mapping[str, Sequence[int]] = preset.VITAL_ITEMS,
    count_name: str = "vitals_count_24h",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Per ICU stay: pooled vital means and the count of valued charted rows.

    The window runs from ``intime + start`` to ``intime + end`` hours, both
    ends inclusive; open stays take part and the window is not cut at
    ``outtime``.  Error flags and storage times are ignored.
    """
    ev = chartevents.select("icustay_id", "itemid", "charttime", "valuenum")
    rows = window_events(ev, icustays, "icustay_id", "intime", start_hours, end_hours,
                         broadcast_max_rows=broadcast_max_rows)
    return pooled_item_means(rows, "icustay_id", "itemid", "valuenum", items, count_name)


def _listed(items: Mapping[str, Sequence[int]]) -> list[int]:
    return sorted({item for ids in items.values() for item in ids})


def stay_features(
    icustays: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
    diagnoses_icd: DataFrame,
    d_icd_diagnoses: DataFrame,
    labevents: DataFrame,
    chartevents: DataFrame,
    *,
    keep_times: bool = False,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """One feature row per closed ICU stay (the flagship feature table).

    Columns, in order: the three ids, ``los_hours``, the demographics of the
    admission that matches both the stay's ``hadm_id`` and ``subject_id``,
    the diagnosis counts and first-day lab means of the admission, and the
    first-day vital means of the stay.  Missing matches give NULLs; the
    ``*_count_24h`` columns are not output.  ``keep_times`` also keeps
    ``intime`` and ``outtime`` (for time-based fitting).
    """
    # The four sides that may be broadcast are proven small in one query.
    candidates = [
        patients.select("subject_id", "gender", "dob"),
        admissions.select("hadm_id", "admittime").where(F.col("hadm_id").isNotNull()),
        icustays.select("icustay_id", "intime").where(F.col("icustay_id").isNotNull()),
        dictionary_copies(d_icd_diagnoses),
    ]
    with size_checked(candidates, max(broadcast_max_rows, DEFAULT_BROADCAST_MAX_ROWS)):
        stays = stay_durations(icustays)
        demo = demographics(patients, admissions, broadcast_max_rows=broadcast_max_rows)
        dx = diagnosis_summary(diagnoses_icd, d_icd_diagnoses)
        # Only the listed items reach the output, so no others are joined.
        labevents = labevents.where(F.col("itemid").isin(_listed(preset.LAB_ITEMS)))
        chartevents = chartevents.where(F.col("itemid").isin(_listed(preset.VITAL_ITEMS)))
        labs = lab_summary(labevents, admissions, broadcast_max_rows=broadcast_max_rows).drop("lab_count_24h")
        vitals = vitals_summary(chartevents, icustays, broadcast_max_rows=broadcast_max_rows).drop("vitals_count_24h")

    out = (
        stays.join(demo, ["hadm_id", "subject_id"], "left")
        .join(dx, "hadm_id", "left")
        .join(labs, "hadm_id", "left")
        .join(vitals, "icustay_id", "left")
    )
    cols = list(preset.STAY_FEATURE_COLUMNS)
    if keep_times:
        cols = cols[:3] + ["intime", "outtime"] + cols[3:]
    return out.select(*cols)


def unmatched_demographics(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Closed stays that receive no demographics, with the reason.

    ``no_admission``: no admission has the stay's ``hadm_id``;
    ``subject_mismatch``: the admission belongs to another person;
    ``no_patient``: the person is not in ``patients``.
    """
    stays = icustays.where(F.col("outtime").isNotNull()).select("icustay_id", "subject_id", "hadm_id")
    adm = admissions.select("hadm_id", F.col("subject_id").alias("_adm_subject"))
    people = patients.select(F.col("subject_id").alias("_adm_subject")).distinct().withColumn("_known", F.lit(True))
    by_adm = adm.join(people, "_adm_subject", "left")
    # Per stay: does any admission with this hadm_id exist, does one match the
    # person, and does a matching one belong to a known patient.
    flags = stays.join(by_adm, "hadm_id", "left").groupBy("icustay_id", "subject_id", "hadm_id").agg(
        F.max(F.col("_adm_subject").isNotNull()).alias("_has_adm"),
        F.max(F.col("_adm_subject") == F.col("subject_id")).alias("_same"),
        F.max((F.col("_adm_subject") == F.col("subject_id")) & F.coalesce(F.col("_known"), F.lit(False))).alias("_ok"),
    )
    reason = (
        F.when(~F.coalesce(F.col("_has_adm"), F.lit(False)), F.lit("no_admission"))
        .when(~F.coalesce(F.col("_same"), F.lit(False)), F.lit("subject_mismatch"))
        .otherwise(F.lit("no_patient"))
    )
    return flags.where(~F.coalesce(F.col("_ok"), F.lit(False))).select(
        "icustay_id", "subject_id", "hadm_id", reason.alias("reason")
    )
