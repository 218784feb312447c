"""Jobs that build the stay feature table and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.expressions import code_digits, hours_between, in_closed_range
from staylens.plans import features as feat
from staylens.plans import preset
from staylens.sources.tables import Tables


def build_stay_features(spark: SparkSession, base_dir: str, *, keep_times: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    return feat.stay_features(
        t.icustays, t.patients, t.admissions, t.diagnoses_icd, t.d_icd_diagnoses,
        t.labevents, t.chartevents, keep_times=keep_times,
    )


def stay_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feature row per closed ICU stay (the flagship table)."""
    return build_stay_features(spark, base_dir)


def stay_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length in hours of every closed ICU stay."""
    return feat.stay_durations(Tables(spark, base_dir).icustays)


def stay_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, sex flag and categories per admission of a known person."""
    t = Tables(spark, base_dir)
    return feat.demographics(t.patients, t.admissions)


def diagnosis_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct known codes and diabetes / cardiac row counts per admission."""
    t = Tables(spark, base_dir)
    return feat.diagnosis_summary(t.diagnoses_icd, t.d_icd_diagnoses)


def first_day_lab_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-day lab means and valued-result count per admission."""
    t = Tables(spark, base_dir)
    return feat.lab_summary(t.labevents, t.admissions)


def first_day_vitals_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-day pooled vital means and valued-row count per ICU stay."""
    t = Tables(spark, base_dir)
    return feat.vitals_summary(t.chartevents, t.icustays)


def vitals_window_summary(spark: SparkSession, base_dir: str, hours: float = 48) -> DataFrame:
    """The vitals summary over the first ``hours`` of each stay (48 by default)."""
    t = Tables(spark, base_dir)
    return feat.vitals_summary(t.chartevents, t.icustays, end_hours=hours, count_name="vitals_count")


def lab_window_summary(spark: SparkSession, base_dir: str, start_hours: float = -6, end_hours: float = 48) -> DataFrame:
    """The lab summary over a moved window (6 h before to 48 h after admission)."""
    t = Tables(spark, base_dir)
    return feat.lab_summary(t.labevents, t.admissions, start_hours=start_hours, end_hours=end_hours,
                            count_name="lab_count")


def first_day_lab_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lab row in its admission's first 24 hours, with its offset in hours."""
    t = Tables(spark, base_dir)
    ev = t.labevents.select("row_id", "hadm_id", "itemid", "charttime", "valuenum")
    rows = feat.window_events(ev, t.admissions, "hadm_id", "admittime", 0, preset.FIRST_DAY_HOURS, valued_only=False)
    return rows.select(
        "row_id", "hadm_id", "itemid", "charttime", "valuenum", "admittime",
        hours_between(F.col("admittime"), F.col("charttime")).alias("hours_from_admit"),
    )


def first_day_chart_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every charted row in its stay's first 24 hours, with its offset in hours."""
    t = Tables(spark, base_dir)
    ev = t.chartevents.select("row_id", "icustay_id", "itemid", "charttime", "valuenum")
    rows = feat.window_events(ev, t.icustays, "icustay_id", "intime", 0, preset.FIRST_DAY_HOURS, valued_only=False)
    return rows.select(
        "row_id", "icustay_id", "itemid", "charttime", "valuenum", "intime",
        hours_between(F.col("intime"), F.col("charttime")).alias("hours_from_intime"),
    )


def first_day_item_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stay and charted item: first-day count, mean, min, max, first time."""
    t = Tables(spark, base_dir)
    ev = t.chartevents.select("icustay_id", "itemid", "charttime", "valuenum")
    rows = feat.window_events(ev, t.icustays, "icustay_id", "intime", 0, preset.FIRST_DAY_HOURS)
    return rows.groupBy("icustay_id", "itemid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("valuenum").alias("avg_value"),
        F.min("valuenum").alias("min_value"),
        F.max("valuenum").alias("max_value"),
        F.min("charttime").alias("first_charttime"),
    )


def lab_item_first_day_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per admission and lab item: first-day count, mean, min, max, abnormal count."""
    t = Tables(spark, base_dir)
    ev = t.labevents.select("hadm_id", "itemid", "charttime", "valuenum", "flag")
    rows = feat.window_events(ev, t.admissions, "hadm_id", "admittime", 0, preset.FIRST_DAY_HOURS)
    return rows.groupBy("hadm_id", "itemid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("valuenum").alias("avg_value"),
        F.min("valuenum").alias("min_value"),
        F.max("valuenum").alias("max_value"),
        F.sum(F.when(F.col("flag") == F.lit("abnormal"), 1).otherwise(0)).cast("long").alias("abnormal"),
    )


def diagnoses_in_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis rows whose code is in the dictionary (one copy per dictionary row)."""
    t = Tables(spark, base_dir)
    dx = t.diagnoses_icd.select("row_id", "subject_id", "hadm_id", "seq_num", "icd9_code")
    return feat.dictionary_matches(dx, t.d_icd_diagnoses).select(
        "row_id", "subject_id", "hadm_id", "seq_num", "icd9_code"
    )


def diagnosis_code_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each diagnosis code's digits as an integer and its diabetes / cardiac flags."""
    t = Tables(spark, base_dir)
    dx = t.diagnoses_icd.select("row_id", "hadm_id", "icd9_code")
    digits = code_digits(F.col("icd9_code"))
    (d_lo, d_hi), (c_lo, c_hi) = preset.CODE_RANGES["has_diabetes"], preset.CODE_RANGES["has_cardiac"]
    return dx.select(
        "row_id", "hadm_id", "icd9_code", digits.alias("code_digits"),
        in_closed_range(digits, d_lo, d_hi).alias("is_diabetes"),
        in_closed_range(digits, c_lo, c_hi).alias("is_cardiac"),
    )


def diagnosis_code_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dictionary code: billed admissions and rows, titles, range flags."""
    t = Tables(spark, base_dir)
    titles = t.d_icd_diagnoses.where(F.col("icd9_code").isNotNull()).groupBy("icd9_code").agg(
        F.min("short_title").alias("short_title"), F.min("long_title").alias("long_title")
    )
    usage = (
        t.diagnoses_icd.where(F.col("icd9_code").isNotNull())
        .groupBy("icd9_code")
        .agg(F.count_distinct("hadm_id").alias("admissions"), F.count(F.lit(1)).alias("row_count"))
    )
    digits = code_digits(F.col("icd9_code"))
    (d_lo, d_hi), (c_lo, c_hi) = preset.CODE_RANGES["has_diabetes"], preset.CODE_RANGES["has_cardiac"]
    return usage.join(titles, "icd9_code", "inner").select(
        "icd9_code", "admissions", "row_count", "short_title", "long_title",
        in_closed_range(digits, d_lo, d_hi).alias("is_diabetes"),
        in_closed_range(digits, c_lo, c_hi).alias("is_cardiac"),
    )


def stays_unmatched_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed stays without demographics and why."""
    t = Tables(spark, base_dir)
    return feat.unmatched_demographics(t.icustays, t.admissions, t.patients)


def chart_lateness_profile(spark: SparkSession, base_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per chart date: rows, rows stored more than an hour late, largest and negative delays."""
    from staylens.functions.expressions import elapsed_seconds
    from staylens.sources.ingest import one_per_row_id

    chart = Tables(spark, base_dir).chartevents.select("row_id", "charttime", "storetime")
    rows = one_per_row_id(chart.where(F.col("storetime").isNotNull()))
    delay = elapsed_seconds(F.col("charttime"), F.col("storetime"))
    return rows.select(F.to_date("charttime").alias("chart_date"), delay.alias("delay")).groupBy("chart_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col("delay") > late_after_seconds, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max("delay").alias("max_delay_seconds"),
        F.sum(F.when(F.col("delay") < 0, 1).otherwise(0)).cast("long").alias("negative_rows"),
    )


def stays_per_item_approx(spark: SparkSession, base_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Per charted item: exact row count and an approximate distinct-stay count (HyperLogLog++)."""
    chart = Tables(spark, base_dir).chartevents.select("itemid", "icustay_id").where(F.col("icustay_id").isNotNull())
    per_item = chart.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("icustay_id", relative_sd).alias("_stays"),
    )
    return per_item.select("itemid", "row_count", F.least(F.col("_stays"), F.col("row_count")).alias("stays"))


def vitals_percentiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each first-day vital group over all stays."""
    t = Tables(spark, base_dir)
    ev = t.chartevents.select("icustay_id", "itemid", "charttime", "valuenum")
    rows = feat.window_events(ev, t.icustays, "icustay_id", "intime", 0, preset.FIRST_DAY_HOURS)
    vital = None
    for name, ids in preset.VITAL_GROUPS.items():
        cond = F.col("itemid").isin(list(ids))
        vital = F.when(cond, F.lit(name)) if vital is None else vital.when(cond, F.lit(name))
    grouped = rows.withColumn("vital", vital).where(F.col("vital").isNotNull()).groupBy("vital").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("valuenum", [0.5, 0.95], accuracy).alias("_q"),
    )
    return grouped.select("vital", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
