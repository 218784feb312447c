"""Streaming jobs, run over the files present when they start (available-now).

Each call uses a new checkpoint and output folder below the session's work
folder; call the functions of :mod:`staylens.streaming.summaries` directly
with fixed folders to resume a stopped stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.modeling import example_network
from staylens.model.regressor import RegressorModel
from staylens.plans import preset
from staylens.runtime import fresh_work_path
from staylens.streaming import summaries as st
from staylens.streaming.latest import LatestTable
from staylens.streaming.predictions import stay_predictions_stream as keep_predictions


def vitals_first_day_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-day vitals summary per stay, maintained as charted rows arrive."""
    root = fresh_work_path(spark, "streams", "vitals_first_day")
    table = st.first_day_summary_stream(spark, base_dir, f"{root}/table", f"{root}/checkpoint", kind="vitals")
    return table.current().select("icustay_id", *preset.VITAL_ITEMS, "vitals_count_24h")


def labs_first_day_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-day lab summary per admission, maintained as lab rows arrive."""
    root = fresh_work_path(spark, "streams", "labs_first_day")
    table = st.first_day_summary_stream(spark, base_dir, f"{root}/table", f"{root}/checkpoint", kind="labs")
    return table.current().select("hadm_id", *preset.LAB_ITEMS, "lab_count_24h")


def hourly_vitals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly vital-sign statistics per stay, deduplicated by row id."""
    root = fresh_work_path(spark, "streams", "hourly_vitals")
    table = st.hourly_vitals_stream(spark, base_dir, f"{root}/table", f"{root}/checkpoint")
    return table.current().select("icustay_id", "vital", "window_start", "readings", "avg_value", "min_value",
                                  "max_value")


def stay_features_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stay feature table kept current by merging streamed measurements."""
    root = fresh_work_path(spark, "streams", "stay_features_upsert")
    table = st.stay_features_upsert_stream(spark, base_dir, f"{root}/table", f"{root}/sums", f"{root}/checkpoint")
    return table.current().select(*preset.STAY_FEATURE_COLUMNS)


def compact_checked(table: LatestTable, snapshot_path: str) -> LatestTable:
    """``table`` rewritten with one stored row per key; fails if readers would see other rows.

    The old log stays as it is, so a stopped run is repeated with a new folder.
    """
    snapshot = table.compact(snapshot_path)
    before, after = table.current(), snapshot.current()
    stored = snapshot.spark.read.parquet(snapshot_path).count()
    if stored != after.count() or not (before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()):
        raise RuntimeError("the compacted table differs from its version log")
    return snapshot


def stay_features_upsert_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged stay feature table, rewritten without old versions and then kept current as before."""
    root = fresh_work_path(spark, "streams", "stay_features_upsert_compaction")
    state = f"{root}/sums", f"{root}/checkpoint"
    log = st.stay_features_upsert_stream(spark, base_dir, f"{root}/table", *state)
    compact_checked(log, f"{root}/compacted")
    table = st.stay_features_upsert_stream(spark, base_dir, f"{root}/compacted", *state)
    return table.current().select(*preset.STAY_FEATURE_COLUMNS)


def stay_predictions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current prediction of a stored network for every stay, from its age and first-day heart rate."""
    root = fresh_work_path(spark, "streams", "stay_predictions")
    example_network(2, age=0, heart_rate=1).save(spark, f"{root}/network")
    table = keep_predictions(spark, base_dir, f"{root}/table", f"{root}/checkpoint",
                             RegressorModel.load(spark, f"{root}/network"), {"age": 65.0, "avg_heart_rate": 85.0})
    return table.current().select("icustay_id", "is_open", "readings", "age", "avg_heart_rate", "prediction")
