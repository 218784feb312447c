"""Predicted lengths of stay, kept current while charted rows arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.expressions import nan_to_null
from staylens.model.regressor import RegressorModel
from staylens.plans import features as feat
from staylens.plans import preset
from staylens.sources.tables import read_present, read_stream, read_table
from staylens.streaming.latest import LatestTable
from staylens.streaming.summaries import run_to_end, windowed_stream_rows


def stay_predictions_stream(
    spark: SparkSession, base_dir: str, target: str, checkpoint: str, model: RegressorModel,
    fills: Mapping[str, float], *, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> LatestTable:
    """One current prediction per stay with first-day readings, open stays included.

    ``model`` takes ``age`` and ``avg_heart_rate``; missing values are replaced by
    the stored ``fills``, never by statistics of the arriving rows.
    """
    icu = read_table(spark, base_dir, "icustays")
    people = feat.demographics(read_table(spark, base_dir, "patients"), read_table(spark, base_dir, "admissions"))
    stays = icu.join(people, ["hadm_id", "subject_id"], "left").select(
        "icustay_id", F.col("outtime").isNull().alias("is_open"), F.col("age").cast("long").alias("age"))
    events = read_stream(spark, base_dir, "chartevents", max_files_per_trigger)
    rows = windowed_stream_rows(events.select("icustay_id", "itemid", "charttime", "valuenum"), icu, "icustay_id",
                                "intime", preset.FIRST_DAY_HOURS, backlog=lambda: read_present(spark, base_dir, "chartevents"))
    heart_rate = F.when(F.col("itemid").isin(list(preset.VITAL_ITEMS["avg_heart_rate"])), F.col("valuenum"))
    summary = rows.groupBy("icustay_id").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(heart_rate).alias("avg_heart_rate"))
    table = LatestTable(spark, target, ["icustay_id"])

    def filled(name: str) -> Column:
        return F.coalesce(nan_to_null(F.col(name).cast("double")), F.lit(float(fills[name])))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known = batch.join(stays, "icustay_id").withColumn("features", F.array(filled("age"), filled("avg_heart_rate")))
        keep = ["icustay_id", "is_open", "readings", "age", "avg_heart_rate"]
        table.write_batch(model.predict(known, keep), batch_id)

    run_to_end(summary, checkpoint, on_batch, available_now=available_now)
    return table
