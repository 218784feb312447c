"""Streaming first-day summaries, hourly vitals and the upserted feature table.

Measurement tables arrive as a stream of files; the anchor tables (stays,
admissions, patients, diagnoses) are static.  No watermark is set: a row
that arrives late, whatever its storage time, still updates its key, which
keeps every key's aggregation state (a few sums and counts per stay or
admission, or one row id per charted row for deduplication).  Progress and
state live in the checkpoint folder, so a stopped query resumes without
losing or double-counting rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.joins import (
    DEFAULT_BROADCAST_MAX_ROWS, hot_keys, seconds_interval, shuffle_partitions, sized_broadcast, split_join,
)
from staylens.plans import features as feat
from staylens.plans import preset
from staylens.runtime import cut_lineage
from staylens.sources.tables import read_present, read_stream, read_table
from staylens.streaming.latest import LatestTable

HOUR = 3600
# Versions of successive batches lie this far apart, leaving room for refreshes between them.
BATCH_STEP = 1_000_000


def windowed_stream_rows(
    events: DataFrame, anchors: DataFrame, key: str, anchor_time: str, hours: float,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS, backlog: Callable[[], DataFrame | None] = lambda: None,
) -> DataFrame:
    """Valued stream rows within ``[anchor, anchor + hours]`` of their static anchor.

    The anchors are broadcast when a bounded count proves them few.  Otherwise every
    micro-batch joins them by a shuffle, in which keys that own much of the ``backlog``
    (the rows that wait when the stream starts, and make its largest batches) are split.
    """
    a = anchors.select(key, anchor_time).where(F.col(key).isNotNull())
    ev = events.where(F.col("valuenum").isNotNull() & F.col(key).isNotNull())
    small = sized_broadcast(a, broadcast_max_rows)
    if small is not None:
        joined = ev.join(small, key, "inner")
    else:
        waiting = backlog()
        joined = split_join(ev, a, key, None if waiting is None else hot_keys(waiting, key, shuffle_partitions(a)))
    return joined.where(
        (F.col("charttime") >= F.col(anchor_time))
        & (F.col("charttime") <= F.col(anchor_time) + seconds_interval(int(hours * HOUR)))
    )


def _group_label(item_sets: Mapping[str, Sequence[int]]) -> Column:
    expr = None
    for name, ids in item_sets.items():
        cond = F.col("itemid").isin(list(ids))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def run_to_end(query_df: DataFrame, checkpoint: str, on_batch, *, available_now: bool = True, timeout: float | None = None):
    """Run an update-mode stream through ``on_batch(df, batch_id)`` until the
    files present at start are processed (``availableNow``), or keep it
    running and return the query handle."""
    writer = query_df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination(timeout)
        if q.exception() is not None:
            raise q.exception()
        return q
    return writer.start()


def first_day_summary_stream(
    spark: SparkSession, base_dir: str, target: str, checkpoint: str, *, kind: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> LatestTable:
    """Keep the first-day vitals (``kind='vitals'``) or labs (``kind='labs'``)
    summary current in a :class:`LatestTable` at ``target``."""
    if kind == "vitals":
        source = "chartevents"
        anchors, key, anchor_time = read_table(spark, base_dir, "icustays"), "icustay_id", "intime"
        items, count_name = preset.VITAL_ITEMS, "vitals_count_24h"
    elif kind == "labs":
        source = "labevents"
        anchors, key, anchor_time = read_table(spark, base_dir, "admissions"), "hadm_id", "admittime"
        items, count_name = preset.LAB_ITEMS, "lab_count_24h"
    else:
        raise ValueError(f"unknown summary kind {kind!r}")
    events = read_stream(spark, base_dir, source, max_files_per_trigger)
    rows = windowed_stream_rows(events.select(key, "itemid", "charttime", "valuenum"), anchors, key, anchor_time,
                                preset.FIRST_DAY_HOURS, broadcast_max_rows, lambda: read_present(spark, base_dir, source))
    aggs = [F.avg(F.when(F.col("itemid").isin(list(ids)), F.col("valuenum"))).alias(n) for n, ids in items.items()]
    summary = rows.groupBy(key).agg(*aggs, F.count(F.lit(1)).alias(count_name))
    table = LatestTable(spark, target, [key])
    run_to_end(summary, checkpoint, table.write_batch, available_now=available_now)
    return table


def hourly_vitals_stream(
    spark: SparkSession, base_dir: str, target: str, checkpoint: str, *,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> LatestTable:
    """Per stay, vital group and clock hour: readings, mean, min and max.

    Rows with the same ``row_id`` count once (streaming deduplication).
    """
    events = read_stream(spark, base_dir, "chartevents", max_files_per_trigger)
    vital = _group_label(preset.VITAL_GROUPS)
    rows = (
        events.select("row_id", "icustay_id", "itemid", "charttime", "valuenum")
        .where(F.col("icustay_id").isNotNull() & F.col("valuenum").isNotNull())
        .withColumn("vital", vital)
        .where(F.col("vital").isNotNull())
        .dropDuplicates(["row_id"])
    )
    hourly = rows.groupBy("icustay_id", "vital", F.window("charttime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("valuenum").alias("avg_value"),
        F.min("valuenum").alias("min_value"), F.max("valuenum").alias("max_value"),
    ).select("icustay_id", "vital", F.col("w.start").alias("window_start"),
             "readings", "avg_value", "min_value", "max_value")
    table = LatestTable(spark, target, ["icustay_id", "vital", "window_start"])
    run_to_end(hourly, checkpoint, table.write_batch, available_now=available_now)
    return table


def _static_stay_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed stays with label, demographics and diagnosis counts (no measurements)."""
    icu = read_table(spark, base_dir, "icustays")
    stays = feat.stay_durations(icu)
    demo = feat.demographics(read_table(spark, base_dir, "patients"), read_table(spark, base_dir, "admissions"))
    dx = feat.diagnosis_summary(read_table(spark, base_dir, "diagnoses_icd"), read_table(spark, base_dir, "d_icd_diagnoses"))
    return stays.join(demo, ["hadm_id", "subject_id"], "left").join(dx, "hadm_id", "left")


def _pivot_means(summaries: DataFrame, kind: str, key: str, item_sets: Mapping[str, Sequence[int]]) -> DataFrame:
    rows = summaries.where(F.col("kind") == kind)
    aggs = [
        (F.sum(F.when(F.col("grp") == name, F.col("total"))) / F.sum(F.when(F.col("grp") == name, F.col("n")))).alias(name)
        for name in item_sets
    ]
    return rows.groupBy(F.col("key").alias(key)).agg(*aggs)


def stay_features_upsert_stream(
    spark: SparkSession, base_dir: str, target: str, summaries_path: str, checkpoint: str, *,
    available_now: bool = True, max_files_per_trigger: int | None = None, buckets: int = 16,
) -> LatestTable:
    """Keep the stay feature table current as charted and lab rows arrive.

    Both measurement streams feed one stateful aggregation keyed by
    (kind, key, item group), so micro-batches are applied one after the other.
    Each batch stores the changed sums, then rebuilds the feature rows of just
    the affected stays (by ``icustay_id`` for vitals, by ``hadm_id`` for labs)
    and merges them into the target by ``icustay_id``.  Both tables are stored in
    ``buckets`` by key, of which a batch reads only those it touches.
    """
    icu = read_table(spark, base_dir, "icustays")
    adm = read_table(spark, base_dir, "admissions")
    chart = windowed_stream_rows(read_stream(spark, base_dir, "chartevents", max_files_per_trigger)
                                 .select("icustay_id", "itemid", "charttime", "valuenum"),
                                 icu, "icustay_id", "intime", preset.FIRST_DAY_HOURS,
                                 backlog=lambda: read_present(spark, base_dir, "chartevents"))
    labs = windowed_stream_rows(read_stream(spark, base_dir, "labevents", max_files_per_trigger)
                                .select("hadm_id", "itemid", "charttime", "valuenum"),
                                adm, "hadm_id", "admittime", preset.FIRST_DAY_HOURS,
                                backlog=lambda: read_present(spark, base_dir, "labevents"))
    v_rows = chart.select(F.lit("v").alias("kind"), F.col("icustay_id").alias("key"),
                          _group_label(preset.VITAL_ITEMS).alias("grp"), "valuenum")
    l_rows = labs.select(F.lit("l").alias("kind"), F.col("hadm_id").alias("key"),
                         _group_label(preset.LAB_ITEMS).alias("grp"), "valuenum")
    sums = v_rows.unionByName(l_rows).where(F.col("grp").isNotNull()).groupBy("kind", "key", "grp").agg(
        F.sum("valuenum").alias("total"), F.count(F.lit(1)).alias("n")
    )

    base = _static_stay_base(spark, base_dir).persist()
    sum_table = LatestTable(spark, summaries_path, ["kind", "key", "grp"], bucket_by=["kind", "key"], buckets=buckets)
    feature_table = LatestTable(spark, target, ["icustay_id"], buckets=buckets)
    columns = list(preset.STAY_FEATURE_COLUMNS)

    def rows_for(stays: DataFrame) -> DataFrame:
        if sum_table.exists():
            wanted = stays.select(F.lit("v").alias("kind"), F.col("icustay_id").alias("key")).unionByName(
                stays.select(F.lit("l").alias("kind"), F.col("hadm_id").alias("key"))
            ).distinct()
            current = sum_table.current_for(wanted, on=["kind", "key"])
            lab_means = _pivot_means(current, "l", "hadm_id", preset.LAB_ITEMS)
            vit_means = _pivot_means(current, "v", "icustay_id", preset.VITAL_ITEMS)
            stays = stays.join(lab_means, "hadm_id", "left").join(vit_means, "icustay_id", "left")
        else:
            for name in [*preset.LAB_ITEMS, *preset.VITAL_ITEMS]:
                stays = stays.withColumn(name, F.lit(None).cast("double"))
        return stays.select(*columns)

    if not feature_table.exists():
        feature_table.write_batch(rows_for(base), 0)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        sum_table.write_batch(changed, batch_id + 1)
        v_keys = changed.where(F.col("kind") == "v").select(F.col("key").alias("icustay_id")).distinct()
        l_keys = changed.where(F.col("kind") == "l").select(F.col("key").alias("hadm_id")).distinct()
        affected = base.join(v_keys, "icustay_id", "left_semi").unionByName(
            base.join(l_keys, "hadm_id", "left_semi")
        ).dropDuplicates(["icustay_id"])
        feature_table.write_batch(rows_for(affected), (batch_id + 1) * BATCH_STEP)
        changed.unpersist()

    run_to_end(sums, checkpoint, on_batch, available_now=available_now)
    # Stays closed, and diagnoses or demographics added, since the table was filled.
    stored = feature_table.current().select(*columns)
    changed = cut_lineage(rows_for(base).exceptAll(stored))
    if not changed.isEmpty():
        feature_table.write_batch(changed, feature_table.last_version() + 1)
    base.unpersist()
    return feature_table
