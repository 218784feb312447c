"""Descriptive reports over the stay feature table and its preprocessed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.losses import loss_summary
from staylens.jobs.prepare import materialized_features, preprocessed
from staylens.plans import preset
from staylens.plans.audit import audit_keys, drift
from staylens.plans.prepare import label_filter, label_outcome, numeric_feature_columns
from staylens.runtime import cut_lineage
from staylens.sources.tables import CLINICAL_TABLES, read_table

# Stays that began before this time are the early ones of the drift report.
DRIFT_SPLIT = "2106-01-01 00:00:00"


def label_filter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays kept by the label filter and those dropped, by reason."""
    features = materialized_features(spark, base_dir)
    return features.groupBy(label_outcome().alias("outcome")).agg(F.count(F.lit(1)).alias("stays"))


def missing_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stay-feature column: rows, missing rows (NULL, or NaN for DOUBLE), share."""
    features = materialized_features(spark, base_dir)
    cols = features.schema.fields

    def missing(f: T.StructField):
        c = F.col(f.name)
        cond = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    row = features.agg(F.count(F.lit(1)).alias("_n"), *[missing(f).alias(f"m{i}") for i, f in enumerate(cols)])
    stack = F.array(*[
        F.struct(F.lit(i).alias("_order"), F.lit(f.name).alias("column_name"), F.col("_n").alias("row_count"),
                 F.col(f"m{i}").alias("missing"))
        for i, f in enumerate(cols)
    ])
    out = row.select(F.explode(stack).alias("s")).select("s.*")
    return out.select(
        "column_name", "row_count", "missing", (F.col("missing") > 0).alias("has_missing"),
        (F.col("missing") / F.col("row_count")).alias("missing_share"),
    )


def baseline_by_admission_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stay length per admission type and the in-sample error of that mean."""
    rows = cut_lineage(preprocessed(spark, base_dir))
    y = F.col(preset.LABEL)
    per_type = rows.groupBy("admission_type").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg(y).alias("mean_los_hours"),
        F.stddev_pop(y).alias("rmse_type_mean"),
    )
    n = rows.count()
    return per_type.select(
        "admission_type", "stays", "mean_los_hours", "rmse_type_mean",
        (F.col("stays") / F.lit(float(n))).alias("share"),
    )


def baseline_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Losses of predicting the overall mean and the per-type mean, in sample."""
    rows = cut_lineage(preprocessed(spark, base_dir))
    y = F.col(preset.LABEL)
    overall = rows.agg(F.avg(y).alias("_overall"))
    by_type = rows.groupBy("admission_type").agg(F.avg(y).alias("_type_mean"))
    overall_mean = overall.first()[0]
    with_type = rows.select("admission_type", preset.LABEL).join(by_type, "admission_type", "left")
    a = rows.select(F.lit("overall_mean").alias("predictor"), *loss_summary(F.lit(overall_mean), y))
    b = with_type.select(F.lit("type_mean").alias("predictor"), *loss_summary(F.col("_type_mean"), y))
    return a.unionByName(b)


def feature_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation and range per numeric column."""
    rows = preprocessed(spark, base_dir)
    cols = [preset.LABEL, *numeric_feature_columns(rows)]
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = rows.agg(*aggs)
    stack = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("value_count"), F.col(f"a{i}").alias("mean"),
                 F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
        for i, c in enumerate(cols)
    ])
    return row.select(F.explode(stack).alias("s")).select("s.*")


def los_by_careunit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per first care unit: closed stays, mean / min / max length and the shares
    of stays the label filter would drop as non-positive or above the cap."""
    from staylens.plans.features import stay_durations

    icu = read_table(spark, base_dir, "icustays")
    stays = stay_durations(icu).join(icu.select("icustay_id", "first_careunit"), "icustay_id")
    y = F.col(preset.LABEL)
    return stays.groupBy("first_careunit").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg(y).alias("mean_los_hours"),
        F.min(y).alias("min_los_hours"),
        F.max(y).alias("max_los_hours"),
        F.avg(F.when(y <= 0, 1.0).otherwise(0.0)).alias("share_not_positive"),
        F.avg(F.when(y > preset.LABEL_CAP_HOURS, 1.0).otherwise(0.0)).alias("share_above_cap"),
    )


def feature_coverage_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stay source system and first-day mean: closed stays and the share with a value.

    The two bedside systems chart vitals under different item ids, so a
    feature that is often missing for one system points at an item set gap.
    """
    from staylens.jobs.features import build_stay_features

    feats = build_stay_features(spark, base_dir).join(
        read_table(spark, base_dir, "icustays").select("icustay_id", "dbsource"), "icustay_id"
    )
    names = [*preset.LAB_ITEMS, *preset.VITAL_ITEMS]
    stack = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).isNotNull().alias("present")) for n in names])
    long = feats.select("dbsource", F.explode(stack).alias("s")).select("dbsource", "s.feature", "s.present")
    return long.groupBy("dbsource", "feature").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg(F.when(F.col("present"), 1.0).otherwise(0.0)).alias("share_present"),
    )


def source_tables_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and referring column of the source tables: rows, NULLs, repeated keys and unmatched references."""
    return audit_keys({name: read_table(spark, base_dir, name) for name in CLINICAL_TABLES})


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the label and each model input have shifted between earlier and later stays."""
    stays = label_filter(materialized_features(spark, base_dir, keep_times=True))
    late = F.col("intime") >= F.lit(DRIFT_SPLIT).cast("timestamp_ntz")
    return drift(stays, late, [preset.LABEL, *preset.NUMERIC_FEATURES], preset.CATEGORY_FEATURES)
