"""Jobs that load raw files into clean, deduplicated tables and reload features."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.features import build_stay_features
from staylens.plans.prepare import require_column
from staylens.plans import preset
from staylens.runtime import fresh_work_path, work_path
from staylens.sources.cache import materialize, parquet_sink, parquet_source, write_complete
from staylens.sources.ingest import flag_diagnoses, one_per_row_id, read_routed, route_by_stay
from staylens.sources.tables import Tables, sql_source, read_table
from staylens.jobs.spark_sql import HOSPITAL_STAYS_SQL


def labevents_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per lab ``row_id``, written as a clean table; returns it."""
    clean = one_per_row_id(read_table(spark, base_dir, "labevents"))
    out = write_complete(spark, clean, fresh_work_path(spark, "ingest", "labevents"))
    return spark.read.parquet(out)


def chartevents_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per charted ``row_id`` with a known stay; others quarantined.

    Both tables are written in one pass below one build folder, as
    ``table=clean`` and ``table=quarantine``; returns the clean table.
    """
    t = Tables(spark, base_dir)
    rows = one_per_row_id(t.chartevents)
    root = fresh_work_path(spark, "ingest", "chartevents")
    data = write_complete(spark, route_by_stay(rows, t.icustays), root, partition_by="table")
    return read_routed(spark, data, "clean")


def diagnoses_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis rows flagged for dictionary membership and repeats; written and returned."""
    t = Tables(spark, base_dir)
    flagged = flag_diagnoses(t.diagnoses_icd, t.d_icd_diagnoses)
    out = write_complete(spark, flagged, fresh_work_path(spark, "ingest", "diagnoses_icd"))
    return spark.read.parquet(out)


def feature_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the stay feature table, read it back with its schema, require the label."""
    features = build_stay_features(spark, base_dir)
    path = fresh_work_path(spark, "feature_table")
    parquet_sink(features, path)
    return read_feature_table(spark, path, features.schema)


def read_feature_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored feature table; fails with an error naming ``los_hours`` if absent."""
    df = parquet_source(spark, path, schema)
    require_column(df, preset.LABEL)
    return df


def cached_stay_features(spark: SparkSession, base_dir: str, cache_path: str | None = None) -> DataFrame:
    """The stay feature table through the Parquet cache at ``cache_path``; without a path nothing is cached."""
    return materialize(spark, lambda: build_stay_features(spark, base_dir), cache_path)


def stay_features_cached(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stay feature table, cached in the session's work folder under a digest of the source folder."""
    key = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()
    return cached_stay_features(spark, base_dir, work_path(spark, "cache", key))


def custom_sql_features(spark: SparkSession, base_dir: str, sql: str = HOSPITAL_STAYS_SQL) -> DataFrame:
    """Caller-supplied Spark SQL over the registered tables as the feature table.

    The default text asks for hospital stays instead of intensive-care stays.
    """
    return sql_source(spark, base_dir, sql)
