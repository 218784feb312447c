"""The path-keyed cache, the feature-table reader and caller SQL."""

import os
import tempfile
import warnings

import pytest

from staylens.jobs.ingest import custom_sql_features, read_feature_table
from staylens.sources.cache import materialize


def test_cache_builds_once_then_reuses(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cache-test-"), "c")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumnRenamed("id", "k")

    first = sorted(r[0] for r in materialize(spark, build, path).collect())
    second = sorted(r[0] for r in materialize(spark, build, path).collect())
    assert first == second == [0, 1, 2, 3, 4] and len(calls) == 1


def test_interrupted_build_is_ignored(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cache-test-"), "c")
    spark.range(3).write.parquet(f"{path}/data-halfway")  # a build without its completion marker
    out = materialize(spark, lambda: spark.range(7), path)
    assert out.count() == 7


def test_unwritable_cache_warns_and_returns_rows(spark):
    blocker = tempfile.NamedTemporaryFile(delete=False)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = materialize(spark, lambda: spark.range(4), f"{blocker.name}/c")
    assert out.count() == 4 and caught


def test_feature_table_requires_label(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ft-test-"), "t")
    spark.createDataFrame([(1, 2.0)], "icustay_id bigint, age double").write.parquet(path)
    with pytest.raises(ValueError, match="los_hours"):
        read_feature_table(spark, path)


def test_custom_sql_sees_every_admission(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = custom_sql_features(spark, base)
    assert rows.columns == ["hospital_hours", "age", "code_rows", "insurance", "marital_status"]
    assert rows.count() == spark.read.parquet(os.path.join(base, "admissions.parquet")).count()


def test_chart_ingest_routes_each_row_once(spark, data_root):
    import pyarrow.parquet as pq

    from staylens.jobs.ingest import chartevents_ingest
    from staylens.runtime import fresh_work_path
    from staylens.sources.cache import write_complete
    from staylens.sources.ingest import one_per_row_id, read_routed, route_by_stay
    from staylens.sources.tables import Tables

    base = os.path.join(data_root, "odd")
    chart = pq.read_table(os.path.join(base, "chartevents.parquet")).to_pandas().drop_duplicates("row_id")
    stays = set(pq.read_table(os.path.join(base, "icustays.parquet")).column("icustay_id").drop_null().to_pylist())
    known = chart["icustay_id"].isin(stays)
    expected_clean = sorted(chart.loc[known, "row_id"])
    expected_quarantine = sorted(chart.loc[~known, "row_id"])
    assert expected_quarantine, "the odd tables hold rows without a known stay"

    clean = chartevents_ingest(spark, base)
    assert sorted(r[0] for r in clean.select("row_id").collect()) == expected_clean
    t = Tables(spark, base)
    data = write_complete(spark, route_by_stay(one_per_row_id(t.chartevents), t.icustays),
                          fresh_work_path(spark, "ingest-test"), partition_by="table")
    quarantine = read_routed(spark, data, "quarantine")
    assert quarantine.columns == t.chartevents.columns
    assert sorted(r[0] for r in quarantine.select("row_id").collect()) == expected_quarantine
    assert read_routed(spark, data, "clean").count() == len(expected_clean)
