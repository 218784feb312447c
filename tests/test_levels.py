"""Vocabulary tables, sparse inputs and the record of checked schemas."""


import pytest
from pyspark.sql import functions as F

from staylens.jobs.prepare import sparse_stay_features
from staylens.plans.levels import numbered_levels, sparse_features
from staylens.plans.prepare import Preprocessor, indicator_names
from staylens.sources import tables
from support import data_dir


def test_levels_are_numbered_and_named_like_a_sorted_list(spark):
    texts = ["X", "x", "X__2", "é", " x", "", "Unknown", "UNKNOWN", None]
    rows = spark.createDataFrame([(a, b) for a in texts for b in texts[:4]], "a string, b string").repartition(7)
    expected = sorted({("a", t) for t in texts if t is not None} | {("b", t) for t in texts[:4]})
    got = sorted(map(tuple, numbered_levels(rows, ["a", "b"], 5).collect()), key=lambda r: r[2])
    assert [r[:2] for r in got] == expected and [r[2] for r in got] == list(range(5, 5 + len(expected)))
    assert [r[3] for r in got] == indicator_names(expected)
    assert all(r[4] == (4 if r[0] == "a" else 9) for r in got)
    assert numbered_levels(rows.limit(0), ["a"]).count() == 0


def test_a_column_with_very_many_levels(spark):
    n = 300_000
    rows = spark.range(2 * n).select("id", F.when(F.col("id") % 2 == 0, F.format_string("t%07d", "id")).otherwise("same").alias("text"))
    levels = numbered_levels(rows, ["text"], 1)
    sparse = sparse_features(rows.withColumn("zero", F.lit(0)), ["zero"], ["text"], levels, ["id"])
    # Even ids have a level of their own, in order of id after the shared one.
    place = F.when(F.col("id") % 2 == 0, F.col("id") / 2 + 2).otherwise(F.lit(1)).cast("long")
    assert sparse.where((F.size("indices") != 1) | (F.col("indices")[0] != place) | (F.col("values")[0] != 1)).isEmpty()
    assert sparse.count() == 2 * n


@pytest.mark.parametrize("broadcast_levels", [500_000, 0])
def test_sparse_inputs_equal_dense_ones(spark, monkeypatch, broadcast_levels):
    monkeypatch.setattr("staylens.plans.levels.MAX_BROADCAST_LEVELS", broadcast_levels)
    base = data_dir("sf0.001")
    sparse = {r["icustay_id"]: r for r in sparse_stay_features(spark, base).collect()}
    from staylens.jobs.features import build_stay_features

    told = tables.read_table(spark, base, "admissions").select("hadm_id", F.trim(F.lower("diagnosis")).alias("diagnosis"))
    features = build_stay_features(spark, base).join(told, "hadm_id", "left").checkpoint()
    dense = Preprocessor(one_hot=True).fit(features).assemble(features).collect()
    assert len(dense) == len(sparse)
    for row in dense:
        kept = [(i, v) for i, v in enumerate(row["features"]) if v != 0]
        assert list(zip(sparse[row["icustay_id"]]["indices"], sparse[row["icustay_id"]]["values"])) == kept


def test_schemas_are_checked_once_for_each_version(spark, monkeypatch, tmp_path):
    opened = []
    reader = type(spark.read)
    plain = reader.option
    monkeypatch.setattr(reader, "option", lambda self, key, value: (opened.append(1) if key == "mergeSchema" else None, plain(self, key, value))[1])
    rows = tables.read_table(spark, data_dir("sf0.001"), "patients")
    rows.write.parquet(f"{tmp_path}/patients.parquet")
    opened.clear()
    for _ in range(3):
        tables.read_table(spark, str(tmp_path), "patients")
    assert len(opened) == 1
    rows.limit(1).withColumn("expire_flag", F.lit("no")).write.mode("append").parquet(f"{tmp_path}/patients.parquet")
    with pytest.raises(Exception, match="expire_flag"):
        tables.read_table(spark, str(tmp_path), "patients")
