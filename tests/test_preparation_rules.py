"""Small cases that pin down exact ranks, quotas, names, schemas and shard counts."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.jobs import modeling
from staylens.jobs.spark_sql import HOSPITAL_STAYS_SQL
from staylens.model import regressor
from staylens.model.regressor import FitConfig, fit
from staylens.operators.aggregates import exact_quantiles
from staylens.plans.prepare import indicator_names
from staylens.plans.split import bin_column, decile_probabilities, merge_repeats, stratum_quotas
from staylens.plans.training import prepare_training_set
from staylens.sources.schemas import SCHEMAS
from staylens.sources.tables import read_stream, read_table, sql_source


@pytest.mark.parametrize("in_memory", [0, 1000])
@pytest.mark.parametrize("n", [91, 171, 341])
def test_label_on_an_edge_falls_in_the_lower_bin(spark, n, in_memory):
    rows = spark.range(1, n + 1).select(F.col("id").cast("double").alias("y"))
    found = exact_quantiles(rows, ["y"], decile_probabilities(), in_memory_max_values=in_memory)
    edges = merge_repeats([r["quantile"] for r in found.orderBy("prob_index").collect()])
    bins = {int(r["y"]): r["b"] for r in rows.select("y", bin_column(F.col("y"), edges).alias("b")).collect()}
    # Label y stands at rank y - 1; edge i at rank (n - 1) i / 10.
    assert bins == {y: sum(10 * (y - 1) > (n - 1) * i for i in range(1, 10)) for y in range(1, n + 1)}


def test_quota_rules():
    assert stratum_quotas({0: 10, 1: 1}, 0.3, of_total=True) == {0: 4, 1: 0}
    assert stratum_quotas({0: 10, 1: 1}, 0.3) == {0: 3, 1: 1}


def test_indicator_names_are_unique_without_case():
    names = indicator_names([("c", "A"), ("c", "A__2"), ("c", "a")])
    assert len({n.lower() for n in names}) == 3


@pytest.mark.parametrize("change", ["narrower", "wider", "missing"])
def test_stored_schema_must_match(spark, change):
    folder = tempfile.mkdtemp(prefix="schema-test-")
    rows = spark.createDataFrame([], SCHEMAS["labevents"])
    rows = {"narrower": lambda: rows.withColumn("hadm_id", F.col("hadm_id").cast("int")),
            "wider": lambda: rows.withColumn("itemid", F.col("itemid").cast("long")),
            "missing": lambda: rows.drop("valuenum")}[change]()
    rows.write.parquet(os.path.join(folder, "labevents.parquet"))
    column = {"narrower": "hadm_id", "wider": "itemid", "missing": "valuenum"}[change]
    for read in (read_table, read_stream):
        with pytest.raises(ValueError, match=column):
            read(spark, folder, "labevents")


@pytest.mark.parametrize("shards", [3, 33, 100])
def test_every_shard_count_fits_reproducibly(spark, shards):
    rows = spark.range(60).select(
        F.col("id").alias("icustay_id"), F.array((F.col("id") / 60).cast("float")).alias("features"),
        F.col("id").cast("float").alias("label"))
    config = FitConfig(hidden_dims=(4,), epochs=2, shards=shards)
    first, second = fit(rows, config), fit(rows.repartition(5), config)
    assert np.array_equal(first.model.theta, second.model.theta)
    assert np.isfinite(first.model.theta).all()


def test_shards_grow_with_the_rows(spark, monkeypatch):
    rows = spark.range(60).select(
        F.col("id").alias("icustay_id"), F.array((F.col("id") / 60).cast("float")).alias("features"),
        F.col("id").cast("float").alias("label"))
    thetas = {n: fit(rows, FitConfig(hidden_dims=(4,), epochs=1, shards=n)).model.theta.tobytes() for n in (2, 6)}
    config = FitConfig(hidden_dims=(4,), epochs=1)
    assert fit(rows, config).model.theta.tobytes() == thetas[2]
    monkeypatch.setattr(regressor, "SHARD_ROWS", 10)
    assert fit(rows, config).model.theta.tobytes() == thetas[6]


def test_training_set_from_sql_keeps_every_valid_row(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = modeling.training_set_from_sql(spark, base).collect()
    source = spark.sql(modeling.HOSPITAL_STAYS_SQL).where("hospital_hours > 0").count()
    assert len(rows) == source
    assert sum(r["split"] == "val" for r in rows) == -(-3 * source // 10)


def test_only_listed_items_are_joined(spark, data_root):
    from staylens.jobs.features import stay_features

    plan = stay_features(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("itemid") and "220045" in plan and "50983" in plan
    filters = [line for line in plan.splitlines() if "Filter" in line and "itemid" in line]
    assert len(filters) >= 2


def test_the_callers_label_and_id_are_no_inputs(spark):
    rows = spark.createDataFrame([(i, 10.0 + i, i % 3, "ab"[i % 2]) for i in range(40)], "visit long, hours double, age int, kind string")
    made = prepare_training_set(rows, id_col="visit", label="hours", max_label=None)
    assert made.feature_names == ["age", "kind_a", "kind_b"]
    made = prepare_training_set(rows.drop("visit"), id_col=None, label="hours", max_label=None)
    assert made.feature_names == ["age", "kind_a", "kind_b"]


def test_hospital_hours_do_not_depend_on_the_time_zone(spark, data_root):
    def hours(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            return sorted(r[0] or 0 for r in sql_source(spark, os.path.join(data_root, "sf0.1"), HOSPITAL_STAYS_SQL).select("hospital_hours").collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    assert hours("UTC") == hours("America/New_York")


def test_averaging_more_often_helps_many_small_shards(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3))
    data = [(i, [float(v) for v in x[i]], float(4 * x[i, 0] + 5)) for i in range(600)]
    rows = spark.createDataFrame(data, "icustay_id bigint, features array<float>, label float")

    def error(times):
        config = FitConfig(hidden_dims=(16,), dropout=0.0, epochs=5, lr=0.02, shards=40, averages_per_epoch=times)
        result = fit(rows, config)
        assert all(np.isfinite(h["train_loss"]) for h in result.history)
        return result.model.predict(rows, ["label"]).agg(F.avg((F.col("prediction") - F.col("label")) ** 2)).first()[0]

    assert error(4) < 0.7 * error(1)
