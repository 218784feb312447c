"""Single-operator cases with small hand-made inputs."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.functions.losses import loss_summary
from staylens.model.network import Architecture, initial_parameters, numerical_gradient, train_step_gradient
from staylens.model.regressor import EarlyStopping, _first_rows
from staylens.operators.joins import interval_join
from staylens.operators.ranking import exact_positions, hash_order
from staylens.plans.prepare import Preprocessor, fill_statistics, indicator_names, label_filter
from staylens.plans.split import (
    bin_column, epoch_batches, quantile_edges, stratified_split, stratum_quotas, validation_total,
)
from staylens.sources.tables import read_table


def test_label_filter_keeps_positive_capped(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-1.0,), (0.0,), (0.01,), (720.0,), (720.01,)], "los_hours double")
    assert sorted(r[0] for r in label_filter(df).collect()) == [0.01, 720.0]
    with pytest.raises(ValueError, match="los_hours"):
        label_filter(df.withColumnRenamed("los_hours", "y"))
    with pytest.raises(ValueError):
        label_filter(df, max_label="abc")


@pytest.mark.parametrize("method,expected", [("median", 2.5), ("mean", 4.0)])
def test_fill_values(spark, method, expected):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x bigint")
    row = fill_statistics(df, ["x"], method).first()
    assert math.isclose(row["fill_value"], expected)
    assert (row["missing_rows"], row["present_rows"]) == (1, 4)


def test_unknown_fill_method_fails(spark):
    df = spark.createDataFrame([(1.0, 2)], "los_hours double, x bigint")
    with pytest.raises(ValueError):
        Preprocessor(numeric_fill="mode").fit(df)


def test_vocabulary_order_and_names(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, None), (3.0, "A")], "los_hours double, c string")
    model = Preprocessor(one_hot=True).fit(df)
    assert [v.indicator_name for v in model.vocabulary] == ["c_A", "c_Unknown", "c_b"]
    out = model.one_hot(df)
    assert out.columns == ["los_hours", "c_A", "c_Unknown", "c_b"]
    assert all(sum(r[1:]) == 1 for r in out.collect())


def test_case_insensitive_name_clash():
    assert indicator_names([("e", "UNKNOWN"), ("e", "Unknown"), ("e", "unknown")]) == [
        "e_UNKNOWN", "e_Unknown__2", "e_unknown__3"]


def test_decile_edges_and_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [1] * 6 + list(range(2, 8))], "y double")
    edges = quantile_edges(df, "y")
    assert [round(e, 10) for e in edges] == [1, 1.5, 2.6, 3.7, 4.8, 5.9, 7]
    bins = [r[0] for r in df.select(bin_column(F.col("y"), edges)).collect()]
    assert bins == [0] * 6 + [1, 2, 3, 4, 5, 5]


def test_split_quotas_exact():
    assert validation_total(10, 0.3) == 3
    assert stratum_quotas({b: 10 for b in range(10)}, 0.3) == {b: 3 for b in range(10)}
    q = stratum_quotas({0: 7, 1: 7, 2: 6}, 0.3)
    assert sum(q.values()) == 6 and q == {0: 2, 1: 2, 2: 2}


def test_stratified_split_sizes_and_stability(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 101)], "id bigint, y double")
    edges = quantile_edges(df, "y")
    binned = df.withColumn("bin", bin_column(F.col("y"), edges))
    a = stratified_split(binned, "bin", ["id"], 0.3, 42)
    counts = {r["bin"]: r["n"] for r in a.where("split = 'val'").groupBy("bin").agg(F.count("*").alias("n")).collect()}
    assert counts == {b: 3 for b in range(10)}
    b = stratified_split(binned.repartition(7), "bin", ["id"], 0.3, 42)
    assert sorted(map(tuple, a.select("id", "split").collect())) == sorted(map(tuple, b.select("id", "split").collect()))
    val_ids = sorted(r[0] for r in a.where("split = 'val'").collect())
    assert val_ids != [i for i in range(1, 101) if i % 10 in (1, 2, 3)]


def test_unstratified_split_equal_labels(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(10)], "id bigint, y double")
    out = stratified_split(df, None, ["id"], 0.3, 42)
    assert out.where("split = 'val'").count() == 3 and out.where("split = 'train'").count() == 7


def test_exact_positions_match_row_number(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 3).alias("g"))
    df = df.withColumn("o", hash_order(7, F.col("id")))
    got = exact_positions(df, ["g"], "o", ["id"], prefix_chars=2)
    brute = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("o", "id")) - 1)
    assert sorted(map(tuple, got.select("id", "position").collect())) == sorted(
        map(tuple, brute.select("id", "position").collect()))


def test_epoch_batches_sizes(spark):
    df = spark.createDataFrame([(i, "train") for i in range(130)] + [(1000 + i, "val") for i in range(10)],
                               "id bigint, split string")
    out = epoch_batches(df, ["id"], [1, 2], batch_size=64)
    sizes = sorted(tuple(r) for r in out.groupBy("split", "epoch", "batch").count().collect())
    assert [s for s in sizes if s[0] == "train" and s[1] == 1] == [("train", 1, 0, 64), ("train", 1, 1, 64),
                                                                     ("train", 1, 2, 2)]
    order = {e: [r["id"] for r in out.where(f"split = 'train' AND epoch = {e}").orderBy("batch", "batch_position").collect()]
             for e in (1, 2)}
    assert order[1] != order[2] and sorted(order[1]) == sorted(order[2])
    val = {e: [r["id"] for r in out.where(f"split = 'val' AND epoch = {e}").orderBy("batch", "batch_position").collect()]
           for e in (1, 2)}
    assert val[1] == val[2]


def test_losses_on_known_errors(spark):
    df = spark.createDataFrame([(0.5, 0.0), (-2.0, 0.0), (0.0, 0.0), (3.0, 0.0)], "p double, y double")
    row = df.agg(*loss_summary(F.col("p"), F.col("y"))).first()
    assert math.isclose(row["mse"], 3.3125) and math.isclose(row["smooth_l1"], 1.03125)
    assert math.isclose(row["mae"], 1.375) and abs(row["rmse"] - 1.82003) < 1e-5


def test_early_stopping_rule():
    stopper = EarlyStopping(2)
    stopped_at = None
    for epoch, loss in enumerate([5, 4, 4, 4.5, 3], start=1):
        if stopper.update(epoch, loss):
            stopped_at = epoch
            break
    assert stopped_at == 4 and stopper.best_epoch == 2
    nan_stopper = EarlyStopping(None)
    nan_stopper.update(1, float("nan"))
    assert nan_stopper.best_epoch is None


@pytest.mark.parametrize("kind", ["mse", "smooth_l1", "mae"])
def test_gradients_match_finite_differences(kind):
    arch = Architecture(3, (4,))
    theta = initial_parameters(arch, 1).astype(np.float64)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(5, 3))
    y = rng.normal(size=5) * 3
    _, g = train_step_gradient(arch, theta.astype(np.float32), x.astype(np.float32), y, kind, 0.0, rng)
    num = numerical_gradient(arch, theta, x, y, kind)
    assert np.allclose(g, num, atol=2e-2, rtol=2e-2)


def test_salted_interval_join_equals_broadcast(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    chart = read_table(spark, base, "chartevents").select("row_id", "icustay_id", "charttime")
    stays = read_table(spark, base, "icustays").select("icustay_id", "intime")
    a = interval_join(chart, stays, "icustay_id", "charttime", "intime", 0, 86400)
    b = interval_join(chart, stays, "icustay_id", "charttime", "intime", 0, 86400, broadcast_max_rows=0,
                      hot_key_buckets=4)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert "BroadcastNestedLoopJoin" not in b._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("accuracy,in_memory", [(10_000, 0), (20, 0), (10_000, 10**9)])
def test_exact_quantiles_match_numpy(spark, accuracy, in_memory):
    rng = np.random.default_rng(3)
    rows = [
        (float(rng.integers(0, 40)) if i % 4 else None, float(rng.normal() * 100), float(i % 7) if i % 5 else None, None)
        for i in range(6001)
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    probs = [i / 10 for i in range(11)]
    from staylens.operators.aggregates import exact_quantiles

    got = {(r[0], r[1]): r[3] for r in exact_quantiles(df, list("abcd"), probs, sketch_accuracy=accuracy,
                                                                  in_memory_max_values=in_memory).collect()}
    for ci, c in enumerate("abcd"):
        values = np.array([r[ci] for r in rows if r[ci] is not None])
        for i, p in enumerate(probs):
            if len(values) == 0:
                assert got[(c, i)] is None
            else:
                assert math.isclose(got[(c, i)], float(np.quantile(values, p)), rel_tol=1e-12, abs_tol=1e-9)


def test_fit_names_a_feature_without_values(spark):
    from staylens.model.regressor import FitConfig, fit

    rows = spark.createDataFrame([(i, [1.0, None], 2.0) for i in range(5)], "icustay_id bigint, features array<float>, label float")
    with pytest.raises(ValueError, match="avg_lactate"):
        fit(rows, FitConfig(hidden_dims=(2,), epochs=1), feature_names=["age", "avg_lactate"])


def test_unknown_loss_fails_before_training(spark):
    from staylens.model.regressor import FitConfig, fit

    rows = spark.createDataFrame([(1, [1.0], 2.0)], "icustay_id bigint, features array<float>, label float")
    with pytest.raises(ValueError, match="loss"):
        fit(rows, FitConfig(loss="hinge"))


def test_same_seed_same_model(spark):
    from staylens.model.regressor import FitConfig, fit

    rng = np.random.default_rng(5)
    data = [(i, [float(v) for v in rng.normal(size=3)], float(rng.normal())) for i in range(150)]
    rows = spark.createDataFrame(data, "icustay_id bigint, features array<float>, label float")
    cfg = FitConfig(hidden_dims=(8, 4), epochs=3, batch_size=16, seed=9)
    a = fit(rows, cfg).model.theta
    b = fit(rows.repartition(5), cfg).model.theta
    assert np.array_equal(a, b)


def test_sharded_fit_is_reproducible_and_learns(spark):
    from staylens.model.regressor import FitConfig, fit

    rng = np.random.default_rng(11)
    x = rng.normal(size=(900, 4))
    y = 3 * x[:, 0] - 2 * x[:, 1] + 10
    data = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(900)]
    rows = spark.createDataFrame(data, "icustay_id bigint, features array<float>, label float")
    cfg = FitConfig(hidden_dims=(16,), dropout=0.0, epochs=15, lr=0.01, batch_size=32, seed=4, shards=3)
    a = fit(rows, cfg)
    b = fit(rows.repartition(4), cfg)
    assert np.array_equal(a.model.theta, b.model.theta)
    scored = a.model.predict(rows, ["icustay_id", "label"])
    mse = scored.agg(F.avg((F.col("prediction") - F.col("label")) ** 2)).first()[0]
    assert mse < float(np.var(y)) / 4


def test_hot_keys_finds_the_long_stay(spark, data_root):
    from staylens.operators.joins import hot_keys

    chart = read_table(spark, os.path.join(data_root, "sf0.1"), "chartevents")
    hot = {r[0] for r in hot_keys(chart, "icustay_id", 16, sample_fraction=0.05).collect()}
    assert 199999991 in hot and len(hot) <= 32


def test_size_checked_decides_like_a_fresh_count(spark):
    from staylens.operators.joins import size_checked, sized_broadcast

    small = spark.range(5)
    large = spark.range(50)
    outside = [sized_broadcast(df, m) is not None for df, m in [(small, 10), (large, 10), (large, 100)]]
    with size_checked([small, large], 10):
        inside = [sized_broadcast(df, m) is not None for df, m in [(small, 10), (large, 10), (large, 100)]]
        # A frame not proven in the block is counted as usual.
        assert sized_broadcast(spark.range(7), 10) is not None
    assert inside == outside == [True, False, True]


def test_mini_batches_do_not_copy_the_rows_that_wait():
    rows = np.arange(10.0)
    batch, left = _first_rows([rows], 4)
    assert batch.tolist() == [0, 1, 2, 3] and np.shares_memory(left[0], rows)
    batch, left = _first_rows([*left, np.arange(10.0, 12.0)], 7)
    assert batch.tolist() == [4, 5, 6, 7, 8, 9, 10] and left[0].tolist() == [11]
    assert _first_rows(left, 1)[1] == []
