"""Jobs that fit, validate, score and evaluate the length-of-stay network."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.losses import loss_summary
from staylens.jobs.prepare import SEED, VAL_SIZE, materialized_features, temporal_fit_apply
from staylens.jobs.spark_sql import HOSPITAL_STAYS_SQL
from staylens.model.linear import linear_full_batch_fit
from staylens.model.regressor import FitConfig, RegressorModel, fit, history_frame
from staylens.plans.training import TrainingSet, prepare_training_set
from staylens.runtime import cut_lineage, fresh_work_path
from staylens.sources.cache import materialize
from staylens.sources.tables import sql_source


def training_set(spark: SparkSession, base_dir: str) -> TrainingSet:
    ts = prepare_training_set(materialized_features(spark, base_dir), val_size=VAL_SIZE, seed=SEED)
    ts.rows = cut_lineage(ts.rows)
    return ts


def training_set_of_sql(spark: SparkSession, base_dir: str, sql: str, *, label: str, id_col: str | None = None,
                        cache_path: str | None = None, numeric_fill: str = "median", max_label: float | None = None,
                        val_size: float = VAL_SIZE, seed: int = SEED) -> TrainingSet:
    """From caller SQL over the tables to model-ready rows, in one call.

    The query's result is cached at ``cache_path``; a complete cached result is
    used instead of running the query.
    """
    rows = materialize(spark, lambda: sql_source(spark, base_dir, sql), cache_path)
    return prepare_training_set(rows, id_col=id_col, label=label, numeric_fill=numeric_fill, max_label=max_label,
                                val_size=val_size, seed=seed)


def training_set_from_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and validation rows for the length of hospital stays, from a query without ids."""
    root = fresh_work_path(spark, "training_set_from_sql")
    made = training_set_of_sql(spark, base_dir, HOSPITAL_STAYS_SQL, label="hospital_hours", cache_path=f"{root}/source")
    made.write(spark, f"{root}/set")
    return spark.read.parquet(f"{root}/set/rows").select("split", "bin", "label", "features")


def example_network(input_dim: int, age: int = 0, heart_rate: int = 8) -> RegressorModel:
    """A fixed two-unit network: 2 * relu(age - 60) + 3 * relu(heart rate - 80) + 24.

    ``age`` and ``heart_rate`` are the places of these features; all other input
    weights are zero.
    """
    w1 = np.zeros((input_dim, 2), dtype=np.float32)
    w1[age, 0] = 1.0
    w1[heart_rate, 1] = 1.0
    b1 = np.array([-60.0, -80.0], dtype=np.float32)
    w2 = np.array([[2.0], [3.0]], dtype=np.float32)
    b2 = np.array([24.0], dtype=np.float32)
    return RegressorModel.from_layers([(w1, b1), (w2, b2)])


def regressor_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of a given fixed network for every prepared stay."""
    ts = training_set(spark, base_dir)
    dim = len(ts.feature_names)
    return example_network(dim).predict(ts.rows, ["icustay_id", "split", "label"])


def prediction_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per split: MSE, smooth L1, MAE and RMSE of the scored stays."""
    scored = regressor_score(spark, base_dir).where(F.col("prediction").isNotNull())
    return scored.groupBy("split").agg(*loss_summary(F.col("prediction"), F.col("label")))


def prediction_error_by_los_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation error of the ten-epoch model per label decile bin.

    One overall RMSE hides how the error depends on the stay length (short
    stays tend to be overpredicted, long ones underpredicted).  Per bin of
    the stratified split, over validation stays with a prediction: stays,
    label range and mean, mean prediction, mean signed error (prediction
    minus label), MAE and RMSE.
    """
    ts = training_set(spark, base_dir)
    result = fit(ts.train(), FitConfig(epochs=10, seed=SEED), feature_names=ts.feature_names)
    scored = result.model.predict(ts.val(), ["icustay_id", "bin", "label"]).where(F.col("prediction").isNotNull())
    label = F.col("label").cast("double")
    err = F.col("prediction") - label
    return scored.groupBy("bin").agg(
        F.count(F.lit(1)).alias("stays"),
        F.min(label).alias("min_los_hours"),
        F.max(label).alias("max_los_hours"),
        F.avg(label).alias("mean_los_hours"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(err).alias("mean_error"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def regressor_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit for ten epochs on training rows, save the model, score every row."""
    ts = training_set(spark, base_dir)
    result = fit(ts.train(), FitConfig(epochs=10, seed=SEED), feature_names=ts.feature_names)
    path = fresh_work_path(spark, "models", "regressor_fit")
    result.model.save(spark, path)
    saved = RegressorModel.load(spark, path)
    return saved.predict(ts.rows, ["icustay_id", "split", "label"])


def _validated(spark: SparkSession, base_dir: str, config: FitConfig, with_best: bool, save_as: str | None = None):
    """Fit with per-epoch validation; save the kept model and its history table."""
    ts = training_set(spark, base_dir)
    result = fit(ts.train(), config, ts.val(), feature_names=ts.feature_names)
    history = history_frame(spark, result.history, with_best=with_best)
    if save_as:
        path = fresh_work_path(spark, "models", save_as)
        result.model.save(spark, f"{path}/network")
        ts.model.save(spark, f"{path}/preprocess")
        history.coalesce(1).write.mode("errorifexists").parquet(f"{path}/history")
        return spark.read.parquet(f"{path}/history").orderBy("epoch")
    return history


def regressor_fit_validated(spark: SparkSession, base_dir: str, epochs: int = 50) -> DataFrame:
    """Up to ``epochs`` with validation and early stopping (patience 3)."""
    return _validated(spark, base_dir, FitConfig(epochs=epochs, early_stopping_patience=3, seed=SEED), True,
                      "regressor_fit_validated")


def regressor_fit_huber(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten epochs with the smooth L1 loss and per-epoch validation."""
    return _validated(spark, base_dir, FitConfig(epochs=10, loss="huber", seed=SEED), False)


def regressor_fit_mae(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten epochs with the absolute-error loss and per-epoch validation."""
    return _validated(spark, base_dir, FitConfig(epochs=10, loss="mae", seed=SEED), False)


def los_model_train(spark: SparkSession, base_dir: str, epochs: int = 200) -> DataFrame:
    """The full run: all epochs, squared error, no early stop; keeps the best epoch."""
    return _validated(spark, base_dir, FitConfig(epochs=epochs, seed=SEED), False, "los_model")


def score_new_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on earlier stays, save preprocessing and model, predict later stays."""
    prep, fit_rows, apply_rows = temporal_fit_apply(spark, base_dir)
    train = cut_lineage(prep.assemble(fit_rows))
    result = fit(train, FitConfig(epochs=10, seed=SEED), feature_names=prep.feature_names)
    path = fresh_work_path(spark, "models", "score_new_stays")
    prep.save(spark, f"{path}/preprocess")
    result.model.save(spark, f"{path}/network")
    from staylens.plans.prepare import PreprocessModel

    stored_prep = PreprocessModel.load(spark, f"{path}/preprocess")
    stored = RegressorModel.load(spark, f"{path}/network")
    return stored.predict(stored_prep.assemble(apply_rows), ["icustay_id", "label"])


def linear_regressor_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten full-batch Adam steps of a linear model from zero on the earlier stays."""
    prep, fit_rows, _ = temporal_fit_apply(spark, base_dir)
    rows = cut_lineage(prep.assemble(fit_rows))
    history, _, _ = linear_full_batch_fit(rows, epochs=10)
    return spark.createDataFrame(
        [(h["epoch"], h["train_loss"], h["bias"], h["weight_norm"]) for h in history],
        "epoch int, train_loss double, bias double, weight_norm double",
    )
