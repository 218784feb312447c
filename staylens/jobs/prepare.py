"""Jobs that clean, encode, stratify, split and batch the stay feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.features import build_stay_features
from staylens.plans import preset
from staylens.plans.levels import numbered_levels, sparse_features
from staylens.plans.prepare import (
    Preprocessor,
    fill_statistics,
    label_filter,
    numeric_feature_columns,
)
from staylens.plans.split import (
    bernoulli_split,
    bin_column,
    epoch_batches as assign_batches,
    quantile_edges,
    stratified_split as exact_split,
)
from staylens.plans.training import prepare_training_set
from staylens.runtime import cut_lineage, fresh_work_path
from staylens.sources.tables import read_table

VAL_SIZE = 0.3
SEED = 42


def materialized_features(spark: SparkSession, base_dir: str, *, keep_times: bool = False) -> DataFrame:
    """The stay feature table, computed once and checkpointed for reuse by
    the statistics jobs and the row output of the same job."""
    return cut_lineage(build_stay_features(spark, base_dir, keep_times=keep_times))


def preprocessed(spark: SparkSession, base_dir: str, numeric_fill: str = "median") -> DataFrame:
    features = materialized_features(spark, base_dir)
    model = Preprocessor(numeric_fill=numeric_fill).fit(features)
    return model.filled(features)


def preprocess_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-filtered stays with median-filled numbers and 'Unknown' categories."""
    return preprocessed(spark, base_dir, "median")


def preprocess_stays_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`preprocess_stays`, with mean fills."""
    return preprocessed(spark, base_dir, "mean")


def preprocess_stays_onehot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preprocessed stays with one boolean column per observed category level."""
    features = materialized_features(spark, base_dir)
    model = Preprocessor(one_hot=True).fit(features)
    return model.one_hot(features)


def _fill_report(spark: SparkSession, base_dir: str, method: str, approximate: bool = False) -> DataFrame:
    kept = label_filter(materialized_features(spark, base_dir))
    return fill_statistics(kept, numeric_feature_columns(kept), method, approximate=approximate)


def numeric_fill_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median fill value and missing / present counts per numeric feature."""
    return _fill_report(spark, base_dir, "median")


def numeric_fill_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fill value and missing / present counts per numeric feature."""
    return _fill_report(spark, base_dir, "mean")


def numeric_fill_medians_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate (bounded-memory) median fills per numeric feature."""
    return _fill_report(spark, base_dir, "median", approximate=True)


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every observed category level, its indicator name, position and row count."""
    features = materialized_features(spark, base_dir)
    model = Preprocessor().fit(features)
    levels = numbered_levels(model.filled(features), model.category_columns, len(model.numeric_columns))
    return levels.select("column_name", "level", F.col("feature_index").cast("int").alias("feature_index"),
                         "indicator_name", "row_count")


def sparse_stay_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse model inputs of every preprocessed stay, the free-text diagnosis of its admission among them.

    There are about as many diagnosis texts as admissions, so indicator columns would be as wide as the table is long.
    """
    told = read_table(spark, base_dir, "admissions").select("hadm_id", F.trim(F.lower("diagnosis")).alias("diagnosis"))
    features = cut_lineage(materialized_features(spark, base_dir).join(told, "hadm_id", "left"))
    model = Preprocessor().fit(features)
    filled = cut_lineage(model.filled(features))
    levels = numbered_levels(filled, model.category_columns, len(model.numeric_columns))
    levels.write.parquet(fresh_work_path(spark, "sparse_stay_features", "levels"))
    rows = sparse_features(filled, model.numeric_columns, model.category_columns, levels, ["icustay_id", preset.LABEL])
    return rows.select("icustay_id", "indices", "values", F.col(preset.LABEL).cast("float").alias("label"))


def feature_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input names in feature-vector order, with their kind."""
    features = materialized_features(spark, base_dir)
    model = Preprocessor(one_hot=True).fit(features)
    n = len(model.numeric_columns)
    rows = [(i, name, "numeric" if i < n else "indicator") for i, name in enumerate(model.feature_names)]
    return spark.createDataFrame(rows, "feature_index int, name string, kind string")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Float feature vector and float label per preprocessed stay."""
    features = materialized_features(spark, base_dir)
    model = Preprocessor(one_hot=True).fit(features)
    return model.assemble(features)


def _binned(spark: SparkSession, base_dir: str, approximate: bool = False) -> tuple[DataFrame, list[float]]:
    rows = cut_lineage(preprocessed(spark, base_dir))
    edges = quantile_edges(rows, preset.LABEL, approximate=approximate)
    return rows.withColumn("bin", bin_column(F.col(preset.LABEL), edges)), edges


def label_decile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact label deciles with repeated edges merged."""
    rows = preprocessed(spark, base_dir)
    edges = quantile_edges(rows, preset.LABEL)
    return spark.createDataFrame(list(enumerate(edges)), "edge_index int, edge double")


def label_decile_edges_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate label deciles (rank error within 0.1%), repeated edges merged."""
    rows = preprocessed(spark, base_dir)
    edges = quantile_edges(rows, preset.LABEL, approximate=True)
    return spark.createDataFrame(list(enumerate(edges)), "edge_index int, edge double")


def label_quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each preprocessed stay's label decile bin."""
    binned, _ = _binned(spark, base_dir)
    return binned.select("icustay_id", preset.LABEL, "bin")


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 70/30 split stratified on label deciles, seed 42."""
    binned, _ = _binned(spark, base_dir)
    return exact_split(binned, "bin", ["icustay_id"], VAL_SIZE, SEED).select("icustay_id", "bin", "split")


def stratified_split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label bin: stays, validation and training counts and label range."""
    split = stratified_split_rows(spark, base_dir)
    return split.groupBy("bin").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(F.when(F.col("split") == "val", 1).otherwise(0)).cast("long").alias("val_stays"),
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("train_stays"),
        F.min(preset.LABEL).alias("min_los_hours"),
        F.max(preset.LABEL).alias("max_los_hours"),
    )


def stratified_split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    binned, _ = _binned(spark, base_dir)
    return exact_split(binned, "bin", ["icustay_id"], VAL_SIZE, SEED)


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact unstratified 70/30 split, seed 42."""
    rows = cut_lineage(preprocessed(spark, base_dir))
    out = exact_split(rows, None, ["icustay_id"], VAL_SIZE, SEED)
    return out.select("icustay_id", F.col(preset.LABEL).alias("label"), "split")


def stratified_split_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """About 70/30 per bin by independent seeded draws (no counting pass)."""
    binned, _ = _binned(spark, base_dir)
    return bernoulli_split(binned, ["icustay_id"], VAL_SIZE, SEED).select("icustay_id", "bin", "split")


def training_set_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and validation rows (float features and label), written with their
    feature names; returns the written rows."""
    ts = prepare_training_set(materialized_features(spark, base_dir), val_size=VAL_SIZE, seed=SEED)
    path = fresh_work_path(spark, "training_set")
    ts.write(spark, path)
    return spark.read.parquet(f"{path}/rows").select("icustay_id", "split", "bin", "label", "features")


def epoch_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mini-batches of 64 for epochs 1 and 2 (training rows reshuffled per epoch)."""
    ts = prepare_training_set(materialized_features(spark, base_dir), val_size=VAL_SIZE, seed=SEED)
    rows = cut_lineage(ts.rows.select("icustay_id", "split"))
    out = assign_batches(rows, ["icustay_id"], [1, 2], batch_size=64, shards=1, seed=SEED)
    return out.select("icustay_id", "split", "epoch", "batch", "batch_position")


def preprocess_fit_apply_temporal(spark: SparkSession, base_dir: str, cutoff: str = "2106-01-01 00:00:00") -> DataFrame:
    """Features of later stays built with fills and vocabulary learned on earlier ones."""
    model, _, apply_rows = temporal_fit_apply(spark, base_dir, cutoff)
    path = fresh_work_path(spark, "temporal_preprocess")
    model.save(spark, path)
    return model.assemble(apply_rows)


def temporal_fit_apply(spark: SparkSession, base_dir: str, cutoff: str = "2106-01-01 00:00:00"):
    """(model learned on stays with intime < cutoff, fit rows, apply rows)."""
    features = materialized_features(spark, base_dir, keep_times=True)
    kept = label_filter(features)
    boundary = F.lit(cutoff).cast("timestamp_ntz")
    fit_rows = kept.where(F.col("intime") < boundary)
    apply_rows = kept.where(F.col("intime") >= boundary)
    model = Preprocessor(one_hot=True).fit(fit_rows)
    return model, fit_rows, apply_rows
