"""Model-ready rows: preprocess, stratify, split and assemble in one plan.

Follows the original workflow: fills and the vocabulary are learned over all
label-filtered rows before the split (set ``fit_rows`` to learn them from a
subset instead, e.g. earlier stays only).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans import preset
from staylens.plans.prepare import PreprocessModel, Preprocessor, require_column
from staylens.plans.split import bin_column, quantile_edges, stratified_split
from staylens.runtime import cut_lineage


@dataclass
class TrainingSet:
    rows: DataFrame            # icustay_id, split, bin, label FLOAT, features ARRAY<FLOAT>
    model: PreprocessModel
    edges: list[float]

    @property
    def feature_names(self) -> list[str]:
        return self.model.feature_names

    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    def val(self) -> DataFrame:
        return self.rows.where(F.col("split") == "val")

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the rows (partitioned by split), the feature names and the
        preprocessing state below ``path``."""
        self.rows.write.mode("errorifexists").partitionBy("split").parquet(f"{path}/rows")
        names = [(i, n) for i, n in enumerate(self.feature_names)]
        spark.createDataFrame(names, "feature_index int, name string").coalesce(1).write.mode(
            "errorifexists").parquet(f"{path}/feature_names")
        self.model.save(spark, f"{path}/preprocess")


def prepare_training_set(
    features: DataFrame,
    *,
    id_col: str | None = "icustay_id",
    label: str = preset.LABEL,
    val_size: float = 0.3,
    seed: int = 42,
    numeric_fill: str = "median",
    max_label: float | None = preset.LABEL_CAP_HOURS,
    quantiles: int = 10,
) -> TrainingSet:
    """Preprocess with one-hot encoding, bin the label, split and assemble.

    When the label cannot be binned (fewer than two distinct edges) the split
    falls back to an unstratified exact split.  Without an ``id_col`` rows are told
    apart by a digest of all their values; equal rows are separate rows.
    """
    require_column(features, label)
    model = Preprocessor(label=label, max_label=max_label, numeric_fill=numeric_fill, one_hot=True,
                         ids=[id_col] if id_col else []).fit(features)
    key = id_col or "_row_digest"
    if id_col is None:
        features = features.withColumn(key, F.sha2(F.to_json(F.struct(*features.columns)), 256))
    filled = cut_lineage(model.filled(features))
    edges = quantile_edges(filled, model.label, quantiles)
    binned = filled.withColumn("bin", bin_column(F.col(model.label), edges) if len(edges) >= 2 else F.lit(0))
    split = stratified_split(binned, "bin" if len(edges) >= 2 else None, [key], val_size, seed, of_total=True)
    rows = split.select(
        *([id_col] if id_col else []), "split", "bin", F.col(model.label).cast("float").alias("label"),
        model.features_column().alias("features"),
    )
    return TrainingSet(rows, model, edges)
