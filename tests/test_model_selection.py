"""Folds, importance, grid search, table compaction and streamed predictions."""

import numpy as np
from pyspark.sql import functions as F

from staylens.jobs import model_selection, streams
from staylens.jobs.features import stay_features
from staylens.model.regressor import RegressorModel
from support import data_dir


def test_folds_keep_people_together(spark):
    stays = spark.range(103).select("id", (F.col("id") / 3).cast("long").alias("subject_id")).unionByName(
        spark.sql("SELECT 200L AS id, CAST(NULL AS BIGINT) AS subject_id"))
    folds = {tuple(r) for r in model_selection.person_folds(stays).select("subject_id", "fold").distinct().collect()}
    sizes = np.bincount([fold for _, fold in folds], minlength=5)
    assert len(folds) == 36 and sizes.max() - sizes.min() <= 1
    again = model_selection.person_folds(stays.repartition(7))
    assert {tuple(r) for r in again.select("subject_id", "fold").distinct().collect()} == folds
    assert again.count() == 104


def test_every_stay_is_predicted_without_its_person(spark):
    rows = model_selection.regressor_cross_validate(spark, data_dir("sf0.001")).toPandas()
    assert rows["icustay_id"].is_unique and np.isfinite(rows["prediction"]).all()
    for fold, part in rows.groupby("fold"):
        others = rows[rows["fold"] != fold]
        assert not set(part["subject_id"]) & set(others["subject_id"])
        assert np.allclose(part["baseline"], others["label"].astype(float).mean())


def test_importance_of_a_known_network(spark):
    # Prediction and label are the first input; the second has no weight and the third never changes.
    model = RegressorModel.from_layers([(np.array([[1.0], [0.0], [1.0]]), np.zeros(1)), (np.ones((1, 1)), np.zeros(1))])
    rows = spark.range(50).selectExpr("id AS icustay_id", "CAST(id AS FLOAT) AS label",
                                      "array(CAST(id AS FLOAT), CAST(-id AS FLOAT), CAST(0 AS FLOAT)) AS features")
    found = model_selection.permutation_importance(model, rows, {"used": [0], "fixed": [2], "idle": [1]})
    assert [(r[0], r[4]) for r in found] == [("used", 1), ("fixed", 2), ("idle", 3)]
    assert found[0][3] > 5 and found[1][3] == found[2][3] == 0 and found[0][1] == 0
    assert found == model_selection.permutation_importance(model, rows.repartition(5), {"used": [0], "fixed": [2], "idle": [1]})
    assert model_selection.permutation_importance(model, rows.limit(0), {"used": [0]}) == []


def test_grid_search_marks_the_best(spark):
    rows = model_selection.regressor_grid_search(spark, data_dir("sf0.001"), widths=((8,), (4,)), rates=(1e-2,)).collect()
    best = [r for r in rows if r["best"]]
    assert len(rows) == 2 and len(best) == 1 and best[0]["val_rmse"] == min(r["val_rmse"] for r in rows)


def test_compacted_table_equals_the_features(spark):
    base = data_dir("sf0.001")
    got, wanted = streams.stay_features_upsert_compaction(spark, base).toPandas(), stay_features(spark, base).toPandas()
    columns = list(wanted.columns)
    assert list(got.columns) == columns
    got, wanted = (x.sort_values("icustay_id").reset_index(drop=True) for x in (got, wanted))
    for column in columns:
        if column.startswith("avg_"):
            assert np.allclose(got[column].astype(float), wanted[column].astype(float), equal_nan=True)
        else:
            assert got[column].equals(wanted[column])


def test_streamed_predictions_follow_the_stored_network(spark):
    rows = streams.stay_predictions_stream(spark, data_dir("sf0.01")).toPandas()
    age, rate = rows["age"].astype(float).fillna(65), rows["avg_heart_rate"].astype(float).fillna(85)
    assert np.allclose(rows["prediction"], 2 * (age - 60).clip(lower=0) + 3 * (rate - 80).clip(lower=0) + 24)
    assert rows["icustay_id"].is_unique and rows["is_open"].any()
