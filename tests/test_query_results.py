"""Results of whole jobs, computed again outside Spark from the source tables."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from staylens.jobs import features, modeling, prepare
from staylens.model.regressor import FitConfig, fit, validation_losses
from staylens.plans import preset
from support import data_dir

BASE = "sf0.01"


@pytest.fixture(scope="module", autouse=True)
def features_built_once():
    """The feature table of a folder is built by its first reader and shared by all tests here."""
    build, built = prepare.build_stay_features, {}

    def once(spark, base_dir, **options):
        key = base_dir, *options.items()
        if key not in built:
            built[key] = build(spark, base_dir, **options).checkpoint()
        return built[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prepare, "build_stay_features", once)
        yield


@pytest.fixture(scope="module")
def stays(spark):
    """Stays that the label filter keeps, with their times."""
    rows = prepare.materialized_features(spark, data_dir(BASE), keep_times=True).toPandas()
    return rows[(rows["los_hours"] > 0) & (rows["los_hours"] <= 720)].reset_index(drop=True)


def table(name):
    return pq.read_table(f"{data_dir(BASE)}/{name}.parquet").to_pandas()


def inputs(rows, fitted):
    """Numbers filled by medians and one indicator per level, both learned from ``fitted``."""
    numbers = [rows[c].astype(float).fillna(fitted[c].astype(float).median()) for c in preset.NUMERIC_FEATURES]
    levels = [(c, level) for c in preset.CATEGORY_FEATURES for level in sorted(fitted[c].fillna("Unknown").unique())]
    return np.column_stack(numbers + [rows[c].fillna("Unknown") == level for c, level in levels]).astype(float), levels


def rank_error(values, found, share):
    """How far the ranks of ``found`` among ``values`` lie from ``share``, as a share of all."""
    ordered = np.sort(values)
    low, high = np.searchsorted(ordered, found, "left") + 1, np.searchsorted(ordered, found, "right")
    assert high >= low, "not one of the values"
    wanted = share * len(ordered)
    return max(0, low - wanted, wanted - high) / len(ordered)


def test_onehot_columns(spark, stays):
    got = prepare.preprocess_stays_onehot(spark, data_dir(BASE)).toPandas().set_index("icustay_id").loc[stays["icustay_id"]]
    wanted, levels = inputs(stays, stays)
    assert np.allclose(got[[*preset.NUMERIC_FEATURES, *got.columns[-len(levels):]]].to_numpy(float), wanted)
    assert [c.split("__")[0].lower() for c in got.columns[-len(levels):]] == [f"{c}_{v}".lower() for c, v in levels]


def test_later_stays_get_what_earlier_ones_taught(spark, stays):
    early = stays["intime"] < pd.Timestamp("2106-01-01")
    got = prepare.preprocess_fit_apply_temporal(spark, data_dir(BASE)).toPandas().set_index("icustay_id")
    later = stays[~early]
    wanted, _ = inputs(later, stays[early])
    assert len(got) == len(later)
    assert np.allclose(np.array(got.loc[later["icustay_id"], "features"].tolist()), wanted, rtol=1e-6)
    scored = modeling.score_new_stays(spark, data_dir(BASE)).toPandas()
    assert sorted(scored["icustay_id"]) == sorted(later["icustay_id"]) and np.isfinite(scored["prediction"]).all()


def test_linear_fit_follows_the_written_steps(spark, stays):
    early = stays[stays["intime"] < pd.Timestamp("2106-01-01")]
    x = np.column_stack([inputs(early, early)[0].astype(np.float32).astype(float), np.ones(len(early))])
    y = early["los_hours"].astype(np.float32).astype(float).to_numpy()
    w, m, v = np.zeros((3, x.shape[1]))
    for t, row in enumerate(modeling.linear_regressor_fit(spark, data_dir(BASE)).orderBy("epoch").collect(), 1):
        error = x @ w - y
        g = 2 * x.T @ error / len(y)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - 0.001 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        assert np.allclose([row["train_loss"], row["bias"], row["weight_norm"]], [np.mean(error**2), w[-1], np.linalg.norm(w[:-1])])


def test_approximate_fills_edges_and_split(spark, stays):
    base = data_dir(BASE)
    for row in prepare.numeric_fill_medians_approx(spark, base).collect():
        values = stays[row["column_name"]].dropna().astype(float)
        assert row["present_rows"] == len(values) and rank_error(values, row["fill_value"], 0.5) <= 0.01
    edges = [r["edge"] for r in prepare.label_decile_edges_approx(spark, base).orderBy("edge_index").collect()]
    assert edges[0] == stays["los_hours"].min() and edges[-1] == stays["los_hours"].max() and len(edges) == 11
    assert all(rank_error(stays["los_hours"], edge, i / 10) <= 0.01 for i, edge in enumerate(edges))
    split = prepare.stratified_split_approx(spark, base).toPandas()
    assert sorted(split["icustay_id"]) == sorted(stays["icustay_id"])
    for part in [split, *(p for _, p in split.groupby("bin"))]:
        assert abs((part["split"] == "val").sum() - 0.3 * len(part)) <= 4 * np.sqrt(0.21 * len(part)) + 1


def test_approximate_item_counts_and_percentiles(spark):
    chart, icu = table("chartevents"), table("icustays")
    known = chart[chart["icustay_id"].notna()].groupby("itemid")["icustay_id"].agg(["size", "nunique"])
    got = features.stays_per_item_approx(spark, data_dir(BASE)).toPandas().set_index("itemid").loc[known.index]
    assert (got["row_count"] == known["size"]).all() and (got["stays"] <= got["row_count"]).all()
    assert ((got["stays"] - known["nunique"]).abs() <= np.ceil(0.05 * known["nunique"])).all()
    day = chart.merge(icu[["icustay_id", "intime"]], on="icustay_id")
    day = day[day["valuenum"].notna() & (day["charttime"] >= day["intime"]) & (day["charttime"] <= day["intime"] + pd.Timedelta(hours=24))]
    for row in features.vitals_percentiles_approx(spark, data_dir(BASE)).collect():
        values = day.loc[day["itemid"].isin(preset.VITAL_GROUPS[row["vital"]]), "valuenum"]
        assert row["readings"] == len(values)
        assert rank_error(values, row["p50"], 0.5) <= 0.01 and rank_error(values, row["p95"], 0.95) <= 0.01


@pytest.mark.parametrize("job, events, anchors, key, start, hours, items, count", [
    (features.vitals_window_summary, "chartevents", "icustays", "icustay_id", "intime", (0, 48), preset.VITAL_ITEMS, "vitals_count"),
    (features.lab_window_summary, "labevents", "admissions", "hadm_id", "admittime", (-6, 48), preset.LAB_ITEMS, "lab_count")])
def test_window_summaries(spark, job, events, anchors, key, start, hours, items, count):
    rows = table(events)[[key, "itemid", "charttime", "valuenum"]].dropna().merge(table(anchors)[[key, start]], on=key)
    rows = rows[(rows["charttime"] >= rows[start] + pd.Timedelta(hours=hours[0])) & (rows["charttime"] <= rows[start] + pd.Timedelta(hours=hours[1]))]
    wanted = pd.DataFrame({count: rows.groupby(key).size(), **{
        name: rows[rows["itemid"].isin(ids)].groupby(key)["valuenum"].mean() for name, ids in items.items()}})
    got = job(spark, data_dir(BASE)).toPandas().set_index(key)
    assert len(got) == len(wanted)
    assert np.allclose(got.loc[wanted.index, wanted.columns].astype(float), wanted.astype(float), equal_nan=True)


@pytest.fixture(scope="module")
def large_set(spark):
    """Training rows enough to judge a fit by its error."""
    return modeling.training_set(spark, data_dir("sf0.1"))


@pytest.fixture()
def mean_error(large_set, monkeypatch):
    monkeypatch.setattr(modeling, "training_set", lambda spark, base_dir: large_set)
    train, val = (part.select("label").toPandas()["label"].astype(float) for part in (large_set.train(), large_set.val()))
    return {"rmse": np.sqrt(np.mean((val - train.mean()) ** 2)), "mae": np.mean(np.abs(val - train.median()))}


def test_fits_beat_constant_predictions(spark, mean_error):
    scored = modeling.regressor_fit(spark, "").where("split = 'val'").toPandas()
    assert np.sqrt(np.mean((scored["prediction"] - scored["label"]) ** 2)) < 0.9 * mean_error["rmse"]
    for job in (modeling.regressor_fit_huber, modeling.regressor_fit_mae):
        history = job(spark, "").toPandas()
        assert list(history["epoch"]) == list(range(1, 11)) and np.isfinite(history.to_numpy(float)).all()
        assert history["val_rmse"].min() < mean_error["rmse"] and history["val_loss"].min() < 0.9 * mean_error["mae"]


def test_the_whole_training_run(spark, mean_error):
    history = modeling.los_model_train(spark, "", epochs=6).toPandas()
    assert list(history["epoch"]) == list(range(1, 7)) and history["val_rmse"].min() < mean_error["rmse"]
    assert np.allclose(history["val_rmse"] ** 2, history["val_loss"])


def test_validated_fit_keeps_the_best_epoch_and_stops(spark, large_set):
    # A high rate makes the error rise and fall between epochs.
    config = FitConfig(hidden_dims=(16,), epochs=12, lr=0.05, early_stopping_patience=2)
    result = fit(large_set.train(), config, large_set.val())
    losses = [h["val_loss"] for h in result.history]
    best = int(np.argmin(losses)) + 1
    assert result.best_epoch == best and [h["epoch"] for h in result.history if h["best"]] == [best]
    assert np.isclose(validation_losses(result.model, large_set.val(), "mse", "icustay_id")[0], losses[best - 1])
    assert len(losses) == min(12, best + 2)


def test_validated_job_marks_one_best_epoch(spark, mean_error):
    history = modeling.regressor_fit_validated(spark, "", epochs=4).toPandas()
    assert history["best"].sum() == 1 and history.loc[history["best"], "val_loss"].iloc[0] == history["val_loss"].min()
