"""Jobs that compare fitted networks: over shards, folds, settings and inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.modeling import training_set
from staylens.jobs.prepare import SEED, materialized_features
from staylens.model.regressor import FitConfig, RegressorModel, fit
from staylens.operators.ranking import exact_positions, hash_order
from staylens.plans.prepare import Preprocessor, label_filter
from staylens.runtime import cut_lineage, fresh_work_path

EPOCHS = 10
FOLDS = 5
# Training rows from which the quality of a fit is judged.
JUDGED_FROM = 1_000


def _rmse(prediction: Column, label: Column) -> Column:
    return F.sqrt(F.avg((prediction - label.cast("double")) ** 2))


def regressor_fit_sharded(spark: SparkSession, base_dir: str, averages: dict[int, int] = {3: 1, 100: 2}) -> DataFrame:
    """Predictions of networks fitted over few and over many shards of the same rows.

    ``averages`` holds, for each number of shards, how often an epoch averages them.
    Every network is fitted twice and both must predict the same.  With enough
    training rows, its validation error may exceed that of the mean label by 5 %,
    or by 25 % where a shard has fewer than 200 rows.
    """
    ts = training_set(spark, base_dir)
    n_train, mean = ts.train().agg(F.count(F.lit(1)), F.avg(F.col("label").cast("double"))).first()
    keep, parts = ["icustay_id", "split", "label"], []
    for shards, times in averages.items():
        config = FitConfig(epochs=EPOCHS, seed=SEED, shards=shards, averages_per_epoch=times)
        first, again = (fit(ts.train(), config, feature_names=ts.feature_names).model for _ in range(2))
        if first.theta.tobytes() != again.theta.tobytes():
            raise RuntimeError(f"two fits over {shards} shards differ")
        path = fresh_work_path(spark, "models", f"regressor_fit_sharded_{shards}")
        first.save(spark, path)
        scored = cut_lineage(RegressorModel.load(spark, path).predict(ts.rows, keep))
        error, of_mean = scored.where("split = 'val'").agg(
            _rmse(F.col("prediction"), F.col("label")), _rmse(F.lit(mean), F.col("label"))).first()
        allowed = 1.05 if n_train >= 200 * shards else 1.25
        if n_train >= JUDGED_FROM and error > allowed * of_mean:
            raise RuntimeError(f"validation error {error:.2f} over {shards} shards; the mean label has {of_mean:.2f}")
        parts.append(scored.select(F.lit(shards).alias("shards"), *keep, "prediction"))
    return reduce(DataFrame.unionByName, parts)


def person_folds(stays: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """``stays`` with ``fold``: all stays of a person share it, and folds differ by one person at most."""
    people = stays.select(F.col("subject_id").alias("_person")).distinct().withColumn(
        "_order", hash_order(seed, F.col("_person")))
    placed = exact_positions(people, [], "_order", ["_person"], position_col="_place")
    fold = F.pmod("_place", F.lit(folds)).cast("int")
    return stays.join(placed.select("_person", fold.alias("fold")),
                      F.col("subject_id").eqNullSafe(F.col("_person"))).drop("_person")


def regressor_cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stay predicted by a network that never saw its person, beside the mean label of the others."""
    stays = cut_lineage(person_folds(label_filter(materialized_features(spark, base_dir))))
    parts = []
    for fold in range(FOLDS):
        inside = F.col("fold") == fold
        others = stays.where(~inside).drop("fold")
        prep = Preprocessor(one_hot=True).fit(others)
        train = cut_lineage(prep.assemble(others))
        model = fit(train, FitConfig(epochs=EPOCHS, seed=SEED), feature_names=prep.feature_names).model
        mean = train.agg(F.avg(F.col("label").cast("double"))).first()[0]
        rows = prep.assemble(stays.where(inside), ["icustay_id", "subject_id", "fold"])
        parts.append(model.predict(rows, ["icustay_id", "subject_id", "fold", "label"])
                     .withColumn("baseline", F.lit(mean)))
    return reduce(DataFrame.unionByName, parts)


def regressor_grid_search(
    spark: SparkSession, base_dir: str,
    widths: tuple[tuple[int, ...], ...] = ((256, 256, 128, 64), (64,)), rates: tuple[float, ...] = (1e-3, 1e-4),
) -> DataFrame:
    """Validation error of every network size and learning rate; the best network is saved."""
    ts = training_set(spark, base_dir)
    mean = ts.train().agg(F.avg(F.col("label").cast("double"))).first()[0]
    mean_rmse = ts.val().agg(_rmse(F.lit(mean), F.col("label"))).first()[0]
    rows, best, best_model = [], None, None
    for hidden in widths:
        for rate in rates:
            config = FitConfig(hidden_dims=hidden, lr=rate, epochs=EPOCHS, seed=SEED)
            result = fit(ts.train(), config, ts.val(), feature_names=ts.feature_names)
            error = next((h["val_rmse"] for h in result.history if h["best"]), None)
            if error is not None and (best is None or error < rows[best][3]):
                best, best_model = len(rows), result.model
            rows.append((",".join(map(str, hidden)), rate, result.best_epoch, error, mean_rmse))
    if best_model is None:
        raise ValueError("no setting has a validation error")
    best_model.save(spark, fresh_work_path(spark, "models", "regressor_grid_search"))
    return spark.createDataFrame(
        [(*row, i == best) for i, row in enumerate(rows)],
        "hidden_widths string, learning_rate double, best_epoch int, val_rmse double, mean_rmse double, best boolean")


def permutation_importance(model: RegressorModel, rows: DataFrame, inputs: dict[str, list[int]],
                           id_col: str = "icustay_id", seed: int = SEED) -> list[tuple]:
    """(input, error, error when shuffled, growth, rank): growth of the error over ``rows`` when
    one input's values are dealt out anew.

    ``inputs`` names the positions in ``features`` that belong together.  A seeded
    permutation gives every row another row's values, each used once.  All inputs
    are scored in one pass; one whose values do not change has importance 0.
    """
    def placed(name: str, salt: str) -> DataFrame:
        ordered = rows.withColumn("_order", hash_order(f"{seed}{salt}", F.col(id_col)))
        return exact_positions(ordered, [], "_order", [id_col], position_col="_place").select(
            "_place", F.col("features").alias(name), *([id_col, "label"] if name == "features" else []))

    both = placed("features", "").join(placed("given", ":donor"), "_place")

    def mixed(places: list[int]) -> Column:
        return F.transform("features", lambda x, i: F.when(i.isin(places), F.get("given", i)).otherwise(x))

    # The unchanged rows are scored beside the others, without a name.
    versions = F.array(F.struct(F.lit(None).cast("string").alias("input_name"), F.col("features").alias("features")),
                       *[F.struct(F.lit(name).alias("input_name"), mixed(places).alias("features"))
                         for name, places in inputs.items()])
    made = both.select("label", F.col("features").alias("_own"), F.explode(versions).alias("v")).select(
        "v.input_name", "v.features", "label", (F.col("v.features") != F.col("_own")).alias("changed"))
    scored = model.predict(made, ["input_name", "label", "changed"])
    # Decimal sums do not depend on the order of rows.
    squared = ((F.col("prediction") - F.col("label").cast("double")) ** 2).cast("decimal(28,9)")
    errors = {r["input_name"]: r for r in scored.groupBy("input_name").agg(
        F.sqrt(F.sum(squared).cast("double") / F.count(F.lit(1))).alias("rmse"), F.max("changed").alias("changed")).collect()}
    if not errors:
        return []
    base = errors.pop(None)["rmse"]
    shuffled = {name: r["rmse"] if r["changed"] else base for name, r in errors.items()}
    order = sorted(shuffled, key=lambda name: (base - shuffled[name], name))
    return [(name, base, shuffled[name], shuffled[name] - base, rank) for rank, name in enumerate(order, 1)]


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inputs of the fitted network, ranked by how much the validation error depends on their values."""
    ts = training_set(spark, base_dir)
    model = fit(ts.train(), FitConfig(epochs=EPOCHS, seed=SEED), feature_names=ts.feature_names).model
    inputs = {name: [i] for i, name in enumerate(ts.model.numeric_columns)}
    for entry in ts.model.vocabulary:
        inputs.setdefault(entry.column_name, []).append(entry.feature_index)
    return spark.createDataFrame(
        permutation_importance(model, ts.val(), inputs),
        "input_name string, base_rmse double, shuffled_rmse double, importance double, importance_rank int")
