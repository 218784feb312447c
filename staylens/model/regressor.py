"""Data-parallel fitting and Arrow-batched scoring of the regression network.

Fitting (local steps with periodic averaging):

1. Training rows are hashed to ``shards`` groups, hash-partitioned by shard
   and checkpointed once; later epochs reuse that partitioning, so an epoch
   needs no shuffle.
2. Every epoch the driver broadcasts the parameters and AdamW moments.  A
   ``mapInArrow`` task streams each shard in that epoch's seeded order through
   mini-batch AdamW steps (dropout on), starting from the broadcast state.
3. The per-shard states are averaged, weighted by row count, once or several
   times an epoch.  With one shard this is ordinary sequential mini-batch training.
4. Validation rows are scored with the end-of-epoch weights (dropout off)
   and the losses are aggregated by Spark.

Randomness (initial weights, shuffling, dropout) derives from the seed, the
epoch and the shard, so a retried task repeats its work exactly and the same
seed, rows and shard count give the same model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.losses import absolute_error, canonical_loss, smooth_l1, squared_error
from staylens.model.network import (
    Architecture,
    adamw_update,
    forward,
    initial_parameters,
    train_step_gradient,
)
from staylens.operators.ranking import hash_order
from staylens.runtime import cut_lineage, ship_package

# Shard states travel in blocks of this many numbers, each averaged by one task.
STATE_BLOCK = 65_536
# Rows of a shard unless the number of shards is given: hundreds of steps between two averages, and
# more shards, not longer ones, as tables grow.
SHARD_ROWS = 20_000


def feature_matrix(col: pa.Array, dim: int) -> np.ndarray:
    """Rows of a list<float> Arrow column as a float64 matrix (NULL -> NaN)."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if len(col) == 0:
        return np.zeros((0, dim))
    if col.null_count == 0:
        flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        if flat.size == len(col) * dim:
            return flat.reshape(len(col), dim)
    rows = col.to_pylist()
    out = np.full((len(rows), dim), np.nan)
    for i, r in enumerate(rows):
        if r is not None:
            out[i, : len(r)] = [np.nan if v is None else v for v in r]
    return out


@dataclass
class RegressorModel:
    """Fitted weights of the network (flat float32 vector) and its layout."""

    arch: Architecture
    theta: np.ndarray
    feature_names: list[str] = field(default_factory=list)

    def predict(self, df: DataFrame, keep: Sequence[str], features_col: str = "features",
                prediction_col: str = "prediction") -> DataFrame:
        """``keep`` columns plus ``prediction DOUBLE`` (dropout off).

        A NULL or NaN input at a position with any non-zero first-layer
        weight gives a NULL prediction; inputs with all-zero weights are
        ignored.
        """
        spark = df.sparkSession
        ship_package(spark)
        arch, dim = self.arch, self.arch.input_dim
        bc = spark.sparkContext.broadcast(self.theta)
        keep = list(keep)
        schema = T.StructType(
            [df.schema[c] for c in keep] + [T.StructField(prediction_col, T.DoubleType(), True)]
        )

        def score(batches):
            theta = bc.value
            first_w = theta[: arch.shapes[0][0] * arch.shapes[0][1]].reshape(arch.shapes[0])
            used = np.any(first_w != 0, axis=1)
            for rb in batches:
                x = feature_matrix(rb.column(features_col), dim)
                missing = np.isnan(x)
                pred = forward(arch, theta, np.where(missing, 0.0, x))
                invalid = missing[:, used].any(axis=1) if len(x) else np.zeros(0, bool)
                cols = [rb.column(c) for c in keep]
                cols.append(pa.array(pred, type=pa.float64(), mask=invalid))
                yield pa.RecordBatch.from_arrays(cols, names=[*keep, prediction_col])

        return df.select(*keep, features_col).mapInArrow(score, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the layers and the layout as Parquet below ``path``."""
        from staylens.model.network import unpack

        rows = [
            (k, int(w.shape[0]), int(w.shape[1]), w.reshape(-1).tolist(), b.tolist())
            for k, (w, b) in enumerate(unpack(self.arch, self.theta))
        ]
        spark.createDataFrame(
            rows, "layer int, in_dim int, out_dim int, weights array<float>, bias array<float>"
        ).coalesce(1).write.mode("errorifexists").parquet(f"{path}/layers")
        meta = json.dumps({"input_dim": self.arch.input_dim, "hidden_dims": list(self.arch.hidden_dims),
                           "feature_names": self.feature_names})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").parquet(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RegressorModel":
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()[0])
        layers = sorted(spark.read.parquet(f"{path}/layers").collect(), key=lambda r: r["layer"])
        theta = np.concatenate(
            [np.concatenate([np.asarray(r["weights"], np.float32), np.asarray(r["bias"], np.float32)]) for r in layers]
        ).astype(np.float32)
        arch = Architecture(meta["input_dim"], tuple(meta["hidden_dims"]))
        return cls(arch, theta, meta.get("feature_names", []))

    @classmethod
    def from_layers(cls, layers: Sequence[tuple[np.ndarray, np.ndarray]]) -> "RegressorModel":
        """Build a model from given ``(W [in, out], b [out])`` pairs."""
        input_dim = layers[0][0].shape[0]
        hidden = tuple(w.shape[1] for w, _ in layers[:-1])
        theta = np.concatenate([np.concatenate([np.asarray(w, np.float32).reshape(-1), np.asarray(b, np.float32)])
                                for w, b in layers])
        return cls(Architecture(input_dim, hidden), theta)


@dataclass
class FitConfig:
    hidden_dims: tuple[int, ...] = (256, 256, 128, 64)
    dropout: float = 0.1
    epochs: int = 10
    lr: float = 1e-3
    weight_decay: float = 0.0
    loss: str | None = "mse"
    batch_size: int = 64
    seed: int = 42
    # Parts of the training rows fitted side by side and then averaged; None: two, or more where
    # these would have over ``SHARD_ROWS`` rows.
    shards: int | None = None
    # Times that shards are averaged in every epoch, each after an equal part of its rows.  Many small
    # shards take few steps between two averages, so more averages keep them learning.
    averages_per_epoch: int = 1
    early_stopping_patience: int | None = None


class EarlyStopping:
    """Tracks the best validation loss and decides when to stop.

    An epoch improves only if its loss is strictly below every earlier one
    (NaN never improves).  ``update`` returns True when ``patience`` epochs
    in a row have failed to improve; a patience of 0 acts as 1.
    """

    def __init__(self, patience: int | None):
        self.patience = patience
        self.best_loss = math.inf
        self.best_epoch: int | None = None
        self.waited = 0

    def update(self, epoch: int, loss: float | None) -> bool:
        if loss is not None and not math.isnan(loss) and loss < self.best_loss:
            self.best_loss, self.best_epoch, self.waited = loss, epoch, 0
            return False
        self.waited += 1
        return self.patience is not None and self.waited >= max(1, self.patience)


@dataclass
class FitResult:
    model: RegressorModel
    history: list[dict]
    best_epoch: int | None


def history_frame(spark: SparkSession, history: list[dict], with_best: bool = False) -> DataFrame:
    cols = "epoch int, train_loss double, val_loss double, val_rmse double"
    keys = ["epoch", "train_loss", "val_loss", "val_rmse"]
    if with_best:
        cols += ", best boolean"
        keys.append("best")
    return spark.createDataFrame([tuple(h.get(k) for k in keys) for h in history], cols)


def _check_inputs(rows: DataFrame, dim: int, names: Sequence[str]) -> None:
    bad = rows.agg(
        *[F.max(F.isnull(F.col("features")[i]) | F.isnan(F.col("features")[i])).alias(f"c{i}") for i in range(dim)],
        F.max(F.size("features") != F.lit(dim)).alias("_len"),
    ).first()
    if bad is None:
        return
    if bad["_len"]:
        raise ValueError(f"every features array must have length {dim}")
    missing = [names[i] if i < len(names) else f"feature {i}" for i in range(dim) if bad[f"c{i}"]]
    if missing:
        raise ValueError(f"missing input values in {', '.join(missing)}; fill them before fitting")


def validation_losses(model: RegressorModel, val: DataFrame, loss: str, id_col: str) -> tuple[float, float]:
    """(mean chosen loss, mean squared error) of the model over ``val`` rows."""
    scored = model.predict(val, [id_col, "label"])
    d = F.col("prediction") - F.col("label").cast("double")
    chosen = {"mse": squared_error, "smooth_l1": smooth_l1, "mae": absolute_error}[loss](d)
    row = scored.agg(F.avg(chosen).alias("l"), F.avg(squared_error(d)).alias("mse")).first()
    return row["l"], row["mse"]


def fit(
    train: DataFrame,
    config: FitConfig = FitConfig(),
    val: DataFrame | None = None,
    *,
    id_col: str = "icustay_id",
    feature_names: Sequence[str] = (),
) -> FitResult:
    """Fit the network on ``train`` rows (``id_col``, ``features``, ``label``).

    With ``val`` rows, every epoch is validated; the returned model is the
    one of the epoch with the lowest validation loss (a strictly lower loss
    is needed to improve; NaN never improves) and training stops when
    ``early_stopping_patience`` epochs in a row fail to improve (that epoch is
    still recorded).  Without ``val`` the final weights are returned.
    """
    loss = canonical_loss(config.loss)
    if not 0 <= config.dropout < 1:
        raise ValueError("dropout must lie in [0, 1)")
    spark = train.sparkSession
    ship_package(spark)
    base = train.select(id_col, "features", F.col("label").cast("double").alias("label"))
    n_train = base.count()
    if n_train == 0:
        raise ValueError("no training rows")
    dim = len(base.select("features").first()[0])
    _check_inputs(base, dim, list(feature_names))
    shards = max(2, math.ceil(n_train / SHARD_ROWS)) if config.shards is None else config.shards
    if shards < 1:
        raise ValueError("shards must be at least 1")
    if config.averages_per_epoch < 1:
        raise ValueError("shards must be averaged at least once an epoch")
    shard = F.pmod(F.xxhash64(F.lit(config.seed), F.col(id_col)), F.lit(shards)).cast("int")
    base = cut_lineage(base.withColumn("shard", shard).repartitionById(shards, F.col("shard")))
    val_rows = cut_lineage(val.select(id_col, "features", "label")) if val is not None else None

    arch = Architecture(dim, tuple(config.hidden_dims))
    theta = initial_parameters(arch, config.seed)
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    step = 0
    history: list[dict] = []
    stopper = EarlyStopping(config.early_stopping_patience)
    best_theta = theta.copy()

    out_schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("rows", T.LongType()),
        T.StructField("steps", T.LongType()), T.StructField("loss_sum", T.DoubleType()),
        T.StructField("block", T.IntegerType()), T.StructField("state", T.BinaryType()),
    ])
    size = arch.size

    for epoch in range(1, config.epochs + 1):
        loss_sum, seen = 0.0, 0
        order = hash_order(config.seed, F.lit(epoch), F.col(id_col))
        for part in range(config.averages_per_epoch):
            bc = spark.sparkContext.broadcast((theta, m, v, step))
            cfg = (arch, loss, config.dropout, config.batch_size, config.lr, config.weight_decay,
                   (config.seed, epoch), (part,) if part else ())

            def run_partition(batches, bc=bc, cfg=cfg):
                arch_, loss_, dropout, bsize, lr, wd, seed, turn = cfg
                theta0, m0, v0, step0 = bc.value
                state = None

                def finish(st):
                    if st["px"]:
                        take(st, sum(len(p) for p in st["py"]))
                    state = np.concatenate([st["theta"], st["m"], st["v"]]).astype(np.float32)
                    blocks = [state[i:i + STATE_BLOCK].tobytes() for i in range(0, len(state), STATE_BLOCK)]
                    k = len(blocks)
                    return pa.RecordBatch.from_arrays(
                        [pa.array([st["shard"]] * k, pa.int32()), pa.array([st["rows"]] * k, pa.int64()),
                         pa.array([st["steps"]] * k, pa.int64()), pa.array([st["loss_sum"]] * k, pa.float64()),
                         pa.array(range(k), pa.int32()), pa.array(blocks, pa.binary())],
                        names=["shard", "rows", "steps", "loss_sum", "block", "state"],
                    )

                def take(st, k):
                    (xb, st["px"]), (yb, st["py"]) = _first_rows(st["px"], k), _first_rows(st["py"], k)
                    st["steps"] += 1
                    l, g = train_step_gradient(arch_, st["theta"], xb, yb, loss_, dropout, st["rng"])
                    adamw_update(st["theta"], st["m"], st["v"], g, step0 + st["steps"], lr, wd)
                    st["loss_sum"] += l * len(yb)
                    st["rows"] += len(yb)

                for rb in batches:
                    if rb.num_rows == 0:
                        continue
                    sh = rb.column("shard").to_numpy(zero_copy_only=False)
                    x = feature_matrix(rb.column("features"), arch_.input_dim)
                    y = rb.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
                    cuts = [0, *list(np.nonzero(sh[1:] != sh[:-1])[0] + 1), len(sh)]
                    for a, b in zip(cuts[:-1], cuts[1:]):
                        s = int(sh[a])
                        if state is None or state["shard"] != s:
                            if state is not None:
                                yield finish(state)
                            state = {"shard": s, "theta": theta0.copy(), "m": m0.copy(), "v": v0.copy(),
                                     "rng": np.random.default_rng([*seed, s, *turn]), "steps": 0, "rows": 0,
                                     "loss_sum": 0.0, "px": [], "py": []}
                        state["px"].append(x[a:b])
                        state["py"].append(y[a:b])
                        while sum(len(p) for p in state["py"]) >= bsize:
                            take(state, bsize)
                if state is not None:
                    yield finish(state)

            ordered = base.withColumn("_order", order).where(_in_part(F.col("_order"), part, config.averages_per_epoch))
            ordered = ordered.sortWithinPartitions("shard", "_order", id_col).select("shard", "features", "label")
            merged = _merge(ordered.mapInArrow(run_partition, out_schema), size, step)
            bc.unpersist()
            if merged is not None:
                theta, m, v, step, part_loss, rows = merged
                loss_sum, seen = loss_sum + part_loss, seen + rows
        train_loss = loss_sum / seen

        record = {"epoch": epoch, "train_loss": train_loss, "val_loss": None, "val_rmse": None}
        if val_rows is not None:
            current = RegressorModel(arch, theta)
            val_loss, val_mse = validation_losses(current, val_rows, loss, id_col)
            record["val_loss"] = val_loss
            record["val_rmse"] = math.sqrt(val_mse) if val_mse is not None else None
            history.append(record)
            stop = stopper.update(epoch, val_loss)
            if stopper.best_epoch == epoch:
                best_theta = theta.copy()
            if stop:
                break
        else:
            history.append(record)

    best_epoch = stopper.best_epoch
    for h in history:
        h["best"] = h["epoch"] == best_epoch
    final = best_theta if (val_rows is not None and best_epoch is not None) else theta
    return FitResult(RegressorModel(arch, final, list(feature_names)), history, best_epoch)


def _first_rows(parts: list[np.ndarray], k: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The first ``k`` rows of ``parts`` and those left; rows are copied only to join several parts."""
    whole = parts[0] if len(parts) == 1 else np.concatenate(parts)
    return whole[:k], [whole[k:]] if k < len(whole) else []


def _in_part(order: Column, part: int, parts: int) -> Column:
    """Whether a digest lies in the ``part``-th of ``parts`` equal ranges."""
    place = F.conv(F.substring(order, 1, 8), 16, 10).cast("long") * parts
    return F.shiftright(place, 32) == part if parts > 1 else F.lit(True)


def _average(states: pa.Table) -> pa.Table:
    """One block of all shards' states, averaged by rows in shard order."""
    order = np.argsort(states["shard"].to_numpy())
    rows = states["rows"].to_numpy()[order]
    total = 0.0
    for place, weight in zip(order, rows):
        total = total + np.frombuffer(states["state"][int(place)].as_py(), np.float32).astype(np.float64) * weight
    return pa.table({
        "block": states["block"][:1], "rows": pa.array([int(rows.sum())]),
        "steps": pa.array([int(states["steps"].to_numpy().max())]),
        "loss_sum": pa.array([float(sum(states["loss_sum"].to_numpy()[order].tolist()))]),
        "state": pa.array([(total / rows.sum()).astype(np.float32).tobytes()], pa.binary()),
    })


def _merge(results: DataFrame, size: int, step: int):
    """Row-weighted average of the shard states; returns (theta, m, v, step, loss sum, rows), or None without rows.

    Executors average the states block by block, always in shard order, so the
    result depends on neither the number of shards per task nor their arrival.
    """
    merged = results.groupBy("block").applyInArrow(
        lambda states: _average(states), "block int, rows long, steps long, loss_sum double, state binary").collect()
    if not merged:
        return None
    blocks = sorted(merged, key=lambda r: r["block"])
    avg = np.concatenate([np.frombuffer(r["state"], np.float32) for r in blocks])
    theta, m, v = avg[:size].copy(), avg[size:2 * size].copy(), avg[2 * size:].copy()
    return theta, m, v, step + blocks[0]["steps"], blocks[0]["loss_sum"], blocks[0]["rows"]
