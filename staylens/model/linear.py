"""Full-batch Adam for a linear model, computed entirely with Spark aggregates.

Each epoch is one aggregation over all rows: the residuals of the current
weights and their products with every input are summed on executors (partial
aggregation, then a final merge), giving the exact mean-squared-error
gradient.  Only ``d + 3`` numbers reach the driver per epoch.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.model.network import BETA1, BETA2, EPS


def linear_full_batch_fit(rows: DataFrame, epochs: int = 10, lr: float = 1e-3, weight_decay: float = 0.0):
    """Fit ``prediction = w . f + b`` from zero by full-batch Adam(W) on the MSE.

    Returns ``(history, w, b)`` where history rows hold ``epoch``, the loss
    before that epoch's step, the bias and the weight norm after it.
    """
    first = rows.select("features").first()
    if first is None:
        raise ValueError("no rows to fit")
    dim = len(first[0])
    data = rows.select(F.col("features"), F.col("label").cast("double").alias("y"))
    w = np.zeros(dim)
    b = 0.0
    m = np.zeros(dim + 1)
    v = np.zeros(dim + 1)
    history = []
    for t in range(1, epochs + 1):
        weights = F.array(*[F.lit(float(x)) for x in w])
        dot = F.aggregate(
            F.zip_with(F.col("features"), weights, lambda x, c: x.cast("double") * c),
            F.lit(0.0), lambda acc, x: acc + x,
        )
        err = dot + F.lit(float(b)) - F.col("y")
        sums = data.select(err.alias("e"), "features").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("e") * F.col("e")).alias("sse"),
            F.sum("e").alias("se"),
            *[F.sum(F.col("e") * F.col("features")[i].cast("double")).alias(f"g{i}") for i in range(dim)],
        ).first()
        n = sums["n"]
        loss = sums["sse"] / n
        grad = np.array([2.0 * sums[f"g{i}"] / n for i in range(dim)] + [2.0 * sums["se"] / n])
        params = np.concatenate([w, [b]])
        if weight_decay:
            params *= 1.0 - lr * weight_decay
        m = BETA1 * m + (1 - BETA1) * grad
        v = BETA2 * v + (1 - BETA2) * grad * grad
        params = params - lr * (m / (1 - BETA1 ** t)) / (np.sqrt(v / (1 - BETA2 ** t)) + EPS)
        w, b = params[:dim], float(params[dim])
        history.append({"epoch": t, "train_loss": float(loss), "bias": b, "weight_norm": float(math.sqrt(w @ w))})
    return history, w, b
