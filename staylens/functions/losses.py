"""Loss and error expressions over a prediction and a label column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOSS_ALIASES = {"mse": "mse", "huber": "smooth_l1", "smoothl1": "smooth_l1", "mae": "mae", "l1": "mae"}


def canonical_loss(name: str | None) -> str:
    """Map a loss name (any case; None or '' means 'mse') to mse, smooth_l1 or mae."""
    key = (name or "mse").lower()
    if key not in LOSS_ALIASES:
        raise ValueError(f"unsupported loss {name!r}; use one of {sorted(LOSS_ALIASES)}")
    return LOSS_ALIASES[key]


def squared_error(d: Column) -> Column:
    return d * d


def smooth_l1(d: Column) -> Column:
    """``d^2 / 2`` where ``|d| < 1``, else ``|d| - 0.5`` (Huber with delta 1)."""
    return F.when(F.abs(d) < F.lit(1.0), d * d / F.lit(2.0)).otherwise(F.abs(d) - F.lit(0.5))


def absolute_error(d: Column) -> Column:
    return F.abs(d)


def loss_summary(prediction: Column, label: Column) -> list[Column]:
    """Aggregates: row_count, mse, smooth_l1, mae and rmse of ``prediction - label``."""
    d = prediction.cast("double") - label.cast("double")
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.avg(squared_error(d)).alias("mse"),
        F.avg(smooth_l1(d)).alias("smooth_l1"),
        F.avg(absolute_error(d)).alias("mae"),
        F.sqrt(F.avg(squared_error(d))).alias("rmse"),
    ]
