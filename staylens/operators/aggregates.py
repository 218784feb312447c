"""Aggregation operators: long-to-wide pooled means and quantiles.

Grouped aggregates here are plain ``groupBy().agg()`` calls, so Spark combines
rows map-side before the shuffle; a key owning a third of all rows is reduced
to one partial row per task before it moves.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pooled_item_means(
    df: DataFrame,
    key: str,
    item_col: str,
    value_col: str,
    item_sets: Mapping[str, Sequence[int]],
    count_name: str,
) -> DataFrame:
    """Long-format measurements to one wide row per key in a single pass.

    For every output name, the mean of ``value_col`` over rows whose item is
    in its set (readings of all ids of a set are pooled); NULL when there are
    none.  ``count_name`` counts all rows of the key, listed items or not.
    """
    aggs = [
        F.avg(F.when(F.col(item_col).isin(list(ids)), F.col(value_col))).alias(name)
        for name, ids in item_sets.items()
    ]
    aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(key).agg(*aggs)


def to_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value DOUBLE)``, NULLs and NaNs dropped."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    long = df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


# Relative error of a position computed in floating point; nearer to a whole rank, it is that rank.
ROUNDING = 4e-15
# Most values of one bracket that are sorted together.
IN_MEMORY_MAX_VALUES = 200_000


def _position(n: int, prob: float) -> float:
    h = (n - 1) * prob
    return float(round(h)) if abs(h - round(h)) <= ROUNDING * h else h


@dataclass(frozen=True)
class _Bracket:
    """The values of a column between two bounds (both exclusive, None: open), and how many lie below and inside."""

    column: int
    low: float | None
    high: float | None
    below: int
    inside: int

    def values(self, value: Column) -> Column:
        held = value.isNotNull()
        if self.low is not None:
            held = held & (value > self.low)
        if self.high is not None:
            held = held & (value < self.high)
        return F.when(held, value)


def _narrowed(df: DataFrame, values: list[Column], wide: dict[tuple[int, int], _Bracket],
              accuracy: int) -> dict[tuple[int, int], _Bracket | float]:
    """Each (column, rank) of ``wide`` with its value, or with a bracket of far fewer values around it."""
    margin = 2.0 / accuracy
    brackets = list(dict.fromkeys(wide.values()))
    ranks = {b: sorted(rank for (_, rank), own in wide.items() if own == b) for b in brackets}
    shares = {b: [min(1.0, max(0.0, (rank - b.below) / b.inside + side)) for rank in ranks[b] for side in (-margin, margin)]
              for b in brackets}
    sketched = df.agg(*[F.percentile_approx(b.values(values[b.column]), shares[b], accuracy).alias(f"b{i}")
                        for i, b in enumerate(brackets)]).first()
    cuts = [(b, cut) for i, b in enumerate(brackets) for cut in sorted(set(sketched[f"b{i}"]))]
    counted = df.agg(*[F.count(F.when(test, 1)).alias(f"{name}{i}") for i, (b, cut) in enumerate(cuts)
                       for name, test in (("lt", values[b.column] < cut), ("le", values[b.column] <= cut))]).first()
    found: dict[tuple[int, int], _Bracket | float] = {}
    for b in brackets:
        edges = [(cut, counted[f"lt{i}"], counted[f"le{i}"]) for i, (own, cut) in enumerate(cuts) if own == b]
        for rank in ranks[b]:
            low, high = (b.low, b.below), (b.high, b.below + b.inside)
            for cut, less, upto in edges:
                if less <= rank < upto:
                    found[b.column, rank] = cut
                elif upto <= rank:
                    low = (cut, upto)
                elif high[0] is None or cut < high[0]:
                    high = (cut, less)
            found.setdefault((b.column, rank), _Bracket(b.column, low[0], high[0], low[1], high[1] - low[1]))
    return found


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], *, sketch_accuracy: int = 10_000,
    in_memory_max_values: int = IN_MEMORY_MAX_VALUES, value_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of several columns.

    For ``n`` non-missing values of a column and probability ``p``, the
    result interpolates between the sorted values at 0-based positions
    ``floor(h)`` and ``ceil(h)`` with ``h = (n - 1) p``.  The median (p = 0.5)
    is therefore the mean of the two middle values for even ``n``.

    Every position starts in a bracket that holds its whole column.  While a
    bracket holds more than ``in_memory_max_values`` values, a mergeable rank sketch
    of them proposes bounds around the position and the next pass counts exactly
    what lies below these, which either hits the value or leaves about
    ``4 / sketch_accuracy`` of the bracket.  Two rounds thus cover a trillion
    values, and a value repeated in most rows is hit, never collected.  What is
    left in the brackets is sorted in one aggregation.

    ``value_counts`` gives the non-missing values per column where the caller
    knows them, and saves a counting pass.

    Returns ``(column_name, prob_index, prob, quantile)``; a column without
    values yields NULL quantiles.
    """
    probs = [float(p) for p in probs]
    values = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns]
    if value_counts is None or any(c not in value_counts for c in columns):
        sizes = df.agg(*[F.count(v).alias(f"n{i}") for i, v in enumerate(values)]).first()
        counts = [sizes[f"n{i}"] for i in range(len(columns))]
    else:
        counts = [int(value_counts[c]) for c in columns]
    at = [[_position(n, p) for p in probs] if n else [] for n in counts]
    placed: dict[tuple[int, int], _Bracket | float] = {
        (i, end(h)): _Bracket(i, None, None, 0, counts[i])
        for i, positions in enumerate(at) for h in positions for end in (math.floor, math.ceil)}
    while wide := {key: b for key, b in placed.items() if isinstance(b, _Bracket) and b.inside > in_memory_max_values}:
        placed |= _narrowed(df, values, wide, sketch_accuracy)

    left = {key: b for key, b in placed.items() if isinstance(b, _Bracket)}
    if left:
        brackets = {b: f"b{i}" for i, b in enumerate(dict.fromkeys(left.values()))}
        ordered = df.agg(*[F.sort_array(F.collect_list(b.values(values[b.column]))).alias(name) for b, name in brackets.items()])
        read = ordered.select(*[F.get(brackets[b], F.lit(rank - b.below)).alias(f"r{i}")
                                for i, ((_, rank), b) in enumerate(left.items())]).first()
        placed |= {key: read[f"r{i}"] for i, key in enumerate(left)}

    def between(i: int, h: float) -> float:
        low, high = placed[i, math.floor(h)], placed[i, math.ceil(h)]
        return low + (h - math.floor(h)) * (high - low)

    rows = [(c, j, p, between(i, at[i][j]) if at[i] else None) for i, c in enumerate(columns) for j, p in enumerate(probs)]
    return df.sparkSession.createDataFrame(rows, "column_name string, prob_index int, prob double, quantile double")


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], relative_error: float = 0.001
) -> DataFrame:
    """Approximate quantiles with bounded memory (Greenwald-Khanna sketches).

    Each returned value is an input value whose rank is within
    ``relative_error * n`` of ``p * n``.  Returns the same layout as
    :func:`exact_quantiles`.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    long = to_long(df, columns)
    per_col = long.groupBy("column_name").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("qs")
    )
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(c, i, float(p)) for c in columns for i, p in enumerate(probs)],
        "column_name string, prob_index int, prob double",
    )
    return grid.join(per_col, "column_name", "left").select(
        "column_name", "prob_index", "prob", F.element_at("qs", F.col("prob_index") + 1).alias("quantile")
    )
