"""Seeded hash ordering and exact positions within groups, without hot tasks.

Exact splits and mini-batches need each row's 0-based position within its
group (a label bin, a split) under a seeded pseudo-random order.  A plain
``row_number()`` over a window partitioned by the group would put a whole
group in one task.  Instead rows are ordered by an MD5 hex digest; its first
hex digits form a prefix bucket.  Counting rows per (group, prefix), a small
table, gives every bucket's starting offset; the exact rank is then computed
only inside each bucket, which holds about ``1 / 16**prefix_chars`` of the
group.  The order depends only on the seed and the row's identity, so it is
the same under any partitioning and on every task retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.runtime import cut_lineage


def hash_order(seed: int | str, *parts: Column) -> Column:
    """MD5 hex digest of ``'seed:part1:part2...'``: a seeded, stable sort key."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]))


def exact_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tiebreak_cols: Sequence[str],
    *,
    position_col: str = "position",
    prefix_chars: int = 4,
) -> DataFrame:
    """Add the exact 0-based position of each row within ``group_cols``.

    Rows are ordered by ``order_col`` (a hex string, e.g. :func:`hash_order`)
    and then by ``tiebreak_cols``.
    """
    g = list(group_cols)
    with_prefix = df.withColumn("_prefix", F.substring(F.col(order_col), 1, prefix_chars))
    bucket_counts = with_prefix.groupBy(*g, "_prefix").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    w = Window.partitionBy(*g).orderBy("_prefix") if g else Window.orderBy("_prefix")
    offsets = bucket_counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_bucket_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_bucket_rows")
    ranked = with_prefix.join(offsets, [*g, "_prefix"], "inner")
    within = Window.partitionBy(*g, "_prefix").orderBy(F.col(order_col), *[F.col(c) for c in tiebreak_cols])
    return ranked.withColumn(
        position_col, (F.col("_offset") + F.row_number().over(within) - F.lit(1)).cast("long")
    ).drop("_prefix", "_offset")


def ordered_positions(df: DataFrame, order_cols: Sequence[str], *, position_col: str = "position") -> DataFrame:
    """Add the exact 0-based position of each row in the order of ``order_cols``.

    Rows are dealt to ranges of that order; a table of one row per range gives every
    range its offset, so no task ranks more than one range.  Rows with equal
    ``order_cols`` get positions in no particular order.
    """
    ranges = cut_lineage(df.repartitionByRange(*order_cols).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols))
    placed = ranges.join(F.broadcast(offsets), "_range").withColumn(position_col, (F.col("_offset") + within - 1).cast("long"))
    return placed.drop("_range", "_offset")
