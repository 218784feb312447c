"""One-hot inputs for categories of any size, such as free text.

The vocabulary is a Spark table, not a list on the driver, and a row holds only
the inputs that differ from zero.  For a few levels, the indicator columns of
:class:`staylens.plans.prepare.PreprocessModel` are handier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.joins import hot_keys, shuffle_partitions, sized_broadcast, split_join
from staylens.operators.ranking import ordered_positions
from staylens.runtime import cut_lineage

MAX_BROADCAST_LEVELS = 500_000


def numbered_levels(filled: DataFrame, columns: Sequence[str], first_index: int = 0) -> DataFrame:
    """(column_name, level, feature_index, indicator_name, row_count) of every level found in ``columns``.

    Levels are numbered from ``first_index`` in the order of ``columns`` and then of code points.
    An indicator name equal to an earlier one, ignoring case, gets ``__2``, ``__3``, ...
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("column_name"), F.col(c).alias("level"))
                      for i, c in enumerate(columns)])
    counted = filled.select(F.inline(pairs)).where(F.col("level").isNotNull()).groupBy("place", "column_name", "level").agg(
        F.count(F.lit(1)).alias("row_count"))
    levels = ordered_positions(counted, ["place", "level"], position_col="feature_index").select(
        "column_name", "level", (F.col("feature_index") + first_index).alias("feature_index"), "row_count", F.lit(1).alias("copy"))
    plain = F.concat_ws("_", "column_name", "level")
    name = F.when(F.col("copy") == 1, plain).otherwise(F.concat(plain, F.lit("__"), F.col("copy").cast("string")))
    earlier = F.row_number().over(Window.partitionBy(F.lower("indicator_name")).orderBy("feature_index")) - 1
    while True:
        levels = cut_lineage(levels.withColumn("indicator_name", name).withColumn("earlier", earlier))
        if levels.where("earlier > 0").isEmpty():
            return levels.select("column_name", "level", "feature_index", "indicator_name", "row_count")
        levels = levels.withColumn("copy", F.col("copy") + F.col("earlier")).drop("indicator_name", "earlier")


def sparse_features(filled: DataFrame, numeric: Sequence[str], categories: Sequence[str], levels: DataFrame,
                    keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, ``indices`` and ``values`` of the inputs other than zero, in ascending order.

    ``levels`` comes from :func:`numbered_levels` with ``first_index=len(numeric)``; a level
    that it lacks sets no indicator.  A level that fills much of a column is joined by many tasks.
    """
    out = filled.select(*{c: None for c in (*keep, *numeric, *categories)})
    for place, column in enumerate(categories):
        known = levels.where(F.col("column_name") == column).select(
            F.col("level").alias(column), F.col("feature_index").alias(f"_level{place}"))
        small = sized_broadcast(known, MAX_BROADCAST_LEVELS)
        if small is not None:
            out = out.join(small, column, "left")
        else:
            out = split_join(out, known, column, hot_keys(out, column, shuffle_partitions(out)), how="left")
    numbers = [F.struct(F.lit(i).cast("long").alias("index"), F.col(c).cast("float").alias("value")) for i, c in enumerate(numeric)]
    ones = [F.struct(F.col(f"_level{place}").alias("index"), F.lit(1.0).cast("float").alias("value")) for place in range(len(categories))]
    entries = F.filter(F.array(*numbers, *ones), lambda e: e["index"].isNotNull() & (e["value"].isNull() | (e["value"] != 0)))
    return out.select(*keep, entries.alias("_entries")).select(
        *keep, F.col("_entries.index").alias("indices"), F.col("_entries.value").alias("values"))
