"""Stable assignment of keys to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; no ring or
lookup table exists.  Adding a shard moves only the keys that now belong to the
new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import cut_lineage

# Jumps tried before the exact loop over all shards; a key needs about ln(shards).
FIRST_JUMPS = 24


def jump_shard(keys: list[Column], shards: int) -> Column:
    """Shard in ``[0, shards)`` of a key made of one or more columns.

    From shard ``b`` a key jumps to ``floor((b + 1) / u)``, where ``u`` in (0, 1]
    is drawn from a hash of the key and ``b``; its shard is the last jump below
    ``shards``.  A NULL key is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        drawn = F.shiftrightunsigned(F.xxhash64(*keys, at), 33) + F.lit(1)
        after = F.floor((at + F.lit(1)) * F.lit(float(1 << 31)) / drawn).cast("long")
        moved = F.struct(at.alias("shard"), after.alias("next"))
        return F.when(at < F.lit(shards), moved).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    few = min(shards, FIRST_JUMPS)
    state = F.aggregate(F.sequence(F.lit(1), F.lit(few)), start, jump)
    if shards > few:
        def finish(s: Column) -> Column:
            rest = F.aggregate(F.sequence(F.lit(few + 1), F.lit(shards)), s, jump)
            return F.when(s["next"] < F.lit(shards), rest).otherwise(s)

        state = F.transform(F.array(state), finish)[0]
    return state["shard"].cast("int")


def assign_shards(rows: DataFrame, keys: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``grown_shard``, the shard after adding one more.

    Columns of these names in the input are replaced.  Rows with equal keys share
    a shard.  An empty table gives an empty table.
    """
    columns = [F.col(k) for k in keys]
    return rows.withColumns({
        "shard": jump_shard(columns, shards),
        "grown_shard": jump_shard(columns, shards + 1),
    })


def number_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2, ... without gaps inside each ``shard``.

    Rows are numbered per input partition and shifted by the counts of the
    partitions before it, so no shard is ever gathered in one task.
    """
    placed = cut_lineage(rows).withColumn("__at", F.monotonically_increasing_id())
    placed = placed.withColumn("__part", F.shiftright("__at", 33))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "__part").agg(F.count(F.lit(1)).alias("__n"))
        .select(F.col("shard").alias("__shard"), F.col("__part").alias("__of"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    )
    inside = Window.partitionBy("shard", "__part").orderBy("__at")
    return (
        placed.withColumn("__rank", F.row_number().over(inside) - 1)
        .join(offsets, F.col("shard").eqNullSafe(F.col("__shard")) & (F.col("__part") == F.col("__of")))
        .withColumn("slot", (F.col("__offset") + F.col("__rank")).cast("long"))
        .drop("__at", "__part", "__rank", "__offset", "__shard", "__of")
    )
