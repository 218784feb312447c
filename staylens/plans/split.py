"""Label strata, exact-quota splits and mini-batch assignment.

The split gives each stratum a validation quota computed with exact rational
arithmetic and then takes, in every stratum, the rows that come first in a
seeded MD5 order (see :mod:`staylens.operators.ranking`).  Sizes are exact and
the choice is identical under any partitioning and on every retry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.aggregates import approx_quantiles, exact_quantiles
from staylens.operators.ranking import exact_positions, hash_order

# Largest number of strata accepted: quotas are computed on the driver from
# one count per stratum.


def decile_probabilities(q: int = 10) -> list[float]:
    return [i / q for i in range(q + 1)]


def merge_repeats(values: Sequence[float | None]) -> list[float]:
    out: list[float] = []
    for v in values:
        if v is None:
            continue
        if not out or v != out[-1]:
            out.append(float(v))
    return out


def quantile_edges(df: DataFrame, column: str, q: int = 10, *, approximate: bool = False,
                   relative_error: float = 0.001) -> list[float]:
    """``q + 1`` quantile edges of ``column`` with equal consecutive edges merged.

    Exact edges interpolate linearly between order statistics.  Approximate
    edges are input values within ``relative_error * n`` ranks of the target;
    their ends are the exact minimum and maximum.
    """
    probs = decile_probabilities(q)
    if approximate:
        inner = approx_quantiles(df, [column], probs[1:-1], relative_error).orderBy("prob_index").collect()
        ends = df.agg(F.min(column), F.max(column)).first()
        values = [ends[0], *[r["quantile"] for r in inner], ends[1]]
        return merge_repeats(sorted(v for v in values if v is not None))
    rows = exact_quantiles(df, [column], probs).orderBy("prob_index").collect()
    return merge_repeats([r["quantile"] for r in rows])


def bin_column(value: Column, edges: Sequence[float]) -> Column:
    """Number of interior edges strictly below ``value`` (right-closed bins).

    The minimum falls in bin 0 and a value equal to an edge in the lower bin.
    """
    interior = list(edges)[1:-1]
    parts = [F.when(value > F.lit(float(e)), F.lit(1)).otherwise(F.lit(0)) for e in interior]
    total = parts[0] if parts else F.lit(0)
    for p in parts[1:]:
        total = total + p
    return total.cast("int")


def validation_total(n: int, val_size: float) -> int:
    """``ceil(val_size * n)`` computed exactly from the decimal value of ``val_size``."""
    share = Fraction(str(val_size))
    if not 0 < share < 1:
        raise ValueError(f"validation share must lie strictly between 0 and 1, got {val_size!r}")
    return math.ceil(share * n)


def stratum_quotas(counts: dict, val_size: float, of_total: bool = False) -> dict:
    """Validation rows per stratum: floor of each stratum's exact share
    ``val_size * n_b`` (with ``of_total``: of ``ceil(val_size * n) * n_b / n``), then one more for the strata with the largest
    fractional parts (ties to the lower stratum) until ``ceil(val_size * n)``."""
    share = Fraction(str(val_size))
    n = sum(counts.values())
    total = validation_total(n, val_size)
    exact = {s: Fraction(total * c, n) if of_total else share * c for s, c in counts.items()}
    quotas = {s: math.floor(v) for s, v in exact.items()}
    rest = total - sum(quotas.values())
    order = sorted(counts, key=lambda s: (-(exact[s] - quotas[s]), s))
    for s in order[:rest]:
        quotas[s] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    strata_col: str | None,
    id_cols: Sequence[str],
    val_size: float = 0.3,
    seed: int = 42,
    split_col: str = "split",
    of_total: bool = False,
) -> DataFrame:
    """Add ``split`` ('train' / 'val') with exact per-stratum validation quotas.

    ``strata_col=None`` gives the unstratified split.  Rows are ranked within
    their stratum by ``md5('seed:id...')`` then by the ids; the first
    ``quota`` rows of each stratum are 'val'.
    """
    group = strata_col or "_stratum"
    work = df if strata_col else df.withColumn(group, F.lit(0))
    counts_rows = work.groupBy(group).count().collect()
    quotas = stratum_quotas({r[group]: int(r["count"]) for r in counts_rows}, val_size, of_total)
    ordered = work.withColumn("_order", hash_order(seed, *[F.col(c) for c in id_cols]))
    ranked = exact_positions(ordered, [group], "_order", list(id_cols), position_col="_pos")
    if strata_col:
        fields = [T.StructField("_of", work.schema[group].dataType), T.StructField("_quota", T.LongType())]
        allowed = df.sparkSession.createDataFrame(list(quotas.items()), T.StructType(fields))
        ranked = ranked.join(allowed, ranked[group] == allowed["_of"], "left")
    else:
        ranked = ranked.withColumn("_quota", F.lit(quotas.get(0, 0)))
    out = ranked.withColumn(
        split_col, F.when(F.col("_pos") < F.col("_quota"), F.lit("val")).otherwise(F.lit("train"))
    ).drop("_order", "_pos", "_of", "_quota")
    return out if strata_col else out.drop(group)


def uniform_draw(seed: int, *parts: Column) -> Column:
    """A seeded pseudo-random number in [0, 1) per row, from an MD5 digest."""
    digest = hash_order(seed, *parts)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))


def bernoulli_split(df: DataFrame, id_cols: Sequence[str], val_size: float = 0.3, seed: int = 42,
                    split_col: str = "split") -> DataFrame:
    """Independent seeded draw per row: 'val' with probability ``val_size``.

    No counts or ranks are needed, so it is a single map over the rows; sizes
    are only approximately proportional (binomial).
    """
    draw = uniform_draw(seed, *[F.col(c) for c in id_cols])
    return df.withColumn(split_col, F.when(draw < F.lit(float(val_size)), F.lit("val")).otherwise(F.lit("train")))


def epoch_batches(
    df: DataFrame,
    id_cols: Sequence[str],
    epochs: Sequence[int],
    *,
    batch_size: int = 64,
    shards: int = 1,
    seed: int = 42,
    split_col: str = "split",
    shuffled_split: str = "train",
) -> DataFrame:
    """Rows per epoch with ``shard``, ``batch`` and ``batch_position``.

    Rows of ``shuffled_split`` are reordered every epoch (MD5 of seed, epoch
    and ids); other rows keep one fixed order.  Within (split, epoch, shard)
    rows are cut into batches of ``batch_size``; the last may be short.
    """
    if batch_size < 1:
        raise ValueError("batch size must be positive")
    ids = [F.col(c) for c in id_cols]
    per_epoch = df.withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    order = F.when(F.col(split_col) == F.lit(shuffled_split), hash_order(seed, F.col("epoch"), *ids)).otherwise(
        hash_order(seed, *ids)
    )
    shard = F.pmod(F.xxhash64(F.lit(seed), *ids), F.lit(shards)).cast("int") if shards > 1 else F.lit(0)
    work = per_epoch.withColumn("_order", order).withColumn("shard", shard)
    ranked = exact_positions(work, [split_col, "epoch", "shard"], "_order", list(id_cols), position_col="_pos")
    return ranked.withColumn("batch", (F.col("_pos") / F.lit(batch_size)).cast("int")).withColumn(
        "batch_position", F.pmod(F.col("_pos"), F.lit(batch_size)).cast("int")
    ).drop("_order", "_pos")
