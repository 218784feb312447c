"""Join operators: size-checked broadcast and the skew-aware interval join.

The interval join pairs each event with the anchor row of its key (an
admission or an ICU stay) when the event time lies in a window around the
anchor time.  Two physical strategies, chosen from measured sizes:

* the anchor side has at most ``broadcast_max_rows`` rows: it is broadcast and
  the event table streams through a hash join without any shuffle;
* otherwise both sides are shuffled on the key.  Keys that own more rows than
  an average shuffle partition ("hot" keys, e.g. one very long ICU stay with a
  third of all charted rows) are salted: their events are spread over
  ``hot_key_buckets`` sub-keys by a hash of the event's own columns (stable
  under task retries) and only their anchor rows are replicated to every
  sub-key.  Cold keys keep a single sub-key, so nothing else is duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Anchor tables at or below this many rows are broadcast to every task.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000

# Row counts proven by the innermost ``size_checked`` block: (frame, count, cap).
_PROVEN: ContextVar[list[tuple[DataFrame, int, int]]] = ContextVar("proven_sizes", default=[])


def _counts_up_to(frames: Sequence[DataFrame], cap: int) -> list[int]:
    """Rows of each frame, counting at most ``cap + 1`` of them, in one query."""
    tagged = [df.limit(cap + 1).select(F.lit(i).alias("_frame")) for i, df in enumerate(frames)]
    union = reduce(DataFrame.unionAll, tagged)
    got = {r["_frame"]: r["_n"] for r in union.groupBy("_frame").agg(F.count(F.lit(1)).alias("_n")).collect()}
    return [int(got.get(i, 0)) for i in range(len(frames))]


@contextmanager
def size_checked(frames: Sequence[DataFrame], max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> Iterator[None]:
    """Prove the sizes of several frames with one Spark query.

    Inside the block, :func:`sized_broadcast` reuses those counts for frames
    with the same plan instead of counting again; any other frame is counted
    as usual, so the block changes how many jobs run, never which side is
    broadcast.
    """
    frames = list(frames)
    counts = _counts_up_to(frames, max_rows) if frames else []
    token = _PROVEN.set([*_PROVEN.get(), *[(df, n, max_rows) for df, n in zip(frames, counts)]])
    try:
        yield
    finally:
        _PROVEN.reset(token)


def _proven_count(df: DataFrame, max_rows: int) -> int | None:
    for frame, n, cap in _PROVEN.get():
        if df.sameSemantics(frame):
            if n <= cap or max_rows <= cap:
                return n  # exact, or already known to exceed max_rows
    return None


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``broadcast(df)`` when ``df`` provably has at most ``max_rows`` rows, else None.

    The bound is proven by counting only ``max_rows + 1`` rows, so a large
    table is never fully counted just to learn that it is large.
    """
    if max_rows <= 0:
        return None
    n = _proven_count(df, max_rows)
    if n is None:
        n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    return None


def seconds_interval(seconds: int) -> Column:
    """A day-time interval literal of ``seconds`` (may be negative)."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds).cast("decimal(18,6)"))


def hot_keys(events: DataFrame, key: str, partitions: int, *, sample_fraction: float = 0.01,
             min_sample_rows: int = 10_000, seed: int = 17) -> DataFrame:
    """Keys owning more than about half an average shuffle partition's rows.

    Key frequencies are estimated from a seeded sample of the key column
    (``sample_fraction`` of the rows); when the sample is too small to judge,
    all rows are counted instead.  The sample only decides which keys are
    salted, never which rows are joined, so an estimate that misses a key
    costs balance, not correctness.  At most ``2 * partitions`` keys qualify,
    so the result is small by construction.
    """
    keys = events.select(key).where(F.col(key).isNotNull())
    sample = keys.sample(False, sample_fraction, seed) if sample_fraction < 1.0 else keys
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total < min_sample_rows and sample_fraction < 1.0:
        counts.unpersist()
        counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
        total = counts.agg(F.sum("_n")).first()[0] or 0
    threshold = max(1.0, total / max(1, partitions) / 2.0)
    hot = counts.where(F.col("_n") > F.lit(threshold)).select(key)
    rows = hot.limit(2 * max(1, partitions)).collect()
    counts.unpersist()
    return events.sparkSession.createDataFrame(rows, hot.schema)


def interval_join(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_time: str,
    anchor_time: str,
    start_seconds: int,
    end_seconds: int,
    *,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    hot_key_buckets: int | None = None,
) -> DataFrame:
    """Inner join of events to anchors on ``key`` within a closed time window.

    A pair qualifies when ``anchor_time + start <= event_time <= anchor_time + end``
    (both ends inclusive).  NULL keys never match.  The output keeps every event
    column plus every anchor column except the key.  Events that repeat appear
    repeatedly; an anchor key listed twice pairs twice.
    """
    anchor_cols = [c for c in anchors.columns if c != key]
    clash = set(anchor_cols) & set(events.columns)
    if clash:
        raise ValueError(f"anchor columns {sorted(clash)} also exist on the event side")
    a = anchors.where(F.col(key).isNotNull())
    e = events.where(F.col(key).isNotNull())

    def window_condition(ev: DataFrame, an: DataFrame) -> Column:
        return (ev[event_time] >= an[anchor_time] + seconds_interval(start_seconds)) & (
            ev[event_time] <= an[anchor_time] + seconds_interval(end_seconds)
        )

    small = sized_broadcast(a, broadcast_max_rows)
    if small is not None:
        joined = e.join(small, (e[key] == small[key]) & window_condition(e, small), "inner")
        return joined.select(*[e[c] for c in events.columns], *[small[c] for c in anchor_cols])

    return split_join(e, a, key, hot_keys(e, key, shuffle_partitions(events)), buckets=hot_key_buckets,
                      condition=window_condition)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_join(events: DataFrame, anchors: DataFrame, key: str, hot: DataFrame | None, *, how: str = "inner",
               buckets: int | None = None, condition: Callable[[DataFrame, DataFrame], Column] | None = None) -> DataFrame:
    """Shuffle join on ``key`` whose largest keys are each joined by many tasks.

    Events whose key is in ``hot`` (see :func:`hot_keys`) or NULL are dealt to
    ``buckets`` sub-keys by a hash of their own columns, and the anchors of hot keys
    are repeated for every sub-key.  ``how`` is ``inner`` or ``left``; ``events`` may be
    a stream.  Keeps every event column and every anchor column except the key.
    """
    # Several sub-keys for each task even out how their hashes fall.
    buckets = buckets or 4 * shuffle_partitions(events)
    known = hot if hot is not None else events.sparkSession.createDataFrame([], anchors.select(key).schema)
    known = F.broadcast(known.withColumn("_hot", F.lit(True)))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]), F.lit(buckets))
    e = events.join(known, key, "left").withColumn(
        "_salt", F.when(F.col("_hot") | F.col(key).isNull(), spread).otherwise(F.lit(0))).drop("_hot")
    every = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    a = anchors.join(known, key, "left").withColumn("_salt", F.explode(every)).drop("_hot")
    matches = (e[key] == a[key]) & (e["_salt"] == a["_salt"])
    joined = e.join(a, matches & condition(e, a) if condition else matches, how)
    return joined.select(*[e[c] for c in events.columns], *[a[c] for c in anchors.columns if c != key])
