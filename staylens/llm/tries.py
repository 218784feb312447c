"""The trie of all conversations: how much of them begins alike.

A conversation's path is the row of digests of its turns, so conversations that begin
alike lie side by side in path order.  Paths are dealt to ranges of that order.  Nodes
that reach over the edge between two ranges all lie on the path that both sides share
there; together these shared paths are a small skeleton of the trie, which every task
gets.  A task finishes all other nodes of its range alone.  What it knows about skeleton
nodes is summed up afterwards.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import cut_lineage, ship_package

# Characters of a turn's digest: 128 bits.
TURN = 22
RANGE_TURNS = 250_000
MAX_BROADCAST_NODES = 100_000
FIELDS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
NODES = f"path string, depth long, tokens long, parent_path string, parent_conv_id long, {FIELDS}"


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path, tokens) of every conversation: its turns' digests strung together, and their lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.base64(F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))), 1, TURN)
    told = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("tokens")).alias("turn"))
    all_rows = told.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    whole = all_rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select(F.col("conv_id").cast("long").alias("conv_id"), F.array_join("turns.digest", "").alias("path"),
                        F.col("turns.tokens").alias("tokens"))


def _shared(a: str, b: str) -> int:
    """Number of turns that two paths begin with alike."""
    most = min(len(a), len(b)) // TURN
    if a[:most * TURN] == b[:most * TURN]:
        return most
    low, high = 0, most
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle * TURN] == b[:middle * TURN] else (low, middle)
    return low


def _skeleton(ranges: DataFrame) -> list[str]:
    """The paths that the last conversation of a range shares with the first one of the next, sorted."""
    edges = ranges.groupBy(F.spark_partition_id().alias("range")).agg(F.min("path").alias("low"), F.max("path").alias("high"))
    pairs = edges.select("high", F.lead("low").over(Window.orderBy("low")).alias("next")).where(F.col("next").isNotNull())

    @F.pandas_udf("string")
    def common(high: pd.Series, following: pd.Series) -> pd.Series:
        return pd.Series([a[:_shared(a, b) * TURN] for a, b in zip(high, following)])

    return sorted({"", *(r[0] for r in pairs.select(common("high", "next")).distinct().collect())})


class _Range:
    """The nodes of one range of paths, in path order."""

    def __init__(self, skeleton: list[str]):
        self.skeleton = skeleton
        self.nodes: list[list] = []  # parent, depth, tokens, conv_id, n_convs, children, leaves, saved, ends, path if shared
        self.open: list[int] = []
        self.path: str | None = None
        self.digest = None

    def in_skeleton(self, path: str) -> bool:
        at = bisect_left(self.skeleton, path)
        return at < len(self.skeleton) and self.skeleton[at].startswith(path)

    def add(self, path: str, tokens: list[int], convs: list[int]) -> None:
        """Conversations with the same ``path``; their ids follow those of earlier calls."""
        if path != self.path:
            self.close_ends()
            del self.open[_shared(self.path, path) + 1 if self.path is not None else 0:]
            for depth in range(len(self.open), len(path) // TURN + 1):
                start = path[:depth * TURN]
                shared = (not self.open or self.nodes[self.open[-1]][9] is not None) and self.in_skeleton(start)
                self.nodes.append([self.open[-1] if self.open else -1, depth, tokens[depth - 1] if depth else 0,
                                   convs[0], 0, 0, 0, 0, None, start if shared else None])
                self.open.append(len(self.nodes) - 1)
            self.path = path
        listed = ",".join(map(str, convs)).encode()
        if self.digest is None:
            self.digest = sha256(listed)
        else:
            self.digest.update(b"," + listed)
        node = self.nodes[self.open[-1]]
        node[3], node[4] = min(node[3], convs[0]), node[4] + len(convs)

    def close_ends(self) -> None:
        if self.digest is not None:
            self.nodes[self.open[-1]][8] = self.digest.hexdigest()
            self.digest = None

    def finish(self) -> list[tuple]:
        self.close_ends()
        for node in reversed(self.nodes):
            parent, _, tokens, conv, count, children, _, _, _, shared = node
            if shared is None:
                node[6] += not children
                node[7] += (count - 1) * tokens
            if parent >= 0:
                above = self.nodes[parent]
                above[3], above[4] = min(above[3], conv), above[4] + count
                above[5] += shared is None
                above[6], above[7] = above[6] + node[6], above[7] + node[7]
        out = []
        for parent, depth, tokens, conv, count, children, leaves, saved, ends, shared in self.nodes:
            above = self.nodes[parent] if parent >= 0 else None
            known = above is not None and shared is None and above[9] is None
            out.append((shared, depth, tokens, above[9] if above and shared is None else None, above[3] if known else None,
                        conv, count, children, leaves, saved, ends))
        return out


def _reduced(parts: DataFrame) -> DataFrame:
    """Skeleton nodes from what each range knows about them, with their paths."""
    nodes = parts.groupBy("path", "depth").agg(
        F.max("tokens").alias("tokens"), F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    nodes = cut_lineage(nodes)
    above = F.substring("path", F.lit(1), (F.col("depth").cast("int") - 1) * TURN)
    branches = nodes.where("depth > 0").groupBy(above.alias("path")).agg(F.count(F.lit(1)).alias("branches"))
    nodes = nodes.join(branches, "path", "left").withColumn("n_children", F.col("n_children") + F.coalesce("branches", F.lit(0)))
    places = F.explode(F.sequence(F.lit(0), F.col("depth").cast("int"))).alias("place")
    own = nodes.select("path", places, (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved"))
    below = own.groupBy(F.substring("path", F.lit(1), F.col("place") * TURN).alias("path")).agg(
        F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    nodes = nodes.join(below, "path").withColumns({
        "n_leaves": F.col("n_leaves") + F.col("leaf"), "saved_tokens": F.col("saved_tokens") + F.col("saved")})
    parents = nodes.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.withColumn("parent_path", F.when(F.col("depth") > 0, above)).join(parents, "parent_path", "left")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` may list conv_ids, so
    that those without turns count too.  Returns conv_id (the smallest one that begins so),
    depth (turns), parent_conv_id (of the beginning one turn shorter; NULL for the empty one),
    n_convs, n_children, n_leaves (ends of branches at or below the node), saved_tokens
    (characters that need not be stored or computed again, at or below the node) and
    ends_sha256, a digest of the ids of conversations that end here.

    Turns are ordered by turn, NULL first, equal ones by role and then by digest.  NULL roles
    and texts are empty; repeated rows are turns of their own.  Rows without a conv_id are left
    out.  Without conversations there are no rows.  Other columns are ignored.
    """
    spark = turns.sparkSession
    ship_package(spark)
    paths = cut_lineage(conversation_paths(turns, turns if conversations is None else conversations))
    size = paths.agg(F.sum(F.size("tokens") + 1)).first()[0] or 0
    ranges = max(size // RANGE_TURNS + 1, spark.sparkContext.defaultParallelism)
    # Equal conversations become one row for each range of ids, so that copies don't gather in one task.
    grouped = paths.repartitionByRange(ranges, "conv_id").withColumn("ids", F.spark_partition_id()).groupBy("path", "ids").agg(
        F.first("tokens").alias("tokens"), F.sort_array(F.collect_list("conv_id")).alias("convs"))
    ordered = cut_lineage(grouped.repartitionByRange(ranges, "path").sortWithinPartitions("path", F.col("convs")[0]))
    skeleton = _skeleton(ordered)
    shared = spark.sparkContext.broadcast(skeleton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _Range(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                part.add(row["path"], row["tokens"], row["convs"])
        kinds = {"string": pa.string(), "long": pa.int64()}
        fields = [f.split() for f in NODES.split(", ")]
        rows = part.finish()
        for at in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows[at:at + 10_000]), fields)],
                                             [name for name, _ in fields])

    nodes = cut_lineage(ordered.select("path", "tokens", "convs").mapInArrow(run, NODES))
    top = _reduced(nodes.where("path IS NOT NULL"))
    parents = top.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("top_conv_id"))
    if sum(len(path) // TURN + 1 for path in skeleton) <= MAX_BROADCAST_NODES:
        parents = F.broadcast(parents)
    rest = nodes.where("path IS NULL").join(parents, "parent_path", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")]
    return rest.select(*columns).unionByName(top.select(*columns))
