"""Exchange of content hashes between blocks of documents.

Finding passages that repeat across a corpus means asking, for very many windows,
whether the same content stands anywhere else.  Documents are grouped into blocks of
a few megabytes.  Each block sends the distinct hashes of its windows to buckets that
each own a range of hashes, and every bucket answers with one mark per hash.  Texts
are shuffled once, positions never, and a window that occurs in a third of all
documents is sent once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import sized_broadcast
from ..runtime import ship_package

BLOCK_BYTES = 3_000_000
BUCKET_BYTES = 24_000_000
MAX_BROADCAST_ROWS = 100_000
MESSAGE = "step int, bucket int, block long, keys binary, more binary"
REPLY = "step int, bucket int, block long, marks binary"

# Odd multipliers of two independent hashes; where a match decides, both must agree.
BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Rolling:
    """Hashes of any slices of a sequence of 64-bit values, in constant time each."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        up, self.down = _powers(1 << max(10, len(values).bit_length()), base)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], dtype=np.uint64, out=self.sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every slice of ``width`` values, by its start."""
        count = max(0, len(self.sums) - width)
        return mixed((self.sums[width:] - self.sums[:count]) * self.down[:count]) if count else self.sums[:0]


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def block_bytes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a block as one array of bytes, and where each text starts (and the last ends)."""
    whole = pa.concat_arrays([c.cast(pa.large_binary()) for c in texts.chunks]) if texts.num_chunks else pa.array([], pa.large_binary())
    lengths = np.fromiter((0 if n is None else n for n in pa.compute.binary_length(whole).to_pylist()), np.int64, len(whole))
    offsets = np.zeros(len(whole) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return np.frombuffer(b"".join(v.as_py() or b"" for v in whole), np.uint8), offsets


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``width`` from one of the distinct ``starts``."""
    change = np.zeros(size + 1, np.int32)
    change[starts] += 1
    change[np.minimum(starts + width, size)] -= 1
    return np.cumsum(change[:-1]) > 0


def packets(step: int, block: int, keys: np.ndarray, buckets: int, second: np.ndarray | None = None) -> Iterator[tuple]:
    """Sorted distinct ``keys`` (with their ``second`` hashes) cut into one message for each bucket whose range holds some."""
    width = np.uint64(((1 << 64) - 1) // buckets + (buckets > 1))
    numbers, starts = np.unique(np.minimum(keys // width, np.uint64(buckets - 1)), return_index=True)
    ends = [*starts[1:].tolist(), len(keys)]
    for bucket, low, high in zip(numbers.tolist(), starts.tolist(), ends):
        yield step, bucket, block, keys[low:high].tobytes(), None if second is None else second[low:high].tobytes()


def table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.strip().split(" ") for f in schema.split(",")]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns)})


def multikey_order(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The order of pairs: sorted by their first value, and only ties by the second."""
    order = np.argsort(first)
    ranked = first[order]
    same = ranked[1:] == ranked[:-1]
    tied = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False)) if len(order) else order
    if len(tied):
        group = np.cumsum(np.insert(~same, 0, True))[tied]
        order[tied] = order[tied][np.lexsort((second[order[tied]], group))]
    return order


def seen_elsewhere(messages: pa.Table) -> pa.Table:
    """For every message of a bucket, one bit per key: whether another block sent it too."""
    lists = [np.frombuffer(k.as_py(), np.uint64) for k in messages["keys"]]
    first = np.concatenate(lists)
    seconds = [np.frombuffer(m.as_py(), np.uint64) for m in messages["more"] if m.is_valid]
    second = np.concatenate(seconds) if seconds else first
    order = multikey_order(first, second)
    a, b = first[order], second[order]
    same = np.flatnonzero((a[1:] == a[:-1]) & (b[1:] == b[:-1]))
    found = np.zeros(len(first), bool)
    found[order[same]] = found[order[same + 1]] = True
    marks = [np.packbits(part).tobytes() for part in np.split(found, np.cumsum([len(k) for k in lists])[:-1])]
    return pa.table({"step": messages["step"], "bucket": messages["bucket"], "block": messages["block"],
                     "marks": pa.array(marks, pa.binary())})


def marked(keys: np.ndarray, replies: pa.Table, step: int, buckets: int) -> np.ndarray:
    """The answers to the ``keys`` that this block sent in ``step``, in their order."""
    answers = {r["bucket"]: r["marks"] for r in replies.to_pylist() if r["step"] == step}
    parts = [np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=len(sent) // 8).astype(bool)
             for _, bucket, _, sent, _ in packets(step, 0, keys, buckets)]
    return np.concatenate(parts) if parts else np.zeros(0, bool)


class Distinct(NamedTuple):
    """Distinct pairs of hashes in order, and how the input falls on them."""

    first: np.ndarray
    second: np.ndarray
    at: np.ndarray  # where each pair occurs in the input, once
    place: np.ndarray  # each input's index among the pairs
    twice: np.ndarray  # whether the pair occurs more than once


def distinct_pairs(first: np.ndarray, second: np.ndarray) -> Distinct:
    order = multikey_order(first, second)
    a, b = first[order], second[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return Distinct(a[new], b[new], order[new], place, np.bincount(place, minlength=int(new.sum())) > 1)


def in_blocks(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """(block, id, text, copies) with the documents dealt to blocks by hash, and the number of buckets for their size.

    A row repeated so often that its copies would fill a block stands for them
    twice: once for a single copy and once for all others.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    counted = hashed.groupBy("id", "hash").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("size"))
    filling = (F.col("n") > 1) & (F.coalesce("size", F.lit(0)) + F.col("n") > BLOCK_BYTES)
    size, often = counted.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count_if(filling)).first()
    single = rows.withColumn("copies", F.lit(1).cast("long"))
    if often:
        repeated = counted.where(filling).select(F.col("id").alias("of"), F.col("hash").alias("hash_of"))
        small = sized_broadcast(repeated, MAX_BROADCAST_ROWS)
        repeated = repeated if small is None else small
        same = F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("hash_of"))
        merged = hashed.join(repeated, same, "left_semi").groupBy("id", "text").agg(F.count(F.lit(1)).alias("n"))
        halves = F.filter(F.array(F.lit(1).cast("long"), F.col("n") - 1), lambda n: n > 0)
        single = hashed.join(repeated, same, "left_anti").select("id", "text", F.lit(1).cast("long").alias("copies")).unionByName(
            merged.select("id", "text", F.explode(halves).alias("copies")))
    blocks = max(math.ceil(size / BLOCK_BYTES), docs.sparkSession.sparkContext.defaultParallelism)
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block")
    return single.select(block, "id", "text", "copies"), math.ceil((size + 1) / BUCKET_BYTES)


def all_copies(results: DataFrame) -> DataFrame:
    """One row for each copy that a result stands for."""
    return results.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")


def send(blocks: DataFrame, work: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """The messages that ``work`` makes of each block of documents."""
    return blocks.groupBy("block").applyInArrow(lambda block: work(block), MESSAGE)


def ask(sent: DataFrame, answer: Callable[[pa.Table], pa.Table] = seen_elsewhere) -> DataFrame:
    """Every bucket's answers to the messages ``sent``."""
    return sent.groupBy("step", "bucket").applyInArrow(lambda messages: answer(messages), REPLY)


def with_replies(blocks: DataFrame, replies: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` applied to each block of documents and the answers it got."""
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        lambda block, answers: work(block, answers), schema)
