"""Near-duplicate documents by SimHash fingerprints with deletion-variant signatures.

A 64-bit fingerprint sums up a document's word shingles.  To find fingerprints
that differ in at most four bits, they are cut into six blocks.  Each fingerprint has
fifteen variants, every one with another four blocks deleted.  Near fingerprints agree in
the variant that lacks the blocks in which they differ, so they meet when all variants
are sorted, and are verified by their distance.

Fingerprints that share a variant are compared in one task, which returns only the
links that hold them together.  Where more than ``PAIRED_UP_TO`` share a variant,
they are linked through midpoints instead: two fingerprints differ in at
most four bits exactly if some value lies within two bits of both.  That costs a
fixed number of rows per fingerprint and finds the same links.

The joins are hinted to shuffle, as relations with a row per fingerprint would fill the
driver's memory if they were broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import cut_lineage, ship_package
from .common import ROW
from .components import components

MAX_BITS = 4
# Lowest bit and width of each block; two of them are left in a variant.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
# Variants shared by more fingerprints than this are linked through midpoints.
PAIRED_UP_TO = 1000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text: bit set where over half of its shingles' hashes have it.

    Words are lower-cased in A-Z.  A text with fewer words than a shingle has one
    shingle; a text without words has fingerprint 0.
    """
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in spans), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        part = hashes[at:at + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a signed 64-bit integer."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _variants(marks: DataFrame) -> DataFrame:
    """One row per fingerprint and variant: (mark, variant), the variant with its number above its bits."""
    def block(low: int, width: int) -> Column:
        return F.shiftrightunsigned("mark", low).bitwiseAND(F.lit((1 << width) - 1)).cast("int")

    left = [F.lit(number << 22).bitwiseOR(F.shiftleft(block(*a), 11)).bitwiseOR(block(*b))
            for number, (a, b) in enumerate(combinations(BLOCKS, 2))]
    return marks.select("mark", F.explode(F.array(*left)).alias("variant"))


def _midpoints(marks: DataFrame) -> DataFrame:
    """Every value within two bits of each fingerprint: (mark, middle)."""
    flips = F.expr("""concat(array(0L), flatten(transform(sequence(0, 63), i -> transform(sequence(i, 63),
        j -> if(i = j, shiftleft(1L, i), shiftleft(1L, i) ^ shiftleft(1L, j))))))""")
    return marks.select("mark", F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("mark")))).alias("middle"))


def _spanning_links(marks: np.ndarray) -> Iterator[tuple[int, int]]:
    """A spanning forest of the near pairs among ``marks``."""
    left = marks
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            mark = reached.pop()
            near = np.bitwise_count(left ^ mark) <= MAX_BITS
            for other in left[near]:
                yield int(mark), int(other)
            reached += list(left[near])
            left = left[~near]


def _link_groups(variants: np.ndarray, marks: np.ndarray, paired_up_to: int) -> pa.RecordBatch:
    """Links (u, v) within each group of one variant; members of crowded groups come without ``v``."""
    starts = np.flatnonzero(np.append(True, variants[1:] != variants[:-1])) if len(variants) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(variants)))
    crowded = marks[np.repeat(sizes > max(paired_up_to, 2), sizes)]
    # Most shared variants are chance meetings of two.
    two = starts[sizes == 2]
    two = two[np.bitwise_count(marks[two] ^ marks[two + 1]) <= MAX_BITS] if len(two) else two
    some = (sizes > 2) & (sizes <= paired_up_to)
    pairs = [p for a, n in zip(starts[some].tolist(), sizes[some].tolist()) for p in _spanning_links(marks[a:a + n])]
    found = np.array(pairs, np.uint64).reshape(-1, 2)
    u = np.concatenate([marks[two], found[:, 0], crowded]).view(np.int64)
    v = np.concatenate([marks[two + 1], found[:, 1], crowded]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v, mask=np.arange(len(v)) >= len(v) - len(crowded))], ["u", "v"])


def _link_sorted(batches: Iterator[pa.RecordBatch], paired_up_to: int) -> Iterator[pa.RecordBatch]:
    """Links of fingerprints sorted by variant, a batch at a time."""
    variants, marks = np.zeros(0, np.int32), np.zeros(0, np.uint64)
    for batch in batches:
        variants = np.append(variants, batch.column(0).to_numpy())
        marks = np.append(marks, batch.column(1).to_numpy().view(np.uint64))
        if not len(variants):
            continue
        # The last group may go on in the next batch.  Of a crowded one, enough stay to tell that it is.
        last = int(np.searchsorted(variants, variants[-1]))
        done = max(last, len(variants) - max(paired_up_to, 2) - 1)
        yield _link_groups(variants[:last], marks[:last], paired_up_to)
        if done > last:
            yield pa.RecordBatch.from_arrays([pa.array(marks[last:done].view(np.int64)), pa.nulls(done - last, pa.int64())], ["u", "v"])
        variants, marks = variants[done:], marks[done:]
    yield _link_groups(variants, marks, paired_up_to)


def links(marks: DataFrame, paired_up_to: int = PAIRED_UP_TO) -> DataFrame:
    """Edges (u, v) between values of ``mark`` that lie at most four bits apart.

    Any two such fingerprints are joined by a path of edges, though not every pair
    is an edge itself.
    """
    tasks = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = _variants(marks.repartition(tasks, "mark")).select("variant", "mark")
    dealt = variants.repartition(tasks, "variant").sortWithinPartitions("variant")
    found = cut_lineage(dealt.mapInArrow(lambda batches: _link_sorted(batches, paired_up_to), "u long, v long").distinct())
    edges, crowded = found.where(F.col("v").isNotNull()), found.where(F.col("v").isNull())
    if not crowded.isEmpty():
        around = _midpoints(crowded.select(F.col("u").alias("mark")))
        centres = around.groupBy("middle").agg(F.min("mark").alias("v")).hint("merge")
        edges = edges.unionByName(around.join(centres, "middle").where(F.col("mark") != F.col("v"))
                                  .select(F.col("mark").alias("u"), "v")).distinct()
    return edges


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                paired_up_to: int = PAIRED_UP_TO) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Texts without words share fingerprint 0.  Rows without an id are
    linked like others, and their component is NULL only if no member has an id.
    """
    rows = cut_lineage(fingerprints(docs, doc_id, text, shingle_words))
    # Stored, so that Spark deals the few distinct fingerprints out anew before each becomes many entries.
    least = cut_lineage(rows.groupBy(F.col("fingerprint").alias("mark")).agg(F.min("id").alias("least")))
    found = components(links(least.select("mark"), paired_up_to))
    members = least.join(found.hint("merge"), least["mark"] == found["node"], "left").select(
        "mark", "least", F.coalesce("component", "mark").alias("group"))
    members = cut_lineage(members)
    ids = members.groupBy("group").agg(F.min("least").alias("component_id")).hint("merge")
    named = members.join(ids, "group").select("mark", "component_id")
    return rows.join(named.hint("merge"), rows["fingerprint"] == named["mark"]).select(
        F.col("id").alias(doc_id), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = 4) -> DataFrame:
    """One row of every near-duplicate group, with its columns unchanged.

    Rows are told apart by a hash of id and text, which stays the same however a
    table is split when it is read again.  Of rows that repeat both, one stays.
    """
    rows = docs.withColumn(ROW, F.xxhash64(doc_id, text))
    groups = near_groups(rows.select(ROW, text), ROW, text, shingle_words)
    first = cut_lineage(groups.where(F.col(ROW) == F.col("component_id")).groupBy(ROW).agg(
        (F.count(F.lit(1)) > 1).alias("repeated")))
    kept = rows.join(first.where(~F.col("repeated")).hint("merge"), ROW, "left_semi")
    repeated = first.where("repeated")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated.hint("merge"), ROW, "left_semi").dropDuplicates([doc_id, text]))
    return kept.select(*[f"`{c}`" for c in docs.columns])
