"""Phrases: neighbouring words that belong together, found by exact counts.

Only the longest windows are counted: each word with the words that follow it in its
piece of text, padded with NULL at the piece's end.  Shorter phrases are their first
words, so ``ROLLUP`` sums the windows into the counts of all phrases.

Most windows are rare.  A window is cut back to its first words as soon as its
count over the whole corpus is known to be below ``min_count``; this changes no count
that is asked for, since every part of a frequent phrase is frequent too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import cut_lineage, ship_package
from .common import LOWER, UPPER, whole_text

# Pieces end at . , ; : ! ? and at line breaks; words end at spaces and tabs.
LETTERS = bytes.maketrans(UPPER.encode() + b".,;:!?\x0b\x0c\r\t", LOWER.encode() + b"\n" * 9 + b" ")
BREAK = b"\n "
# Texts of a task are counted together up to this many bytes.
COUNTED_BYTES = 16_000_000
# Rankings are cut in this many groups of each language before the last one.
RANK_GROUPS = 32


def _lead_windows(texts: list[bytes], width: int) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Distinct windows of ``width`` words, as places in an array of words, and their counts.

    Every word in the array ends with a space; the last place stands for no word.
    """
    data = b"\n".join([*texts, b""]).translate(LETTERS).replace(b"\n", b" \n ")
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32).astype(np.int32) + 1
    offsets = pa.py_buffer(np.concatenate([np.zeros(1, np.int32), ends]).tobytes())
    coded = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy()
    none = len(words)
    blank, stop = (pc.index(words, pa.scalar(mark, pa.binary())).as_py() for mark in (b" ", BREAK))
    codes = codes[codes != blank].astype(np.int64)
    codes[codes == stop] = none
    padded = np.concatenate([codes, np.full(width, none)])
    starts = np.flatnonzero(codes != none)
    columns = [padded[starts]]
    for step in range(1, width):
        columns.append(np.where(columns[-1] == none, none, padded[starts + step]))
    # Fold the columns into one number each, so that one sort finds equal windows.
    folded, levels = columns[0], []
    for column in columns[1:]:
        heads, folded = np.unique(folded, return_inverse=True)
        levels.append(heads)
        folded = folded * (none + 1) + column
    windows, counts = np.unique(folded, return_counts=True)
    out = []
    for heads in reversed(levels):
        out.append(windows % (none + 1))
        windows = heads[windows // (none + 1)]
    return words, [windows, *reversed(out)], counts


def _counted(width: int):
    """Task that turns (lang, text) rows into (lang, window, n): windows, a space after each word, with their counts in the task."""
    schema = pa.schema([("lang", pa.string()), ("window", pa.string()), ("n", pa.int64())])

    def rows(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        words, columns, counts = _lead_windows(texts, width)
        spelled = pa.concat_arrays([words, pa.array([b""], pa.binary())])
        for at in range(0, len(counts), 100_000):
            window = pc.binary_join_element_wise(*[spelled.take(pa.array(c[at:at + 100_000])) for c in columns], b"")
            n = pa.array(counts[at:at + 100_000])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), window.cast(pa.string()), n.cast(pa.int64())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size >= COUNTED_BYTES:
                    for item in held.items():
                        yield from rows(*item)
                    held, size = {}, 0
        for item in held.items():
            yield from rows(*item)

    return run


def phrase_counts(docs: DataFrame, max_words: int, min_count: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, words, n) of every phrase of up to ``max_words`` words found ``min_count`` times, and of
    no words at all: the number of words of the language."""
    ship_package(docs.sparkSession)
    pieces = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                         whole_text(text).cast("binary").alias("text"))
    windows = pieces.mapInArrow(_counted(max_words), "lang string, window string, n long")
    # All windows with the same head, their words but the last, meet in one task, already counted in the tasks
    # they come from.  Heads are taken again from the windows there: as a column they would add a quarter to the shuffle.
    head = F.substring_index("window", " ", max(1, max_words - 1))
    dealt = windows.repartition("lang", head).select("lang", head.alias("head"), "window", "n")
    whole = dealt.groupBy("lang", "head", "window").agg(F.sum("n").alias("n"))
    cut = whole.groupBy("lang", "head", F.when(F.col("n") >= min_count, F.col("window")).alias("window")).agg(
        F.sum("n").alias("n"), F.sum(F.sum("n")).over(Window.partitionBy("lang", "head")).alias("of_head"))
    words = F.split(F.rtrim(F.coalesce("window", "head")), " ")
    known = F.when(F.col("of_head") >= min_count, words).otherwise(F.slice(words, 1, max(1, max_words - 2)))
    names = [f"w{i}" for i in range(1, max_words + 1)]
    columns = [F.get("words", F.lit(i)).alias(name) for i, name in enumerate(names)]
    lead = cut.select("lang", known.alias("words"), "n").select("lang", *columns, "n").groupBy("lang", *names).agg(F.sum("n").alias("n"))
    summed = lead.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    # Rolled up to k words, a row counts as a phrase only if it has k words.
    level = max_words - F.length(F.regexp_replace(F.bin("left_out"), "0", ""))
    phrase = F.filter(F.array(*names), lambda word: word.isNotNull())
    summed = summed.select("lang", phrase.alias("words"), "n", level.alias("level"))
    return summed.where((F.col("level") >= 0) & (F.size("words") == F.col("level"))
                        & ((F.col("n") >= min_count) | (F.col("level") == 0))).drop("level")


def _floor_score(a: Column, l: Column, r: Column) -> Column:
    """floor(1,000,000 * a * a / (l * r)), exact beyond 64 bits."""
    a, l, r = (x.cast("decimal(16,0)") for x in (a, l, r))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(31,0)"), l * r)


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, absorbed_percent: int = 50,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose parts occur together more often than apart.

    Returns lang, rank, phrase, a (its count), l and r (the counts of the two parts it was
    judged by), n (words of the language) and score: 1,000,000 * a * a / (l * r), rounded
    down, of the cut that gives the lowest score.  A phrase is left out when a longer one
    holds it and has at least ``absorbed_percent`` of its count.  Equal scores rank by
    count, then by phrase in UTF-8 order.

    NULL texts are empty, a NULL language is ``und``; repeated rows count each time.
    Languages without a phrase have no rows.  Other columns are ignored.
    """
    counts = cut_lineage(phrase_counts(docs, max_words, min_count, text, lang).select(
        "lang", "words", F.concat_ws(" ", "words").alias("phrase"), "n"))
    found = counts.where(F.size("words") >= 2).select("lang", "words", "phrase", F.col("n").alias("a"))
    parts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.concat_ws(" ", F.slice("words", F.lit(1), k)).alias("first"),
        F.concat_ws(" ", F.slice("words", k + 1, F.size("words"))).alias("rest")))
    known = counts.where(F.size("words") >= 1)
    cuts = found.select("lang", "phrase", "a", F.inline(parts))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    judged = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(_floor_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))
    spans = [(start, end) for start, end in combinations(range(max_words + 1), 2) if 2 <= end - start < max_words]
    if spans:
        held = F.filter(F.array(*[
            F.when((F.size("words") >= end) & (F.size("words") > end - start), F.concat_ws(" ", F.slice("words", start + 1, end - start)))
            for start, end in spans]), lambda phrase: phrase.isNotNull())
        absorbed = found.select("lang", F.explode(held).alias("phrase"), F.col("a").alias("longer")).groupBy(
            "lang", "phrase").agg(F.max("longer").alias("longer"))
        judged = judged.join(absorbed, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = judged.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    best = rows.withColumn("group", group).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
