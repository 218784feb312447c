"""Benchmark decontamination: finding test items in documents despite small edits.

An item may differ from its copy in a budget of word edits.  Cut into one piece
more than that budget, at least one piece survives every such edit unchanged.  All
pieces are searched at once; each hit is verified with Myers' bit-parallel edit
distance between the item and the words around the hit.

Words are runs of letters, digits and underscores, compared without case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import ship_package

MAX_EDIT_SHARE = 0.2
# Characters of benchmark text sent to every task at once; larger benchmarks take several passes.
BLOCK_CHARS = 4_000_000
_WORD = re.compile(r"\w+")
RESULT = "doc_id long, item_id long, distance int, n_item_words int, end_word int"


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def best_match(masks: dict[str, int], size: int, words: list[str]) -> tuple[int, int]:
    """(distance, end): fewest word edits that turn the pattern into a part of ``words``.

    ``masks`` holds for each pattern word a bit at each of its places (Myers 1999).
    """
    full, high = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best, end = size, 0
    for at, word in enumerate(words, 1):
        equal = masks.get(word, 0)
        vertical = equal | minus
        equal |= (((equal & plus) + plus) ^ plus) & full
        up = minus | (~(equal | plus) & full)
        down = plus & equal
        score += bool(up & high) - bool(down & high)
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | (~(vertical | up) & full)
        minus = up & vertical
        if score < best:
            best, end = score, at
    return best, end


class Finder:
    """Searches texts for one block of items."""

    def __init__(self, items: list[tuple[int, str]], max_edit_share: float):
        import ahocorasick

        self.items: list[tuple[int, int, int, dict[str, int]]] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            budget = int(max_edit_share * len(words) + 1e-9)
            masks: dict[str, int] = {}
            for at, word in enumerate(words):
                masks[word] = masks.get(word, 0) | 1 << at
            cuts = [len(words) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(f" {' '.join(words[a:b])} ", []).append((len(self.items), a))
            self.items.append((item_id, len(words), budget, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, distance, item words, end word) of the best place of each item within its budget."""
        if not self.items:
            return []
        words = words_of(text)
        line = f" {' '.join(words)} "
        spaces, tried, found = None, set(), {}
        for last, (length, places) in self.automaton.iter(line):
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
            at = int(np.searchsorted(spaces, last - length + 1))
            for item, offset in places:
                item_id, size, budget, masks = self.items[item]
                if (item, at - offset) in tried or found.get(item_id, (budget + 1,))[0] == 0:
                    continue
                tried.add((item, at - offset))
                low = max(0, at - offset - budget)
                distance, end = best_match(masks, size, words[low:at - offset + size + budget])
                if distance <= budget and distance < found.get(item_id, (budget + 1,))[0]:
                    found[item_id] = distance, size, low + end
        return [(item_id, *match) for item_id, match in found.items()]


def _item_blocks(items: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of at most about ``block_chars`` characters."""
    block, size = [], 0
    rows = items.select(F.col(item_id).cast("long"), F.col(text).cast("string")).where(F.col(text).isNotNull())
    for key, value in rows.toLocalIterator():
        block.append((key, value))
        size += len(value)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", max_edit_share: float = MAX_EDIT_SHARE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document row and item it holds within the item's edit budget.

    Returns doc_id, item_id, distance (word edits), n_item_words and end_word (words
    before the end of the best place).  NULL and empty texts hold nothing, and items
    without words are never found.  Ids that repeat in the input repeat here.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    found = None
    for block in _item_blocks(items, item_id, item_text, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = Finder(shared.value, max_edit_share)
            for batch in batches:
                hits = [(key.as_py(), *hit) for key, value in zip(batch.column(0), batch.column(1))
                        for hit in finder.search(value.as_py())]
                columns = list(zip(*hits)) if hits else [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                order = [0, 1, 2, 3, 4]
                yield pa.RecordBatch.from_arrays([pa.array(columns[i], k) for i, k in zip(order, kinds)],
                                                 ["doc_id", "item_id", "distance", "n_item_words", "end_word"])

        part = rows.mapInArrow(run, RESULT)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], RESULT)


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", max_edit_share: float = MAX_EDIT_SHARE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that hold no item, with their columns unchanged.

    Documents are filtered where they lie, once for each block of items.
    """
    ship_package(docs.sparkSession)
    place = docs.columns.index(text)
    kept = docs
    for block in _item_blocks(items, item_id, item_text, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = Finder(shared.value, max_edit_share)
            for batch in batches:
                yield batch.filter(pa.array([not finder.search(t.as_py()) for t in batch.column(place)], pa.bool_()))

        kept = kept.mapInArrow(clean, docs.schema)
    return kept
