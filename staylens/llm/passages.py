"""Removal of word passages that repeat, by difference-cover anchors.

Comparing every window of a document with every other is too much to send around.
Only the windows at cover positions are hashed first: positions whose remainder
modulo a period lies in a difference cover.  For any two places there is a shift
below the period that brings both to cover positions, so two equal passages always
share an aligned anchor.  Around shared anchors the match is extended to whole
windows, and these alone are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .repeats import (BYTE_VALUES, MESSAGE, SECOND_BASE, Distinct, Rolling, all_copies, ask, block_bytes, covered,
                      distinct_pairs, in_blocks, marked, packets, send, table, with_replies)

PERIOD = 21
# Every difference modulo 21 is one between two of these.
COVER = (0, 1, 6, 8, 18)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
RESULT = "id long, n_words long, n_removed long, kept string, copies long"
ANCHORS, WINDOWS = 1, 2


class Words:
    """The words of one block of texts: where they start and end, and whose they are."""

    def __init__(self, texts: pa.ChunkedArray):
        self.data, self.offsets = block_bytes(texts)
        size = len(self.data)
        first = np.zeros(size + 1, bool)
        first[self.offsets] = True
        written = ~_SPACE[self.data]
        before = np.concatenate([[False], written[:-1]]) if size else written
        after = np.concatenate([written[1:], [False]]) if size else written
        self.starts = np.flatnonzero(written & (~before | first[:-1]))
        self.ends = np.flatnonzero(written & (~after | first[1:])) + 1
        # Index of each text's first word, and one past the last word of all.
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.text = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.bounds))
        self.hashes = Rolling(BYTE_VALUES[self.data]).slices(self.starts, self.ends)
        self.rolling = Rolling(self.hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of ``width`` words that lies in one text."""
        hashes = self.rolling.windows(width)
        whole = self.text[:len(hashes)] == self.text[width - 1:][:len(hashes)]
        at = np.flatnonzero(whole)
        return at, hashes[at]


class Search:
    """What a block sends in each step; every step is worked out again from the texts."""

    def __init__(self, width: int, buckets: int):
        if width <= PERIOD:
            raise ValueError(f"windows need more than {PERIOD} words")
        self.width, self.buckets = width, buckets

    def anchors(self, words: Words) -> tuple[np.ndarray, Distinct]:
        at, hashes = words.windows(self.width - PERIOD + 1)
        chosen = np.isin((at - words.bounds[words.text[at]]) % PERIOD, COVER)
        return at[chosen], distinct_pairs(hashes[chosen], hashes[chosen])

    def candidates(self, words: Words, replies: pa.Table) -> tuple[np.ndarray, Distinct]:
        """Windows that hold a shared anchor, with two hashes each."""
        at, found = self.anchors(words)
        shared = at[(found.twice | marked(found.first, replies, ANCHORS, self.buckets))[found.place]]
        near = np.zeros(len(words.starts) + 1, np.int32)
        np.add.at(near, np.maximum(shared - PERIOD + 1, 0), 1)
        np.add.at(near, shared + 1, -1)
        near = np.cumsum(near) > 0
        at, hashes = words.windows(self.width)
        chosen = at[near[at]]
        second = Rolling(words.hashes, SECOND_BASE).slices(chosen, chosen + self.width)
        return chosen, distinct_pairs(hashes[near[at]], second)

    def send_anchors(self, block: pa.Table) -> pa.Table:
        _, found = self.anchors(Words(block["text"]))
        return table(list(packets(ANCHORS, block["block"][0].as_py(), found.first, self.buckets)), MESSAGE)

    def send_windows(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        _, found = self.candidates(Words(block["text"]), replies)
        number = block["block"][0].as_py() if block.num_rows else 0
        return table(list(packets(WINDOWS, number, found.first, self.buckets, found.second)), MESSAGE)

    def cut(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        words = Words(block["text"])
        at, found = self.candidates(words, replies)
        repeated = at[(found.twice | marked(found.first, replies, WINDOWS, self.buckets))[found.place]]
        removed = covered(repeated, self.width, len(words.starts))
        rows, data = [], words.data.tobytes()
        for i, (key, copies) in enumerate(zip(block["id"].to_pylist(), block["copies"].to_pylist())):
            low, high = int(words.bounds[i]), int(words.bounds[i + 1])
            kept = np.flatnonzero(~removed[low:high]) + low
            text = b" ".join([data[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist())])
            rows.append((key, high - low, high - low - len(kept), text.decode("utf-8", "replace"), copies))
        return table(rows, RESULT)


def drop_repeated_passages(docs: DataFrame, width: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept) of every row.

    Removed is each word covered by a window of ``width`` words that also starts
    anywhere else, in the same text or another; windows are judged on the input.
    ``kept`` joins the other words with one space.  NULL texts have no words.
    Repeated rows are each other's copies.  Windows are compared by two 64-bit hashes.
    """
    blocks, buckets = in_blocks(docs, doc_id, text)
    search = Search(width, buckets)
    anchors = ask(send(blocks, search.send_anchors))
    windows = ask(with_replies(blocks, anchors, search.send_windows, MESSAGE))
    return all_copies(with_replies(blocks, anchors.unionByName(windows), search.cut, RESULT))
