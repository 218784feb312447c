"""Byte-pair encoding and decoding with a ready-made word vocabulary.

Every word starts as a doubly linked list of symbols.  A priority queue hands out
the adjacent pair with the best merge rank; entries whose symbols have changed since
are skipped.  Decoding strings the vocabulary's entries together.

The vocabulary is a JSON file with a ``BPE`` model, NFC and lower-case
normalisation, a split pattern and byte-level symbols.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from sys import byteorder

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import ship_package

# Words whose encoding a task remembers.
REMEMBERED = 200_000
MAX_REMEMBERED_CHARS = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Codec:
    """Encodes and decodes texts with one vocabulary file's content."""

    def __init__(self, content: str):
        import regex

        spec = json.loads(content)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in self.ids.items()} | {i: s for s, i in self.special.items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(split["pattern"]["Regex"]).findall
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if self.special else None
        self.symbols = byte_symbols()
        self.remembered = lru_cache(maxsize=REMEMBERED)(self._packed)

    def encode_word(self, word: str) -> list[int]:
        symbols = [self.symbols[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.suffix
        size, ranks = len(symbols), self.ranks
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = [(ranks[pair], at, *pair) for at, pair in enumerate(pairwise(symbols)) if pair in ranks]
        heapq.heapify(queue)

        def offer(at: int) -> None:
            follower = after[at] if at >= 0 else size
            if follower < size:
                pair = symbols[at], symbols[follower]
                if pair in ranks:
                    heapq.heappush(queue, (ranks[pair], at, *pair))

        while queue:
            _, at, left, right = heapq.heappop(queue)
            follower = after[at]
            if symbols[at] != left or follower >= size or symbols[follower] != right:
                continue
            symbols[at], symbols[follower] = left + right, ""
            after[at] = after[follower]
            if after[at] < size:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [self.ids[s] for s in symbols if s in self.ids]

    def encode(self, text: str) -> array:
        if self.cut_special and any(s in text for s in self.special):
            ids = array("I")
            for part in self.cut_special(text):
                ids += array("I", [self.special[part]]) if part in self.special else self._encode_plain(part)
            return ids
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> array:
        # White space only separates words, so it stays as it is.  A capital sigma
        # becomes the same letter wherever it stands in its word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        short, long = self.remembered, self._packed
        return array("I", b"".join([
            short(word) if len(word) <= MAX_REMEMBERED_CHARS else long(word) for word in self.find_words(text)]))

    def _packed(self, word: str) -> bytes:
        return array("I", self.encode_word(word)).tobytes()

    def decode(self, ids: Iterable[int]) -> str:
        """The entries of ``ids`` joined by one space, word ends included."""
        return " ".join([self.strings[i] for i in ids if i in self.strings])


@lru_cache(maxsize=1)
def shared_codec(content: str) -> Codec:
    """The codec of a Python worker, kept from task to task with the words it remembers."""
    return Codec(content)


def encode_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) of every row.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers, the form in
    which training reads them; ``decoded`` is their text.  NULL texts are empty, and
    empty texts have no tokens.  ``vocabulary`` is the path of the JSON file on the
    machine that starts the job.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                packed, decoded = [], []
                for value in part.column(1):
                    numbers = codec.encode(value.as_py() or "")
                    decoded.append(codec.decode(numbers))
                    if byteorder == "big":
                        numbers.byteswap()
                    packed.append(numbers.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(packed, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, decoded string")
