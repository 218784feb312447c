"""Encoding and decoding with a ready-made SentencePiece vocabulary of the merge type.

Texts are split into words that can't influence each other.  Short words not met lately are
merged together, one pair of each in every round.

A long word is cut into pieces from left to right.  An Aho-Corasick automaton finds the
longest piece at every place.  A piece is taken if it may stand after the one before,
which is so when merging both anew gives the same two pieces; otherwise the next shorter
one is tried.  Where none fits, the place is marked as failed and the last piece is taken
back.  Neighbours that may all stand together are the one result that merging the whole
word gives, so no other order of merging is needed.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import ship_package

SPACE = "▁"
REMEMBERED = 200_000
MAX_REMEMBERED_CHARS = 64
CHARS_AT_ONCE = 2_000_000
WORDS_AT_ONCE = 100_000
END = ""  # stands among the words for the end of a text


def _one_for_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_for_each_byte", _one_for_each_byte)


class PieceCodec:
    """Encodes and decodes texts with one vocabulary file's content.

    The vocabulary must be of the merge type, spell unknown characters in bytes and leave
    texts unchanged but for white space, which it keeps; others are refused.
    """

    def __init__(self, content: bytes):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2 as stored

        model = stored.ModelProto.FromString(content)
        kind, rules = stored.ModelProto.SentencePiece, model.normalizer_spec
        plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces
        if model.trainer_spec.model_type != stored.TrainerSpec.BPE or not model.trainer_spec.byte_fallback or not plain \
                or rules.remove_extra_whitespaces or any(p.type == kind.USER_DEFINED for p in model.pieces):
            raise ValueError("the vocabulary is not of the supported kind")
        self.ids, self.scores, self.bytes, self.strings = {}, {}, [0] * 256, []
        for i, piece in enumerate(model.pieces):
            shown = piece.piece.replace(SPACE, " ")
            if piece.type == kind.NORMAL:
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
            elif piece.type == kind.BYTE:
                value = int(piece.piece[1:-1], 16)
                self.bytes[value] = i
                shown = bytes([value]).decode("utf-8", "surrogateescape")
            else:
                shown = " ⁇ " if piece.type == kind.UNKNOWN else ""
                if piece.piece == (model.trainer_spec.eos_piece or "</s>"):
                    self.end = i
            self.strings.append(shown)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece) - 1)
        self.automaton.make_automaton()
        # For every piece the next shorter one that it starts with; a single character always counts as one.
        self.shorter = {p: next(p[:n] for n in range(len(p) - 1, 0, -1) if n == 1 or p[:n] in self.ids)
                        for p in self.ids if len(p) > 1}
        # Characters that no piece holds side by side can't influence each other, so texts are cut between them:
        # before white space, around line breaks and after letters and digits, except where a piece bridges the cut.
        pairs = {pair for piece in self.ids for pair in map("".join, zip(piece, piece[1:]))}
        self.bridges = [p for p in pairs if p[0].isalnum() and not p[1].isalnum()]
        apart = not any(p[1] == SPACE != p[0] or "\n" in p for p in pairs)
        word, other = r"[^\W_]", rf"(?:[^\w{SPACE}\n]|_)"
        self.find_words = re.compile(rf"\n|{SPACE}*{other}*{word}+|{SPACE}*{other}+|{SPACE}+").findall
        self.find_spaced = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+").findall
        self.fine = apart and len(self.bridges) < 10
        self.fits = lru_cache(maxsize=REMEMBERED)(self._fits)
        self.closing = {END: array("i", [self.end]).tobytes()}
        self.remembered, self.older = dict(self.closing), {}
        # What merges into what, by numbers; the number after the last piece stands for none.
        self.none = len(model.pieces)
        self.letters = np.full(0x110000, self.none, np.int32)
        self.ranking = np.full(self.none + 1, -np.inf)
        merges = {}
        for piece, i in self.ids.items():
            self.ranking[i] = self.scores[piece]
            if len(piece) == 1:
                self.letters[ord(piece)] = i
            for n in range(1, len(piece)):
                if piece[:n] in self.ids and piece[n:] in self.ids:
                    merges[self.ids[piece[:n]] * (self.none + 1) + self.ids[piece[n:]]] = i
        self.pairs = np.array([*sorted(merges), np.iinfo(np.int64).max])
        self.merges = np.array([*map(merges.get, self.pairs[:-1].tolist()), self.none], np.int32)

    def merged(self, text: str) -> list[str]:
        """``text`` merged pair by pair: the best score first, then the leftmost."""
        parts = list(text)
        while True:
            best = max(((self.scores[pair], -at) for at in range(len(parts) - 1)
                        if (pair := parts[at] + parts[at + 1]) in self.scores), default=None)
            if best is None:
                return parts
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, before: str, piece: str) -> bool:
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def cut(self, word: str) -> list[str]:
        """The pieces of ``word``, by their longest matches and a bit for every failed place."""
        longest = [1] * len(word)
        for end, more in self.automaton.iter(word):
            longest[end - more] = more + 1
        fits, shorter = self.fits, self.shorter
        failed = None
        taken: list[str] = []
        at, before, piece = 0, "", word[:longest[0]]
        while True:
            while piece:
                end = at + len(piece)
                if fits(before, piece) and (failed is None or not failed[end >> 3] >> (end & 7) & 1):
                    break
                piece = shorter.get(piece, "")
            if piece:
                taken.append(piece)
                if end == len(word):
                    return taken
                at, before, piece = end, piece, word[end:end + longest[end]]
            else:
                failed = failed or bytearray(len(word) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = shorter.get(taken.pop(), "")
                at -= len(before)
                before = taken[-1] if taken else ""

    def _packed(self, word: str) -> bytes:
        out = array("i")
        for piece in self.cut(word):
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend([self.bytes[b] for b in piece.encode("utf-8")])
        return out.tobytes()

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pieces that neighbours merge into."""
        pair = left.astype(np.int64) * (self.none + 1) + right
        at = self.pairs.searchsorted(pair)
        return np.where(self.pairs[at] == pair, self.merges[at], self.none)

    def _merged_together(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Every word with its tokens, as ``merged`` finds them."""
        words = sorted(words, key=len)
        ends = np.cumsum([0, *map(len, words)])
        lengths = np.diff(ends)
        letters = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        longest = len(words[-1]) if words else 0
        # A last column of none spares the edges a rule of their own.
        which, parts = np.empty(0, np.int64), np.empty((0, longest + 1), np.int32)
        joined = parts
        for size in range(longest, 0, -1):
            # Words of this length join the longer ones that have come down to it.
            first, last = lengths.searchsorted([size, size + 1])
            fresh = np.full((last - first, size + 1), self.none, np.int32)
            fresh[:, :-1] = letters[ends[first]:ends[last]].reshape(-1, size)
            which, parts = np.concatenate([which, np.arange(first, last)]), np.concatenate([parts, fresh])
            joined = np.concatenate([joined, self._joined(fresh, np.roll(fresh, -1, axis=1))])
            best = self.ranking[joined].argmax(axis=1)
            into = joined[np.arange(len(best)), best]
            done = into == self.none
            tokens = parts[done, :-1]
            packed, unknown = tokens.tobytes(), (tokens == self.none).any(axis=1).tolist()
            for row, i in enumerate(which[done].tolist()):
                yield words[i], self._packed(words[i]) if unknown[row] else packed[4 * size * row:4 * size * (row + 1)]
            which, parts, joined, best = which[~done], parts[~done], joined[~done], best[~done]
            rows = np.arange(len(best))
            parts[rows, best] = into[~done]
            stays = np.ones(parts.shape, bool)
            stays[rows, best + 1] = False
            parts, joined = parts[stays].reshape(-1, size), joined[stays].reshape(-1, size)
            for at in (best - 1, best):
                joined[rows, at] = self._joined(parts[rows, at], parts[rows, at + 1])

    def _words(self, text: str) -> list[str]:
        text = SPACE + text.replace(" ", SPACE) if text else ""
        whole = not self.fine or any(bridge in text for bridge in self.bridges)
        return self.find_spaced(text) if whole else self.find_words(text)

    def _coded(self, words: list[str]) -> bytes:
        """The tokens of ``words`` in a row; only words not met lately are merged."""
        if len(self.remembered) > REMEMBERED:
            self.older, self.remembered = self.remembered, dict(self.closing)
        known, older = self.remembered, self.older
        new = {word for word in set(words) if word not in known}
        known.update({word: older[word] for word in new if word in older})
        long = [word for word in new if len(word) > MAX_REMEMBERED_CHARS]
        known.update({word: self._packed(word) for word in long})
        known.update(self._merged_together([word for word in new if word not in known]))
        coded = b"".join(map(known.__getitem__, words))
        for word in long:
            del known[word]
        return coded

    def encode(self, texts: Iterable[str]) -> np.ndarray:
        """The tokens of all ``texts`` in a row; an end token closes each."""
        words = list(chain.from_iterable(chain(self._words(text), [END]) for text in texts))
        slices = range(0, len(words), WORDS_AT_ONCE)
        return np.frombuffer(b"".join([self._coded(words[at:at + WORDS_AT_ONCE]) for at in slices]), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The pieces of ``ids`` strung together, without the space before the first word."""
        text = "".join(map(self.strings.__getitem__, ids))
        return text.removeprefix(" ").encode("utf-8", "surrogateescape").decode("utf-8", "one_for_each_byte")


@lru_cache(maxsize=1)
def shared_codec(content: bytes) -> PieceCodec:
    """The codec of a Python worker, kept from task to task with the words it remembers."""
    return PieceCodec(content)


def encode_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) of every row: its tokens, an end token last, and their text.

    NULL texts are empty, and empty texts have only the end token.  Repeated rows and
    NULL ids stay as they are; other columns are left out.  ``vocabulary`` is the path of the
    model file on the machine that starts the job.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(shared.value)
        for batch in batches:
            filled = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0), dtype=np.int64) // CHARS_AT_ONCE
            starts = np.flatnonzero(np.diff(filled, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(start, end - start)
                tokens = codec.encode(text or "" for text in part.column(1).to_pylist())
                offsets = np.concatenate([[0], np.flatnonzero(tokens == codec.end) + 1]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens))
                decoded = pa.array([codec.decode(tokens[i:j].tolist()) for i, j in zip(offsets, offsets[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, decoded], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
