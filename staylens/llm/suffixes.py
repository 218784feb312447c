"""Removal of byte strings that repeat, by a suffix array sorted in buckets.

Sorting a suffix for every byte would multiply the corpus by the length compared.
Each string of the wanted width is therefore filed under its leading token: the
smallest hash of any half-width string inside it.  Neighbouring strings mostly share
that token, at one place, so a text falls into runs; a run's second token is the hash of all text
that its strings cover.

Splitters sampled from the corpus deal the runs to buckets by leading token.  Each bucket
sorts its runs, and equal neighbours settle most strings at once:

* a leading token that stands alone means that no string of the run repeats;
* two equal runs mean that all their strings repeat;
* only runs that agree in the leading token alone stay open.

One copy of each open run's text then goes to the same bucket.  There, multikey quicksort
puts all suffixes of these texts in order, and neighbours that agree over the whole width repeat.

A leading token shared by very many different runs would overfill a bucket, or continue
across the boundaries of several.  The strings of such runs are compared across all buckets, by two hashes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import (BYTE_VALUES, MESSAGE, SECOND_BASE, Distinct, Rolling, all_copies, ask, block_bytes, covered,
                      distinct_pairs, in_blocks, marked, multikey_order, packets, seen_elsewhere, send, table, with_replies)

RESULT = "id long, n_bytes long, n_removed long, n_spans long, kept binary, copies long"
RUNS, SUFFIXES, STRINGS = 1, 2, 3
# Texts sampled for the splitters; they only balance the buckets.
SAMPLED_TEXTS = 2_000
# What a bucket answers for a run, as bits: all its strings repeat; they are still to be compared
# with those of other runs, and across all buckets.
REPEATED, OPEN, ACROSS = 1, 2, 4
# Different runs under one leading token that a bucket still sorts itself.
SORTED_RUNS = 20_000
# Bytes of text whose suffixes are sorted at a time.
SORTED_BYTES = 4_000_000
TOKEN = 8


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0]``, ``starts[0] + 1``, ... for ``sizes[0]`` places, then those of the next start."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) - np.repeat(before - starts, sizes)


def equal_suffixes(text: np.ndarray, starts: np.ndarray, new: np.ndarray, width: int) -> np.ndarray:
    """Which suffixes agree with another of their group over ``width`` bytes; ``new`` marks the first of each group.

    Multikey quicksort: a group is sorted by one token of text, and only suffixes that tie go on to the next token.
    """
    tokens = np.ndarray(max(0, len(text) - TOKEN + 1), ">u8", text.tobytes(), strides=(1,)).astype(np.uint64)
    tied, new = np.arange(len(starts)), new.copy()
    for depth in range(0, width + TOKEN, TOKEN):
        together = ~(new & np.append(new[1:], True))
        tied, new = tied[together], new[together]
        if depth >= width or not len(tied):
            break
        token = tokens[starts[tied] + min(depth, width - TOKEN)]
        changes = np.append(False, token[1:] != token[:-1])
        group = np.cumsum(new) - 1
        mixed = np.flatnonzero(np.bincount(group, changes & ~new)[group] > 0)
        if len(mixed):
            order = mixed[np.lexsort((token[mixed], group[mixed]))]
            tied[mixed], token[mixed] = tied[order], token[order]
        new[1:] |= token[1:] != token[:-1]
    found = np.zeros(len(starts), bool)
    found[tied] = True
    return found


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


class Runs:
    """The strings of one block, by start, and the runs that share a leading token."""

    def __init__(self, texts: pa.ChunkedArray, width: int):
        self.data, self.offsets = block_bytes(texts)
        self.width = width
        self.rolling = Rolling(BYTE_VALUES[self.data])
        half = width // 2
        halves = self.rolling.windows(half)
        tokens = sliding_min(halves, width - half + 1)
        inside = np.zeros(len(self.data) + 1, np.int32)
        lengths = np.diff(self.offsets)
        long = np.flatnonzero(lengths >= width)
        np.add.at(inside, self.offsets[long], 1)
        np.add.at(inside, self.offsets[long] + lengths[long] - width + 1, -1)
        valid = np.cumsum(inside[:-1])[:len(tokens)] > 0
        first = np.zeros(len(self.data) + 1, bool)
        first[self.offsets] = True
        new = valid.copy()
        if len(new):
            # A string that starts with its token is the last to hold it at that place.
            passed = halves[:len(new) - 1] == tokens[:-1]
            new[1:] &= (tokens[1:] != tokens[:-1]) | passed | ~valid[:-1] | first[1:len(new)]
        self.low = np.flatnonzero(new)
        last = valid.copy()
        if len(last):
            last[:-1] &= new[1:] | ~valid[1:]
        self.high = np.flatnonzero(last)
        self.lead = tokens[self.low]
        self.next = self.rolling.slices(self.low, self.high + width)

    def strings(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of all strings in the chosen runs."""
        return places(self.low[chosen], self.high[chosen] - self.low[chosen] + 1)


class Search:
    """What a block sends in each step, and what buckets answer."""

    def __init__(self, width: int, buckets: int, splitters: np.ndarray):
        self.width, self.buckets, self.splitters = width, buckets, splitters
        self.sorted_runs, self.sorted_bytes = SORTED_RUNS, SORTED_BYTES

    def _range(self, lead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = (lead >> np.uint64(1)).astype(np.int64)
        return np.searchsorted(self.splitters, half, "left"), np.searchsorted(self.splitters, half, "right")

    def _dealt(self, lead: np.ndarray, then: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The runs of each bucket; a leading token that fills several is spread by the next token."""
        low, high = self._range(lead)
        spread = low + (then % (high - low + 1).astype(np.uint64)).astype(np.int64)
        bucket = np.where(high - low > 1, spread, high)
        order = np.argsort(bucket, kind="stable")
        numbers, starts = np.unique(bucket[order], return_index=True)
        return zip(numbers.tolist(), np.split(order, starts[1:])) if len(numbers) else iter(())

    def send_runs(self, block: pa.Table) -> pa.Table:
        runs = Runs(block["text"], self.width)
        lead, then, _, _, twice = distinct_pairs(runs.lead, runs.next)
        number = block["block"][0].as_py()
        return table([(RUNS, bucket, number, lead[at].tobytes(), then[at].tobytes() + np.packbits(twice[at]).tobytes())
                      for bucket, at in self._dealt(lead, then)], MESSAGE)

    def sort_runs(self, messages: pa.Table) -> pa.Table:
        """Sort a bucket's runs and settle what their neighbours tell.

        Which of several equal runs stays open must not depend on the order in which messages
        arrive or on how a machine sorts ties, as Spark may ask a bucket again, elsewhere too,
        after the open runs were sent.
        """
        messages = messages.sort_by("block")
        leads = [np.frombuffer(k.as_py(), np.uint64) for k in messages["keys"]]
        sizes = [len(x) for x in leads]
        rest = [m.as_py() for m in messages["more"]]
        lead = np.concatenate(leads)
        then = np.concatenate([np.frombuffer(m, np.uint64, n) for m, n in zip(rest, sizes)])
        twice = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8, offset=8 * n), count=n) for m, n in zip(rest, sizes)])
        order = multikey_order(lead, then)
        a, b = lead[order], then[order]
        new_lead = np.insert(a[1:] != a[:-1], 0, True)
        new_run = new_lead | np.insert(b[1:] != b[:-1], 0, True)
        run, group = np.cumsum(new_run) - 1, np.cumsum(new_lead) - 1
        repeated = np.bincount(run, 1 + twice[order])[run] > 1
        low, high = self._range(a)
        different, spans = np.bincount(group, new_run)[group], high - low > 1
        # The first that was sent of several equal runs speaks for all of them.
        speaks = np.zeros(len(order), bool)
        speaks[np.minimum.reduceat(order, np.flatnonzero(new_run))] = True
        is_open = speaks[order] & ((different > 1) | spans)
        answer = REPEATED * repeated + OPEN * is_open + ACROSS * (is_open & (spans | (different > self.sorted_runs)))
        answers = np.empty(len(order), np.uint8)
        answers[order] = answer
        parts = np.split(answers, np.cumsum(sizes)[:-1])
        return pa.table({"step": messages["step"], "bucket": messages["bucket"], "block": messages["block"],
                         "marks": pa.array([p.tobytes() for p in parts], pa.binary())})

    def settled(self, runs: Runs, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(runs whose strings all repeat, open runs for the buckets, open runs to compare across buckets)."""
        lead, then, at, place, _ = distinct_pairs(runs.lead, runs.next)
        answers = {r["bucket"]: r["marks"] for r in replies.to_pylist() if r["step"] == RUNS}
        codes = np.zeros(len(lead), np.uint8)
        for bucket, chosen in self._dealt(lead, then):
            codes[chosen] = np.frombuffer(answers[bucket], np.uint8)
        return (np.flatnonzero(codes[place] & REPEATED), at[(codes & (OPEN | ACROSS)) == OPEN], at[codes & ACROSS > 0])

    def _across(self, runs: Runs, chosen: np.ndarray) -> tuple[np.ndarray, Distinct]:
        starts = runs.strings(chosen)
        second = Rolling(BYTE_VALUES[runs.data], SECOND_BASE) if len(starts) else runs.rolling
        ends = starts + self.width
        return starts, distinct_pairs(runs.rolling.slices(starts, ends), second.slices(starts, ends))

    def send_open(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """The text of open runs, or the hashes of their strings where these are compared across buckets."""
        runs = Runs(block["text"], self.width)
        number = block["block"][0].as_py() if block.num_rows else 0
        _, inside, across = self.settled(runs, replies)
        rows, data = [], runs.data.tobytes()
        for bucket, chosen in self._dealt(runs.lead[inside], runs.next[inside]):
            at = inside[chosen]
            low, high = runs.low[at], runs.high[at]
            text = b"".join([data[a:b] for a, b in zip(low.tolist(), (high + self.width).tolist())])
            rows.append((SUFFIXES, bucket, number, runs.lead[at].tobytes() + (high - low + 1).tobytes(), text))
        _, found = self._across(runs, across)
        return table(rows + list(packets(STRINGS, number, found.first, self.buckets, found.second)), MESSAGE)

    def compare(self, messages: pa.Table) -> pa.Table:
        """One bit for each string sent to a bucket: whether it was sent twice."""
        return seen_elsewhere(messages) if messages["step"][0].as_py() == STRINGS else self.sort_suffixes(messages)

    def sort_suffixes(self, messages: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k.as_py(), np.uint64).reshape(2, -1) for k in messages["keys"]]
        lead, strings = np.concatenate(parts, axis=1)
        strings = strings.astype(np.int64)
        text = np.frombuffer(b"".join(m.as_py() for m in messages["more"]), np.uint8)
        length = strings + self.width - 1
        starts, first = np.cumsum(length) - length, np.cumsum(strings) - strings
        found = np.zeros(strings.sum(), bool)
        order = np.argsort(lead, kind="stable")
        new = np.append(True, lead[order][1:] != lead[order][:-1])
        # Portions of whole groups.
        portion = (np.cumsum(length[order]) // self.sorted_bytes)[np.flatnonzero(new)[np.cumsum(new) - 1]]
        for rank in np.split(np.arange(len(order)), np.flatnonzero(np.diff(portion)) + 1):
            runs = order[rank]
            size = length[runs]
            heads = np.zeros(strings[runs].sum(), bool)
            heads[(np.cumsum(strings[runs]) - strings[runs])[new[rank]]] = True
            suffixes = places(np.cumsum(size) - size, strings[runs])
            found[places(first[runs], strings[runs])] = equal_suffixes(text[places(starts[runs], size)], suffixes, heads, self.width)
        sent = np.cumsum([part[1].sum() for part in parts]).astype(np.int64)
        marks = [np.packbits(part).tobytes() for part in np.split(found, sent[:-1])]
        return pa.table({"step": messages["step"], "bucket": messages["bucket"], "block": messages["block"],
                         "marks": pa.array(marks, pa.binary())})

    def repeated(self, runs: Runs, replies: pa.Table) -> np.ndarray:
        """Starts of all strings that repeat, some of them twice."""
        known, inside, across = self.settled(runs, replies)
        starts, found = self._across(runs, across)
        repeated = [runs.strings(known), starts[(found.twice | marked(found.first, replies, STRINGS, self.buckets))[found.place]]]
        answers = {r["bucket"]: r["marks"] for r in replies.to_pylist() if r["step"] == SUFFIXES}
        for bucket, chosen in self._dealt(runs.lead[inside], runs.next[inside]):
            starts = runs.strings(inside[chosen])
            repeated.append(starts[np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=len(starts)).astype(bool)])
        return np.concatenate(repeated)

    def cut(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        runs = Runs(block["text"], self.width)
        starts = np.unique(self.repeated(runs, replies))
        removed = covered(starts, self.width, len(runs.data))
        rows = []
        for key, copies, low, high in zip(block["id"].to_pylist(), block["copies"].to_pylist(),
                                          runs.offsets[:-1].tolist(), runs.offsets[1:].tolist()):
            gone = removed[low:high]
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + bool(high > low and gone[0])
            rows.append((key, high - low, int(np.count_nonzero(gone)), spans, runs.data[low:high][~gone].tobytes(), copies))
        return table(rows, RESULT)


def sampled_splitters(blocks: DataFrame, width: int, buckets: int) -> np.ndarray:
    """Quantiles of the leading tokens in a sample of texts; a frequent token appears several times."""
    if buckets < 2:
        return np.zeros(0, np.int64)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = Runs(pa.chunked_array([batch.column(0)]), width)
            yield pa.RecordBatch.from_arrays([pa.array((runs.lead >> np.uint64(1)).astype(np.int64))], ["lead"])

    total = blocks.count()
    sample = blocks.select("text").sample(min(1.0, SAMPLED_TEXTS / max(1, total)), 11).mapInArrow(tokens, "lead long")
    shares = [i / buckets for i in range(1, buckets)]
    found = sample.agg(F.percentile_approx("lead", shares, 10_000)).first()[0]
    return np.array(sorted(found or []), np.int64)


def drop_repeated_strings(docs: DataFrame, width: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row.

    Removed is each UTF-8 byte covered by a string of ``width`` bytes that also starts
    anywhere else, in the same text or another; strings are judged on the input, and
    matches never cross texts.  ``n_spans`` counts the maximal removed runs and ``kept``
    joins the other bytes, which may split a character.  NULL texts are empty.  Repeated
    rows are each other's copies.  Strings are compared by their text, or by two 64-bit
    hashes where whole runs of them agree or very many share a token.
    """
    if width < TOKEN:
        raise ValueError(f"strings need at least {TOKEN} bytes")
    blocks, buckets = in_blocks(docs, doc_id, text)
    search = Search(width, buckets, sampled_splitters(blocks, width, buckets))
    runs = ask(send(blocks, search.send_runs), search.sort_runs)
    strings = ask(with_replies(blocks, runs, search.send_open, MESSAGE), search.compare)
    return all_copies(with_replies(blocks, runs.unionByName(strings), search.cut, RESULT))
