"""Phrases, SentencePiece tokens and the conversation trie against brute force.

All words, texts and chat turns are made up for these tests; some are deliberately broken.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staylens.llm import phrases, pieces, tries


def _phrases(rows, max_words, least, top):
    """The expected rows, from all n-grams of every piece."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for part in re.split("[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall("[^ \t]+", part)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]}
        rows = []
        for p, a in found.items():
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in gone:
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return out


def test_tasks_send_each_window_as_one_string():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": pa.array([b"A b c. A b c"], pa.binary())})
    sent = pa.Table.from_batches(phrases._counted(3)([batch])).to_pylist()
    assert sorted(tuple(row.values()) for row in sent) == [("en", "a b c ", 2), ("en", "b c ", 2), ("en", "c ", 2)]


@pytest.mark.parametrize("max_words, top, counted_bytes", [(2, 2000, 16_000_000), (3, 5, 16_000_000), (3, 2000, 500), (4, 2000, 16_000_000)])
def test_collocations_equal_all_ngrams_counted(spark, monkeypatch, max_words, top, counted_bytes):
    monkeypatch.setattr(phrases, "COUNTED_BYTES", counted_bytes)
    rng = random.Random(max_words)
    words = ["a", "B", "é", "zu", "Ende", "x\x1fy", "�", "naïve"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"])
             for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("de", ""), (None, " .\n, "), ("fr", "seul"), ("hot", "one two three " * 3000)]
    docs = spark.createDataFrame([(lang, text, "n") for lang, text in rows], "lang string, text string, n string").repartition(5)
    got = phrases.collocations(docs, max_words, 10, top).collect()
    assert {tuple(r) for r in got} == _phrases(rows, max_words, 10, top) and len(got) == len(set(got))
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 9_007_199_254_740, 9_007_199_254_993, 9_107_199_254_740
    row = spark.range(1).select(phrases._floor_score(F.lit(a), F.lit(l), F.lit(r)))
    assert row.first()[0] == 1_000_000 * a * a // (l * r)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, vocabulary):
    import sentencepiece

    rng = random.Random(7)
    texts = ["".join(rng.choices("aehinrst  .,\n\t▁éß漢😀<>/0x1\x00́²ABC", k=rng.randint(1, 80))) for _ in range(2000)]
    texts += [None, "", " ", "   the", "</s><unk><0x41>", "x" * 5000, "the" * 3000, " " * 999 + "a", "m². ²."]
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    got = {r["doc_id"]: r for r in pieces.encode_documents(docs, vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert (got[i]["ids"], got[i]["decoded"]) == (ids, library.decode(ids))
    assert pieces.encode_documents(docs.limit(0), vocabulary).count() == 0


def test_failed_places_are_taken_back(vocabulary):
    with open(vocabulary, "rb") as file:
        codec = pieces.PieceCodec(file.read())
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(1, 25))) for _ in range(3000)]
    assert all(codec.cut(word) == codec.merged(word) for word in words)
    assert codec.decode([codec.bytes[0xE2], codec.bytes[0x96], codec.ids["a"]]) == "��a"


def test_new_short_words_are_merged_together(vocabulary, monkeypatch):
    with open(vocabulary, "rb") as file:
        codec = pieces.PieceCodec(file.read())
    monkeypatch.setattr(codec, "cut", None)  # cuts one word at a time
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeinorsté", k=rng.randint(1, 40))) for _ in range(3000)]
    expected = [codec.ids[piece] for word in words for piece in codec.merged(pieces.SPACE + word)]
    assert list(codec.encode([" ".join(words)])) == [*expected, codec.end]


def test_forgotten_words_are_merged_again(vocabulary, monkeypatch):
    import sentencepiece

    monkeypatch.setattr(pieces, "REMEMBERED", 40)
    monkeypatch.setattr(pieces, "WORDS_AT_ONCE", 7)
    with open(vocabulary, "rb") as file:
        codec = pieces.PieceCodec(file.read())
    rng = random.Random(6)
    words = ["".join(rng.choices("aeinrst漢,", k=rng.randint(1, 9))) for _ in range(200)] + ["tion" * 30]
    texts = ["", *(" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(200)), " ".join(words), ""]
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    assert list(codec.encode(texts)) == [i for text in texts for i in library.encode(text, add_eos=True)]
    assert len(codec.remembered) < 60 and not any(len(word) > 64 for word in codec.remembered)


def _trie(turns, conversations):
    told = {c: [] for c in conversations}
    for c, turn, role, text in turns:
        told.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in told.items() if c is not None}
    members = defaultdict(list)
    for c in sorted(told):
        for depth in range(len(told[c]) + 1):
            members[told[c][:depth]].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if told[c] == node)
        out.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_all_beginnings_compared(spark):
    rng = random.Random(4)
    turns = []
    for c in range(300):
        length = rng.choice([0, 1, 2, 3, 5])
        turns += [(c, turn, "user" if turn % 2 else None, rng.choice(["", "hi", "é😀", None])) for turn in range(length)]
    turns += [(c, turn, "user", f"again {turn}") for c in range(1000, 1200) for turn in range(4)]  # copies
    turns += [(5000 + c, turn, "user", f"long {turn if turn < 40 + c else c}") for c in range(3) for turn in range(60)]
    turns += [(7, None, "system", "first"), (7, 0, "user", "hi"), (7, 0, "user", "hi"), (None, 1, "user", "nobody's")]
    frame = spark.createDataFrame([(*t, "p") for t in turns], "conv_id long, turn int, role string, text string, path string")
    ids = spark.range(300).select(F.col("id").alias("conv_id"))
    got = tries.prefix_trie(frame.repartition(7), ids).collect()
    assert sorted(map(tuple, got), key=str) == _trie(turns, range(300))
    assert tries.prefix_trie(frame.limit(0)).count() == 0
    # Without a list of conversations only those with turns count.
    assert sorted(map(tuple, tries.prefix_trie(frame).collect()), key=str) == _trie(turns, [])
