"""Every corpus operation against a brute-force version on a few made-up documents.

The texts, names, numbers and addresses are invented for these tests; some are
deliberately broken, empty, repeated or very long.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from staylens.llm import bpe, leaks, licenses, passages, pii, quality, repeats, sharding, simhash, suffixes, urls

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, mark string, id string, rule string"


def _texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))
    shared, base = prose(60), prose(150)
    near = base.split(" ")
    near[70] = "changed"
    return [
        None, "", " \n\t ", "one", base, base, " ".join(near), f"{prose(40)} {shared} {prose(30)}", f"{shared}\n{prose(80)}",
        "ha " * 300, "x" * 3000, f"{prose(20)} mail ann.b@host.example.org, ip 10.0.0.255 or 10.0.0.256; +1 (555) 010-9999",
        "card 4111 1111 1111 1111 and 4111 1111 1111 1112 é 4111111111111111", prose(5000),
        "Released under the MIT License. Licensed under CC BY-NC 4.0. Apache License, Version 2.0",
        "line | a\nline | a\n\nline | a\n" + prose(12), "<|endoftext|> It's ΣΑΣ 12 % İ",
    ]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "en" if i % 3 else None, "s", "x", "y", "z", "r") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_move_only_into_the_new_one(spark, docs, empty):
    keys = spark.range(3000).withColumn("shard", F.lit("replaced"))
    placed = sharding.number_slots(sharding.assign_shards(keys, ["id"], 40)).collect()
    assert all(r["grown_shard"] in (r["shard"], 40) for r in placed)
    shards = {}
    for r in placed:
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert set(shards) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) < 2 * 3000 / 40
    repeated = spark.range(9).select(F.lit(None).cast("long").alias("id"))
    assert len({r["shard"] for r in sharding.assign_shards(repeated, ["id"], 16).collect()}) == 1
    assert sharding.number_slots(sharding.assign_shards(empty, ["doc_id"], 16)).count() == 0


@pytest.mark.parametrize("paired_up_to", [2, 1000])
def test_near_groups_link_all_near_fingerprints(spark, docs, rows, empty, paired_up_to):
    got = {r["doc_id"]: r for r in simhash.near_groups(docs, paired_up_to=paired_up_to).collect()}
    marks = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        grams = [" ".join(words[j:j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in marks}
    for _ in marks:
        for i in marks:
            group[i] = min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4)
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == marks
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert simhash.near_groups(empty).count() == 0
    kept = simhash.keep_one_per_group(docs.unionByName(docs))
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def _repeated(parts, width):
    """Places covered by a window that starts more than once."""
    seen = Counter(p[j:j + width] for p in parts for j in range(len(p) - width + 1))
    return [{k for j in range(len(p) - width + 1) if seen[p[j:j + width]] > 1 for k in range(j, j + width)} for p in parts]


@pytest.mark.parametrize("work", [simhash.near_groups, simhash.keep_one_per_group])
def test_near_duplicates_send_no_relation_to_the_driver(docs, work):
    found = work(docs)
    found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_links_do_not_depend_on_batches():
    rng = np.random.default_rng(3)
    variants = np.sort(np.repeat(np.arange(40, dtype=np.int32), rng.integers(1, 30, 40)))
    marks = rng.integers(0, 1 << 6, len(variants))

    def linked(size):
        batches = [pa.RecordBatch.from_arrays([pa.array(variants[i:i + size]), pa.array(marks[i:i + size])], ["variant", "mark"])
                   for i in range(0, len(variants), size)]
        return sorted((r["u"], r["v"] or -1, r["v"] is None) for b in simhash._link_sorted(iter(batches), 12) for r in b.to_pylist())

    whole = linked(len(variants))
    crowded = sum(n for n in np.bincount(variants) if n > 12)
    assert sum(lone for *_, lone in whole) == crowded
    assert linked(1) == linked(7) == whole


@pytest.mark.parametrize("bucket_bytes", [2_000, 24_000_000])
def test_repeated_strings_and_passages(docs, rows, empty, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    data = [(t or "").encode() for _, t, *_ in rows]
    gone = _repeated(data, 200)
    got = {r["id"]: r for r in suffixes.drop_repeated_strings(docs).collect()}
    for i, (text, out) in enumerate(zip(data, gone)):
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(text) if k not in out)
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (len(out), sum(k - 1 not in out for k in out))
    words = [tuple(WORD.findall(t or "")) for _, t, *_ in rows]
    gone = _repeated(words, 35)
    got = {r["id"]: r for r in passages.drop_repeated_passages(docs).collect()}
    for i, (text, out) in enumerate(zip(words, gone)):
        assert got[i]["kept"] == " ".join(w for k, w in enumerate(text) if k not in out)
    assert suffixes.drop_repeated_strings(empty).count() == passages.drop_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("sorted_runs, sorted_bytes", [(20_000, 1), (2, 1_000), (0, 4_000_000)])
def test_strings_repeat_alike_sorted_in_portions_or_compared_across(docs, rows, monkeypatch, sorted_runs, sorted_bytes):
    monkeypatch.setattr(suffixes, "SORTED_RUNS", sorted_runs)
    monkeypatch.setattr(suffixes, "SORTED_BYTES", sorted_bytes)
    got = {r["id"]: (r["n_removed"], r["n_spans"]) for r in suffixes.drop_repeated_strings(docs, width=43).collect()}
    gone = _repeated([(t or "").encode() for _, t, *_ in rows], 43)
    assert got == {i: (len(out), sum(k - 1 not in out for k in out)) for i, out in enumerate(gone)}


def test_open_runs_do_not_depend_on_the_order_of_messages():
    rng = random.Random(8)
    begin, shared, end = ("".join(rng.choices("abcdefgh", k=60)) for _ in range(3))
    search = suffixes.Search(40, 1, np.zeros(0, np.int64))
    texts = [begin + shared, begin + shared, shared + end, shared + end, begin + shared + end]
    sent = pa.concat_tables([search.send_runs(pa.table({"block": [i], "text": pa.array([t])})) for i, t in enumerate(texts)])

    def answers(order):
        return {r["block"]: r["marks"] for r in search.sort_runs(sent.take(order)).to_pylist()}

    assert answers([0, 1, 2, 3, 4]) == answers([4, 3, 2, 1, 0]) == answers([2, 0, 4, 1, 3])


def test_blocks_find_their_answers_when_buckets_are_asked_again():
    rng = random.Random(8)
    begin, shared, end = ("".join(rng.choices("abcdefgh", k=400)) for _ in range(3))
    texts = [begin + shared, begin + shared, shared + end, shared + end, begin + end]
    blocks = [pa.table({"block": [i], "id": [i], "text": pa.array([t]), "copies": [1]}) for i, t in enumerate(texts)]
    search = suffixes.Search(40, 4, np.array([1 << 58, 1 << 59, 1 << 60]))

    def asked(sent, answer, order):
        rows = pa.concat_tables(sent).to_pylist()[::order]
        buckets = {(r["step"], r["bucket"]): [] for r in rows}
        for r in rows:
            buckets[r["step"], r["bucket"]].append(tuple(r.values()))
        return pa.concat_tables([answer(repeats.table(b, repeats.MESSAGE)) for b in buckets.values()])

    def of(replies, block):
        return replies.filter(pa.array([b == block for b in replies["block"].to_pylist()]))

    sent = [search.send_runs(b) for b in blocks]
    first, again = asked(sent, search.sort_runs, 1), asked(sent, search.sort_runs, -1)
    opened = asked([search.send_open(b, of(first, i)) for i, b in enumerate(blocks)], search.compare, 1)
    found = [search.cut(b, of(pa.concat_tables([again, opened]), i)).to_pylist()[0] for i, b in enumerate(blocks)]
    assert [r["n_removed"] for r in found] == [len(places) for places in _repeated(texts, 40)]


def test_open_runs_do_not_depend_on_how_ties_are_sorted(monkeypatch):
    rng = random.Random(9)
    begin, shared, end = ("".join(rng.choices("abcdefgh", k=60)) for _ in range(3))
    search = suffixes.Search(40, 1, np.zeros(0, np.int64))
    texts = [begin + shared, begin + shared, shared + end, shared + end, begin + shared + end]
    sent = pa.concat_tables([search.send_runs(pa.table({"block": [i], "text": pa.array([t])})) for i, t in enumerate(texts)])
    first = search.sort_runs(sent)
    monkeypatch.setattr(suffixes, "multikey_order", lambda lead, then: np.lexsort((-np.arange(len(lead)), then, lead)))
    assert search.sort_runs(sent) == first


def test_equal_suffixes_match_brute_force():
    import numpy as np

    rng = random.Random(9)
    for width in (8, 11, 24):
        text = np.array([rng.choice(b"ab") for _ in range(400)] * 2 + [rng.choice(b"ab") for _ in range(400)], np.uint8)
        starts = np.array(rng.sample(range(len(text) - width), 600))
        new = np.array([i % 150 == 0 for i in range(600)])
        keys = [(i // 150, text[s:s + width].tobytes()) for i, s in enumerate(starts)]
        count = Counter(keys)
        assert suffixes.equal_suffixes(text, starts, new, width).tolist() == [count[k] > 1 for k in keys]


def test_a_row_repeated_very_often_fills_no_block(spark, docs, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 20_000)
    often = docs.where("doc_id in (0, 7)").crossJoin(spark.range(3000)).select("doc_id", "text")
    more = docs.select("doc_id", "text").unionByName(often)
    blocks, _ = repeats.in_blocks(more, "doc_id", "text")
    assert blocks.where("id = 7").count() == 2
    assert blocks.agg(F.sum("copies")).first()[0] == more.count()
    for found in (suffixes.drop_repeated_strings(more), passages.drop_repeated_passages(more)):
        rows = [r for r in found.where("id = 7").groupBy(found.columns[1], "n_removed").count().collect()]
        assert len(rows) == 1 and rows[0]["count"] == 3001 and rows[0]["n_removed"] == rows[0][0] > 0
        assert found.where("id = 0").count() == 3001


def test_messages_cover_every_key_in_order():
    import numpy as np

    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 64, 500, np.uint64, endpoint=False))
    keys = np.unique(np.append(keys, np.array([0, (1 << 64) - 1], np.uint64)))
    for buckets in (1, 2, 7, 10**6):
        sent = list(repeats.packets(1, 0, keys, buckets))
        assert b"".join(m[3] for m in sent) == keys.tobytes() and len(sent) <= min(buckets, len(keys))
        assert all(0 <= m[1] < buckets for m in sent) and len({m[1] for m in sent}) == len(sent)


def test_cover_holds_every_difference():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


def test_myers_distance_and_leaks(spark, docs, empty):
    rng = random.Random(1)
    for _ in range(200):
        pattern, text = rng.choices("abc", k=rng.randint(1, 8)), rng.choices("abcd", k=rng.randint(0, 12))
        cells = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            before, cells[0] = cells[:], i
            for j, t in enumerate(text, 1):
                cells[j] = min(before[j - 1] + (p != t), before[j] + 1, cells[j - 1] + 1)
        masks = {p: sum(1 << k for k, q in enumerate(pattern) if q == p) for p in pattern}
        assert leaks.best_match(masks, len(pattern), text)[0] == min(cells)
    base = next(r["text"] for r in docs.where("doc_id = 4").collect()).split(" ")
    edited = [*base[20:30], "inserted", *base[30:50]]
    items = spark.createDataFrame([(1, " ".join(edited)), (2, None), (3, "..."), (4, "never written words here")],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["distance"]) for r in leaks.find_leaks(docs, items, block_chars=1).collect()}
    assert found == {(4, 1, 1), (5, 1, 1), (6, 1, 1)}
    assert leaks.find_leaks(empty, items).count() == leaks.find_leaks(docs, items.limit(0)).count() == 0
    assert leaks.drop_leaks(docs, items).count() == docs.count() - 3


def test_formats_and_discovered_identifiers(spark, docs, rows, empty):
    got = {r["doc_id"]: r for r in pii.find_spans(docs).collect()}
    def texts(i, kind):
        return [rows[i][1][s["start"]:s["end"]] for s in got[i][kind]]
    assert texts(11, "email") == ["ann.b@host.example.org"] and texts(11, "ip") == ["10.0.0.255"]
    assert texts(11, "phone") == ["+1 (555) 010-9999"] and texts(12, "card")[-1] == "4111111111111111"
    assert pii.find_spans(empty).count() == 0
    known = [(i, f"write to member 10.0.0.{i} today") for i in range(9)]
    more = spark.createDataFrame([*known, (9, "ask member QX-8841-2207, please"), (10, "order 88412207")], "n int, text string")
    clean = {r["n"]: r["text"] for r in pii.redact(more).collect()}
    assert clean[9] == "ask member [ID], please" and clean[10] == "order 88412207" and "[IP] today" in clean[0]


def test_spaced_numbers_and_long_chains_reveal_identifiers(spark):
    # Made up for this test: phones and cards with spaces, and three words linked only by shared identifiers.
    phones = [f"please call +1 (243) 555-{i:04}, thanks" for i in range(110)]
    cards = ["charge 4111 1111 1111 1111 now", "charge 5500 0000 0000 0004 now", "charge 4012 8888 8888 1881 now",
             "charge 6011 0000 0000 0004 now", "charge 4222 2222 2222 2220 now"]
    chain = [f"{word} AB-{i}-77001" for i in range(20) for word in ("call", "desk")]
    chain += [f"{word} CD-{i}-77001" for i in range(5) for word in ("desk", "ward")]
    hidden = ["call QX-8841-2207", "call (243) 555 0199 or", "charge ZZ-100200300", "ward KL-5566-7788", "order 88412207"]
    texts = phones + cards + chain + hidden
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    clean = [r["text"] for r in pii.redact(rows).orderBy("n").collect()]
    assert clean[0] == "please call [PHONE], thanks" and clean[110] == "charge [CARD] now"
    assert clean[-5:] == ["call [ID]", "call ([ID] or", "charge [ID]", "ward [ID]", "order 88412207"]


def test_urls_follow_rules_and_learn(spark):
    made = [(i, f"https://{'spam' * 6}{i}.example.{'com/de' if i % 2 else 'org/en'}/{'9' * 20 if i % 2 else 'a'}") for i in range(80)]
    odd = [(80, None), (81, "no-scheme"), (82, "http://A.ORG?x=/"), (83, "http://n.net/" + "9" * 20)]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(made + odd, "page_id int, url string"), trees=2).collect()}
    assert all(got[i]["verdict"] == ("block" if i % 2 else "allow") for i in range(80))
    assert (got[80]["host"], got[81]["path"], got[82]["host"], got[82]["rule"]) == ("", "", "a.org", None)
    assert got[83]["rule"] is None and got[83]["verdict"] in ("allow", "block")


def test_learned_verdicts_hold_on_urls_without_a_rule(spark):
    # Made-up addresses: long numbers in the path are blocked where a rule says so, and no rule covers .net.
    rng = random.Random(2)
    def address(i, bad, host):
        return f"https://{''.join(rng.choices('abcdefg', k=9))}.{host}/" + ("9" * rng.randint(12, 20) if bad else "news")
    made = [(i, address(i, i % 2, "example.com/de" if i % 2 else "example.org")) for i in range(300)]
    made += [(i, address(i, i % 2, "example.net")) for i in range(300, 400)]
    made += [(i, made[0][1]) for i in range(400, 900)]
    pages = spark.createDataFrame(made, "page_id int, url string")
    got = {r["page_id"]: r for r in urls.judge_urls(pages, max_training_rows=250).collect()}
    right = sum(got[i]["verdict"] == ("block" if i % 2 else "allow") for i in range(300, 400))
    assert len(got) == 900 and right >= 90 and got[301]["rule"] is None
    report = urls.held_out_accuracy(pages.where("page_id < 300")).first()
    assert 30 < report["n"] < 90 and report["accuracy"] >= 0.9 > 0.7 > report["majority"]
    nothing = pages.limit(0)
    assert urls.judge_urls(nothing).count() == 0 and urls.held_out_accuracy(nothing).first()["n"] == 0


def test_licenses(docs, empty):
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert got[14]["base_labels"] == "apache-2,cc-by-nc,mit" and (got[14]["first_word"], got[14]["last_word"]) == (1, 12)
    assert got[0]["n_words"] == 0 and got[0]["labels"] == "" and licenses.scan_licenses(empty).count() == 0


def test_license_words_decide_between_similar_notices(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation; either version {} of the License, or later.")
    work = "This work is licensed under "
    texts = {
        work + "the GNU General Public License, version 2.": "gpl-2", work + "the GNU General Public License, version 3.": "gpl-3",
        work + "the GNU General Public License.": "gpl", gnu.format("", 2): "gpl-2", gnu.format("", 3): "gpl-3",
        gnu.format("Lesser ", "2.1"): "lgpl-2.1", gnu.format("Affero ", 3): "agpl-3",
        work + "a Creative Commons Attribution 4.0 International License.": "cc-by",
        work + "a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        work + "a Creative Commons Attribution-ShareAlike License.": "cc-by-sa",
        work + "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": "cc-by-nc-sa",
        "The lesser version 3 of this noncommercial text": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_tokens_equal_the_library(docs, rows, empty):
    from array import array

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in bpe.encode_documents(docs, path).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert array("I", bytes(got[i]["ids"])).tolist() == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty, path).count() == 0


def test_quality_counts(docs, rows, empty):
    got = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    for i, text, *_ in rows:
        words = tuple(WORD.findall(text or ""))
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        repeat = len(_repeated([words], 5)[0])
        assert (got[i]["n_words"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(words), len(lines) - len(set(lines)), repeat)
        assert got[i]["base_failed"] == (len(words) < 10 or 100 * repeat > 20 * len(words))
    assert quality.keep_good(docs).columns == docs.columns and quality.judge(empty).count() == 0


def test_quality_fences_are_tight_and_not_set_by_bad_sources(spark):
    # Made-up words; junk has symbols strewn in.
    rng = random.Random(3)
    def prose(symbols):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(100)]
        return " ".join(words) + " " + "#" * symbols
    made = [(f"s{i % 5}", prose(0), True) for i in range(200)] + [("s0", prose(30), False), ("s1", prose(2), True)]
    made += [("hot", prose(100 if i % 5 < 2 else 0), i % 5 >= 2) for i in range(150)]
    docs = spark.createDataFrame([("en", *row) for row in made], "lang string, source string, text string, good boolean")
    got = quality.judge(docs).collect()
    assert len(got) == len(made) and all(r["kept"] == r["good"] for r in got)
