"""Every corpus query, and the whole pipeline, on a small folder of tables.  All rows are made up for this test."""

import hashlib
import os
import random

import pytest

import corpus_pipeline
from staylens.llm import corpus_queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(8)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    texts += [texts[0], "ask ann.b@host.example.org about it. " + texts[1], None, "", "the Open door, the open door! " * 12]
    docs = [(i, text, "en" if i % 4 else None, "s", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(i, f"https://a.{'com/de' if i % 2 else 'org/en'}/{i}", "") for i in range(40)] + [(40, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path, dict(enumerate(texts))


@pytest.mark.parametrize("name, columns", [
    ("document_shards", "doc_id size text_crc32 law shard slot grown_shard"),
    ("near_duplicate_documents", "doc_id fingerprint component_id"),
    ("repeated_byte_strings", "doc_id n_bytes n_removed n_spans kept_sha256"),
    ("personal_data", "doc_id n_email n_ip n_card n_phone base_sha256 spans"),
    ("license_notices", "doc_id n_words n_base first_word last_word base_labels labels score"),
    ("document_quality", "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
    ("repeated_word_passages", "doc_id n_words n_removed kept_sha256")])
def test_one_row_per_document(spark, folder, name, columns):
    rows = getattr(corpus_queries, name)(spark, folder[0])
    assert set(columns.split()) <= set(rows.columns)
    assert sorted(r["doc_id"] for r in rows.collect()) == sorted(folder[1])


def test_token_digests_equal_the_libraries(spark, folder):
    import sentencepiece
    from tokenizers import Tokenizer

    sha = lambda data: hashlib.sha256(data).hexdigest()
    path = os.environ["TOKENIZER_DIR"]
    words = Tokenizer.from_file(os.path.join(path, corpus_queries.WORD_VOCABULARY))
    parts = sentencepiece.SentencePieceProcessor(model_file=os.path.join(path, corpus_queries.PIECE_VOCABULARY))
    got = {r["doc_id"]: tuple(r) for r in corpus_queries.token_digests(spark, folder[0]).collect()}
    cut = {r["doc_id"]: tuple(r) for r in corpus_queries.piece_digests(spark, folder[0]).collect()}
    for i, text in folder[1].items():
        ids = words.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (i, len(ids), sha(b"".join(n.to_bytes(4, "little") for n in ids)),
                          sha(words.decode(ids, skip_special_tokens=False).encode()))
        ids = parts.encode(text or "", add_eos=True)
        assert cut[i] == (i, len(ids), sha(" ".join(map(str, ids)).encode()), sha(parts.decode(ids).encode()))


def test_phrases_leaks_and_pages(spark, folder):
    found = {r["phrase"]: r for r in corpus_queries.phrase_collocations(spark, folder[0]).collect()}
    assert found["the open door"]["a"] == 24 and "open door" not in found
    assert 5 in {r["doc_id"] for r in corpus_queries.benchmark_leaks(spark, folder[0]).collect()}
    judged = {r["page_id"]: r for r in corpus_queries.page_verdicts(spark, folder[0]).collect()}
    assert len(judged) == 41 and judged[40]["host"] == ""


def test_pipeline_drops_bad_copied_and_leaked_documents(spark, folder):
    kept = {r["doc_id"]: r["decoded"] for r in corpus_pipeline.run(spark, folder[0]).collect()}
    assert not {5, 62, 63, 64} & set(kept) and len({0, 60} & set(kept)) == 1
    assert all("example.org" not in text for text in kept.values()) and len(kept) > 30
