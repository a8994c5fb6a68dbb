"""What users call: each job over a small data folder against a plain-Python version, and the whole pipeline."""

import hashlib
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chatterlens.llm import queries

SPACE = re.compile(r"[\x20\x09-\x0D]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, data_root) -> dict[int, str | None]:
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text for r in docs}


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/odd"


def test_exact_duplicates(spark, folder, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(SPACE.sub("", text or ""), []).append(i)
    stays = {text: min(ids, key=lambda i: (-len(texts[i] or ""), i)) for text, ids in groups.items()}
    rows = queries.exact_duplicate_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = SPACE.sub("", texts[r.doc_id] or "")
        assert (r.keep_id, r.group_size, r.kept) == (stays[text], len(groups[text]), stays[text] == r.doc_id)
        assert r.text_sha256 == digest(text)


def test_quality_counts(spark, folder, texts):
    rows = queries.document_quality(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_packed_tokens(spark, folder, texts, tokenizers):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    encoder.encode_special_tokens = True
    rows = queries.packed_documents(spark, folder).collect()
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 1024
    pieces: dict[int, list] = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    assert pieces.keys() == texts.keys()
    for i, found in pieces.items():
        ids = np.array([*encoder.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for start, length, code, total in sorted(found):
            assert (start, total) == (at, len(ids))
            assert code == crc32(ids[at : at + length].tobytes())
            at += length
        assert at == len(ids)


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    holders = {data: i for i, data in sorted(pages.items()) if len(data) >= 1000}
    rows = queries.archived_pages(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        data = pages[r.page_id]
        holder = holders.get(data, r.page_id)
        expected = ("response", None) if holder == r.page_id else ("revisit", holder)
        assert (r.record_type, r.refers_to) == expected
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())


def test_infilled_and_scored_documents(spark, folder, texts):
    rows = queries.infilled_documents(spark, folder).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == {i: digest(t or "") for i, t in texts.items()}
    assert all(r.output_sha256 == r.restored_sha256 for r in rows if r.form == "plain")
    held_out = {i for i in texts if crc32(str(i).encode()) % 10 == 0}
    rows = queries.scored_documents(spark, folder).collect()
    assert {r.doc_id for r in rows if r.held_out} == held_out
    assert all(r.n_tokens == len(WORD.findall(texts[r.doc_id] or "")) + 1 for r in rows)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_run_report(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5 + "y " * 12), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in queries.run_report(docs).collect()}
    assert tuple(found[1])[1:6] == (2, 1, 15, 3, 5000)
    assert found[1].runs_sha256 == digest("1,15,3\n16,12,1\n") and found[1].collapsed_sha256 == digest("x a b c y")
    assert tuple(found[2]) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_pipeline_stage_by_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality rules", "exact dedup", "SimHash near-dedup", "secret scans", "packing"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
        normal = docs.select(F.regexp_replace("text", r"[\x20\x09-\x0D]", ""))
        if name == "exact dedup":
            assert normal.distinct().count() == sizes[-1]
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > 0
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
