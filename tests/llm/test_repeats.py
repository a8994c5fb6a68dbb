"""Repeated byte strings and passages against plain-Python versions."""

import random

import pytest

from chatterlens.llm import exact, repeats
from chatterlens.llm.suffix_array import sorted_suffixes, suffix_array, without_repeated_bytes
from chatterlens.llm.suffix_tree import WORDS, deep_nodes, without_repeated_passages


def expected(found: dict[int, list | bytes], width: int = 50) -> dict[int, list[bool]]:
    first, gone = {}, {}
    for i in sorted(found):
        gone[i] = [False] * len(found[i])
        for s in range(len(found[i]) - width + 1):
            if first.setdefault(tuple(found[i][s : s + width]), i) < i:
                gone[i][s : s + width] = [True] * width
    return gone


def texts() -> dict[int, str]:
    rng = random.Random(8)
    words = [f"{chr(97 + i % 26)}{i}" for i in range(500)]
    shared = [" ".join(rng.choices(words, k=k)) for k in (20, 55, 90)]
    found = {i: " ".join([*rng.choices(words, k=30), rng.choice(shared), *rng.choices(words, k=30)]) for i in range(30)}
    return found | {30: found[3], 31: "ab " * 200, 32: "b ab" * 150, 33: "", 34: None}


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for _ in range(500):
        text = bytes(rng.choices(b"abc"[: rng.randint(1, 3)], k=rng.randint(0, 40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("remove, split", [(without_repeated_bytes, bytes), (without_repeated_passages, bytes.split)])
def test_repeats_equal_a_scan_of_all_windows(spark, remove, split):
    parts = {i: split((t or "").encode()) for i, t in texts().items()}
    gone = expected(parts)
    rows = remove(spark.createDataFrame(list(texts().items()), "doc_id long, text string").repartition(3)).collect()
    assert len(rows) == len(parts)
    for r in rows:
        rest = [u for u, g in zip(parts[r.doc_id], gone[r.doc_id]) if not g]
        assert r.n_removed == sum(gone[r.doc_id])
        assert bytes(r.kept) == (bytes(rest) if split is bytes else b" ".join(rest))


@pytest.mark.parametrize("remove, split", [(without_repeated_bytes, bytes), (without_repeated_passages, bytes.split)])
def test_crowded_anchors_are_split(spark, monkeypatch, remove, split):
    monkeypatch.setattr(repeats, "CROWDED", 60)
    monkeypatch.setattr(exact, "GROUP_TEXTS", 3)
    test_repeats_equal_a_scan_of_all_windows(spark, remove, split)


def test_no_search_gets_all_windows_of_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 500)

    def search(pieces, counts):
        assert len(pieces) < 1500
        return deep_nodes(pieces, counts)

    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, f"{' '.join(f'a{i}x{k}' for k in range(30))} {passage} z{i}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"  # small groups share a search up to the end of a batch
    before = spark.conf.get(size)
    spark.conf.set(size, 200)
    try:
        found = repeats.without_repeats(docs, WORDS, search, lambda text, gone: (gone.tolist(),), "gone array<boolean>")
        gone = {r.doc_id: r.gone for r in found.collect()}
    finally:
        spark.conf.set(size, before)
    for i in range(2000):
        assert gone[i] == [i > 0 and 30 <= k < 90 for k in range(91)]


@pytest.mark.parametrize("remove", [without_repeated_bytes, without_repeated_passages])
def test_odd_rows(remove, odd_docs, no_docs):
    assert remove(no_docs).count() == 0
    assert remove(odd_docs).count() == odd_docs.count()


def test_suffixes_that_agree_to_a_depth_share_a_rank():
    rng = random.Random(2)
    for _ in range(500):
        text = bytes(rng.choices(b"ab", k=rng.randint(0, 40)))
        starts = sorted({text[i : i + 9] for i in range(len(text))})
        _, ranks = sorted_suffixes(text, 9)
        assert ranks.tolist() == [starts.index(text[i : i + 9]) + 1 for i in range(len(text))]


def test_copies_do_not_crowd_an_anchor(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 20)

    def split(*_):
        raise AssertionError("copies were dealt window by window")

    monkeypatch.setattr(repeats, "_split_anchors", split)
    text = " ".join(f"p{i}" for i in range(60))
    rows = without_repeated_bytes(spark.createDataFrame([(i, text) for i in range(100)], "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in rows.collect()} == {i: len(text) * (i > 0) for i in range(100)}


def test_no_text_is_shuffled_after_it_was_dealt(spark):
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, -1)
    try:
        found = without_repeated_bytes(spark.createDataFrame(list(texts().items()), "doc_id long, text string"))
        plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set(size, before)
    assert any("texts" in line for line in plan)
    assert not [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(block" in line and "texts" in below]


def test_whole_copies_of_an_earlier_text_go(spark):
    text = " ".join(f"p{i}" for i in range(60))
    rows = [(5, text), (5, text), (3, text), (3, text), (None, text), (8, "short"), (9, "short"), (7, f"{text} end")]
    found = without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    gone = sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in found)
    n = len(text)
    assert gone == [(0, 0, 0), (3, 0, 0), (3, 0, 0), (5, n, 1), (5, n, 1), (7, n, 1), (8, 0, 0), (9, 0, 0)]
