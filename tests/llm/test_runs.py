"""Periodic runs against a search over all periods."""

import random

import pytest

from chatterlens.llm.runs import RunFinder, periodic_runs, runs_of


def expected(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        start = 0
        for i in range(p, n + 1):
            if i == n or words[i] != words[i - p]:
                if i - start >= max(12, 2 * p):
                    found.setdefault((start, i), p)
                start = i - p + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[int]:
    """Random words with repeated stretches among them, some of them repeated again."""
    words: list[int] = []
    kinds = rng.choice([1, 2, 3, 50])
    for _ in range(rng.randint(0, 6)):
        words += rng.choices(range(kinds), k=rng.randint(0, 15))
        part = rng.choices(range(kinds), k=rng.randint(1, 20))
        words += (part * rng.randint(1, 6))[: rng.randint(1, 90)]
        if rng.random() < 0.3:
            words += words[-rng.randint(1, 60) :]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_a_search_over_all_periods(seed):
    rng = random.Random(seed)
    for _ in range(300):
        words = made_up_words(rng)
        finder = RunFinder()
        finder.append(words)
        assert finder.runs() == expected(words)


def test_words_may_come_in_any_portions():
    rng = random.Random(9)
    for _ in range(150):
        words, finder, at = made_up_words(rng), RunFinder(), 0
        most = rng.choice([1, 3, 40])
        while at < len(words):
            size = rng.randint(1, most)
            finder.append(words[at : at + size])
            at += size
            if rng.random() < 0.1:
                assert finder.runs() == expected(words[:at])
        assert finder.runs() == expected(words)


def test_long_texts_of_one_word():
    assert runs_of([b"a"] * 300_000) == [(0, 300_000, 1)]
    assert runs_of([b"a", b"b"] * 50_000 + [b"c"] + [b"a"] * 9) == [(0, 100_000, 2)]


def test_texts_are_collapsed(spark):
    texts = ["x " + "a b c " * 5 + "d", "a " * 12, "a " * 11, "no runs\there", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [tuple(r) for r in rows[0].runs] == [(1, 15, 3)] and rows[0].collapsed == "x a b c d"
    assert rows[1].collapsed == "a" and rows[2].collapsed == " ".join("a" * 11)
    assert rows[3].collapsed == "no runs here" and rows[4].runs == [] and rows[4].collapsed == ""


def test_odd_rows(odd_docs, no_docs):
    assert periodic_runs(odd_docs).count() == odd_docs.count()
    assert periodic_runs(no_docs).count() == 0
