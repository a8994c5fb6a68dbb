"""Backoff scores against a plain-Python model."""

import gc
import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatterlens.llm import katz
from chatterlens.llm.katz import UNSEEN, discounts, katz_scores


def made_up_texts(n: int = 400) -> dict[int, str | None]:
    """Walks over a few hundred words in which each word prefers some successors."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["É", "Abc", "abc"]
    after = {w: rng.choices(words, k=6) for w in words}
    texts: dict[int, str | None] = {}
    for i in range(n):
        walk = [rng.choice(words)]
        for _ in range(rng.randint(0, 60)):
            walk.append(rng.choice(after[walk[-1]]) if rng.random() < 0.85 else rng.choice(words))
        texts[i] = rng.choice([" ", "\t", "  "]).join(walk)
    return texts | {n: None, n + 1: " ", n + 2: "never seen words", n + 10: "w1 " * 300}


def factor(count: int, factors) -> float:
    return factors[count] if count <= 5 else 1.0


def plain_model(texts: dict[int, str | None]):
    """The conditional probability of each word and the probability of single words, by the textbook formulas."""
    tokens = {i: [*(t or "").encode().lower().split(), "end"] for i, t in texts.items()}
    learned = [t for i, t in tokens.items() if i % 10]
    single = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip(["start", *t[:-1]], t))
    behind: dict = {}
    for (a, b), c in pairs.items():
        behind.setdefault(a, {})[b] = c
    total = sum(single.values())
    f1, f2 = (discounts([sum(c == r for c in x.values()) for r in range(1, 7)]) for x in (single, pairs))
    known = {w: factor(c, f1) * c / (total + UNSEEN) for w, c in single.items()}
    unknown = 1 - sum(known.values())

    def probability(a, b) -> float:
        seen = behind.get(a, {})
        size = sum(seen.values()) + UNSEEN
        if b in seen:
            return factor(seen[b], f2) * seen[b] / size
        left = 1 - sum(factor(c, f2) * c / size for c in seen.values())
        return left / (1 - sum(known[w] for w in seen)) * known.get(b, unknown)

    return tokens, single, known, probability


@pytest.mark.parametrize("block, words, pairs", [(2_000_000, 20_000_000, 1_000_000), (700, 2_000, 90)])
def test_scores_equal_a_plain_model(spark, monkeypatch, block, words, pairs):
    monkeypatch.setattr(katz, "BLOCK_WORDS", block)
    monkeypatch.setattr(katz, "WORD_GROUP", words)
    monkeypatch.setattr(katz, "PAIR_GROUP", pairs)
    texts = made_up_texts()
    tokens, single, known, probability = plain_model(texts)
    for a in ("start", b"w1", b"w7", b"unheard"):  # all that may follow adds up to one
        assert math.isclose(sum(probability(a, b) for b in [*known, "unheard"]), 1)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = katz_scores(docs, F.col("doc_id") % 10 != 0).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    total, held_out, base = sum(single.values()), 0.0, 0.0
    for r in rows:
        mine = tokens[r.doc_id]
        assert (r.learned, r.n_tokens, r.train_tokens) == (r.doc_id % 10 != 0, len(mine), total)
        assert r.n_known == sum(w in single for w in mine)
        plain = sum(math.log10((single[w] + 0.1) / (total + 0.1 * (len(single) + 1))) for w in mine)
        assert math.isclose(r.base_score, plain, rel_tol=1e-9)
        score = sum(math.log10(probability(*p)) for p in zip(["start", *mine[:-1]], mine))
        assert math.isclose(r.score, score, rel_tol=1e-6)
        if not r.learned:
            held_out, base = held_out + r.score, base + r.base_score
    assert held_out > 0.8 * base  # texts never learned are far more probable than by single words


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = katz_scores(docs, F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens, r.score) for r in rows] == [(0, 0, 0.0)] * 2


def test_odd_rows(odd_docs, no_docs):
    rows = katz_scores(odd_docs, F.col("doc_id") > 1).collect()
    assert len(rows) == odd_docs.count() and all(r.score < 0 for r in rows)
    assert katz_scores(no_docs, F.lit(True)).count() == 0


def test_closed_blocks_leave_no_words_in_memory(monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_WORDS", 3)
    columns = {"doc_id": range(20), "learns": [True] * 20, "text": [f"w{i} a b" for i in range(20)]}
    texts = pa.record_batch({name: pa.array(column) for name, column in columns.items()})
    held = lambda: sum(type(o) is defaultdict for o in gc.get_objects())
    gc.collect()
    gc.disable()
    try:
        before = held()
        assert sum(len(block) for block in katz._blocks(iter([texts]))) == 20
        assert held() == before
    finally:
        gc.enable()
