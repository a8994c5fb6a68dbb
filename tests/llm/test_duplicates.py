"""Exact and near duplicates against plain-Python versions on small texts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from chatterlens.llm import exact, simhash
from chatterlens.llm.components import connected_components


def texts(n: int = 120) -> dict[int, str]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    found = {i: " ".join(rng.choices(words, k=rng.choice([0, 2, 40, 120]))) for i in range(n)}
    for i in range(n, n + 60):  # copies with one word changed, or with other white space
        copy = found[rng.randrange(n)].split()
        if copy and i % 2:
            copy[rng.randrange(len(copy))] = "changed"
        found[i] = rng.choice([" ", "\n", "  "]).join(copy)
    return found


def test_exact_duplicates_equal_grouping_by_text(spark):
    found = texts()
    groups = defaultdict(list)
    for i, t in found.items():
        groups["".join(t.split())].append(i)
    best = {k: min(v, key=lambda i: (-len(found[i]), i)) for k, v in groups.items()}
    docs = spark.createDataFrame(list(found.items()), "doc_id long, text string").repartition(5)
    rows = exact.exact_duplicates(docs, lambda text: text.decode()).collect()
    assert len(rows) == len(found)
    for r in rows:
        key = "".join(found[r.doc_id].split())
        assert r.description == key
        assert (r.keep_id, r.group_size, r.kept) == (best[key], len(groups[key]), best[key] == r.doc_id)


def test_crowded_prefixes_are_split_further(spark, monkeypatch):
    monkeypatch.setattr(exact, "GROUP_TEXTS", 3)
    rows = [(i, "the same long beginning of every text " + "x" * (i // 2)) for i in range(40)]
    found = exact.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [(i, i - i % 2, 2) for i in range(40)]


def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 20)  # so that bands are split into blocks
    found = texts()
    codes = np.array([simhash.fingerprint(t.encode()) for t in found.values()], np.uint64)
    label = list(range(len(codes)))
    for i in range(len(codes)):
        for j in np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= simhash.MAX_BITS):
            a, b = label[i], label[j]
            label = [min(a, b) if x in (a, b) else x for x in label]
    docs = spark.createDataFrame(list(found.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: rows[i].component_id for i in found} == dict(enumerate(label))
    assert all(int(rows[i].fingerprint, 16) == c for i, c in enumerate(codes.tolist()))


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 62, 30, np.uint64)
    codes = np.unique(rng.choice(centres, 600) ^ (np.uint64(1) << rng.integers(0, 64, 600, np.uint64)))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    label = simhash.spanning_links(len(codes), simhash.close_pairs(codes, 0))
    close = np.bitwise_count(codes[:, None] ^ codes) <= simhash.MAX_BITS
    assert (label[np.nonzero(close)[0]] == label[np.nonzero(close)[1]]).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 if i < 50 else 100 for x in links for i in x}


def test_odd_rows(spark, odd_docs, no_docs):
    assert exact.exact_duplicates(no_docs).count() == simhash.near_duplicates(no_docs).count() == 0
    rows = exact.exact_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count() and sum(r.kept for r in rows) == len({r.keep_id for r in rows})
    assert exact.distinct_documents(odd_docs).columns == odd_docs.columns
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()
    assert simhash.one_per_group(odd_docs).columns == odd_docs.columns


@pytest.mark.parametrize("dedup", [exact.distinct_documents, simhash.one_per_group])
def test_dedup_decides_row_by_row(spark, dedup):
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(5, one, "x"), (5, one, "x"), (None, one, "x"), (7, one, "x"),  # a repeated row, and copies
            (7, two, "y"), (None, "only here", "z"), (None, "only here", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = sorted(map(tuple, dedup(docs).collect()), key=lambda r: r[2])
    assert found == [(5, one, "x"), (7, two, "y"), (None, "only here", "z")]
