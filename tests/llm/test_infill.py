"""Rearranged texts against a regular expression and by putting them together again."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from chatterlens.llm import infill

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    units = ["a", "é", "漢", "🎉", "\x00", "\x1f", "\x0e", "\x08", "!", "\x7f", " ", " ", "\t", "\n", "\x0b", "\r", "\xa0", "\x85", "<"]
    texts = ["".join(rng.choices(units, k=rng.randint(0, 60))) for _ in range(600)]
    return [*texts, None, "", " ", "a", "has <P> in it", "12345678", "1234567 ", "a" * 70_000, " b" * 9_000]


def test_word_ends_equal_an_expression():
    for text in made_up_texts():
        text = text or ""
        ends = infill.word_ends(text.encode())
        so_far = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
        words = WORD.findall(text)
        assert so_far[-1] == len(words)
        for k in range(0, len(words) + 1, max(1, len(words) // 50)):
            assert infill.place_of(ends, so_far, k) == len("".join(words[:k]).encode())


def expected(i: int, text: str) -> tuple:
    digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    words = WORD.findall(text)
    n = len(words)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(words[:a]), "".join(words[a:b]), "".join(words[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = infill.fill_in_middle(docs).withColumn("back", infill.restored()).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.back == text
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)


def test_odd_rows(odd_docs, no_docs):
    assert infill.fill_in_middle(no_docs).count() == 0
    rows = infill.fill_in_middle(odd_docs).withColumn("back", infill.restored())
    assert rows.count() == odd_docs.count()
    assert rows.where(F.col("doc_id").isNull()).first()["back"] == "a"
