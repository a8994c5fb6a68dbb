"""Quality rules: fixed limits on document statistics, then gradient-boosted trees learned from labels.

The trees are fitted on a bounded sample of labelled documents, with the
direction of chosen statistics held fixed (more symbols can never make a
document better). They are flattened into numpy arrays of nodes, so a task
scores a whole batch of documents with a few array operations per tree level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.batches import texts_of

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
WINDOW = 5

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, with the direction in which a statistic may move the quality score (0: either).
FEATURES = {
    "symbols_per_char": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "upper_share": -1,
    "mark_share": -1,
    "digit_share": 0,
    "word_length": 0,
    "log_words": 0,
    "distinct_share": 0,
    "words_per_line": 0,
}
#: Labelled documents used for fitting, at most.
MAX_TRAINING_ROWS = 20_000


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside a window of consecutive words that occurs more than once, its first occurrence included."""
    if len(words) <= window:
        return 0
    shifted = [words[i:] for i in range(window)]
    counts = Counter(zip(*shifted))
    total = len(words) - window + 1
    if len(counts) == total:
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.fromiter((counts[w] > 1 for w in zip(*shifted)), bool, total)
    edges[:total] += starts
    edges[window:] -= starts
    return int((np.cumsum(edges[:-1]) > 0).sum())


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The base counts and the tree features of one whole text."""
    words = text.split()  # for bytes, white space is exactly WHITE_SPACE
    n = len(words)
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    code_points = int(chars.sum() - chars[0x80:0xC0].sum())
    word_chars = code_points - int(chars[list(WHITE_SPACE)].sum())
    symbols = int(chars[list(SYMBOLS)].sum())
    lines = [x for x in text.split(b"\n") if x.strip(WHITE_SPACE)]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    upper, digits = int(chars[65:91].sum()), int(chars[48:58].sum())
    marks = int(chars[33:48].sum() + chars[58:65].sum() + chars[91:97].sum() + chars[123:127].sum())
    per_char, per_word = 1 / max(word_chars, 1), 1 / max(n, 1)
    return [n, word_chars, symbols, dup_lines, repeats], [
        symbols * per_char,
        dup_lines / max(len(lines), 1),
        repeats * per_word,
        upper * per_char,
        marks * per_char,
        digits * per_char,
        word_chars * per_word,
        float(np.log1p(n)),
        len(set(words)) * per_word,
        n / max(len(lines), 1),
    ]


# --- gradient-boosted trees ----------------------------------------------------


@dataclass(frozen=True)
class BoostedTrees:
    """All trees in shared node arrays; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of label 1."""
        rows, score = np.arange(len(x)), np.full(len(x), self.base)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                below = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(below, self.left[node], self.right[node])
            score += self.value[node]
        return score


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    directions: Iterable[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    smoothing: float = 1.0,
    min_rows: int = 5,
) -> BoostedTrees:
    """Fit boosted trees to 0/1 labels by Newton steps on quantile bins.

    ``directions`` holds one sign per feature: with 1 the score never falls
    as the feature grows, with -1 it never rises. A split that breaks its
    sign is skipped, and the middle of the two new values bounds all that
    stands below either side.
    """
    directions = list(directions)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(y), base)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []

    def leaf(value: float) -> int:
        nodes.append([0, np.inf, len(nodes), len(nodes), value])
        return len(nodes) - 1

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        total_g, total_h = g[rows].sum(), h[rows].sum()
        node = leaf(rate * float(np.clip(-total_g / (total_h + smoothing), low, high)))
        best_gain, best = 1e-6, None
        for f in range(x.shape[1]) if level < depth and len(rows) >= 2 * min_rows else ():
            k, width = binned[rows, f], len(cuts[f]) + 1
            left_g, left_h, left_n = (
                np.cumsum(np.bincount(k, w, width))[:-1] for w in (g[rows], h[rows], None)
            )
            left = np.clip(-left_g / (left_h + smoothing), low, high)
            right = np.clip(-(total_g - left_g) / (total_h - left_h + smoothing), low, high)
            gain = left_g**2 / (left_h + smoothing) + (total_g - left_g) ** 2 / (total_h - left_h + smoothing)
            gain = gain - total_g**2 / (total_h + smoothing)
            allowed = (left_n >= min_rows) & (len(rows) - left_n >= min_rows) & (directions[f] * (right - left) >= 0)
            gain = np.where(allowed, gain, -np.inf)
            if len(gain) and gain.max() > best_gain:
                cut = int(gain.argmax())
                best_gain, best = float(gain[cut]), (f, cut, float(left[cut] + right[cut]) / 2)
        if best:
            f, cut, middle = best
            goes_left = binned[rows, f] <= cut
            sides = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high),) * 2}
            bounds = sides[directions[f]]
            nodes[node][0], nodes[node][1] = f, cuts[f][cut]
            nodes[node][2] = grow(rows[goes_left], g, h, level + 1, *bounds[0])
            nodes[node][3] = grow(rows[~goes_left], g, h, level + 1, *bounds[1])
        return node

    def flattened(which: list[int], start: float) -> BoostedTrees:
        feature, threshold, left, right, value = map(np.array, zip(*nodes))
        return BoostedTrees(
            np.array(which), feature.astype(int), threshold, left.astype(int), right.astype(int), value, depth, start
        )

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0, -np.inf, np.inf))
        score += flattened(roots[-1:], 0.0).score(x)
    return flattened(roots, base)


# --- Spark ----------------------------------------------------------------------


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees | None:
    """Fit the trees on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without a label or an id are left out. Without both kinds of label
    there is nothing to learn, and the result is None: the limits decide alone.
    """
    sample = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .dropna()
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t)[1] for t in texts_of(batch)]
            yield pa.record_batch(
                [pa.array(rows, pa.list_(pa.float64())), batch.column("quality")], names=["features", "quality"]
            )

    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .join(F.broadcast(sample), "doc_id")  # max_rows rows of two numbers
        .select("text", "quality")
        .mapInArrow(features, "features array<double>, quality int")
        .toPandas()
    )
    if rows["quality"].nunique() < 2:
        return None
    order = np.lexsort(np.stack(rows["features"]).T)  # tasks end in any order
    x, y = np.stack(rows["features"])[order], (rows["quality"].to_numpy()[order] > 0).astype(float)
    return fit_trees(x, y, FEATURES.values())


def judge(texts: list[bytes], model: BoostedTrees | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Base counts, failures of the limits and final verdicts for a batch of texts."""
    found = [statistics(t) for t in texts]
    counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(BASE))
    failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
    kept = ~failed
    if model is not None and len(texts):
        kept &= model.score(np.array([f for _, f in found])) >= 0
    return counts, failed, kept


def quality_verdicts(docs: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """One row per document: its counts, whether the fixed limits reject it, and whether it is kept.

    A null text counts as empty and so fails; a repeated row gets a verdict
    each time; a null id stays null; an empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, kept = judge(texts_of(batch), model)
            columns = [batch.column("doc_id"), *(pa.array(c) for c in counts.T), pa.array(failed), pa.array(kept)]
            yield pa.record_batch(columns, names=["doc_id", *BASE, "base_failed", "kept"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in BASE) + ", base_failed boolean, kept boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def keep_good_documents(docs: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """The documents that pass, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(texts_of(batch), model)[2]))

    return docs.mapInArrow(run, docs.schema)
