"""Rule-based lexicon sentiment scoring as a Spark column expression.

The scorer follows the valence-sum method of Hutto and Gilbert (VADER,
ICWSM 2014): look up each token's valence in a lexicon, adjust it for
capitals, degree words and negation in the three tokens before it, weigh
the halves of a sentence around the first "but", add emphasis for "!" and
"?", and normalise the sum into [-1, 1].

Everything runs in-row with array higher-order functions, so scoring needs
no shuffle, no Python worker and no state, and the same expression works on
batch tables and in append-mode streams. The lexicon and the modifier words
are fixed lookup tables; they are embedded in the plan as a constant
array of small hash buckets (a literal map is searched linearly, a bucket
holds a handful of entries). Their size is checked against ``MAX_INLINE_ENTRIES``
before they are embedded.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from string import punctuation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INLINE_ENTRIES = 1_000_000  # some 50 MB in the plan

# Constants of the published method.
CAPS_INCREMENT = 0.733  # an upper-case word in mixed-case text
DEGREE_INCREMENT = 0.293  # a booster (away from zero) or dampener (towards zero)
NEGATION_SCALAR = -0.74
DISTANCE_FACTORS = (1.0, 0.95, 0.9)  # look-back distances 1, 2 and 3
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_INCREMENT, EXCLAMATION_MAX = 0.292, 4
QUESTION_INCREMENT, QUESTION_MAX_INCREMENT = 0.18, 0.96
NORMALIZATION_ALPHA = 15.0
SCORE_PLACES = 4

# Tag thresholds shared by comments, words and headline figures.
POSITIVE_THRESHOLD = 0.05
NEGATIVE_THRESHOLD = -0.05

# White space as Python's str.split() sees it (Unicode White_Space plus \x1c-\x1f).
WHITESPACE_RUN = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}]+"
)
# The same for ASCII text; Java looks this class up in a table, but tries the parts of the other one in turn.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r\x1c\x1d\x1e\x1f]+"

ENTRIES_PER_BUCKET = 2


def sentiment_tag(score: Column | str) -> Column:
    """positive at 0.05 or more, negative at -0.05 or less, else neutral (null too)."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s >= POSITIVE_THRESHOLD, F.lit("positive"))
        .when(s <= NEGATIVE_THRESHOLD, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


@dataclass(frozen=True)
class InlineLookup:
    """A string-keyed constant map split into hash buckets inside the plan."""

    buckets: Column
    n_buckets: int

    def __call__(self, key: Column) -> Column:
        bucket = F.get(self.buckets, F.pmod(F.hash(key), F.lit(self.n_buckets)))
        return bucket[key]


def inline_lookup(df: DataFrame, key: str, value: str, value_type: str) -> InlineLookup:
    """Build an ``InlineLookup`` from a small key/value table.

    The table belongs to a language, not to the data: it does not grow with the
    comments, so it can stand in the plan as a constant. One that is too large
    for that is refused. Of entries with the same key the largest value counts.
    """
    df = df.groupBy(key).agg(F.max(value).alias(value))
    n = df.count()
    if n > MAX_INLINE_ENTRIES:
        raise ValueError(f"{n} entries are too many to embed in a plan; at most {MAX_INLINE_ENTRIES} are")
    n_buckets = max(1, n // ENTRIES_PER_BUCKET)
    rows = (
        df.where(F.col(key).isNotNull())
        .select(
            F.pmod(F.hash(F.col(key)), F.lit(n_buckets)).alias("b"),
            F.col(key).alias("k"),
            F.col(value).alias("v"),
        )
        .groupBy("b")
        .agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("m"))
        .collect()
    )
    buckets: list[dict] = [{} for _ in range(n_buckets)]
    for r in rows:
        buckets[r["b"]] = dict(r["m"])
    literal = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>")
    return InlineLookup(literal, n_buckets)


@dataclass(frozen=True)
class SentimentModel:
    """Lexicon valences and modifier kinds ready for scoring."""

    valence: InlineLookup
    kind: InlineLookup

    @classmethod
    def from_tables(cls, lexicon: DataFrame, modifiers: DataFrame) -> SentimentModel:
        return cls(
            valence=inline_lookup(lexicon, "token", "valence", "double"),
            kind=inline_lookup(modifiers, "word", "kind", "string"),
        )


def _tokens(body: Column) -> Column:
    """Split at white space, strip edge punctuation unless under 2 characters
    would remain, and drop tokens shorter than 2 characters."""
    ascii_only = F.length(body) == F.octet_length(body)
    split = F.when(ascii_only, F.split(body, ASCII_WHITESPACE_RUN)).otherwise(F.split(body, WHITESPACE_RUN))

    def stripped(t: Column) -> Column:
        bare = F.btrim(t, F.lit(punctuation))
        return F.when(F.length(bare) < 2, t).otherwise(bare)

    kept = F.transform(split, stripped)
    return F.filter(kept, lambda t: F.length(t) >= 2)


def lexicon_words(body: Column | str, model: SentimentModel) -> Column:
    """The tokens that carry a valence of their own, in lower case, as an array of (word, valence)."""
    body = F.col(body) if isinstance(body, str) else body

    def entry(t: Column) -> Column:
        word = F.lower(t)
        valence = F.when(model.kind(word).isNull(), model.valence(word))
        return F.struct(word.alias("word"), valence.alias("valence"))

    return F.filter(F.transform(_tokens(body), entry), lambda e: e["valence"].isNotNull())


def _is_upper(t: Column, lowered: Column | None = None) -> Column:
    # Python's str.isupper(): some cased character and no lower-case one.
    low = F.lower(t) if lowered is None else lowered
    return (t != low) & (t == F.upper(t))


def _away(v: Column, amount: float) -> Column:
    return F.when(v > 0, F.lit(amount)).otherwise(F.lit(-amount))


_STAGES = ("_s_tokens", "_s_words", "_s_info", "_s_cap", "_s_val", "_s_but", "_s_total", "_s_emph", "_s_sum")


def add_sentiment_score(
    df: DataFrame,
    model: SentimentModel,
    body: str = "body",
    out: str = "sentiment_score",
    keep_tokens: bool = False,
) -> DataFrame:
    """Add the sentiment score in [-1, 1] of the raw ``body``; a null body scores null.

    The scorer is built as successive columns, each stage referring to the
    previous one by name, so the plan stays small and every stage is
    evaluated once per row.
    """
    b = F.col(body)
    staged = df.withColumn("_s_tokens", _tokens(b))
    staged = staged.withColumn("_s_words", F.transform("_s_tokens", F.lower))

    def entry(word: Column, i: Column) -> Column:
        """What scoring needs to know of a token; null for the many that have no part in it."""
        lex, kind = model.valence(word), model.kind(word)
        up = _is_upper(F.get("_s_tokens", i), word)
        known = F.struct(word.alias("l"), lex.alias("lex"), kind.alias("kind"), up.alias("up"))
        return F.when(lex.isNotNull() | kind.isNotNull() | up | word.contains("n't"), known)

    staged = staged.withColumn("_s_info", F.transform("_s_words", entry))
    n_upper = F.aggregate(
        F.col("_s_info"), F.lit(0), lambda acc, x: acc + F.when(x["up"], 1).otherwise(0)
    )
    staged = staged.withColumn("_s_cap", (n_upper > 0) & (n_upper < F.size("_s_info")))
    staged = staged.withColumn("_s_val", _valences(F.col("_s_info"), F.col("_s_cap")))
    staged = staged.withColumn("_s_but", F.array_position("_s_words", "but"))
    but_at = F.col("_s_but")
    weighted = F.when(but_at == 0, F.col("_s_val")).otherwise(
        F.transform(
            "_s_val",
            lambda v, i: F.when(i + 1 < but_at, v * BUT_BEFORE).when(i + 1 > but_at, v * BUT_AFTER).otherwise(v),
        )
    )
    # Most tokens have no valence, and zeros change no sum.
    staged = staged.withColumn("_s_total", compensated_sum(F.filter(weighted, lambda v: v != 0)))
    n_excl = F.length(b) - F.length(F.replace(b, F.lit("!"), F.lit("")))
    n_quest = F.length(b) - F.length(F.replace(b, F.lit("?"), F.lit("")))
    emphasis = F.least(n_excl, F.lit(EXCLAMATION_MAX)) * EXCLAMATION_INCREMENT + (
        F.when(n_quest > 3, F.lit(QUESTION_MAX_INCREMENT))
        .when(n_quest > 1, n_quest * QUESTION_INCREMENT)
        .otherwise(F.lit(0.0))
    )
    staged = staged.withColumn("_s_emph", emphasis)
    total = F.col("_s_total")
    staged = staged.withColumn(
        "_s_sum",
        F.when(total > 0, total + F.col("_s_emph"))
        .when(total < 0, total - F.col("_s_emph"))
        .otherwise(total),
    )
    s_ = F.col("_s_sum")
    score = F.bround(s_ / F.sqrt(s_ * s_ + F.lit(NORMALIZATION_ALPHA)), SCORE_PLACES)
    staged = staged.withColumn(out, F.when(b.isNull(), F.lit(None).cast("double")).otherwise(score))
    if keep_tokens:
        # Lower-cased tokens and their valences after capitals, degree words and negation.
        staged = staged.withColumn("token_words", F.col("_s_words"))
        staged = staged.withColumn("token_valences", F.col("_s_val"))
    return staged.drop(*_STAGES)


def compensated_sum(values: Column) -> Column:
    """Sum of a double array with Neumaier's compensation, as Python's ``sum`` adds floats.

    Valences such as -0.6, -2.1 and 2.7 cancel to a tiny non-zero remainder
    in exact binary arithmetic; a plain left-to-right sum can round it to zero.
    """
    zero = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("c"))

    def step(acc: Column, x: Column) -> Column:
        t = acc["s"] + x
        c = acc["c"] + F.when(F.abs(acc["s"]) >= F.abs(x), (acc["s"] - t) + x).otherwise(
            (x - t) + acc["s"]
        )
        return F.struct(t.alias("s"), c.alias("c"))

    return F.aggregate(values, zero, step, lambda acc: acc["s"] + acc["c"])


def _valences(info: Column, cap_diff: Column) -> Column:
    """Valence of each token after capitals, degree words and negation."""

    def degree_step(v: Column, y: Column, d: Column) -> Column:
        acts = y.isNotNull() & y["lex"].isNull()
        is_degree = y["kind"].isin("booster", "dampener")
        scalar = (
            F.when(y["kind"] == "booster", F.lit(DEGREE_INCREMENT))
            .when(y["kind"] == "dampener", F.lit(-DEGREE_INCREMENT))
            .otherwise(F.lit(0.0))
        )
        scalar = F.when(v < 0, -scalar).otherwise(scalar)
        scalar = F.when(
            is_degree & y["up"] & cap_diff, scalar + _away(v, CAPS_INCREMENT)
        ).otherwise(scalar)
        factor = (
            F.when(d == 1, F.lit(DISTANCE_FACTORS[0]))
            .when(d == 2, F.lit(DISTANCE_FACTORS[1]))
            .otherwise(F.lit(DISTANCE_FACTORS[2]))
        )
        moved = v + scalar * factor
        negated = (y["kind"] == "negator") | y["l"].contains("n't")
        moved = F.when(negated, moved * F.lit(NEGATION_SCALAR)).otherwise(moved)
        return F.when(acts, moved).otherwise(v)

    def token_valence(x: Column, i: Column) -> Column:
        base = x["lex"] + F.when(x["up"] & cap_diff, _away(x["lex"], CAPS_INCREMENT)).otherwise(0.0)
        adjusted = F.aggregate(
            F.array(F.lit(1), F.lit(2), F.lit(3)),
            base,
            lambda v, d: degree_step(v, F.get(info, i - d), d),
        )
        counted = x["lex"].isNotNull() & x["kind"].isNull()
        return F.when(counted, adjusted).otherwise(F.lit(0.0))

    return F.transform(info, token_valence)


def with_sentiment(
    df: DataFrame,
    model: SentimentModel,
    body: str = "body",
    score: str = "sentiment_score",
    tag: str = "sentiment_tag",
) -> DataFrame:
    """Add the lexicon score and its tag for the ``body`` column."""
    scored = add_sentiment_score(df, model, body=body, out=score)
    return scored.withColumn(tag, sentiment_tag(F.col(score)))
