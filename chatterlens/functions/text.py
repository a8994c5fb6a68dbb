"""Text cleaning and tokenizing for word counts, as JVM-side column expressions.

The word branch cleans each comment in three regex passes, lower-cases and
splits it at single white-space characters, removes stop words and drops
empty or numeric tokens. Every step is a built-in Spark expression, so the
whole chain stays inside whole-stage code generation and never leaves the JVM.

White space in these patterns is Java's ``\\s``: ASCII space, tab, line feed,
vertical tab, form feed and carriage return only.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Web addresses: www-prefixed, http(s) URLs, or a token's prefix up to its last ".com".
URL_PATTERN = r"www\.\S+|https?://\S+|\S+\.com"
# Every match of the pattern holds one of these.
URL_PARTS = (".com", "www.", "://")
# Runs of anything that is not an ASCII letter, digit or ASCII white space. The characters are listed
# one by one: Java looks such a class up in a table, but tries ranges and "\s" in turn for every character.
SYMBOL_PATTERN = rf"[^ \t\n\x0B\f\r{ascii_letters}{digits}]+"
# A run of three or more equal characters ("." skips line feeds and carriage returns).
REPEAT_PATTERN = r"(.)\1{2,}"

# What "\s" matches.
WHITE_SPACE = " \t\n\x0b\f\r"

# Words the project adds to Spark ML's English stop-word list.
EXTRA_STOP_WORDS = ("lol", "cant", "dont", "im", "doesnt")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(text: Column | str) -> Column:
    """Delete web addresses, then trim spaces (U+0020 only).

    Only texts that hold a part of an address are searched for the pattern.
    """
    t = _col(text)
    hinted = reduce(or_, [t.contains(part) for part in URL_PARTS])
    return F.trim(F.when(hinted, F.regexp_replace(t, URL_PATTERN, "")).otherwise(t))


def strip_symbols(text: Column | str) -> Column:
    """Delete every character except ASCII letters, digits and white space, then trim."""
    return F.trim(F.regexp_replace(_col(text), SYMBOL_PATTERN, ""))


def strip_repeats(text: Column | str) -> Column:
    """Delete each maximal run of 3+ equal characters in one pass, then trim."""
    return F.trim(F.regexp_replace(_col(text), REPEAT_PATTERN, ""))


def clean_text(body: Column | str) -> Column:
    """The three cleaning passes of the word branch, in order."""
    return strip_repeats(strip_symbols(strip_urls(body)))


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at each single white-space character.

    Follows Java's ``String.split``: adjacent white space gives empty tokens,
    a leading one is kept, trailing empty tokens are dropped, and an empty
    text gives one empty token.
    """
    t = F.lower(_col(text))
    filled = F.rtrim(t, F.lit(WHITE_SPACE))
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(filled == "", F.array().cast("array<string>"))
        .otherwise(F.split(filled, r"\s", -1))
    )


def default_stop_words() -> list[str]:
    """Spark ML's default English stop words plus the project's extra words.

    Needs an active Spark session, since the list ships inside Spark ML.
    """
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english")) + list(EXTRA_STOP_WORDS)


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Remove every token equal to a stop word, keeping order and repeats.

    ``isin`` over a literal list becomes a hash-set lookup (InSet) in the plan.
    """
    words = sorted(set(stop_words))
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def drop_empty_and_numeric(words: Column | str) -> Column:
    """Drop empty tokens and tokens made only of digits and white space.

    Tokens split at white space hold none, so a token is numeric when
    deleting its digits leaves nothing; ``translate`` does that without a regex.
    """
    return F.filter(
        _col(words),
        lambda t: t.isNotNull() & (t != "") & (F.translate(t, "0123456789", "") != ""),
    )


def content_words(body: Column | str, stop_words: Iterable[str]) -> Column:
    """The countable words of a comment: clean, tokenize, remove stop words, drop junk.

    A null or empty body gives an empty list.
    """
    words = drop_empty_and_numeric(remove_stop_words(tokenize(clean_text(body)), stop_words))
    return F.coalesce(words, F.array().cast("array<string>"))


def with_content_words(
    df: DataFrame, stop_words: Iterable[str], name: str, body: str = "body", unfiltered: str | None = None
) -> DataFrame:
    """Add ``content_words`` as a column, with cleaning and splitting done once per row.

    Each step refers to the one before it by name; written as one expression,
    the cleaning would run again for every use of its result. The lists come
    out of a one-row ``inline`` generator, so that the filter on empty lists
    which Spark adds to an ``explode`` stays above them and repeats none of
    these steps. ``unfiltered`` also keeps the list as it is before empty and
    numeric tokens are dropped.
    """
    staged = df.withColumn("_clean", clean_text(body)).withColumn("_tokens", tokenize("_clean"))
    staged = staged.withColumn("_left", remove_stop_words("_tokens", stop_words))
    words = F.coalesce(drop_empty_and_numeric("_left"), F.array().cast("array<string>")).alias(name)
    lists = [words, F.col("_left").alias(unfiltered)] if unfiltered else [words]
    kept = [c for c in df.columns if c not in (name, unfiltered)]
    return staged.select(*kept, F.inline(F.array(F.struct(*lists))))


def adjacent_pairs(words: Column | str) -> Column:
    """Adjacent word pairs joined by one space: n words give n - 1 pairs.

    Pass a column reference: the list is read three times.
    """
    w = _col(words)
    pairs = F.zip_with(
        w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b))
    )
    return F.coalesce(F.filter(pairs, lambda p: p.isNotNull()), F.array().cast("array<string>"))
