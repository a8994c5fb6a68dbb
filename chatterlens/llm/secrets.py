"""Finding credentials in text, with a trigram index that spares most regular expressions.

From each rule's expression follow the three-letter strings that every match
must contain, as alternatives of sets. An inverted index lists, for each such
trigram, the documents that contain it. Intersecting the lists of a set gives
the only documents in which the rule can match, and only there is its
expression run. A rule without mandatory trigrams runs on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A pattern with more alternative spellings than this is not spelt out further.
MAX_SPELLINGS = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the shortest match (or group of it) that counts."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    # Both match whole runs, so the least length can stand in the expression.
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: A private key from its first line to its last. Where the last line is missing, the key's headers and long
#: runs of base64 are taken, and then one shorter run that fills its line or ends in padding.
#: The repeats give nothing back, so a text of any length needs no deep stack.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:"
    r"[^-]*+(?:-{1,4}+[^-]++)*+-{5,6}END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|"
    r"""(?:[\s"'>#*|,]*+(?:Proc-Type: ?4,ENCRYPTED|DEK-Info: ?[A-Z0-9-]+,[0-9A-Fa-f]+|[A-Za-z0-9+/=\\]{16,}+))*+"""
    r"(?:[ \t]*+\r?\n?[ \t]*+[A-Za-z0-9+/\\]{1,15}+(?:=++|(?![ \t]*+[^\s])))?+)"
)
MORE_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("hosting_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

_GAP = "\n\0\n"  # stands between literal runs; no trigram spans it


def _spellings(items) -> list[str]:
    """Every way to spell a parsed expression's literal parts, with gaps for what is not literal."""
    found = [""]
    for kind, value in items:
        if kind is op.LITERAL:
            options = [chr(value)]
        elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
            options = [chr(c) for _, c in value]
        elif kind is op.BRANCH:
            options = [s for branch in value[1] for s in _spellings(branch)]
        elif kind is op.SUBPATTERN:
            options = _spellings(value[-1])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, inner = value
            options = _spellings(inner) if most == 1 or least else [_GAP]
            options = options if most == 1 else [s + _GAP for s in options]
            options = options + [""] * (least == 0 and most == 1)
        elif kind is op.AT:
            options = [""]
        else:
            options = [_GAP]
        if len(found) * len(options) > MAX_SPELLINGS:
            options = [_GAP]
        found = [a + b for a in found for b in options]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match contains in full; empty if there is no such bound."""
    sets = set()
    for spelling in _spellings(_parser.parse(pattern)):
        runs = spelling.lower().split(_GAP)
        sets.add(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, rules): for each document in which indexed rules can match, those rules as bits."""
    spark = docs.sparkSession
    queries = [
        (trigram, alternative, 1 << bit, (1 << len(trigrams)) - 1, 1 << k)
        for k, rule in enumerate(rules)
        for alternative, trigrams in enumerate(trigram_query(rule.pattern), MAX_SPELLINGS * k)
        for bit, trigram in enumerate(sorted(trigrams))
    ]
    query_table = spark.createDataFrame(queries, "trigram string, alternative int, bit long, full long, rule long")
    # The first generator keeps Spark from lower-casing the text once for each trigram.
    lowered = docs.select(F.col("doc_id").alias("id"), F.explode(F.array(F.lower("text"))).alias("text"))
    present = [F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in sorted({q[0] for q in queries})]
    postings = lowered.select("id", F.explode(F.array(*present)).alias("trigram")).where("trigram is not null")
    return (
        postings.join(F.broadcast(query_table), "trigram")  # a few rows for each rule
        .groupBy("id", "alternative", "full", "rule")
        .agg(F.bit_or("bit").alias("bits"))
        .where("bits = full")
        .groupBy("id")
        .agg(F.bit_or("rule").alias("rules"))
    )


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """All matches of a rule, with their places in code points.

    Spark returns the matches and the text between them; their lengths add up to the places.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    empty = F.expr("cast(array() as array<struct<start: int, rank: int, end: int, kind: string>>)")

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        found = F.when(F.length(part["secret"]) >= rule.min_length, F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), found.otherwise(state["spans"]).alias("spans"))

    placed = F.aggregate(
        F.filter(parts, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        place,
        lambda state: state["spans"],
    )
    return F.when(text.rlike(rule.pattern), placed).otherwise(empty)


def with_secret_spans(docs: DataFrame, column: str = "secret_spans", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with an array of (start, rank, end, kind), sorted by start and then by the rules' order.

    Places count code points, the end exclusive. A null text counts as empty.
    Rows without an id share their candidates, and so do rows with equal ids;
    each text is still searched on its own. An empty table gives an empty one.
    """
    found = candidates(docs.select("doc_id", "text"), rules).withColumnsRenamed({"id": "_id", "rules": "_rules"})
    text = F.coalesce(docs["text"], F.lit(""))
    spans = []
    for k, rule in enumerate(rules):
        matches = _matches(text, rule, k)
        if trigram_query(rule.pattern):
            possible = F.coalesce(found["_rules"], F.lit(0)).bitwiseAND(1 << k) != 0
            matches = F.when(possible, matches)
        spans.append(F.coalesce(matches, F.expr("array()")))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left")
    # The generator keeps Spark from copying the search into every later use of its result.
    once = F.explode(F.array(F.array_sort(F.concat(*spans))))
    return joined.select(*(docs[c] for c in docs.columns if c != column), once.alias(column))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by its kind in brackets; ``n_chars`` follows, where it exists.

    Overlapping secrets become one mask. Texts without secrets, null ones too, stay as they are.
    """
    spans = "_spans"
    while spans in docs.columns:
        spans += "_"
    found = with_secret_spans(docs, spans)

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        masked = F.concat(state["text"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], masked).otherwise(state["text"]).alias("text"),
        )

    masked = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        cut,
        lambda state: F.concat(state["text"], F.substring("text", state["at"] + 1, F.length("text"))),
    )
    found = found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.size(spans) > 0, length).otherwise(F.col("n_chars")))
    return found.select(docs.columns)
