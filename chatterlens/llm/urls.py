"""URL filters: fixed rules for hosts and paths, then association rules mined from labelled URLs.

FP-growth finds combinations of URL tokens that occur mostly with blocked
pages. Rules with little support or confidence are left out, and so are those
that a shorter rule covers. The rest are matched through an inverted index
from tokens to rules: a rule fires on a URL that holds all of its tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdicts for a host with its subdomains and the start of a path; the longest rule that fits wins.
FIXED_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
MIN_CONFIDENCE = 0.8
MIN_SUPPORT = 0.001
#: A combination must occur this often, however few labels there are.
MIN_ROWS = 20
BLOCKED = "label=block"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fixed_rule(host: Column, path: Column, rules: dict[str, str] = FIXED_RULES) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, start = rule.split("/", 1)
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens_of(url: Column) -> Column:
    """The distinct parts of a URL: host labels, words in path and query; numbers are left out."""
    host = F.transform(F.split(host_of(url), r"\."), lambda t: F.concat(F.lit("host="), t))
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*", "")
    words = F.transform(F.split(F.lower(rest), r"[^\p{L}\p{N}_-]+"), lambda t: F.concat(F.lit("word="), t))
    return F.filter(F.array_distinct(F.concat(host, words)), lambda t: ~t.rlike("=[0-9]*$"))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """(rule, tokens): token combinations that mark blocked URLs, from rows of (url, blocked).

    Rows without a URL or label are left out. With too few labels there are no rules.
    """
    rows = labelled.dropna(subset=["url", "blocked"])
    label = F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.expr("cast(array() as array<string>)"))
    baskets = rows.select(F.concat(tokens_of(F.col("url")), label).alias("items"))
    support = max(MIN_SUPPORT, MIN_ROWS / max(baskets.count(), 1))
    empty = labelled.sparkSession.createDataFrame([], "rule long, tokens array<string>")
    if support > 1:
        return empty
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=MIN_CONFIDENCE).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == BLOCKED)
    rules = found.select(F.xxhash64(F.array_sort("antecedent")).alias("rule"), F.col("antecedent").alias("tokens"))
    # A rule is covered if all tokens of a shorter one are among its own.
    held = rules.select("rule", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    shorter = held.select(F.col("rule").alias("other"), F.col("size").alias("needed"), "token")
    covered = (
        held.join(shorter, "token").where("needed < size").groupBy("rule", "other", "needed").count().where("count = needed")
    )
    return rules.join(covered, "rule", "left_anti")


def urls_matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct URLs on which a mined rule fires."""
    index = rules.select("rule", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    return (
        urls.select("url")
        .where("url is not null")
        .distinct()
        .select("url", F.explode(tokens_of(F.col("url"))).alias("token"))
        .join(index, "token")
        .groupBy("url", "rule", "needed")
        .count()
        .where("count = needed")
        .select("url")
        .distinct()
    )


def judge_urls(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``rule`` is the fixed rule that decides, or null; then a mined rule blocks
    and everything else is allowed. A null URL, or one without ``://``, has an
    empty host and path and is allowed. Repeated rows are judged each time; an
    empty table gives an empty one.
    """
    matched = urls_matched(pages, mine_rules(labelled)).withColumn("mined", F.lit(True))
    verdicts = F.create_map(*(F.lit(x) for item in FIXED_RULES.items() for x in item))
    return (
        pages.select("page_id", "url")
        .join(matched, "url", "left")
        .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "mined")
        .withColumn("rule", fixed_rule(F.col("host"), F.col("path")))
        .withColumn("verdict", F.coalesce(verdicts[F.col("rule")], F.when(F.col("mined"), "block").otherwise("allow")))
        .drop("mined")
    )
