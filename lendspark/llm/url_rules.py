"""Block and allow verdicts for URLs: listed rules first, then rules mined from labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.session import checkpoint_root

# A URL's host is what follows the first "://", its path what follows the host.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LABEL = "label="


def url_part(url: Column, part: int) -> Column:
    """Host (1), path (2) or query (3) of a URL; empty for null and for text without "://"."""
    return F.coalesce(F.regexp_extract(url, _PARTS, part), F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(url_part(url, 1), _UPPER, _LOWER)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the hand-kept rules (``host/path`` to verdict) that fits, or null.

    A rule fits its host and all subdomains if the path begins with the rule's.
    """
    fit = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        fit = F.when(fits, F.lit(rule)).otherwise(fit)
    return fit


def url_tokens(url: Column) -> Column:
    """Distinct tokens: labels of the host from the right, then path segments, then names of query fields.

    Digits are written as one ``#``, so that numbered pages of a site look alike.
    """
    labels = F.transform(F.reverse(F.split(url_host(url), r"\.")), lambda t: F.concat(F.lit("host:"), t))
    steps = F.transform(F.split(url_part(url, 2), "/"), lambda t: F.concat(F.lit("path:"), F.regexp_replace(t, r"\d+", "#")))
    fields = F.transform(F.split(url_part(url, 3), "&"), lambda t: F.concat(F.lit("field:"), F.regexp_replace(t, r"=.*", "")))
    return F.array_distinct(F.filter(F.concat(labels, steps, fields), lambda t: ~t.endswith(":")))


def mine_rules(
    labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8, url: str = "url", label: str = "label"
) -> DataFrame:
    """Association rules from token combinations to a label.

    Columns: ``tokens``, ``verdict``, ``confidence``, ``support``. FP-growth runs over
    the distinct token sets, so a URL that is repeated a million times weighs as
    much as any other. Tokens below ``min_support`` can't stand in a rule and drop out first.
    """
    sets = (
        labelled.filter(F.col(label).isNotNull())
        .select(F.array_sort(url_tokens(F.col(url))).alias("tokens"), F.col(label).alias("label"))
        .distinct()
        .select(F.array_append("tokens", F.concat(F.lit(_LABEL), "label")).alias("items"))
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(sets)
    verdict = F.col("consequent")[0]
    return model.associationRules.filter(verdict.startswith(_LABEL)).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(verdict, len(_LABEL) + 1, 1 << 20).alias("verdict"), "confidence", "support"
    )


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each row with distinct ``tokens``, the verdict of the best rule whose tokens it all has.

    The inverted index holds a rule under its first token, so a set meets only
    rules of which it has that token. The most confident rule wins, then the
    best supported, then the first by tokens and verdict.
    """
    index = rules.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("needed"), "verdict", "confidence", "support")
    best = F.max_by(F.struct("verdict", "confidence", "needed"), F.struct("confidence", "support", "needed", "verdict"))
    return (
        token_sets.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .filter(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens")
        .agg(best.alias("best"))
        .select("tokens", "best.verdict", "best.confidence", F.col("best.needed").alias("because"))
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], otherwise: str = "allow", url: str = "url", **mining) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict``, ``confidence`` and ``because`` to each row.

    URLs that a listed rule fits get its verdict. They are also the labelled
    URLs from which further rules are mined; these judge the rest, with their
    confidence and the tokens they rest on. ``otherwise`` is the verdict where
    no rule fits, as for null URLs. Columns with the names of the added ones or
    beginning with ``_url_`` are replaced.
    """
    pages = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_part(F.col(url), 2))
    pages = pages.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    listed = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")

    checkpoint_root(pages.sparkSession)
    mined = mine_rules(pages.select(F.col(url).alias("url"), listed.alias("label")), **mining).checkpoint()
    # Tokens in rules have at least the least support, so there are at most the mean number of tokens over it.
    known = [r["token"] for r in mined.select(F.explode("tokens").alias("token")).distinct().collect()]
    known = F.array(*[F.lit(t) for t in sorted(known)]).cast("array<string>")
    tokens = F.when(F.col("rule").isNull(), F.array_sort(F.array_intersect(url_tokens(F.col(url)), known)))
    pages = pages.withColumn("_url_tokens", tokens)
    found = match_rules(pages.filter(F.size("_url_tokens") > 0).select(F.col("_url_tokens").alias("tokens")).distinct(), mined)
    found = found.select(F.col("tokens").alias("_url_tokens"), F.col("verdict").alias("_url_verdict"), "confidence", "because")
    return (
        pages.drop("confidence", "because")
        .join(found, "_url_tokens", "left")
        .withColumn("verdict", F.coalesce(listed, F.col("_url_verdict"), F.lit(otherwise)))
        .drop("_url_tokens", "_url_verdict")
    )
