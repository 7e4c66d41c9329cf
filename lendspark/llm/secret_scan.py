"""Passwords, keys and tokens in texts, found by rules that an inverted index of trigrams narrows down.

Each rule is a regular expression. Its matches must hold certain trigrams, so
only texts that stand on the lists of all of these can have any, and only those are
searched. A rule whose matches need no trigram searches all texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.llm.trigrams import trigram_query
from lendspark.session import work_path


@dataclass(frozen=True)
class SecretRule:
    """What a kind of secret looks like: ``group`` of the match (0: all of it) has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    ignore_case: bool = False

    @property
    def expression(self) -> str:
        return f"(?i:{self.pattern})" if self.ignore_case else f"(?:{self.pattern})"


# Listed kinds, in the order in which spans at one place are reported.
LISTED = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, ignore_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of keys and tokens.
KNOWN_FORMATS = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    SecretRule("maps_key", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def _matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of the rule's leftmost matches that don't overlap, in characters.

    Built-in functions return matches without their places. So the text before each match is
    matched too: places follow from the lengths.
    """
    each = F.lit(rf"\G((?s:.*?))({rule.expression})")
    gap, found, measured = (F.regexp_extract_all(text, each, F.lit(k)) for k in (1, 2, 2 + rule.group))
    lengths = F.arrays_zip(*(F.transform(x, lambda t: F.length(t)).alias(n) for x, n in ((gap, "gap"), (found, "found"), (measured, "measured"))))
    kind = "struct<start: int, rank: int, end: int, kind: string>"

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + m["found"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct((start + m["found"]).alias("at"), F.when(m["measured"] >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("spans"))
    return F.aggregate(lengths, first, add, lambda state: state["spans"])


def _fingerprint(text: Column) -> list[Column]:
    """128 bits that stand for a text, so that copies share their entries in the index."""
    return [F.xxhash64(text).alias("text_1"), F.xxhash64(F.lit(1), text).alias("text_2")]


def candidates(docs: DataFrame, rules: Sequence[SecretRule], text: str = "text") -> DataFrame:
    """``text_1``, ``text_2`` and ``rules``: fingerprints of texts that may match, each with the kinds to search for.

    The index lists, for every trigram that a rule needs, the texts that hold it. A
    rule's lists are intersected by counting, for each of its sets of trigrams,
    how many of them list a text.
    """
    terms = [(gram, rule.kind, k, len(grams)) for rule in rules for k, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    terms = docs.sparkSession.createDataFrame(terms, "gram string, kind string, choice int, needed int")
    wanted = sorted({gram for rule in rules for grams in trigram_query(rule.pattern) for gram in grams})
    low = docs.select(*_fingerprint(F.col(text)), F.lower(text).alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(gram)), F.lit(gram)) for gram in wanted), F.lit(None).cast("string")))
    index = low.select("text_1", "text_2", F.explode(held).alias("gram"))
    complete = (
        index.join(F.broadcast(terms), "gram").groupBy("text_1", "text_2", "kind", "choice", "needed")
        .agg(F.size(F.collect_set("gram")).alias("listed")).filter("listed = needed")
    )
    return complete.groupBy("text_1", "text_2").agg(F.collect_set("kind").alias("rules"))


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = LISTED + KNOWN_FORMATS, text: str = "text", name: str = "secrets") -> DataFrame:
    """Adds a column ``name``: kind, start and end of each secret in a text, by start, then in the order of ``rules``.

    Matches of one rule don't overlap and are found from left to right; those whose ``group`` is shorter
    than ``least`` are then left out. Places count characters from 0, and ``end`` is the
    first one after the match. The secrets themselves aren't copied.

    Null and empty texts have none. Each row is judged by its own text, so
    repeated rows get equal results. A column that bears the name already is
    replaced.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "secret_candidates")
    docs = docs.drop(name)
    # Written, so that its size is known: only a small table is broadcast, a larger one meets the texts in a shuffle.
    candidates(docs, rules, text).write.parquet(path)
    texts = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"), *_fingerprint(F.col(text)))
    texts = texts.join(spark.read.parquet(path), ["text_1", "text_2"], "left")
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    found = []
    for rank, rule in enumerate(rules):
        searched = F.array_contains("rules", rule.kind) if trigram_query(rule.pattern) else F.col("text").rlike(rule.expression)
        found.append(F.when(searched, _matches(F.col("text"), rule, rank)).otherwise(none))
    spans = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return texts.select("doc.*", spans.alias(name))
