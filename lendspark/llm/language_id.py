"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.batches import add_text_columns
from lendspark.llm.samples import among_smallest

# Letters that have a code of their own; rarer ones share these codes, neighbours in their alphabet never the same one. Code 0 is a border between words.
ALPHABET = 62
# Ranks that a profile and a document have.
RANKS = 400
UNKNOWN = "und"


@dataclass
class Profiles:
    """``codes`` maps characters to letter codes, ``terms`` n-gram codes to columns of ``ranks``.

    ``ranks[i, j]`` is the place of n-gram ``j`` in the profile of language ``i``,
    or ``RANKS`` if it isn't there. The last column stands for n-grams that no
    profile has.
    """

    languages: list[str]
    codes: np.ndarray
    terms: np.ndarray
    ranks: np.ndarray


def _letters(text: str) -> np.ndarray:
    """Lower-cased characters as code points."""
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def _letter_table(limit: int = 0x110000) -> np.ndarray:
    """Whether each character is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(limit)), bool, limit)


def ngrams(codes: np.ndarray) -> np.ndarray:
    """Codes of all 1- to 3-grams: words have one border on each side, and no n-gram crosses one."""
    codes = np.concatenate(([0], codes, [0])).astype(np.int32)
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    base = ALPHABET + 2
    pairs = codes[:-1] * base + codes[1:]
    triples = pairs[:-1] * base + codes[2:]
    inner = codes[1:-1] != 0
    return np.concatenate((codes[codes != 0], pairs + base, (triples + base + base * base)[inner]))


def learn_profiles(docs: DataFrame, max_docs: int = 1000, text: str = "text", lang: str = "lang", key: str = "doc_id") -> Profiles:
    """Profiles of all languages in ``docs``, each from at most ``max_docs`` of its documents, chosen by a hash of the key."""
    named = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    hashed = F.xxhash64(F.col(key).cast("string"))
    order = Window.partitionBy(lang).orderBy(hashed, key)
    totals = named.groupBy(lang).agg(F.count(F.lit(1)).alias("n")).collect()
    total = F.create_map(*[F.lit(x) for r in totals for x in r])[F.col(lang)] if totals else F.lit(0)
    chosen = named.select(lang, key).filter(among_smallest(hashed, max_docs, total)).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= max_docs)
    # At most max_docs keys per language are sent to the tasks, so the texts need no shuffle.
    sample = named.select(lang, key, text).join(F.broadcast(chosen.select(lang, key).distinct()), [lang, key])

    def count(texts: pa.Array) -> list[pa.Array]:
        """Letters of each text with their counts, and its words as code points."""
        rows = [np.unique(_letters(t or ""), return_counts=True) for t in texts.to_pylist()]
        return [pa.array([r[k].astype(np.int64) for r in rows], pa.list_(pa.int64())) for k in (0, 1)]

    letters = add_text_columns(sample, text, "chars array<bigint>, counts array<bigint>", count, keep=[])
    pairs = letters.select(F.explode(F.arrays_zip("chars", "counts")).alias("p")).groupBy(F.col("p.chars").alias("char"))
    frequent = sorted(((r["n"], r["char"]) for r in pairs.agg(F.sum("p.counts").alias("n")).collect() if chr(r["char"]).isalpha()), reverse=True)
    codes = np.where(_letter_table(), 1 + np.arange(0x110000) % ALPHABET, 0).astype(np.int8)
    for code, (_, char) in enumerate(frequent[:ALPHABET]):
        codes[char] = code + 1

    def terms_of(texts: pa.Array) -> list[pa.Array]:
        rows = [np.unique(ngrams(codes[_letters(t or "")]), return_counts=True) for t in texts.to_pylist()]
        return [pa.array([r[k].astype(np.int64) for r in rows], pa.list_(pa.int64())) for k in (0, 1)]

    terms = add_text_columns(sample, text, "terms array<bigint>, counts array<bigint>", terms_of, keep=[lang])
    sums = terms.select(lang, F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy(lang, F.col("t.terms").alias("term"))
    place = F.row_number().over(Window.partitionBy(lang).orderBy(F.desc("n"), "term"))
    top = sums.agg(F.sum("t.counts").alias("n")).withColumn("place", place).filter(F.col("place") <= RANKS).collect()

    languages = sorted({r[lang] for r in top})
    known = sorted({r["term"] for r in top})
    column = {term: k for k, term in enumerate(known)}
    ranks = np.full((len(languages), len(known) + 1), RANKS, np.int32)
    for r in top:
        ranks[languages.index(r[lang]), column[r["term"]]] = r["place"] - 1
    base = ALPHABET + 2
    table = np.full(base + base**2 + base**3, len(known), np.int32)
    table[known] = np.arange(len(known))
    return Profiles(languages, codes, table, ranks)


def identify(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The nearest language and a score from 0 to 1.

    The document's known n-grams are ranked by frequency. The distance to a
    profile is the sum of the differences in rank, where a missing n-gram
    counts as ``RANKS``. N-grams that no profile has would add the same to
    every distance and are left out.
    """
    codes = profiles.codes[_letters(text or "")]
    if not codes.any():
        return UNKNOWN, 0.0
    if not profiles.languages:
        return UNKNOWN, 0.0
    counts = np.bincount(profiles.terms[ngrams(codes)], minlength=profiles.ranks.shape[1])[:-1]
    order = np.argsort(-counts, kind="stable")[:RANKS]
    order = order[counts[order] > 0]
    ranks = profiles.ranks[:, order]
    distance = np.where(ranks == RANKS, RANKS, np.abs(ranks - np.arange(len(order)))).sum(axis=1)
    best = int(distance.argmin())
    return profiles.languages[best], float(1 - distance[best] / (RANKS * len(order))) if len(order) else 0.0


def identify_languages(docs: DataFrame, profiles: Profiles, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` from each whole text.

    A text that is null, empty or without letters is ``und`` with score 0, as
    are all texts if no profile was learned. Ties go to the first language by
    name. Columns with the names of the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [identify(t, shared.value) for t in texts.to_pylist()]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return add_text_columns(docs, text, "lang_pred string, score double", compute, keep)
