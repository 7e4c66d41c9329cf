"""Hard negatives among embeddings: exact whole-number scores against all rows, several candidates to a product.

The components of several candidates are made positive by a bias and put side
by side into the bit fields of one wide number, so that one multiplication per
anchor component adds to the scores of all of them (Kronecker substitution).
The fields are wide enough for the largest possible score, so none runs over
into the next, and the scores taken out of them are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.session import checkpoint_root

# Rows per block: one task compares one block of queries with one block of candidates.
QUERIES, CANDIDATES = 2048, 8192
# Scores that a task holds at once.
_AT_ONCE = 1 << 21
# Whole numbers below 2 ** 53 are exact in a double, so doubles serve as wide numbers and matrix products stay fast.
_WIDE_BITS = 53
# Largest scaled component: the scores of vectors of up to 4,096 such components fit 64 bits.
LARGEST = 1 << 25


def exact_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all candidates, both whole numbers, one row per vector."""
    anchors, candidates = anchors.astype(np.int64), candidates.astype(np.int64)
    bias = int(np.abs(candidates).max(initial=0))
    weight = int(np.abs(anchors).sum(axis=1).max(initial=0))
    # A field holds sums between plus and minus weight * 2 * bias.
    bits = (2 * weight * bias).bit_length() + 1
    fields = _WIDE_BITS // bits
    if not fields:
        return anchors @ candidates.T
    packs = -(-len(candidates) // fields)
    biased = np.zeros((packs * fields, candidates.shape[1]))
    biased[: len(candidates)] = candidates + bias
    packed = sum(biased[k::fields] * 2.0 ** (bits * k) for k in range(fields))
    rest = (anchors.astype(np.float64) @ packed.T).astype(np.int64)
    found, half = np.empty((len(anchors), packs * fields), np.int64), 1 << (bits - 1)
    for k in range(fields):
        found[:, k::fields] = ((rest + half) & (2 * half - 1)) - half
        rest = (rest - found[:, k::fields]) >> bits
    return found[:, : len(candidates)] - bias * anchors.sum(axis=1)[:, None]


def best_columns(scores: np.ndarray, usable: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``number`` highest usable scores of each row; of equal ones the first columns."""
    number = min(number, scores.shape[1])
    marked = np.where(usable, scores, np.iinfo(np.int64).min)
    least = np.partition(marked, scores.shape[1] - number, axis=1)[:, scores.shape[1] - number]
    row, column = np.nonzero(usable & (marked >= least[:, None]))
    order = np.lexsort((-marked[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < number
    return row[first], column[first]


def _search(queries: DataFrame, n_queries: int, rows: DataFrame, n_rows: int, number: int, same_label: bool) -> DataFrame:
    """The best ``number`` rows for each query (``row``, ``slot``), of its own label or of others, with scores in its range.

    Queries and rows are dealt into blocks by their numbers, and each block of one side
    meets each of the other in a task of its own. So one task's work is bounded,
    and no label or id can make it larger.
    """
    sides = (-(-n_queries // QUERIES) or 1, -(-n_rows // CANDIDATES) or 1)
    block = [F.pmod(F.xxhash64(*names), F.lit(n)).cast("int") for names, n in zip((("row", "slot"), ("row",)), sides)]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in sides]
    queries = queries.select("*", F.size("vector").alias("width"), block[0].alias("q"), every[1].alias("c"))
    rows = rows.select("row", "id", "label", "vector", F.size("vector").alias("width"), every[0].alias("q"), block[1].alias("c"))

    def compare(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        width, parts = key[0].as_py(), []
        right = right.sort_by([("id", "ascending"), ("row", "ascending")])
        x, y = (t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), width) for t in (left, right))
        step = max(1, _AT_ONCE // max(1, len(y)))
        for k in range(0, len(x) if len(y) else 0, step):
            some = left.slice(k, step)
            row, label, low, high = (some[c].to_numpy()[:, None] for c in ("row", "label", "low", "high"))
            scores = exact_scores(x[k : k + step], y)
            usable = ((label == right["label"].to_numpy()) == same_label) & (row != right["row"].to_numpy()) & (scores >= low) & (scores <= high)
            at, found = best_columns(scores, usable, number)
            columns = [*(some[c].take(at) for c in ("row", "slot")), *(right[c].take(found) for c in ("row", "id")), pa.array(scores[at, found])]
            parts.append(pa.table(columns, names=schema.names))
        return pa.concat_tables([schema.empty_table(), *parts])

    schema = pa.schema([("row", pa.int64()), ("slot", pa.int32()), ("found_row", pa.int64()), ("found_id", pa.int64()), ("score", pa.int64())])
    # Both sides may come from one table, so the columns of one get names of their own.
    queries = queries.toDF(*queries.columns)
    found = queries.groupBy("width", "q", "c").cogroup(rows.groupBy("width", "q", "c")).applyInArrow(compare, "row bigint, slot int, found_row bigint, found_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("row", "slot").orderBy(F.desc("score"), "found_id", "found_row"))
    return found.withColumn("rank", place).filter(F.col("rank") <= number)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, easiest: int = 50, hardest: int = 95, scale: int = 256,
    key: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """The hardest allowed negatives for each anchor and each of its positives.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of two such vectors. Anchors are the rows for which the
    condition ``anchors`` holds. An anchor's positives are the ``positives``
    other rows of its label with the highest scores. Its negatives for a positive are
    the ``negatives`` rows of other labels with the highest scores among those
    from ``easiest`` to ``hardest`` percent of the positive's score, both
    included. Of equal scores the smaller id comes first. Every
    anchor is compared with every row.

    Rows with a null label, a null or empty vector, null or non-finite components, or
    scaled components beyond ``LARGEST`` take no part. Vectors of different length aren't
    compared. Repeated rows are rows of their own, so a copy of an anchor can be
    its positive. Anchors without positives or without such negatives return
    nothing. Columns other than the three named are only seen by ``anchors``.
    """
    checkpoint_root(vectors.sparkSession)
    scaled = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * scale))
    # Infinite and undefined components become whole numbers beyond the limit or none at all, so they are tested before.
    usable = F.forall(F.col(embedding), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= LARGEST)) & (F.size(embedding) > 0)
    rows = vectors.filter(F.col(label).isNotNull() & usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("bigint").alias("id"), F.xxhash64(label).alias("label"),
        scaled.cast("array<int>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).checkpoint()
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()

    asked = rows.filter("anchor").select("row", "label", "vector", F.col("id").alias("anchor_id"))
    limits = [F.lit(x).cast("bigint") for x in (-(1 << 63) + 1, (1 << 63) - 1)]
    queries = asked.select("row", F.lit(0).alias("slot"), "label", "vector", limits[0].alias("low"), limits[1].alias("high"))
    near = _search(queries, n_anchors, rows, n_rows, positives, same_label=True)
    near = near.select("row", F.col("rank").alias("slot"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    # Below zero, 95 % of a score is more than the score itself, and nothing lies between the limits.
    percent = F.col("positive_score").cast("decimal(20,0)")
    low, high = F.ceil(percent * easiest / 100).cast("bigint"), F.floor(percent * hardest / 100).cast("bigint")
    pairs = near.filter("positive_score >= 0").join(asked, "row")
    queries = pairs.select("row", "slot", "label", "vector", low.alias("low"), high.alias("high"))
    found = _search(queries, n_anchors * positives, rows, n_rows, negatives, same_label=False)
    return found.join(pairs.select("row", "slot", "anchor_id", "positive_id", "positive_score"), ["row", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
