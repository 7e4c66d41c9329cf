"""Shards of near-equal bytes, cut at sampled key quantiles.

Only DataFrame functions are used. What comes to the Spark driver is a sample
of keys and one sum per key range, both bounded by ``shards * RANGES``.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Key ranges per shard. More ranges make shards more equal and the sorting tasks smaller.
RANGES = 64
# A range with more than this many times its fair share of the bytes is subdivided.
OVERFULL = 2.0


def _constants(values: Sequence, kind: str = "bigint") -> Column:
    """A constant array column; one text literal keeps the plan small."""
    return F.split(F.lit(",".join(str(v) for v in values)), ",").cast(f"array<{kind}>")


def _range_of(key: Column, splitters: Sequence[int]) -> Column:
    """Number of splitters at or below the key, found in two short steps instead of one long scan."""
    step = max(1, int(len(splitters) ** 0.5))
    if not splitters:
        return F.lit(0)
    heads = _constants(splitters[step - 1 :: step])
    above = F.size(F.filter(heads, lambda b: b <= key))
    block = F.slice(_constants(splitters), above * step + 1, F.lit(step))
    return above * step + F.size(F.filter(block, lambda b: b <= key))


def shard_by_bytes(docs: DataFrame, shards: int = 40, key: str = "doc_id", overhead: int = 16, seed: int = 42) -> DataFrame:
    """Adds ``size`` (UTF-8 bytes of ``text`` plus ``overhead``), ``shard`` and ``slot`` to every row.

    A sample of hashed keys, weighted by size, gives quantile boundaries; rows
    fall into the ranges between them. Ranges heavier than ``OVERFULL`` times
    their share, such as those of a key that many rows have, are subdivided by
    a hash of the row. The pieces, in order, fill one shard after the other, so
    shards differ by about one piece. ``slot`` counts a shard's rows from 0
    without gaps; it adds a rank inside the piece to the rows of the pieces
    before it, and no task sorts more than a piece.

    Null texts count as no bytes, null keys as a key. Ties in all columns get
    any order among themselves. An empty table stays empty. Columns named
    ``size``, ``shard`` or ``slot``, or beginning with ``_shard_``, are replaced. The input is read several
    times and must give the same rows each time, as files do.
    """
    docs = docs.drop("size", "shard", "slot")
    hashed = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    bytes_of = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + F.lit(overhead)
    sized = docs.withColumn("size", bytes_of).withColumn("_shard_key", hashed).withColumn("_shard_row", F.monotonically_increasing_id())

    # The smallest of -ln(u) / size are a sample without replacement, weighted by size.
    u = (F.pmod(F.xxhash64(F.lit(seed + 1), F.col("_shard_key"), F.col("_shard_row")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # About as many draws lie below a limit as it is times all bytes, so few more than wanted are sorted.
    total = sized.agg(F.sum("size")).first()[0] or 1
    draws = sized.select("_shard_key", (-F.log(u) / F.col("size")).alias("_shard_draw"))
    few = draws.filter(F.col("_shard_draw") <= (2 * shards * RANGES + 50) / total)
    sample = few.orderBy("_shard_draw").limit(shards * RANGES)
    splitters = sorted({row["_shard_key"] for row in sample.select("_shard_key").collect()})

    ranged = sized.withColumn("_shard_range", _range_of(F.col("_shard_key"), splitters))
    sums = {r["_shard_range"]: r["bytes"] for r in ranged.groupBy("_shard_range").agg(F.sum("size").alias("bytes")).collect()}
    fair = max(1.0, sum(sums.values()) / (shards * RANGES))
    parts = [1] * (len(splitters) + 1)
    for number, heavy in sums.items():
        if heavy > OVERFULL * fair:
            parts[number] = int(heavy / fair) + 1
    first = [0]
    for n in parts:
        first.append(first[-1] + n)
    within = F.pmod(F.xxhash64(F.lit(seed + 2), F.col("_shard_key"), F.col("_shard_row")), F.element_at(_constants(parts), F.col("_shard_range") + 1))
    pieces = ranged.withColumn("_shard_piece", (F.element_at(_constants(first), F.col("_shard_range") + 1) + within).cast("int"))

    weights = {r["_shard_piece"]: (r["bytes"], r["n"]) for r in pieces.groupBy("_shard_piece").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()}
    total = sum(b for b, _ in weights.values())
    ends = [total * (k + 1) / shards for k in range(shards - 1)]
    shard_of, slot_of, filled, placed = [0] * first[-1], [0] * first[-1], 0, [0] * shards
    for piece in sorted(weights):
        size, n = weights[piece]
        shard = bisect_right(ends, filled + size / 2)
        shard_of[piece], slot_of[piece] = shard, placed[shard]
        filled += size
        placed[shard] += n
    inside = F.row_number().over(Window.partitionBy("_shard_piece").orderBy("_shard_key", "_shard_row")) - 1
    return (
        pieces.withColumn("shard", F.element_at(_constants(shard_of, "int"), F.col("_shard_piece") + 1))
        .withColumn("slot", F.element_at(_constants(slot_of), F.col("_shard_piece") + 1) + inside)
        .drop("_shard_key", "_shard_row", "_shard_range", "_shard_piece")
    )
