"""Mixing of sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.session import checkpoint_root

# Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Size classes per doubling of the size, and parts each class is dealt into so that none is one task's work.
CLASSES_PER_DOUBLING = 8
PARTS = 64
# Offsets tried per source; the one whose words come nearest to the target is taken.
OFFSETS = 32


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeat: float) -> DataFrame:
    """Adds ``target`` to a table with one row per source (``_mix_source``, ``source_size``).

    Sources in key order weigh ``weights``, repeating. Together they get
    ``share`` times all sizes. A target stops at ``max_repeat`` times its
    source's size and the excess goes to the others by weight, which means that
    the targets are ``min(limit, level * weight)`` for one common level. Sources
    sorted by ``limit / weight`` reach their limits in that order, so running
    sums give the level. The windows run over one short row per source.
    """
    order = Window.orderBy("_mix_source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = Window.orderBy("reach", "_mix_source")
    whole = Window.partitionBy()
    limited = (
        sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("reach", F.col("limit") / F.col("weight"))
    )
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.lit(float(share)) * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The level is that of the first source which does not reach its limit; if all do, there is none.
    return (
        limited.withColumn("level", level)
        .withColumn("common", F.min(F.when(F.col("level") < F.col("reach"), F.struct("reach", "_mix_source", "level"))).over(whole)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))))
        .select("_mix_source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeat: int = 2,
    seed: int = 42,
    key: str = "doc_id",
) -> DataFrame:
    """Adds to each document its size, its source's size and target, and ``copies``: how often the mix takes it.

    Every document of a source has the same expected number of copies, the
    target over the source's size. Documents stand in order of size class; the
    running sum of expected copies plus one offset per source crosses a whole
    number once for each copy. Neighbours are alike in size, so the words taken
    follow the target closely. The running sum is split: counts per size class
    and part give each part its start, and ranks are taken inside the parts, so
    a source with most of the corpus is still spread over many tasks.

    Null sources are a source of their own, which comes last. A document
    without words has size 0 and is copied at its source's rate; a source
    without any words has target 0 and none of its documents is taken. Repeated
    rows count as documents of their own. Other columns pass through unless
    they bear the names of the added ones or begin with ``_mix_``; those are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    source_key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~"))
    part_key = F.xxhash64(F.lit(seed), F.col(key).cast("string"))

    def parted(frame: DataFrame) -> DataFrame:
        return (
            frame.withColumn("size", word_count(F.col("text")))
            .withColumn("_mix_source", source_key)
            .withColumn("_mix_class", F.floor(F.log2(F.col("size") + 1.0) * CLASSES_PER_DOUBLING).cast("int"))
            .withColumn("_mix_part", F.pmod(part_key, F.lit(PARTS)).cast("int"))
        )

    group = ["_mix_source", "_mix_class", "_mix_part"]
    checkpoint_root(docs.sparkSession)
    # Keys and sizes are a small part of the corpus; written once, they save counting the words again.
    light = parted(docs.select(key, "source", "text")).drop("text", "source").checkpoint()
    counts = light.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    sizes = counts.groupBy("_mix_source").agg(F.sum("words").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    earlier = Window.partitionBy("_mix_source").orderBy("_mix_class", "_mix_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counts.withColumn("_mix_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(source_targets(sizes, weights, share, max_repeat), "_mix_source")
        .withColumn("_mix_rate", rate)
        .select(*group, "_mix_start", "_mix_rate", "source_size", "target")
        .checkpoint()
    )
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("size", F.xxhash64(F.lit(seed + 1), F.col(key)), key))

    def copies(offset: Column) -> Column:
        last = (F.col("_mix_start") + F.col("_mix_rank")) * F.col("_mix_rate") + offset
        first = (F.col("_mix_start") + F.col("_mix_rank") - 1) * F.col("_mix_rate") + offset
        return (F.floor(last) - F.floor(first)).cast("int")

    # A random shift per source, then equal steps: all offsets tried are equally likely places.
    shift = (F.pmod(F.xxhash64(F.lit(seed + 2), F.col("_mix_source")), F.lit(1 << 20)) + 0.5) / float(1 << 20)
    ranked = light.withColumn("_mix_rank", rank).join(starts, group)
    tried = [F.sum(copies((shift + k) / OFFSETS) * F.col("size")).alias(f"taken_{k}") for k in range(OFFSETS)]
    gaps = F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("gap"), ((shift + k) / OFFSETS).alias("_mix_offset")) for k in range(OFFSETS)])
    offsets = (
        ranked.groupBy("_mix_source", "target").agg(*tried).select("_mix_source", F.array_min(gaps)["_mix_offset"].alias("_mix_offset"))
    )
    placed = starts.join(offsets, "_mix_source")
    out = parted(docs).withColumn("_mix_rank", rank).join(placed, group).withColumn("copies", copies(F.col("_mix_offset")))
    return out.drop(*group, "_mix_start", "_mix_rate", "_mix_rank", "_mix_offset")


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy of the mix; documents without copies go."""
    return (
        mixed.filter(F.col("copies") > 0)
        .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .drop("_mix_copy", "copies", "size", "source_size", "target")
    )
