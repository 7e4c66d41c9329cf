"""Near-duplicate texts by b-bit MinHash, confirmed on their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.batches import add_text_columns
from lendspark.operators.components import connected_components
from lendspark.llm.words import hash_words, mix, shingle_sets
from lendspark.session import checkpoint_root, work_path
from lendspark.sources.files import write_table

# Minima per signature and low bits kept of each; 64 of the kept pairs of bits fill two 64-bit numbers.
MINIMA = 512
BITS = 2
# Bands of whole minima: documents that agree on all minima of a band are candidates. Two with a
# similarity of 80 % share no band once in 130,000 pairs.
BANDS, ROWS = 64, 8
# Texts that would meet more members of their buckets than this meet each other by rare shingles instead.
MOST_MET = 200
# Size classes per factor e: sets of one class differ by 5 % in size.
SIZE_CLASSES = 20
_SHINGLES_AT_ONCE = 1024


def _permutations(seed: int, number: int = MINIMA) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    return random.integers(0, 1 << 32, (number, 1), np.uint32) | np.uint32(1), random.integers(0, 1 << 32, (number, 1), np.uint32)


def minima(shingles: np.ndarray, permutations: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of each random permutation over a set of shingle hashes."""
    factors, shifts = permutations
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), _SHINGLES_AT_ONCE):
        found = np.minimum(found, (factors * values[k : k + _SHINGLES_AT_ONCE] + shifts).min(axis=1))
    return found


def pack_signature(found: np.ndarray) -> np.ndarray:
    """The low bits of the minima, packed into 64-bit numbers. The minima are scrambled first, as small numbers are not random."""
    low = mix(found.astype(np.uint64)) & np.uint64((1 << BITS) - 1)
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    return (low.reshape(-1, 64 // BITS) << shifts).sum(axis=1, dtype=np.uint64)


def estimated_similarity(a: Column, b: Column, number: int = MINIMA) -> Column:
    """Jaccard similarity from two packed signatures.

    The share of equal bit pairs, corrected for those that are equal by chance.
    """
    ones = F.lit(0x5555555555555555)
    # A fold instead of one long sum: Java doesn't compile methods beyond a certain length.
    unequal = F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))
    differ = F.aggregate(unequal, F.lit(0), lambda n, x: n + F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(ones)))
    chance = 2.0**-BITS
    return (1 - differ / F.lit(float(number)) - chance) / (1 - chance)


def estimate_slack(similarity: float, number: int = MINIMA, deviations: float = 5) -> float:
    """How far an estimate may fall below the true similarity; at 5 standard deviations, once in 3 million pairs."""
    equal = similarity + (1 - similarity) * 2.0**-BITS
    return deviations * (equal * (1 - equal) / number) ** 0.5 / (1 - 2.0**-BITS)


def _mixed_buckets(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Rows of ``entries`` in buckets that hold several components, with their own ``group``, the bucket's ``largest`` one and its ``members``."""
    members = entries.join(components, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    groups = members.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = groups.groupBy("bucket").agg(
        F.max_by("group", F.struct("n", "group")).alias("largest"), F.sum("n").alias("members"), F.count(F.lit(1)).alias("groups")
    )
    return members.join(largest.filter("groups > 1").drop("groups"), "bucket").checkpoint()


def _pairs_across(mixed: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` of nodes that share a ``bucket``, are in different components and may be similar enough.

    Each must be of the ``kind`` that the other ``seeks``. ``n`` is the size of a node's set, ``behind`` how
    much of it the two can share at most. Of two in different components, one at least isn't in the component
    that has most members in the bucket. So only the others meet all members, and a large family of copies
    doesn't meet itself.
    """
    seekers = mixed.filter("group != largest").select(
        "bucket", F.col("seeks").alias("kind"), F.col("kind").alias("seeks"), *(F.col(c).alias(f"x_{c}") for c in ("node", "group", "n", "behind"))
    )
    enough = (100 + percent) * F.least("x_behind", "behind") >= percent * (F.col("x_n") + F.col("n"))
    met = seekers.join(mixed, ["bucket", "kind", "seeks"]).filter(enough & F.expr("x_group != group and (group = largest or x_node < node)"))
    return met.select(F.least("x_node", "node").alias("a"), F.greatest("x_node", "node").alias("b")).distinct()


def _rare_shingle_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Buckets in which any two of ``sets`` (``node``, ``shingles``) with a similarity of at least ``percent`` meet.

    Sets of n and m shingles are that similar if they share at least percent * (n + m) / (100 + percent).
    Put both in one order, rare shingles first: the first one they share has at least as many behind it, itself
    included, in either set. So a set needs a bucket only for its rarest shingles. In a family of edited copies
    these are the edits, which few copies share, and not the text that all have in common.

    How many are needed depends on the other set's size, so there is a bucket for each pair of size classes.
    """
    rows = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    common_first = Window.partitionBy("node").orderBy(F.desc("sets"), "shingle")
    ranked = rows.join(shared, "shingle").withColumn("behind", F.row_number().over(common_first)).filter(100 * F.col("behind") >= percent * F.col("n"))

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) * SIZE_CLASSES).cast("int")

    n = F.col("n")
    classes = F.sequence(size_class(n * percent / 100), size_class(n * 100 / percent))
    entries = ranked.select("node", "shingle", "n", "behind", size_class(n).alias("kind"), F.explode(classes).alias("seeks"))
    smallest = F.floor(F.exp(F.col("seeks") / SIZE_CLASSES))
    bucket = F.xxhash64("shingle", F.least("kind", "seeks"), F.greatest("kind", "seeks"))
    return entries.filter((100 + percent) * F.col("behind") >= percent * (n + smallest)).withColumn("bucket", bucket).drop("shingle")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose full sets have a similarity of at least ``percent``."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                if len(x) > len(y):
                    x, y = y, x
                at = np.searchsorted(y, x)
                at[at == len(y)] = 0
                both = int((y[at] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, other = sets.select(F.col("node").alias("a"), F.col("set").alias("x")), sets.select(F.col("node").alias("b"), F.col("set").alias("y"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def dedup_texts(docs: DataFrame, shingle_words: int = 5, percent: int = 80, seed: int = 42, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent``. Links are confirmed on the full
    sets. The component is the smallest key that links lead to, and its document is
    the one to keep.

    1. Texts with equal sets are one class, which one document stands for.
    2. Classes that share a band of minima are candidates. A bucket doesn't
       compare all its members with each other: each is compared with the
       bucket's most central one, that is the one with the fullest buckets. The
       original of a family of edited copies is such a member, so one
       comparison per copy joins nearly all of them.
    3. Members of a bucket that are in different components after that are all
       compared with each other. Two that both have very many to meet are left out
       if they can't be similar enough, as they share none of their rarest shingles.

    A null text, like one without words, has an empty set and links with nothing.
    Texts with fewer words than a shingle are one shingle. A repeated row is a
    document of its own. Keys must be whole numbers; a null key stays null and
    stands for no component. Other columns are not used.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(key).cast("bigint").alias("node"), F.col(text).alias("text"))

    def signatures(texts: pa.Array) -> list[pa.Array]:
        permutations = _permutations(seed)
        sets = shingle_sets(hash_words(texts), shingle_words)
        found = np.stack([minima(s, permutations) for s in sets])
        bands = found[:, : BANDS * ROWS].reshape(len(sets), BANDS, ROWS).astype(np.uint64)
        codes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
        for k in range(ROWS):
            codes = mix(codes * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
        digests = [[int(mix(s + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for k in (1, 2)]
        lists = [np.ascontiguousarray(codes).view(np.int64), np.stack([pack_signature(f) for f in found]).view(np.int64)]
        return [pa.array([len(s) for s in sets], pa.int64()), *(pa.array(d, pa.int64()) for d in digests), *(pa.array(list(x), pa.list_(pa.int64())) for x in lists)]

    added = "n_shingles bigint, digest_1 bigint, digest_2 bigint, bands array<bigint>, signature array<bigint>"
    signed = add_text_columns(docs, "text", added, signatures, keep=["node"]).checkpoint()
    same_set = ["n_shingles", "digest_1", "digest_2"]
    classes = signed.filter("n_shingles > 0 and node is not null").groupBy(*same_set).agg(F.min("node").alias("first"))

    stands = signed.join(classes.withColumnRenamed("first", "node"), [*same_set, "node"], "left_semi").dropDuplicates(["node"]).checkpoint()

    # One row per class and band, for buckets with several classes.
    entries = stands.select("node", F.explode("bands").alias("bucket"))
    full = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    entries = entries.join(full, "bucket").checkpoint()
    central = entries.groupBy("node").agg(F.sum("members").alias("weight"))
    centers = entries.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("weight", -F.col("node"))).alias("center"))
    met = entries.join(centers, "bucket").filter("node != center").select(F.least("node", "center").alias("a"), F.greatest("node", "center").alias("b")).distinct()

    marks = stands.select("node", "n_shingles", "signature")
    a, b = (marks.select(F.col("node").alias(k), F.col("signature").alias(f"s_{k}"), F.col("n_shingles").alias(f"n_{k}")) for k in "ab")
    # The smaller set can't be a larger share of the union than of the other set.
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    alike = estimated_similarity(F.col("s_a"), F.col("s_b")) >= percent / 100 - estimate_slack(percent / 100)

    def possible(pairs: DataFrame) -> DataFrame:
        return pairs.join(a, "a").join(b, "b").filter(sizes & alike).select("a", "b").checkpoint()

    near = possible(met)

    def sets_of(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([s.tobytes() for s in shingle_sets(hash_words(texts), shingle_words)], pa.binary())]

    def shingles_of(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([s.view(np.int64) for s in shingle_sets(hash_words(texts), shingle_words)], pa.list_(pa.int64()))]

    def texts_of(nodes: DataFrame) -> DataFrame:
        # Written, so that its size is known: a small list of members is broadcast and the texts stay where they are.
        return docs.join(write_table(nodes.distinct(), work_path(docs.sparkSession, "members")), "node", "left_semi")

    def confirmed(pairs: DataFrame) -> DataFrame:
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
        sets = add_text_columns(texts, "text", "set binary", sets_of, keep=["node"]).dropDuplicates(["node"])
        return _confirmed(pairs, sets.checkpoint(), percent)

    joined = connected_components(confirmed(near)).checkpoint()
    mixed = _mixed_buckets(entries.select("bucket", "node"), joined)
    meets = mixed.groupBy("node").agg((F.sum("members") > MOST_MET).alias("busy")).join(stands.select("node", F.col("n_shingles").alias("n")), "node").checkpoint()
    # Kind 1 are the busy ones, who don't seek each other here.
    seeks = F.explode(F.when(F.col("busy"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1))))
    by_band = _pairs_across(mixed.join(meets, "node").select("*", F.col("n").alias("behind"), F.col("busy").cast("int").alias("kind"), seeks.alias("seeks")), percent)
    busy = texts_of(meets.filter("busy").select("node"))
    sets = add_text_columns(busy, "text", "shingles array<bigint>", shingles_of, keep=["node"]).dropDuplicates(["node"]).checkpoint()
    by_shingle = _pairs_across(_mixed_buckets(_rare_shingle_buckets(sets, percent), joined), percent)
    across = by_band.unionAll(by_shingle).distinct()
    late = confirmed(possible(across.join(near, ["a", "b"], "left_anti")))
    joined = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(late))

    found = classes.join(joined.withColumnRenamed("node", "first"), "first", "left").select(*same_set, F.coalesce("component", "first").alias("component_id"))
    return (
        signed.select("node", *same_set).join(found, same_set, "left")
        .select(
            F.col("node").alias(key), "n_shingles", F.coalesce("component_id", "node").alias("component_id"),
            F.coalesce(F.coalesce("component_id", "node") == F.col("node"), F.lit(True)).alias("kept"),
        )
    )
