"""Near duplicates among embeddings by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.operators.components import connected_components
from lendspark.session import checkpoint_root

# Vectors hashed at once.
_CHUNK = 4096


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation: three times, flip signs and apply the fast Hadamard transform.

    The width must be a power of two.
    """
    for flips in signs:
        vectors = vectors * flips
        step = 1
        while step < vectors.shape[1]:
            halves = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(vectors), -1)
            step *= 2
    return vectors


def nearest_axes(rotated: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector, nearest first, as numbers below twice the width."""
    width = rotated.shape[1]
    size = np.abs(rotated)
    near = np.argsort(-size, axis=1, kind="stable")[:, :probes]
    return near + width * (np.take_along_axis(rotated, near, axis=1) < 0)


def bucket_codes(vectors: np.ndarray, tables: int, probes: int, seed: int) -> np.ndarray:
    """Bucket codes, vectors x tables x (1 + 2 * (probes - 1)).

    A bucket is a pair of nearest axes after two rotations. The first code is
    the vector's own; the others replace one of the axes by the next nearest.
    """
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    out = []
    for _ in range(tables):
        first, second = (nearest_axes(rotate(padded, random.choice([-1.0, 1.0], (3, width))), probes) for _ in range(2))
        pairs = [first[:, 0] * 2 * width + second[:, 0]]
        pairs += [first[:, k] * 2 * width + second[:, 0] for k in range(1, first.shape[1])]
        pairs += [first[:, 0] * 2 * width + second[:, k] for k in range(1, second.shape[1])]
        out.append(np.stack(pairs, axis=1))
    return np.stack(out, axis=1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, width)


def _runs_of_width(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Chunks of rows whose vectors have one width."""
    widths = np.asarray(batch.column(column).value_lengths())
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        for k in range(0, len(rows), _CHUNK):
            yield int(width), batch.take(pa.array(rows[k : k + _CHUNK]))


def dedup_embeddings(
    vectors: DataFrame, threshold: float = 0.93, tables: int = 14, probes: int = 3, seed: int = 42,
    key: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors of one label with a cosine of at least ``threshold`` are linked.
    Equal vectors are hashed once, with their number. Others are candidates if
    a bucket that one of them probes is the other's own in any of the
    ``tables``; the cosine of each candidate pair is then computed in double
    precision. No pair below the threshold is linked; with the default
    settings about one linked pair in ten thousand at the threshold itself may
    be missed, fewer above it.

    Vectors that are null, empty, zero, or hold nulls or non-finite numbers, and
    those with a null label, link with nothing. Vectors of different length
    don't link. A repeated row counts as another vector. Columns other than
    the three named are not used.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(embedding).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    plain = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & plain, F.lit(False))
    group = F.when(usable, F.struct(F.xxhash64(F.lit(seed), "label", "vector").alias("h1"), F.xxhash64(F.lit(seed + 1), "label", "vector").alias("h2")))
    rows = rows.withColumn("group", group)
    classes = (
        rows.filter("group is not null").groupBy("group")
        .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("n"), F.any_value("vector").alias("vector"), F.any_value("label").alias("label"))
        .checkpoint()
    )

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, part in _runs_of_width(batch, "vector"):
                codes = bucket_codes(_matrix(part.column("vector"), width), tables, probes, seed)
                n, _, each = codes.shape
                table = np.broadcast_to(np.arange(tables)[None, :, None], codes.shape)
                rows = pa.array(np.repeat(np.arange(n), tables * each))
                own = np.broadcast_to(np.arange(each) == 0, codes.shape)
                columns = [part.column("node").take(rows), part.column("part").take(rows), pa.array((codes * tables + table).ravel()), pa.array(own.ravel())]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "part", "code", "own"])

    part = F.xxhash64("label", F.size("vector"))
    buckets = classes.select("node", "vector", part.alias("part")).mapInArrow(hashed, "node bigint, part bigint, code bigint, own boolean")
    own = buckets.filter("own").select("part", "code", F.col("node").alias("b"))
    pairs = (
        buckets.select("part", "code", F.col("node").alias("a")).join(own, ["part", "code"]).filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )

    def cosines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, part in _runs_of_width(batch, "x"):
                x, y = _matrix(part.column("x"), width), _matrix(part.column("y"), width)
                # Scaling by the largest entry keeps squares of extreme numbers finite.
                x, y = x / np.abs(x).max(axis=1, keepdims=True), y / np.abs(y).max(axis=1, keepdims=True)
                cosine = (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))
                yield part.select(["a", "b", "n_a", "n_b"]).filter(pa.array(cosine >= threshold))

    sides = [classes.select(F.col("node").alias(k), F.col("vector").alias(v), F.col("n").alias(f"n_{k}")) for k, v in (("a", "x"), ("b", "y"))]
    links = pairs.join(sides[0], "a").join(sides[1], "b").filter(F.size("x") == F.size("y"))
    links = links.select("a", "b", "n_a", "n_b", "x", "y").mapInArrow(cosines, "a bigint, b bigint, n_a bigint, n_b bigint").checkpoint()
    degree = links.select(F.col("a").alias("node"), F.col("n_b").alias("n")).unionAll(links.select(F.col("b").alias("node"), F.col("n_a").alias("n")))
    found = (
        classes.select("group", "node", "n")
        .join(degree.groupBy("node").agg(F.sum("n").alias("others")), "node", "left")
        .join(connected_components(links), "node", "left")
        .select("group", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return rows.select("id", "group").join(found, "group", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
