"""Benchmark passages in training texts, found by spaced seeds: equal words at fixed distances, whatever stands between them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.batches import add_text_columns
from lendspark.llm.words import Words, hash_words, mix

MIN_WORDS = 12
MIN_SHARE = 0.8
# Places of the words that a seed compares; it ignores those between. Every overlap with 12 equal words or more, and
# more than 80 % of its words equal, agrees with one of these masks somewhere, wherever words are replaced.
MASKS = ((0, 1, 2, 4, 5, 6), (0, 1, 2, 8, 10, 11))
# Words of benchmark text that are held in memory at once; a larger benchmark is searched for in several blocks.
BLOCK_WORDS = 2_000_000
_BITS = 22
_ODD = np.uint64(0x9E3779B97F4A7C15)
# Seeds and words that are compared in one step.
_AT_ONCE = 1 << 20

LEAKS = "array<struct<item_id: bigint, word: int, n_words: int, matched: int>>"


def masks_for(min_words: int, min_share: float) -> tuple[tuple[int, ...], ...]:
    """Masks of which every overlap under these conditions matches at least one.

    Conditions at least as strict as the usual ones have ``MASKS``. Others have a run of
    words: ``d`` differences cut an overlap into ``d + 1`` pieces, and it needs more equal
    words the more differences it has, so its longest piece can't be shorter.
    """
    if min_words >= MIN_WORDS and min_share >= MIN_SHARE:
        return MASKS
    ratio = min_share / max(1 - min_share, 1e-9)
    return (tuple(range(min(-(-max(min_words, int(ratio * d) + 1) // (d + 1)) for d in range(max(1, min_words))))),)


def seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """One hash of the masked words for each place where the mask fits."""
    places = max(0, len(words) - mask[-1])
    found = np.full(places, len(mask), np.uint64)
    for k in mask:
        found = mix(found * _ODD + words[k : k + places])
    return found


@dataclass
class SeedIndex:
    """Seeds of a block of benchmark items, whose words stand one after the other in ``words``.

    For each mask: sorted hashes, their places in ``words``, and a bit
    table that tells most other hashes apart without a search.
    """

    ids: list[int]
    words: np.ndarray
    bounds: np.ndarray
    seeds: dict[tuple[int, ...], tuple[np.ndarray, np.ndarray, np.ndarray]]


def build_index(items: Sequence[tuple[int, np.ndarray]], masks: tuple[tuple[int, ...], ...], min_words: int) -> SeedIndex:
    """Seeds of all masks; an item with fewer than ``min_words`` words must agree as a whole and is one seed."""
    bounds = np.concatenate(([0], np.cumsum([len(words) for _, words in items]))).astype(np.int64)
    found: dict[tuple[int, ...], list[tuple[np.ndarray, np.ndarray]]] = {}
    for (_, words), start in zip(items, bounds.tolist()):
        for mask in masks if len(words) >= min_words else [tuple(range(len(words)))]:
            hashes = seed_hashes(words, mask)
            found.setdefault(mask, []).append((hashes, start + np.arange(len(hashes))))
    tables = {}
    for mask, parts in found.items():
        hashes, places = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        bits = np.zeros(1 << _BITS, bool)
        bits[hashes >> np.uint64(64 - _BITS)] = True
        tables[mask] = (hashes[order], places[order], bits)
    return SeedIndex([k for k, _ in items], np.concatenate([np.empty(0, np.uint64), *(w for _, w in items)]), bounds, tables)


def best_overlap(same: np.ndarray, min_words: int, min_share: float) -> tuple[int, int, int] | None:
    """(start, length, matches) of the best run with ``min_words`` matches and a share of matches above ``min_share``, if any.

    A match gains ``1 - min_share`` and a difference costs ``min_share``, so the runs
    with a positive sum are those with such a share; the best gains most.
    """
    matches = np.concatenate(([0], np.cumsum(same)))
    sums = matches - min_share * np.arange(len(matches))
    # The last start that leaves enough matches before each end.
    last = np.searchsorted(matches, matches - min_words, "right") - 1
    gain = np.where(last >= 0, sums - np.minimum.accumulate(sums)[last], 0)
    end = int(gain.argmax())
    if gain[end] < 1e-9:
        return None
    start = int(sums[: last[end] + 1].argmin())
    return start, end - start, int(matches[end] - matches[start])


def _blocks(sizes: np.ndarray, limit: int = _AT_ONCE) -> Iterator[slice]:
    """Ranges whose sizes add up to at most ``limit``, or of one larger element."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")))
        yield slice(start, end)
        start = end


def _alignments(words: Words, index: SeedIndex, min_words: int) -> set[tuple[int, int, int]]:
    """(row, item, position of the item's first word) where a seed and enough other words agree."""
    found = set()
    lengths = np.diff(index.bounds)
    for mask, (seeds, places, bits) in index.seeds.items():
        hashes = seed_hashes(words.hashes, mask)
        at = np.flatnonzero(bits[hashes >> np.uint64(64 - _BITS)])
        first, last = np.searchsorted(seeds, hashes[at], "left"), np.searchsorted(seeds, hashes[at], "right")
        hit = last > first
        at, first, number = at[hit], first[hit], (last - first)[hit]
        for part in _blocks(number):
            n = number[part]
            place = places[np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            position = np.repeat(at[part], n)
            item = np.searchsorted(index.bounds, place, "right") - 1
            row = np.searchsorted(words.bounds, position, "right") - 1
            row, item, shift = np.unique(np.stack([row, item, position - place + index.bounds[item]]), axis=1)
            a, b = np.maximum(words.bounds[row], shift), np.minimum(words.bounds[row + 1], shift + lengths[item])
            for some in _blocks(b - a):
                n = (b - a)[some]
                starts = np.cumsum(n) - n
                here = np.repeat(a[some] - starts, n) + np.arange(n.sum())
                same = words.hashes[here] == index.words[here + np.repeat((index.bounds[item] - shift)[some], n)]
                enough = np.add.reduceat(same, starts, dtype=np.int64) >= np.minimum(min_words, lengths[item[some]])
                found.update(zip(*(x[some][enough].tolist() for x in (row, item, shift))))
    return found


def _leaks(words: Words, index: SeedIndex, min_words: int, min_share: float) -> list[list[dict]]:
    """Verified overlaps of each row."""
    found: list[list[dict]] = [[] for _ in range(len(words.bounds) - 1)]
    for row, k, shift in sorted(_alignments(words, index, min_words)):
        item = index.words[index.bounds[k] : index.bounds[k + 1]]
        low, high = int(words.bounds[row]), int(words.bounds[row + 1])
        a, b = max(low, shift), min(high, shift + len(item))
        if best := best_overlap(words.hashes[a:b] == item[a - shift : b - shift], min(min_words, len(item)), min_share):
            start, n, matched = best
            found[row].append({"item_id": index.ids[k], "word": a + start - low, "n_words": n, "matched": matched})
    return [sorted(leaks, key=lambda x: (x["word"], x["item_id"])) for leaks in found]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_share: float = MIN_SHARE,
    block_words: int = BLOCK_WORDS,
    text: str = "text",
    keep: Sequence[str] | None = None,
    name: str = "leaks",
) -> DataFrame:
    """Adds a column ``name``: benchmark passages in each whole text, with their place, length and equal words.

    A leak is an alignment of text and item in which at least ``min_words``
    words agree, or all of a shorter item, and more than ``min_share`` of the
    words between them. Words are runs of letters and digits, without case. Seeds of
    the benchmark are sent to the tasks in blocks of about ``block_words`` words,
    one pass each. Null and empty texts have no leaks, null and empty items
    match nothing, repeated items are reported each. A column that bears
    the name already is replaced.
    """

    def hashes(texts: pa.Array) -> list[pa.Array]:
        words = hash_words(texts, "alphanumeric")
        return [pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), pa.array(words.hashes.view(np.int64)))]

    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // (4 * block_words) + 1
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != name.lower()]
    found: list[str] = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = add_text_columns(part, "text", "words array<bigint>", hashes, keep=["item_id"]).collect()
        index = build_index([(r["item_id"], np.array(r["words"], np.int64).view(np.uint64)) for r in rows if r["words"]], masks_for(min_words, min_share), min_words)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def compute(texts: pa.Array, shared=shared) -> list[pa.Array]:
            found = _leaks(hash_words(texts, "alphanumeric"), shared.value, min_words, min_share)
            kind = pa.struct([("item_id", pa.int64()), ("word", pa.int32()), ("n_words", pa.int32()), ("matched", pa.int32())])
            return [pa.array(found, pa.list_(kind))]

        column = f"_leaks_{block}"
        needed = [text] if block < blocks - 1 and text not in columns else []
        docs = add_text_columns(docs, text, f"{column} {LEAKS}", compute, keep=[*columns, *found, *needed])
        found.append(column)
    return docs.withColumn(name, F.concat(*found)).select(*columns, name)
