"""Periodic runs of words: passages that repeat themselves, found after texts are split at rare words.

A run of period ``q`` is a stretch in which words ``q`` apart are identical. It
holds at least two periods, so each of its words occurs at least twice in any
segment around it. Words that occur once in their segment therefore split it,
and so on within the pieces. Only what is left is scanned for lags.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.llm.batches import add_text_columns
from lendspark.llm.words import Words, hash_words, mix

MIN_WORDS = 12
# Splitting ends once a round removes less than this share of the words: scanning them costs less than another round.
WORTHWHILE = 0.01
# Places of a lag that are compared in one step.
_AT_ONCE = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _within(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive stretches."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def repetitive_segments(words: Words, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments that can hold runs: those whose words occur more than once in them."""
    n, hashes = len(words.hashes), words.hashes
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    before, after = np.full(n, -1), np.full(n, n)
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    starts, ends = words.bounds[:-1], words.bounds[1:]
    while True:
        long = ends - starts >= min_words
        starts, ends = starts[long], ends[long]
        lengths = ends - starts
        at = np.repeat(starts, lengths) + _within(lengths)
        rare = at[(before[at] < np.repeat(starts, lengths)) & (after[at] >= np.repeat(ends, lengths))]
        if len(rare) <= WORTHWHILE * len(at):
            return starts, ends
        starts, ends = np.sort(np.concatenate([starts, rare + 1])), np.sort(np.concatenate([ends, rare]))


def _blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Ranges whose sizes add up to at most ``_AT_ONCE``, or of one larger element."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + _AT_ONCE, "right")))
        yield slice(start, end)
        start = end


def scan_lags(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs within the segments as rows (start, end, period), by start, then period.

    Words that equal those a lag ``q`` later stand at least ``q`` in a row in a run,
    so looking at every ``q``-th word finds each run. A segment of ``n`` words thus
    takes about ``n * log(n)`` comparisons for all its lags. From a place where
    several words agree, the run is followed both ways in steps of powers of two,
    by hashes of as many words.
    """
    lengths = ends - starts
    if not len(lengths):
        return np.empty((0, 3), np.int64)
    # The segments are put together; ``first`` and ``last`` are their borders there.
    text = hashes[np.repeat(starts, lengths) + _within(lengths)]
    last = np.cumsum(lengths)
    first = last - lengths
    levels = [text]
    while 2 << (len(levels) - 1) <= lengths.max():
        step = 1 << (len(levels) - 1)
        levels.append(mix(levels[-1] * _ODD + np.append(levels[-1][step:], np.zeros(step, np.uint64))))
    # Of the words that agree, half stand on one side of the place.
    level = (max(1, (-(-min_words // 2) + 2) // 2)).bit_length() - 1
    sample, width = levels[min(level, len(levels) - 1)], 1 << min(level, len(levels) - 1)

    segment = np.repeat(np.arange(len(lengths)), lengths // 2)
    lag = _within(lengths // 2) + 1
    places = (lengths[segment] - 1) // lag
    found = [np.empty((0, 3), np.int64)]
    for part in _blocks(places):
        n = places[part]
        q, low, high = (np.repeat(x, n) for x in (lag[part], first[segment[part]], last[segment[part]]))
        a = low + _within(n) * q
        back = np.maximum(a - width + 1, 0)
        agree = (sample[a] == sample[a + q]) | (sample[back] == sample[np.minimum(back + q, len(text) - 1)])
        a, q, low, high = (x[agree] for x in (a, q, low, high))
        left, right = a.copy(), a + q
        for k in range(len(levels) - 1, -1, -1):
            step, marks = 1 << k, levels[k]
            fits = right + step <= high
            fits[fits] = marks[right[fits]] == marks[right[fits] - q[fits]]
            right += step * fits
            fits = left - step >= low
            fits[fits] = marks[left[fits] - step] == marks[left[fits] - step + q[fits]]
            left -= step * fits
        run = right - left >= np.maximum(min_words, 2 * q)
        found.append(np.unique(np.stack([left[run], right[run], q[run]], axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch found for several lags has the smallest of them as its period.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    runs[:, :2] += (starts - first)[np.searchsorted(last, runs[:, 0], "right")][:, None]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """Each row's words joined by single spaces, without those that a run repeats."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    row = np.searchsorted(words.bounds, kept, "right") - 1
    spaced = np.append(row[1:] == row[:-1], False) if len(kept) else np.empty(0, bool)
    # Between two kept words of a row stands at least one byte of white space, right after the first.
    edges = np.zeros(len(words.data) + 2, np.int64)
    edges[words.starts[kept]] += 1
    np.add.at(edges, words.ends[kept] + spaced, -1)
    inside = np.cumsum(edges[:-2]) > 0
    data = words.data.copy()
    data[words.ends[kept][spaced]] = ord(" ")
    offsets = np.concatenate(([0], np.cumsum(inside)))[words.rows].astype(np.int32)
    return pa.StringArray.from_buffers(len(words.rows) - 1, pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def collapse_repeats(docs: DataFrame, min_words: int = MIN_WORDS, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Adds ``n_words``, ``runs`` and ``collapsed`` to each document.

    ``runs`` lists every run of at least ``min_words`` words and two periods that
    no neighbouring word extends: its first word, counted from 0, its length and its
    smallest period, by start, then period. ``collapsed`` is the text
    without the words that repeat a run's first period, joined by single spaces. Words stand
    between white space and are compared as they are, upper and lower case apart.

    A null or empty text has no words, no runs and an empty ``collapsed``. Each
    row is judged on its own, so repeated rows get equal results. Columns that
    bear the names of the added ones are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = hash_words(texts, "cased")
        runs = scan_lags(words.hashes, *repetitive_segments(words, min_words), min_words)
        cuts = np.searchsorted(runs[:, 0], words.bounds)
        begin = words.bounds[np.searchsorted(words.bounds, runs[:, 0], "right") - 1]
        columns = [runs[:, 0] - begin, runs[:, 1] - runs[:, 0], runs[:, 2]]
        lists = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
        return [
            pa.array(np.diff(words.bounds), pa.int64()),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), lists),
            _collapsed(words, runs),
        ]

    return add_text_columns(docs, text, "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", compute, keep)
