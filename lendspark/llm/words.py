"""Words of whole texts as 64-bit hashes, computed on Arrow string buffers with numpy.

Tasks that compare texts word by word need one number per word, not one Python
string. The functions here find word borders and hash words for a whole slice
of rows at once; a slice is bounded in bytes, so memory does not depend on how
many rows an Arrow batch holds (one very long text makes a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xBF58476D1CE4E5B9)
_ODD_3 = np.uint64(0x94D049BB133111EB)
# Masks that keep the first 0 to 8 bytes of a little-endian 64-bit load.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def _byte_tables(separators: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """(is a word byte, byte with A-Z lower-cased) for all 256 byte values.

    With ``separators`` every other byte belongs to a word; without, words are
    made of ASCII letters, digits and all bytes of non-ASCII characters.
    """
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    if separators is not None:
        word = np.ones(256, dtype=bool)
        word[list(separators)] = False
    else:
        word = np.zeros(256, dtype=bool)
        word[48:58] = word[65:91] = word[97:123] = word[128:] = True
    return word, fold


_TABLES = {"spaced": _byte_tables(SPACES), "alphanumeric": _byte_tables(None), "cased": (_byte_tables(SPACES)[0], np.arange(256, dtype=np.uint8))}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finisher)."""
    values = (values ^ (values >> np.uint64(30))) * _ODD_2
    values = (values ^ (values >> np.uint64(27))) * _ODD_3
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive rows: ``hashes[bounds[i]:bounds[i + 1]]`` are those of row ``i``.

    ``starts`` and ``ends`` are byte positions in ``data``; row ``i`` holds the
    bytes ``rows[i]:rows[i + 1]`` of ``data``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    rows: np.ndarray

    def prefixes(self, length: int) -> np.ndarray:
        """A hash of the first ``length`` bytes, up to 8, of each word."""
        loads = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=np.append(self.data, np.zeros(8, np.uint8)), strides=(1,))
        return mix((loads[self.starts] & _KEEP[np.minimum(self.ends - self.starts, length)]) + np.uint64(length))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets (from 0) and the bytes of a string array; a null row has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, or of one longer text."""
    if not len(texts):
        return
    offsets, _ = _bytes_of(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield start, min(end, len(texts))
        start = end


def hash_words(texts: pa.Array, kind: str = "spaced") -> Words:
    """Words of each row, A-Z lower-cased: ``spaced`` ones between white space, or ``alphanumeric`` ones. ``cased`` are ``spaced`` ones as they stand."""
    rows, data = _bytes_of(texts)
    is_word, fold = _TABLES[kind]
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)  # one byte before and one after the text
    inside[1:-1] = is_word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    cuts = rows[1:-1]
    before[cuts[cuts < n]] = False
    after[cuts[cuts > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    padded = np.zeros(n + 8, dtype=np.uint8)
    padded[:n] = fold[data]
    loads = np.ndarray((n + 1,), dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    hashes = mix((loads[starts] & _KEEP[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _ODD_1)
    done, long = 8, np.flatnonzero(lengths > 8)
    while len(long):
        part = loads[starts[long] + done] & _KEEP[np.minimum(lengths[long] - done, 8)]
        hashes[long] = mix(hashes[long] * _ODD_1 + part)
        done += 8
        long = long[lengths[long] > done]
    return Words(hashes, np.searchsorted(starts, rows), starts, ends, padded[:n], rows)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; fewer words make one run, none make none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = hashes[: len(hashes) - size + 1]
    for k in range(1, size):
        runs = mix(runs * _ODD_1 + hashes[k : len(hashes) - size + 1 + k])
    return mix(runs + np.uint64(size))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each row."""
    return [np.unique(shingles(words.hashes[a:b], size)) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
