"""Search for short licence notices that tolerates spelling errors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lendspark.llm.batches import add_text_columns

# A-Z to a-z, and every byte outside words to a space. Words are ASCII letters, digits and non-ASCII characters.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class Notice:
    """A phrase of lower-case words that names licence ``label``; ``errors`` edits are tolerated.

    Exact places of a ``base`` notice are counted as such in the result.
    """

    label: str
    phrase: str
    errors: int
    base: bool = False

    @cached_property
    def seeds(self) -> list[tuple[bytes, int]]:
        """``errors + 1`` pieces of the phrase and their offsets: with so few edits, one piece is untouched."""
        text, n = self.phrase.encode(), self.errors + 1
        cuts = [len(text) * k // n for k in range(n + 1)]
        return [(text[a:b], a) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        """Whole words that match the phrase with the fewest edits, at most ``errors``."""
        return regex.compile(rb"(?b)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (regex.escape(self.phrase.encode()), self.errors))


NOTICES = (
    Notice("gpl", "gnu general public license", 2, base=True),
    Notice("apache", "apache license", 1, base=True),
    Notice("cc-by", "cc by", 0, base=True),
    Notice("mit", "mit license", 1, base=True),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 5),
    Notice("apache", "you may not use this file except in compliance with the license", 4),
    Notice("proprietary", "all rights reserved", 1),
)

COLUMNS = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, "
    "matches array<struct<label: string, word: bigint, n_words: int, edits: int>>"
)


def normal_words(text: bytes) -> bytes:
    """The words of a text, A-Z lower-cased, with one space between them."""
    return b" ".join(text.translate(_FOLD).split())


def find_notice(words: bytes, notice: Notice) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of each place of the notice in normalised words.

    Each exact seed points at one place. If the phrase stands there as whole
    words, it is a match with no edits; if not, as in a plural, the pattern looks
    for it in a window that is wider by the tolerated edits.
    """
    phrase, slack = notice.phrase.encode(), notice.errors
    exact, near = set(), {}
    for seed, offset in notice.seeds:
        at = words.find(seed)
        while at >= 0:
            start = at - offset
            end = start + len(phrase)
            unchanged = start >= 0 and words.startswith(phrase, start)
            if unchanged and words[max(0, start - 1) : start] in (b"", b" ") and words[end : end + 1] in (b"", b" "):
                exact.add(start)
            elif slack:
                # One character more on each side: a search finds no inserted letter right where it begins.
                low, high = max(0, start - slack - 1), min(len(words), end + slack + 1)
                if found := notice.pattern.search(words, low, high):
                    # A window border isn't a word border.
                    if words[found.start() - 1 : found.start()] in (b"", b" ") and words[found.end() : found.end() + 1] in (b"", b" "):
                        near[found.start()] = (found.end(), sum(found.fuzzy_counts))
            at = words.find(seed, at + 1)
    for start in exact:
        yield start, start + len(phrase), 0
    taken = sorted(exact)
    for start, (end, edits) in near.items():
        if edits and not any(start < s + len(phrase) and s < end for s in taken):
            yield start, end, edits


def _scan(text: bytes, notices: Sequence[Notice]) -> dict:
    words = normal_words(text)
    places = sorted((start, end, edits, k) for k, notice in enumerate(notices) for start, end, edits in find_notice(words, notice))
    matches, base, at, word = [], [], 0, 0
    for start, end, edits, k in places:
        word += words.count(b" ", at, start)
        at = start
        matches.append({"label": notices[k].label, "word": word, "n_words": words.count(b" ", start, end) + 1, "edits": edits})
        if notices[k].base and not edits:
            base.append((word, notices[k].label))
    return {
        "n_words": words.count(b" ") + 1 if words else 0,
        "n_base": len(base),
        "first_word": base[0][0] if base else None,
        "last_word": base[-1][0] if base else None,
        "base_labels": ",".join(sorted({label for _, label in base})),
        "labels": ",".join(sorted({m["label"] for m in matches})),
        "score": max((1 - edits / len(notices[k].phrase) for _, _, edits, k in places), default=0.0),
        "matches": matches,
    }


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Adds the licence notices found in each whole text.

    ``matches`` lists label, first word (from 0), length in words and edits of
    each place. ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    cover unchanged places of base notices; ``labels`` covers all. ``score``
    is the share of characters left unedited in the best match. Without a match
    the labels are empty texts and the score is 0. A null text is an empty one.
    Columns with the names of the added ones are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = [_scan(t.as_buffer().to_pybytes() if t.is_valid else b"", notices) for t in texts]
        types = {"matches": pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int32()), ("edits", pa.int32())]))}
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), types["matches"]]
        return [pa.array([r[n] for r in rows], kind) for n, kind in zip(names, kinds)]

    return add_text_columns(docs, text, COLUMNS, compute, keep)
