"""Trigrams that each match of a regular expression must hold."""

from __future__ import annotations

from itertools import product
from re import _parser  # the standard library's own parser of expressions

# Texts that consecutive parts of an expression may stand for; what has more says nothing about trigrams.
MOST_TEXTS = 64


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    """The texts that the parts stand for one after the other, or None if they are too many."""
    texts = {""}
    for part in parts:
        if part is None or len(texts) * len(part) > MOST_TEXTS:
            return None
        texts = {a + b for a, b in product(texts, part)}
    return texts


def _parts(tree: list) -> list[set[str] | None]:
    """Consecutive parts of a parsed expression: the lower-case texts that each stands for, or None for any text."""
    parts: list[set[str] | None] = []
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL":
            parts.append({chr(value).lower()})
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            parts.append({chr(v).lower() for _, v in value})
        elif name == "SUBPATTERN":
            parts += _parts(value[-1])
        elif name == "BRANCH":
            choices = [_joined(_parts(choice)) for choice in value[1]]
            parts.append(None if None in choices else set().union(*choices))
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            low, high, repeated = value
            inner = _parts(repeated)
            if (low, high) == (0, 1):
                once = _joined(inner)
                parts.append(None if once is None else once | {""})
            else:
                # Repeats beyond the third bring no new trigrams.
                parts += inner * min(low, 3)
                if low != high or low > 3:
                    parts.append(None)
        elif name not in ("AT", "ASSERT", "ASSERT_NOT"):
            parts.append(None)
    return parts


def _fewest(choices: list[frozenset[str]]) -> list[frozenset[str]]:
    """The sets without those that hold another one."""
    return sorted({c for c in choices if not any(other < c for other in choices)}, key=sorted)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams: the lower-case form of a text with a match of ``pattern`` holds all trigrams of at least one set.

    Empty if matches needn't hold any trigram; they are only found by a full scan.
    """
    query: list[frozenset[str]] = []
    parts = [*_parts(list(_parser.parse(pattern))), None]
    start = 0
    while start < len(parts):
        end = start
        while (texts := _joined(parts[start : end + 1])) is not None:
            known, end = texts, end + 1
        if end > start and min(map(len, known)) >= 3:
            choices = _fewest([frozenset(t[k : k + 3] for k in range(len(t) - 2)) for t in known])
            both = _fewest([a | b for a, b in product(query, choices)]) if query else choices
            # Leaving a condition out only lets more texts through.
            query = both if len(both) <= MOST_TEXTS else query
        start = max(end, start + 1)
    return query
