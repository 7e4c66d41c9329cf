"""Ordered, first-match-wins rule lists as ``CASE WHEN`` chains."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Iterable[tuple[Column, object]], otherwise: object) -> Column:
    """Return the value of the first case whose condition holds, else ``otherwise``.

    A condition that evaluates to NULL counts as false, so NULL inputs fall
    through to ``otherwise`` exactly as in a SQL searched ``CASE``.
    """
    expr = None
    for condition, value in cases:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    default = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return default if expr is None else expr.otherwise(default)


def lookup(column: Column, pairs: Iterable[tuple[object, object]], otherwise: object) -> Column:
    """Map exact values of ``column`` to labels; anything else, NULL included, gets ``otherwise``."""
    return first_match(((column == key, value) for key, value in pairs), otherwise)
