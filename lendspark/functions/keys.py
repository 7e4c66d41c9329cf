"""De-duplication of re-sent feed rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a task should group at once; it holds them all in memory.
ROWS_PER_TASK = 100_000


def tasks_for(df: DataFrame) -> int:
    """Number of tasks that bounds what each has to group, however large a table is. Counts the rows, so pass a plain table."""
    return max(1, math.ceil(df.count() / ROWS_PER_TASK))


def once_per_key(df: DataFrame, *keys: str, by: str | None = None) -> DataFrame:
    """Keep one row per key of an already projected frame.

    The feeds re-send rows as exact copies: rows that agree on the key agree on
    every column. So the distinct projected rows are exactly one row per key,
    and Spark plans the distinct as a hash aggregate on the row whose partial
    (map-side) step collapses copies before the shuffle. Project to the
    columns you need first (the key among them): the shuffle then carries only
    those.

    ``by`` names the column of the join or grouping that follows. Copies agree
    on it too, so rows are shuffled on it once and the next step finds them in place.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the projection {df.columns}")
    return (df.repartition(by) if by else df).distinct()


def row_fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that stand for a whole row: rows are equal, nulls included, if and practically only if these are.

    Hashes pass over nulls, so which columns are null is hashed as well.
    """
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return F.struct(*(F.xxhash64(F.lit(seed), nulls, *columns).alias(f"h{seed}") for seed in (1, 2)))


def loose_text(text: Column | str) -> Column:
    """Text for comparing hand-written values: lower-cased, without white space (no-break spaces too) at its ends."""
    return F.lower(F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
