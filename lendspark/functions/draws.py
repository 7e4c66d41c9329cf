"""Repeatable keyed uniform draws.

``rand(seed)`` depends on how rows are spread over partitions, so a re-run on a
different cluster would decide loans differently. Here a draw is a pure function
of the seed, a tag naming its use, and the row key: the first 8 hex digits of
the MD5 of ``"{seed}:{tag}:{key}"`` read as an unsigned number ``h`` give
``u = (h + 0.5) / 2^32``, strictly inside (0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = 4294967296.0


def keyed_uniform(key: Column | str, tag: str, seed: int = 42) -> Column:
    """Uniform draw in (0, 1) from ``seed``, ``tag`` and the decimal text of ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{tag}:"), key.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_TO_32)
