"""Bounded samples whose size in transit doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def among_smallest(hashed: Column, wanted: int, total: Column) -> Column:
    """Whether a 64-bit hash is small enough to be among the ``wanted`` smallest of ``total``, with room to spare.

    Filtering by it before sorting leaves the sample as it is, but only about as many rows as wanted are
    sorted, not as many for every task.
    """
    share = F.lit(1.5 * wanted + 50) / F.greatest(total, F.lit(1))
    return hashed.cast("double") / 2.0**64 + 0.5 <= share
