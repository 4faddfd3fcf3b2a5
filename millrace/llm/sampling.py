"""Samples that depend only on the ids of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drawn(id_col: str, most: int, rows: Column) -> Column:
    """True for about ``most`` of ``rows`` rows, those with the lowest hashes, or for all if there are no more."""
    return F.xxhash64(id_col) / F.lit(2.0**64) + 0.5 <= F.lit(most) / rows
