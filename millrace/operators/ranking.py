"""Exact ranks that do not sort a whole group in one task.

A competition rank (1, 1, 3) of a row equals one plus the number of rows of
its group with a strictly higher score.  Counting rows per distinct score
gives a histogram that is far smaller than the group (a group of n rows has
at most about sqrt(2n) distinct counts when the scores are counts), so the
ordered window runs over the histogram and the ranks are joined back on
(group, score).  A hot group then costs one partial aggregate, not a sort
of all its rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_histogram(
    df: DataFrame, group: Sequence[str], score: str, rank_col: str = "rank"
) -> DataFrame:
    """Add the competition rank of ``score`` (descending) inside each group."""
    grp = list(group)
    hist = df.groupBy(*grp, score).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*grp).orderBy(F.desc(score)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        *grp, score, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return df.join(ranks, [*grp, score], "inner")
