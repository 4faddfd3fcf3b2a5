"""Generic grouping, ranking and union operators on DataFrames.

They are thin, declarative compositions of Spark operators so that Catalyst
keeps its freedom: aggregations get partial (map-side) aggregation, global
top-k becomes ``TakeOrderedAndProject``, and per-group top-k gets a local
``WindowGroupLimit`` before its shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir

# Largest k for which Spark limits each group before the window's shuffle
# (spark.sql.optimizer.windowGroupLimitThreshold defaults to 1000).
_GROUP_LIMIT_THRESHOLD = 1000


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def count_by_key(df: DataFrame, *keys: Column | str, name: str = "cnt") -> DataFrame:
    """Rows per key; null keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def tagged_union(
    inputs: Mapping[str, DataFrame], cols: Sequence[str], tag_col: str = "tag"
) -> DataFrame:
    """UNION ALL of differently shaped inputs, each row marked with its origin."""
    parts = [df.select(*cols, F.lit(tag).alias(tag_col)) for tag, df in inputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Exactly the first ``k`` rows in ``order`` (a bounded top-k, no full sort)."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(
    df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The limit runs first as a bounded top-k on each partition; numbering only
    touches the ``k`` survivors.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread: Column | None = None,
    buckets: int = 64,
) -> DataFrame:
    """At most ``k`` rows per group in ``order``, numbered 1..k; ties are cut.

    Up to Spark's group-limit threshold the planner limits each group inside
    every map task before the shuffle.  Above it, rows are first cut to ``k``
    per (group, bucket of ``spread``) so that a hot group never sends more
    than ``buckets * k`` rows to the task that ranks it.  ``spread`` must be a
    column that is distinct within a group, such as the word of a count table.
    """
    grp = list(group)
    cand = df
    if k > _GROUP_LIMIT_THRESHOLD and spread is not None:
        bucket = F.pmod(F.xxhash64(spread), F.lit(buckets))
        w1 = Window.partitionBy(*grp, bucket).orderBy(*order)
        cand = df.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w = Window.partitionBy(*grp).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k
    )


def best_per_group(df: DataFrame, group: Sequence[str], score: str) -> DataFrame:
    """Every row tied for its group's highest (non-null) score.

    The maximum is found with a partial aggregate and matched back with an
    equi-join on (group, score), so a hot group is never ranked in one task.
    """
    grp = list(group)
    best = df.groupBy(*grp).agg(F.max(score).alias("_best"))
    cond = [df[g].eqNullSafe(best[g]) for g in grp] + [df[score] == best["_best"]]
    return df.join(best, cond, "inner").select(df["*"])


def share_of_total(df: DataFrame, count_col: str, name: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` as a double, null when the sum is 0.

    The total is a scalar subquery: Spark computes it once with a partial
    aggregate and substitutes the value, with no join and no single-task
    window over the rows.
    """
    total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(name, F.try_divide(F.col(count_col).cast("double"), total))


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """All rows with their 1-based place in ``order``.

    The rows are sorted by range and numbered in each range; the sizes of the
    ranges before give the offsets.  No task sees more than its own range.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = df.orderBy(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranges.withColumn("_place", place).join(sizes.withColumn("_before", before), "_range")
    number = (F.col("_place") + F.col("_before")).cast("int")
    return numbered.withColumn(name, number).drop("_range", "_place", "_size", "_before")
