"""Consecutive row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir


def number_in_groups(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position`` (from 0, by ``order``) and ``total`` within each value of ``group``.

    Rows are sorted over all partitions and each partition's share of a group
    is counted on its own, so no task ever holds a whole group.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = (
        rows.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    shares = rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        F.col(group).alias("_group"),
        F.col("_part").alias("_of"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("total"),
    ).checkpoint()
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))
    numbered = rows.join(shares, same).withColumn("position", F.col("_row") + F.col("_shift"))
    return numbered.drop("_row", "_part", "_group", "_of", "_shift")
