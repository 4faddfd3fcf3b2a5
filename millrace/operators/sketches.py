"""Distinct counts over any period from small stored daily summaries.

A summary is a HyperLogLog sketch of the values seen on a day.  Summaries of
several days are merged without reading the rows again, and adding rows that
were already counted changes nothing, so late and repeated rows are harmless.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.sources.keyed_store import KeyedStore

#: 2**14 registers: 16 KB a day, and estimates within 2 % in all but one of 300 cases.
PRECISION = 14
_SCHEMA = "slot struct<name: string, day: date>, added long, sketch binary"


def daily_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Stored summaries: one per name (such as a corpus or a system) and day."""
    return KeyedStore(spark, folder, _SCHEMA, "slot", "added")


def add_to_days(store: KeyedStore, rows: DataFrame, value: str, day: Column, writer: str, batch: int, name: Column | None = None) -> None:
    """Add the values of ``rows`` to the summaries of their days, as one batch of ``writer``.

    Only the summaries of days that occur in ``rows`` are read and written.
    Rows without a value or a day are left out.
    """
    if store.has(writer, batch):
        return
    slot = F.struct((F.lit("all") if name is None else name).alias("name"), day.alias("day"))
    new = (
        rows.select(slot.alias("slot"), F.col(value).alias("value"))
        .where(F.col("value").isNotNull() & F.col("slot.day").isNotNull())
        .groupBy("slot")
        .agg(F.hll_sketch_agg("value", PRECISION).alias("sketch"))
        .persist()
    )
    both = new.unionByName(store.read(new.select("slot")).select("slot", "sketch"))
    merged = both.groupBy("slot").agg(F.hll_union_agg("sketch").alias("sketch"))
    store.commit(merged.withColumn("added", F.lit(store.manifest()["number"])), writer, batch)
    new.unpersist()


def count_between(store: KeyedStore, first: datetime.date, last: datetime.date) -> DataFrame:
    """Estimated distinct values per name from ``first`` to ``last``, both included."""
    days = store.read().where(F.col("slot.day").between(first, last))
    union = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return days.groupBy(F.col("slot.name").alias("name")).agg(union.alias("distinct"))


def count_trailing(store: KeyedStore, lengths: dict[str, int]) -> DataFrame:
    """For each name and day with values, the estimated distinct values of the periods that end with it.

    ``lengths`` names each result column and gives the calendar days of its period.
    """
    days = store.read().select("slot.name", "slot.day", F.unix_date("slot.day").alias("number"), "sketch")

    def trailing(length: int) -> Column:
        period = Window.partitionBy("name").orderBy("number").rangeBetween(1 - length, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(period))

    return days.select("name", "day", *(trailing(length).alias(name) for name, length in lengths.items()))
