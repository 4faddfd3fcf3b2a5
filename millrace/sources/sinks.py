"""Writers for reports, sharded tables and keyed document stores.

Every writer is a distributed write; nothing passes through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.format import format_row


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def write_sharded(
    df: DataFrame, path: str, key: str, value: str, shards: int = 4
) -> None:
    """Write ``key<TAB>value`` lines in ``shards`` files, hash-sharded by key
    and sorted by key inside each shard; replaces earlier output."""
    (
        df.repartition(shards, key)
        .sortWithinPartitions(key)
        .select(format_row(key, value).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def write_report(
    df: DataFrame, path: str, fields: Sequence[Column | str], order: Sequence[Column | str]
) -> None:
    """Write one ordered, headerless, tab-separated file.

    For reports of bounded size (top-k, one row per hour or category): the
    rows are gathered into one partition only after they were cut down.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*_cols(order))
        .select(format_row(*fields).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def write_lines(df: DataFrame, path: str, line: str = "line", order: str = "line_no") -> None:
    """Write pre-built report lines as one LF-terminated text file in order."""
    (
        df.repartition(1)
        .sortWithinPartitions(order)
        .select(F.col(line).alias("value"))
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )


def write_ordered(
    df: DataFrame, path: str, fields: Sequence[Column | str], order: Sequence[Column | str]
) -> None:
    """Write a full table in total order as consecutive part files.

    A range-partitioned sort keeps every part bounded, so a table of any size
    is written without gathering it in one task; reading the parts in name
    order gives the rows in order.
    """
    (
        df.orderBy(*_cols(order))
        .select(format_row(*fields).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def write_per_group(
    df: DataFrame,
    path: str,
    group: str,
    fields: Sequence[Column | str],
    order: Sequence[Column | str],
) -> None:
    """Write one ranked file per value of ``group``, each in ``group=<v>/``."""
    (
        df.repartition(group)
        .sortWithinPartitions(group, *_cols(order))
        .select(group, format_row(*fields).alias("value"))
        .write.mode("overwrite")
        .partitionBy(group)
        .text(path)
    )


def write_delimited(df: DataFrame, path: str, cols: Sequence[str], sep: str = "\x01") -> None:
    """Write a headerless table with fields separated by ``sep`` (Ctrl-A).

    Nulls are written as ``\\N`` as Hive-style tables do, so that a null
    differs from an empty string; read back with
    ``spark.read.csv(path, sep=sep, nullValue="\\\\N")``.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in cols]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table, replacing earlier output."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_keyed_table(df: DataFrame, path: str, key: str, buckets: int = 16) -> None:
    """Write a Parquet table clustered by ``key``: rows are hash-partitioned
    into ``buckets`` files and sorted by key inside each, so a later join or
    lookup on the key reads sorted runs."""
    (
        df.repartition(buckets, key)
        .sortWithinPartitions(key)
        .write.mode("overwrite")
        .parquet(path)
    )
