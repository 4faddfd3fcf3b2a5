"""Text sources: line files and whole documents."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, folder or glob, as ``text``.

    The URI scheme picks the file system (local, HDFS, S3, ...).
    """
    return spark.read.text(path).withColumnRenamed("value", "text")


def read_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files below ``folder``: ``corpus`` (the first subfolder), ``path`` and ``text``.

    Long files are read by several tasks.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    path = relative_key(F.col("_metadata.file_path"), folder)
    return lines.select(F.substring_index(path, "/", 1).alias("corpus"), path.alias("path"), F.col("value").alias("text"))


def relative_key(file_path: Column, root: str, encoded: bool = True) -> Column:
    """Object key of a file: its path relative to ``root``.

    ``root`` may leave out the scheme and host that Spark puts before every
    path, on any file system.  ``_metadata.file_path`` is URL-encoded, where a
    literal ``+`` must not be read as a space; the ``path`` of binary files is
    not (``encoded=False``).
    """
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B")) if encoded else file_path
    folder = re.sub(r"^[a-z][a-z0-9+.-]*:(//[^/]*)?", "", root, flags=re.IGNORECASE).rstrip("/") + "/"
    local = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.when(F.startswith(local, F.lit(folder)), F.substr(local, F.lit(len(folder) + 1))).otherwise(local)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each file under ``path`` whole, as ``(key, text)``.

    ``key`` is the file's path relative to ``path``.  A document is one row,
    so it must fit in a task's memory; ``millrace.sources.files`` reads larger
    ones in parts.  Zero-byte files and names starting with ``_`` or
    ``.`` are skipped by Spark's file source.
    """
    df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return df.select(
        relative_key(F.col("_metadata.file_path"), path).alias("key"), F.col("value").alias("text")
    )
