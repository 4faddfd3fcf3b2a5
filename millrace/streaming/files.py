"""Streaming jobs over folders of text files that are added and overwritten."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.text import kept_tokens
from millrace.plans.upload_jobs import body_text
from millrace.session import ensure_checkpoint_dir
from millrace.sources.files import stream_files
from millrace.sources.keyed_store import KeyedStore
from millrace.streaming.jobs import _run, _writer


def clean_parts(files: DataFrame, key: Column, version: Column) -> DataFrame:
    """Cleaned text of each part (object_key, version, part, text) and whether the whole file is ``readable``.

    A word never lies in two parts, so the parts' texts joined by spaces are
    the cleaned text of the file.  Files of which parts are missing are left out.
    """
    file = Window.partitionBy("path", "modified")
    raw = files.select("path", "modified", "part", "parts", body_text("content").alias("raw"), key.alias("object_key"), version.alias("version"))
    whole = raw.withColumns({"found": F.count(F.lit(1)).over(file), "readable": F.min(F.col("raw").isNotNull()).over(file)})
    text = F.array_join(kept_tokens("raw", "unicode"), " ")
    return whole.where(F.col("found") == F.col("parts")).select("object_key", "version", "part", text.alias("text"), "readable")


def join_parts(parts: DataFrame, key: str = "object_key") -> DataFrame:
    """One row (``key``, text) per file, from its parts in order; parts without words leave no gap."""
    ordered = F.array_sort(F.collect_list(F.when(F.col("text") != "", F.struct("part", "text"))))
    return parts.groupBy(key).agg(F.array_join(F.transform(ordered, lambda p: p.text), " ").alias("text"))


# ------------------------------------------------------------ latest cleaned text


def text_store(spark: SparkSession, folder: str) -> KeyedStore:
    """The latest readable text of each key, in parts; null for a file that never had one."""
    return KeyedStore(spark, folder, "object_key string, version long, part int, text string", "object_key", "version")


def start_clean_files(
    spark: SparkSession,
    folder: str,
    store: str,
    rejected: str,
    checkpoint: str,
    key: Column | None = None,
    version: Column | None = None,
    part_bytes: int = 64 << 20,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Clean each text file as it lands in ``folder`` or below it, or is
    written there again, and keep its latest text under its key.

    ``key`` and ``version`` (a whole number) are computed from the columns
    ``path``, ``modified`` and ``length``; they are the path below ``folder`` and
    the modification time unless given.  Of several files for one key the
    highest version counts.  A file that is not valid UTF-8 changes no stored
    text and is reported under ``rejected``.  ``folder`` is an absolute path
    or a URI.
    """
    ensure_checkpoint_dir(spark)
    texts = text_store(spark, store)
    key = F.col("path") if key is None else key
    version = F.unix_micros("modified") if version is None else version

    def handle(batch: DataFrame, batch_id: int) -> None:
        if texts.has(checkpoint, batch_id):
            return
        # Stored, because a file that is replaced in the meantime could not be read again.
        parts = clean_parts(batch, key, version.cast("long")).checkpoint()
        bad = parts.where(~F.col("readable")).select("object_key", "version").distinct()
        bad.write.mode("overwrite").parquet(os.path.join(rejected, f"batch={batch_id}"))
        texts.commit(parts.where("readable"), checkpoint, batch_id)

    stream = stream_files(spark, folder, part_bytes)
    return _run(_writer(stream, checkpoint, available_now).foreachBatch(handle).start(), wait)


def read_clean_files(spark: SparkSession, store: str) -> DataFrame:
    """The stored text of each key, from its newest readable file."""
    return join_parts(text_store(spark, store).read())


# ------------------------------------------------------------ changes between versions


def start_file_changes(
    spark: SparkSession,
    folder: str,
    store: str,
    report: str,
    checkpoint: str,
    key: Column | None = None,
    part_bytes: int = 64 << 20,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Report for each new version of a file how many kept words came and went.

    A version is compared with the last one that was valid UTF-8.  The report
    has one row per version: ``object_key``, ``version`` (from 1), ``words``,
    ``added`` and ``removed``, all three null for an unreadable version.
    """
    ensure_checkpoint_dir(spark)
    versions = text_store(spark, store)

    def count(texts: DataFrame, name: str) -> DataFrame:
        words = texts.select("object_key", F.explode(F.split("text", " ")).alias("word")).where(F.col("word") != "")
        return words.groupBy("object_key", "word").agg(F.count(F.lit(1)).alias(name))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if versions.has(checkpoint, batch_id):
            return
        parts = clean_parts(batch, F.col("path") if key is None else key, F.lit(0)).drop("version").checkpoint()
        files = parts.select("object_key", "readable").distinct()
        before = versions.read(files.select("object_key")).persist()
        last = before.groupBy("object_key").agg(F.max("version").alias("last"))
        numbered = files.join(last, "object_key", "left").select(
            "object_key", "readable", (F.coalesce("last", F.lit(0)) + 1).alias("version")
        )
        both = count(parts.where("readable"), "now").unionByName(count(before, "then"), allowMissingColumns=True)
        both = both.groupBy("object_key", "word").agg(
            F.coalesce(F.sum("now"), F.lit(0)).alias("now"), F.coalesce(F.sum("then"), F.lit(0)).alias("then")
        )
        change = F.col("now") - F.col("then")
        sums = both.groupBy("object_key").agg(
            F.sum("now").alias("words"),
            F.sum(F.greatest(change, F.lit(0))).alias("added"),
            F.sum(F.greatest(-change, F.lit(0))).alias("removed"),
        )
        counts = [F.when(F.col("readable"), F.coalesce(c, F.lit(0))).alias(c) for c in ("words", "added", "removed")]
        rows = numbered.join(sums, "object_key", "left").select("object_key", "version", *counts)
        rows.write.mode("overwrite").parquet(os.path.join(report, f"batch={batch_id}"))
        # An unreadable version keeps the text of the one before it.
        kept = numbered.where(~F.col("readable")).join(before.drop("version"), "object_key", "left")
        new = numbered.where("readable").join(parts.drop("readable"), "object_key")
        versions.commit(new.unionByName(kept), checkpoint, batch_id)
        before.unpersist()

    stream = stream_files(spark, folder, part_bytes)
    return _run(_writer(stream, checkpoint, available_now).foreachBatch(handle).start(), wait)


def read_file_changes(spark: SparkSession, report: str) -> DataFrame:
    """One row per file version, over all batches so far."""
    return spark.read.parquet(report).drop("batch")
