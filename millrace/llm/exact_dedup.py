"""Exact deduplication with a separate path for heavy hitters.

Copies are found by the SHA-256 of a text.  Digests held by many rows are
found with ``approx_top_k``, Spark's mergeable Misra-Gries summary, and their
groups are then counted exactly.  The bounded table of these winners is
broadcast, so rows of a huge group are decided where they are and never meet
in one task.  All other digests are shuffled and decided per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir

#: Frequent digests looked for under each first hex digit, and summary counters kept for them.
TOP_PER_DIGIT = 64
COUNTERS = 1024


def normalized_text(text: str | Column = "text") -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def choose_survivors(rows: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """Mark one row of each group of equal digests as the one that stays.

    Returns ``id_col``, ``digest_col``, ``keep_id`` (smallest id of the group),
    ``group_size`` and ``kept``.  Ids that are null come last; of rows that
    repeat the smallest id exactly one is kept.  ``rows`` needs only the two
    columns, which are stored once so that several passes read little.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.select(
        F.col(id_col).alias("id"),
        F.col(digest_col).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    frequent = (
        rows.groupBy(F.substring("digest", 1, 1).alias("digit"))
        .agg(F.expr(f"approx_top_k(digest, {TOP_PER_DIGIT}, {COUNTERS})").alias("top"))
        .select(F.explode("top").alias("top"))
        .where(F.col("top.count") > 1)
        .select(F.col("top.item").alias("digest"))
    )
    winners = (
        rows.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
        .checkpoint()
    )
    decided = rows.join(F.broadcast(winners), "digest", "left")
    group = Window.partitionBy("digest")
    rest = (
        decided.where(F.col("first").isNull())
        .withColumn("first", F.min(order).over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    return (
        decided.where(F.col("first").isNotNull())
        .unionByName(rest)
        .select(
            F.col("id").alias(id_col),
            F.col("digest").alias(digest_col),
            F.col("first.id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("first.row")).alias("kept"),
        )
    )


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of equal texts and whether it stays.

    Texts are compared after ``normalized_text``; null texts equal empty ones.
    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    digests = docs.select(id_col, F.sha2(normalized_text(text_col), 256).alias("text_sha256"))
    return choose_survivors(digests, id_col, "text_sha256").select(
        id_col, "keep_id", "group_size", "kept", "text_sha256"
    )


def remove_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; an exactly repeated row stays once."""
    kept = find_copies(docs, id_col, text_col).where("kept")
    kept = kept.select(F.col(id_col).alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    keyed = docs.withColumn("_digest", F.sha2(normalized_text(text_col), 256))
    same = F.col("_digest") == F.col("_kept_digest")
    same &= F.col(id_col).eqNullSafe(F.col("_kept_id"))
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_col, "_digest"]).drop("_digest")
