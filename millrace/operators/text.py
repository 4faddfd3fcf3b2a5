"""Word counting and ranking operators over DataFrames of text.

Every operator takes a DataFrame with a text column and returns a
DataFrame; tokenising runs as JVM expressions, counting as a partial plus
final hash aggregate, and ranking as bounded top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import (
    STOP_WORDS,
    exploded_words,
    is_kept,
    kept_tokens,
)
from millrace.operators.relational import ranked_top_k, top_k_per_group


def word_order() -> list:
    """Count descending, then word ascending: the order of every word report."""
    return [F.desc("cnt"), F.asc("word")]


def kept_words(
    df: DataFrame,
    text: str = "text",
    dialect: str = "ascii",
    keep: Sequence[str] = (),
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> DataFrame:
    """One row per kept token, with the ``keep`` columns carried along."""
    words = df.select(*keep, exploded_words(text, dialect).alias("word"))
    return words.where(is_kept(F.col("word"), stop_words))


def word_count(
    df: DataFrame,
    text: str = "text",
    dialect: str = "ascii",
    group: Sequence[str] = (),
) -> DataFrame:
    """Occurrences of every kept word, optionally per group: ``(*group, word, cnt)``.

    Null text has no words.  Counting is a partial aggregate in each map
    task, so the shuffle carries one row per distinct (group, word) per task.
    """
    words = kept_words(df, text, dialect, keep=group)
    return words.groupBy(*group, "word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(
    df: DataFrame, k: int = 2000, text: str = "text", dialect: str = "ascii"
) -> DataFrame:
    """The ``k`` most frequent kept words: ``(rank, word, cnt)``.

    Ties are decided by word, so exactly ``min(k, distinct words)`` rows.
    """
    counts = word_count(df, text, dialect)
    return ranked_top_k(counts, k, word_order()).select("rank", "word", "cnt")


def top_words_per_group(
    df: DataFrame,
    group: str,
    k: int,
    text: str = "text",
    dialect: str = "ascii",
) -> DataFrame:
    """The ``k`` most frequent kept words of each group, in one scan.

    Returns ``(group, rank, word, cnt)``.
    """
    counts = word_count(df, text, dialect, group=[group])
    ranked = top_k_per_group(counts, [group], word_order(), k, spread=F.col("word"))
    return ranked.select(group, "rank", "word", "cnt")


def clean_documents(
    df: DataFrame, text: str = "text", dialect: str = "unicode", out: str = "text"
) -> DataFrame:
    """Rewrite each text as its kept tokens joined by single spaces.

    Row-wise only (no shuffle); order and repeats of tokens survive, line
    breaks do not, and null text becomes ``""``.
    """
    cleaned = F.array_join(kept_tokens(text, dialect), " ")
    return df.withColumn(out, cleaned)


def word_frequencies(df: DataFrame, text: str = "text") -> DataFrame:
    """Frequency table of already clean text: split on single spaces only.

    No normalising or stop-word removal; null text is skipped.
    """
    words = df.where(F.col(text).isNotNull()).select(
        F.explode(F.split(F.col(text), " ")).alias("word")
    )
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def bigrams(df: DataFrame, text: str = "text", dialect: str = "ascii") -> DataFrame:
    """Adjacent pairs of kept tokens within each text: ``(first, second)`` rows."""
    toks = df.select(kept_tokens(text, dialect).alias("t"))
    pairs = toks.where(F.size("t") >= 2).select(
        F.explode(
            F.arrays_zip(
                F.slice("t", 1, F.size("t") - 1).alias("first"),
                F.slice("t", 2, F.size("t") - 1).alias("second"),
            )
        ).alias("p")
    )
    return pairs.select(F.col("p.first").alias("first"), F.col("p.second").alias("second"))


def vocabulary_size(
    df: DataFrame, group: str, text: str = "text", dialect: str = "ascii"
) -> DataFrame:
    """Distinct kept words and kept tokens per group, plus an overall row.

    Returns ``(group, n_words, n_tokens)``; the overall row has a null group.
    Both levels are computed from the (group, word) count table, so each
    word reaches the final aggregate once per group, not once per token.
    """
    counts = word_count(df, text, dialect, group=[group])
    per_group = counts.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("cnt").alias("n_tokens")
    )
    overall = (
        counts.groupBy("word")
        .agg(F.sum("cnt").alias("cnt"))
        .agg(F.count(F.lit(1)).alias("n_words"), F.sum("cnt").alias("n_tokens"))
        .select(F.lit(None).cast("string").alias(group), "n_words", "n_tokens")
    )
    return per_group.unionByName(overall)
