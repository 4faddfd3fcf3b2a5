"""Jobs over the line corpus (``text_lines``): counting and ranking words.

Each ``*_job(spark, tables)`` reads the tables under the folder ``tables``
and returns the result DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over views named like the tables; the tests compare
the two.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import STOP_WORDS, kept_tokens, raw_pieces
from millrace.operators import text as T
from millrace.operators.relational import ranked_top_k
from millrace.session import scratch_dir, stored
from millrace.sources.tables import read_table

_STOP_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)
# DuckDB forms of the two tokenizers: words of each row of a table with a
# ``text`` column, after normalising.
ASCII_WORDS_SQL = (
    "unnest(regexp_split_to_array(lower(regexp_replace(text, '[^A-Za-z \\t\\n\\r\\f]', '', 'g')),"
    " '[ \\t\\n\\r\\f]+'))"
)
UNICODE_SPACE_SQL = (
    "\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)
UNICODE_WORDS_SQL = (
    f"unnest(regexp_split_to_array(regexp_replace(lower(text), '[^a-z{UNICODE_SPACE_SQL}]', '', 'g'),"
    f" '[{UNICODE_SPACE_SQL}]+'))"
)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


WORD_COUNT_SQL = f"""
WITH w AS (SELECT {ASCII_WORDS_SQL} AS word FROM text_lines)
SELECT word, count(*)::BIGINT AS cnt FROM w
WHERE word <> '' AND word NOT IN ({_STOP_SQL})
GROUP BY word
"""


def word_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Count every kept word (ascii tokenizer) over all text lines."""
    return T.word_count(_lines(spark, tables).select("text"))


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, word)::INT AS rank, word, cnt
FROM ({WORD_COUNT_SQL}) c
ORDER BY cnt DESC, word LIMIT 2000
"""


def top_words_job(spark: SparkSession, tables: str, k: int = 2000) -> DataFrame:
    """The ``k`` most frequent kept words over all text lines, ranked."""
    return T.top_words(_lines(spark, tables).select("text"), k)


TOP_WORDS_PER_CORPUS_SQL = f"""
WITH w AS (SELECT corpus, {ASCII_WORDS_SQL} AS word FROM text_lines),
c AS (SELECT corpus, word, count(*)::BIGINT AS cnt FROM w
      WHERE word <> '' AND word NOT IN ({_STOP_SQL}) GROUP BY corpus, word),
r AS (SELECT corpus, row_number() OVER (PARTITION BY corpus ORDER BY cnt DESC, word)::INT AS rank,
      word, cnt FROM c)
SELECT * FROM r WHERE rank <= 2000
"""


def top_words_per_corpus_job(spark: SparkSession, tables: str, k: int = 2000) -> DataFrame:
    """The ``k`` most frequent kept words of each corpus (ascii tokenizer)."""
    df = _lines(spark, tables).select("corpus", "text")
    return T.top_words_per_group(df, "corpus", k, dialect="ascii")


TOP_WORDS_UNICODE_SQL = TOP_WORDS_PER_CORPUS_SQL.replace(ASCII_WORDS_SQL, UNICODE_WORDS_SQL)


def top_words_unicode_job(spark: SparkSession, tables: str, k: int = 2000) -> DataFrame:
    """The ``k`` most frequent kept words of each corpus (unicode tokenizer)."""
    df = _lines(spark, tables).select("corpus", "text")
    return T.top_words_per_group(df, "corpus", k, dialect="unicode")


VOCABULARY_SIZE_SQL = f"""
WITH w AS (SELECT corpus, {ASCII_WORDS_SQL} AS word FROM text_lines),
k AS (SELECT corpus, word FROM w WHERE word <> '' AND word NOT IN ({_STOP_SQL}))
SELECT corpus, count(DISTINCT word)::BIGINT AS n_words, count(*)::BIGINT AS n_tokens
FROM k GROUP BY corpus
UNION ALL
SELECT NULL, count(DISTINCT word)::BIGINT, count(*)::BIGINT FROM k
"""


def vocabulary_size_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct kept words and kept tokens per corpus, plus an overall row."""
    df = _lines(spark, tables).select("corpus", "text")
    return T.vocabulary_size(df, "corpus")


TOP_BIGRAMS_SQL = f"""
WITH t AS (
  SELECT line_id, list_filter(regexp_split_to_array(
           lower(regexp_replace(text, '[^A-Za-z \\t\\n\\r\\f]', '', 'g')), '[ \\t\\n\\r\\f]+'),
         lambda x: x <> '' AND x NOT IN ({_STOP_SQL})) AS toks
  FROM text_lines),
p AS (SELECT toks[i] AS first, toks[i + 1] AS second
      FROM t, range(1, len(toks)) r(i) WHERE len(toks) >= 2)
SELECT row_number() OVER (ORDER BY count(*) DESC, first, second)::INT AS rank,
       first, second, count(*)::BIGINT AS cnt
FROM p GROUP BY first, second
ORDER BY cnt DESC, first, second LIMIT 1000
"""


def top_bigrams_job(spark: SparkSession, tables: str, k: int = 1000) -> DataFrame:
    """The ``k`` most frequent adjacent pairs of kept words within lines."""
    pairs = T.bigrams(_lines(spark, tables).select("text"))
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt"))
    order = [F.desc("cnt"), F.asc("first"), F.asc("second")]
    return ranked_top_k(counts, k, order).select("rank", "first", "second", "cnt")


CORPUS_STATS_SQL = f"""
WITH l AS (
  SELECT corpus, path, text,
         list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS raw
  FROM text_lines),
n AS (SELECT corpus, path, text, raw,
        list_filter(list_transform(raw, lambda x: lower(regexp_replace(x, '[^A-Za-z]', '', 'g'))),
                    lambda x: x <> '') AS nonempty FROM l),
k AS (SELECT *, list_filter(nonempty, lambda x: x NOT IN ({_STOP_SQL})) AS kept FROM n)
SELECT corpus, count(DISTINCT path)::BIGINT AS files, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_full_match(text, '[ \\t\\n\\r\\f\\x0b]*'))::BIGINT AS blank,
       sum(len(raw))::BIGINT AS raw_tokens, sum(len(kept))::BIGINT AS kept,
       (sum(len(nonempty)) - sum(len(kept)))::DOUBLE / sum(len(nonempty)) AS stop_share,
       max(len(raw))::BIGINT AS longest_line
FROM k GROUP BY corpus
"""


def corpus_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Size profile of each corpus: files, lines, blank lines, raw and kept
    tokens, share of stop words and the longest line in raw tokens."""
    lines = _lines(spark, tables).select("corpus", "path", "text")
    raw = raw_pieces("text", "ascii")
    nonempty = F.filter(
        F.transform(raw, lambda w: F.lower(F.regexp_replace(w, "[^A-Za-z]", ""))),
        lambda w: w != "",
    )
    per_line = lines.select(
        "corpus",
        "path",
        F.col("text").rlike("^[ \\t\\n\\r\\f\\x0b]*\\z").alias("blank"),
        F.size(raw).alias("raw"),
        F.size(nonempty).alias("nonempty"),
        F.size(kept_tokens("text", "ascii")).alias("kept"),
    )
    return per_line.groupBy("corpus").agg(
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank"),
        F.sum("raw").cast("long").alias("raw_tokens"),
        F.sum("kept").cast("long").alias("kept"),
        F.try_divide(F.sum("nonempty") - F.sum("kept"), F.sum("nonempty"))
        .cast("double")
        .alias("stop_share"),
        F.max("raw").cast("long").alias("longest_line"),
    )


REPEATED_LINES_SQL = """
WITH k AS (
  SELECT regexp_replace(text,
    '^[\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$',
    '', 'g') AS line, path, corpus FROM text_lines)
SELECT line, count(*)::BIGINT AS occurrences, count(DISTINCT path)::BIGINT AS files,
       count(DISTINCT corpus)::BIGINT AS corpora
FROM k WHERE line <> '' GROUP BY line HAVING count(*) >= 3
"""


def repeated_lines_job(spark: SparkSession, tables: str, min_rows: int = 3) -> DataFrame:
    """Non-blank lines (outer Unicode white space trimmed) found in at least
    ``min_rows`` rows, with the files and corpora they occur in."""
    from millrace.functions.text import UNICODE_SPACE

    trim = f"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$"
    lines = _lines(spark, tables).select(
        F.regexp_replace("text", trim, "").alias("line"), "path", "corpus"
    )
    agg = (
        lines.where(F.col("line") != "")
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("path").alias("files"),
            F.count_distinct("corpus").alias("corpora"),
        )
    )
    return agg.where(F.col("occurrences") >= min_rows)


def approx_vocabulary_size_job(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct kept words per corpus (HyperLogLog++, relative
    standard deviation ``rsd``) with the exact number of kept tokens."""
    words = T.kept_words(_lines(spark, tables).select("corpus", "text"), keep=["corpus"])
    return words.groupBy("corpus").agg(
        F.approx_count_distinct("word", rsd).alias("n_words"), F.count(F.lit(1)).alias("n_tokens")
    )


def approx_heavy_hitter_words_job(spark: SparkSession, tables: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all kept tokens, with estimated
    counts, from one bounded-memory pass.

    An estimate is never below the true count and exceeds it by at most
    3.5 / ``tracked`` of all tokens, a quarter of ``share``.  So every word at
    ``share`` or above is reported and none below three quarters of it.
    """
    tracked = math.ceil(14 / share)
    words = T.kept_words(_lines(spark, tables).select("text"))
    top = words.agg(
        F.expr(f"approx_top_k(word, {math.ceil(2 / share)}, {tracked})").alias("top"),
        F.count("word").alias("total"),
    )
    found = top.select("total", F.explode("top").alias("t"))
    return found.where(F.col("t.count") >= F.col("total") * share).select(
        F.col("t.item").alias("word"), F.col("t.count").alias("est_cnt")
    )


INVERTED_INDEX_SQL = f"""
WITH t AS (
  SELECT line_id, path, line_no, unnest(list_filter(list_transform(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'),
           lambda x: lower(regexp_replace(x, '[^A-Za-z]', '', 'g'))),
         lambda x: x <> '' AND x NOT IN ({_STOP_SQL}))) AS word
  FROM text_lines),
p AS (SELECT word, path, count(*)::BIGINT AS cnt, count(DISTINCT line_id)::BIGINT AS lines, min(line_no) AS first_line
      FROM t GROUP BY word, path)
SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS files FROM p
"""


def inverted_index(lines: DataFrame) -> DataFrame:
    """For every kept word and file that holds it: occurrences, lines, first line and the word's files.

    A word's first place in a line counts the line, so lines need no second grouping.
    """
    tokens = lines.select("path", "line_no", kept_tokens("text", "ascii").alias("tokens"))
    places = tokens.select("path", "line_no", "tokens", F.posexplode("tokens").alias("at", "word"))
    first = F.array_position("tokens", F.col("word")) == F.col("at") + 1
    files = (
        places.select("word", "path", "line_no", first.alias("first"))
        .groupBy("word", "path")
        .agg(F.count(F.lit(1)).alias("cnt"), F.count_if("first").alias("lines"), F.min("line_no").alias("first_line"))
    )
    files = stored(files)
    return files.join(stored(files.groupBy("word").agg(F.count(F.lit(1)).alias("files"))), "word")


def inverted_index_job(spark: SparkSession, tables: str) -> DataFrame:
    """The word index of all text files, written in order of words.

    Each file of the index covers a range of words, and the statistics in it let a
    look-up of one word skip all others.
    """
    path = scratch_dir(spark, "inverted-index")
    index = inverted_index(_lines(spark, tables))
    index.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.parquet(path)
    return spark.read.parquet(path)
