"""Jobs over items linked by sessions: pairs, similarity, components, PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.graph import connected_components, pagerank
from millrace.operators.pairs import (
    baskets,
    both_directions,
    cosine,
    item_support,
    pair_counts,
    top_pairs,
)
from millrace.operators.relational import top_k, top_k_per_group
from millrace.operators.sequences import consecutive_pairs
from millrace.plans.clickstream_jobs import VALID_BUYS_SQL, VALID_CLICKS_SQL, buys, clicks
from millrace.session import stored
from millrace.sources.logs import valid_clicks
from millrace.sources.tables import read_table

CO_CLICKED_PAIRS_SQL = (
    "WITH c AS (" + VALID_CLICKS_SQL + """),
s AS (SELECT DISTINCT session_id, item_id FROM c),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*)::BIGINT AS sessions
      FROM s x JOIN s y ON x.session_id = y.session_id AND x.item_id < y.item_id GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY sessions DESC, item_a, item_b)::INT AS rank, item_a, item_b, sessions
FROM p ORDER BY sessions DESC, item_a, item_b LIMIT 1000
"""
)


def co_clicked_pairs_job(spark: SparkSession, tables: str, k: int = 1000) -> DataFrame:
    """The ``k`` item pairs clicked together in the most sessions."""
    b = baskets(clicks(spark, tables), "session_id", "item_id")
    ranked = top_pairs(b, k)
    return ranked.select(
        "rank", F.col("a").alias("item_a"), F.col("b").alias("item_b"), F.col("together").alias("sessions")
    )


BOUGHT_TOGETHER_PAIRS_SQL = (
    "WITH b AS (" + VALID_BUYS_SQL + """),
s AS (SELECT DISTINCT session_id, item_id FROM b),
n AS (SELECT item_id, count(*) AS n FROM s GROUP BY item_id),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*)::BIGINT AS together
      FROM s x JOIN s y ON x.session_id = y.session_id AND x.item_id <> y.item_id GROUP BY 1, 2
      HAVING count(*) >= 5)
SELECT item_a, item_b, together, together::DOUBLE / n.n AS confidence FROM p JOIN n ON p.item_a = n.item_id
"""
)


def bought_together_pairs_job(spark: SparkSession, tables: str, min_support: int = 5) -> DataFrame:
    """Ordered item pairs bought in at least ``min_support`` common sessions,
    with confidence = together / sessions that bought the first item."""
    b = baskets(buys(spark, tables), "session_id", "item_id")
    counts = both_directions(pair_counts(b, min_count=min_support))
    support = item_support(b).select(F.col("i").alias("a"), "n")
    return counts.join(support, "a").select(
        F.col("a").alias("item_a"),
        F.col("b").alias("item_b"),
        "together",
        (F.col("together") / F.col("n")).alias("confidence"),
    )


ITEM_SIMILARITY_SQL = (
    "WITH c AS (" + VALID_CLICKS_SQL + """),
s AS (SELECT DISTINCT session_id, item_id FROM c),
n AS (SELECT item_id, count(*) AS n FROM s GROUP BY item_id),
p AS (SELECT x.item_id AS i, y.item_id AS j, count(*)::BIGINT AS shared
      FROM s x JOIN s y ON x.session_id = y.session_id AND x.item_id <> y.item_id GROUP BY 1, 2
      HAVING count(*) >= 2),
q AS (SELECT i, j, shared, shared / sqrt(ni.n::DOUBLE * nj.n::DOUBLE) AS sim
      FROM p JOIN n ni ON ni.item_id = p.i JOIN n nj ON nj.item_id = p.j),
r AS (SELECT i AS item_id, row_number() OVER (PARTITION BY i ORDER BY sim DESC, j)::INT AS rank,
             j AS other_id, sim, shared FROM q)
SELECT * FROM r WHERE rank <= 10
"""
)


def item_similarity_job(spark: SparkSession, tables: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For each item, the ``k`` items most similar by the cosine of their
    session sets, among items sharing at least ``min_shared`` sessions."""
    b = stored(baskets(clicks(spark, tables), "session_id", "item_id"))
    support = item_support(b)
    na = support.select(F.col("i").alias("a"), F.col("n").alias("na"))
    nb = support.select(F.col("i").alias("b"), F.col("n").alias("nb"))
    similar = pair_counts(b, min_count=min_shared).join(na, "a").join(nb, "b").select(
        "a", "b", cosine(F.col("together"), F.col("na"), F.col("nb")).alias("sim"), F.col("together").alias("shared")
    )
    scored = both_directions(similar).select(
        F.col("a").alias("item_id"), F.col("b").alias("other_id"), "sim", "shared"
    )
    ranked = top_k_per_group(scored, ["item_id"], [F.desc("sim"), F.asc("other_id")], k)
    return ranked.select("item_id", "rank", "other_id", "sim", "shared")


def co_click_components_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of items connected through sessions that clicked them together,
    leaving out the single most-clicked item, whose hub would join all."""
    c = clicks(spark, tables)
    per_item = c.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    hub = top_k(per_item, 1, F.desc("n"), F.asc("item_id")).select("item_id")
    b = baskets(c.join(F.broadcast(hub), "item_id", "left_anti"), "session_id", "item_id")
    multi = b.groupBy("g").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") >= 2).select("g")
    members = b.join(multi, "g", "left_semi")
    comp = connected_components(members)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(size, "component").select(F.col("i").alias("item_id"), "component", "size")


def click_transitions(click_rows: DataFrame) -> DataFrame:
    """Weighted edges ``(src, dst, w)``: how often a session clicked ``dst``
    right after ``src`` (different items; clicks ordered by time, then item)."""
    pairs = consecutive_pairs(click_rows, "session_id", "ts", "item_id")
    moves = pairs.where(F.col("tie_a") != F.col("tie_b"))
    return moves.groupBy(F.col("tie_a").alias("src"), F.col("tie_b").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def item_pagerank_job(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank (damping 0.85) of items over sessions' consecutive clicks."""
    distinct_rows = valid_clicks(read_table(spark, tables, "click_log").dropDuplicates())
    edges = click_transitions(distinct_rows)
    ranks = pagerank(edges)
    return ranks.select(F.col("node").alias("item_id"), F.col("pr").alias("pagerank"))
