"""Item pair and graph jobs against SQL and brute-force computations."""

from __future__ import annotations

import numpy as np
import pytest
from table_checks import assert_same, duck

from millrace.plans import clickstream_jobs as C
from millrace.plans import item_graph_jobs as J


@pytest.mark.parametrize(
    "job,sql",
    [
        (J.co_clicked_pairs_job, J.CO_CLICKED_PAIRS_SQL),
        (J.bought_together_pairs_job, J.BOUGHT_TOGETHER_PAIRS_SQL),
        (J.item_similarity_job, J.ITEM_SIMILARITY_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pairs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_hot_groups_are_split_exactly(spark):
    from millrace.operators.pairs import baskets, pair_counts

    # Made-up sessions: session 1 is large enough to be split into blocks.
    rows = [(1, i) for i in range(40)] + [(2, 1), (2, 2), (3, 2), (3, 3), (3, 1)]
    df = spark.createDataFrame(rows, "s long, i long")
    b = baskets(df, "s", "i")
    split = {tuple(r) for r in pair_counts(b, block_items=5).collect()}
    whole = {tuple(r) for r in pair_counts(b).collect()}
    assert split == whole and len(whole) == 40 * 39 // 2


@pytest.mark.parametrize("few", [-1, 10])
def test_split_groups_count_only_frequent_items(spark, monkeypatch, few):
    from millrace.operators import pairs

    monkeypatch.setattr(pairs, "FEW_GROUPS", few)
    # Made-up sessions with a repeated click and nulls: 1 and 2 share the items 20 to 39, and 3 has two of these.
    rows = [(1, i) for i in range(40)] + [(2, i) for i in range(20, 60)] + [(3, 20), (3, 21), (3, 21), (None, 1), (4, None)]
    b = pairs.baskets(spark.createDataFrame(rows, "s long, i long"), "s", "i")
    found = {(r.a, r.b): r.together for r in pairs.pair_counts(b, min_count=2, block_items=7).collect()}
    assert found == {(x, y): 2 for x in range(20, 40) for y in range(x + 1, 40)} | {(20, 21): 3}


def test_similarity_reads_clicks_once_and_deals_sessions_once(spark, sf001):
    similar = J.item_similarity_job(spark, sf001)
    similar.collect()
    plan = similar._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert "FileScan" not in plan  # the sessions' items were stored
    assert "Union" not in plan  # the counts of pairs are read once for both directions
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert ["ReusedExchange" in line for line in dealt].count(False) == 1


def test_tasks_grow_with_the_pairs(spark, monkeypatch):
    from millrace.operators import pairs

    monkeypatch.setattr(pairs, "PAIRS_OF_TASK", 10)
    b = spark.range(100).selectExpr("id as g", "explode(sequence(id, id + 4)) as i")  # ten pairs in each group
    counts = pairs.pair_counts(b)
    tasks = 100 + spark.sparkContext.defaultParallelism
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    dealt = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert len(dealt) == 2 and all(line.endswith(f", {tasks}") for line in dealt)
    assert {r.together for r in counts.collect()} == {1, 2, 3, 4}


def _components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for items in rows:
        for a in items[1:]:
            parent[find(a)] = find(items[0])
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_against_union_find(spark, sf001):
    con = duck(sf001)
    sql = (
        "WITH c AS (" + C.VALID_CLICKS_SQL + "), n AS (SELECT item_id, count(*) AS k FROM c GROUP BY 1),"
        " hub AS (SELECT item_id FROM n ORDER BY k DESC, item_id LIMIT 1),"
        " s AS (SELECT DISTINCT session_id, item_id FROM c WHERE item_id NOT IN (SELECT item_id FROM hub))"
        " SELECT list(item_id) FROM s GROUP BY session_id HAVING count(*) >= 2"
    )
    want = _components([r[0] for r in con.execute(sql).fetchall()])
    got = {r.item_id: (r.component, r.size) for r in J.co_click_components_job(spark, sf001).collect()}
    assert got == want


def test_pagerank_against_power_iteration(spark, sf001):
    edges = J.click_transitions(
        C.valid_clicks(spark.read.parquet(f"{sf001}/click_log.parquet").dropDuplicates())
    ).collect()
    nodes = sorted({e.src for e in edges} | {e.dst for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for e in edges:
        m[idx[e.dst], idx[e.src]] += e.w
    out = m.sum(axis=0)
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        contrib = m @ np.divide(pr, out, out=np.zeros(n), where=out > 0)
        new = 0.15 / n + 0.85 * (contrib + pr[out == 0].sum() / n)
        if np.abs(new - pr).sum() < 1e-15:
            break
        pr = new
    got = {r.item_id: r.pagerank for r in J.item_pagerank_job(spark, sf001).collect()}
    assert len(got) == n
    for v, i in idx.items():
        assert abs(got[v] - pr[i]) <= 1e-4 * pr[i]


def test_chunked_transitions_equal_whole_session_order(spark, odd):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = C.valid_clicks(spark.read.parquet(f"{odd}/click_log.parquet").dropDuplicates())
    w = Window.partitionBy("session_id").orderBy("ts", "item_id")
    nxt = rows.select("item_id", F.lead("item_id").over(w).alias("nxt")).where(
        F.col("nxt").isNotNull() & (F.col("nxt") != F.col("item_id"))
    )
    want = nxt.groupBy(F.col("item_id").alias("src"), F.col("nxt").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    got = J.click_transitions(rows)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_long_chains_are_one_component(spark):
    from millrace.operators.graph import connected_components

    links = spark.range(300).selectExpr("id as g", "explode(array(id, id + 1)) as i")
    found = connected_components(links.unionByName(spark.createDataFrame([(999, 1000)], "g long, i long")))
    assert {(r.component, r.n) for r in found.groupBy("component").count().toDF("component", "n").collect()} == {
        (0, 301), (1000, 1)
    }


def test_pagerank_reports_that_it_did_not_converge(spark):
    import pytest

    from millrace.operators.graph import pagerank

    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 1), (1, 3, 1)], "src long, dst long, w long")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iterations=2)
    assert abs(sum(r.pr for r in pagerank(edges).collect()) - 1) < 1e-9
