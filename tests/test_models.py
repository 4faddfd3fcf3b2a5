"""Models of purchases and of reviewers' tastes: features, recommendations and held-out quality."""

from __future__ import annotations

import math

import numpy as np
import pytest

from millrace.models import purchases, recommendations
from millrace.plans.clickstream_jobs import buys, clicks
from millrace.plans.review_jobs import reviews


def test_session_features(spark):
    rows = [(1, 7, "2014-05-03 10:00:00", "S"), (1, 7, "2014-05-03 10:01:00", "0"), (1, 8, "2014-05-03 10:04:00", "3"),
            (2, 9, "2014-06-02 23:00:00", None), (None, 7, "2014-06-02 23:00:00", "0")]
    log = spark.createDataFrame(rows, "session_id long, item_id long, ts string, category string")
    log = log.withColumn("ts", log.ts.cast("timestamp_ntz"))
    popularity = spark.createDataFrame([(7, 5), (8, 2)], "item_id long, sessions long")
    found = {r.session_id: r.asDict() for r in purchases.session_features(log, popularity).collect()}
    assert set(found) == {1, 2}
    wanted = dict(
        clicks=3, items=2, most_on_item=2, returns=1, duration_s=240.0, pace_s=120.0, hour=10, weekday=6, month=5,
        special_share=1 / 3, browsed_share=1 / 3, mean_popularity=(math.log(6) + math.log(3)) / 2,
        top_popularity=math.log(6), least_popularity=math.log(3),
    )
    assert {c: found[1][c] for c in wanted} == pytest.approx(wanted)
    assert (found[2]["clicks"], found[2]["pace_s"], found[2]["top_popularity"]) == (1, 0, 0)
    assert {r.item_id: r.sessions for r in purchases.item_popularity(log).collect()} == {7: 1, 8: 1, 9: 1}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_purchases_of_unseen_sessions(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    log, bought = clicks(spark, folder), buys(spark, folder)
    found = purchases.predict_held_out(log, bought, str(tmp_path / "model"))
    rows = found.collect()
    asked = {r[0] for r in log.where("session_id % 5 = 0").select("session_id").distinct().collect()}
    assert {r.session_id for r in rows} == asked and len(rows) == len(asked)
    assert all(0 <= r.p_buy <= 1 for r in rows)
    quality = spark.read.json(str(tmp_path / "model/quality")).first()[0]
    assert quality >= 0.65
    # The saved model scores new sessions without the log that it learnt from.
    again = purchases.predict(log.where("session_id % 5 = 0"), str(tmp_path / "model")).collect()
    assert dict(map(tuple, again)) == pytest.approx(dict(map(tuple, rows)))


def test_no_session_to_learn_from(spark, sf001, tmp_path):
    with pytest.raises(ValueError, match="no session"):
        purchases.train(clicks(spark, sf001).where("false"), buys(spark, sf001), str(tmp_path / "model"))


def test_latest_product_is_held_out(spark):
    rows = [("a", "p", 3.0, 10), ("a", "p", 5.0, 20), ("a", "q", 4.0, 20), ("a", "r", 1.0, None), ("b", "p", 2.0, 5),
            ("b", "q", None, 6), (None, "q", 1.0, 6), ("b", "r", 2.0, 9), ("b", "r", 2.0, 9)]
    table = spark.createDataFrame(rows, "reviewer_id string, asin string, overall double, unix_review_time long")
    ratings = recommendations.hold_out_latest(recommendations.latest_ratings(table))
    found = {(r.reviewer_id, r.asin): (r.overall, r.active, r.held_out) for r in ratings.collect()}
    assert found == {
        ("a", "p"): (5.0, True, False), ("a", "q"): (4.0, True, True), ("a", "r"): (1.0, True, False),
        ("b", "p"): (2.0, False, False), ("b", "r"): (2.0, False, False),
    }


def test_recommendations_equal_brute_force(spark, sf001, tmp_path, monkeypatch):
    """Small blocks, all pairs of which must be merged, give what one product of all vectors gives."""
    monkeypatch.setattr(recommendations, "BLOCK", 60)
    path = str(tmp_path / "model")
    found = recommendations.recommend_and_test(reviews(spark, sf001), path).collect()
    ratings = recommendations.hold_out_latest(recommendations.latest_ratings(reviews(spark, sf001))).toPandas()
    learnt = ratings[~ratings["held_out"]]
    people, goods = (
        spark.read.parquet(f"{path}/{name}").orderBy("number").toPandas() for name in ("reviewers", "products")
    )
    assert set(people["reviewer_id"]) == set(learnt["reviewer_id"]) and set(goods["asin"]) == set(learnt["asin"])
    scores = np.stack(people["features"]).astype(float) @ np.stack(goods["features"]).astype(float).T
    place = {asin: i for i, asin in enumerate(goods["asin"])}
    known = learnt.groupby("reviewer_id")["asin"].apply(lambda x: [place[a] for a in x])
    active = set(learnt[learnt["active"]]["reviewer_id"])
    got = {(r.reviewer_id, r["rank"]): (r.asin, r.score) for r in found}
    assert len(got) == len(found) == 10 * len(active)
    for person, row in zip(people["reviewer_id"], scores):
        if person in active:
            row[known[person]] = -np.inf
            best = np.sort(row)[::-1][:10]
            mine = [got[person, rank] for rank in range(1, 11)]
            assert [s for _, s in mine] == pytest.approx(best.tolist())
            assert [row[place[a]] for a, _ in mine] == pytest.approx(best.tolist())
    quality = spark.read.json(f"{path}/quality").first()
    assert quality.reviewers == len(active)
    assert quality.hit_rate > 2 * quality.random_hit_rate
