"""Review and catalogue jobs match their SQL statements."""

from __future__ import annotations

import random

import pytest
from table_checks import assert_same, duck

from millrace.operators.similarity import jaccard_pairs
from millrace.plans import review_jobs as J

CASES = [
    (J.ingest_reviews_job, J.INGEST_REVIEWS_SQL),
    (J.dedupe_products_job, J.DEDUPE_PRODUCTS_SQL),
    (J.best_rated_per_category_job, J.BEST_RATED_PER_CATEGORY_SQL),
    (J.best_rated_per_brand_job, J.BEST_RATED_PER_BRAND_SQL),
    (J.product_rating_stats_job, J.PRODUCT_RATING_STATS_SQL),
    (J.category_rating_summary_job, J.CATEGORY_RATING_SUMMARY_SQL),
    (J.reviews_without_product_job, J.REVIEWS_WITHOUT_PRODUCT_SQL),
    (J.products_without_reviews_job, J.PRODUCTS_WITHOUT_REVIEWS_SQL),
    (J.top_reviewers_job, J.TOP_REVIEWERS_SQL),
    (J.most_helpful_reviews_job, J.MOST_HELPFUL_REVIEWS_SQL),
    (J.monthly_review_volume_job, J.MONTHLY_REVIEW_VOLUME_SQL),
    (J.review_tokens_job, J.REVIEW_TOKENS_SQL),
    (J.top_words_by_rating_job, J.TOP_WORDS_BY_RATING_SQL),
    (J.review_length_by_rating_job, J.REVIEW_LENGTH_BY_RATING_SQL),
    (J.duplicate_review_texts_job, J.DUPLICATE_REVIEW_TEXTS_SQL),
    (J.distinctive_words_by_rating_job, J.DISTINCTIVE_WORDS_BY_RATING_SQL),
    (J.tfidf_top_terms_per_product_job, J.TFIDF_TOP_TERMS_PER_PRODUCT_SQL),
    (J.near_duplicate_reviews_job, J.NEAR_DUPLICATE_REVIEWS_SQL),
    (lambda s, t: J.review_facts(J.reviews(s, t), J.products(s, t)), J.REVIEW_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_best_rated_keeps_ties_and_prints_report(spark):
    # Made-up reviews and catalogue rows for this test.
    reviews = spark.createDataFrame(
        [("A", 5.0), ("A", 5.0), ("B", 5.0), ("B", None), ("C", 5.0), ("D", 4.0), ("D", 5.0),
         ("E", 5.0), ("E", 5.0), ("F", 5.0), ("F", 5.0)],
        "asin string, overall double",
    )
    products = spark.createDataFrame(
        [("A", "Alpha &amp; Co", ["Games", "Toys"]), ("B", None, ["Games"]), ("C", "Too few", ["Games"]),
         ("D", "Delta", ["Toys", "Music"]), ("E", "No category", [])],
        "asin string, title string, categories array<string>",
    )
    best = J.best_rated_per_category(reviews, products, min_reviews=2)
    got = [tuple(r) for r in best.collect()]
    assert got == [
        ("Games", None, 2, 5.0), ("Games", "Alpha &amp; Co", 2, 5.0),
        ("Music", "Delta", 2, 4.5), ("Toys", "Alpha &amp; Co", 2, 5.0),
    ]
    lines = [r.line for r in J.best_rated_lines(best).orderBy("line_no").collect()]
    assert lines[0] == "Games\tNone\t2\t5.000000"
    assert lines[2] == "Music\tDelta\t2\t4.500000"


def test_six_decimals_round_half_even(spark):
    from millrace.functions.format import six_decimals
    df = spark.createDataFrame([(513 / 128,), (2.5,)], "v double")
    assert [r[0] for r in df.select(six_decimals("v")).collect()] == ["4.007812", "2.500000"]


def test_approx_price_quantiles_within_rank_bounds(spark, sf001):
    import math
    con = duck(sf001)
    rows = con.execute(
        "WITH p AS (SELECT DISTINCT ON (asin) * FROM products WHERE price IS NOT NULL), "
        "e AS (SELECT DISTINCT asin, unnest(categories) AS c, price FROM p) "
        "SELECT c, list(price ORDER BY price) FROM e GROUP BY c"
    ).fetchall()
    prices = {c: v for c, v in rows}
    for r in J.approx_price_quantiles_job(spark, sf001).collect():
        vals = prices[r.category]
        n = len(vals)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for p, got in [(0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(p * n)
            ok = {vals[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got in ok


def test_sample_is_reproducible(spark, sf001):
    a = J.sample_reviews_by_rating_job(spark, sf001).collect()
    b = J.sample_reviews_by_rating_job(spark, sf001).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    total = spark.read.parquet(f"{sf001}/reviews.parquet").count()
    assert abs(len(a) - 0.01 * total) <= 4 * (0.01 * total) ** 0.5 + 2 + 5


def test_similar_sets_equal_brute_force(spark):
    """Sets of 1 to 600 words of a small vocabulary, so that most share rare words by chance."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    sets = [set(draw.sample(words, draw.choice([1, 2, 5, 9, 20, 60, 600]))) for _ in range(150)]
    for known in list(sets):
        changed = set(known) ^ set(draw.sample(words, draw.randrange(1 + len(known) // 4)))
        sets.append(changed or {"w0"})
    table = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "id long, toks array<string>")
    for num, den in ((4, 5), (1, 2), (1, 1)):
        want = {
            (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            for a in range(len(sets)) for b in range(a + 1, len(sets))
            if len(sets[a] & sets[b]) * den >= len(sets[a] | sets[b]) * num
        }
        assert {(r.ida, r.idb): r.jaccard for r in jaccard_pairs(table, num, den).collect()} == want


def test_chance_meetings_are_not_shuffled(spark):
    """Sets that share one rare word all meet, and the join itself has to tell that they differ."""
    rows = [(i, ["shared"] + [f"w{(i * 7 + j * j) % 5000}" for j in range(1, 12)]) for i in range(50)]
    pairs = jaccard_pairs(spark.createDataFrame(rows, "id long, toks array<string>"))
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    meetings = [line for line in plan.splitlines() if "Join Inner" in line and "size_class" in line]
    assert len(meetings) == 1 and "bit_count" in meetings[0]
