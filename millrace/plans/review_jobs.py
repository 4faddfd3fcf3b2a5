"""Jobs over product reviews and the product catalogue.

Reviews are aggregated per product before any join with the catalogue, so
the product holding a tenth of all reviews costs one partial aggregate, and
categories are exploded only after the join, on the products that qualify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.format import none_if_null, six_decimals
from millrace.functions.text import STOP_WORDS, kept_tokens
from millrace.operators.relational import best_per_group, number_rows, ranked_top_k, top_k_per_group
from millrace.operators.text import word_count
from millrace.plans.text_jobs import UNICODE_SPACE_SQL
from millrace.session import ensure_checkpoint_dir, stored
from millrace.sources.collections import PRODUCT_SCHEMA, REVIEW_SCHEMA, dedupe_products, distinct_reviews
from millrace.sources.tables import read_table

_STOP_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)
# DuckDB form of the unicode-dialect kept-token list of review_text.
REVIEW_TOKENS_SQL_EXPR = (
    "coalesce(list_filter(regexp_split_to_array("
    f"regexp_replace(lower(review_text), '[^a-z{UNICODE_SPACE_SQL}]', '', 'g'), '[{UNICODE_SPACE_SQL}]+'),"
    f" lambda x: x <> '' AND x NOT IN ({_STOP_SQL})), [])"
)

STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def reviews(spark: SparkSession, tables: str) -> DataFrame:
    """The raw review rows."""
    return read_table(spark, tables, "reviews", REVIEW_SCHEMA)


def products(spark: SparkSession, tables: str) -> DataFrame:
    """The raw catalogue rows (a repeated product repeats its whole row)."""
    return read_table(spark, tables, "products", PRODUCT_SCHEMA)


def review_stats(review_rows: DataFrame) -> DataFrame:
    """Per product: ``review_count`` (all rows), ``rated_count`` and mean
    ``rating`` of non-null scores."""
    return review_rows.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("overall").alias("rated_count"),
        F.avg("overall").alias("rating"),
    )


# ---------------------------------------------------------------- ingest

INGEST_REVIEWS_SQL = """
SELECT DISTINCT *, CAST(to_timestamp(unix_review_time) AT TIME ZONE 'UTC' AS DATE) AS review_date
FROM reviews
"""


def ingest_reviews_job(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews with exact repeated rows removed, plus the UTC review date."""
    return distinct_reviews(reviews(spark, tables))


DEDUPE_PRODUCTS_SQL = "SELECT DISTINCT ON (asin) * FROM products"


def dedupe_products_job(spark: SparkSession, tables: str) -> DataFrame:
    """One catalogue row per product code."""
    return dedupe_products(products(spark, tables))


# ---------------------------------------------------------------- best rated

BEST_RATED_PER_CATEGORY_SQL = """
WITH s AS (SELECT asin, count(*)::BIGINT AS review_count, avg(overall) AS rating
           FROM reviews GROUP BY asin HAVING count(*) >= 100),
j AS (SELECT unnest(p.categories) AS category, p.title, s.review_count, s.rating
      FROM s JOIN products p USING (asin)),
m AS (SELECT category, max(rating) AS best FROM j GROUP BY category)
SELECT j.category, title, review_count, rating FROM j JOIN m
  ON j.category = m.category AND j.rating = m.best
"""


def best_rated_per_category(
    review_rows: DataFrame, product_rows: DataFrame, min_reviews: int = 100
) -> DataFrame:
    """In each category, every product tied for the highest average score
    among products with at least ``min_reviews`` reviews.

    Reviews are aggregated and filtered first; only qualifying products are
    joined and exploded into their categories; a repeated product row gives
    its rows again.  Ordered by category.
    """
    stats = review_stats(review_rows).where(F.col("review_count") >= min_reviews)
    joined = stats.join(product_rows.select("asin", "title", "categories"), "asin", "inner")
    per_cat = joined.select(
        F.explode("categories").alias("category"), "title", "review_count", "rating"
    )
    best = best_per_group(per_cat, ["category"], "rating")
    return best.orderBy("category", F.asc_nulls_first("title"), "rating")


def best_rated_per_category_job(
    spark: SparkSession, tables: str, min_reviews: int = 100
) -> DataFrame:
    """Best-rated products of each category (at least 100 reviews, ties kept)."""
    return best_rated_per_category(reviews(spark, tables), products(spark, tables), min_reviews)


def best_rated_lines(best: DataFrame) -> DataFrame:
    """Report lines ``category<TAB>title<TAB>count<TAB>rating`` numbered in
    order; null titles print as ``None``, ratings with six decimals."""
    order = [F.col("category"), F.asc_nulls_first("title"), F.col("rating")]
    line = F.concat_ws(
        "\t",
        none_if_null("category"),
        none_if_null("title"),
        F.col("review_count").cast("string"),
        six_decimals("rating"),
    )
    return number_rows(best, order, "line_no").select("line_no", line.alias("line"))


def best_rated_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """The lines of the best-rated-per-category report file."""
    return best_rated_lines(best_rated_per_category_job(spark, tables))


BEST_RATED_PER_BRAND_SQL = """
WITH s AS (SELECT asin, count(*)::BIGINT AS review_count, avg(overall) AS rating
           FROM reviews GROUP BY asin HAVING count(*) >= 20 AND avg(overall) IS NOT NULL),
p AS (SELECT DISTINCT ON (asin) asin, title, brand FROM products),
j AS (SELECT p.brand, asin, p.title, review_count, rating FROM s JOIN p USING (asin)
      WHERE p.brand IS NOT NULL),
m AS (SELECT brand, max(rating) AS best FROM j GROUP BY brand)
SELECT j.brand, asin, title, review_count, rating FROM j JOIN m ON j.brand = m.brand AND j.rating = m.best
"""


def best_rated_per_brand_job(spark: SparkSession, tables: str, min_reviews: int = 20) -> DataFrame:
    """Per brand, every product tied for the highest average score among
    products with at least ``min_reviews`` reviews."""
    stats = review_stats(reviews(spark, tables)).where(
        (F.col("review_count") >= min_reviews) & F.col("rating").isNotNull()
    )
    cat = dedupe_products(products(spark, tables)).select("asin", "title", "brand")
    joined = stats.join(cat, "asin", "inner").where(F.col("brand").isNotNull())
    best = best_per_group(joined, ["brand"], "rating")
    return best.select("brand", "asin", "title", "review_count", "rating")


# ---------------------------------------------------------------- per product

PRODUCT_RATING_STATS_SQL = """
WITH s AS (SELECT asin, count(*)::BIGINT AS review_count, count(overall)::BIGINT AS rated_count,
                  avg(overall) AS rating FROM reviews GROUP BY asin),
p AS (SELECT DISTINCT ON (asin) asin, title FROM products)
SELECT s.asin, review_count, rated_count, rating, p.title, p.asin IS NOT NULL AS in_catalogue
FROM s LEFT JOIN p USING (asin)
"""


def product_rating_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Review count, rated count and mean score of every reviewed product,
    with its catalogue title and whether it is in the catalogue."""
    stats = review_stats(reviews(spark, tables))
    cat = dedupe_products(products(spark, tables)).select(
        "asin", "title", F.lit(True).alias("_in")
    )
    joined = stats.join(cat, "asin", "left")
    return joined.select(
        "asin",
        "review_count",
        "rated_count",
        "rating",
        "title",
        F.coalesce("_in", F.lit(False)).alias("in_catalogue"),
    )


CATEGORY_RATING_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT ON (asin) asin, categories FROM products),
pc AS (SELECT DISTINCT asin, unnest(categories) AS category FROM p),
j AS (SELECT pc.category, r.asin, r.overall FROM reviews r JOIN pc USING (asin))
SELECT category, count(DISTINCT asin)::BIGINT AS products, count(*)::BIGINT AS reviews,
       avg(overall) AS rating,
       count(*) FILTER (WHERE overall = 1.0)::DOUBLE / count(overall) AS share_1,
       count(*) FILTER (WHERE overall = 2.0)::DOUBLE / count(overall) AS share_2,
       count(*) FILTER (WHERE overall = 3.0)::DOUBLE / count(overall) AS share_3,
       count(*) FILTER (WHERE overall = 4.0)::DOUBLE / count(overall) AS share_4,
       count(*) FILTER (WHERE overall = 5.0)::DOUBLE / count(overall) AS share_5
FROM j GROUP BY category
"""


def category_rating_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per category: reviewed products, reviews, mean score and the share of
    each whole-star score among scored reviews.

    Reviews are reduced to one row per product (counts per star) before the
    join with the catalogue, then summed per category.
    """
    r = reviews(spark, tables)
    star_counts = [F.count_if(F.col("overall") == s).alias(f"n{int(s)}") for s in STARS]
    per_asin = r.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("overall").alias("rated"),
        F.sum("overall").alias("total"),
        *star_counts,
    )
    cats = dedupe_products(products(spark, tables)).select(
        "asin", F.explode(F.array_distinct("categories")).alias("category")
    )
    j = per_asin.join(cats, "asin", "inner")
    rated = F.sum("rated")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("n").alias("reviews"),
        F.try_divide(F.sum("total"), rated).alias("rating"),
        *[F.try_divide(F.sum(f"n{int(s)}"), rated).alias(f"share_{int(s)}") for s in STARS],
    )


REVIEWS_WITHOUT_PRODUCT_SQL = """
SELECT asin, count(*)::BIGINT AS reviews FROM reviews
WHERE asin NOT IN (SELECT asin FROM products) GROUP BY asin
"""


def reviews_without_product_job(spark: SparkSession, tables: str) -> DataFrame:
    """Product codes with reviews but no catalogue row, with their review rows."""
    per_asin = reviews(spark, tables).groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    known = products(spark, tables).select("asin").distinct()
    return per_asin.join(known, "asin", "left_anti")


PRODUCTS_WITHOUT_REVIEWS_SQL = """
SELECT DISTINCT ON (asin) asin, title, categories[1] AS top_category FROM products
WHERE asin NOT IN (SELECT asin FROM reviews)
"""


def products_without_reviews_job(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue products that no review mentions, with their top category."""
    reviewed = reviews(spark, tables).select("asin").distinct()
    cat = dedupe_products(products(spark, tables))
    return cat.join(reviewed, "asin", "left_anti").select(
        "asin", "title", F.get("categories", 0).alias("top_category")
    )


# ---------------------------------------------------------------- reviewers

TOP_REVIEWERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews),
g AS (SELECT reviewer_id, max(reviewer_name) AS name, count(*)::BIGINT AS reviews, count(DISTINCT asin)::BIGINT AS products,
             avg(overall) AS rating, sum(helpful[1])::BIGINT AS helpful_yes,
             sum(helpful[2])::BIGINT AS helpful_total FROM d GROUP BY reviewer_id)
SELECT row_number() OVER (ORDER BY reviews DESC, reviewer_id)::INT AS rank, reviewer_id, name,
       reviews, products, rating, helpful_yes, helpful_total
FROM g ORDER BY reviews DESC, reviewer_id LIMIT 100
"""


def top_reviewers_job(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` reviewers with the most (distinct) reviews, with a name,
    products, mean score and helpful votes."""
    d = distinct_reviews(reviews(spark, tables))
    per = d.groupBy("reviewer_id").agg(
        F.max("reviewer_name").alias("name"),
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("asin").alias("products"),
        F.avg("overall").alias("rating"),
        F.sum(F.get("helpful", 0)).alias("helpful_yes"),
        F.sum(F.get("helpful", 1)).alias("helpful_total"),
    )
    ranked = ranked_top_k(per, k, [F.desc("reviews"), F.asc("reviewer_id")])
    return ranked.select(
        "rank", "reviewer_id", "name", "reviews", "products", "rating", "helpful_yes", "helpful_total"
    )


MOST_HELPFUL_REVIEWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews WHERE helpful[2] >= 5),
r AS (SELECT asin, reviewer_id, helpful[1]::DOUBLE / helpful[2] AS ratio, helpful[2] AS votes, overall,
             row_number() OVER (PARTITION BY asin ORDER BY helpful[1]::DOUBLE / helpful[2] DESC,
                                helpful[2] DESC, reviewer_id, unix_review_time) AS rank
      FROM d)
SELECT asin, rank::INT AS rank, reviewer_id, ratio, votes, overall FROM r WHERE rank <= 3
"""


def most_helpful_reviews_job(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Per product, the ``k`` reviews with the best helpful-vote ratio among
    reviews with at least five votes."""
    d = distinct_reviews(reviews(spark, tables)).where(F.get("helpful", 1) >= 5)
    scored = d.select(
        "asin",
        "reviewer_id",
        (F.get("helpful", 0).cast("double") / F.get("helpful", 1)).alias("ratio"),
        F.get("helpful", 1).alias("votes"),
        "overall",
        "unix_review_time",
    )
    order = [F.desc("ratio"), F.desc("votes"), F.asc("reviewer_id"), F.asc("unix_review_time")]
    ranked = top_k_per_group(scored, ["asin"], order, k)
    return ranked.select("asin", "rank", "reviewer_id", "ratio", "votes", "overall")


MONTHLY_REVIEW_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews)
SELECT strftime(CAST(to_timestamp(unix_review_time) AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month,
       count(*)::BIGINT AS reviews, count(DISTINCT reviewer_id)::BIGINT AS reviewers,
       count(DISTINCT asin)::BIGINT AS products, avg(overall) AS rating
FROM d GROUP BY 1
"""


def monthly_review_volume_job(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews, reviewers, products and mean score per month of review."""
    d = distinct_reviews(reviews(spark, tables))
    return d.groupBy(F.date_format("review_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.count_distinct("asin").alias("products"),
        F.avg("overall").alias("rating"),
    )


# ---------------------------------------------------------------- review text

REVIEW_TOKENS_SQL = f"""
SELECT reviewer_id, asin, overall, {REVIEW_TOKENS_SQL_EXPR} AS tokens,
       len({REVIEW_TOKENS_SQL_EXPR})::INT AS n_tokens
FROM reviews
"""


def review_tokens(review_rows: DataFrame) -> DataFrame:
    """Kept tokens (unicode tokenizer) of every review row, repeats kept."""
    toks = kept_tokens("review_text", "unicode")
    return review_rows.select(
        "reviewer_id", "asin", "overall", toks.alias("tokens")
    ).withColumn("n_tokens", F.size("tokens").cast("int"))


def review_tokens_job(spark: SparkSession, tables: str) -> DataFrame:
    """The normalised token list of every review."""
    return review_tokens(reviews(spark, tables))


TOP_WORDS_BY_RATING_SQL = f"""
WITH t AS (SELECT overall::INT AS rating, unnest({REVIEW_TOKENS_SQL_EXPR}) AS word
           FROM reviews WHERE overall IN (1.0, 2.0, 3.0, 4.0, 5.0)),
c AS (SELECT rating, word, count(*)::BIGINT AS cnt FROM t GROUP BY rating, word),
r AS (SELECT rating, word, cnt,
             row_number() OVER (PARTITION BY rating ORDER BY cnt DESC, word)::INT AS rank FROM c)
SELECT * FROM r WHERE rank <= 500
"""


def top_words_by_rating(review_rows: DataFrame, k: int = 500, text: str = "review_text") -> DataFrame:
    """For each whole-star score, the ``k`` most frequent kept words, in one scan."""
    rated = review_rows.where(F.col("overall").isin(STARS)).select(
        F.col("overall").cast("int").alias("rating"), F.col(text).alias("text")
    )
    counts = word_count(rated, "text", "unicode", group=["rating"])
    ranked = top_k_per_group(counts, ["rating"], [F.desc("cnt"), F.asc("word")], k, spread=F.col("word"))
    return ranked.select("rating", "word", "cnt", "rank")


def top_words_by_rating_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 500 most frequent kept words of the reviews of each star score."""
    return top_words_by_rating(reviews(spark, tables))


REVIEW_LENGTH_BY_RATING_SQL = f"""
WITH t AS (SELECT overall::INT AS rating, len({REVIEW_TOKENS_SQL_EXPR}) AS n, review_text
           FROM reviews WHERE overall IN (1.0, 2.0, 3.0, 4.0, 5.0))
SELECT rating, count(*)::BIGINT AS reviews, count(*) FILTER (WHERE n = 0)::BIGINT AS empty,
       avg(n) AS mean_tokens, max(n)::BIGINT AS max_tokens,
       coalesce(sum(length(review_text)), 0)::BIGINT AS chars
FROM t GROUP BY rating
"""


def review_length_by_rating_job(spark: SparkSession, tables: str) -> DataFrame:
    """Kept-token counts of review texts per whole-star score."""
    r = reviews(spark, tables).where(F.col("overall").isin(STARS))
    per = r.select(
        F.col("overall").cast("int").alias("rating"),
        F.size(kept_tokens("review_text", "unicode")).alias("n"),
        F.length("review_text").alias("chars"),
    )
    return per.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("n") == 0).alias("empty"),
        F.avg("n").alias("mean_tokens"),
        F.max("n").cast("long").alias("max_tokens"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("long").alias("chars"),
    )


DUPLICATE_REVIEW_TEXTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM reviews)
SELECT review_text AS text, count(*)::BIGINT AS copies, count(DISTINCT reviewer_id)::BIGINT AS reviewers,
       count(DISTINCT asin)::BIGINT AS products
FROM d WHERE len({REVIEW_TOKENS_SQL_EXPR}) >= 5
GROUP BY review_text HAVING count(*) >= 2
"""


def duplicate_review_texts_job(spark: SparkSession, tables: str, min_tokens: int = 5) -> DataFrame:
    """Review texts (with at least ``min_tokens`` kept tokens) held by two or
    more distinct review rows, with how many reviewers and products."""
    d = distinct_reviews(reviews(spark, tables))
    long_enough = d.where(F.size(kept_tokens("review_text", "unicode")) >= min_tokens)
    agg = long_enough.groupBy(F.col("review_text").alias("text")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.count_distinct("asin").alias("products"),
    )
    return agg.where(F.col("copies") >= 2)


DISTINCTIVE_WORDS_BY_RATING_SQL = f"""
WITH t AS (SELECT CASE WHEN overall IN (1.0, 2.0) THEN 'low' ELSE 'high' END AS side,
                  unnest({REVIEW_TOKENS_SQL_EXPR}) AS word
           FROM reviews WHERE overall IN (1.0, 2.0, 4.0, 5.0)),
w AS (SELECT word, count(*) FILTER (WHERE side = 'low') AS a, count(*) FILTER (WHERE side = 'high') AS b
      FROM t GROUP BY word),
tot AS (SELECT sum(a) AS total_low, sum(b) AS total_high, count(*) AS vocab FROM w),
s AS (SELECT word, a, b,
             ln((a + 1) / (total_low + vocab)) - ln((b + 1) / (total_high + vocab)) AS score FROM w, tot
      WHERE a + b >= 10)
SELECT 'low' AS side, row_number() OVER (ORDER BY score DESC, word)::INT AS rank, word,
       a::BIGINT AS low_count, b::BIGINT AS high_count, score
FROM s QUALIFY rank <= 50
UNION ALL
SELECT 'high', row_number() OVER (ORDER BY score, word)::INT AS rank, word, a::BIGINT, b::BIGINT, score
FROM s QUALIFY rank <= 50
"""


def distinctive_words_by_rating_job(
    spark: SparkSession, tables: str, k: int = 50, min_count: int = 10
) -> DataFrame:
    """Words most over-represented in 1-2 star reviews versus 4-5 star
    reviews (side ``low``), and the reverse (side ``high``), by smoothed
    log-odds."""
    r = reviews(spark, tables).where(F.col("overall").isin([1.0, 2.0, 4.0, 5.0]))
    sided = r.select(
        F.when(F.col("overall") <= 2.0, "low").otherwise("high").alias("side"),
        F.col("review_text").alias("text"),
    )
    counts = word_count(sided, "text", "unicode", group=["side"])
    per_word = counts.groupBy("word").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "low", F.col("cnt"))), F.lit(0)).alias("a"),
        F.coalesce(F.sum(F.when(F.col("side") == "high", F.col("cnt"))), F.lit(0)).alias("b"),
    )
    totals = per_word.agg(F.sum("a").alias("A"), F.sum("b").alias("B"), F.count(F.lit(1)).alias("V"))
    big_a = totals.select("A").scalar()
    big_b = totals.select("B").scalar()
    big_v = totals.select("V").scalar()
    scored = per_word.where(F.col("a") + F.col("b") >= min_count).select(
        "word",
        F.col("a").cast("long").alias("low_count"),
        F.col("b").cast("long").alias("high_count"),
        (
            F.log((F.col("a") + 1) / (big_a + big_v)) - F.log((F.col("b") + 1) / (big_b + big_v))
        ).alias("score"),
    )
    low = ranked_top_k(scored, k, [F.desc("score"), F.asc("word")]).withColumn("side", F.lit("low"))
    high = ranked_top_k(scored, k, [F.asc("score"), F.asc("word")]).withColumn("side", F.lit("high"))
    cols = ["side", "rank", "word", "low_count", "high_count", "score"]
    return low.select(*cols).unionByName(high.select(*cols))


TFIDF_TOP_TERMS_PER_PRODUCT_SQL = f"""
WITH t AS (SELECT asin, unnest({REVIEW_TOKENS_SQL_EXPR}) AS word FROM reviews),
c AS (SELECT asin, word, count(*) AS cnt FROM t GROUP BY asin, word),
tot AS (SELECT asin, sum(cnt) AS total FROM c GROUP BY asin),
df AS (SELECT word, count(*) AS df FROM c GROUP BY word),
n AS (SELECT count(DISTINCT asin) AS n FROM reviews),
big AS (SELECT asin FROM reviews GROUP BY asin HAVING count(*) >= 20),
s AS (SELECT c.asin, c.word, (c.cnt::DOUBLE / tot.total) * ln(n.n / df.df) AS tfidf
      FROM c JOIN tot USING (asin) JOIN df USING (word) JOIN big USING (asin), n),
r AS (SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY tfidf DESC, word)::INT AS rank, word, tfidf
      FROM s)
SELECT * FROM r WHERE rank <= 10
"""


def tfidf_top_terms_per_product_job(
    spark: SparkSession, tables: str, min_reviews: int = 20, k: int = 10
) -> DataFrame:
    """For each product with at least ``min_reviews`` reviews, the ``k`` terms
    of its reviews with the highest tf-idf (all products as the collection)."""
    r = reviews(spark, tables)
    # Texts are split into words once; everything else follows from the stored counts.
    ensure_checkpoint_dir(spark)
    counts = word_count(r.select("asin", F.col("review_text").alias("text")), "text", "unicode", ["asin"])
    counts = counts.checkpoint()
    per_product = r.groupBy("asin").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n_docs = per_product.agg(F.count(F.lit(1))).scalar()
    totals = counts.groupBy("asin").agg(F.sum("cnt").alias("total"))
    doc_freq = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")))
    big = per_product.where(F.col("n") >= min_reviews)
    scored = (
        counts.join(big.select("asin"), "asin", "left_semi")
        .join(totals, "asin")
        .join(doc_freq, "word")
        .select(
            "asin",
            "word",
            ((F.col("cnt") / F.col("total")) * F.log(n_docs / F.col("df"))).alias("tfidf"),
        )
    )
    ranked = top_k_per_group(scored, ["asin"], [F.desc("tfidf"), F.asc("word")], k)
    return ranked.select("asin", "rank", "word", "tfidf")


def sample_reviews_by_rating_job(
    spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the reviews per score.

    Each row is kept when a hash of all its values and the seed falls below
    the fraction, so identical rows share a fate and reruns agree; strata
    are the whole-star scores and ``other`` for null or half stars.
    """
    r = reviews(spark, tables)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in r.columns])
    buckets = 1_000_000
    keep = F.pmod(h, F.lit(buckets)) < int(fraction * buckets)
    stratum = F.when(F.col("overall").isin(STARS), F.col("overall").cast("int").cast("string")).otherwise(
        "other"
    )
    return r.where(keep).select(
        stratum.alias("stratum"), "reviewer_id", "asin", "overall", "review_text"
    )


def approx_price_quantiles_job(
    spark: SparkSession, tables: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of product price per category
    (rank error at most ``n / accuracy``), with the exact product count."""
    cat = dedupe_products(products(spark, tables)).where(F.col("price").isNotNull())
    per = cat.select(F.explode(F.array_distinct("categories")).alias("category"), "price")
    return per.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", 0.5, accuracy).alias("p50"),
        F.percentile_approx("price", 0.9, accuracy).alias("p90"),
    )


NEAR_DUPLICATE_REVIEWS_SQL = f"""
WITH d AS (SELECT DISTINCT reviewer_id, asin, unix_review_time,
                  list_distinct({REVIEW_TOKENS_SQL_EXPR}) AS toks FROM (SELECT DISTINCT * FROM reviews)),
q AS (SELECT reviewer_id, asin, unix_review_time, min(toks) AS toks FROM d
      WHERE len(toks) >= 10 GROUP BY 1, 2, 3)
SELECT a.reviewer_id AS reviewer_a, a.asin AS asin_a, a.unix_review_time AS time_a,
       b.reviewer_id AS reviewer_b, b.asin AS asin_b, b.unix_review_time AS time_b,
       len(list_intersect(a.toks, b.toks))::DOUBLE / len(list_distinct(list_concat(a.toks, b.toks))) AS jaccard
FROM q a JOIN q b
  ON (a.reviewer_id, a.asin, a.unix_review_time) < (b.reviewer_id, b.asin, b.unix_review_time)
WHERE len(list_intersect(a.toks, b.toks)) * 5 >= len(list_distinct(list_concat(a.toks, b.toks))) * 4
"""


def near_duplicate_reviews_job(spark: SparkSession, tables: str, min_tokens: int = 10) -> DataFrame:
    """Pairs of different reviews whose sets of kept tokens have Jaccard
    similarity of at least 0.8, found exactly by prefix filtering.

    A review is identified by (reviewer, product, time); exact repeated rows
    count once, and reviews with fewer than ``min_tokens`` distinct kept
    tokens take no part.
    """
    from millrace.operators.similarity import jaccard_pairs

    d = distinct_reviews(reviews(spark, tables))
    keyed = d.select(
        F.struct("reviewer_id", "asin", "unix_review_time").alias("id"),
        F.array_sort(F.array_distinct(kept_tokens("review_text", "unicode"))).alias("toks"),
    )
    # A filter before the aggregation would be pushed down and split every text twice.
    enough = F.when(F.size("toks") >= min_tokens, F.col("toks"))
    sets = keyed.groupBy("id").agg(F.min(enough).alias("toks")).where(F.col("toks").isNotNull())
    # Equal token sets are compared once; the pairs are then spelt out for their reviews.
    sets = stored(sets.withColumn("set", F.sha2(F.array_join("toks", " "), 256)))
    members = sets.select("set", "id")
    similar = jaccard_pairs(sets.select(F.col("set").alias("id"), "toks").dropDuplicates(["id"]))
    first, second = (members.select(F.col("set").alias(f"set{x}"), F.col("id").alias(f"id{x}")) for x in "ab")
    across = similar.select(F.col("ida").alias("seta"), F.col("idb").alias("setb"), "jaccard")
    across = across.join(first, "seta").join(second, "setb").select(
        F.least("ida", "idb").alias("ida"), F.greatest("ida", "idb").alias("idb"), "jaccard"
    )
    within = first.join(second, (F.col("seta") == F.col("setb")) & (F.col("ida") < F.col("idb")))
    pairs = across.unionByName(within.select("ida", "idb", F.lit(1.0).alias("jaccard")))
    return pairs.select(
        F.col("ida.reviewer_id").alias("reviewer_a"),
        F.col("ida.asin").alias("asin_a"),
        F.col("ida.unix_review_time").alias("time_a"),
        F.col("idb.reviewer_id").alias("reviewer_b"),
        F.col("idb.asin").alias("asin_b"),
        F.col("idb.unix_review_time").alias("time_b"),
        "jaccard",
    )


REVIEW_FACTS_SQL = """
SELECT reviewer_id, r.asin, CAST(make_timestamp(unix_review_time * 1000000) AS DATE) AS review_date, overall,
       helpful[1] AS helpful_yes, helpful[2] AS helpful_total, summary, review_text,
       p.asin IS NOT NULL AS in_catalogue, title, brand, price, categories
FROM (SELECT DISTINCT * FROM reviews) r
LEFT JOIN (SELECT DISTINCT ON (asin) * FROM products) p ON r.asin = p.asin
"""


def review_facts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One flat row per distinct review with its product's catalogue data.

    Reviews of products that the catalogue lacks stay, marked by ``in_catalogue``.
    """
    catalogue = stored(
        dedupe_products(products).select("asin", F.lit(True).alias("found"), "title", "brand", "price", "categories")
    )
    return distinct_reviews(reviews).join(catalogue, "asin", "left").select(
        "reviewer_id",
        "asin",
        "review_date",
        "overall",
        F.get("helpful", F.lit(0)).alias("helpful_yes"),
        F.get("helpful", F.lit(1)).alias("helpful_total"),
        "summary",
        "review_text",
        F.coalesce("found", F.lit(False)).alias("in_catalogue"),
        "title",
        "brand",
        "price",
        "categories",
    )
