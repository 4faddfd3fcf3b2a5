"""Products that reviewers may like, from the star scores of all reviewers.

Alternating least squares gives every reviewer and product a short vector.
The product of two vectors says how well they match, and higher stars weigh
more.  Reviewers and products are then compared in blocks, and each pair of
blocks leaves only the best matches of each reviewer that are new to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.relational import number_rows, top_k_per_group
from millrace.plans.review_jobs import reviews
from millrace.session import ensure_checkpoint_dir, scratch_dir, stored

#: Reviewers and products of a block; two blocks and their scores take some 100 MB.
BLOCK = 2048


def latest_ratings(review_rows: DataFrame) -> DataFrame:
    """The last score that each reviewer gave each product: ``reviewer_id, asin, overall, rated_at``.

    Reviews without a score, reviewer or product are left out.  Of several
    scores at one time, the highest counts.
    """
    rated = review_rows.dropna(subset=["reviewer_id", "asin", "overall"])
    last = F.max(F.struct(F.col("unix_review_time").alias("rated_at"), "overall")).alias("last")
    return rated.groupBy("reviewer_id", "asin").agg(last).select("reviewer_id", "asin", "last.overall", "last.rated_at")


def hold_out_latest(ratings: DataFrame, least: int = 3) -> DataFrame:
    """``ratings`` with ``active``, for reviewers of ``least`` products or more, and ``held_out``,
    for the product that an active reviewer rated last (the larger ``asin`` of several)."""
    last = F.max(F.struct("rated_at", "asin"))["asin"].alias("last_asin")
    reviewers = stored(ratings.groupBy("reviewer_id").agg((F.count(F.lit(1)) >= least).alias("active"), last))
    held_out = F.col("active") & (F.col("asin") == F.col("last_asin"))
    return ratings.join(reviewers, "reviewer_id").withColumn("held_out", held_out).drop("last_asin")


def train(ratings: DataFrame, path: str, factors: int = 16) -> None:
    """Fit the vectors of all reviewers and products, and save them in the new folder ``path``.

    ``reviewers`` and ``products`` hold the key, its place in order (``number``) and ``features``.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    numbered = {
        key: stored(number_rows(ratings.select(key).distinct(), [F.col(key)], number))
        for key, number in (("reviewer_id", "reviewer"), ("asin", "product"))
    }
    rows = ratings.select("reviewer_id", "asin", "overall")
    for key, numbers in numbered.items():
        rows = rows.join(numbers, key)
    als = ALS(
        rank=factors, maxIter=10, regParam=0.1, alpha=2.0, implicitPrefs=True, seed=7,
        userCol="reviewer", itemCol="product", ratingCol="overall",
    )
    model = als.fit(rows.select("reviewer", "product", F.col("overall").cast("float")))
    for name, key, number, vectors in (
        ("reviewers", "reviewer_id", "reviewer", model.userFactors),
        ("products", "asin", "product", model.itemFactors),
    ):
        found = numbered[key].join(vectors, F.col(number) == F.col("id"))
        found.select(key, F.col(number).alias("number"), "features").write.parquet(f"{path}/{name}")


def _block(number: str) -> Column:
    return F.floor(F.col(number) / BLOCK)


def _packed(vectors: DataFrame, name: str) -> DataFrame:
    """Blocks of vectors as single rows: the block's number, and its vectors in order."""
    rows = F.array_sort(F.collect_list(F.struct("number", "features"))).alias("rows")
    packed = vectors.groupBy(_block("number").alias(f"{name}_block")).agg(rows)
    return packed.select(
        f"{name}_block", F.col("rows.number").alias(f"{name}s"), F.flatten("rows.features").alias(f"{name}_values")
    )


def _best_new(k: int):
    """For each pair of blocks, the ``k`` best products of each reviewer among those not rated yet."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                people, goods = np.asarray(row.reviewers), np.asarray(row.products)
                scores = np.reshape(row.reviewer_values, (len(people), -1)).astype(float)
                scores = scores @ np.reshape(row.product_values, (len(goods), -1)).astype(float).T
                if row.known_reviewers is not None:
                    known = np.searchsorted(people, row.known_reviewers), np.searchsorted(goods, row.known_products)
                    scores[known] = -np.inf
                # Only scores that reach a reviewer's k-th best are put in order; a full sort would take most of the time.
                least = np.partition(scores, -k, axis=1)[:, -k, None] if len(goods) > k else -np.inf
                person, product = np.nonzero((scores >= least) & (scores > -np.inf))
                score = scores[person, product]
                order = np.lexsort((product, -score, person))
                person, product, score = person[order], product[order], score[order]
                best = np.arange(len(person)) - np.searchsorted(person, person) < k
                yield pd.DataFrame({"reviewer": people[person[best]], "product": goods[product[best]], "score": score[best]})

    return find


def recommend(ratings: DataFrame, reviewer_ids: DataFrame, path: str, k: int = 10) -> DataFrame:
    """The ``k`` best products for each of ``reviewer_ids`` that they have not rated in ``ratings``.

    Uses the vectors saved in ``path``; reviewers without one get nothing, and
    those who left fewer than ``k`` products get these.  Returns
    ``reviewer_id``, ``rank`` (from 1), ``asin`` and ``score``; ties go to the
    smaller ``asin``.
    """
    spark = ratings.sparkSession
    products = spark.read.parquet(f"{path}/products")
    reviewers = stored(spark.read.parquet(f"{path}/reviewers").join(reviewer_ids.distinct(), "reviewer_id"))
    people = reviewers.select("reviewer_id", F.col("number").alias("reviewer"))
    goods = products.select("asin", F.col("number").alias("product"))
    known = ratings.select("reviewer_id", "asin").join(people, "reviewer_id").join(goods, "asin")
    known = known.groupBy(_block("reviewer").alias("reviewer_block"), _block("product").alias("product_block")).agg(
        F.collect_list(F.struct("reviewer", "product")).alias("known")
    )
    known = known.select(
        "reviewer_block",
        "product_block",
        F.col("known.reviewer").alias("known_reviewers"),
        F.col("known.product").alias("known_products"),
    )
    asked, offered = stored(_packed(reviewers, "reviewer")), stored(_packed(products, "product"))
    last = offered.agg(F.max("product_block")).first()[0]
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last or 0).cast("long")))
    meetings = asked.select("reviewer_block", every.alias("product_block"))
    work = (
        meetings.join(known, ["reviewer_block", "product_block"], "left")
        .join(offered, "product_block")
        .join(asked, "reviewer_block")
        .drop("reviewer_block", "product_block")
    )
    found = work.mapInPandas(_best_new(k), "reviewer int, product int, score double")
    best = top_k_per_group(found, ["reviewer"], [F.desc("score"), F.col("product")], k)
    return best.join(people, "reviewer").join(goods, "product").select("reviewer_id", "rank", "asin", "score")


def hit_rates(found: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """How often the held-out product is among those recommended, and among ``k`` drawn at random.

    One row: ``reviewers`` (active ones), ``hit_rate`` and ``random_hit_rate``.
    """
    learnt = ratings.where(~F.col("held_out"))
    products = learnt.agg(F.count_distinct("asin")).first()[0]
    rated = learnt.where("active").groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("rated"))
    hits = found.select("reviewer_id", "asin", F.lit(1).alias("hit"))
    asked = ratings.where("held_out").join(hits, ["reviewer_id", "asin"], "left").join(rated, "reviewer_id")
    return asked.agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.avg(F.coalesce("hit", F.lit(0))).alias("hit_rate"),
        F.avg(F.least(F.lit(1.0), k / F.greatest(F.lit(products) - F.col("rated"), F.lit(1)))).alias("random_hit_rate"),
    )


def recommend_and_test(review_rows: DataFrame, path: str) -> DataFrame:
    """Ten products for every active reviewer, by vectors that do not know the product they rated last.

    The new folder ``path`` receives the vectors, the recommendations and, in ``quality``, their hit rates.
    """
    ratings = stored(hold_out_latest(latest_ratings(review_rows)))
    learnt = ratings.where(~F.col("held_out"))
    train(learnt, path)
    recommend(learnt, learnt.where("active").select("reviewer_id"), path).write.parquet(f"{path}/recommendations")
    found = review_rows.sparkSession.read.parquet(f"{path}/recommendations")
    hit_rates(found, ratings).write.json(f"{path}/quality")
    return found


def reviewer_recommendations_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ten products for every reviewer of three or more that they have not rated yet."""
    return recommend_and_test(reviews(spark, tables), scratch_dir(spark, "recommendations"))
