"""A key that holds half of all rows is spread over several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.operators.graph import link_components
from millrace.plans.review_jobs import review_facts
from millrace.plans.text_jobs import inverted_index
from millrace.session import stored


@pytest.fixture
def small_limits(spark):
    """Join by shuffling, and call a partition skewed from a few KB on."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def split(rows) -> bool:
    """Whether the join that ran last divided a skewed partition."""
    rows.collect()
    return "skew=true" in rows._jdf.queryExecution().executedPlan().toString()


def hot(spark, name: str, rows: int = 20_000):
    """Half of the rows have key ``k0``; they come from several tasks."""
    number = F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 500)
    return spark.range(0, rows, 1, 8).select("id", F.concat(F.lit("k"), number).alias(name))


def test_stored_aggregates_let_joins_split(spark, small_limits):
    rows = hot(spark, "key")
    counts = rows.groupBy("key").count()
    assert not split(rows.join(counts, "key"))
    assert split(rows.join(stored(counts), "key"))


def test_reviews_of_a_hot_product(spark, small_limits):
    schema = "reviewer_id string, asin string, reviewer_name string, helpful array<long>, review_text string, overall double, summary string, unix_review_time long, review_time string"
    columns = {f.split()[0]: f.split()[1] for f in schema.split(", ")}
    reviews = hot(spark, "asin").withColumns({"reviewer_id": F.col("id").cast("string"), "unix_review_time": F.lit(0).cast("long")})
    reviews = reviews.select(*(F.col(c) if c in reviews.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()))
    products = spark.range(500).select(
        F.concat(F.lit("k"), "id").alias("asin"),
        *(F.lit(None).cast("string").alias(c) for c in ("title", "brand", "description")),
        F.lit(1.0).alias("price"),
        F.array(F.lit("Books")).alias("categories"),
        F.struct(F.lit("Books").alias("category"), F.lit(1).cast("long").alias("rank")).alias("sales_rank"),
    )
    assert split(review_facts(reviews, products))


def test_files_that_hold_a_common_word(spark, small_limits):
    lines = hot(spark, "text", 40_000).select(
        F.concat(F.lit("file"), "id").alias("path"), F.lit(1).alias("line_no"), F.translate("text", "0123456789", "abcdefghij").alias("text")
    )
    assert split(inverted_index(lines))


def test_component_that_hangs_on_one_node(spark):
    links = spark.range(1, 3000).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    links = links.unionByName(spark.createDataFrame([(5000, 5001), (5001, 5002), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in link_components(links).collect()}
    assert found == {i: 0 for i in range(1, 3000)} | {5001: 5000, 5002: 5000}
