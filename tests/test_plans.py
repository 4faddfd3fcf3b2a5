"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

from table_checks import rows_of

from millrace import cli
from millrace.plans import clickstream_jobs, review_jobs, text_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(text_jobs.word_count_job(spark, sf001))
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_words_is_a_bounded_top_k(spark, sf001):
    plan = _plan(text_jobs.top_words_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_top_words_by_rating_scans_once_and_limits_groups(spark, sf001):
    plan = _plan(review_jobs.top_words_by_rating_job(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "WindowGroupLimit" in plan


def test_item_activity_shuffles_once_without_a_join(spark, sf001):
    plan = _plan(clickstream_jobs.item_activity_job(spark, sf001))
    assert "Join" not in plan
    assert "partial_count" in plan


def test_april_clicks_read_only_april(spark, sf001, tmp_path):
    cli.run(spark, "ingest_click_log", sf001, str(tmp_path))
    top = clickstream_jobs.top_clicked_items(spark.read.parquet(str(tmp_path / "clicks")))
    assert "PartitionFilters: [isnotnull(month#" in _plan(top)
    assert rows_of(top) == rows_of(clickstream_jobs.top_clicked_items_job(spark, sf001))


def test_terms_of_products_split_texts_once(spark, sf001):
    plan = _plan(review_jobs.tfidf_top_terms_per_product_job(spark, sf001))
    assert "FileScan parquet" not in plan


def test_quality_report_scans_each_log_once(spark, sf001):
    plan = _plan(clickstream_jobs.log_quality_report_job(spark, sf001))
    assert plan.count("FileScan parquet") == 2
