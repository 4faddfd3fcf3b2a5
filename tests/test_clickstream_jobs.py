"""Click and purchase log jobs match their SQL statements."""

from __future__ import annotations

import pytest
from table_checks import assert_same, rows_of

from millrace.plans import clickstream_jobs as J

CASES = [
    (J.ingest_click_log_job, J.INGEST_CLICK_LOG_SQL),
    (J.ingest_buy_log_job, J.INGEST_BUY_LOG_SQL),
    (J.revenue_by_hour_job, J.REVENUE_BY_HOUR_SQL),
    (J.hourly_revenue_per_day_job, J.HOURLY_REVENUE_PER_DAY_SQL),
    (J.estimated_daily_revenue_job, J.ESTIMATED_DAILY_REVENUE_SQL),
    (J.rolling_revenue_7d_job, J.ROLLING_REVENUE_7D_SQL),
    (J.top_revenue_items_job, J.TOP_REVENUE_ITEMS_SQL),
    (J.basket_size_distribution_job, J.BASKET_SIZE_DISTRIBUTION_SQL),
    (J.item_price_history_job, J.ITEM_PRICE_HISTORY_SQL),
    (J.top_clicked_items_job, J.TOP_CLICKED_ITEMS_SQL),
    (J.daily_click_counts_job, J.DAILY_CLICK_COUNTS_SQL),
    (J.hour_of_week_clicks_job, J.HOUR_OF_WEEK_CLICKS_SQL),
    (J.clicks_by_category_job, J.CLICKS_BY_CATEGORY_SQL),
    (J.monthly_item_clicks_job, J.MONTHLY_ITEM_CLICKS_SQL),
    (J.item_activity_job, J.ITEM_ACTIVITY_SQL),
    (J.top_success_rate_job, J.TOP_SUCCESS_RATE_SQL),
    (J.session_summary_job, J.SESSION_SUMMARY_SQL),
    (J.session_conversion_by_day_job, J.SESSION_CONVERSION_BY_DAY_SQL),
    (J.conversion_by_session_length_job, J.CONVERSION_BY_SESSION_LENGTH_SQL),
    (J.click_gap_stats_job, J.CLICK_GAP_STATS_SQL),
    (J.log_quality_report_job, J.LOG_QUALITY_REPORT_SQL),
    (J.ingest_click_log_quarantine_job, J.CLICK_LOG_QUARANTINE_SQL),
    (J.revenue_by_last_click_category_job, J.REVENUE_BY_LAST_CLICK_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_ingest_counts_add_up(spark, odd):
    for valid, bad, table in [
        (J.ingest_click_log_job, J.ingest_click_log_quarantine_job, "click_log"),
        (J.ingest_buy_log_job, J.ingest_buy_log_quarantine_job, "buy_log"),
    ]:
        total = spark.read.parquet(f"{odd}/{table}.parquet").count()
        assert valid(spark, odd).count() + bad(spark, odd).count() == total


def test_approx_daily_sessions_close_to_exact(spark, sf001):
    exact = {r.day: r for r in J.daily_click_counts_job(spark, sf001).collect()}
    for r in J.approx_daily_sessions_job(spark, sf001).collect():
        e = exact[r.day]
        assert abs(r.sessions - e.sessions) <= 0.15 * e.sessions
        assert abs(r.items - e.items) <= 0.15 * e.items


def test_success_rate_lines(spark, sf001):
    lines = [r.line for r in J.success_rate_report_job(spark, sf001).orderBy("line_no").collect()]
    top = rows_of(J.top_success_rate_job(spark, sf001))
    assert len(lines) == len(top) == 10
    for line in lines:
        item, rate = line.split("\t")
        assert item.isdigit() and ("." in rate or "E" in rate or rate == "Infinity")
