"""Jobs on raw text files and comma-separated logs give what they give on tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from table_checks import assert_same, rows_of

from millrace.plans import clickstream_jobs, text_jobs
from millrace.session import stored
from millrace.sources.logs import bad_buys, bad_clicks, checked_buys, checked_clicks, read_clicks, valid_buys, valid_clicks
from millrace.sources.tables import BAD_LINES, read_table


@pytest.fixture
def set_aside(spark):
    spark.conf.set(BAD_LINES, "PERMISSIVE")
    yield
    spark.conf.unset(BAD_LINES)


def test_logs_as_files(spark, sf001, tmp_path):
    for name in ("click_log", "buy_log"):
        read_table(spark, sf001, name).repartition(3).write.csv(str(tmp_path / name), emptyValue="")
    for job in (clickstream_jobs.top_clicked_items_job, clickstream_jobs.revenue_by_hour_job, clickstream_jobs.top_success_rate_job):
        found = rows_of(job(spark, str(tmp_path)))
        assert found and found == rows_of(job(spark, sf001))


def test_text_files(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "text_lines")
    lines.select("corpus", "text").repartition(4).write.partitionBy("corpus").text(str(tmp_path / "text_lines"))
    for job in (text_jobs.word_count_job, text_jobs.top_words_job):
        assert rows_of(job(spark, str(tmp_path))) == rows_of(job(spark, sf001))
    corpora = read_table(spark, str(tmp_path), "text_lines").select("corpus").distinct().collect()
    assert {r.corpus.removeprefix("corpus=") for r in corpora} == {r.corpus for r in lines.select("corpus").distinct().collect()}


def test_broken_line_fails_unless_set_aside(spark, tmp_path, request):
    # Made-up log lines, the second with letters for an item.
    (tmp_path / "click_log").mkdir()
    lines = ["1,2014-04-01T10:00:00Z,7,0", "2,2014-04-01T10:00:00Z,seven,0", "3,2014-04-31T10:00:00Z,7,0"]
    (tmp_path / "click_log" / "a.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match="Malformed records"):
        clickstream_jobs.daily_click_counts_job(spark, str(tmp_path)).collect()
    request.getfixturevalue("set_aside")
    assert [r.clicks for r in clickstream_jobs.daily_click_counts_job(spark, str(tmp_path)).collect()] == [1]
    bad = bad_clicks(read_table(spark, str(tmp_path), "click_log")).orderBy("session_id").collect()
    assert [(r.malformed, r.reason) for r in bad] == [(lines[1], "malformed, null_item"), (None, "bad_ts")]


def test_missing_table_is_an_error(spark, tmp_path):
    for name in ("reviews", "click_log"):
        with pytest.raises(PySparkException):
            read_table(spark, str(tmp_path), name).count()


def test_checked_logs_are_sorted_like_raw_ones(spark, odd, tmp_path):
    # Made-up click lines: usable, twice, without a time, and with letters for an item.
    lines = ["1,2014-04-01T10:00:00Z,7,0", "1,2014-04-01T10:00:00Z,7,0", "2,,7,0", "3,2014-04-01T10:00:00Z,seven,0"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    files = read_clicks(spark, str(tmp_path), "PERMISSIVE")
    clicks, buys = read_table(spark, odd, "click_log"), read_table(spark, odd, "buy_log")
    for raw, check, parts in (
        (files, checked_clicks, (valid_clicks, bad_clicks)),
        (clicks, checked_clicks, (valid_clicks, bad_clicks)),
        (buys, checked_buys, (valid_buys, bad_buys)),
    ):
        copy = stored(check(raw))
        for part in parts:
            assert part(copy).columns == part(raw).columns
            assert rows_of(part(copy)) == rows_of(part(raw)) != []


def test_timeline(spark, odd):
    clicks, buys = read_table(spark, odd, "click_log"), read_table(spark, odd, "buy_log")
    assert_same(clickstream_jobs.session_timeline(clicks, buys, strict=False), odd, clickstream_jobs.SESSION_TIMELINE_SQL)
    assert bad_clicks(clicks).count() + bad_buys(buys).count() > 0
    with pytest.raises(PySparkException, match="unusable row"):
        clickstream_jobs.session_timeline(clicks, buys).collect()


def test_timeline_of_one_long_session(spark):
    # Made-up clicks: one session with all of them, many at the same time.
    time = F.concat(F.lit("2014-04-01T10:00:0"), (F.col("id") % 7).cast("string"), F.lit("Z"))
    clicks = spark.range(5000).select(F.lit(1).cast("long").alias("session_id"), time.alias("ts"), F.col("id").alias("item_id"), F.lit("0").alias("category"))
    buys = spark.createDataFrame([], "session_id long, ts string, item_id long, price long, quantity long")
    found = clickstream_jobs.session_timeline(clicks, buys).orderBy("step").select("step", "item_id").collect()
    assert [tuple(r) for r in found] == [(i + 1, item) for i, item in enumerate(sorted(range(5000), key=lambda i: (i % 7, i)))]


def test_quoted_values_survive(spark, tmp_path):
    rows = [(1, "2014-04-01T10:00:00Z", 7, 'a,"b"\nc'), (2, "", None, " x "), (3, None, 8, "")]
    table = spark.createDataFrame(rows, "session_id long, ts string, item_id long, category string")
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.write.csv(str(tmp_path / "c"), quote='"', escape='"', nullValue=r"\N", **spaces)
    assert sorted(tuple(r) for r in read_clicks(spark, str(tmp_path / "c"), quoted=True).collect()) == rows
