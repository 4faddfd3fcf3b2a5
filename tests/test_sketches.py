"""Distinct counts from stored daily summaries against exact counts."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from table_checks import sql_rows

from millrace.cli import run
from millrace.operators.sketches import add_to_days, count_between, daily_store
from millrace.plans import access_jobs


def close(found: list[tuple], wanted: list[tuple]) -> bool:
    """Equal keys, and counts within 5 % or 2."""
    found, wanted = sorted(found), sorted(wanted)
    assert [r[0] for r in found] == [r[0] for r in wanted]
    return all(abs(a - b) <= max(2, 0.05 * b) for f, w in zip(found, wanted) for a, b in zip(f[1:], w[1:]))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_active_users_by_period(spark, data, request):
    tables = request.getfixturevalue(data)
    found = [tuple(r) for r in access_jobs.active_users_by_period_job(spark, tables).collect()]
    assert close(found, sql_rows(tables, access_jobs.ACTIVE_USERS_BY_PERIOD_SQL))


def test_late_rows_join_their_day_and_gaps_count(spark, tmp_path):
    # Made-up requests: 300 users on the first, the same and 200 more on the ninth.
    folder = str(tmp_path)
    first, ninth = (F.lit(f"2018-03-{day} 10:00:00").cast("timestamp_ntz").alias("ts") for day in ("01", "09"))
    batches = [
        spark.range(150).select(F.col("id").alias("user_id"), first),
        spark.range(500).select(F.col("id").alias("user_id"), ninth),
        spark.range(100, 300).select(F.col("id").alias("user_id"), first),
        spark.createDataFrame([(None, None)], "user_id long, ts timestamp_ntz"),
    ]
    for number, batch in enumerate(batches):
        for _ in range(2):
            access_jobs.add_active_users(batch, folder, "log", number)
    days = [datetime.date(2018, 3, 1), datetime.date(2018, 3, 9)]
    found = [tuple(r) for r in access_jobs.active_users_by_period(spark, folder).collect()]
    assert close(found, [(days[0], 300, 300, 300), (days[1], 500, 500, 500)])
    store = daily_store(spark, folder)
    between = count_between(store, datetime.date(2018, 2, 1), datetime.date(2018, 3, 8)).collect()
    assert close([tuple(r) for r in between], [("all", 300)])
    assert count_between(store, datetime.date(2019, 1, 1), datetime.date(2019, 1, 2)).count() == 0


def test_summaries_by_name(spark, tmp_path):
    words = spark.range(3000).select(
        (F.col("id") % 900).cast("string").alias("word"), F.when(F.col("id") % 2 == 0, "novels").otherwise("letters").alias("corpus")
    )
    store = daily_store(spark, str(tmp_path))
    day = datetime.date(2020, 1, 1)
    add_to_days(store, words, "word", F.lit(day), "load", 0, F.col("corpus"))
    assert close([tuple(r) for r in count_between(store, day, day).collect()], [("letters", 450), ("novels", 450)])


def test_a_second_run_adds_to_the_stored_days(spark, odd, tmp_path):
    wanted = sql_rows(odd, access_jobs.ACTIVE_USERS_BY_PERIOD_SQL)
    for _ in range(2):
        run(spark, "active_users_by_period", odd, str(tmp_path))
        assert close([tuple(r) for r in spark.read.parquet(f"{tmp_path}/report").collect()], wanted)
