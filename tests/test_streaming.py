"""Streaming jobs equal their batch results, across batches and restarts.

Each test copies a table into a fresh folder as several Parquet files,
streams the first files, stops, adds the rest and restarts from the same
checkpoint; the final result must equal the batch job over the whole table.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from table_checks import rows_of

from millrace.plans import access_jobs, clickstream_jobs
from millrace.streaming import jobs as S


def _split(src_folder: str, table: str, parts: int, sort: str | None = None) -> tuple[str, list]:
    t = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    if sort:
        t = t.sort_by(sort)
    n = t.num_rows
    step = (n + parts - 1) // parts
    chunks = [t.slice(i * step, step) for i in range(parts)]
    return tempfile.mkdtemp(prefix=f"stream-{table}-"), chunks


def _feed(folder: str, chunks, upto: int, table: str) -> None:
    for i, c in enumerate(chunks[:upto]):
        p = os.path.join(folder, f"{table}-{i:03d}.parquet")
        if not os.path.exists(p):
            pq.write_table(c, p)


def _run_twice(spark, src, table, start, sort=None, parts=4, **kw):
    folder, chunks = _split(src, table, parts, sort)
    schema = spark.read.parquet(os.path.join(src, f"{table}.parquet")).schema
    run = tempfile.mkdtemp(prefix="stream-run-")
    for upto in (parts // 2, parts):
        _feed(folder, chunks, upto, table)
        stream = S.read_stream(spark, folder, schema, max_files_per_trigger=1)
        start(stream, checkpoint=f"{run}/checkpoint", **{k: v.format(run=run) for k, v in kw.items()})
    return run


def test_stream_count_by_os(spark, odd):
    run = _run_twice(spark, odd, "access_log", S.start_count_by_os, sink="{run}/sink")
    got = rows_of(S.read_table_sink(spark, f"{run}/sink"))
    assert got == rows_of(access_jobs.count_by_os_job(spark, odd))
    lines = [r.value for r in spark.read.text(f"{run}/sink/report").collect()]
    parsed = [line.split("\x01") for line in lines]
    report = [((None if o == "\\N" else o), int(c)) for o, c in parsed]
    assert sorted(got, key=repr) == sorted(report, key=repr)


def test_stream_revenue_by_hour(spark, odd):
    run = _run_twice(spark, odd, "buy_log", S.start_revenue_by_hour, sink="{run}/sink")
    assert rows_of(S.read_table_sink(spark, f"{run}/sink")) == rows_of(
        clickstream_jobs.revenue_by_hour_job(spark, odd)
    )


def test_stream_top_clicked_items(spark, sf001):
    run = _run_twice(spark, sf001, "click_log", S.start_top_clicked_items, sink="{run}/sink")
    assert rows_of(S.read_table_sink(spark, f"{run}/sink")) == rows_of(
        clickstream_jobs.top_clicked_items_job(spark, sf001)
    )


def test_stream_dedupe_clicks(spark, odd):
    run = _run_twice(spark, odd, "click_log", S.start_dedupe_clicks, sink="{run}/sink")
    got = spark.read.parquet(f"{run}/sink")
    raw = spark.read.parquet(f"{odd}/click_log.parquet").dropDuplicates()
    from millrace.sources.logs import valid_clicks

    want = valid_clicks(raw)
    assert got.count() == want.count()
    assert rows_of(got.distinct()) == rows_of(want.distinct())


def test_stream_hourly_click_windows(spark, sf001):
    from pyspark.sql import functions as F

    run = _run_twice(spark, sf001, "click_log", S.start_hourly_click_windows, sink="{run}/sink")
    got = rows_of(S.read_hourly_click_windows(spark, f"{run}/sink"))
    c = clickstream_jobs.clicks(spark, sf001)
    start = F.date_trunc("hour", "ts").cast("timestamp_ntz")
    want = c.groupBy(start.alias("s")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("session_id").alias("sessions")
    ).select("s", F.timestamp_add("HOUR", F.lit(1), "s"), "clicks", "sessions")
    assert got == rows_of(want)


def test_stream_buy_click_attribution(spark, sf001):
    from table_checks import sql_rows

    folder_c, chunks_c = _split(sf001, "click_log", 3)
    folder_b, chunks_b = _split(sf001, "buy_log", 3)
    sc = spark.read.parquet(f"{sf001}/click_log.parquet").schema
    sb = spark.read.parquet(f"{sf001}/buy_log.parquet").schema
    run = tempfile.mkdtemp(prefix="stream-run-")
    for upto in (1, 3):
        _feed(folder_c, chunks_c, upto, "click_log")
        _feed(folder_b, chunks_b, 3 - upto + 1 if upto == 1 else 3, "buy_log")
        S.start_buy_click_attribution(
            S.read_stream(spark, folder_c, sc, max_files_per_trigger=1),
            S.read_stream(spark, folder_b, sb, max_files_per_trigger=1),
            f"{run}/sink", f"{run}/checkpoint",
        )
    got = rows_of(S.read_buy_click_attribution(spark, f"{run}/sink"))
    distinct = {t: f"FROM (SELECT DISTINCT * FROM {t})" for t in ("click_log", "buy_log")}
    clicks = clickstream_jobs.VALID_CLICKS_SQL.replace("FROM click_log", distinct["click_log"])
    buys = clickstream_jobs.VALID_BUYS_SQL.replace("FROM buy_log", distinct["buy_log"])
    sql = (
        f"WITH c AS ({clicks}), b AS (SELECT *, row_number() OVER () AS row FROM ({buys}))"
        " SELECT b.session_id, b.item_id, b.ts, count(*)::BIGINT, min(c.ts) FROM b JOIN c"
        " ON b.session_id = c.session_id AND b.item_id = c.item_id"
        " AND c.ts BETWEEN b.ts - INTERVAL 1 HOUR AND b.ts GROUP BY b.row, b.session_id, b.item_id, b.ts"
    )
    assert got == sql_rows(sf001, sql)


def test_attribution_counts_times_as_written_without_their_text(spark, tmp_path):
    # Made-up clicks and purchases: one wall-clock time written in six ways, some rows twice, and nulls.
    times = ["10:00:00Z", "10:00:00.0Z", "10:00:00.000000Z", "10:00:00+02:00", "10:00:00-02:00", "10:00:00+00:00"]
    clicks = [(1, f"2014-04-01T{time}", 7, "0") for time in [*times, times[0], times[3]]]
    clicks += [(1, "2014-04-01T10:00:00Z", 7, None)] * 2 + [(1, None, 7, "0"), (None, "2014-04-01T10:00:00Z", 7, "0")]
    clicks += [(1, "2014-04-01T09:59:59.999Z", 7, "0"), (1, "2014-04-01T11:00:00.001Z", 7, "0")]
    buys = [(1, f"2014-04-01T{time}", 7, 5, 1) for time in ("11:00:00Z", "11:00:00.0Z", "11:00:00Z")]
    tables = {
        "clicks": spark.createDataFrame(clicks, "session_id long, ts string, item_id long, category string"),
        "buys": spark.createDataFrame(buys, "session_id long, ts string, item_id long, price long, quantity long"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / name))
    streams = [S.read_stream(spark, str(tmp_path / name), table.schema) for name, table in tables.items()]
    S.start_buy_click_attribution(*streams, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    found = S.read_buy_click_attribution(spark, str(tmp_path / "sink")).collect()
    assert [(r.clicks_before, f"{r.buy_ts:%H:%M}", f"{r.first_click:%H:%M}") for r in found] == [(7, "11:00", "10:00")] * 2
    pairs = spark.read.parquet(str(tmp_path / "sink"))
    assert not [r for r in pairs.collect() if any("2014" in x for x in r if isinstance(x, str))]


def test_stream_session_windows(spark, odd):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from millrace.functions.time import seconds_between, wall_clock

    run = _run_twice(spark, odd, "click_log", S.start_session_windows, sink="{run}/sink")
    got = rows_of(S.read_session_windows(spark, f"{run}/sink"))
    raw = spark.read.parquet(f"{odd}/click_log.parquet").dropDuplicates()
    rows = raw.withColumn("t", wall_clock("ts")).where("item_id IS NOT NULL AND t IS NOT NULL")
    w = Window.partitionBy("session_id").orderBy("t")
    gap = seconds_between(F.lag("t").over(w), F.col("t"))
    flagged = rows.withColumn("new", F.when(gap.isNull() | (gap > 1800), 1).otherwise(0))
    numbered = flagged.withColumn("burst", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = numbered.groupBy("session_id", "burst").agg(
        F.min("t"), F.max("t"), F.count(F.lit(1)), F.count_distinct("item_id")
    ).drop("burst")
    assert got == rows_of(want)


def test_late_clicks_join_bursts_of_earlier_batches(spark, tmp_path):
    # Made-up clicks. The gap of exactly 30 minutes ends no burst, and the second batch fills the gap in session 2.
    batches = [
        [(1, "10:00:00", 7), (1, "10:30:00", 8), (1, "11:00:00.000001", 7), (2, "10:50:00", 7), (2, "11:40:00", 9)],
        [(2, "11:15:00", 7), (2, "10:50:00", 7), (None, "10:00:00", 7)],
    ]
    clicks, run = str(tmp_path / "clicks"), str(tmp_path / "run")
    for batch in batches:
        rows = [(session, f"2014-04-01T{time}Z", item, "0") for session, time, item in batch]
        table = spark.createDataFrame(rows, "session_id long, ts string, item_id long, category string")
        table.write.mode("append").parquet(clicks)
        query = S.start_session_windows(S.read_stream(spark, clicks, table.schema), f"{run}/sink", f"{run}/checkpoint")
        # Spark's own operator keeps the state: a Python call for every session and hour would take hours on a large log.
        assert [o["operatorName"] for o in query.lastProgress["stateOperators"]] == ["dedupe"]
    found = S.read_session_windows(spark, f"{run}/sink").collect()
    assert sorted((r.session_id, f"{r.burst_start:%H:%M}", f"{r.burst_end:%H:%M}", r.clicks, r["items"]) for r in found) == [
        (1, "10:00", "10:30", 2, 2), (1, "11:00", "11:00", 1, 1), (2, "10:50", "11:40", 3, 2)
    ]


def test_tables_in_folders_stream_like_single_files(spark, odd, tmp_path):
    from millrace.streaming import queries as Q

    jobs = {
        "access_log": [Q.stream_count_by_os_job],
        "buy_log": [Q.stream_revenue_by_hour_job, Q.stream_buy_click_attribution_job],
        "click_log": [
            Q.stream_top_clicked_items_job, Q.stream_dedupe_clicks_job, Q.stream_hourly_click_windows_job,
            Q.stream_session_windows_job,
        ],
        "inbox_objects": [Q.stream_clean_documents_job, Q.stream_upload_word_counts_job],
    }
    for table in jobs:
        spark.read.parquet(f"{odd}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in [job for several in jobs.values() for job in several]:
        found = rows_of(job(spark, str(tmp_path)))
        assert found and found == rows_of(job(spark, odd)), job.__name__


def test_a_time_in_the_far_future_makes_no_row_late(spark, tmp_path):
    # Made-up click and purchase rows; the first batch holds a time in the year 2999.
    times = ["2999-01-01T00:00:00Z", "2014-04-01T10:00:00Z", "2014-04-02T10:00:00Z"]
    clicks, buys = tmp_path / "clicks", tmp_path / "buys"
    run = str(tmp_path / "run")
    for number, time in enumerate(times):
        spark.createDataFrame([(number, time, 7, "0")], "session_id long, ts string, item_id long, category string").write.mode(
            "append"
        ).parquet(str(clicks))
        spark.createDataFrame(
            [(number, time, 7, 100, 1)], "session_id long, ts string, item_id long, price long, quantity long"
        ).write.mode("append").parquet(str(buys))
        c, b = (S.read_stream(spark, str(f), spark.read.parquet(str(f)).schema) for f in (clicks, buys))
        S.start_hourly_click_windows(c, f"{run}/windows", f"{run}/windows-checkpoint")
        S.start_buy_click_attribution(c, b, f"{run}/pairs", f"{run}/pairs-checkpoint")
        assert S.read_hourly_click_windows(spark, f"{run}/windows").count() == number + 1
        assert S.read_buy_click_attribution(spark, f"{run}/pairs").count() == number + 1


def test_the_state_of_the_attribution_is_kept_on_disk(spark, tmp_path):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    # Made-up click and purchase of one session.
    click = spark.createDataFrame(
        [(1, "2014-04-01T10:00:00Z", 7, "0")], "session_id long, ts string, item_id long, category string"
    )
    buy = spark.createDataFrame(
        [(1, "2014-04-01T10:30:00Z", 7, 100, 1)],
        "session_id long, ts string, item_id long, price long, quantity long",
    )
    click.write.parquet(str(tmp_path / "clicks"))
    buy.write.parquet(str(tmp_path / "buys"))
    clicks = S.read_stream(spark, str(tmp_path / "clicks"), click.schema)
    buys = S.read_stream(spark, str(tmp_path / "buys"), buy.schema)
    query = S.start_buy_click_attribution(clicks, buys, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    state = query.recentProgress[0].stateOperators[0]
    assert state.customMetrics["rocksdbPutCount"] > 0
    assert S.read_buy_click_attribution(spark, str(tmp_path / "sink")).count() == 1
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
