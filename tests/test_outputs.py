"""Readers and writers: round trips and the bytes of the reports."""

from __future__ import annotations

import glob
import os
import tempfile

from table_checks import rows_of

from millrace import cli
from millrace.plans import access_jobs, clickstream_jobs, text_jobs
from millrace.sources.logs import read_buys, read_clicks, valid_buys, valid_clicks
from millrace.sources.logs import bad_clicks, valid_clicks
from millrace.sources.text import read_documents, read_lines, relative_key


def _out() -> str:
    return tempfile.mkdtemp(prefix="millrace-out-")


def _text(folder: str) -> list[str]:
    lines = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_word_count_shards_are_sorted_and_complete(spark, sf001):
    out = _out() + "/wc"
    cli.run(spark, "word_count", sf001, out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(parts) == 4
    seen = {}
    for p in parts:
        words = [line.split("\t") for line in open(p, encoding="utf-8").read().splitlines()]
        keys = [w for w, _ in words]
        assert keys == sorted(keys)
        seen.update({w: int(c) for w, c in words})
    assert seen == {r.word: r.cnt for r in text_jobs.word_count_job(spark, sf001).collect()}


def test_ranked_reports_are_in_order(spark, sf001):
    out = _out()
    cli.run(spark, "top_words", sf001, f"{out}/top")
    lines = _text(f"{out}/top")
    want = text_jobs.top_words_job(spark, sf001).orderBy("rank").collect()
    assert lines == [f"{r.word}\t{r.cnt}" for r in want]
    cli.run(spark, "revenue_by_hour", sf001, f"{out}/rev")
    rev = [line.split("\t") for line in _text(f"{out}/rev")]
    assert [int(r) for _, r in rev] == sorted((int(r) for _, r in rev), reverse=True)
    assert all(len(h) == 2 for h, _ in rev)
    cli.run(spark, "success_rate_report", sf001, f"{out}/sr")
    assert len(_text(f"{out}/sr")) == 10
    assert open(glob.glob(f"{out}/sr/part-*")[0], "rb").read().endswith(b"\n")


def test_per_rating_folders(spark, sf001):
    out = _out() + "/by_rating"
    cli.run(spark, "top_words_by_rating", sf001, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "rating=*")))
    assert folders == [f"rating={i}" for i in range(1, 6)]
    first = _text(os.path.join(out, "rating=5"))
    counts = [int(line.split("\t")[1]) for line in first]
    assert len(first) == 500 and counts == sorted(counts, reverse=True)


def test_ctrl_a_table_round_trip(spark, odd):
    out = _out() + "/os"
    cli.run(spark, "count_by_os", odd, out)
    back = spark.read.csv(out, sep="\x01", schema="os string, cnt long", nullValue="\\N", emptyValue="")
    assert sorted(r.cnt for r in back.collect()) == sorted(
        r.cnt for r in access_jobs.count_by_os_job(spark, odd).collect()
    )


def test_ingest_writes_table_and_quarantine(spark, odd):
    out = _out()
    cli.run(spark, "ingest_click_log", odd, out)
    good = spark.read.parquet(f"{out}/clicks").count()
    bad = spark.read.parquet(f"{out}/quarantine")
    assert good + bad.count() == spark.read.parquet(f"{odd}/click_log.parquet").count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"bad_ts", "null_item", "bad_ts, null_item"}


def test_csv_logs_read_like_tables(spark, sf001):
    out = _out()
    raw = spark.read.parquet(f"{sf001}/buy_log.parquet")
    raw.write.csv(f"{out}/buys", quote="", escape="", nullValue="")
    csv = read_buys(spark, f"{out}/buys", mode="PERMISSIVE")
    assert rows_of(valid_buys(csv)) == rows_of(clickstream_jobs.buys(spark, sf001))
    clicks = spark.read.parquet(f"{sf001}/click_log.parquet").where("ts NOT LIKE '%,%'")
    clicks.write.csv(f"{out}/clicks", quote="", escape="", nullValue="")
    assert valid_clicks(read_clicks(spark, f"{out}/clicks", mode="PERMISSIVE")).count() == valid_clicks(
        clicks
    ).count()


def test_documents_and_lines_read_back(spark):
    folder = tempfile.mkdtemp(prefix="millrace-docs-")
    os.makedirs(os.path.join(folder, "team a"))
    # Made-up uploaded files with a space and a plus sign in their names.
    with open(os.path.join(folder, "a b.txt"), "w", encoding="utf-8") as fh:
        fh.write("The Cat\nsat")
    with open(os.path.join(folder, "team a", "c+d.txt"), "w", encoding="utf-8") as fh:
        fh.write("the 123")
    docs = {r.key: r.text for r in read_documents(spark, folder).collect()}
    assert docs == {"a b.txt": "The Cat\nsat", "team a/c+d.txt": "the 123"}
    assert [r.text for r in read_lines(spark, os.path.join(folder, "a b.txt")).collect()] == ["The Cat", "sat"]


def test_keys_are_relative_on_any_file_system(spark):
    paths = [("hdfs://name:8020/data/in/a%20b/c+d.txt",), ("file:///data/in/x.txt",), ("/data/in/y.txt",)]
    df = spark.createDataFrame(paths, "p string")
    for root in ("/data/in", "hdfs://name:8020/data/in/"):
        assert [r.k for r in df.select(relative_key(df.p, root).alias("k")).collect()] == ["a b/c+d.txt", "x.txt", "y.txt"]


def test_times_with_a_line_break_are_set_aside(spark):
    # Made-up log rows; only the first time has the right form.
    rows = [(1, "2014-04-01T09:00:00Z", 5, "0"), (2, "2014-04-01T09:00:00Z\n", 5, "0"), (3, "x", None, "0")]
    raw = spark.createDataFrame(rows, "session_id long, ts string, item_id long, category string")
    assert [r.session_id for r in valid_clicks(raw).collect()] == [1]
    assert {r.session_id: r.reason for r in bad_clicks(raw).collect()} == {2: "bad_ts", 3: "bad_ts, null_item"}
