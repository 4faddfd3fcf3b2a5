"""Run a job over a folder of tables and write its outputs.

    python -m millrace.cli top_words --tables /data/tables --out /data/reports/top_words

Each job writes what its consumers read: ranked reports are single ordered
text files, the full word count is four key-sharded files, per-rating and
per-corpus reports get one folder each, ingest writes a typed table and a
quarantine, and keyed tables are clustered by their key.  Jobs without a
special format are written as Parquet.  Jobs that learn write their model, its
quality on held-out rows and their results into a new folder.

Raw files do as well as tables: with the logs as comma-separated files in
``/data/raw/click_log/`` and ``/data/raw/buy_log/``, and text files in
``/data/raw/text_lines/<corpus>/``, pass ``--tables /data/raw``.
"""

from __future__ import annotations

import argparse
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.models import purchases, recommendations
from millrace.plans import (
    access_jobs,
    clickstream_jobs,
    item_graph_jobs,
    review_jobs,
    text_jobs,
    upload_jobs,
)
from millrace.session import build_session
from millrace.sources import sinks
from millrace.sources.logs import bad_buys, bad_clicks, ingest_log
from millrace.sources.tables import BAD_LINES, read_table

Job = Callable[[SparkSession, str], DataFrame]


def _report(*fields: str, order: tuple) -> Callable[[DataFrame, str], None]:
    return lambda df, out: sinks.write_report(df, out, list(fields), list(order))


def _per_group(group: str) -> Callable[[DataFrame, str], None]:
    return lambda df, out: sinks.write_per_group(df, out, group, ["word", "cnt"], ["rank"])


def _lines(df: DataFrame, out: str) -> None:
    sinks.write_lines(df, out)


def _keyed(key: str) -> Callable[[DataFrame, str], None]:
    return lambda df, out: sinks.write_keyed_table(df, out, key)


def _ingest_clicks(spark: SparkSession, tables: str, out: str) -> None:
    raw = read_table(spark, tables, "click_log")
    ingest_log(clickstream_jobs.clicks(spark, tables), bad_clicks(raw), f"{out}/clicks", f"{out}/quarantine")


def _ingest_buys(spark: SparkSession, tables: str, out: str) -> None:
    raw = read_table(spark, tables, "buy_log")
    ingest_log(clickstream_jobs.buys(spark, tables), bad_buys(raw), f"{out}/buys", f"{out}/quarantine")


def _ingest_reviews(spark: SparkSession, tables: str, out: str) -> None:
    df = review_jobs.ingest_reviews_job(spark, tables).withColumn("review_year", F.year("review_date"))
    sinks.write_table(df, out, partition_by=["review_year"])


def _clean_documents(spark: SparkSession, tables: str, out: str) -> None:
    docs = upload_jobs.clean_documents_job(spark, tables)
    sinks.write_keyed_table(docs, f"{out}/documents", "object_key")
    sinks.write_table(upload_jobs.bad_uploads_job(spark, tables), f"{out}/unreadable")


def _document_snapshot(spark: SparkSession, tables: str, out: str) -> None:
    state = upload_jobs.update_document_state(spark, upload_jobs.objects(spark, tables), f"{out}/state")
    sinks.write_keyed_table(upload_jobs.live_documents(state), f"{out}/live", "object_key")
    sinks.write_table(upload_jobs.bad_uploads_job(spark, tables), f"{out}/unreadable")


def _active_users(spark: SparkSession, tables: str, out: str) -> None:
    """Adds the log to the daily summaries of earlier runs, and reports from all of them."""
    access_jobs.add_active_users(access_jobs.access_log(spark, tables), f"{out}/daily", uuid.uuid4().hex)
    sinks.write_table(access_jobs.active_users_by_period(spark, f"{out}/daily"), f"{out}/report")


def _purchases(spark: SparkSession, tables: str, out: str) -> None:
    log, bought = clickstream_jobs.clicks(spark, tables), clickstream_jobs.buys(spark, tables)
    purchases.predict_held_out(log, bought, out)


def _recommendations(spark: SparkSession, tables: str, out: str) -> None:
    recommendations.recommend_and_test(review_jobs.reviews(spark, tables), out)


def formatted() -> dict[str, tuple[Job, Callable[[DataFrame, str], None]]]:
    """Jobs whose outputs have a format of their own: job -> (query, writer)."""
    return {
        "word_count": (text_jobs.word_count_job, lambda df, out: sinks.write_sharded(df, out, "word", "cnt", 4)),
        "top_words": (text_jobs.top_words_job, _report("word", "cnt", order=("rank",))),
        "top_words_per_corpus": (text_jobs.top_words_per_corpus_job, _per_group("corpus")),
        "top_words_unicode": (text_jobs.top_words_unicode_job, _per_group("corpus")),
        "top_words_by_rating": (review_jobs.top_words_by_rating_job, _per_group("rating")),
        "word_frequencies": (
            upload_jobs.word_frequencies_job,
            lambda df, out: sinks.write_ordered(df, out, ["word", "cnt"], [F.desc("cnt"), F.asc("word")]),
        ),
        "revenue_by_hour": (
            clickstream_jobs.revenue_by_hour_job,
            _report("hour", "revenue", order=(F.desc("revenue"), F.asc("hour"))),
        ),
        "top_clicked_items": (
            clickstream_jobs.top_clicked_items_job,
            _report("item_id", "clicks", order=(F.desc("clicks"), F.asc("item_id"))),
        ),
        "top_success_rate": (clickstream_jobs.success_rate_report_job, _lines),
        "success_rate_report": (clickstream_jobs.success_rate_report_job, _lines),
        "best_rated_per_category": (review_jobs.best_rated_report_job, _lines),
        "best_rated_report": (review_jobs.best_rated_report_job, _lines),
        "count_by_os": (
            access_jobs.count_by_os_job,
            lambda df, out: sinks.write_delimited(df, out, ["os", "cnt"]),
        ),
        "dedupe_products": (review_jobs.dedupe_products_job, _keyed("asin")),
        "co_clicked_pairs": (item_graph_jobs.co_clicked_pairs_job, _keyed("rank")),
    }


# Jobs that write several outputs themselves.
MULTI: dict[str, Callable[[SparkSession, str, str], None]] = {
    "ingest_click_log": _ingest_clicks,
    "ingest_buy_log": _ingest_buys,
    "ingest_reviews": _ingest_reviews,
    "clean_documents": _clean_documents,
    "document_snapshot": _document_snapshot,
    "active_users_by_period": _active_users,
    "purchase_prediction": _purchases,
    "reviewer_recommendations": _recommendations,
}


def all_jobs() -> dict[str, Job]:
    """Every batch job by name, from the plan modules."""
    jobs: dict[str, Job] = {}
    for mod in (text_jobs, clickstream_jobs, review_jobs, upload_jobs, access_jobs, item_graph_jobs):
        for name in dir(mod):
            if name.endswith("_job") and not name.startswith("_"):
                jobs[name[: -len("_job")]] = getattr(mod, name)
    return jobs


def run(spark: SparkSession, job: str, tables: str, out: str) -> None:
    """Run ``job`` over ``tables`` and write its outputs under ``out``."""
    if job in MULTI:
        MULTI[job](spark, tables, out)
        return
    fmt = formatted()
    if job in fmt:
        query, writer = fmt[job]
        writer(query(spark, tables), out)
        return
    jobs = all_jobs()
    if job not in jobs:
        raise SystemExit(f"unknown job {job!r}; known: {', '.join(sorted(jobs))}")
    sinks.write_table(jobs[job](spark, tables), out)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="millrace", description=__doc__.splitlines()[0])
    p.add_argument("job")
    p.add_argument("--tables", required=True, help="folder of <name>.parquet tables, or of raw files in <name>/")
    p.add_argument("--set-aside", action="store_true", help="set raw log lines aside that cannot be parsed, instead of failing")
    p.add_argument("--out", required=True, help="output folder (replaced, but for models)")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session(args.master, **{BAD_LINES: "PERMISSIVE" if args.set_aside else "FAILFAST"})
    try:
        run(spark, args.job, args.tables, os.path.abspath(args.out) if "://" not in args.out else args.out)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
