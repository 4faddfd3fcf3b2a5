"""Streaming jobs run to completion over a folder of tables.

Each function streams one table of ``tables`` (as if its files were
arriving), runs the query until everything available is processed, and
returns the final result.  Checkpoints and sinks go to a new folder under
``spark.checkpoint.dir`` for every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import scratch_dir
from millrace.sources.tables import read_table, table_path
from millrace.streaming import jobs as S


def _stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Stream a table that is a folder of files, or a single file beside others."""
    table = read_table(spark, tables, name)
    path = table_path(tables, name)
    files = table.inputFiles()
    if files and all(f.endswith(f"/{name}.parquet") for f in files):
        return S.read_stream(spark, tables, table.schema, name_glob=f"{name}.parquet")
    return S.read_stream(spark, path, table.schema)


def stream_count_by_os_job(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per reported system name, maintained over the access log stream."""
    run = scratch_dir(spark, "stream_count_by_os")
    S.start_count_by_os(_stream(spark, tables, "access_log"), f"{run}/sink", f"{run}/checkpoint")
    return S.read_table_sink(spark, f"{run}/sink")


def stream_revenue_by_hour_job(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per hour of day, maintained over the purchase log stream."""
    run = scratch_dir(spark, "stream_revenue_by_hour")
    S.start_revenue_by_hour(_stream(spark, tables, "buy_log"), f"{run}/sink", f"{run}/checkpoint")
    return S.read_table_sink(spark, f"{run}/sink")


def stream_top_clicked_items_job(spark: SparkSession, tables: str) -> DataFrame:
    """The live April top ten of clicked items over the click log stream."""
    run = scratch_dir(spark, "stream_top_clicked_items")
    S.start_top_clicked_items(_stream(spark, tables, "click_log"), f"{run}/sink", f"{run}/checkpoint")
    return S.read_table_sink(spark, f"{run}/sink")


def stream_dedupe_clicks_job(spark: SparkSession, tables: str) -> DataFrame:
    """The click stream written once per distinct usable row."""
    run = scratch_dir(spark, "stream_dedupe_clicks")
    S.start_dedupe_clicks(_stream(spark, tables, "click_log"), f"{run}/sink", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/sink")


def stream_hourly_click_windows_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks and distinct sessions per one-hour event-time window."""
    run = scratch_dir(spark, "stream_hourly_click_windows")
    S.start_hourly_click_windows(_stream(spark, tables, "click_log"), f"{run}/sink", f"{run}/checkpoint")
    return S.read_hourly_click_windows(spark, f"{run}/sink")


def stream_clean_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """The keyed store of cleaned uploaded objects after the stream."""
    run = scratch_dir(spark, "stream_clean_documents")
    S.start_clean_documents(_stream(spark, tables, "inbox_objects"), f"{run}/store", f"{run}/checkpoint")
    return S.read_document_store(spark, f"{run}/store")


def stream_upload_word_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts over the current cleaned objects after the stream."""
    run = scratch_dir(spark, "stream_upload_word_counts")
    S.start_upload_word_counts(
        _stream(spark, tables, "inbox_objects"), f"{run}/store", f"{run}/counts", f"{run}/checkpoint"
    )
    return S.read_word_counts(spark, f"{run}/counts")


def stream_buy_click_attribution_job(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases matched to the same-session clicks of the item in the hour before."""
    run = scratch_dir(spark, "stream_buy_click_attribution")
    S.start_buy_click_attribution(
        _stream(spark, tables, "click_log"),
        _stream(spark, tables, "buy_log"),
        f"{run}/sink",
        f"{run}/checkpoint",
    )
    return S.read_buy_click_attribution(spark, f"{run}/sink")


def stream_session_windows_job(spark: SparkSession, tables: str) -> DataFrame:
    """Activity bursts of each session (30 idle minutes end a burst)."""
    run = scratch_dir(spark, "stream_session_windows")
    S.start_session_windows(_stream(spark, tables, "click_log"), f"{run}/sink", f"{run}/checkpoint")
    return S.read_session_windows(spark, f"{run}/sink")
