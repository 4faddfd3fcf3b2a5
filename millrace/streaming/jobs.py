"""Structured Streaming forms of the jobs.

Each ``start_*`` function starts a streaming query that reads a table as it
arrives (new Parquet files in a folder), keeps its state in the checkpoint
folder, and writes to a sink folder; a stopped query restarted from the same
checkpoint continues where it stopped and never counts a row twice.  Each
``read_*`` function reads the sink's current result as a batch DataFrame.

Two kinds of sinks are used:

* running aggregates use Spark's state store and rewrite their (small)
  complete result after every micro-batch;
* keyed stores (cleaned documents, word counts) commit the changed keys of
  every micro-batch; a repeated batch finds itself there and changes nothing;
* windows append one delta folder per micro-batch, named by the batch id and
  written with overwrite, so a replayed batch replaces its own output; readers
  add the deltas up.

No query has a lateness bound, because one row with a time in the far future
would make every later row late.  State that only grows is kept in tables
where it can be, and summed up on reading.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.text import kept_tokens
from millrace.functions.time import hour_label, time_form, wall_clock
from millrace.operators.relational import top_k
from millrace.plans.upload_jobs import DELETE_EVENT, body_text
from millrace.session import session_settings
from millrace.sources.keyed_store import KeyedStore
from millrace.sources.logs import valid_buys, valid_clicks
from millrace.sources.sinks import write_delimited


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` (optionally only the
    names matching ``name_glob``), with a fixed schema."""
    r = spark.readStream.schema(schema)
    if name_glob:
        r = r.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def event_instant(ts: Column | str) -> Column:
    """A ``TIMESTAMP`` for watermarks from a wall-clock ``TIMESTAMP_NTZ``.

    The wall-clock value is read as UTC, independent of the session zone, so
    that windows and lateness are measured on the time as written.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, c))


def wall_clock_of(instant: Column) -> Column:
    """The inverse of ``event_instant``: the wall-clock ``TIMESTAMP_NTZ``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


def _delta_writer(path: str, build):
    """foreachBatch function writing ``build(batch, batch_id)`` to
    ``path/batch=<id>``; a replayed batch overwrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = build(batch, batch_id)
        out.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    return write


def _read_deltas(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", batch long")


# ------------------------------------------------------------ running counts


def start_count_by_os(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Requests per reported system name, kept current as the log arrives.

    After each micro-batch the complete count table is rewritten as Parquet
    (``sink/table``) and as a headerless Ctrl-A separated report
    (``sink/report``).
    """
    counts = stream.groupBy("os").agg(F.count(F.lit(1)).alias("cnt"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, "table"))
        write_delimited(batch, os.path.join(sink, "report"), ["os", "cnt"])

    q = _writer(counts, checkpoint, available_now).outputMode("complete").foreachBatch(publish).start()
    return _run(q, wait)


def start_revenue_by_hour(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Revenue per hour of day over the usable purchase rows, kept current."""
    buys = valid_buys(stream)
    per_hour = buys.groupBy(hour_label("ts").alias("hour")).agg(F.sum("amount").alias("revenue"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, "table"))

    q = _writer(per_hour, checkpoint, available_now).outputMode("complete").foreachBatch(publish).start()
    return _run(q, wait)


def start_top_clicked_items(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    month: int = 4,
    k: int = 10,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Running clicks per item in ``month``; after each micro-batch the
    current top ``k`` is written to ``sink/table``."""
    clicks = valid_clicks(stream).where(F.month("ts") == month)
    counts = clicks.groupBy("item_id").agg(F.count(F.lit(1)).alias("clicks"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        top = top_k(batch, k, F.desc("clicks"), F.asc("item_id"))
        top.write.mode("overwrite").parquet(os.path.join(sink, "table"))

    q = _writer(counts, checkpoint, available_now).outputMode("complete").foreachBatch(publish).start()
    return _run(q, wait)


def read_table_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The table a running-aggregate query last published."""
    return spark.read.parquet(os.path.join(sink, "table"))


# ------------------------------------------------------------ dedupe


def start_dedupe_clicks(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Append each usable click row to a Parquet table the first time its
    (session, time text, item, category) is seen.

    The seen keys live in the state store with no expiry, so a repeat is
    dropped however late it arrives; the file sink commits each batch once.
    """
    keyed = stream.withColumn("_ts", wall_clock("ts")).where(
        F.col("item_id").isNotNull() & F.col("_ts").isNotNull()
    )
    unique = keyed.dropDuplicates(["session_id", "ts", "item_id", "category"])
    out = unique.select("session_id", F.col("_ts").alias("ts"), "item_id", "category")
    q = _writer(out, checkpoint, available_now).outputMode("append").format("parquet").option(
        "path", sink
    ).start()
    return _run(q, wait)


# ------------------------------------------------------------ event-time windows


def start_hourly_click_windows(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Clicks per (one-hour event-time window, session) of every micro-batch.

    Counts of different batches add up, so no state is kept and a row counts
    however late it is.
    """
    clicks = valid_clicks(stream).select("session_id", event_instant("ts").alias("event"))

    def build(batch: DataFrame, _batch_id: int) -> DataFrame:
        counts = batch.groupBy(F.window("event", "1 hour").alias("w"), "session_id").count()
        return counts.select(F.col("w.start").alias("w_start"), "session_id", F.col("count").alias("clicks"))

    q = _writer(clicks, checkpoint, available_now).foreachBatch(_delta_writer(sink, build)).start()
    return _run(q, wait)


def read_hourly_click_windows(spark: SparkSession, sink: str) -> DataFrame:
    """Clicks and distinct sessions per hour window over all batches so far."""
    deltas = _read_deltas(spark, sink, "w_start timestamp, session_id long, clicks long")
    per_session = deltas.groupBy("w_start", "session_id").agg(F.sum("clicks").alias("clicks"))
    per_window = per_session.groupBy("w_start").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("sessions")
    )
    start = wall_clock_of(F.col("w_start"))
    return per_window.select(
        start.alias("window_start"),
        F.timestamp_add("HOUR", F.lit(1), start).alias("window_end"),
        "clicks",
        "sessions",
    )


# ------------------------------------------------------------ uploaded objects


def document_store(spark: SparkSession, folder: str) -> KeyedStore:
    """The last event of each uploaded object, with its cleaned text."""
    return KeyedStore(spark, folder, "object_key string, event_id long, deleted boolean, text string", "object_key", "event_id")


def _last_versions(batch: DataFrame) -> DataFrame:
    """The latest event of each key with its cleaned body; null if that is not valid UTF-8."""
    last = batch.groupBy("object_key").agg(
        F.max_by(F.struct("event_id", "event_name", "body"), F.col("event_id")).alias("e")
    )
    raw = body_text(F.coalesce(F.col("e.body"), F.lit(b"")))
    return last.select(
        "object_key",
        F.col("e.event_id").alias("event_id"),
        (F.col("e.event_name") == DELETE_EVENT).alias("deleted"),
        F.when(raw.isNotNull(), F.array_join(kept_tokens(raw, "unicode"), " ")).alias("text"),
    )


def start_clean_documents(
    stream: DataFrame, store: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Keep a keyed store of cleaned texts as notifications arrive.

    Every micro-batch commits, per key it touches, its latest event with the
    cleaned body (null when the body is not valid UTF-8) or a deletion
    marker.  The store's current state is the newest version of each key.
    """
    documents = document_store(stream.sparkSession, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        documents.commit(_last_versions(batch), checkpoint, batch_id)

    return _run(_writer(stream, checkpoint, available_now).foreachBatch(handle).start(), wait)


def _live(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("deleted")).select("object_key", "text")


def read_document_store(spark: SparkSession, store: str) -> DataFrame:
    """Current cleaned text of every live key (newest event wins)."""
    return _live(document_store(spark, store).read())


def unreadable_documents(spark: SparkSession, store: str) -> DataFrame:
    """Live keys whose current body is not valid UTF-8."""
    return read_document_store(spark, store).where(F.col("text").isNull()).select("object_key")


def word_count_store(spark: SparkSession, folder: str) -> KeyedStore:
    """The current count of each word; versions are the store's own commits."""
    return KeyedStore(spark, folder, "word string, commit long, cnt long", "word", "commit")


def start_upload_word_counts(
    stream: DataFrame,
    store: str,
    counts: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Running word counts over the current cleaned objects.

    Each micro-batch takes the words of each touched key's stored text off the
    counts, adds those of its new text, and then stores the text.  A repeated
    batch finds what it had committed and counts nothing twice.
    """
    spark = stream.sparkSession
    documents, words = document_store(spark, store), word_count_store(spark, counts)

    def changes(texts: DataFrame, sign: int) -> DataFrame:
        found = _live(texts).select(F.explode(F.split("text", " ")).alias("word")).where(F.col("word") != "")
        return found.groupBy("word").agg((F.count(F.lit(1)) * sign).alias("cnt"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if documents.has(checkpoint, batch_id):
            return
        new = _last_versions(batch).persist()
        stored = documents.read(new.select("object_key"))
        known = stored.select(F.col("object_key").alias("known"), F.col("event_id").alias("last"))
        late = F.col("object_key").eqNullSafe(F.col("known")) & (F.col("last") >= F.col("event_id"))
        fresh = new.join(known, late, "left_anti")
        replaced = stored.join(fresh.select(F.col("object_key").alias("k")), F.col("object_key").eqNullSafe(F.col("k")), "left_semi")
        change = changes(fresh, 1).unionByName(changes(replaced, -1)).persist()
        total = change.unionByName(words.read(change.select("word")).select("word", "cnt")).groupBy("word").agg(F.sum("cnt").alias("cnt"))
        words.commit(total.withColumn("commit", F.lit(words.manifest()["number"])), checkpoint, batch_id)
        documents.commit(fresh, checkpoint, batch_id)
        change.unpersist()
        new.unpersist()

    return _run(_writer(stream, checkpoint, available_now).foreachBatch(handle).start(), wait)


def read_word_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Current word counts, words at 0 left out."""
    return word_count_store(spark, counts).read().where(F.col("cnt") > 0).select("word", "cnt")


# ------------------------------------------------------------ stream-stream join

# Keeps the state of a join in RocksDB, on the executors' disks, with one store per partition.
_STATE = "spark.sql.streaming.stateStore"
_JOIN_STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows of the state would take another look-up for every write.
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def start_buy_click_attribution(
    clicks_stream: DataFrame,
    buys_stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Join each purchase with the same-session clicks of its item in the
    hour before it, as both logs arrive; matched pairs are appended to a
    Parquet table.

    An inner join needs no watermark: both logs stay in its state, so a row
    finds its partners however late it is.  That state grows with the logs, so
    it is kept on disk; a checkpoint begun with another store goes on with it.
    """
    clicks = valid_clicks(clicks_stream.withColumn("click_form", time_form("ts")), ["click_form"])
    c = clicks.select(
        F.col("session_id").alias("c_session"),
        F.col("item_id").alias("c_item"),
        F.col("ts").alias("click_ts"),
        "click_form",
        F.col("category").alias("c_category"),
    )
    buys = valid_buys(buys_stream.withColumn("buy_form", time_form("ts")), ["buy_form"])
    b = buys.withColumnRenamed("ts", "buy_ts").select(*_PURCHASE)
    cond = (
        (F.col("c_session") == F.col("session_id"))
        & (F.col("c_item") == F.col("item_id"))
        & (F.col("click_ts") >= F.col("buy_ts") - F.expr("INTERVAL 1 HOUR"))
        & (F.col("click_ts") <= F.col("buy_ts"))
    )
    pairs = b.join(c, cond, "inner").select(*_PURCHASE, "click_ts", "click_form", "c_category")
    writer = _writer(pairs, checkpoint, available_now).outputMode("append").format("parquet").option("path", sink)
    # A query copies the session's settings when it starts.
    with session_settings(pairs.sparkSession, _JOIN_STATE_ON_DISK):
        q = writer.start()
    return _run(q, wait)


# Purchase rows are told apart by all their columns, the time as written.
_PURCHASE = ["session_id", "item_id", "buy_ts", "buy_form", "price", "quantity"]


def read_buy_click_attribution(spark: SparkSession, sink: str) -> DataFrame:
    """Per distinct purchase with a matching click: how many distinct click
    rows fell in the hour before it, and the earliest of them."""
    matched = spark.read.parquet(sink).distinct().groupBy(*_PURCHASE)
    return matched.agg(
        F.count(F.lit(1)).alias("clicks_before"), F.min("click_ts").alias("first_click")
    ).drop("buy_form", "price", "quantity")


# ------------------------------------------------------------ session windows

# A new burst starts when the gap to the previous click exceeds this.
BURST_GAP_MICROS = 30 * 60 * 1_000_000

_BURST_OUT = "session_id bigint, first bigint, last bigint, clicks bigint, items array<bigint>"


def _bursts(clicks: DataFrame) -> DataFrame:
    """The bursts of a batch of clicks, ended at full hours so that a busy session is spread over many tasks."""
    # A window excludes its end, and a click at exactly the gap still belongs to the burst.
    window = F.session_window("event", "30 minutes 1 microsecond")
    return clicks.groupBy("session_id", F.date_trunc("hour", "event").alias("hour"), window).agg(
        F.unix_micros(F.min("event")).alias("first"),
        F.unix_micros(F.max("event")).alias("last"),
        F.count(F.lit(1)).alias("clicks"),
        F.collect_set("item_id").alias("items"),
    ).drop("hour", "session_window")


def start_session_windows(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Bursts of each session's clicks as the log streams in.

    The state store keeps the distinct click rows, with no expiry, so that
    repeats count once.  Every micro-batch appends the bursts that its new
    clicks form.  The reader joins bursts of all batches that overlap or follow
    each other within the gap, so late clicks land in the right burst.
    """
    keyed = stream.withColumn("_ts", wall_clock("ts")).where(
        F.col("session_id").isNotNull() & F.col("item_id").isNotNull() & F.col("_ts").isNotNull()
    )
    unique = keyed.dropDuplicates(["session_id", "ts", "item_id", "category"])
    clicks = unique.select("session_id", "item_id", event_instant("_ts").alias("event"))

    def build(batch: DataFrame, _batch_id: int) -> DataFrame:
        return _bursts(batch)

    q = _writer(clicks, checkpoint, available_now).outputMode("append").foreachBatch(_delta_writer(sink, build)).start()
    return _run(q, wait)


def read_session_windows(spark: SparkSession, sink: str) -> DataFrame:
    """Final bursts: those of all batches and hours, joined where no gap parts them."""
    parts = _read_deltas(spark, sink, _BURST_OUT)
    session = Window.partitionBy("session_id").orderBy("first", "last")
    before = F.max("last").over(session.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("new", F.coalesce((F.col("first") - before > BURST_GAP_MICROS).cast("int"), F.lit(1)))
    parts = parts.withColumn("burst", F.sum("new").over(session.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        parts.groupBy("session_id", "burst")
        .agg(
            wall_clock_of(F.timestamp_micros(F.min("first"))).alias("burst_start"),
            wall_clock_of(F.timestamp_micros(F.max("last"))).alias("burst_end"),
            F.sum("clicks").alias("clicks"),
            F.size(F.array_distinct(F.flatten(F.collect_list("items")))).cast("long").alias("items"),
        )
        .drop("burst")
    )
