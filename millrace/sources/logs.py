"""Typed loading of the shop's click and purchase logs.

Raw logs keep their time as text.  Loading validates every row and splits the
log into a typed table of usable rows and a quarantine of unusable rows with
the reason, so that ``valid + bad == input`` always holds.  Validation is a
set of column expressions evaluated in one pass; nothing is collected.

The logs arrive either as Parquet tables with the raw columns or as
headerless comma-separated files (``read_clicks``/``read_buys``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.time import wall_clock

CLICK_RAW_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("ts", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category", T.StringType()),
    ]
)

BUY_RAW_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("ts", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("price", T.LongType()),
        T.StructField("quantity", T.LongType()),
    ]
)


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, mode: str, quoted: bool) -> DataFrame:
    options = {"mode": mode, "header": False}
    if quoted:
        options |= {"quote": '"', "escape": '"', "nullValue": r"\N", "multiLine": True}
    else:
        options["quote"] = ""
    if mode == "PERMISSIVE":
        schema = T.StructType([*schema.fields, T.StructField("malformed", T.StringType())])
        options["columnNameOfCorruptRecord"] = "malformed"
    return spark.read.schema(schema).options(**options).csv(path)


def read_clicks(spark: SparkSession, path: str, mode: str = "FAILFAST", quoted: bool = False) -> DataFrame:
    """Read a headerless click log written as ``session,ts,item,category`` lines.

    With the default ``FAILFAST`` a field that does not parse as the schema
    fails a job that reads it.  ``PERMISSIVE`` turns such fields into nulls and keeps the
    line as ``malformed``, so that ingest sets the row aside.  ``quoted`` reads
    values in double quotes, which may hold commas and line breaks, and nulls
    written as ``\\N``; a file is then read by one task.
    """
    return _read_csv(spark, path, CLICK_RAW_SCHEMA, mode, quoted)


def read_buys(spark: SparkSession, path: str, mode: str = "FAILFAST", quoted: bool = False) -> DataFrame:
    """Read a headerless purchase log written as ``session,ts,item,price,qty`` lines, as ``read_clicks`` does."""
    return _read_csv(spark, path, BUY_RAW_SCHEMA, mode, quoted)


#: Columns that the checks add to a log.
_CHECKED = ("_ts", "_reason")


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """The names of all failing checks, or null when every check passes."""
    return F.nullif(F.concat_ws(", ", *(F.when(~ok, F.lit(name)) for ok, name in checks)), F.lit(""))


def _parsed_checks(raw: DataFrame) -> list[tuple[Column, str]]:
    """Rows read from text also say whether their line could be parsed."""
    return [(F.col("malformed").isNull(), "malformed")] if "malformed" in raw.columns else []


def _usable(checked: DataFrame, strict: bool) -> DataFrame:
    """The rows that pass all checks; ``strict`` fails the job at the first other row."""
    if not strict:
        return checked.where(F.col("_reason").isNull())
    row = F.to_json(F.struct(*[c for c in checked.columns if not c.startswith("_")]))
    error = F.raise_error(F.concat(F.lit("unusable row ("), "_reason", F.lit("): "), row)).cast("boolean")
    return checked.where(F.when(F.col("_reason").isNull(), True).otherwise(error))


def checked_clicks(raw: DataFrame) -> DataFrame:
    """Click rows with their parsed time and the names of the checks that they fail.

    ``valid_clicks`` and ``bad_clicks`` take these rows like raw ones, so a
    stored copy serves both and the log is read and parsed once.
    """
    if "_reason" in raw.columns:
        return raw
    parsed = raw.withColumn("_ts", wall_clock("ts"))
    reason = _reason(
        [
            *_parsed_checks(raw),
            (F.col("ts").isNotNull() & F.col("_ts").isNotNull(), "bad_ts"),
            (F.col("item_id").isNotNull(), "null_item"),
        ]
    )
    return parsed.withColumn("_reason", reason)


def checked_buys(raw: DataFrame) -> DataFrame:
    """Purchase rows with their parsed time and the names of the checks that they fail, as ``checked_clicks``."""
    if "_reason" in raw.columns:
        return raw
    parsed = raw.withColumn("_ts", wall_clock("ts"))
    reason = _reason(
        [
            *_parsed_checks(raw),
            (F.col("ts").isNotNull() & F.col("_ts").isNotNull(), "bad_ts"),
            (F.col("item_id").isNotNull(), "null_item"),
            (F.col("price").isNotNull(), "null_price"),
            (F.col("quantity").isNotNull(), "null_quantity"),
            (F.coalesce(F.col("price") >= 0, F.lit(True)), "negative_price"),
            (F.coalesce(F.col("quantity") >= 0, F.lit(True)), "negative_quantity"),
        ]
    )
    return parsed.withColumn("_reason", reason)


def valid_clicks(raw: DataFrame, more: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Usable click rows, typed: ``session_id, ts TIMESTAMP_NTZ, item_id, category``.

    Repeated rows are kept.  ``ts`` is the wall-clock time as written.
    Columns of ``raw`` named in ``more`` follow unchanged.  With ``strict`` an
    unusable row fails the job instead of being left out.
    """
    return (
        _usable(checked_clicks(raw), strict)
        .select("session_id", F.col("_ts").alias("ts"), "item_id", "category", *more)
    )


def bad_clicks(raw: DataFrame) -> DataFrame:
    """Unusable click rows with their original fields and a ``reason``."""
    return (
        checked_clicks(raw)
        .where(F.col("_reason").isNotNull())
        .withColumnRenamed("_reason", "reason")
        .select(*[c for c in raw.columns if c not in _CHECKED], "reason")
    )


def valid_buys(raw: DataFrame, more: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Usable purchase rows, typed, with ``amount = price * quantity`` (64-bit)
    and the columns of ``raw`` named in ``more``; ``strict`` as for clicks."""
    return (
        _usable(checked_buys(raw), strict)
        .select(
            "session_id",
            F.col("_ts").alias("ts"),
            "item_id",
            "price",
            "quantity",
            (F.col("price").cast("long") * F.col("quantity").cast("long")).alias("amount"),
            *more,
        )
    )


def bad_buys(raw: DataFrame) -> DataFrame:
    """Unusable purchase rows with their original fields and a ``reason``."""
    return (
        checked_buys(raw)
        .where(F.col("_reason").isNotNull())
        .withColumnRenamed("_reason", "reason")
        .select(*[c for c in raw.columns if c not in _CHECKED], "reason")
    )


def ingest_log(
    valid: DataFrame,
    bad: DataFrame,
    table_path: str,
    quarantine_path: str,
) -> None:
    """Write the typed table and the quarantine, replacing earlier output.

    Both are Parquet.  The typed table is partitioned by ``year`` and ``month``
    of the event time, so that jobs over some months skip the others.  Rows are
    gathered by day first, so that no month lands in one task and none is
    scattered over one small file per task.
    """
    dated = valid.withColumns({"year": F.year("ts"), "month": F.month("ts")})
    dated = dated.repartition(F.to_date("ts"))
    dated.write.mode("overwrite").partitionBy("year", "month").parquet(table_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
