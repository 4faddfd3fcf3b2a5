"""Jobs over the shop's click and purchase logs.

Every job starts from the usable rows of the raw logs (``valid_clicks`` /
``valid_buys``), so a malformed time or missing item never reaches a report.
Per-item and per-session figures are computed as one aggregation over a
tagged union of both logs rather than a join of the raw logs, which would
multiply rows; the skewed item (about a tenth of all clicks) is handled by
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.format import float32_text
from millrace.functions.time import (
    has_fraction,
    has_offset,
    hour_label,
    iso_weekday,
    month_label,
    seconds_between,
    wall_clock,
)
from millrace.operators.numbering import number_in_groups
from millrace.operators.relational import (
    ranked_top_k,
    share_of_total,
    tagged_union,
    top_k,
)
from millrace.operators.ranking import rank_by_histogram
from millrace.sources.logs import (
    BUY_RAW_SCHEMA,
    CLICK_RAW_SCHEMA,
    bad_buys,
    bad_clicks,
    valid_buys,
    valid_clicks,
)
from millrace.sources.tables import read_table

# DuckDB statements of the usable rows of each log, shared by the SQL below.
VALID_CLICKS_SQL = r"""
SELECT session_id, item_id, category, ts AS ts_text,
       CAST(regexp_extract(ts, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})$', 1)
            AS TIMESTAMP) AS ts
FROM click_log
WHERE item_id IS NOT NULL
  AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
  AND substr(ts, 12, 2) <= '23' AND substr(ts, 15, 2) <= '59' AND substr(ts, 18, 2) <= '59'
  AND try_cast(substr(ts, 1, 10) AS DATE) IS NOT NULL
"""

VALID_BUYS_SQL = r"""
SELECT session_id, item_id, price, quantity, ts AS ts_text,
       CAST(regexp_extract(ts, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})$', 1)
            AS TIMESTAMP) AS ts,
       price::BIGINT * quantity::BIGINT AS amount
FROM buy_log
WHERE item_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  AND price >= 0 AND quantity >= 0
  AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
  AND substr(ts, 12, 2) <= '23' AND substr(ts, 15, 2) <= '59' AND substr(ts, 18, 2) <= '59'
  AND try_cast(substr(ts, 1, 10) AS DATE) IS NOT NULL
"""


def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{k} AS ({v})" for k, v in ctes.items()) + "\n"


def clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Usable click rows of the ``click_log`` table."""
    return valid_clicks(read_table(spark, tables, "click_log", CLICK_RAW_SCHEMA))


def buys(spark: SparkSession, tables: str) -> DataFrame:
    """Usable purchase rows of the ``buy_log`` table, with ``amount``."""
    return valid_buys(read_table(spark, tables, "buy_log", BUY_RAW_SCHEMA))


# ---------------------------------------------------------------- ingest

INGEST_CLICK_LOG_SQL = _with(c=VALID_CLICKS_SQL) + "SELECT session_id, ts, item_id, category FROM c"


def ingest_click_log_job(spark: SparkSession, tables: str) -> DataFrame:
    """Typed click table: usable rows, time parsed as written."""
    return clicks(spark, tables)


CLICK_LOG_QUARANTINE_SQL = r"""
WITH c AS (SELECT *, item_id IS NULL AS no_item,
    NOT coalesce(regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
      AND substr(ts, 12, 2) <= '23' AND substr(ts, 15, 2) <= '59' AND substr(ts, 18, 2) <= '59'
      AND try_cast(substr(ts, 1, 10) AS DATE) IS NOT NULL, false) AS bad_time FROM click_log)
SELECT session_id, ts, item_id, category,
       CASE WHEN bad_time AND no_item THEN 'bad_ts, null_item' WHEN bad_time THEN 'bad_ts' ELSE 'null_item' END AS reason
FROM c WHERE bad_time OR no_item
"""


def ingest_click_log_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    """Click rows set aside by ingest, with their original fields and reason."""
    return bad_clicks(read_table(spark, tables, "click_log", CLICK_RAW_SCHEMA))


INGEST_BUY_LOG_SQL = (
    _with(b=VALID_BUYS_SQL) + "SELECT session_id, ts, item_id, price, quantity, amount FROM b"
)


def ingest_buy_log_job(spark: SparkSession, tables: str) -> DataFrame:
    """Typed purchase table with ``amount = price * quantity``."""
    return buys(spark, tables)


def ingest_buy_log_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase rows set aside by ingest, with their original fields and reason."""
    return bad_buys(read_table(spark, tables, "buy_log", BUY_RAW_SCHEMA))


# ---------------------------------------------------------------- revenue

REVENUE_BY_HOUR_SQL = _with(b=VALID_BUYS_SQL) + """
SELECT strftime(ts, '%H') AS hour, sum(amount)::BIGINT AS revenue
FROM b GROUP BY 1 ORDER BY revenue DESC, hour
"""


def revenue_by_hour(buy_rows: DataFrame) -> DataFrame:
    """Revenue per hour of day over all dates, by revenue descending then hour."""
    per_hour = buy_rows.groupBy(hour_label("ts").alias("hour")).agg(
        F.sum("amount").alias("revenue")
    )
    return per_hour.orderBy(F.desc("revenue"), F.asc("hour"))


def revenue_by_hour_job(spark: SparkSession, tables: str) -> DataFrame:
    """Total purchase revenue per hour of day, ordered by revenue."""
    return revenue_by_hour(buys(spark, tables))


HOURLY_REVENUE_PER_DAY_SQL = _with(b=VALID_BUYS_SQL) + """
SELECT CAST(ts AS DATE) AS day, hour(ts)::INT AS hour, count(*)::BIGINT AS buys,
       sum(amount)::BIGINT AS revenue
FROM b GROUP BY 1, 2
"""


def hourly_revenue_per_day_job(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase rows and revenue per calendar day and hour of day."""
    b = buys(spark, tables)
    return b.groupBy(F.to_date("ts").alias("day"), F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("buys"), F.sum("amount").alias("revenue")
    )


ESTIMATED_DAILY_REVENUE_SQL = _with(b=VALID_BUYS_SQL) + """
, u AS (SELECT item_id, list_sort(list(price))[(count(*) + 1) // 2] AS usual
        FROM b WHERE price > 0 AND quantity > 0 GROUP BY item_id),
j AS (SELECT CAST(ts AS DATE) AS day, price > 0 AND quantity > 0 AS priced, usual, amount
      FROM b LEFT JOIN u USING (item_id))
SELECT day, count(*)::BIGINT AS purchases, count(*) FILTER (priced)::BIGINT AS priced,
       count(*) FILTER (NOT priced AND usual IS NOT NULL)::BIGINT AS estimated,
       count(*) FILTER (NOT priced AND usual IS NULL)::BIGINT AS unknown,
       coalesce(sum(amount) FILTER (priced), 0)::BIGINT AS recorded_revenue,
       (coalesce(sum(amount) FILTER (priced), 0) + coalesce(sum(usual) FILTER (NOT priced), 0))::BIGINT
           AS estimated_revenue
FROM j GROUP BY day
"""


def usual_prices(buy_rows: DataFrame) -> DataFrame:
    """The lower median price (``usual``) of each item, over purchases with a price and a quantity.

    Purchases are counted per price first, so only an item's distinct prices are put in order.
    """
    prices = buy_rows.where((F.col("price") > 0) & (F.col("quantity") > 0)).groupBy("item_id", "price").agg(
        F.count(F.lit(1)).alias("n")
    )
    item = Window.partitionBy("item_id")
    up_to = F.sum("n").over(item.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = prices.withColumns({"up_to": up_to, "all": F.sum("n").over(item)}).where(F.col("up_to") * 2 >= F.col("all"))
    return middle.groupBy("item_id").agg(F.min("price").alias("usual"))


def estimated_daily_revenue(buy_rows: DataFrame) -> DataFrame:
    """Revenue per day, with purchases that were logged without price or quantity valued as one unit at the usual price.

    Purchases are summed per day and item before they meet the prices.  Those of
    items that never had a price are counted as ``unknown`` and add nothing.
    """
    priced = (F.col("price") > 0) & (F.col("quantity") > 0)
    daily = buy_rows.groupBy(F.to_date("ts").alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(priced).alias("priced"),
        F.sum(F.when(priced, F.col("amount")).otherwise(0)).alias("recorded"),
    )
    valued = daily.join(usual_prices(buy_rows), "item_id", "left").withColumn("open", F.col("rows") - F.col("priced"))
    guessed = F.coalesce(F.col("open") * F.col("usual"), F.lit(0))
    return valued.groupBy("day").agg(
        F.sum("rows").alias("purchases"),
        F.sum("priced").alias("priced"),
        F.sum(F.when(F.col("usual").isNotNull(), F.col("open")).otherwise(0)).alias("estimated"),
        F.sum(F.when(F.col("usual").isNull(), F.col("open")).otherwise(0)).alias("unknown"),
        F.sum("recorded").alias("recorded_revenue"),
        F.sum(F.col("recorded") + guessed).alias("estimated_revenue"),
    )


def estimated_daily_revenue_job(spark: SparkSession, tables: str) -> DataFrame:
    """Daily revenue as recorded, and with an estimate for purchases without a price."""
    return estimated_daily_revenue(buys(spark, tables))


ROLLING_REVENUE_7D_SQL = _with(b=VALID_BUYS_SQL) + """
, d AS (SELECT CAST(ts AS DATE) AS day, sum(amount)::BIGINT AS revenue FROM b GROUP BY 1),
r AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM r),
j AS (SELECT cal.day, coalesce(d.revenue, 0)::BIGINT AS revenue FROM cal LEFT JOIN d USING (day))
SELECT day, revenue,
       sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS revenue_7d,
       (revenue - lag(revenue) OVER (ORDER BY day))::BIGINT AS change
FROM j
"""


def rolling_revenue_7d_job(spark: SparkSession, tables: str) -> DataFrame:
    """Daily revenue over every calendar day of the log's range, with the
    trailing seven-day total and the change from the previous day.

    The per-day table has one row per calendar day, so the ordered window
    over it stays small whatever the size of the log.
    """
    b = buys(spark, tables)
    daily = b.groupBy(F.to_date("ts").alias("day")).agg(F.sum("amount").alias("revenue"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    full = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue")
    )
    days = F.unix_date("day")
    w7 = Window.orderBy(days).rangeBetween(-6, 0)
    w = Window.orderBy("day")
    return full.select(
        "day",
        "revenue",
        F.sum("revenue").over(w7).cast("long").alias("revenue_7d"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast("long").alias("change"),
    )


TOP_REVENUE_ITEMS_SQL = _with(b=VALID_BUYS_SQL) + """
, i AS (SELECT item_id, sum(amount)::BIGINT AS revenue, sum(quantity)::BIGINT AS units,
               count(*)::BIGINT AS buys FROM b GROUP BY item_id)
SELECT row_number() OVER (ORDER BY revenue DESC, item_id)::INT AS rank, item_id, revenue, units, buys
FROM i ORDER BY revenue DESC, item_id LIMIT 100
"""


def top_revenue_items_job(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` items with the most revenue, with units and purchase rows."""
    b = buys(spark, tables)
    per_item = b.groupBy("item_id").agg(
        F.sum("amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("buys"),
    )
    ranked = ranked_top_k(per_item, k, [F.desc("revenue"), F.asc("item_id")])
    return ranked.select("rank", "item_id", "revenue", "units", "buys")


BASKET_SIZE_DISTRIBUTION_SQL = _with(b=VALID_BUYS_SQL) + """
, s AS (SELECT session_id, count(DISTINCT item_id)::BIGINT AS basket FROM b GROUP BY session_id)
SELECT basket, count(*)::BIGINT AS sessions, count(*)::DOUBLE / (SELECT count(*) FROM s) AS share
FROM s GROUP BY basket
"""


def basket_size_distribution_job(spark: SparkSession, tables: str) -> DataFrame:
    """How many buying sessions bought each number of distinct items."""
    b = buys(spark, tables).select("session_id", "item_id").distinct()
    per_session = b.groupBy("session_id").agg(F.count(F.lit(1)).alias("basket"))
    dist = per_session.groupBy("basket").agg(F.count(F.lit(1)).alias("sessions"))
    return share_of_total(dist, "sessions")


ITEM_PRICE_HISTORY_SQL = _with(b=VALID_BUYS_SQL) + """
, p AS (SELECT item_id, price, min(ts) AS first_seen, max(ts) AS last_seen, count(*)::BIGINT AS rows
        FROM b WHERE price > 0 GROUP BY item_id, price),
k AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM p)
SELECT item_id, price, first_seen, last_seen, rows,
       row_number() OVER (PARTITION BY item_id ORDER BY last_seen DESC, price DESC)::INT AS price_rank
FROM k WHERE n >= 2
"""


def item_price_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Items whose unit price changed: each distinct price with when it was
    first and last seen, ranked from the most recent price."""
    b = buys(spark, tables).where(F.col("price") > 0)
    per_price = b.groupBy("item_id", "price").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    by_item = Window.partitionBy("item_id")
    ordered = by_item.orderBy(F.desc("last_seen"), F.desc("price"))
    return (
        per_price.withColumn("_n", F.count(F.lit(1)).over(by_item))
        .where(F.col("_n") >= 2)
        .select(
            "item_id",
            "price",
            "first_seen",
            "last_seen",
            "rows",
            F.row_number().over(ordered).cast("int").alias("price_rank"),
        )
    )


# ---------------------------------------------------------------- clicks

TOP_CLICKED_ITEMS_SQL = _with(c=VALID_CLICKS_SQL) + """
SELECT item_id, count(*)::BIGINT AS clicks FROM c WHERE month(ts) = 4
GROUP BY item_id ORDER BY clicks DESC, item_id LIMIT 10
"""


def top_clicked_items(click_rows: DataFrame, month: int = 4, k: int = 10) -> DataFrame:
    """The ``k`` items with most clicks in ``month`` of any year.

    Of a typed table partitioned by month only the partitions of that month are read.
    """
    month_of_click = F.col("month") if "month" in click_rows.columns else F.month("ts")
    counts = (
        click_rows.where(month_of_click == month)
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    return top_k(counts, k, F.desc("clicks"), F.asc("item_id"))


def top_clicked_items_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten items with the most clicks in April of any year."""
    return top_clicked_items(clicks(spark, tables))


DAILY_CLICK_COUNTS_SQL = _with(c=VALID_CLICKS_SQL) + """
SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS clicks,
       count(DISTINCT session_id)::BIGINT AS sessions, count(DISTINCT item_id)::BIGINT AS items
FROM c GROUP BY 1
"""


def daily_click_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Click rows, distinct sessions and distinct items per calendar day."""
    c = clicks(spark, tables)
    return c.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("item_id").alias("items"),
    )


def approx_daily_sessions_job(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sessions and items per day, from HyperLogLog++
    sketches merged across tasks (fixed memory per day and task)."""
    c = clicks(spark, tables)
    return c.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("session_id", rsd).alias("sessions"),
        F.approx_count_distinct("item_id", rsd).alias("items"),
    )


HOUR_OF_WEEK_CLICKS_SQL = _with(c=VALID_CLICKS_SQL) + """
SELECT isodow(ts)::INT AS weekday, hour(ts)::INT AS hour, count(*)::BIGINT AS clicks,
       count(DISTINCT session_id)::BIGINT AS sessions
FROM c GROUP BY 1, 2
"""


def hour_of_week_clicks_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks and distinct sessions per ISO weekday and hour of day."""
    c = clicks(spark, tables)
    return c.groupBy(
        iso_weekday("ts").alias("weekday"), F.hour("ts").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("session_id").alias("sessions"))


CLICKS_BY_CATEGORY_SQL = _with(c=VALID_CLICKS_SQL) + """
, g AS (SELECT category, count(*)::BIGINT AS clicks, count(DISTINCT item_id)::BIGINT AS items
        FROM c GROUP BY category)
SELECT category,
       CASE WHEN category = '0' THEN 'unknown' WHEN category = 'S' THEN 'offer'
            WHEN category IN ('1','2','3','4','5','6','7','8','9','10','11','12') THEN 'numbered'
            WHEN regexp_full_match(category, '[0-9]+') THEN 'brand' ELSE 'other' END AS kind,
       clicks, items, clicks::DOUBLE / (SELECT sum(clicks) FROM g) AS share
FROM g
"""


def category_kind(category: Column) -> Column:
    """Kind of a logged click category: unknown, offer, numbered, brand or other."""
    numbered = [str(i) for i in range(1, 13)]
    return (
        F.when(category == "0", "unknown")
        .when(category == "S", "offer")
        .when(category.isin(numbered), "numbered")
        .when(category.rlike("^[0-9]+$"), "brand")
        .otherwise("other")
    )


def clicks_by_category_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks, distinct items and share of all clicks per logged category."""
    c = clicks(spark, tables)
    per_cat = c.groupBy("category").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("item_id").alias("items")
    )
    out = share_of_total(per_cat, "clicks")
    return out.select("category", category_kind(F.col("category")).alias("kind"), "clicks", "items", "share")


MONTHLY_ITEM_CLICKS_SQL = _with(c=VALID_CLICKS_SQL) + """
, m AS (SELECT strftime(ts, '%Y-%m') AS month, item_id, count(*)::BIGINT AS clicks FROM c GROUP BY 1, 2)
SELECT month, item_id, clicks, rank() OVER (PARTITION BY month ORDER BY clicks DESC)::INT AS rank FROM m
"""


def monthly_item_clicks_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per item per month with the item's rank in the month (ties share)."""
    c = clicks(spark, tables)
    per_month = c.groupBy(month_label("ts").alias("month"), "item_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    return rank_by_histogram(per_month, ["month"], "clicks").select(
        "month", "item_id", "clicks", "rank"
    )


# ---------------------------------------------------------------- items

ITEM_ACTIVITY_SQL = _with(c=VALID_CLICKS_SQL, b=VALID_BUYS_SQL) + """
, ci AS (SELECT item_id, count(*)::BIGINT AS clicks FROM c GROUP BY item_id),
bi AS (SELECT item_id, count(*)::BIGINT AS buys, sum(quantity)::BIGINT AS units,
              sum(amount)::BIGINT AS revenue FROM b GROUP BY item_id)
SELECT item_id, coalesce(clicks, 0)::BIGINT AS clicks, coalesce(buys, 0)::BIGINT AS buys,
       coalesce(units, 0)::BIGINT AS units, coalesce(revenue, 0)::BIGINT AS revenue,
       CASE WHEN coalesce(clicks, 0) = 0 THEN 'Infinity'::DOUBLE
            ELSE coalesce(buys, 0)::DOUBLE / clicks END AS success_rate
FROM ci FULL OUTER JOIN bi USING (item_id)
"""


def success_ratio(buys_col: Column, clicks_col: Column) -> Column:
    """buys / clicks as a double; zero clicks gives +Infinity."""
    return F.when(clicks_col == 0, F.lit(float("inf"))).otherwise(
        buys_col.cast("double") / clicks_col.cast("double")
    )


def item_activity(click_rows: DataFrame, buy_rows: DataFrame) -> DataFrame:
    """Per item in either log: clicks, buys, units, revenue and success rate.

    Both logs are tagged and unioned, then aggregated once: one shuffle, no
    join of raw rows.
    """
    c = click_rows.select(
        "item_id", F.lit(None).cast("long").alias("quantity"), F.lit(None).cast("long").alias("amount")
    )
    b = buy_rows.select("item_id", "quantity", "amount")
    u = tagged_union({"c": c, "b": b}, ["item_id", "quantity", "amount"], "tag")
    agg = u.groupBy("item_id").agg(
        F.count_if(F.col("tag") == "c").alias("clicks"),
        F.count_if(F.col("tag") == "b").alias("buys"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("revenue"),
    )
    return agg.withColumn("success_rate", success_ratio(F.col("buys"), F.col("clicks")))


def item_activity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks, purchases, units, revenue and buy-to-click rate of every item."""
    return item_activity(clicks(spark, tables), buys(spark, tables))


TOP_SUCCESS_RATE_SQL = (
    "SELECT item_id, buys, clicks, success_rate FROM ("
    + ITEM_ACTIVITY_SQL
    + ") a ORDER BY success_rate DESC, item_id LIMIT 10"
)


def top_success_rate(click_rows: DataFrame, buy_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest purchase-to-click ratio (ties: smaller id)."""
    act = item_activity(click_rows, buy_rows).select("item_id", "buys", "clicks", "success_rate")
    return top_k(act, k, F.desc("success_rate"), F.asc("item_id"))


def top_success_rate_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten items with the highest ratio of purchase rows to click rows."""
    return top_success_rate(clicks(spark, tables), buys(spark, tables))


def success_rate_lines(top: DataFrame) -> DataFrame:
    """Report lines ``item_id<TAB>rate`` (rate as a 32-bit float), numbered in order."""
    w = Window.orderBy(F.desc("success_rate"), F.asc("item_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("line_no"),
        F.concat_ws("\t", F.col("item_id").cast("string"), float32_text("success_rate")).alias("line"),
    )


def success_rate_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """The lines of the success-rate report file."""
    return success_rate_lines(top_success_rate_job(spark, tables))


# ---------------------------------------------------------------- sessions

SESSION_SUMMARY_SQL = _with(c=VALID_CLICKS_SQL, b=VALID_BUYS_SQL) + """
, cs AS (SELECT session_id, count(*)::BIGINT AS clicks, count(DISTINCT item_id)::BIGINT AS items,
                min(ts) AS first_ts, max(ts) AS last_ts FROM c GROUP BY session_id),
bs AS (SELECT session_id, count(*)::BIGINT AS buy_rows, sum(amount)::BIGINT AS revenue
       FROM b GROUP BY session_id)
SELECT session_id, clicks, items, first_ts, last_ts,
       epoch_us(last_ts - first_ts)::DOUBLE / 1e6 AS duration_s,
       coalesce(buy_rows, 0)::BIGINT AS buy_rows, coalesce(revenue, 0)::BIGINT AS revenue,
       coalesce(buy_rows, 0) > 0 AS bought
FROM cs LEFT JOIN bs USING (session_id)
"""


def session_summary(click_rows: DataFrame, buy_rows: DataFrame) -> DataFrame:
    """One row per session with a usable click: size, span, items, purchases.

    Clicks and purchases are tagged, unioned and aggregated by session in a
    single shuffle; sessions that only bought are dropped afterwards.
    """
    c = click_rows.select(
        "session_id", "item_id", "ts", F.lit(None).cast("long").alias("amount"), F.lit("c").alias("tag")
    )
    b = buy_rows.select(
        "session_id",
        F.lit(None).cast("long").alias("item_id"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        "amount",
        F.lit("b").alias("tag"),
    )
    agg = c.unionByName(b).groupBy("session_id").agg(
        F.count_if(F.col("tag") == "c").alias("clicks"),
        F.count_distinct("item_id").alias("items"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("tag") == "b").alias("buy_rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("revenue"),
    )
    return agg.where(F.col("clicks") > 0).select(
        "session_id",
        "clicks",
        "items",
        "first_ts",
        "last_ts",
        seconds_between("first_ts", "last_ts").alias("duration_s"),
        "buy_rows",
        "revenue",
        (F.col("buy_rows") > 0).alias("bought"),
    )


def session_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row per browsing session: clicks, items, span and purchases."""
    return session_summary(clicks(spark, tables), buys(spark, tables))


SESSION_CONVERSION_BY_DAY_SQL = _with(s=SESSION_SUMMARY_SQL) + """
SELECT CAST(first_ts AS DATE) AS day, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE bought)::BIGINT AS buying_sessions,
       (count(*) FILTER (WHERE bought))::DOUBLE / count(*) AS conversion
FROM s GROUP BY 1
"""


def session_conversion_by_day_job(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each day's sessions (by first click) that bought something."""
    s = session_summary_job(spark, tables)
    agg = s.groupBy(F.to_date("first_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("bought").alias("buying_sessions")
    )
    return agg.withColumn("conversion", F.col("buying_sessions") / F.col("sessions"))


CONVERSION_BY_SESSION_LENGTH_SQL = _with(s=SESSION_SUMMARY_SQL) + """
SELECT least(clicks, 21)::INT AS bucket, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE bought)::BIGINT AS buying_sessions,
       (count(*) FILTER (WHERE bought))::DOUBLE / count(*) AS conversion,
       avg(revenue) FILTER (WHERE bought) AS avg_revenue
FROM s GROUP BY 1
"""


def conversion_by_session_length_job(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase rate and mean revenue of buyers by session length (21 = 21+)."""
    s = session_summary_job(spark, tables)
    agg = s.groupBy(F.least("clicks", F.lit(21)).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("bought").alias("buying_sessions"),
        F.avg(F.when(F.col("bought"), F.col("revenue"))).alias("avg_revenue"),
    )
    return agg.select(
        "bucket",
        "sessions",
        "buying_sessions",
        (F.col("buying_sessions") / F.col("sessions")).alias("conversion"),
        "avg_revenue",
    )


CLICK_GAP_STATS_SQL = _with(c=VALID_CLICKS_SQL) + """
, d AS (SELECT DISTINCT session_id, ts_text, ts, item_id, category FROM c),
g AS (SELECT session_id, ts, count(*) OVER (PARTITION BY session_id) AS n,
             epoch_us(lead(ts) OVER (PARTITION BY session_id ORDER BY ts) - ts)::DOUBLE / 1e6 AS gap
      FROM d)
SELECT least(n, 11)::INT AS length, count(DISTINCT session_id)::BIGINT AS sessions,
       count(gap)::BIGINT AS gaps, avg(gap) AS mean_gap, max(gap) AS max_gap,
       count(*) FILTER (WHERE gap > 1800)::BIGINT AS long_gaps
FROM g WHERE n >= 2 GROUP BY 1
"""


def click_gap_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds between consecutive clicks of a session, summarised per session
    length (2..10, and 11 for longer sessions); repeated rows count once.

    Gaps are summed per session first (a partial aggregate), then joined
    with the session lengths, one row per session on each side.
    """
    from millrace.operators.sequences import consecutive_pairs

    raw = read_table(spark, tables, "click_log")
    distinct = valid_clicks(raw.dropDuplicates())
    pairs = consecutive_pairs(distinct, "session_id", "ts", "item_id")
    gaps = pairs.select("session_id", seconds_between("ts_a", "ts_b").alias("gap"))
    per_session = gaps.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("g"),
        F.sum("gap").alias("s"),
        F.max("gap").alias("m"),
        F.count_if(F.col("gap") > 1800).alias("lg"),
    )
    sizes = distinct.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    joined = sizes.join(per_session, "session_id")
    return joined.groupBy(F.least("n", F.lit(11)).cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("g").alias("gaps"),
        (F.sum("s") / F.sum("g")).alias("mean_gap"),
        F.max("m").alias("max_gap"),
        F.sum("lg").alias("long_gaps"),
    )


# ---------------------------------------------------------------- quality

LOG_QUALITY_REPORT_SQL = (
    _with(c=VALID_CLICKS_SQL, b=VALID_BUYS_SQL)
    + r"""
SELECT 'click_log' AS log, (SELECT count(*) FROM click_log)::BIGINT AS rows,
       ((SELECT count(*) FROM click_log) - (SELECT count(*) FROM c))::BIGINT AS bad,
       ((SELECT count(*) FROM click_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM click_log)))::BIGINT AS repeated,
       (SELECT count(*) FROM c WHERE regexp_matches(ts_text, '[+-]\d{2}:\d{2}$'))::BIGINT AS offset_ts,
       (SELECT count(*) FROM c WHERE NOT regexp_matches(ts_text, 'T\d{2}:\d{2}:\d{2}\.'))::BIGINT AS no_millis,
       NULL::BIGINT AS zero_amount
UNION ALL
SELECT 'buy_log', (SELECT count(*) FROM buy_log)::BIGINT,
       ((SELECT count(*) FROM buy_log) - (SELECT count(*) FROM b))::BIGINT,
       ((SELECT count(*) FROM buy_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buy_log)))::BIGINT,
       (SELECT count(*) FROM b WHERE regexp_matches(ts_text, '[+-]\d{2}:\d{2}$'))::BIGINT,
       (SELECT count(*) FROM b WHERE NOT regexp_matches(ts_text, 'T\d{2}:\d{2}:\d{2}\.'))::BIGINT,
       (SELECT count(*) FROM b WHERE price = 0 OR quantity = 0)::BIGINT
"""
)


def _quality(raw: DataFrame, valid_flag: Column, name: str, zero: Column | None) -> DataFrame:
    """One row of figures from one scan: equal rows are counted first, then weighed."""
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    flags = distinct.select(
        "n", valid_flag.alias("ok"), has_offset("ts").alias("offset"), has_fraction("ts").alias("fraction"),
        (F.lit(None).cast("boolean") if zero is None else zero).alias("zero"),
    )

    def rows_with(flag: Column) -> Column:
        return F.coalesce(F.sum(F.when(flag, F.col("n"))), F.lit(0))

    ok = F.col("ok")
    return flags.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        rows_with(~ok).alias("bad"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).alias("repeated"),
        rows_with(ok & F.col("offset")).alias("offset_ts"),
        rows_with(ok & ~F.col("fraction")).alias("no_millis"),
        (F.lit(None).cast("long") if zero is None else rows_with(ok & F.col("zero"))).alias("zero_amount"),
    ).select(F.lit(name).alias("log"), "*")


def log_quality_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, unusable rows, repeated rows, offset and fraction-less times, and
    (purchases only) zero-amount rows of each log."""
    cl = read_table(spark, tables, "click_log")
    bl = read_table(spark, tables, "buy_log")
    c_ok = F.col("item_id").isNotNull() & wall_clock("ts").isNotNull()
    b_ok = (
        F.col("item_id").isNotNull()
        & F.col("price").isNotNull()
        & F.col("quantity").isNotNull()
        & (F.col("price") >= 0)
        & (F.col("quantity") >= 0)
        & wall_clock("ts").isNotNull()
    )
    c_ok = F.coalesce(c_ok, F.lit(False))
    b_ok = F.coalesce(b_ok, F.lit(False))
    zero = (F.col("price") == 0) | (F.col("quantity") == 0)
    return _quality(cl, c_ok, "click_log", None).unionByName(_quality(bl, b_ok, "buy_log", zero))


REVENUE_BY_LAST_CLICK_CATEGORY_SQL = _with(c=VALID_CLICKS_SQL, b=VALID_BUYS_SQL) + """,
k AS (SELECT session_id, item_id, ts, min(category) AS category FROM c GROUP BY 1, 2, 3),
j AS (SELECT k.category, b.quantity, b.amount FROM b ASOF LEFT JOIN k
      ON b.session_id = k.session_id AND b.item_id = k.item_id AND b.ts >= k.ts)
SELECT category, count(*)::BIGINT AS purchases, sum(quantity)::BIGINT AS units, sum(amount)::BIGINT AS revenue,
       sum(amount)::DOUBLE / nullif((SELECT sum(amount) FROM j), 0) AS share
FROM j GROUP BY category
"""


def revenue_by_last_click_category_job(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue by the category under which the bought item was last clicked in the session.

    Clicks and purchases of an item in a session are put in one order, where
    each purchase takes the latest category before it.  Rows with equal times
    are summed up before, so repeats of one row never meet in a task.
    """
    key = ["session_id", "item_id", "ts"]
    seen = clicks(spark, tables).groupBy(*key).agg(F.min("category").alias("category"))
    bought = buys(spark, tables).groupBy(*key).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units"), F.sum("amount").alias("revenue")
    )
    # At equal times the click comes first.
    rows = seen.withColumn("place", F.lit(0)).unionByName(bought.withColumn("place", F.lit(1)), allowMissingColumns=True)
    before = Window.partitionBy("session_id", "item_id").orderBy("ts", "place")
    credited = rows.withColumn("category", F.last("category", ignorenulls=True).over(before)).where("place = 1")
    sums = [F.sum(name).alias(name) for name in ("purchases", "units", "revenue")]
    return share_of_total(credited.groupBy("category").agg(*sums), "revenue")


# ---------------------------------------------------------------- timeline

SESSION_TIMELINE_SQL = _with(c=VALID_CLICKS_SQL, b=VALID_BUYS_SQL) + """
, t AS (SELECT session_id, 'click' AS kind, ts, item_id, category, NULL::BIGINT AS price, NULL::BIGINT AS quantity FROM c
  UNION ALL SELECT session_id, 'buy', ts, item_id, NULL, price, quantity FROM b)
SELECT session_id, row_number() OVER (PARTITION BY session_id
         ORDER BY ts, kind DESC, item_id, category NULLS FIRST, price, quantity)::BIGINT AS step,
       kind, ts, item_id, category, price, quantity
FROM t
"""


def session_timeline(raw_clicks: DataFrame, raw_buys: DataFrame, strict: bool = True) -> DataFrame:
    """Every click and purchase of each session in order, numbered from 1.

    At equal times clicks come before purchases, then the smaller item,
    category, price and quantity.  An unusable row fails the job unless
    ``strict`` is off; it is then left out, and ``bad_clicks`` and ``bad_buys``
    give it with its reason.  Sessions of any length are numbered by many tasks.
    """
    nothing = F.lit(None).cast("long")
    clicked = valid_clicks(raw_clicks, strict=strict).select(
        "session_id", F.lit("click").alias("kind"), "ts", "item_id", "category", nothing.alias("price"), nothing.alias("quantity")
    )
    bought = valid_buys(raw_buys, strict=strict).select(
        "session_id", F.lit("buy").alias("kind"), "ts", "item_id", F.lit(None).cast("string").alias("category"), "price", "quantity"
    )
    rows = clicked.unionByName(bought).withColumn("bought", F.col("kind") == "buy")
    numbered = number_in_groups(rows, "session_id", ["ts", "bought", "item_id", "category", "price", "quantity"])
    return numbered.select(
        "session_id", (F.col("position") + 1).alias("step"), "kind", "ts", "item_id", "category", "price", "quantity"
    )
