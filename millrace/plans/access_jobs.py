"""Jobs over the app access log: requests per operating system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import UNICODE_SPACE
from millrace.operators.relational import count_by_key
from millrace.operators.sketches import add_to_days, count_trailing, daily_store
from millrace.plans.text_jobs import UNICODE_SPACE_SQL
from millrace.session import scratch_dir, stored
from millrace.sources.tables import read_table


def access_log(spark: SparkSession, tables: str) -> DataFrame:
    """The raw access log."""
    return read_table(spark, tables, "access_log")


COUNT_BY_OS_SQL = "SELECT os, count(*)::BIGINT AS cnt FROM access_log GROUP BY os"


def count_by_os(logs: DataFrame, os_col: str = "os") -> DataFrame:
    """Rows per operating system name exactly as reported (null is a group)."""
    return count_by_key(logs, F.col(os_col).alias("os"), name="cnt")


def count_by_os_job(spark: SparkSession, tables: str) -> DataFrame:
    """Number of app requests per reported operating system name."""
    return count_by_os(access_log(spark, tables))


def os_name(os: Column | str) -> Column:
    """The system name folded for grouping: outer Unicode white space
    trimmed, lowercased; null, empty or blank becomes ``unknown``."""
    c = F.col(os) if isinstance(os, str) else os
    trimmed = F.lower(F.regexp_replace(c, f"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$", ""))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", "unknown").otherwise(trimmed)


_OS_NAME_SQL = (
    "coalesce(nullif(lower(regexp_replace(os, "
    f"'^[{UNICODE_SPACE_SQL}]+|[{UNICODE_SPACE_SQL}]+$', '', 'g')), ''), 'unknown')"
)

COUNT_BY_OS_NORMALIZED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM access_log)
SELECT {_OS_NAME_SQL} AS os_name, count(*)::BIGINT AS requests,
       count(DISTINCT user_id)::BIGINT AS users, count(*) FILTER (WHERE status >= 500)::BIGINT AS errors,
       (count(*) FILTER (WHERE status >= 500))::DOUBLE / count(*) AS error_rate
FROM d GROUP BY 1
"""


def count_by_os_normalized_job(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, users and error rate per folded system name (repeats once)."""
    d = access_log(spark, tables).dropDuplicates()
    agg = d.groupBy(os_name("os").alias("os_name")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("status") >= 500).alias("errors"),
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("requests"))


OS_SHARE_BY_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM access_log),
g AS (SELECT CAST(ts AS DATE) AS day, {_OS_NAME_SQL} AS os_name, count(*)::BIGINT AS requests
      FROM d GROUP BY 1, 2),
t AS (SELECT day, sum(requests) AS total FROM g GROUP BY day),
s AS (SELECT g.day, os_name, requests, requests::DOUBLE / total AS share FROM g JOIN t USING (day)),
f AS (SELECT min(day) AS first_day FROM g)
SELECT a.day, a.os_name, a.requests, a.share,
       (SELECT sum(b.share) FROM s b WHERE b.os_name = a.os_name AND b.day BETWEEN a.day - 6 AND a.day)
         / least(7, a.day - f.first_day + 1) AS share_7d
FROM s a, f
"""


def os_share_by_day_job(spark: SparkSession, tables: str) -> DataFrame:
    """Daily share of requests per folded system name, with the mean share of
    the trailing seven calendar days (days without requests count as 0)."""
    d = access_log(spark, tables).dropDuplicates()
    per = d.groupBy(F.to_date("ts").alias("day"), os_name("os").alias("os_name")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    totals = per.groupBy("day").agg(F.sum("requests").alias("_total"))
    first_day = per.agg(F.min("day")).scalar()
    shares = per.join(totals, "day").withColumn(
        "share", F.col("requests") / F.col("_total")
    )
    days = F.unix_date("day")
    w = Window.partitionBy("os_name").orderBy(days).rangeBetween(-6, 0)
    span = F.least(F.lit(7), F.datediff("day", first_day) + 1)
    return shares.select(
        "day", "os_name", "requests", "share", (F.sum("share").over(w) / span).alias("share_7d")
    )


FUNNEL = ["/search", "/item", "/cart", "/checkout"]

CHECKOUT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, split_part(url_path, '?', 1) AS page FROM access_log WHERE user_id IS NOT NULL),
a AS (SELECT user_id, min(ts) AS t FROM e WHERE page = '/search' GROUP BY 1),
b AS (SELECT e.user_id, min(ts) AS t FROM e JOIN a USING (user_id) WHERE page = '/item' AND ts > t GROUP BY 1),
c AS (SELECT e.user_id, min(ts) AS t FROM e JOIN b USING (user_id) WHERE page = '/cart' AND ts > t GROUP BY 1),
d AS (SELECT e.user_id, min(ts) AS t FROM e JOIN c USING (user_id) WHERE page = '/checkout' AND ts > t GROUP BY 1),
n AS (SELECT 1 AS step, '/search' AS page, count(*) AS users FROM a UNION ALL
      SELECT 2, '/item', count(*) FROM b UNION ALL SELECT 3, '/cart', count(*) FROM c UNION ALL
      SELECT 4, '/checkout', count(*) FROM d)
SELECT step, page, users, users::DOUBLE / nullif(lag(users) OVER (ORDER BY step), 0) AS share_of_previous FROM n
"""


def checkout_funnel_job(spark: SparkSession, tables: str) -> DataFrame:
    """How many users get from each step of a purchase to the next, in this order.

    Each step is one aggregate per user over the requests after the step
    before, so the requests of a busy user are reduced before they meet.
    """
    page = F.substring_index("url_path", "?", 1)
    log = read_table(spark, tables, "access_log").where(F.col("user_id").isNotNull())
    log = log.select("user_id", "ts", page.alias("page")).where(F.col("page").isin(FUNNEL))
    reached, steps = None, None
    for step, name in enumerate(FUNNEL, 1):
        rows = log.where(F.col("page") == name)
        if reached is not None:
            rows = rows.join(reached, "user_id").where(F.col("ts") > F.col("since"))
        reached = stored(rows.groupBy("user_id").agg(F.min("ts").alias("since")))
        users = reached.agg(F.count(F.lit(1)).alias("users"))
        users = users.select(F.lit(step).alias("step"), F.lit(name).alias("page"), "users")
        steps = users if steps is None else steps.unionByName(users)
    before = F.lag("users").over(Window.orderBy("step"))
    return steps.withColumn("share_of_previous", F.try_divide(F.col("users").cast("double"), before))


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, ts::DATE AS day FROM access_log WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY 1),
n AS (SELECT first_day, (day - first_day)::INT AS days_after, count(*) AS users FROM d JOIN f USING (user_id) GROUP BY 1, 2)
SELECT first_day, days_after, max(users) FILTER (WHERE days_after = 0) OVER (PARTITION BY first_day) AS cohort,
       users, users::DOUBLE / max(users) FILTER (WHERE days_after = 0) OVER (PARTITION BY first_day) AS retention
FROM n
"""


def user_retention_job(spark: SparkSession, tables: str) -> DataFrame:
    """Of the users first seen on a day, how many are active on each later day."""
    log = read_table(spark, tables, "access_log").where(F.col("user_id").isNotNull())
    days = log.select("user_id", F.to_date("ts").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    active = (
        days.join(first, "user_id")
        .groupBy("first_day", F.date_diff("day", "first_day").alias("days_after"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    # Everyone is active on their first day, so day 0 gives the size of the cohort.
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return active.select(
        "first_day", "days_after", cohort.alias("cohort"), "users", (F.col("users") / cohort).alias("retention")
    )


ACTIVE_USERS_BY_PERIOD_SQL = """
WITH seen AS (SELECT DISTINCT ts::DATE AS day, user_id FROM access_log WHERE user_id IS NOT NULL),
days AS (SELECT DISTINCT day FROM seen)
SELECT d.day, count(DISTINCT user_id) FILTER (WHERE s.day = d.day)::BIGINT AS users_1d,
       count(DISTINCT user_id) FILTER (WHERE s.day > d.day - 7)::BIGINT AS users_7d,
       count(DISTINCT user_id)::BIGINT AS users_30d
FROM days d JOIN seen s ON s.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""


def add_active_users(logs: DataFrame, folder: str, writer: str, batch: int = 0) -> None:
    """Add the users of some requests to the daily summaries in ``folder``."""
    store = daily_store(logs.sparkSession, folder)
    add_to_days(store, logs, "user_id", F.to_date("ts"), writer, batch)


def active_users_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and monthly active users of each day, from the stored summaries alone."""
    counts = count_trailing(daily_store(spark, folder), {"users_1d": 1, "users_7d": 7, "users_30d": 30})
    return counts.drop("name")


def active_users_by_period_job(spark: SparkSession, tables: str) -> DataFrame:
    """Active users of the 1, 7 and 30 days up to each day, estimated within a few per cent."""
    folder = scratch_dir(spark, "active_users")
    add_active_users(access_log(spark, tables), folder, "log")
    return active_users_by_period(spark, folder)
