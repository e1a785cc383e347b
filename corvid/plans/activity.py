"""When viewers watch: sessions, and calendars of a nested map month -> day -> views.

A calendar row holds at most one year's months and days, so the nested maps stay
small whatever the data size; a heavy viewer is spread over its chapters, or over time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.maps import nested_map_upsert
from corvid.operators.ordered import time_sessions
from corvid.tables import read_table

# English month names, January first, as the calendar's outer keys.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")


# Minutes without a view that end a session.
SESSION_GAP = 30


def viewing_sessions(views: DataFrame, gap: float = SESSION_GAP) -> DataFrame:
    """Each viewer's sessions: views with at most ``gap`` minutes from one to the next.

    Views without a time drop out and exactly repeated rows count once. Late rows belong where their
    time puts them; a session may be of any length. ``chapters`` counts distinct chapters that are not NULL.
    """
    timed = views.where(F.col("viewed_at").isNotNull()).select("user_id", "chapter_id", "viewed_at").distinct()
    per_chapter = (time_sessions(timed, "user_id", "viewed_at", timedelta(minutes=gap))
                   .groupBy("user_id", "started_at", "chapter_id")
                   .agg(F.max("viewed_at").alias("ended_at"), F.count("*").alias("views")))
    return per_chapter.groupBy("user_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("views").alias("views"), F.count("chapter_id").alias("chapters"))


def viewer_retention(views: DataFrame) -> DataFrame:
    """How many of the viewers who started in a month still watch in each later month, up to the last one with views.

    A viewer starts in the month of their earliest view. Months without active viewers are listed with 0. Each viewer is
    reduced to the months they watched in before anything is put in order.
    """
    months = views.where(F.col("viewed_at").isNotNull()).select("user_id", F.trunc("viewed_at", "month").alias("month")).distinct()
    started = months.withColumn("start_month", F.min("month").over(Window.partitionBy("user_id")))
    active = started.groupBy("start_month", "month").agg(F.count("*").alias("active"))
    last = active.select(F.max("month")).scalar()
    starts = active.where("month = start_month").select("start_month", F.col("active").alias("viewers"))
    grid = starts.select("start_month", "viewers", F.posexplode(
        F.sequence("start_month", last, F.make_ym_interval(F.lit(0), F.lit(1)))).alias("months_later", "month"))
    reached = F.coalesce("active", F.lit(0))
    return grid.join(active, ["start_month", "month"], "left").select(
        "start_month", "months_later", "viewers", reached.alias("active"), (reached / F.col("viewers")).alias("share"))


def view_calendar(views: DataFrame) -> DataFrame:
    """(user_id, chapter_id, calendar map<month, map<day, views>>) for timed views.

    Views are first counted per (viewer, chapter, month, day) with partial
    aggregation, so even a viewer who repeats one chapter endlessly sends one
    row per day and task. The day counts of each (viewer, chapter), at most one
    per calendar day, are then gathered once and folded into the nested map.
    """
    timed = views.where(F.col("viewed_at").isNotNull()).select(
        "user_id", "chapter_id",
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month("viewed_at")).alias("month"),
        F.dayofmonth("viewed_at").cast("string").alias("day"))
    per_day = (timed.groupBy("user_id", "chapter_id", "month", "day")
               .agg(F.count(F.lit(1)).alias("views")))
    days = per_day.groupBy("user_id", "chapter_id").agg(
        F.collect_list(F.struct("month", "day", "views")).alias("days"))
    months = F.array_distinct(F.transform("days", lambda d: d["month"]))
    per_month = F.transform(months, lambda m: F.map_from_entries(F.transform(
        F.filter("days", lambda d: d["month"] == m),
        lambda d: F.struct(d["day"], d["views"]))))
    return days.select("user_id", "chapter_id",
                       F.map_from_arrays(months, per_month).alias("calendar"))


def mark_day(calendar: DataFrame, months: list[str], day: str, value: int) -> DataFrame:
    """Set ``day`` to ``value`` inside each listed month already present in a calendar."""
    return calendar.withColumn(
        "calendar", nested_map_upsert(F.col("calendar"), months, day, F.lit(value).cast("bigint")))


def view_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """View calendars of the view log in a table folder."""
    return view_calendar(read_table(spark, root, "chapter_views"))


def nested_map_upsert_job(spark: SparkSession, root: str, months: tuple[str, ...] = ("June",),
                          day: str = "11", value: int = 1) -> DataFrame:
    """View calendars with ``day`` set to ``value`` inside each listed month that is present."""
    return mark_day(view_calendar(read_table(spark, root, "chapter_views")), list(months), day, value)


def viewing_sessions_job(spark: SparkSession, root: str, gap: float = SESSION_GAP) -> DataFrame:
    """Viewing sessions of the view log, ended by ``gap`` minutes without a view."""
    return viewing_sessions(read_table(spark, root, "chapter_views"), gap)


VIEWING_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views WHERE viewed_at IS NOT NULL),
o AS (SELECT *, viewed_at > lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at) + INTERVAL 30 MINUTE AS opens FROM v),
s AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY viewed_at) AS session FROM o)
SELECT user_id, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS views,
       count(DISTINCT chapter_id) AS chapters
FROM s GROUP BY user_id, session
"""

VIEWER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', viewed_at) AS DATE) AS month FROM chapter_views WHERE viewed_at IS NOT NULL),
s AS (SELECT user_id, min(month) AS start_month FROM m GROUP BY user_id),
v AS (SELECT start_month, count(*) AS viewers FROM s GROUP BY start_month),
g AS (
  SELECT start_month, viewers, CAST(unnest(generate_series(0, datediff('month', start_month, (SELECT max(month) FROM m)))) AS INTEGER) AS months_later
  FROM v),
a AS (SELECT start_month, datediff('month', start_month, month) AS months_later, count(*) AS active FROM m JOIN s USING (user_id) GROUP BY ALL)
SELECT start_month, months_later, viewers, coalesce(active, 0) AS active, coalesce(active, 0) / viewers AS share
FROM g LEFT JOIN a USING (start_month, months_later)
"""


def viewer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Retention of viewers by starting month."""
    return viewer_retention(read_table(spark, root, "chapter_views"))
