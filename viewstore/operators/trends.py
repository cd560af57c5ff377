"""Movement over time: trending pages, spikes, new pages and leader series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstore.functions.hours import label_key
from viewstore.operators.joins import join_small, materialize
from viewstore.operators.ranking import page_totals, top_pages
from viewstore.schema import DAY_COLUMNS, HOUR_COLUMNS


def last_stored_day(store: DataFrame) -> str:
    """The latest ``YYYYMMDD`` day label in the store (a scalar aggregate)."""
    return store.agg(F.max(label_key(*DAY_COLUMNS))).first()[0]


def _previous_day(day: str) -> str:
    import datetime as dt

    return (dt.date(int(day[:4]), int(day[4:6]), int(day[6:8])) - dt.timedelta(days=1)).strftime("%Y%m%d")


def trending_pages(store: DataFrame, day: str | None = None, previous: str | None = None, k: int = 10) -> DataFrame:
    """Per language, the ``k`` pages whose views grew most from ``previous`` to ``day``.

    Days are ``YYYYMMDD`` strings; ``day`` defaults to the last stored day and
    ``previous`` to the calendar day before it.  Only the two days' partitions
    are read; growth must be above zero.
    """
    day = day or last_stored_day(store)
    previous = previous or _previous_day(day)
    key = label_key(*DAY_COLUMNS)
    two_days = store.where(key.isin(day, previous))
    zero = F.lit(0).cast("bigint")
    sums = two_days.groupBy("lang", "name").agg(
        F.coalesce(F.sum(F.when(key == previous, F.col("views"))), zero).alias("views_prev"),
        F.coalesce(F.sum(F.when(key == day, F.col("views"))), zero).alias("views_curr"),
    )
    growth = sums.withColumn("growth", F.col("views_curr") - F.col("views_prev")).where(F.col("growth") > 0)
    window = Window.partitionBy("lang").orderBy(F.col("growth").desc(), F.col("name").asc())
    ranked = growth.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select("lang", "name", "views_prev", "views_curr", "growth", "rank")


def hourly_spikes(store: DataFrame, factor: float = 10.0, min_views: int = 1000) -> DataFrame:
    """Page-hours with views of at least ``min_views`` and ``factor`` times the page's
    average hourly views, the average taken over every hour label set in the store.

    Only page-hours with enough views are joined with their page's total.
    """
    hours = store.select(*HOUR_COLUMNS).distinct().select(F.count(F.lit(1))).scalar()
    hourly = store.groupBy("lang", "name", *HOUR_COLUMNS).agg(F.sum("views").alias("views"))
    high = materialize(hourly.where(F.col("views") >= min_views))
    pages = join_small(store.select("lang", "name", "views"), high.select("lang", "name").distinct(), ["lang", "name"], "left_semi")
    averages = pages.groupBy("lang", "name").agg((F.sum("views").cast("double") / hours).alias("avg_views"))
    with_avg = high.join(averages, ["lang", "name"])
    spikes = with_avg.where(
        (F.col("avg_views") > 0)
        & (F.col("views") >= F.lit(factor) * F.col("avg_views"))
    )
    return spikes.withColumn("ratio", F.col("views") / F.col("avg_views"))


def new_pages_daily(store: DataFrame) -> DataFrame:
    """Per language and day, the pages whose first stored day it is."""
    first = store.groupBy("lang", "name").agg(F.min(label_key(*DAY_COLUMNS)).alias("_first"))
    counts = first.groupBy("_first", "lang").agg(F.count(F.lit(1)).alias("new_pages"))
    return counts.select(
        F.substring("_first", 1, 4).alias("year"),
        F.substring("_first", 5, 2).alias("month"),
        F.substring("_first", 7, 2).alias("day"),
        "lang",
        "new_pages",
    )


def top_page_hourly_series(store: DataFrame, k: int = 10) -> DataFrame:
    """Hourly views of each language's all-time top ``k`` pages.

    The leader list holds at most ``k`` pages per language, so it is joined
    to the store through ``join_small`` (broadcast under its row bound).
    """
    leaders = top_pages(page_totals(store), k).select("lang", "name")
    rows = join_small(store.select("lang", "name", "views", *HOUR_COLUMNS), leaders, ["lang", "name"], "left_semi")
    return rows.groupBy("lang", "name", *HOUR_COLUMNS).agg(F.sum("views").alias("views"))


def top_streaks(store: DataFrame, k: int = 10) -> DataFrame:
    """Runs of consecutive clock hours in which a page is in its language's
    hourly top ``k``.

    Hourly top lists come from the ``WindowGroupLimit`` top-k per hour label
    set.  A page's top hours are numbered in order; hour index minus that
    number is constant along a run of consecutive hours (gaps and islands).
    The numbering window holds one page's top hours, at most one row per
    stored hour.
    """
    hourly = page_totals(store, by=(*HOUR_COLUMNS, "lang", "name"))
    tops = top_pages(hourly, k, partition_by=(*HOUR_COLUMNS, "lang"))
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    index = F.datediff(day, F.lit("1970-01-01").cast("date")) * 24 + F.substring("hour", 1, 2).cast("int")
    per_hour = tops.groupBy("lang", "name", index.alias("_h")).agg(F.sum("views").alias("views"))
    order = Window.partitionBy("lang", "name").orderBy("_h")
    runs = per_hour.withColumn("_run", F.col("_h") - F.row_number().over(order))
    streaks = runs.groupBy("lang", "name", "_run").agg(
        F.min("_h").alias("_first"), F.max("_h").alias("_last"), F.count(F.lit(1)).alias("hours"),
        F.sum("views").alias("views"),
    )

    def label(h):
        date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(h) / 24).cast("int"))
        return F.concat(F.date_format(date, "yyyyMMdd"), F.lpad((F.col(h) % 24).cast("string"), 2, "0"))

    return streaks.select(
        "lang", "name", label("_first").alias("first_hour"), label("_last").alias("last_hour"), "hours", "views"
    )


def page_view_sessions(store: DataFrame) -> DataFrame:
    """Runs of two or more consecutive clock hours above the page's median of the day.

    The median is over all stored clock hours of the day, those without the
    page counting as 0.  A page has at most 24 of them, gathered in an array.
    """
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    hour = (F.datediff(day, F.lit("1970-01-01").cast("date")) * 24 + F.substring("hour", 1, 2).cast("int")).cast("bigint")
    clock = store.select("lang", "name", "views", hour.alias("h"))
    stored = clock.select("h").distinct().groupBy(F.floor(F.col("h") / 24).alias("d")).agg(F.count(F.lit(1)).cast("int").alias("stored"))
    hourly = clock.groupBy("lang", "name", "h").agg(F.sum("views").alias("views"))
    days = hourly.groupBy("lang", "name", F.floor(F.col("h") / 24).alias("d")).agg(
        F.collect_list(F.struct("h", "views")).alias("hours")
    )
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.col("stored") - F.size("hours"))
    ordered = F.array_sort(F.concat(F.transform("hours", lambda x: x["views"]), zeros))
    middle = lambda add: F.element_at("ordered", F.floor((F.col("stored") + add) / 2).cast("int"))
    high = (
        join_small(days, stored, "d").withColumn("ordered", ordered).withColumn("middle", middle(1) + middle(2))
        .select("lang", "name", "middle", F.explode("hours").alias("x")).where(F.col("x.views") * 2 > F.col("middle"))
        .select("lang", "name", "x.h", "x.views")
    )
    run = F.col("h") - F.row_number().over(Window.partitionBy("lang", "name").orderBy("h"))
    begins = lambda of: F.timestamp_seconds(of("h") * 3600)
    return (
        high.withColumn("run", run).groupBy("lang", "name", "run").agg(
            begins(F.min).alias("start_hour"), begins(F.max).alias("end_hour"), F.count(F.lit(1)).alias("hours"),
            F.sum("views").alias("views"), F.max("views").alias("peak_views"),
        ).where(F.col("hours") >= 2).drop("run")
    )
