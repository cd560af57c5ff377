"""Roll-ups of the store by day, hour and language.

All are single hash aggregates with map-side partial aggregation, so a hot
language or hour is pre-reduced in every task before the shuffle.  Distinct
page counts use an exact ``count(DISTINCT name)``, which Spark plans as a
two-level aggregate keyed by (group, name) and therefore also spreads a hot
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstore.schema import DAY_COLUMNS, HOUR_COLUMNS


def daily_page_totals(store: DataFrame) -> DataFrame:
    """One row per page and day: views, bytes (null if all null) and rows."""
    return store.groupBy(*DAY_COLUMNS, "lang", "name").agg(
        F.sum("views").alias("views"),
        F.sum("bytes").alias("bytes"),
        F.count(F.lit(1)).alias("rows"),
    )


def language_hourly_totals(store: DataFrame) -> DataFrame:
    """Per hour label set and language: views, distinct pages and rows."""
    return store.groupBy(*HOUR_COLUMNS, "lang").agg(
        F.sum("views").alias("views"),
        F.count_distinct("name").alias("pages"),
        F.count(F.lit(1)).alias("rows"),
    )


def language_totals(store: DataFrame) -> DataFrame:
    """Per language: views, bytes, distinct pages and rows over the whole store."""
    return store.groupBy("lang").agg(
        F.sum("views").alias("views"),
        F.sum("bytes").alias("bytes"),
        F.count_distinct("name").alias("pages"),
        F.count(F.lit(1)).alias("rows"),
    )


def top_languages(store: DataFrame) -> DataFrame:
    """Languages ranked by total views (then code).

    The ranking window sees one row per language, a small bounded table.
    """
    totals = store.groupBy("lang").agg(F.sum("views").alias("views"))
    order = Window.orderBy(F.col("views").desc(), F.col("lang").asc())
    return totals.withColumn("rank", F.row_number().over(order))


def bytes_by_language(store: DataFrame) -> DataFrame:
    """Per day and language over rows with bytes: bytes, views, bytes per view."""
    sums = (
        store.where(F.col("bytes").isNotNull())
        .groupBy(*DAY_COLUMNS, "lang")
        .agg(F.sum("bytes").alias("bytes"), F.sum("views").alias("views"))
    )
    per_view = F.when(F.col("views") > 0, F.col("bytes").cast("double") / F.col("views"))
    return sums.withColumn("bytes_per_view", per_view)


def hour_summary(store: DataFrame) -> DataFrame:
    """One health row per stored hour label set.

    Two different distinct counts in one aggregate would make Spark expand
    every input row once per distinct column before the shuffle; nesting
    three aggregates (page, then language, then hour) counts the same things
    while each step shrinks the data.
    """
    per_page = store.groupBy(*HOUR_COLUMNS, "lang", "name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("views").alias("views"),
        F.count_if(F.col("bytes").isNull()).alias("null_bytes"),
    )
    per_lang = per_page.groupBy(*HOUR_COLUMNS, "lang").agg(
        F.sum("rows").alias("rows"),
        F.sum("views").alias("views"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("null_bytes").alias("null_bytes"),
    )
    return per_lang.groupBy(*HOUR_COLUMNS).agg(
        F.sum("rows").alias("rows"),
        F.sum("views").alias("views"),
        F.count(F.lit(1)).alias("langs"),
        F.sum("pages").alias("pages"),
        F.sum("null_bytes").alias("null_bytes"),
    )


def language_daily_share(store: DataFrame) -> DataFrame:
    """Per day and language: views and the language's share of the day's views.

    The day total comes from a window over the per-language sums of the day,
    which holds one row per language.
    """
    sums = store.groupBy(*DAY_COLUMNS, "lang").agg(F.sum("views").alias("views"))
    day_total = F.sum("views").over(Window.partitionBy(*DAY_COLUMNS))
    share = F.when(day_total > 0, F.col("views").cast("double") / day_total)
    return sums.withColumn("share", share)


def page_active_hours(store: DataFrame) -> DataFrame:
    """Per page: the number of stored hours it appears in, and its first and
    last hour as ``YYYYMMDDHHMMSS`` labels."""
    key = F.concat(*[F.col(c) for c in HOUR_COLUMNS]).alias("_hour")
    page_hours = store.select("lang", "name", key).distinct()
    return page_hours.groupBy("lang", "name").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("_hour").alias("first_hour"),
        F.max("_hour").alias("last_hour"),
    )
