"""Next-day view forecasts for each language's leading pages.

The leaders are the all-time top ``k`` pages of each language.  Their views
over the last ``history_days`` days are turned into a rate per stored hour
and scaled to a day; a least-squares line over the daily totals (Spark's
``regr_slope``/``regr_intercept`` aggregates) is reported beside it.
Forecasts are never negative.

``as_of`` (``YYYYMMDD``) hides that day and everything after it, which lets a
caller forecast a day it already knows and measure the error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstore.functions.hours import label_key
from viewstore.operators.joins import join_small
from viewstore.operators.ranking import page_totals, top_pages
from viewstore.schema import DAY_COLUMNS


def forecast_page_views(store: DataFrame, k: int = 10, history_days: int = 7, as_of: str | None = None) -> DataFrame:
    """One row per leading page: ``lang, name, forecast_day, history_days,
    history_hours, last_day_views, mean_daily_views, slope, trend_views,
    forecast_views``.

    ``forecast_views`` is the page's views per stored hour over the last
    ``history_days`` days, times 24: hours missing from the store do not
    drag the forecast down, and a surge moves it only by its share of the
    window.  ``trend_views`` extends a least-squares line over the daily
    totals one day ahead, for comparison; on held-out days it has the larger
    error because it follows surges.
    """
    day_key = label_key(*DAY_COLUMNS)
    if as_of is not None:
        store = store.where(day_key < as_of)
    leaders = top_pages(page_totals(store), k).select("lang", "name")
    last_day = store.select(F.max(F.to_date(day_key, "yyyyMMdd"))).scalar()
    first_day = F.date_sub(last_day, history_days - 1)
    window = store.where(F.to_date(day_key, "yyyyMMdd") >= first_day)
    # Stored hours in the window: clock hours, so a relabelled 040001 hour
    # counts once.
    clock = F.concat(day_key, F.substring("hour", 1, 2))
    hours = window.select(F.count_distinct(clock)).scalar()
    rows = join_small(window, leaders, ["lang", "name"], "left_semi")
    daily = rows.groupBy("lang", "name", day_key.alias("day_key")).agg(F.sum("views").alias("views"))
    daily = daily.withColumn("t", F.datediff(F.to_date("day_key", "yyyyMMdd"), last_day).cast("double"))
    fit = daily.groupBy("lang", "name").agg(
        F.count(F.lit(1)).alias("history_days"),
        F.sum("views").alias("window_views"),
        F.max_by("views", "t").alias("last_day_views"),
        F.avg("views").alias("mean_daily_views"),
        F.regr_slope("views", "t").alias("slope"),
        F.regr_intercept("views", "t").alias("intercept"),
    )
    line = F.col("intercept") + F.col("slope")  # t = +1 is the next day
    trend = F.when(F.col("slope").isNull(), F.col("last_day_views").cast("double")).otherwise(line)
    rate = F.coalesce("window_views", F.lit(0)).cast("double") / hours
    # Leaders without views in the window are forecast to have none.
    return leaders.join(fit, ["lang", "name"], "left").select(
        "lang",
        "name",
        F.date_format(F.date_add(last_day, 1), "yyyy-MM-dd").alias("forecast_day"),
        F.coalesce("history_days", F.lit(0)).cast("int").alias("history_days"),
        hours.cast("int").alias("history_hours"),
        F.coalesce("last_day_views", F.lit(0)).cast("bigint").alias("last_day_views"),
        F.coalesce("mean_daily_views", F.lit(0.0)).alias("mean_daily_views"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope"),
        F.greatest(F.coalesce(trend, F.lit(0.0)), F.lit(0.0)).alias("trend_views"),
        F.greatest(rate * 24, F.lit(0.0)).alias("forecast_views"),
    )
