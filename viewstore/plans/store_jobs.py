"""Jobs over the store snapshot of a data folder.

Each function takes ``(spark, folder)`` and returns a DataFrame.  Jobs that
produce a file (a CSV report, an export, a roll-up table) write it to a new
folder under the session's checkpoint folder and return the rows read back
from it, so the result is what a consumer of the file would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstore.operators import approx, families, forecast, misspellings, ranking, rollups, shifts, titles, together, trends
from viewstore.operators.filters import keep_languages
from viewstore.operators.quality import missing_hours, repeated_hour_loads
from viewstore.plans.date_ranges import top_pages_of_all_ranges, write_run_totals
from viewstore.plans.reach import write_name_sketches
from viewstore.plans.reach import returning_pages as returning_pages_of_sketches
from viewstore.plans.reports import top_report, write_top_report
from viewstore.plans.tables import page_counts
from viewstore.schema import DAY_COLUMNS, HOUR_COLUMNS, REPORT_SCHEMA
from viewstore.session import fresh_path
from viewstore.sinks.day_archive import read_day_archive, write_day_archive
from viewstore.sinks.reports import read_report, write_csv, write_table

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("cum_views", T.LongType()),
    ]
)


def _report_file(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    out = fresh_path(spark, label)
    write_top_report(rows, out)
    return read_report(spark, out, REPORT_SCHEMA)


def top10_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most viewed pages per language over the whole store, as one CSV."""
    return _report_file(spark, top_report(page_counts(spark, folder), 10), "top10-all-time")


def top10_report(spark: SparkSession, folder: str, year: str = "2024", month: str = "03", day: str = "05") -> DataFrame:
    """Ten most viewed pages per language over one day of the store, as one CSV."""
    store = page_counts(spark, folder).where(
        (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
    )
    return _report_file(spark, top_report(store, 10), "top10-day")


def top_pages_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Every page among its language's ten highest distinct totals, as one CSV."""
    return _report_file(spark, top_report(page_counts(spark, folder), 10, ties=True), "top10-ties")


def top1000_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """The thousand most viewed pages per language with their rank."""
    totals = ranking.page_totals(page_counts(spark, folder))
    ranked = ranking.top_pages(totals, 1000, rank="rank")
    return ranked.select("lang", "name", "views", F.col("rank").cast("int").alias("rank"))


def rank_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page numbered within its language by views, ties by title."""
    return ranking.rank_all_pages(ranking.page_totals(page_counts(spark, folder)))


def rank_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its dense rank by views within its language."""
    return ranking.rank_dense(ranking.page_totals(page_counts(spark, folder)))


def sort_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All page totals in lang, views ascending, name order, with positions."""
    return ranking.sort_pages(ranking.page_totals(page_counts(spark, folder)))


def order_by_language_total(spark: SparkSession, folder: str) -> DataFrame:
    """The all-time top-ten report, languages with most reported views first."""
    report = top_report(page_counts(spark, folder), 10)
    return ranking.order_by_language_total(report)


def cross_language_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Titles in the top ten of several languages, Main_Page left out."""
    return ranking.cross_language_pages(page_counts(spark, folder))


def page_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total views per page over the whole store."""
    return ranking.page_totals(page_counts(spark, folder))


def top_pages_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The all-time top-ten report, ranked by a SQL query over a temporary view."""
    return ranking.top_pages_sql(spark, ranking.page_totals(page_counts(spark, folder)))


def filter_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows of the languages en, es and af."""
    return keep_languages(page_counts(spark, folder))


def export_totals_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Total views of every page, exported as multi-part CSV (``cum_views``)."""
    totals = ranking.page_totals(page_counts(spark, folder), alias="cum_views")
    out = fresh_path(spark, "page-totals")
    write_csv(totals, out)
    return read_report(spark, out, TOTALS_SCHEMA)


def hourly_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten pages per language for every stored hour label set."""
    totals = ranking.page_totals(page_counts(spark, folder), by=(*HOUR_COLUMNS, "lang", "name"))
    ranked = ranking.top_pages(totals, 10, partition_by=(*HOUR_COLUMNS, "lang"), rank="rank")
    return ranked.select(*HOUR_COLUMNS, "lang", "name", "views", F.col("rank").cast("int").alias("rank"))


def daily_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten pages per language for every stored day."""
    return ranking.daily_top_pages(page_counts(spark, folder), 10)


def daily_page_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily roll-up per page, written as a table partitioned by day."""
    rollup = rollups.daily_page_totals(page_counts(spark, folder))
    out = fresh_path(spark, "daily-page-totals")
    write_table(rollup, out, partition_by=DAY_COLUMNS, rebalance=True)
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ("lang", "name")]
        + [T.StructField(c, T.LongType()) for c in ("views", "bytes", "rows")]
        + [T.StructField(c, T.StringType()) for c in DAY_COLUMNS]
    )
    back = spark.read.schema(schema).parquet(out)
    return back.select(*DAY_COLUMNS, "lang", "name", "views", "bytes", "rows")


def language_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Views, distinct pages and rows per hour and language."""
    return rollups.language_hourly_totals(page_counts(spark, folder))


def language_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Views, bytes, distinct pages and rows per language."""
    return rollups.language_totals(page_counts(spark, folder))


def top_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages ranked by total views."""
    return rollups.top_languages(page_counts(spark, folder)).select(
        "lang", "views", F.col("rank").cast("int").alias("rank")
    )


def bytes_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, views and bytes per view per day and language."""
    return rollups.bytes_by_language(page_counts(spark, folder))


def hour_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One health row per stored hour."""
    return rollups.hour_summary(page_counts(spark, folder))


def missing_hours_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clock hours inside the store's span that hold no rows."""
    return missing_hours(page_counts(spark, folder))


def repeated_hour_loads_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hours loaded more than once."""
    return repeated_hour_loads(page_counts(spark, folder))


def trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, the ten pages that grew most into the last stored day."""
    return trends.trending_pages(page_counts(spark, folder)).select(
        "lang", "name", "views_prev", "views_curr", "growth", F.col("rank").cast("int").alias("rank")
    )


def hourly_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Page-hours with at least ten times the page's average hourly views."""
    return trends.hourly_spikes(page_counts(spark, folder)).select(
        "lang", "name", *HOUR_COLUMNS, "views", "avg_views", "ratio"
    )


def new_pages_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Pages seen for the first time, per language and day."""
    return trends.new_pages_daily(page_counts(spark, folder))


def top_page_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series of each language's all-time top ten pages."""
    return trends.top_page_hourly_series(page_counts(spark, folder)).select(
        "lang", "name", *HOUR_COLUMNS, "views"
    )


def approx_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top ten pages per language in bounded memory."""
    return approx.approx_top_pages(page_counts(spark, folder))


def approx_distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct pages per day and language."""
    return approx.approx_distinct_pages(page_counts(spark, folder))


def approx_view_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 of page totals per language."""
    return approx.approx_view_quantiles(page_counts(spark, folder))


def forecast_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day view forecasts for each language's top ten pages."""
    return forecast.forecast_page_views(page_counts(spark, folder))


def language_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's views and share of all views, per day."""
    return rollups.language_daily_share(page_counts(spark, folder))


def page_active_hours(spark: SparkSession, folder: str) -> DataFrame:
    """How many stored hours each page appears in, with its first and last hour."""
    return rollups.page_active_hours(page_counts(spark, folder))


def top10_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive hours in which a page stays in its language's hourly top ten."""
    return trends.top_streaks(page_counts(spark, folder), 10)


def page_view_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of sustained traffic per page, to find events rather than single spikes."""
    return trends.page_view_sessions(page_counts(spark, folder))


def cache_working_set(spark: SparkSession, folder: str) -> DataFrame:
    """How many pages a cache must hold for half and nine tenths of a language's views."""
    return titles.working_set(ranking.page_totals(page_counts(spark, folder)))


def title_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Search-box index: the most viewed pages for the first letters typed."""
    return titles.title_suggestions(ranking.page_totals(page_counts(spark, folder)))


def decoded_page_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Views per page with percent-escaped spellings added up."""
    return titles.decoded_page_totals(page_counts(spark, folder))


def top10_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most viewed pages per language for every range of stored days, from written roll-ups."""
    runs = fresh_path(spark, "run-totals")
    write_run_totals(page_counts(spark, folder), runs)
    return top_pages_of_all_ranges(spark, runs)


def traffic_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The hour at which each page's traffic most clearly changed its level for good."""
    return shifts.traffic_shifts(page_counts(spark, folder))


def misspelt_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Rarely viewed misspelt titles with the much more viewed page that readers meant."""
    return misspellings.misspelt_titles(page_counts(spark, folder))


def pages_moving_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of different languages whose hourly traffic rises and falls together."""
    return together.pages_moving_together(page_counts(spark, folder))


def title_families(spark: SparkSession, folder: str) -> DataFrame:
    """Title beginnings that hold at least a hundredth of their language's views."""
    return families.title_families(page_counts(spark, folder))


def returning_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pages of every range of days, and how many also had views in the days before."""
    sketches = fresh_path(spark, "name-sketches")
    write_name_sketches(page_counts(spark, folder), sketches)
    return returning_pages_of_sketches(spark, sketches)


def pack_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compressed text archive of the store, one line per page and day with the views of every hour."""
    out = fresh_path(spark, "day-archive")
    write_day_archive(page_counts(spark, folder), out)
    return read_day_archive(spark, out)
