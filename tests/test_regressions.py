"""Rows that must not get lost, on a few made-up rows each."""

from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from viewstore.operators.approx import approx_distinct_pages, approx_top_pages
from viewstore.operators.forecast import forecast_page_views
from viewstore.operators.quality import missing_hours
from viewstore.operators.ranking import top_pages
from viewstore.operators.titles import decoded_title
from viewstore.schema import STORE_SCHEMA


def row(name="A", views=1, day="01", hour="000000", lang="en", month="03"):
    return (lang, name, views, 10, "2024", month, day, hour)


def store(spark, *rows):
    return spark.createDataFrame(list(rows), STORE_SCHEMA)


def test_pages_without_views_are_top_pages_too(spark):
    got = approx_top_pages(store(spark, row("A", 0), row("B", 0)))
    assert {r.name for r in got.collect()} == {"A", "B"}


def test_an_empty_name_is_a_distinct_page(spark):
    assert approx_distinct_pages(store(spark, row(""), row("B"))).collect()[0].est_pages == 2


def test_leaders_without_recent_views_are_forecast(spark):
    got = forecast_page_views(store(spark, row("Old", 100, "01"), row("New", 5, "20")))
    assert {r.name: r.forecast_views > 0 for r in got.collect()} == {"Old": False, "New": True}


def test_hours_skipped_by_daylight_saving_keep_their_label(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = missing_hours(store(spark, row(day="10", hour="010000"), row(day="10", hour="040000"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert sorted(r.hh for r in got) == ["02", "03"]


def test_ties_beyond_k_pages_are_kept(spark):
    totals = spark.range(50).select(F.lit("en").alias("lang"), F.col("id").cast("string").alias("name"), F.lit(7).alias("views"))
    assert top_pages(totals, 1, ties=True).count() == 50


@pytest.mark.parametrize("name", ["a%20b", "%2525", "100%", "%zz+_", "%c3%a9", "é%C3", "%EF%BF%BD", "�%41", "%FF", "plain", ""])
def test_titles_decode_like_bytes(spark, name):
    try:
        expected = unquote_to_bytes(name).decode()
    except UnicodeDecodeError:
        expected = name
    assert spark.createDataFrame([(name,)], "name string").select(decoded_title(F.col("name"))).first()[0] == expected
