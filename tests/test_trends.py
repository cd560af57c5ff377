"""Trend and redelivery operators on small made-up tables with edge cases."""

import datetime as dt

from viewstore.operators.quality import redelivery_diff
from viewstore.operators.ranking import cross_language_pages
from viewstore.operators.trends import hourly_spikes, new_pages_daily, trending_pages

STORE = "lang string, name string, views long, bytes long, year string, month string, day string, hour string"


def _store(spark, rows):
    return spark.createDataFrame(rows, STORE)


def test_trending_pages_defaults_to_last_day(spark):
    rows = [
        ("en", "Up", 1, None, "2024", "03", "09", "000000"),
        ("en", "Up", 5, None, "2024", "03", "10", "000000"),
        ("en", "New", 4, None, "2024", "03", "10", "010000"),
        ("en", "Tie", 4, None, "2024", "03", "10", "000001"),
        ("en", "Down", 9, None, "2024", "03", "09", "000000"),
        ("en", "Down", 2, None, "2024", "03", "10", "000000"),
        ("en", "Old", 100, None, "2024", "03", "01", "000000"),
    ]
    got = [tuple(r) for r in trending_pages(_store(spark, rows)).orderBy("rank").collect()]
    assert got == [("en", "New", 0, 4, 4, 1), ("en", "Tie", 0, 4, 4, 2), ("en", "Up", 1, 5, 4, 3)]


def test_hourly_spikes(spark):
    rows = [("en", "Calm", 10, 1, "2024", "03", "01", f"{h:02d}0000") for h in range(20)]
    rows += [("en", "Burst", 1, 1, "2024", "03", "01", f"{h:02d}0000") for h in range(19)]
    rows += [("en", "Burst", 2000, 1, "2024", "03", "01", "190000"), ("en", "Zero", 0, 1, "2024", "03", "01", "000000")]
    got = [(r.name, r.hour, r.views) for r in hourly_spikes(_store(spark, rows)).collect()]
    assert got == [("Burst", "190000", 2000)]


def test_new_pages_daily(spark):
    rows = [
        ("en", "A", 1, 1, "2024", "03", "01", "000000"),
        ("en", "A", 1, 1, "2024", "03", "02", "000000"),
        ("en", "B", 1, 1, "2024", "03", "02", "000000"),
        ("en.b", "A", 1, 1, "2024", "03", "02", "000000"),
    ]
    got = sorted(tuple(r) for r in new_pages_daily(_store(spark, rows)).collect())
    assert got == [("2024", "03", "01", "en", 1), ("2024", "03", "02", "en", 1), ("2024", "03", "02", "en.b", 1)]


def test_cross_language_pages_leaves_out_main_page(spark):
    rows = [(lang, name, v, 1, "2024", "03", "01", "000000")
            for lang in ("en", "de") for name, v in (("Main_Page", 100), ("Main_page", 5), ("Shared", 7))]
    got = sorted(tuple(r) for r in cross_language_pages(_store(spark, rows)).collect())
    assert got == [("Main_page", 2, 10), ("Shared", 2, 14)]


def test_redelivery_diff_with_empty_redelivery(spark):
    def at(h):
        return dt.datetime(2024, 3, 1, h, tzinfo=dt.timezone.utc)

    deliveries = spark.createDataFrame(
        [(1, "p1", at(1)), (2, "p1", at(2)), (3, "p2", at(1)), (4, "p2", at(3)), (5, "p2", at(2)), (6, "p3", at(1))],
        "file_id long, path string, delivered_at timestamp",
    )
    lines = spark.createDataFrame(
        [(1, 1, "en A 1 1"), (2, 1, "en B 2 2"), (3, 3, "en A 1 1"), (4, 3, "en A 1 1"),
         (5, 4, "en A 2 1"), (6, 5, "en Z 9 9"), (7, 6, "en Q 1 1"), (8, 4, "bad line")],
        "line_id long, file_id long, line string",
    )
    got = sorted(tuple(r) for r in redelivery_diff(deliveries, lines).collect())
    assert got == [("p1", "en", "A", 1, None), ("p1", "en", "B", 2, None)]
