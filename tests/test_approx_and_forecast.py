"""Sketch-based answers against exact ones, and forecasts on held-out days."""

import math
import random

from pyspark.sql import functions as F

from viewstore.operators.approx import approx_distinct_pages, approx_top_pages, approx_view_quantiles
from viewstore.operators.forecast import forecast_page_views
from viewstore.operators.ranking import page_totals
from viewstore.plans.tables import page_counts


def _check_top_bounds(store, approx_rows, eps=0.01):
    totals = {}
    for r in page_totals(store).collect():
        totals.setdefault(r.lang, {})[r.name] = r.views
    by_lang = {}
    for r in approx_rows:
        by_lang.setdefault(r.lang, []).append(r)
    assert set(by_lang) == set(totals)
    for lang, pages in totals.items():
        t = sum(pages.values())
        ordered = sorted(pages.values(), reverse=True)
        v10 = ordered[min(9, len(ordered) - 1)]
        got = by_lang[lang]
        assert len(got) <= 10
        names = {r.name for r in got}
        for name, views in pages.items():
            if views >= v10 + eps * t:
                assert name in names, (lang, name)
        for r in got:
            assert pages[r.name] >= v10 - eps * t
            assert abs(r.est_views - pages[r.name]) <= eps * t


def test_approx_top_pages_bounds(spark, sf001, odd):
    for folder in (sf001, odd):
        store = page_counts(spark, folder)
        _check_top_bounds(store, approx_top_pages(store).collect())


def test_approx_top_pages_small_capacity_skew(spark):
    rng = random.Random(11)
    rows = [("hot", f"p{rng.randint(0, 5000)}", rng.randint(0, 20)) for _ in range(30000)]
    rows += [("hot", "Leader", 400) for _ in range(50)] + [("cold", f"c{i}", i) for i in range(40)]
    store = spark.createDataFrame(rows, "lang string, name string, views long").repartition(9)
    _check_top_bounds(store, approx_top_pages(store, capacity=100).collect())


def test_approx_distinct_pages_within_5_percent(spark, sf001):
    store = page_counts(spark, sf001)
    exact = {
        (r.year, r.month, r.day, r.lang): r.n
        for r in store.groupBy("year", "month", "day", "lang").agg(F.count_distinct("name").alias("n")).collect()
    }
    est = {(r.year, r.month, r.day, r.lang): r.est_pages for r in approx_distinct_pages(store).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf001):
    store = page_counts(spark, sf001)
    totals = {}
    for r in page_totals(store).collect():
        totals.setdefault(r.lang, []).append(r.views)
    for r in approx_view_quantiles(store).collect():
        t = sorted(totals[r.lang])
        n = len(t)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            a = max(1, math.ceil((q - 0.01) * n))
            b = min(n, math.ceil((q + 0.01) * n))
            assert t[a - 1] <= value <= t[b - 1]


def test_forecast_on_made_up_history(spark):
    rows = []
    for d in range(1, 8):
        for h in range(24):
            rows.append(("en", "Rising", 10 * d + h % 2, 1, "2024", "03", f"{d:02d}", f"{h:02d}0000"))
            if (d, h) != (7, 5):  # one stored hour lacks this page: it had no views then
                rows.append(("en", "Flat", 24, 1, "2024", "03", f"{d:02d}", f"{h:02d}0000"))
    store = spark.createDataFrame(rows, "lang string, name string, views long, bytes long, year string, "
                                        "month string, day string, hour string")
    got = {r.name: r for r in forecast_page_views(store).collect()}
    daily = [sum(10 * d + h % 2 for h in range(24)) for d in range(1, 8)]
    assert math.isclose(got["Rising"].trend_views, daily[-1] + (daily[1] - daily[0]))
    assert math.isclose(got["Rising"].forecast_views, sum(daily) / 7)
    assert math.isclose(got["Flat"].forecast_views, 24 * (24 * 7 * 24 - 24) / (7 * 24))
    assert got["Rising"].forecast_day == "2024-03-08"
    assert got["Rising"].history_hours == 7 * 24


def test_forecast_handles_missing_store_hours(spark):
    rows = [("en", "Flat", 24, 1, "2024", "03", f"{d:02d}", f"{h:02d}0000")
            for d in range(1, 4) for h in range(24) if (d, h) != (2, 7)]
    store = spark.createDataFrame(rows, "lang string, name string, views long, bytes long, year string, "
                                        "month string, day string, hour string")
    row = forecast_page_views(store, history_days=3).first()
    assert row.history_hours == 71
    assert math.isclose(row.forecast_views, 24 * 24)


def test_forecast_beats_naive_on_held_out_day(spark, sf001):
    store = page_counts(spark, sf001)
    predicted = {(r.lang, r.name): r for r in forecast_page_views(store, as_of="20240310").collect()}
    actual = {
        (r.lang, r.name): r.views
        for r in store.where("year||month||day = '20240310'").groupBy("lang", "name").agg(F.sum("views").alias("views")).collect()
    }
    assert predicted
    model_error = sum(abs(r.forecast_views - actual.get(k, 0)) for k, r in predicted.items())
    naive_error = sum(abs(r.last_day_views - actual.get(k, 0)) for k, r in predicted.items())
    zero_error = sum(abs(actual.get(k, 0)) for k in predicted)
    assert model_error < naive_error < zero_error
