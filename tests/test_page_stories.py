"""Date ranges, lasting shifts and misspelt titles on small stores made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from viewstore.operators import misspellings
from viewstore.operators.misspellings import misspelt_titles
from viewstore.operators.shifts import ROWS_PER_TASK, traffic_shifts, whole_pages
from viewstore.plans.date_ranges import top_pages_between, top_pages_of_all_ranges, write_run_totals
from viewstore.schema import STORE_SCHEMA


def store(spark, rows):
    """Rows of ``(lang, name, views, day, hour)`` in March 2024."""
    return spark.createDataFrame(
        [(lang, name, views, 1, "2024", "03", f"{day:02}", f"{hour:02}0000") for lang, name, views, day, hour in rows], STORE_SCHEMA
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_ranges_with_gaps_and_negative_views(spark, tmp_path):
    draw = random.Random(1)
    rows = [(draw.choice("ab"), f"p{draw.randrange(9)}", draw.randrange(-20, 40), day, 0)
            for day in (1, 2, 3, 5, 6, 7, 8, 11, 12, 20) for _ in range(12)]
    path = f"{tmp_path}/runs"
    write_run_totals(store(spark, rows), path)
    got = {tuple(r) for r in top_pages_of_all_ranges(spark, path, k=3).collect()}
    want, days = set(), sorted({r[3] for r in rows})
    for first in days:
        for last in (d for d in days if d >= first):
            for lang in "ab":
                sums = {}
                for _, name, views, *_ in (r for r in rows if r[0] == lang and first <= r[3] <= last):
                    sums[name] = sums.get(name, 0) + views
                best = sorted((-v, n) for n, v in sums.items())[:3]
                want |= {(dt.date(2024, 3, first), dt.date(2024, 3, last), lang, i, n, -v) for i, (v, n) in enumerate(best, 1)}
    assert got == want
    one = {tuple(r) for r in top_pages_between(spark, path, dt.date(2024, 3, 2), dt.date(2024, 3, 11), k=3).collect()}
    assert one == {r[2:] for r in want if r[:2] == (dt.date(2024, 3, 2), dt.date(2024, 3, 11))}
    with pytest.raises(ValueError):
        top_pages_between(spark, path, dt.date(2024, 3, 2), dt.date(2024, 3, 1))


def test_a_single_range_reads_only_its_runs(spark, tmp_path):
    path = f"{tmp_path}/runs"
    write_run_totals(store(spark, [("a", "p", 1, day, 0) for day in range(1, 17)]), path)
    ranked = top_pages_between(spark, path, dt.date(2024, 3, 3), dt.date(2024, 3, 13))
    assert [r.views for r in ranked.collect()] == [11]
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "slot" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_empty_stores(spark, tmp_path):
    nothing = store(spark, [])
    write_run_totals(nothing, f"{tmp_path}/runs")
    assert top_pages_of_all_ranges(spark, f"{tmp_path}/runs").isEmpty()
    assert traffic_shifts(nothing).isEmpty() and misspelt_titles(nothing).isEmpty()


def test_shifts_match_a_comparison_of_all_hours(spark):
    draw = random.Random(2)
    pages = {f"p{i}": {h: draw.randrange(-2, 5) for h in range(24) if draw.random() < 0.5} for i in range(30)}
    pages |= {"risen": dict.fromkeys(range(15, 24), 9), "steady": dict.fromkeys(range(24), 3), "none": {4: 0}}
    rows = [("a", name, views, 1, hour) for name, series in pages.items() for hour, views in series.items()]
    want = {}
    for name, series in pages.items():
        x = [series.get(h, 0) for h in range(24)]
        scores = [sum((b > a) - (b < a) for a in x[:cut] for b in x[cut:]) for cut in range(1, 24)]
        best = max(scores, key=abs)
        if best:
            want[name] = (scores.index(best) + 1, best)
    got = {r.name: (r.shift_hour.hour, r.strength) for r in traffic_shifts(store(spark, rows)).collect()}
    assert got == want and got["risen"] == (15, 135)


def test_more_rows_go_to_more_tasks_page_by_page(spark):
    rows = store(spark, [("a", f"p{i % 40}", 1, 1, i // 40) for i in range(400)])
    dealt = whole_pages(rows, 50 * ROWS_PER_TASK)
    assert dealt.rdd.getNumPartitions() == 50
    places = dealt.withColumn("task", F.spark_partition_id()).groupBy("name").agg(F.count_distinct("task").alias("tasks"))
    assert {r.tasks for r in places.collect()} == {1}


@pytest.mark.parametrize("short", [30, 7])
def test_misspelt_titles_match_all_pairs(spark, monkeypatch, short):
    """With a small limit most names are found by their pieces."""
    monkeypatch.setattr(misspellings, "SHORT", short)
    draw, names = random.Random(3), {"Ärger_im_Süden", "𝔘nicode_𝔗itle", "short", "aaaaaaaa"}
    for name in ["Grand_Theft_Auto", "Zürich_Hbf", "Abcdefg", *names]:
        for _ in range(25):
            letters = list(name)
            for _ in range(draw.randrange(1, 4)):
                at = draw.randrange(len(letters))
                letters[at : at + draw.randrange(2)] = draw.choice(["", "x", "é", letters[at]])
            names.add("".join(letters) or "x")
    views = {name: draw.choice([0, 1, 2, 15, 30, 200, 4000]) for name in sorted(names)}
    want = set()
    for name, v in views.items():
        near = [(edit_distance(name, other), -w, other) for other, w in views.items()
                if min(len(name), len(other)) >= 6 and v > 0 and w >= 10 * v and other != name]
        near = [n for n in near if n[0] <= 2]
        if near:
            distance, w, other = min(near)
            want.add(("a", name, other, distance, v, -w))
    got = misspelt_titles(store(spark, [("a", n, v, 1, 0) for n, v in views.items()] + [("b", "Abcdefg", 1, 1, 0)]))
    assert {tuple(r) for r in got.collect()} == want and len(want) > 30
