"""Title beginnings and distinct pages of day ranges against plain sets."""

import datetime as dt
import random

from pyspark.sql import functions as F

from viewstore.operators.families import title_families
from viewstore.operators.ranking import page_totals
from viewstore.plans.reach import returning_pages, write_name_sketches
from viewstore.plans.tables import page_counts
from viewstore.schema import STORE_SCHEMA
from viewstore.sinks.day_archive import read_day_archive, unpack_hours, write_day_archive


def families(totals, one_in):
    """Every beginning of every name, from the longest to the shortest."""
    free, whole, found = set(totals), sum(totals.values()), set()
    for length in range(max(map(len, totals)), 0, -1):
        reported = []
        for start in {name[:length] for name in totals if len(name) >= length}:
            covered = [name for name in totals if name.startswith(start)]
            own = sum(totals[name] for name in covered if name in free)
            if own * one_in >= whole:
                reported += covered
                found.add((start, own, sum(totals[name] for name in covered), len(covered)))
        free -= set(reported)
    return found


def test_families_match_all_beginnings(spark):
    draw = random.Random(6)
    stems = ["List_of_", "List_of_rivers_in_", "Ä", "𝔘ni", "a" * 70]
    totals = {draw.choice(stems) + "".join(draw.choices("abc_", k=draw.randrange(1, 6))): draw.randrange(-3, 60) for _ in range(300)}
    rows = [("x", name, views, 1, "2024", "03", "01", "000000") for name, views in totals.items()]
    rows += [("idle", "A", 0, 1, "2024", "03", "01", "000000")]
    got = title_families(spark.createDataFrame(rows, STORE_SCHEMA), one_in=20)
    want = {("x", *row) for row in families({name: views for name, views in totals.items() if views > 0}, 20)}
    assert {tuple(r) for r in got.collect()} == want
    assert title_families(spark.createDataFrame([], STORE_SCHEMA)).isEmpty()


def test_families_never_share_views(spark, sf001):
    store = page_counts(spark, sf001)
    own = {r.lang: r.own for r in title_families(store).groupBy("lang").agg({"own_views": "sum"}).withColumnRenamed("sum(own_views)", "own").collect()}
    totals = page_totals(store).where("views > 0").groupBy("lang").sum("views").collect()
    assert all(own.get(lang, 0) <= views for lang, views in totals) and own


def test_distinct_pages_of_all_ranges(spark, data_dir, tmp_path):
    store = page_counts(spark, f"{data_dir}/sf0.1")
    write_name_sketches(store, f"{tmp_path}/names")
    names = {}
    for row in store.select("lang", "name", "year", "month", "day").distinct().collect():
        names.setdefault(dt.date(int(row.year), int(row.month), int(row.day)), {}).setdefault(row.lang, set()).add(row.name)
    days = sorted(names)
    union = lambda lang, some: set().union(*(names[day].get(lang, ()) for day in some))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in returning_pages(spark, f"{tmp_path}/names").collect()}
    checked = 0
    for i in range(len(days)):
        for j in range(i, len(days)):
            length = j - i + 1
            for lang in {lang for day in days[i : j + 1] for lang in names[day]}:
                here = union(lang, days[i : j + 1])
                pages, kept = got[days[i], days[j], lang]
                assert abs(pages - len(here)) <= 0.05 * len(here)
                if i < length:
                    assert kept is None
                else:
                    earlier = union(lang, days[i - length : i])
                    assert abs(kept - len(here & earlier)) <= 0.05 * len(here | earlier)
                checked += 1
    assert checked == len(got)


def test_day_archive_holds_every_hour(spark, odd, tmp_path):
    store = page_counts(spark, odd)
    write_day_archive(store, f"{tmp_path}/archive")
    back = unpack_hours(read_day_archive(spark, f"{tmp_path}/archive"))
    hourly = store.groupBy("year", "month", "day", F.substring("hour", 1, 2).alias("hour"), "lang", "name").agg(F.sum("views").alias("views"))
    assert back.exceptAll(hourly).isEmpty() and hourly.exceptAll(back).isEmpty()
