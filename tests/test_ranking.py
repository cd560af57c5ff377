"""Top-k, ties, full rankings and the distributed row numbering."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from viewstore.operators.numbering import number_rows
from viewstore.operators.ranking import (
    order_by_language_total,
    page_totals,
    rank_all_pages,
    rank_dense,
    sort_pages,
    top_pages,
)

VIEWS = [100, 90, 80, 70, 60, 50, 40, 30, 20, 10, 10, 10, 5, 1]


def _tie_pages(spark, views):
    rows = [("xx", f"P{i + 1:02d}", v) for i, v in enumerate(views)]
    rows += [("yy", "A", 3), ("yy", "B", 2), ("yy", "C", 1)]
    return spark.createDataFrame(rows, "lang string, name string, views long")


def test_top_k_keeps_small_languages(spark):
    got = top_pages(_tie_pages(spark, VIEWS), 10).collect()
    assert sorted(r.name for r in got if r.lang == "xx") == [f"P{i:02d}" for i in range(1, 11)]
    assert sorted(r.name for r in got if r.lang == "yy") == ["A", "B", "C"]


def test_ties_use_dense_rank(spark):
    got = top_pages(_tie_pages(spark, VIEWS), 10, ties=True).collect()
    assert sorted(r.name for r in got if r.lang == "xx") == [f"P{i:02d}" for i in range(1, 13)]
    changed = [100, 100] + VIEWS[2:]
    got = top_pages(_tie_pages(spark, changed), 10, ties=True).collect()
    assert sorted(r.name for r in got if r.lang == "xx") == [f"P{i:02d}" for i in range(1, 14)]
    plain = top_pages(_tie_pages(spark, changed), 10).collect()
    assert sorted(r.name for r in plain if r.lang == "xx") == [f"P{i:02d}" for i in range(1, 11)]


def test_top_k_plans_window_group_limit(spark, sf001):
    from viewstore.plans.tables import page_counts

    plan = top_pages(page_totals(page_counts(spark, sf001)), 10)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def _skewed(spark, n=20000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", "d.e", "z"])
        rows.append((lang, f"p{i}", rng.randint(-1, 50)))
    rows.append(("tiny", "only", 5))
    return spark.createDataFrame(rows, "lang string, name string, views long").repartition(13)


def test_number_rows_matches_window(spark):
    df = _skewed(spark)
    order = [F.col("views").desc(), F.col("name").asc()]
    got = {(r.lang, r.name): r.pos for r in number_rows(df, order, partition_by=["lang"]).collect()}
    window = Window.partitionBy("lang").orderBy(*order)
    expected = {(r.lang, r.name): r.pos for r in df.withColumn("pos", F.row_number().over(window)).collect()}
    assert got == expected
    total = {(r.lang, r.name): r.pos for r in number_rows(df, [F.col("lang"), *order]).collect()}
    assert sorted(total.values()) == list(range(1, df.count() + 1))


def test_rank_all_and_dense(spark):
    totals = _skewed(spark, 5000, seed=3)
    ranked = {(r.lang, r.name): r.rank for r in rank_all_pages(totals).collect()}
    window = Window.partitionBy("lang").orderBy(F.col("views").desc(), F.col("name"))
    assert ranked == {(r.lang, r.name): r.k for r in totals.withColumn("k", F.row_number().over(window)).collect()}
    dense = {(r.lang, r.name): r.rank for r in rank_dense(totals).collect()}
    dense_window = Window.partitionBy("lang").orderBy(F.col("views").desc())
    assert dense == {(r.lang, r.name): r.k for r in totals.withColumn("k", F.dense_rank().over(dense_window)).collect()}


def test_sort_pages_positions(spark):
    totals = _skewed(spark, 3000, seed=5)
    got = [(r.lang, r.views, r.name) for r in sorted(sort_pages(totals).collect(), key=lambda r: r.pos)]
    assert got == sorted((r.lang, r.views, r.name) for r in totals.collect())


def test_order_by_language_total(spark):
    report = spark.createDataFrame(
        [("a", "x", 5), ("a", "y", 4), ("b", "z", 9), ("c", "w", 9)], "lang string, name string, views long"
    )
    rows = sorted(order_by_language_total(report).collect(), key=lambda r: r.pos)
    assert [(r.lang, r.name, r.lang_total, r.pos) for r in rows] == [
        ("a", "x", 9, 1),
        ("a", "y", 9, 2),
        ("b", "z", 9, 3),
        ("c", "w", 9, 4),
    ]


def test_full_ranking_plan_has_no_per_language_window(spark, sf001):
    from viewstore.plans.tables import page_counts

    ranked = rank_all_pages(page_totals(page_counts(spark, sf001)))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "windowspecdefinition(lang" not in plan
    assert "Python" not in plan
