"""Invariants of totals and rankings on random inputs with hot keys and odd rows."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewstore.operators.ranking import page_totals, rank_all_pages, top_pages

SCHEMA = "lang string, name string, views long"

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["en", "en.b", "de", "x"]),
        st.sampled_from(["Main_Page", "A", "B", "a", "Ä", "A:b", "404_error/", " :", "q\"t"]),
        st.integers(min_value=-1, max_value=50),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, k=st.integers(min_value=1, max_value=5), parts=st.integers(min_value=1, max_value=7))
def test_totals_and_top_k(spark, rows, k, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    totals = page_totals(df)
    assert totals.agg(F.sum("views")).first()[0] == sum(r[2] for r in rows)
    expected = {}
    for lang, name, views in rows:
        expected[(lang, name)] = expected.get((lang, name), 0) + views
    top = top_pages(totals, k).collect()
    for lang in {r[0] for r in rows}:
        pages = sorted(((-v, n) for (l, n), v in expected.items() if l == lang))
        assert sorted((r.name for r in top if r.lang == lang)) == sorted(n for _, n in pages[:k])


def test_input_partitioning_changes_nothing(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["en", "de", "fr"]), f"p{rng.randint(0, 300)}", rng.randint(0, 9)) for _ in range(3000)]
    results = []
    for parts in (1, 3, 16):
        df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        results.append(sorted(tuple(r) for r in rank_all_pages(page_totals(df)).collect()))
    assert results[0] == results[1] == results[2]


def test_join_small_above_the_broadcast_bound(spark):
    from viewstore.operators.joins import join_small

    big = spark.createDataFrame([(i % 7, i) for i in range(100)], "k long, v long")
    small = spark.createDataFrame([(k, f"s{k}") for k in range(5)], "k long, s string")
    for limit in (1, 1000):
        joined = join_small(big, small, "k", row_limit=limit)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" if limit == 1000 else "SortMergeJoin") in plan
        assert sorted(tuple(r) for r in joined.collect()) == sorted(
            (i % 7, i, f"s{i % 7}") for i in range(100) if i % 7 < 5
        )


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, k=st.integers(min_value=1, max_value=4))
def test_top_k_with_ties_against_plain_ranking(spark, rows, k):
    totals = page_totals(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.lang, r.name) for r in top_pages(totals, k, ties=True).collect())
    sums = {}
    for lang, name, views in rows:
        sums[(lang, name)] = sums.get((lang, name), 0) + views
    expected = []
    for lang in {lang for lang, _ in sums}:
        levels = sorted({v for (l, _), v in sums.items() if l == lang}, reverse=True)[:k]
        expected += [(l, n) for (l, n), v in sums.items() if l == lang and v in levels]
    assert got == sorted(expected)
