"""The three page filters and the language filter on titles they disagree on."""

import pytest

from viewstore.operators.filters import drop_matching, drop_namespaced, drop_prefixes, keep_languages

# title, colon filter keeps, regex filter keeps, prefix filter keeps
TITLES = [
    ("Main_Page", True, True, True),
    ("Special:Search", False, False, False),
    ("special:Search", False, False, True),
    ("Spezial:Suche", False, False, True),
    ("User_talk:Example", False, False, True),
    ("Star_Trek:_Voyager", False, False, True),
    ("404_error/", True, True, False),
    ("404Xerror", True, True, True),
    ("Special%3ARandom", True, True, True),
    ("a :b", False, True, True),
    ("a\n:b", False, True, True),
    ("a\u0085:b", False, True, True),
    ("Talk:", False, False, False),
    (":", False, False, True),
]


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(t[0],) for t in TITLES], "name string")


@pytest.mark.parametrize("index,page_filter", [(1, drop_namespaced), (2, drop_matching), (3, drop_prefixes)])
def test_filter_table(titles, index, page_filter):
    kept = {r.name for r in page_filter(titles).collect()}
    assert kept == {t[0] for t in TITLES if t[index]}


def test_keep_languages(spark):
    df = spark.createDataFrame([("en",), ("en.b",), ("EN",), ("en ",), ("es",), ("af",), (None,)], "lang string")
    assert sorted(r.lang for r in keep_languages(df).collect()) == ["af", "en", "es"]


def test_colon_filter_pushed_to_scan(spark, sf001):
    from viewstore.plans.tables import page_counts

    plan = drop_namespaced(page_counts(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "StringContains(name,:)" in plan
