"""Page totals, rankings and top-k reports.

``page_totals`` is a partial + final hash aggregate.  ``top_pages`` keeps a
literal ``rank <= k`` directly above the window so the planner inserts a
``WindowGroupLimit``: every task keeps at most ``k`` rows per language before
the shuffle on ``lang``, which bounds the work of a hot language.  Full
rankings (no ``k``) go through ``number_rows`` instead of a per-language
window.

Ties are broken by title ascending (byte order of UTF-8, i.e. code point
order), which makes every ranking reproducible.  ``dense_rank`` rankings keep
ties on purpose and have no tie-breaker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstore.operators.joins import join_small, materialize
from viewstore.operators.numbering import number_rows
from viewstore.schema import DAY_COLUMNS, MAIN_PAGE


def page_totals(df: DataFrame, alias: str = "views", by: Sequence[str] = ("lang", "name")) -> DataFrame:
    """Sum ``views`` per page (``by`` columns), repeated rows and hours included."""
    return df.groupBy(*by).agg(F.sum("views").alias(alias))


def top_pages(
    totals: DataFrame,
    k: int = 10,
    ties: bool = False,
    partition_by: Sequence[str] = ("lang",),
    rank: str | None = None,
) -> DataFrame:
    """The ``k`` most viewed rows of each group.

    Without ``ties`` rows are numbered by views descending then title, so a
    group returns ``min(k, rows)`` rows.  With ``ties`` every row whose views
    are among the ``k`` highest distinct values is returned.  ``rank`` names a
    column that keeps the position; otherwise it is dropped.
    """
    column = rank or "_rank"
    if ties:
        # Rank the distinct totals, not the pages: any number may share one.
        window = Window.partitionBy(*partition_by).orderBy(F.col("views").desc())
        totals = materialize(totals)
        levels = totals.select(*partition_by, "views").distinct().withColumn(column, F.row_number().over(window))
        ranked = join_small(totals, levels.where(F.col(column) <= k), [*partition_by, "views"])
        ranked = ranked.select(*totals.columns, column)
        return ranked if rank else ranked.drop(column)
    window = Window.partitionBy(*partition_by).orderBy(F.col("views").desc(), F.col("name").asc())
    position = F.row_number().over(window)
    ranked = totals.withColumn(column, position).where(F.col(column) <= k)
    return ranked if rank else ranked.drop(column)


def daily_top_pages(store: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages of each language and stored day, with their rank."""
    totals = page_totals(store, by=(*DAY_COLUMNS, "lang", "name"))
    ranked = top_pages(totals, k, partition_by=(*DAY_COLUMNS, "lang"), rank="rank")
    return ranked.select(*DAY_COLUMNS, "lang", "name", "views", F.col("rank").cast("int").alias("rank"))


def changed_ranks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pages whose rank or views differ between two daily top lists.

    The old or new values are null where the page isn't in that list.
    """
    keys = [*DAY_COLUMNS, "lang", "name"]
    values = lambda side: [F.col(name).alias(f"{side}_{name}") for name in ("rank", "views")]
    both = before.select(*keys, *values("old")).unionByName(after.select(*keys, *values("new")), allowMissingColumns=True)
    columns = ["old_rank", "new_rank", "old_views", "new_views"]
    merged = both.groupBy(*keys).agg(*(F.max(name).alias(name) for name in columns))
    same = F.col("old_rank").eqNullSafe(F.col("new_rank")) & F.col("old_views").eqNullSafe(F.col("new_views"))
    return merged.where(~same)


def rank_all_pages(totals: DataFrame) -> DataFrame:
    """Number every page 1..n within its language (views desc, then title)."""
    ranked = number_rows(
        totals, [F.col("views").desc(), F.col("name").asc()], partition_by=["lang"], position="rank"
    )
    return ranked.select("lang", "name", "views", F.col("rank").cast("int").alias("rank"))


def rank_dense(totals: DataFrame) -> DataFrame:
    """Dense rank of every page by total views within its language.

    Distinct ``(lang, views)`` values are numbered with ``number_rows`` and
    joined back: broadcast while the number of distinct values is small,
    otherwise a shuffle join in which adaptive execution splits a key that
    many pages share.
    """
    totals = materialize(totals)
    values = totals.select("lang", "views").distinct()
    levels = number_rows(values, [F.col("views").desc()], partition_by=["lang"], position="rank")
    return join_small(totals, levels, ["lang", "views"]).select(
        "lang", "name", "views", F.col("rank").cast("int").alias("rank")
    )


def sort_pages(totals: DataFrame, descending: bool = False) -> DataFrame:
    """All page totals with ``pos``, their place in lang, views, name order."""
    views = F.col("views").desc() if descending else F.col("views").asc()
    ordered = number_rows(totals, [F.col("lang").asc(), views, F.col("name").asc()], position="pos")
    return ordered.select("lang", "name", "views", "pos")


def order_by_language_total(report: DataFrame) -> DataFrame:
    """Order a top-k report so languages with the most reported views come first.

    ``lang_total`` sums the reported rows of each language.  The input is a
    top-k report (at most k rows per language), so the single ordered window
    that assigns ``pos`` handles a bounded number of rows.
    """
    with_total = report.withColumn("lang_total", F.sum("views").over(Window.partitionBy("lang")))
    order = Window.orderBy(
        F.col("lang_total").desc(), F.col("lang").asc(), F.col("views").desc(), F.col("name").asc()
    )
    return with_total.withColumn("pos", F.row_number().over(order).cast("bigint")).select(
        "lang", "name", "views", "lang_total", "pos"
    )


def cross_language_pages(store: DataFrame, k: int = 10, exclude: Sequence[str] = (MAIN_PAGE,)) -> DataFrame:
    """Titles in the top ``k`` of several languages, without ``exclude`` titles.

    ``langs`` counts the languages whose top list holds the title and
    ``views`` sums its totals in those languages.
    """
    kept = store.where(~F.col("name").isin(list(exclude))) if exclude else store
    tops = top_pages(page_totals(kept), k)
    return tops.groupBy("name").agg(
        F.count(F.lit(1)).alias("langs"), F.sum("views").alias("views")
    )


def top_pages_sql(spark: SparkSession, totals: DataFrame, k: int = 10, view: str = "page_totals") -> DataFrame:
    """The top-k report written in SQL over a registered view of page totals."""
    totals.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT lang, name, views
        FROM (SELECT lang, name, views,
                     row_number() OVER (PARTITION BY lang ORDER BY views DESC, name) AS rank
              FROM {view}) ranked
        WHERE rank <= {int(k)}
        """
    )
