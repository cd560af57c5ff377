"""Lasting shifts: the hour at which a page's traffic changed its level for good.

Every cut of the time line is judged by comparing all hours before it with all
hours after it (a Pettitt test).  An hour adds to a cut's score the number of
hours with more views than it minus those with fewer, so the scores are running
sums over the hours; hours without the page all add the same.  The highest score
therefore lies right beside an hour in which the page was viewed, and only those
hours are ever looked at, however long the time line is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstore.functions.hours import hour_start_utc
from viewstore.operators.joins import join_small, materialize

# Rows of the store for each task that sorts whole pages; a task's memory grows with them.
ROWS_PER_TASK = 500_000


def numbered_clock_hours(store: DataFrame) -> DataFrame:
    """The clock hours with any row, numbered from 0: ``(clock, hour_no, hour_start)``.

    One row per hour, so a single window can number them.
    """
    clock = F.concat("year", "month", "day", F.substring("hour", 1, 2))
    part = lambda start, length: F.substring("clock", start, length)
    return (
        store.select(clock.alias("clock")).distinct()
        .withColumn("hour_no", F.row_number().over(Window.orderBy("clock")).cast("long") - 1)
        .withColumn("hour_start", hour_start_utc(part(1, 4), part(5, 2), part(7, 2), part(9, 2)))
    )


def page_hours(store: DataFrame, hours: DataFrame) -> DataFrame:
    """Views per page and numbered clock hour: ``(lang, name, hour_no, views)``."""
    clock = F.concat("year", "month", "day", F.substring("hour", 1, 2))
    sums = store.groupBy("lang", "name", clock.alias("clock")).agg(F.sum("views").alias("views"))
    return join_small(sums, hours.select("clock", "hour_no"), "clock").drop("clock")


def whole_pages(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` dealt out by page, to more tasks the more of the ``n_rows`` there are."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))
    return rows.repartition(tasks, "lang", "name")


def traffic_shifts(store: DataFrame) -> DataFrame:
    """Each page's clearest lasting change of level, with how sure it is.

    ``strength`` counts the pairs of an hour before and an hour after the shift
    in which the later one has more views, less those in which it has fewer.
    The earliest of equally strong cuts counts.  Pages without any such
    difference are left out.
    """
    hours = materialize(numbered_clock_hours(store))
    n = hours.count()
    by_page = Window.partitionBy("lang", "name")
    rank = lambda order: F.rank().over(by_page.orderBy(order)) - 1
    absent = n - F.count("*").over(by_page)
    positive, negative = (F.count_if(test).over(by_page) for test in (F.col("views") > 0, F.col("views") < 0))
    so_far = by_page.orderBy("hour_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = (
        whole_pages(page_hours(store, hours), store.count())
        .withColumns({"fewer": rank(F.col("views").asc()), "more": rank(F.col("views").desc()), "absent": absent,
                      "per_absent_hour": positive - negative, "total": F.sum("views").over(by_page)})
        .withColumn("adds", F.col("more") - F.col("fewer") + F.when(F.col("views") > 0, -F.col("absent"))
                    .when(F.col("views") < 0, F.col("absent")).otherwise(0))
        .withColumns({"seen": F.count("*").over(so_far), "added": F.sum("adds").over(so_far), "views_so_far": F.sum("views").over(so_far)})
    )

    def at(cut, strength, views_before):
        # The greatest is the strongest cut, of equal ones the earliest; ``cut`` is the number of hours before it.
        found = F.struct(F.abs(strength).alias("size"), (-cut).alias("earlier"), cut.alias("cut"),
                         strength.alias("strength"), views_before.alias("views_before"))
        return F.when((cut > 0) & (cut < n), found)

    hour_no, per_hour = F.col("hour_no"), F.col("per_absent_hour")
    before = at(hour_no, F.col("added") - F.col("adds") + (hour_no - F.col("seen") + 1) * per_hour, F.col("views_so_far") - F.col("views"))
    after = at(hour_no + 1, F.col("added") + (hour_no + 1 - F.col("seen")) * per_hour, F.col("views_so_far"))
    # Grouped like the windows, so the rows are not sorted once more.
    shifts = (
        scored.select("lang", "name", "total", F.greatest(before, after).alias("at"))
        .groupBy("lang", "name").agg(F.max("total").alias("total"), F.max("at").alias("best"))
        .select("lang", "name", "total", "best.cut", "best.strength", "best.views_before").where("strength <> 0")
    )
    chance = 2 * F.exp(-6 * F.pow(F.col("strength").cast("double"), 2) / (float(n) ** 3 + float(n) ** 2))
    return join_small(shifts, hours.select(F.col("hour_no").alias("cut"), "hour_start"), "cut").select(
        "lang", "name", F.col("hour_start").alias("shift_hour"), "strength", F.least(F.lit(1.0), chance).alias("p_value"),
        (F.col("views_before") / F.col("cut")).alias("avg_before"),
        ((F.col("total") - F.col("views_before")) / (n - F.col("cut"))).alias("avg_after"),
    )
