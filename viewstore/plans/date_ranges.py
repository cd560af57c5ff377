"""The most viewed pages of any range of days, from roll-ups of doubling length.

Besides the totals of each day, the totals of every aligned run of 2, 4, 8, ...
days are stored.  A range of any length is then the sum of a few runs that don't
overlap, at most two of each length, and the hourly rows are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstore.operators.joins import join_small, materialize
from viewstore.operators.ranking import page_totals, top_pages
from viewstore.schema import DAY_COLUMNS

_SCHEMA = "lang string, name string, views long, level int, slot long"
_RUN = ["level", "slot"]
_RANGE = ["first_day", "last_day"]


def day_number(year: Column, month: Column, day: Column) -> Column:
    return F.unix_date(F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))).cast("long")


def write_run_totals(store: DataFrame, path: str) -> None:
    """Write the page totals of all aligned runs of days under ``path``.

    ``level`` ``k`` holds runs of ``2^k`` days; run ``slot`` starts at day
    ``slot * 2^k`` of the Unix calendar.  Each level is added up from the one
    below, until one run is as long as the whole store.
    """
    spark = store.sparkSession
    number = day_number(*(F.col(c) for c in DAY_COLUMNS))
    runs = page_totals(store.withColumn("slot", number), by=("slot", "lang", "name")).withColumn("level", F.lit(0))
    _append(runs, path)
    first, last = _level(spark, path, 0).agg(F.min("slot"), F.max("slot")).first()
    for level in range(1, 0 if first is None else (last - first + 1).bit_length()):
        below = _level(spark, path, level - 1).withColumn("slot", F.shiftright("slot", 1))
        _append(page_totals(below, by=("slot", "lang", "name")).withColumn("level", F.lit(level)), path)


def read_run_totals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path)


def _level(spark: SparkSession, path: str, level: int) -> DataFrame:
    return read_run_totals(spark, path).where(F.col("level") == level)


def _append(runs: DataFrame, path: str) -> None:
    runs.hint("rebalance", *_RUN).write.partitionBy(*_RUN).mode("append").parquet(path)


def _cover(first: Column, last: Column, levels: int) -> Column:
    """The runs that make up the days ``first`` to ``last``, as an array of structs.

    On each level a range can stick out over the pairs of the level above by
    one run at either end.
    """
    runs = []
    for level in range(levels):
        start = F.shiftright(first + (2**level - 1), level)
        end = F.shiftright(last + 1, level)
        run = lambda slot: F.struct(F.lit(level).alias("level"), slot.alias("slot"))
        runs.append(F.when((start % 2 == 1) & (start < end), run(start)))
        runs.append(F.when((end % 2 == 1) & (start + start % 2 < end), run(end - 1)))
    return F.filter(F.array(*runs), lambda run: run.isNotNull())


def top_pages_between(spark: SparkSession, path: str, first: dt.date, last: dt.date, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages per language from day ``first`` to ``last``.

    Reads only the folders of the runs that make up the range.
    """
    start, end = ((day - dt.date(1970, 1, 1)).days for day in (first, last))
    if end < start:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    cover = spark.range(1).select(_cover(F.lit(start), F.lit(end), (end - start + 1).bit_length()).alias("runs")).first().runs
    chosen = [(F.col("level") == run.level) & (F.col("slot") == run.slot) for run in cover]
    wanted = chosen[0]
    for condition in chosen[1:]:
        wanted = wanted | condition
    ranked = top_pages(page_totals(read_run_totals(spark, path).where(wanted)), k, rank="rank")
    return ranked.select("lang", F.col("rank").cast("int").alias("rank"), "name", "views")


def top_pages_of_all_ranges(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages per language for every range of stored days.

    ``(first_day, last_day, lang, rank, name, views)``.  Most pages are too
    rarely viewed for any list, and never meet the ranges:

    1. The leading pages of a range's runs are added up over the range.  Its
       list can't end below the ``k``-th of these totals.
    2. To reach that total, a page needs at least an equal share of it in one
       of the runs.  Only pages with such a run are added up and ranked.
    """
    runs = read_run_totals(spark, path)
    days = sorted(row.slot for row in runs.where("level = 0").select("slot").distinct().collect())
    if not days:
        return spark.createDataFrame([], "first_day date, last_day date, lang string, rank int, name string, views long")
    later = F.filter(F.array(*(F.lit(day) for day in days)), lambda day: day >= F.col("first_day"))
    ranges = spark.createDataFrame([(day,) for day in days], "first_day long").select("first_day", F.explode(later).alias("last_day"))
    levels = (days[-1] - days[0] + 1).bit_length()
    cover = materialize(
        ranges.withColumn("runs", _cover(F.col("first_day"), F.col("last_day"), levels))
        .select(*_RANGE, F.size("runs").alias("parts"), F.explode("runs").alias("run")).select(*_RANGE, "parts", "run.*")
    )

    def totals(pages: DataFrame) -> DataFrame:
        """Range totals of ``pages``: ``(first_day, last_day, lang, name)``."""
        parts = pages.join(cover.drop("parts"), _RANGE)
        return page_totals(parts.join(runs, [*_RUN, "lang", "name"]), by=(*_RANGE, "lang", "name"))

    leaders = materialize(top_pages(runs, k, partition_by=(*_RUN, "lang")).select(*_RUN, "lang", "name"))
    sure = top_pages(totals(leaders.join(cover, _RUN).select(*_RANGE, "lang", "name").distinct()), k, partition_by=(*_RANGE, "lang"))
    least = sure.groupBy(*_RANGE, "lang").agg(F.when(F.count("*") == k, F.min("views")).alias("least"))
    # Below zero, or in a short list, every page counts.
    share = F.when(F.col("least") > 0, F.ceil(F.col("least") / F.col("parts")) - 1).otherwise(F.lit(-(2**63)))
    needed = materialize(cover.join(least, _RANGE).select(*_RANGE, *_RUN, "lang", share.alias("share")))
    lowest = needed.groupBy(*_RUN, "lang").agg(F.min("share").alias("lowest"))
    hopeful = join_small(runs, lowest, [*_RUN, "lang"]).where("views >= lowest").drop("lowest")
    pages = join_small(hopeful, needed, [*_RUN, "lang"]).where("views >= share").select(*_RANGE, "lang", "name").distinct()
    ranked = top_pages(totals(pages), k, partition_by=(*_RANGE, "lang"), rank="rank")
    return ranked.select(
        *(F.date_from_unix_date(F.col(day).cast("int")).alias(day) for day in _RANGE),
        "lang", F.col("rank").cast("int").alias("rank"), "name", "views",
    )
