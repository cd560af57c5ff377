"""How many distinct pages any range of days had, and how many it shares with the days before.

Distinct counts don't add up over days, but sketches of the names do.  One small
sketch per language and day is stored; unions and intersections of them answer
every range without the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstore.plans.date_ranges import day_number
from viewstore.schema import DAY_COLUMNS

# 2^14 names a sketch: the standard error of a union is 0.8%.
SKETCH_SIZE = 14
_SKETCHES = "lang string, day long, names binary"


def write_name_sketches(store: DataFrame, path: str, mode: str = "append") -> None:
    """Write one sketch of the page names per language and day; for new days, just append theirs.

    A day given again is counted once, so reloading it with further rows is fine.
    """
    day = day_number(*(F.col(c) for c in DAY_COLUMNS))
    # The letter keeps empty names, which a sketch would skip.
    names = F.theta_sketch_agg(F.concat(F.lit("n"), "name"), SKETCH_SIZE).alias("names")
    store.groupBy("lang", day.alias("day")).agg(names).write.mode(mode).parquet(path)


def returning_pages(spark: SparkSession, path: str) -> DataFrame:
    """Estimates for every range of stored days: ``first_day, last_day, lang, est_pages, est_kept``.

    ``est_pages`` is the number of distinct pages, ``est_kept`` how many of them
    were also viewed in the same number of stored days right before; it is null
    where fewer are stored.
    """
    sketches = spark.read.schema(_SKETCHES).parquet(path)
    days = sorted(row.day for row in sketches.select("day").distinct().collect())
    if not days:
        return spark.createDataFrame([], "first_day date, last_day date, lang string, est_pages double, est_kept double")
    numbers = spark.createDataFrame(list(enumerate(days)), "number long, day long")
    numbered = sketches.join(F.broadcast(numbers), "day").drop("day")
    # Each day adds its sketch to every run of days that holds it.
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("number"))).alias("first")
    ends = F.explode(F.sequence(F.col("number"), F.lit(len(days) - 1).cast("long"))).alias("last")
    runs = (
        numbered.select("lang", "names", "number", starts).select("lang", "names", "first", ends)
        .groupBy("first", "last", "lang").agg(F.theta_union_agg("names", SKETCH_SIZE).alias("names"))
    )
    length = F.col("last") - F.col("first") + 1
    before = runs.select("lang", (F.col("last") + 1).alias("first"), (F.col("last") + length).alias("last"), F.col("names").alias("earlier"))
    kept = F.when(F.col("earlier").isNull(), 0.0).otherwise(
        F.theta_sketch_estimate(F.theta_intersection("names", "earlier")).cast("double")
    )
    date = lambda number, name: F.date_from_unix_date(F.get(F.array(*map(F.lit, days)), number).cast("int")).alias(name)
    return runs.join(before, ["lang", "first", "last"], "left").select(
        date(F.col("first"), "first_day"), date(F.col("last"), "last_day"), "lang",
        F.theta_sketch_estimate("names").cast("double").alias("est_pages"), F.when(F.col("first") >= length, kept).alias("est_kept"),
    )
