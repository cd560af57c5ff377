"""A compact text archive: one line per page and day that keeps the views of every hour.

A line is ``lang name views hours``, separated by single spaces.  ``hours`` has a
letter for each clock hour with rows (A for 00 up to X for 23), followed by the
hour's views: ``A12C3`` is 12 views at 00 and 3 at 02.  Each day is a folder of
gzip files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstore.schema import DAY_COLUMNS

_LINES = "value string, year string, month string, day string"
# Only the name could hold a space.
_FIELDS = r"(?s)\A([^ ]*) (.*) (-?[0-9]+) ([^ ]+)\z"


def pack_days(store: DataFrame) -> DataFrame:
    """One row per page and day: ``year, month, day, lang, name, views, hours``."""
    page_day = [*DAY_COLUMNS, "lang", "name"]
    by_hour = store.groupBy(*page_day, F.substring("hour", 1, 2).alias("clock")).agg(F.sum("views").alias("views"))
    letter = F.char(F.col("clock").cast("int") + ord("A"))
    # At most 24 entries, in the order of their hours.
    entry = F.struct("clock", F.concat(letter, F.col("views").cast("string")).alias("text"))
    hours = F.array_join(F.array_sort(F.collect_list(entry))["text"], "").alias("hours")
    return by_hour.groupBy(*page_day).agg(F.sum("views").alias("views"), hours)


def write_day_archive(store: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the archive of ``store`` under ``path``, a folder for each day.

    Line breaks end a line, so titles can't hold any; dump titles never do.
    """
    packed = pack_days(store)
    line = F.concat_ws(" ", "lang", "name", F.col("views").cast("string"), "hours").alias("value")
    (
        packed.select(line, *DAY_COLUMNS).hint("rebalance", *DAY_COLUMNS)
        .write.partitionBy(*DAY_COLUMNS).option("compression", "gzip").mode(mode).text(path)
    )


def read_day_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's rows, as ``pack_days`` made them."""
    field = lambda number: F.regexp_extract("value", _FIELDS, number)
    lines = spark.read.schema(_LINES).option("lineSep", "\n").text(path)
    return lines.select(
        *DAY_COLUMNS, field(1).alias("lang"), field(2).alias("name"), field(3).cast("long").alias("views"), field(4).alias("hours")
    )


def unpack_hours(packed: DataFrame) -> DataFrame:
    """Views per clock hour again: ``year, month, day, hour, lang, name, views``, the hour in two digits."""
    entry = F.explode(F.regexp_extract_all("hours", F.lit("([A-X]-?[0-9]+)"), 1)).alias("entry")
    hour = F.lpad((F.ascii("entry") - ord("A")).cast("string"), 2, "0").alias("hour")
    return packed.select(*DAY_COLUMNS, "lang", "name", entry).select(
        *DAY_COLUMNS, hour, "lang", "name", F.substring("entry", 2, 20).cast("long").alias("views")
    )
