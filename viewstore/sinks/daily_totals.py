"""Daily page totals kept beside the store, and brought up to date after loads.

The totals are a Parquet table partitioned by day.  With each day goes the
state of the store files that it was computed from, so a refresh finds every day
whose files have changed since, whichever job changed them, and recomputes only
those.  A refresh that dies halfway is made up for by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstore.operators.joins import join_small, materialize
from viewstore.operators.rollups import daily_page_totals
from viewstore.schema import DAY_COLUMNS
from viewstore.sources.store import LIVE_AREA, has_live_area, hadoop_path, read_store

# States of days; a later row of a day outdates the earlier ones.
_STATES = "_states"
_STATE_SCHEMA = "year string, month string, day string, state string, version long"
TOTALS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("lang", "name")]
    + [T.StructField(c, T.LongType()) for c in ("views", "bytes", "rows")]
    + [T.StructField(c, T.StringType()) for c in DAY_COLUMNS]
)


def refresh_daily_totals(spark: SparkSession, root: str, totals: str) -> DataFrame:
    """Bring the daily totals under ``totals`` in line with the store under ``root``.

    The first run computes every day.  Later ones read, and write, only days in
    which a store file came, went or changed; the files of other days stay as
    they are.  A day left without rows gets an empty file.  Returns the labels
    of the recomputed days.
    """
    root, totals = root.rstrip("/"), totals.rstrip("/")
    known = _known_states(spark, totals)
    version = (known.agg(F.max("version")).first()[0] or 0) + 1
    latest = known.groupBy(*DAY_COLUMNS).agg(F.max_by("state", "version").alias("known"))
    changed = materialize(
        _store_states(spark, root).join(latest, list(DAY_COLUMNS), "full")
        .where(~F.col("state").eqNullSafe(F.col("known"))).select(*DAY_COLUMNS, "state")
    )
    # One row per changed day.
    days = sorted(tuple(row)[:3] for row in changed.collect())
    if not days:
        return changed.select(*DAY_COLUMNS)
    # The span bounds what is listed; the join bounds what is read within it.
    span = read_store(spark, root, first_hour="".join(days[0]) + "000000", last_hour="".join(days[-1]) + "999999")
    labels = [F.struct(*(F.lit(label) for label in day)) for day in days]
    rows = daily_page_totals(span.where(F.struct(*DAY_COLUMNS).isin(labels)))
    (
        rows.select(*TOTALS_SCHEMA.names).hint("rebalance", *DAY_COLUMNS)
        .write.partitionBy(*DAY_COLUMNS).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(totals)
    )
    emptied = join_small(changed, span.select(*DAY_COLUMNS).distinct(), list(DAY_COLUMNS), "left_anti")
    for day in emptied.collect():
        folder = "/".join(f"{column}={day[column]}" for column in DAY_COLUMNS)
        nothing = spark.createDataFrame([], TOTALS_SCHEMA).drop(*DAY_COLUMNS)
        nothing.write.mode("overwrite").parquet(f"{totals}/{folder}")
    changed.withColumn("version", F.lit(version).cast("long")).coalesce(1).write.mode("append").parquet(f"{totals}/{_STATES}")
    return changed.select(*DAY_COLUMNS)


def read_daily_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The daily totals: ``year, month, day, lang, name, views, bytes, rows``."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(totals).select(*DAY_COLUMNS, "lang", "name", "views", "bytes", "rows")


def _known_states(spark: SparkSession, totals: str) -> DataFrame:
    path, fs = hadoop_path(spark, f"{totals}/{_STATES}")
    if not fs.exists(path):
        return spark.createDataFrame([], _STATE_SCHEMA)
    return spark.read.schema(_STATE_SCHEMA).parquet(f"{totals}/{_STATES}")


def _store_states(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored day with a digest of its files' names, sizes and times.

    The binary file source lists files without opening them.
    """
    folders = [root] + ([f"{root}/{LIVE_AREA}"] if has_live_area(spark, root) else [])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folders)
    label = lambda column: F.regexp_extract("path", rf"/{column}=([^/]*)/", 1).alias(column)
    file = F.concat_ws("|", "path", F.col("length").cast("string"), F.unix_micros("modificationTime").cast("string"))
    return (
        files.select(*(label(c) for c in DAY_COLUMNS), file.alias("file"))
        .groupBy(*DAY_COLUMNS).agg(F.sha2(F.array_join(F.array_sort(F.collect_list("file")), "\n"), 256).alias("state"))
    )
