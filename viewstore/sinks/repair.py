"""Undoing loads that went wrong, in the store itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstore.functions.predicates import has_colon
from viewstore.operators.joins import join_small, materialize
from viewstore.schema import HOUR_COLUMNS, STORE_COLUMNS, STORE_SCHEMA
from viewstore.sinks.store_writer import empty_hours, overwrite_hours
from viewstore.sources.store import read_store_table


def repair_store(spark: SparkSession, root: str, files_per_hour: int = 4) -> DataFrame:
    """Drop namespace pages and the extra copies of hours loaded more than once.

    An hour was loaded as often as its least repeated row occurs.  A row that
    occurs ``n`` times in an hour loaded ``c`` times is kept ``n / c`` times,
    rounded up, so rows repeated within one load stay repeated and no distinct
    row disappears.  Only damaged hours are rewritten, and a repaired store has
    none.  Rows that a stream added stay as they are.  Returns the labels of
    the repaired hours with ``copies``, null where no row was left.
    """
    rows = read_store_table(spark, root)
    namespaced = F.coalesce(has_colon(F.col("name")), F.lit(False))
    times = F.count(F.lit(1)).alias("times")
    damaged = materialize(
        rows.groupBy(*STORE_COLUMNS).agg(times)
        .groupBy(*HOUR_COLUMNS).agg(F.min(F.when(~namespaced, F.col("times"))).alias("copies"), F.max(namespaced).alias("namespaced"))
        .where("copies > 1 OR namespaced").select(*HOUR_COLUMNS, "copies")
    )
    # One label set per damaged hour.
    folders = ["/".join(f"{column}={hour[column]}" for column in HOUR_COLUMNS) for hour in damaged.collect()]
    if not folders:
        return damaged
    root = root.rstrip("/")
    hurt = spark.read.schema(STORE_SCHEMA).option("basePath", root).parquet(*(f"{root}/{folder}" for folder in folders))
    kept = (
        join_small(hurt.where(~namespaced), damaged, list(HOUR_COLUMNS))
        .groupBy(*STORE_COLUMNS, "copies").agg(times)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("times") / F.col("copies")).cast("int"))))
    )
    overwrite_hours(kept, root, files_per_hour)
    empty_hours(damaged.where("copies IS NULL"), root, streamed=False)
    return damaged
