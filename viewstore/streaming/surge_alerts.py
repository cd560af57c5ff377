"""Alerts for pages that surge, kept right while dump files land and are corrected.

The stream is the list of landed files, so that an empty redelivery is seen
too.  Each batch adds up its files' views per page and stores them by clock
hour, then works out the alerts of those hours anew from the latest delivery
of every path.  A batch overwrites only its own sums and the alerts of its
hours, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewstore.functions.hours import dump_base_name, hour_labels_from_name, hour_start_utc
from viewstore.operators.filters import PageFilter, drop_namespaced
from viewstore.operators.joins import join_small, materialize
from viewstore.sources.deliveries import latest_per_path
from viewstore.sources.dumps import valid_lines
from viewstore.streaming.starting import start_query

# Landed files lie at <landing>/<delivery number>/dumps/...; later deliveries of a path have larger numbers.
_DELIVERY = r"[0-9]+/dumps/.+\z"
_FILE = ["file_id", "path"]
_FILES = "file_id long, path string, delivered_at timestamp, clock string, batch_id long"
_SUMS = "file_id long, path string, lang string, name string, views long, clock string, batch_id long"
_ALERTS = "lang string, name string, views long, avg_views double, clock string"


def hourly_averages(store: DataFrame) -> DataFrame:
    """``(lang, name, avg_views)``: each page's views per clock hour of the store."""
    hours = store.select("year", "month", "day", F.substring("hour", 1, 2)).distinct().count()
    return store.groupBy("lang", "name").agg((F.sum("views") / F.lit(max(hours, 1))).alias("avg_views"))


def start_surge_alerts(
    spark: SparkSession,
    landing: str,
    history: DataFrame,
    out: str,
    checkpoint: str,
    least_views: int = 1_000,
    times_average: float = 10.0,
    page_filter: PageFilter = drop_namespaced,
    max_files_per_trigger: int = 1_000,
) -> StreamingQuery:
    """Start watching files that land under ``landing``, a folder or glob.

    A page has an alert for a clock hour in which all its files together give
    it ``least_views`` views or more and ``times_average`` times its average in
    the store rows ``history``; unknown pages have an average of 0.
    """
    averages = materialize(hourly_averages(history))
    listing = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFileAge", "36500d").option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(landing).select("path", "modificationTime")
    )

    def refresh(landed: DataFrame, batch_id: int) -> None:
        # No more files than a trigger takes.
        files = landed.collect()
        if not files:
            return
        location = F.col("path")
        arrived = spark.createDataFrame(files, landed.schema).select(
            *_delivery(location), F.col("modificationTime").alias("delivered_at"), _clock(dump_base_name(location)).alias("clock"),
        )
        _put(arrived, batch_id, f"{out}/files")
        text = spark.read.text([file.path for file in files], lineSep="\n").select(
            F.col("value").alias("line"), *_delivery(F.col("_metadata.file_path")),
        )
        rows = valid_lines(text, "line", keep=_FILE).transform(page_filter)
        sums = rows.groupBy(*_FILE, "lang", "name").agg(F.sum("views").alias("views"))
        _put(sums.withColumn("clock", _clock(dump_base_name(F.col("path")))), batch_id, f"{out}/sums")

        clocks = [row.clock for row in arrived.select("clock").distinct().collect()]
        read = lambda schema, name: spark.read.schema(schema).parquet(f"{out}/{name}").where(F.col("clock").isin(clocks))
        winners = latest_per_path(read(_FILES, "files")).select(*_FILE)
        totals = materialize(
            join_small(read(_SUMS, "sums"), winners, _FILE)
            .groupBy("clock", "lang", "name").agg(F.sum("views").alias("views")).where(F.col("views") >= least_views)
        )
        # Only the averages of pages with enough views leave the large side.
        known = join_small(averages, totals.select("lang", "name").distinct(), ["lang", "name"])
        alerts = (
            totals.join(known, ["lang", "name"], "left").withColumn("avg_views", F.coalesce("avg_views", F.lit(0.0)))
            .where(F.col("views") >= times_average * F.col("avg_views"))
        )
        # A row without a page for each hour, so that withdrawn alerts are overwritten too.
        hours = arrived.select("clock").distinct()
        (
            alerts.unionByName(hours, allowMissingColumns=True).select("lang", "name", "views", "avg_views", "clock")
            .repartition("clock").write.partitionBy("clock")
            .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{out}/alerts")
        )

    return start_query(spark, listing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh))


def surge_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts as of the last batch: ``(hour_start, lang, name, views, avg_views)``."""
    part = lambda start, length: F.substring("clock", start, length)
    return spark.read.schema(_ALERTS).parquet(f"{out}/alerts").where("lang IS NOT NULL").select(
        hour_start_utc(part(1, 4), part(5, 2), part(7, 2), part(9, 2)).alias("hour_start"),
        "lang", "name", "views", "avg_views",
    )


def _delivery(location: Column) -> list[Column]:
    """``file_id`` and ``path`` of a landed file."""
    place = F.regexp_extract(location, _DELIVERY, 0)
    return [F.substring_index(place, "/", 1).cast("long").alias("file_id"), F.substring(place, F.locate("/", place) + 1, F.length(place)).alias("path")]


def _clock(base_name: Column) -> Column:
    """``YYYYMMDDHH`` of a dump file's name."""
    return F.substring(F.concat(*hour_labels_from_name(base_name).values()), 1, 10)


def _put(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch's rows by clock hour; the same batch again replaces them.

    New files mostly belong to one or two hours, whose rows several tasks share.
    """
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "clock")
        .write.partitionBy("clock", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    )
