"""A trending list per language in which older views fade and expire.

Each batch adds up its views per page and clock hour and stores the sums by hour
in the stream's checkpoint.  Then the pages are scored anew from the hours that
have not expired: with every new hour all scores fall by the same factor, but
expired hours hit pages differently, so the last list alone can't tell which
pages move up.  Expired hours are never read again, however long the stream runs,
and sums stored since its last start are deleted.

Each batch writes its list as a snapshot of its own.  A replayed batch writes the
same sums and the same list again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewstore.functions.hours import hour_start_utc
from viewstore.operators.filters import PageFilter, drop_namespaced
from viewstore.sources.store import hadoop_path
from viewstore.streaming.running_top import newest_snapshot
from viewstore.streaming.source import read_dump_stream
from viewstore.streaming.starting import start_query

_SNAPSHOT = "lang string, rank int, name string, score double"
_SUMS = "lang string, name string, views long, clock int, batch_id long"
# A batch writes at most this many files into each hour.
_FILES_PER_HOUR = 4


def fading_scores(sums: DataFrame, latest: int, half_life: int, expire_after: int) -> DataFrame:
    """Scores per page from its views per ``clock``, an hour counted from 1970, as of hour ``latest``.

    Views of ``a`` hours before it count ``2^(-a / half_life)``, and nothing from
    ``expire_after`` hours on.
    """
    age = F.lit(latest) - F.col("clock")
    faded = F.col("views") * F.pow(F.lit(2.0), -age / half_life)
    return sums.where(F.col("clock") > latest - expire_after).groupBy("lang", "name").agg(F.sum(faded).alias("score"))


def start_fading_top(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    k: int = 10,
    half_life: int = 12,
    expire_after: int = 72,
    page_filter: PageFilter = drop_namespaced,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping the ``k`` trending pages per language of files landing under ``landing``.

    ``half_life`` and ``expire_after`` are in hours.  Every delivery counts,
    redeliveries included, in whatever order they land.  ``state_partitions`` is
    the number of tasks that add up a batch.
    """
    sums_path = f"{checkpoint.rstrip('/')}/hourly_sums"
    rows = read_dump_stream(spark, landing, max_files_per_trigger).transform(page_filter)
    start = hour_start_utc(F.col("year"), F.col("month"), F.col("day"), F.substring("hour", 1, 2))
    rows = rows.select(
        "lang", "name", "views", (F.unix_seconds(start) / 3600).cast("int").alias("clock"),
        F.pmod(F.xxhash64("lang", "name"), F.lit(_FILES_PER_HOUR)).alias("salt"),
    )
    # Folders of sums that this stream wrote since it started, with their hours.
    written = {}

    def refresh(landed: DataFrame, batch_id: int) -> None:
        (
            landed.repartition("clock", "salt").groupBy("clock", "salt", "lang", "name").agg(F.sum("views").alias("views"))
            .select("lang", "name", "views", "clock", F.lit(batch_id).cast("long").alias("batch_id"))
            .write.partitionBy("clock", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(sums_path)
        )
        written.update((folder, _clock(folder)) for folder in _folders(spark, f"{sums_path}/clock=*/batch_id={batch_id}"))
        hours = {_clock(folder): folder for folder in _folders(spark, f"{sums_path}/clock=*")}
        if not hours:
            return
        latest = max(hours)
        fresh = [folder for clock, folder in hours.items() if clock > latest - expire_after]
        sums = spark.read.schema(_SUMS).option("basePath", sums_path).parquet(*fresh)
        order = Window.partitionBy("lang").orderBy(F.round("score", 6).desc(), "name")
        top = fading_scores(sums, latest, half_life, expire_after).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        top.select("lang", "rank", "name", "score").write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
        for folder in [folder for folder, clock in written.items() if clock <= latest - expire_after]:
            path, fs = hadoop_path(spark, folder)
            fs.delete(path, True)
            del written[folder]

    return start_query(spark, rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh), state_partitions=state_partitions)


def fading_top(spark: SparkSession, out: str) -> DataFrame:
    """The newest list: ``(lang, rank, name, score)``."""
    return newest_snapshot(spark, out, schema=_SNAPSHOT)


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    path, fs = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def _clock(folder: str) -> int:
    """The hour of a folder at or below ``clock=<hour>``."""
    return int(folder.rsplit("/clock=", 1)[1].split("/")[0])
