"""A running top-k per language over every dump line seen so far.

Running totals per page live in the streaming state store (kept in the
checkpoint), and each micro-batch delivers only the pages whose totals
changed (update mode).  The new top list of a language is the top ``k`` of
its previous list and its changed pages, ranked with the same
``WindowGroupLimit`` plan as the batch report, so a trigger costs the size of
the changes, not of the state.

That shortcut is exact while the ``k``-th place of a language does not move
down: every other page then still ranks below it.  It can move down only when
negative counts lower a listed total; for those languages the totals are
read in full from the state store as of the previous batch, overlaid with
the changes, and ranked again.

Each batch writes its list as a snapshot partitioned by ``batch_id``; a batch
rewrites only its own partition, so a replayed batch produces the same
snapshot again.  ``latest_snapshot`` reads the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewstore.operators.filters import PageFilter, drop_namespaced
from viewstore.operators.ranking import top_pages
from viewstore.sources.store import hadoop_path
from viewstore.streaming.source import read_dump_stream
from viewstore.streaming.starting import start_query

_SNAPSHOT = "lang string, name string, views bigint, rank int"
_KEY = ["lang", "name"]


def newest_snapshot(spark: SparkSession, out: str, before: int | None = None, schema: str = _SNAPSHOT) -> DataFrame:
    """The snapshot of the latest batch (before the given one), found by folder name."""
    pattern, fs = hadoop_path(spark, f"{out.rstrip('/')}/batch_id=*")
    batches = [int(status.getPath().getName().split("=")[1]) for status in fs.globStatus(pattern) or []]
    batches = [batch for batch in batches if before is None or batch < before]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out.rstrip('/')}/batch_id={max(batches)}")


def _ranked_below(new_views, new_name, old_views, old_name):
    return (new_views < old_views) | ((new_views == old_views) & (new_name > old_name))


def _snapshot_writer(spark: SparkSession, out: str, checkpoint: str, k: int):
    def write(changes: DataFrame, batch_id: int) -> None:
        # The changes feed several steps; caching them avoids re-running the
        # micro-batch, and a lost cache block is recomputed from the batch.
        changes = changes.select("lang", "name", F.col("views").cast("bigint").alias("views")).persist()
        try:
            previous = newest_snapshot(spark, out, before=batch_id)
            unchanged = previous.select("lang", "name", "views").join(changes.select(*_KEY), _KEY, "left_anti")
            top = top_pages(unchanged.unionByName(changes), k, rank="rank")

            old_kth = previous.where(F.col("rank") == k).select(
                "lang", F.col("views").alias("ov"), F.col("name").alias("on"))
            new_kth = top.where(F.col("rank") == k).select("lang", F.col("views").alias("nv"), F.col("name").alias("nn"))
            moved = old_kth.join(new_kth, "lang", "left").where(
                F.col("nv").isNull() | _ranked_below(F.col("nv"), F.col("nn"), F.col("ov"), F.col("on"))
            )
            # At most one row per language reaches the driver.
            langs = [r.lang for r in moved.select("lang").collect()]
            if batch_id > 0 and langs:
                state = spark.read.format("statestore").option("batchId", batch_id - 1).load(checkpoint)
                totals = state.select(F.col("key.lang").alias("lang"), F.col("key.name").alias("name"),
                                      F.col("value.sum").cast("bigint").alias("views"))
                totals = totals.where(F.col("lang").isin(langs)).join(changes.select(*_KEY), _KEY, "left_anti")
                redo = totals.unionByName(changes.where(F.col("lang").isin(langs)))
                top = top.where(~F.col("lang").isin(langs)).unionByName(top_pages(redo, k, rank="rank"))
            (
                top.select("lang", "name", "views", F.col("rank").cast("int").alias("rank"),
                           F.lit(batch_id).cast("bigint").alias("batch_id"))
                .write.partitionBy("batch_id")
                .mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .parquet(out)
            )
        finally:
            changes.unpersist()

    return write


def start_running_top(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    k: int = 10,
    page_filter: PageFilter = drop_namespaced,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping the top ``k`` pages per language of files landing under ``landing``."""
    rows = read_dump_stream(spark, landing, max_files_per_trigger, with_hour=False).transform(page_filter)
    totals = rows.groupBy("lang", "name").agg(F.sum("views").alias("views"))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_writer(spark, out, checkpoint, k))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return start_query(spark, writer, state_partitions=state_partitions)


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest top list written by ``start_running_top`` (empty before the first)."""
    return newest_snapshot(spark, out).select("lang", "name", "views")
