"""Continuous ingest: dump files -> the store, exactly once.

Valid, colon-free lines of each new file are appended to the store through
Spark's file sink, partitioned by year/month/day/hour.  The sink commits a
log entry per micro-batch, so a batch that failed half-way is never visible
and a restart from the checkpoint neither loses nor repeats a file.  The sink
owns ``<root>/_live``; ``read_store`` shows it together with the batch part.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewstore.operators.filters import PageFilter, drop_namespaced
from viewstore.schema import HOUR_COLUMNS, STORE_COLUMNS
from viewstore.sources.store import LIVE_AREA
from viewstore.streaming.source import read_dump_stream
from viewstore.streaming.starting import start_query


def start_ingest_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    page_filter: PageFilter = drop_namespaced,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    query_name: str | None = None,
    files_per_hour: int = 4,
) -> StreamingQuery:
    """Start appending rows of files landing under ``landing`` to the store at ``root``.

    As in the batch writer, each micro-batch is shuffled on the hour labels
    plus a page salt, so a batch writes at most ``files_per_hour`` files into
    each hour instead of one per input file.
    """
    rows = read_dump_stream(spark, landing, max_files_per_trigger).transform(page_filter)
    salt = F.pmod(F.xxhash64("lang", "name"), F.lit(files_per_hour))
    spread = rows.select(*STORE_COLUMNS).repartition(*[F.col(c) for c in HOUR_COLUMNS], salt)
    writer = (
        spread.writeStream.format("parquet")
        .partitionBy(*HOUR_COLUMNS)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return start_query(spark, writer, f"{root.rstrip('/')}/{LIVE_AREA}", state_partitions=state_partitions)
