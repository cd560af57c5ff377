"""Starting a streaming query with its own number of state partitions.

A streaming query copies the session's settings when it starts, and the
number of partitions of its state is written into the checkpoint by the
first start and kept on every restart.  Setting
``spark.sql.shuffle.partitions`` only around ``start()`` therefore sizes the
state of that query without changing the session for anything else.

The files of each batch are looked up once more before they are read, by default
with a task for every file.  While it runs, a stream's source follows the session
here, so the session keeps the lower number of such tasks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_KEY = "spark.sql.shuffle.partitions"
_LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """``writer.start(path)`` with ``state_partitions`` state partitions when given."""
    tasks = min(int(spark.conf.get(_LOOKUP_TASKS)), spark.sparkContext.defaultParallelism)
    spark.conf.set(_LOOKUP_TASKS, str(tasks))
    if state_partitions is None:
        return writer.start(path) if path else writer.start()
    previous = spark.conf.get(_KEY)
    spark.conf.set(_KEY, str(state_partitions))
    try:
        return writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(_KEY, previous)
