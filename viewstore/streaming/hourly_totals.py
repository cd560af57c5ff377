"""Hourly views per language from dump files, each hour closed a day after it ends.

Every delivery belongs to the clock hour in its file name.  A file that
lands more than ``close_after_hours`` after its hour ends is late and
ignored; that test uses the file's landing time, so it is exact.  Stream time
is the landing time of the files seen so far (the event-time watermark):
an open hour's running ``views`` and ``lines`` per language are kept in the
state store (one state entry per hour, fed by per-task partial sums),
and once stream time passes the hour's closing time the hour is emitted, once,
to the output table through the exactly-once file sink, and its state is
dropped.  ``hourly_totals`` reads the closed hours and, for a stream that
has consumed all its input, the still-open hours from the checkpoint.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial as partial_function

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from viewstore.functions.hours import hour_start_utc
from viewstore.schema import HOUR_COLUMNS
from viewstore.streaming.source import read_dump_stream
from viewstore.streaming.starting import start_query

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_COLUMNS = (*HOUR_COLUMNS, "lang")
OUTPUT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in KEY_COLUMNS]
    + [T.StructField("views", T.LongType()), T.StructField("lines", T.LongType())]
)
# Partial sums of each input task: one row per hour, landing time and language of a batch.
_PARTIAL_SCHEMA = T.StructType(OUTPUT_SCHEMA.fields + [T.StructField("landed_at", T.TimestampType())])
# State of one open hour: its languages with their running sums.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("langs", T.ArrayType(T.StringType())),
        T.StructField("views", T.ArrayType(T.LongType())),
        T.StructField("lines", T.ArrayType(T.LongType())),
        T.StructField("timeout_ms", T.LongType()),
    ]
)


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each input task's rows per hour, landing time and language before the shuffle."""
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by([*KEY_COLUMNS, "landed_at"]).aggregate([("views", "sum"), ("views", "count")])
        yield from sums.select([*KEY_COLUMNS, "views_sum", "views_count", "landed_at"]).rename_columns(_PARTIAL_SCHEMA.names).to_batches()


def _close_hours(
    slack_ms: int, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add a batch's sums to an open hour, or emit the hour when it times out."""
    columns = [f.name for f in OUTPUT_SCHEMA.fields]
    if state.hasTimedOut:
        langs, views, lines, _ = state.get
        state.remove()
        closed = pd.DataFrame({"lang": list(langs), "views": list(views), "lines": list(lines)})
        for name, value in zip(HOUR_COLUMNS, key):
            closed[name] = value
        return iter([closed[columns]])
    if state.exists:
        langs, views, lines, timeout_ms = state.get
        sums = pd.DataFrame({"lang": list(langs), "views": list(views), "lines": list(lines)})
    else:
        sums, timeout_ms = pd.DataFrame({"lang": [], "views": [], "lines": []}), None
    parts = [sums]
    for batch in batches:
        parts.append(batch[["lang", "views", "lines"]])
        timeout_ms = int(batch["closes_ms"].max()) - slack_ms
    sums = pd.concat(parts, ignore_index=True).groupby("lang", as_index=False, sort=True).sum()
    # Files normally arrive in landing order, so the closing time is ahead of
    # stream time; if not, close the hour at the next trigger instead.
    timeout_ms = max(timeout_ms, state.getCurrentWatermarkMs())
    state.update((sums["lang"].tolist(), sums["views"].astype("int64").tolist(),
                  sums["lines"].astype("int64").tolist(), timeout_ms))
    state.setTimeoutTimestamp(timeout_ms)
    return iter([])


def start_language_hourly_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    close_after_hours: int = 24,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start emitting closed hourly per-language totals of files landing under ``landing``.

    Each input task first sums its rows per hour and language, so the state
    of an hour receives few rows per file, and only those sums are tested for
    being late.
    """
    rows = read_dump_stream(spark, landing, max_files_per_trigger).select(*KEY_COLUMNS, "views", "landed_at")
    start = hour_start_utc(F.col("year"), F.col("month"), F.col("day"), F.substring("hour", 1, 2))
    closes = start + F.make_interval(hours=F.lit(1 + close_after_hours))
    partial = (
        rows.mapInArrow(_partial_sums, _PARTIAL_SCHEMA)
        .withColumn("closes_at", closes)
        .where(F.col("landed_at") <= F.col("closes_at"))
        .withColumn("closes_ms", F.unix_millis("closes_at"))
        .drop("closes_at")
    )
    # An on-time file lands at most this long after the start of its hour, so a
    # watermark this far behind never makes Spark drop its rows, whatever order
    # the files are read in.  The timeout is set as much earlier, so an hour
    # still closes when stream time passes its closing time.
    slack_hours = close_after_hours + 1
    close = partial_function(_close_hours, slack_hours * 3_600_000)
    closed = partial.withWatermark("landed_at", f"{slack_hours} hours").groupBy(*HOUR_COLUMNS).applyInPandasWithState(
        close, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = closed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    return start_query(spark, writer, out, state_partitions=state_partitions)


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Hours still open in the stream's checkpoint, with their running totals."""
    state = spark.read.format("statestore").load(checkpoint)
    sums = F.arrays_zip(
        F.col("value.groupState.langs").alias("lang"),
        F.col("value.groupState.views").alias("views"),
        F.col("value.groupState.lines").alias("lines"),
    )
    return state.select(*[F.col(f"key.{c}").alias(c) for c in HOUR_COLUMNS], F.inline(sums)).select(
        *KEY_COLUMNS, "views", "lines"
    )


def hourly_totals(spark: SparkSession, out: str, checkpoint: str, include_open: bool = True) -> DataFrame:
    """Closed hours from the output table, plus open ones from the checkpoint."""
    closed = spark.read.schema(OUTPUT_SCHEMA).parquet(out)
    if not include_open:
        return closed
    return closed.unionByName(open_hours(spark, checkpoint))
