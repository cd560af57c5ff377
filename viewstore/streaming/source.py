"""Dump files as a stream: Spark's file source over a landing folder.

New files are picked up in modification-time order (oldest first), at most
``max_files_per_trigger`` per micro-batch; the checkpoint of the query that
consumes the stream records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstore.functions.hours import hour_labels_from_name
from viewstore.sources.dumps import parse_lines
from viewstore.schema import HOUR_COLUMNS, RAW_COLUMNS


def read_dump_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    with_hour: bool = True,
) -> DataFrame:
    """Valid lines of dump files landing under ``path`` (a folder or glob).

    Columns: ``lang, name, views, bytes``, the hour labels (with
    ``with_hour``) and ``landed_at``, the file's modification time.
    """
    reader = spark.readStream.format("text").option("maxFileAge", "36500d").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    rows = parse_lines(raw, "line", keep=("file_name", "landed_at")).where(F.col("reason").isNull())
    columns = list(RAW_COLUMNS)
    if with_hour:
        rows = rows.withColumns(hour_labels_from_name(F.col("file_name")))
        columns += list(HOUR_COLUMNS)
    return rows.select(*columns, "landed_at")
