"""The page-count store: Parquet partitioned by year/month/day/hour.

Layout: ``<root>/year=2024/month=03/day=01/hour=000000/part-*.parquet``.
Batch jobs write the partition tree directly under ``root``.  The streaming
ingest writes through Spark's exactly-once file sink into ``<root>/_live``,
a folder that batch listings skip because of its leading underscore; readers
of the store see both parts as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstore.functions.hours import label_key
from viewstore.schema import HOUR_COLUMNS, STORE_COLUMNS, STORE_SCHEMA

LIVE_AREA = "_live"
# Hours that a batch job replaced; older streamed rows of theirs no longer count.
REPLACED_AREA = "_replaced"


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop ``Path`` and its file system, for metadata calls on the driver."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def has_live_area(spark: SparkSession, root: str) -> bool:
    return _exists(spark, f"{root}/{LIVE_AREA}/_spark_metadata")


def _read_live(spark: SparkSession, root: str) -> DataFrame:
    """Streamed rows, but for those older than a replacement of their hour."""
    live = spark.read.schema(STORE_SCHEMA).parquet(f"{root}/{LIVE_AREA}")
    if not _exists(spark, f"{root}/{REPLACED_AREA}"):
        return live.select(*STORE_COLUMNS)
    written = F.col("_metadata.file_modification_time")
    hours = T.StructType([T.StructField(c, T.StringType()) for c in HOUR_COLUMNS])
    replaced = (
        spark.read.schema(hours).parquet(f"{root}/{REPLACED_AREA}").select(*HOUR_COLUMNS, written.alias("_replaced_at"))
        .groupBy(*HOUR_COLUMNS).agg(F.max("_replaced_at").alias("_replaced_at"))
    )
    rows = live.select(*STORE_COLUMNS, written.alias("_written_at")).join(replaced, list(HOUR_COLUMNS), "left")
    return rows.where("_replaced_at IS NULL OR _written_at > _replaced_at").select(*STORE_COLUMNS)


def period_folders(spark: SparkSession, root: str, labels: list, first_hour: str | None,
                  last_hour: str | None) -> list[str] | None:
    """Partition folders that can hold rows of the period, or None for all.

    File sources list every file under the folders they are given before
    partition pruning; handing them only the folders of the period keeps
    that listing proportional to the period instead of the whole store.
    Equality labels name one folder; an hour span globs the day folders (one
    listing call) and keeps those whose ``YYYYMMDD`` can fall in the span.
    A root without ``year=`` folders (a single file or a flat table) is read
    whole and filtered.
    """
    years, fs = hadoop_path(spark, f"{root}/year=*")
    if not fs.globStatus(years):
        return None
    prefix = []
    for column, value in zip(HOUR_COLUMNS, labels):
        if value is None:
            break
        prefix.append(f"{column}={value}")
    if prefix:
        path = "/".join([root, *prefix])
        return [path] if _exists(spark, path) else []
    if first_hour is None and last_hour is None:
        return None
    pattern, _ = hadoop_path(spark, f"{root}/year=*/month=*/day=*")
    statuses = fs.globStatus(pattern) or []
    lo = (first_hour or "")[:8]
    hi = (last_hour or "\uffff")[:8]
    days = []
    for status in statuses:
        if not status.isDirectory():
            continue
        path = status.getPath().toString()
        parts = dict(p.split("=", 1) for p in path.rsplit("/", 3)[1:] if "=" in p)
        key = parts.get("year", "") + parts.get("month", "") + parts.get("day", "")
        if lo <= key <= hi:
            days.append(path)
    return sorted(days)


def read_store_table(spark: SparkSession, root: str) -> DataFrame:
    """The batch part of the store only, with all eight columns typed."""
    return spark.read.schema(STORE_SCHEMA).parquet(root).select(*STORE_COLUMNS)


def read_store(
    spark: SparkSession,
    root: str,
    year: str | None = None,
    month: str | None = None,
    day: str | None = None,
    hour: str | None = None,
    first_hour: str | None = None,
    last_hour: str | None = None,
) -> DataFrame:
    """Read the store, optionally limited to a period.

    ``year``/``month``/``day``/``hour`` select one year, month, day or hour;
    ``first_hour``/``last_hour`` bound ``year||month||day||hour`` inclusively
    as strings (14 characters, e.g. ``20240303060000``).  Only the partition
    folders of the period are listed (see ``period_folders``), ``basePath``
    keeps the outer labels, and the same conditions stay as partition filters.
    """
    root = root.rstrip("/")
    paths = period_folders(spark, root, [year, month, day, hour], first_hour, last_hour)
    if paths is None:
        df = read_store_table(spark, root)
    elif paths:
        df = spark.read.schema(STORE_SCHEMA).option("basePath", root).parquet(*paths).select(*STORE_COLUMNS)
    else:
        df = spark.createDataFrame([], STORE_SCHEMA)
    if has_live_area(spark, root):
        df = df.unionByName(_read_live(spark, root))
    for column, value in zip(HOUR_COLUMNS, (year, month, day, hour)):
        if value is not None:
            df = df.where(F.col(column) == value)
    if first_hour is not None or last_hour is not None:
        key = label_key(*HOUR_COLUMNS)
        if first_hour is not None:
            df = df.where(key >= first_hour)
        if last_hour is not None:
            df = df.where(key <= last_hour)
    return df
