"""Loading the three tables of a page-count data folder.

A folder holds ``page_counts.parquet`` (a snapshot of the store, one row per
stored dump line with its hour labels), ``count_lines.parquet`` (raw dump
lines with ``line_id, file_id, line``) and ``hour_files.parquet`` (the
delivery listing ``file_id, path, delivered_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewstore.schema import STORE_COLUMNS, STORE_SCHEMA


def page_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(f"{folder}/page_counts.parquet").select(*STORE_COLUMNS)


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/count_lines.parquet").select("line_id", "file_id", "line")


def hour_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/hour_files.parquet").select("file_id", "path", "delivered_at")
