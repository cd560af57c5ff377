"""Tables that a job writes once and reads several times.

They lie in the shared checkpoint folder, so a lost executor costs only the
tasks it was running, and joins between two of them start from plain shuffles,
which adaptive execution can split where one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewstore.session import fresh_path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read from there."""
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
