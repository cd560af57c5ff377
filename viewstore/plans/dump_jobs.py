"""Jobs over the raw dump lines and the delivery listing of a data folder.

Each function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstore.operators import quality
from viewstore.operators.filters import drop_matching, drop_namespaced, drop_prefixes
from viewstore.operators.joins import join_small
from viewstore.operators.ranking import top_pages
from viewstore.functions.predicates import has_colon, has_namespace_prefix
from viewstore.plans.reports import write_top_report
from viewstore.plans.tables import count_lines, hour_files, page_counts
from viewstore.schema import HOUR_COLUMNS, NAMESPACE_PREFIXES, REPORT_SCHEMA
from viewstore.session import fresh_path
from viewstore.sinks.reports import read_report, write_table
from viewstore.sources.deliveries import delivery_hours, latest_per_path
from viewstore.sources.dumps import valid_lines


def filter_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Valid dump lines whose whole title does not match ``.*:.*``."""
    rows = valid_lines(count_lines(spark, folder), "line", keep=("line_id",))
    return drop_matching(rows).select("line_id", "lang", "name", "views", "bytes")


def filter_colon(spark: SparkSession, folder: str) -> DataFrame:
    """Valid dump lines without a colon in the title (the ingest filter)."""
    rows = valid_lines(count_lines(spark, folder), "line", keep=("line_id",))
    return drop_namespaced(rows).select("line_id", "lang", "name", "views", "bytes")


def filter_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid dump lines whose title starts with no namespace prefix."""
    rows = valid_lines(count_lines(spark, folder), "line", keep=("line_id",))
    return drop_prefixes(rows).select("line_id", "lang", "name", "views", "bytes")


def hour_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """The hour labels each delivered file's name stands for."""
    return delivery_hours(hour_files(spark, folder)).select("file_id", "path", *HOUR_COLUMNS)


def bad_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of every unparseable dump line, with its reason."""
    bad = quality.bad_lines(count_lines(spark, folder), hour_files(spark, folder))
    out = fresh_path(spark, "bad-lines")
    write_table(bad, out)
    return spark.read.parquet(out)


def ingest_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: lines, invalid, colon, kept and views kept."""
    return quality.file_audit(count_lines(spark, folder), hour_files(spark, folder))


def duplicate_pages_in_file(spark: SparkSession, folder: str) -> DataFrame:
    """Pages listed more than once in one delivery."""
    return quality.duplicate_pages_in_file(count_lines(spark, folder))


def filter_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Pages the colon filter and the prefix filter treat differently."""
    return quality.filter_disagreement(count_lines(spark, folder))


def namespace_views_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each language's raw views that the colon filter drops."""
    return quality.namespace_views_share(count_lines(spark, folder))


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that landed more than an hour after their hour ended."""
    return quality.late_deliveries(hour_files(spark, folder))


def missing_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and clock hours without a non-empty delivery."""
    return quality.missing_dump_files(hour_files(spark, folder), count_lines(spark, folder))


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose counts changed between a path's first and latest delivery."""
    return quality.redelivery_diff(hour_files(spark, folder), count_lines(spark, folder)).select(
        "path", "lang", "name", "old_views", "new_views"
    )


def overlap_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored views against the views a reload of the latest dumps would bring."""
    store = page_counts(spark, folder)
    stored = store.groupBy(*HOUR_COLUMNS).agg(
        F.count(F.lit(1)).alias("store_rows"), F.sum("views").alias("store_views")
    )
    latest = delivery_hours(latest_per_path(hour_files(spark, folder))).select("file_id", *HOUR_COLUMNS)
    # Lines are summed per file before they meet the listing.
    per_file = (
        valid_lines(count_lines(spark, folder).select("file_id", "line"), "line", keep=("file_id",))
        .where(~has_colon(F.col("name")))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("dump_rows"), F.sum("views").alias("dump_views"))
    )
    dump = (
        per_file.join(latest, "file_id")
        .groupBy(*HOUR_COLUMNS)
        .agg(F.sum("dump_rows").alias("dump_rows"), F.sum("dump_views").alias("dump_views"))
    )
    return stored.join(dump, list(HOUR_COLUMNS)).select(
        *HOUR_COLUMNS, "store_rows", "store_views", "dump_rows", "dump_views"
    )
