"""Hourly page-view analytics on Spark.

Load hourly page-count dumps into a Parquet store partitioned by
year/month/day/hour, filter out non-article pages, total views over any
period, and rank the most viewed pages of each language.  Every operator is a
``DataFrame -> DataFrame`` function over native Spark expressions.
"""

from viewstore.operators.filters import drop_matching, drop_namespaced, drop_prefixes, keep_languages
from viewstore.operators.ranking import page_totals, rank_all_pages, rank_dense, sort_pages, top_pages
from viewstore.plans.restatement import restate_daily_top
from viewstore.schema import HOUR_COLUMNS, NAMESPACE_PREFIXES, RAW_SCHEMA, STORE_COLUMNS, STORE_SCHEMA
from viewstore.sinks.repair import repair_store
from viewstore.sources.dumps import read_dump_files
from viewstore.sources.store import read_store

__all__ = [
    "HOUR_COLUMNS",
    "NAMESPACE_PREFIXES",
    "RAW_SCHEMA",
    "STORE_COLUMNS",
    "STORE_SCHEMA",
    "drop_matching",
    "drop_namespaced",
    "drop_prefixes",
    "keep_languages",
    "page_totals",
    "rank_all_pages",
    "rank_dense",
    "read_dump_files",
    "read_store",
    "repair_store",
    "restate_daily_top",
    "sort_pages",
    "top_pages",
]
