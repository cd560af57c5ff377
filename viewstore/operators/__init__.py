"""DataFrame operators: filters, totals, rankings, roll-ups, checks, sketches."""

from viewstore.operators.approx import approx_distinct_pages, approx_top_pages, approx_view_quantiles
from viewstore.operators.filters import drop_matching, drop_namespaced, drop_prefixes, keep_all, keep_languages
from viewstore.operators.forecast import forecast_page_views
from viewstore.operators.joins import join_small, materialize
from viewstore.operators.numbering import number_rows
from viewstore.operators.quality import (
    bad_lines,
    duplicate_pages_in_file,
    file_audit,
    filter_disagreement,
    late_deliveries,
    missing_dump_files,
    missing_hours,
    namespace_views_share,
    redelivery_diff,
    repeated_hour_loads,
)
from viewstore.operators.ranking import (
    cross_language_pages,
    order_by_language_total,
    page_totals,
    rank_all_pages,
    rank_dense,
    sort_pages,
    top_pages,
    top_pages_sql,
)
from viewstore.operators.rollups import (
    bytes_by_language,
    daily_page_totals,
    hour_summary,
    language_daily_share,
    language_hourly_totals,
    language_totals,
    page_active_hours,
    top_languages,
)
from viewstore.operators.trends import hourly_spikes, new_pages_daily, top_page_hourly_series, trending_pages

__all__ = [
    "approx_distinct_pages",
    "approx_top_pages",
    "approx_view_quantiles",
    "bad_lines",
    "bytes_by_language",
    "cross_language_pages",
    "daily_page_totals",
    "drop_matching",
    "drop_namespaced",
    "drop_prefixes",
    "duplicate_pages_in_file",
    "file_audit",
    "filter_disagreement",
    "forecast_page_views",
    "hour_summary",
    "hourly_spikes",
    "join_small",
    "keep_all",
    "keep_languages",
    "language_daily_share",
    "language_hourly_totals",
    "language_totals",
    "late_deliveries",
    "materialize",
    "missing_dump_files",
    "missing_hours",
    "namespace_views_share",
    "new_pages_daily",
    "number_rows",
    "order_by_language_total",
    "page_active_hours",
    "page_totals",
    "rank_all_pages",
    "rank_dense",
    "redelivery_diff",
    "repeated_hour_loads",
    "sort_pages",
    "top_languages",
    "top_page_hourly_series",
    "top_pages",
    "top_pages_sql",
    "trending_pages",
]
