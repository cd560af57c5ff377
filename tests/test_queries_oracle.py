"""Every exact query over the data folder against its reference SQL in DuckDB."""

import pytest

from oracle import compare, duckdb_rows, reference_sql
from viewstore.plans import dump_jobs, store_jobs

QUERIES = {
    "top10_all_time": store_jobs.top10_all_time,
    "top10_report": store_jobs.top10_report,
    "top_pages_with_ties": store_jobs.top_pages_with_ties,
    "top1000_all_time": store_jobs.top1000_all_time,
    "rank_all_pages": store_jobs.rank_all_pages,
    "rank_dense": store_jobs.rank_dense,
    "sort_pages": store_jobs.sort_pages,
    "order_by_language_total": store_jobs.order_by_language_total,
    "cross_language_pages": store_jobs.cross_language_pages,
    "filter_languages": store_jobs.filter_languages,
    "export_totals_csv": store_jobs.export_totals_csv,
    "hourly_top10": store_jobs.hourly_top10,
    "daily_top10": store_jobs.daily_top10,
    "daily_page_totals": store_jobs.daily_page_totals,
    "language_hourly_totals": store_jobs.language_hourly_totals,
    "language_totals": store_jobs.language_totals,
    "top_languages": store_jobs.top_languages,
    "language_daily_share": store_jobs.language_daily_share,
    "page_active_hours": store_jobs.page_active_hours,
    "top10_streaks": store_jobs.top10_streaks,
    "bytes_by_language": store_jobs.bytes_by_language,
    "hour_summary": store_jobs.hour_summary,
    "missing_hours": store_jobs.missing_hours_report,
    "repeated_hour_loads": store_jobs.repeated_hour_loads_report,
    "trending_pages": store_jobs.trending_pages,
    "hourly_spikes": store_jobs.hourly_spikes,
    "new_pages_daily": store_jobs.new_pages_daily,
    "top_page_hourly_series": store_jobs.top_page_hourly_series,
    "filter_regex": dump_jobs.filter_regex,
    "filter_colon": dump_jobs.filter_colon,
    "filter_prefixes": dump_jobs.filter_prefixes,
    "hour_from_filename": dump_jobs.hour_from_filename,
    "page_totals": store_jobs.page_totals,
    "top_pages_sql": store_jobs.top_pages_sql,
    "bad_line_report": dump_jobs.bad_line_report,
    "ingest_file_audit": dump_jobs.ingest_file_audit,
    "duplicate_pages_in_file": dump_jobs.duplicate_pages_in_file,
    "filter_disagreement": dump_jobs.filter_disagreement,
    "namespace_views_share": dump_jobs.namespace_views_share,
    "late_file_report": dump_jobs.late_file_report,
    "missing_dump_files": dump_jobs.missing_dump_files,
    "redelivery_diff": dump_jobs.redelivery_diff,
    "overlap_reconciliation": dump_jobs.overlap_reconciliation,
    "cache_working_set": store_jobs.cache_working_set,
    "title_suggestions": store_jobs.title_suggestions,
    "page_view_sessions": store_jobs.page_view_sessions,
    "top10_date_ranges": store_jobs.top10_date_ranges,
    "pack_store_days": store_jobs.pack_store_days,
    "traffic_shifts": store_jobs.traffic_shifts,
}


@pytest.mark.parametrize("name", ["late_file_report", "missing_hours", "missing_dump_files", "trending_pages"])
def test_time_queries_ignore_session_zone(spark, sf001, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in QUERIES[name](spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    ok, message = compare(got, duckdb_rows(sf001, reference_sql(name)))
    assert ok, message
