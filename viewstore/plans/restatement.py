"""What new deliveries change in the numbers already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstore.functions.hours import label_key
from viewstore.operators.joins import materialize
from viewstore.operators.ranking import changed_ranks, daily_top_pages
from viewstore.plans.ingest import ingest_deliveries
from viewstore.schema import HOUR_COLUMNS
from viewstore.sources.deliveries import delivery_hours
from viewstore.sources.store import read_store


def restate_daily_top(spark: SparkSession, deliveries: DataFrame, landing: str, root: str, k: int = 10) -> DataFrame:
    """Merge deliveries that lie under ``landing`` into the store and list what changed in the daily top ``k``.

    Of each path the latest delivery counts, and hours that receive rows lose
    their old ones.  Only days from the first to the last delivered hour are
    read, before and after the merge.
    """
    hour = label_key(*HOUR_COLUMNS)
    first, last = delivery_hours(deliveries).agg(F.min(hour), F.max(hour)).first()
    if first is None:
        nothing = daily_top_pages(read_store(spark, root), k).limit(0)
        return changed_ranks(nothing, nothing)

    def top() -> DataFrame:
        days = read_store(spark, root, first_hour=f"{first[:8]}000000", last_hour=f"{last[:8]}999999")
        return daily_top_pages(days, k)

    before = materialize(top())
    ingest_deliveries(spark, deliveries, landing, root)
    return changed_ranks(before, top())
