"""Approximate answers in bounded memory.

* ``approx_distinct_pages`` uses Theta sketches: exact while a group has
  fewer distinct names than the sketch's nominal size, and about 0.8%
  relative standard error above it (``lg_nominal_entries=14``).
* ``approx_view_quantiles`` uses Spark's mergeable quantile summaries
  (``percentile_approx``) over page totals.
* ``approx_top_pages`` uses a weighted Misra-Gries summary: every task keeps
  at most ``capacity`` counters per language, so the shuffle carries
  ``capacity`` rows per language and task instead of every distinct page.
  Merging the task summaries by summing counters underestimates a page's
  views by at most ``T / (capacity + 1)``, where ``T`` is its language's
  total, and never overestimates them (for non-negative counts).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstore.operators.ranking import page_totals, top_pages
from viewstore.schema import DAY_COLUMNS

# The summary functions run in Python workers; shipping this module by value
# lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def _shrink(summary: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Misra-Gries reduction: per language subtract the (capacity+1)-th largest
    counter from all counters and keep the positive ones (at most capacity).
    Languages within capacity keep every counter as it is."""
    summary = summary.sort_values(["lang", "count"], ascending=[True, False], kind="stable")
    place = summary.groupby("lang", sort=False).cumcount()
    cut = summary["count"].where(place == capacity)
    threshold = cut.groupby(summary["lang"]).transform("max")
    over = threshold.notna()
    summary = summary.assign(count=summary["count"] - threshold.fillna(0).clip(lower=0).astype("int64"))
    return summary[~over | ((summary["count"] > 0) & (place < capacity))]


def _summarize(capacity: int):
    def merge(parts: list[pd.DataFrame]) -> pd.DataFrame:
        merged = pd.concat(parts, ignore_index=True)
        return merged.groupby(["lang", "name"], sort=False, as_index=False)["count"].sum()

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Per-batch sums are buffered and folded into the summary only when
        # the buffer outgrows a multiple of the summary's bound, so the work
        # per row stays constant and the memory stays bounded.
        parts: list[pd.DataFrame] = []
        buffered = 0
        langs = 1
        for batch in batches:
            part = batch.groupby(["lang", "name"], sort=False, as_index=False)["views"].sum()
            part = part.rename(columns={"views": "count"})
            parts.append(part)
            buffered += len(part)
            langs = max(langs, part["lang"].nunique())
            if buffered > 4 * capacity * langs:
                summary = _shrink(merge(parts), capacity)
                parts, buffered = [summary], len(summary)
        if parts:
            yield _shrink(merge(parts), capacity).astype({"count": "int64"})

    return summarize


def approx_top_pages(store: DataFrame, k: int = 10, capacity: int = 200) -> DataFrame:
    """Approximate top ``k`` pages per language with ``est_views``.

    With ``capacity`` counters the estimate of a page is within ``T/(capacity+1)``
    of its true total (``T``: the language total), so the default 200 keeps
    the error under 0.5% of ``T``.  The shuffle carries at most ``capacity``
    rows per language and task: pick the smallest capacity the error allows.
    """
    if capacity < k:
        raise ValueError("capacity must be at least k")
    rows = store.select("lang", "name", F.col("views").cast("bigint").alias("views")).where(
        F.col("views").isNotNull()
    )
    summaries = rows.mapInPandas(_summarize(capacity), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("lang", "name").agg(F.sum("count").alias("views"))
    return top_pages(merged, k).select("lang", "name", F.col("views").alias("est_views"))


def approx_distinct_pages(store: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Estimated distinct pages per day and language (Theta sketch).

    Sketches merge map-side, so a hot language costs one bounded sketch per
    task rather than a shuffle of its names.
    """
    # The prefix makes an empty name count, which sketches ignore.
    sketch = F.theta_sketch_agg(F.concat(F.lit("n"), "name"), lg_nominal_entries)
    return store.groupBy(*DAY_COLUMNS, "lang").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("est_pages")
    )


def approx_view_quantiles(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of page totals within each language.

    The rank error is at most ``1/accuracy`` of the language's page count.
    """
    totals = page_totals(store)
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return totals.groupBy("lang").agg(q.alias("_q")).select(
        "lang",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )
