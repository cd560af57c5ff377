"""Numbering rows in a total order without one task per group.

A window such as ``row_number() OVER (PARTITION BY lang ORDER BY ...)`` sends
every row of a language to a single task; when one language holds a third of
all pages, that task holds a third of the data.  ``number_rows`` instead:

1. sorts globally, which range-partitions the rows so a hot group is split
   over many tasks;
2. tags each row with its task and its index inside the task
   (``monotonically_increasing_id`` packs both) and materializes that once in
   the checkpoint folder so every later step sees the same numbering;
3. counts rows per task and group, a table with at most one row per task
   and group present in it, and turns it into the number of rows of the
   same group in earlier tasks; and
4. joins that small table back: a row's position is the rows of its group
   in earlier tasks plus its distance from its group's first row in its task.

The order must be total (unique keys), as it is for page totals ordered by
views and then title.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstore.operators.joins import join_small, materialize

_INDEX_BITS = 33  # monotonically_increasing_id keeps the task id above bit 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    position: str = "pos",
) -> DataFrame:
    """Add ``position``: 1..n within each ``partition_by`` group, in ``order``."""
    groups = list(partition_by)
    sort_keys = [F.col(c).asc() for c in groups] + list(order)
    ordered = materialize(
        df.orderBy(*sort_keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumns(
            {
                "_task": F.shiftright(F.col("_mid"), _INDEX_BITS),
                "_index": F.col("_mid").bitwiseAND((1 << _INDEX_BITS) - 1),
            }
        )
        .drop("_mid")
    )
    # Rows are sorted by group first, so a group occupies a run of tasks and
    # this table has at most (tasks + groups) rows.  Its window holds one
    # group's tasks.
    spans = ordered.groupBy("_task", *groups).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_index").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_task", *groups, "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    if groups:
        numbered = join_small(ordered, spans, ["_task", *groups])
    else:
        # One row per task: bounded by the task count, safe to broadcast.
        numbered = ordered.join(F.broadcast(spans), "_task")
    value = F.col("_before") + F.col("_index") - F.col("_first") + 1
    return numbered.withColumn(position, value).drop("_task", "_index", "_first", "_before")
