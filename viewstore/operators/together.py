"""Pages of different languages whose traffic rises and falls together.

A page's hourly series, centred and scaled to length one, is a direction, and the
correlation of two pages is the cosine between theirs.  Random planes cut space
into cells, again and again; pages that correlate strongly meet in some cell with
a known probability, and only pages that met are compared.  First by the sides of
further planes on which they lie, a few bytes a page; whole series are only brought
together for the pairs that pass.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstore.operators.joins import join_small, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Share of the pairs right at the threshold that may never meet; stronger ones miss far less often.
MISSED = 0.01
# Planes of the first comparison, 64 to a number.
SKETCH_PLANES = 512


def pages_moving_together(store: DataFrame, correlation: float = 0.8, least_hours: int = 24) -> DataFrame:
    """Pairs of pages of different languages with correlated series.

    A series holds the page's share of all views of each stored clock hour,
    which takes out the daily rhythm; hours without views are left out.  Pages
    stored in fewer than ``least_hours`` clock hours don't count, nor do pages
    whose share never changes.  Returns ``lang_a, name_a, lang_b, name_b,
    correlation``, the smaller language first.
    """
    clock = F.concat("year", "month", "day", F.substring("hour", 1, 2)).alias("clock")
    sums = materialize(store.groupBy("lang", "name", clock).agg(F.sum("views").alias("views")))
    # One row per hour, so a single window can number them.
    hours = materialize(
        sums.groupBy("clock").agg(F.sum("views").alias("all_views")).where("all_views > 0")
        .withColumn("hour_no", F.row_number().over(Window.orderBy("clock")) - 1)
    )
    known = sums.groupBy("lang", "name").agg(F.count("*").alias("hours")).where(F.col("hours") >= least_hours).drop("hours")
    share = F.struct("hour_no", (F.col("views") / F.col("all_views")).alias("share"))
    series = (
        join_small(join_small(sums, hours, "clock"), known, ["lang", "name"])
        .groupBy("lang", "name").agg(F.collect_list(share).alias("shares"))
        .select("lang", "name", F.col("shares.hour_no").alias("places"), F.col("shares.share").alias("shares"))
    )
    n = hours.count()
    pages = materialize(
        series.mapInArrow(_directions(n), "lang string, name string, direction array<double>, sketch array<long>")
        .withColumn("page", F.monotonically_increasing_id())
    )
    planes = max(1, math.ceil(math.log2(pages.count() + 1)))
    meet = (1 - math.acos(correlation) / math.pi) ** planes
    cells = pages.select("page", "lang", "direction").mapInArrow(
        _cells(n, planes, math.ceil(math.log(MISSED) / math.log1p(-meet))), "page long, lang string, turn int, cell long"
    )
    left, right = (cells.withColumnsRenamed({"page": f"page_{end}", "lang": f"lang_{end}"}) for end in "ab")
    pairs = left.join(right, ["turn", "cell"]).where("lang_a < lang_b").select("page_a", "page_b").distinct()
    sketch = lambda end: pages.select(F.col("page").alias(f"page_{end}"), F.col("sketch").alias(f"sketch_{end}"))
    apart = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_PLANES // 64))
    # Planes part a pair right at the threshold with this chance; six standard deviations more
    # than expected happen to about one such pair in a billion.
    part = math.acos(correlation) / math.pi
    most = SKETCH_PLANES * part + 6 * math.sqrt(SKETCH_PLANES * part * (1 - part))
    pairs = pairs.join(sketch("a"), "page_a").join(sketch("b"), "page_b").where(apart <= most).select("page_a", "page_b")
    side = lambda end: pages.drop("sketch").select(*(F.col(c).alias(f"{c}_{end}") for c in ("lang", "name", "direction", "page")))
    product = F.aggregate(F.zip_with("direction_a", "direction_b", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return (
        pairs.join(side("a"), "page_a").join(side("b"), "page_b")
        .select("lang_a", "name_a", "lang_b", "name_b", product.alias("correlation")).where(F.col("correlation") >= correlation)
    )


def _directions(hours: int):
    """Series as centred vectors of length one, with the sides of planes on which they lie."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The seeds from 0 on are those of the cells.
        normals = np.random.default_rng([SKETCH_PLANES, hours]).normal(size=(hours, SKETCH_PLANES))
        for batch in batches:
            rows = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(batch["places"]).to_numpy())
            series = np.zeros((batch.num_rows, hours))
            series[rows, batch["places"].flatten().to_numpy()] = batch["shares"].flatten().to_numpy()
            series -= series.mean(axis=1, keepdims=True)
            length = np.linalg.norm(series, axis=1)
            # What rounding leaves of a constant share is not a direction.
            moving = length > 1e-12 * np.sqrt(hours)
            directions = series[moving] / length[moving, None]
            sketches = np.packbits(directions @ normals > 0, axis=1).view(np.int64)
            kept = batch.filter(pa.array(moving))
            lists = [
                pa.ListArray.from_arrays(np.arange(kept.num_rows + 1, dtype=np.int32) * values.shape[1], values.ravel())
                for values in (directions, sketches)
            ]
            yield pa.RecordBatch.from_arrays([kept["lang"], kept["name"], *lists], ["lang", "name", "direction", "sketch"])

    return build


def _cells(hours: int, planes: int, turns: int):
    """The cell of each page in every turn, each with planes of its own."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            directions = batch["direction"].flatten().to_numpy().reshape(-1, hours)
            for turn in range(turns):
                normals = np.random.default_rng(turn).normal(size=(hours, planes))
                cell = (directions @ normals > 0) @ (1 << np.arange(planes, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["page"], batch["lang"], pa.array(np.full(len(cell), turn, np.int32)), pa.array(cell)],
                    ["page", "lang", "turn", "cell"],
                )

    return place
