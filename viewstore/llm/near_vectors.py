"""Group vectors that point in nearly the same direction.

All vectors are projected onto many random lines.  Close vectors have close
projections on most lines, others only on some.  Counting on how many lines two
vectors meet tells which pairs are worth comparing.

One line alone brings together a large share of all pairs, however few are
close.  The lines are therefore sorted within cells: vectors on the same side of
a number of further lines, which grows with the logarithm of the table.

Copies of one vector would still all meet each other.  They are first gathered
into balls so narrow that every two members are close; from then on a ball
counts as one vector, and its members are looked at singly only where another
vector lies at the very edge of similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .staging import stage
from .text import let

# Lines on which a pair must meet to be compared.
MEETINGS = 2
# Share of the pairs right at the threshold that may fail to meet so often; closer pairs fail far more rarely.
MISSED = 0.001

# A window around a projection reaches this many standard deviations of the
# difference between two vectors at the threshold, so 95% of them fall into it.
_REACH, _WITHIN = 1.96, 0.95
# Angles are trusted up to this error when a whole ball is judged at once.
_SLACK = 1e-7


def near_vectors(
    vectors: DataFrame, similarity: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each row its links to others and its group, as ``(id, n_links, component_id, kept)``.

    Two vectors are linked if their cosine is ``similarity`` or more;
    ``n_links`` counts the other rows linked directly.  ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the row that has it.

    Vectors that are null, empty or zero, or hold a null, NaN or infinite entry,
    are linked with nothing, and neither are vectors of different lengths.
    Repeated rows are vectors of their own and link like any copies; a row
    without an id takes part, and is kept only if its group has no id at all.
    """
    rows = stage(
        vectors.select(F.col(id_column).alias("id"), _unit(F.col(vector_column)).alias("unit"))
        .withColumn("row", F.monotonically_increasing_id()),
        "unit-vectors",
    )
    usable = rows.filter(F.col("unit").isNotNull()).select("row", "unit")
    angle = math.acos(similarity)
    window = _REACH * math.sqrt(2 - 2 * similarity)
    sides = max(1, math.ceil(math.log2(usable.count() + 1)) - 2)
    places = stage(_places(usable, sides, _lines(sides, angle)), "places")

    members = stage(_balls(usable, places, window, angle), "ball-members")
    balls = stage(
        members.groupBy("ball").agg(F.any_value("centre").alias("centre"), F.max("reach").alias("radius"), F.count("*").alias("size")),
        "balls",
    )
    pairs = _meeting_balls(places.join(members.select("row", "ball"), "row"), window)
    linked = _links(pairs, balls, members, similarity, angle)

    groups = components(linked.select("a", "b")).withColumnsRenamed({"id": "ball", "component": "group"})
    of_ball = linked.select(F.explode(F.array(
        F.struct(F.col("a").alias("ball"), F.col("to_all_a").alias("more")),
        F.struct(F.col("b").alias("ball"), F.col("to_all_b").alias("more")),
    )).alias("each")).groupBy("each.ball").agg(F.sum("each.more").alias("of_ball"))
    of_row = linked.filter("u IS NOT NULL").select(F.explode(F.array(
        F.struct(F.col("u").alias("row"), F.col("to_u").alias("more")), F.struct(F.col("v").alias("row"), F.col("to_v").alias("more")),
    )).alias("each")).filter("each.row IS NOT NULL").groupBy("each.row").agg(F.sum("each.more").alias("of_row"))

    known = (
        members.select("row", "ball").join(balls.select("ball", "size"), "ball")
        .join(of_ball, "ball", "left").join(groups, "ball", "left").join(of_row, "row", "left")
        .select(
            "row", F.coalesce("group", "ball").alias("group"),
            (F.col("size") - 1 + F.coalesce("of_ball", F.lit(0)) + F.coalesce("of_row", F.lit(0))).alias("n_links"),
        )
    )
    known = stage(rows.select("row", "id").join(known, "row", "left"), "known")
    smallest = known.filter("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("component_id"))
    return known.join(smallest, "group", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def _unit(vector: Column) -> Column:
    """The vector at length one in double precision; null if it has no direction."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(vector, lambda c: c != 0)
    shrunk = lambda v: let(F.array_max(F.transform(v, F.abs)), lambda largest: F.transform(v, lambda c: c / largest))
    scaled = lambda v: let(F.sqrt(_dot(v, v)), lambda length: F.transform(v, lambda c: c / length))
    # Entries shrink first, so that no square leaves the range of doubles.
    return F.when(sound, let(let(entries, shrunk), scaled))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _lines(sides: int, angle: float) -> int:
    """How many sorted lines it takes for pairs at the threshold to meet ``MEETINGS`` times."""
    meet = (1 - angle / math.pi) ** sides * _WITHIN
    lines = MEETINGS
    while sum(math.comb(lines, k) * meet**k * (1 - meet) ** (lines - k) for k in range(MEETINGS)) > MISSED:
        lines += 1
    return lines


def _places(usable: DataFrame, sides: int, lines: int) -> DataFrame:
    """Where each vector falls on each sorted line, and in which cell of it."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.list_value_length(batch["unit"]).to_numpy()
            for length in np.unique(lengths).tolist():
                some = batch.filter(pa.array(lengths == length))
                units = some["unit"].flatten().to_numpy().reshape(-1, length)
                for line in range(lines):
                    directions = np.random.default_rng([line, length]).normal(size=(length, sides + 1))
                    values = units @ directions
                    bits = (values[:, 1:] > 0) @ (1 << np.arange(sides, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [some["row"], pa.array(np.full(len(units), line * 1_000_000 + length)), pa.array(bits), pa.array(values[:, 0])],
                        ["row", "line", "cell", "value"],
                    )

    return usable.mapInArrow(project, "row long, line long, cell long, value double")


def _balls(usable: DataFrame, places: DataFrame, window: float, angle: float) -> DataFrame:
    """Each row's ball, with the ball's centre and the row's angle to it.

    In every cell all rows turn to one of them, so their number never matters.
    Rows that follow the same one form a ball around their mean, if they lie
    within half the largest angle of it: any two of them are then close.  All
    others are balls of their own.
    """
    first = F.min(F.struct(F.xxhash64("row").alias("priority"), F.col("row").alias("leader"), F.col("value").alias("at")))
    leaders = places.groupBy("line", "cell").agg(first.alias("first"), F.count("*").alias("size")).filter("size > 1")
    follows = (
        places.join(leaders.select("line", "cell", "first.*"), ["line", "cell"])
        .filter(F.abs(F.col("value") - F.col("at")) <= window)
        .groupBy("row", "leader", "priority").count().filter(F.col("count") >= MEETINGS)
        .groupBy("row").agg(F.min(F.struct("priority", "leader"))["leader"].alias("leader"))
    )
    followers = stage(usable.join(follows, "row"), "followers")
    means = followers.groupBy("leader").agg(
        _unit(vector_to_array(Summarizer.mean(array_to_vector("unit")))).alias("centre")
    )
    near = (
        followers.join(means, "leader")
        .withColumn("reach", _angle(_dot(F.col("unit"), F.col("centre"))))
        .filter(F.col("reach") <= angle / 2 - _SLACK)
        .select("row", "leader", "centre", "reach")
    )
    alone = F.col("leader").isNull()
    return usable.join(near, "row", "left").select(
        "row", "unit", F.when(alone, F.col("row")).otherwise(-1 - F.col("leader")).alias("ball"),
        F.when(alone, F.col("unit")).otherwise(F.col("centre")).alias("centre"), F.coalesce("reach", F.lit(0.0)).alias("reach"),
    )


def _angle(cosine: Column) -> Column:
    return F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))


def _meeting_balls(places: DataFrame, window: float) -> DataFrame:
    """Pairs of balls ``a < b`` that meet on enough lines."""
    inside = (
        places.withColumn("slot", F.floor(F.col("value") / window))
        .groupBy("line", "cell", "slot", "ball").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    left = inside.withColumnsRenamed({"ball": "a", "low": "low_a", "high": "high_a"})
    right = inside.withColumnsRenamed({"ball": "b", "low": "low_b", "high": "high_b"}).withColumn(
        "slot", F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1))
    )
    return (
        left.join(right, ["line", "cell", "slot"])
        .filter((F.col("a") < F.col("b")) & (F.col("low_b") - F.col("high_a") <= window) & (F.col("low_a") - F.col("high_b") <= window))
        .groupBy("a", "b").count().filter(F.col("count") >= MEETINGS).select("a", "b")
    )


def _links(pairs: DataFrame, balls: DataFrame, members: DataFrame, similarity: float, angle: float) -> DataFrame:
    """All links between different balls, many of them in one row.

    ``to_all_a`` links go to every member of ball ``a``, ``to_u`` links to row ``u``; likewise for ``b`` and ``v``.
    """

    def judged(frame: DataFrame, one: str, other: str, room: Column) -> DataFrame:
        """``linked``: true if all vectors within ``room`` are close, false if none is, null if that is open."""
        cosine = _dot(F.col(one), F.col(other))
        return frame.withColumn("cosine", cosine).withColumn("room", room).withColumn(
            "linked",
            F.when(F.col("room") == 0, F.col("cosine") >= similarity)
            .when(_angle(F.col("cosine")) + F.col("room") <= angle - _SLACK, True)
            .when(_angle(F.col("cosine")) - F.col("room") > angle + _SLACK, False),
        ).filter("linked IS NULL OR linked").drop("cosine", "room")

    side = lambda end: balls.select(*(F.col(c).alias(c if c == "ball" else f"{c}_{end}") for c in balls.columns)).withColumnRenamed("ball", end)
    ball_pairs = stage(judged(
        pairs.join(side("a"), "a").join(side("b"), "b"), "centre_a", "centre_b", F.col("radius_a") + F.col("radius_b")
    ), "ball-pairs")
    nothing, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    whole = ball_pairs.filter("linked").select(
        "a", "b", F.col("size_b").alias("to_all_a"), F.col("size_a").alias("to_all_b"),
        none.alias("u"), none.alias("v"), nothing.alias("to_u"), nothing.alias("to_v"),
    )
    # At the edge, the members of one ball are held against the other ball, then against its members.
    singly = stage(judged(
        ball_pairs.filter("linked IS NULL").select("a", "b", "centre_b", "radius_b", "size_b")
        .join(members.select(F.col("ball").alias("a"), F.col("row").alias("u"), F.col("unit").alias("unit_u")), "a"),
        "unit_u", "centre_b", F.col("radius_b"),
    ), "row-ball-pairs")
    to_ball = singly.filter("linked").select(
        "a", "b", nothing.alias("to_all_a"), F.lit(1).cast("long").alias("to_all_b"),
        "u", none.alias("v"), F.col("size_b").alias("to_u"), nothing.alias("to_v"),
    )
    to_row = judged(
        singly.filter("linked IS NULL").select("a", "b", "u", "unit_u")
        .join(members.select(F.col("ball").alias("b"), F.col("row").alias("v"), F.col("unit").alias("unit_v")), "b"),
        "unit_u", "unit_v", F.lit(0.0),
    ).select(
        "a", "b", nothing.alias("to_all_a"), nothing.alias("to_all_b"),
        "u", "v", F.lit(1).cast("long").alias("to_u"), F.lit(1).cast("long").alias("to_v"),
    )
    return stage(whole.unionByName(to_ball).unionByName(to_row), "ball-links")
