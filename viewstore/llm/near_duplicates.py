"""Group near-duplicate documents by the exact overlap of their word shingles.

One hash function gives every document a bottom-k sketch: its smallest shingle
hashes.  Inverted lists of the retained values bring together documents that
may be alike, an estimate over the union of two sketches drops most pairs that
are not, and the full shingle sets decide.

Groups of copies can be large, so no list is expanded into pairs:

* documents with the same shingle set count as one from the start;
* two sketches that are alike must share one of their rarer values, so each
  document enters only the lists of those;
* each list compares its members with one central member, and afterwards only
  members still outside that member's group with the rest, in bounded blocks;
* those get longer sketches first, so that pages of one template, alike in much
  of their text but never linked, no longer meet unless they share about two
  thirds of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .hashing import pieces, shingle_hashes, shingle_sets, word_hashes
from .staging import stage

# Retained shingle hashes per document, and per document compared with more than a centre.
SKETCH_SIZE, LONG_SKETCH_SIZE = 64, 256
SKETCH_COLUMNS = "id long, n_shingles long, set_a long, set_b long, sketch array<long>"
# Documents on either side of one block of comparisons.
BLOCK = 128


def near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every document.

    Two documents are linked when ``100 * |A & B| >= min_percent * |A | B|``
    over their sets of distinct shingles; a text shorter than a shingle has its
    whole word sequence as the only one.  ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document that bears it.

    Null and wordless texts have no shingles and are linked with nothing.  Rows
    without an id are not linked either and have a null ``component_id`` and
    ``kept`` false.  Rows that repeat an id should repeat its text; they get
    the same answer.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stage(
        texts.mapInArrow(
            lambda batches: _sketch(batches, shingle_words, SKETCH_SIZE), SKETCH_COLUMNS
        ),
        "sketches",
    )
    linkable = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    classes = stage(linkable.groupBy("set_a", "set_b").agg(F.min("id").alias("id")), "classes")
    distinct = stage(
        linkable.join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"]).select("id", "n_shingles", "sketch"),
        "distinct-sketches",
    )
    members = _lists(distinct, min_percent, SKETCH_SIZE)
    pairs = _central_pairs(members, distinct, min_percent)
    candidates = stage(texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "candidates")

    links = stage(_compare(_around_centre(pairs), candidates, shingle_words, min_percent), "near-links")
    groups = stage(components(links), "near-groups")
    undecided = candidates.join(_apart(members, groups), "id", "left_semi")
    longer = stage(
        undecided.mapInArrow(lambda batches: _sketch(batches, shingle_words, LONG_SKETCH_SIZE), SKETCH_COLUMNS)
        .select("id", "n_shingles", "sketch"),
        "long-sketches",
    )
    rest = _outsiders(_lists(longer, min_percent, LONG_SKETCH_SIZE), groups)
    more = stage(_compare(rest, candidates, shingle_words, min_percent), "far-links")
    if not more.isEmpty():
        groups = stage(components(links.union(more)), "all-groups")

    grouped = stage(
        classes.join(groups, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component_id")),
        "class-groups",
    )
    found = sketches.withColumn("linkable", F.expr("n_shingles > 0 AND id IS NOT NULL"))
    return (
        found.filter("linkable").join(grouped, ["set_a", "set_b"])
        .unionByName(found.filter("NOT linkable").withColumn("component_id", F.col("id")))
        .select(
            F.col("id").alias("doc_id"), "n_shingles", "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
        )
    )


def _sketch(batches: Iterator[pa.RecordBatch], width: int, retained: int) -> Iterator[pa.RecordBatch]:
    """Size, two hashes of the whole shingle set, and the smallest values."""
    for batch in batches:
        for part in pieces(batch, "text"):
            hashes, bounds = shingle_hashes(*word_hashes(part["text"]), width)
            sizes, first, second, kept = [], [], [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                own = np.unique(hashes[a:b])
                sizes.append(len(own))
                first.append(int(own.sum()))
                second.append(int((own * (own >> 7 | 1)).sum()))
                kept.append(own[:retained])
            lengths = np.concatenate(([0], np.cumsum([len(x) for x in kept]))).astype(np.int32)
            sketch = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(kept)))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), sketch],
                ["id", "n_shingles", "set_a", "set_b", "sketch"],
            )


def _least_common(min_percent: int, retained: int) -> int:
    """Values that the full sketches of two linked documents share at least.

    Of the ``retained`` smallest values of the union, each is common with
    the probability of the similarity; 4.75 standard deviations below the
    mean leave about one link in a million at the very threshold.
    """
    share = min_percent / 100
    return max(1, math.floor(retained * share - 4.75 * math.sqrt(retained * share * (1 - share))))


def _lists(distinct: DataFrame, min_percent: int, retained: int) -> DataFrame:
    """Inverted lists: ``(value, id, n_shingles, shared)``, only of each sketch's rarer values.

    If two sketches share at least ``c`` of ``k`` values, they share one of
    the ``k - c + 1`` rarest of either.  Values of one document only count as
    rarest but need no list.  ``shared`` is how many values have one.
    """
    values = distinct.select("id", "n_shingles", F.explode("sketch").alias("value"))
    frequent = stage(values.groupBy("value").agg(F.count("*").alias("documents")).filter("documents > 1"), "values")
    common = _least_common(min_percent, retained)
    size = F.least("n_shingles", F.lit(retained))
    # A sketch that holds the whole set of both sides gives the exact bound.
    whole = F.col("n_shingles") * 100 <= F.lit(retained * min_percent)
    least = F.when(whole, F.ceil(F.col("n_shingles") * min_percent / 100)).otherwise(F.least(size, F.lit(common)))
    return stage(
        values.join(frequent, "value")
        .groupBy("id", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("listed"))
        .withColumn("take", (F.size("listed") + 1 - least).cast("int"))
        .filter("take > 0")
        .select("id", "n_shingles", F.size("listed").alias("shared"), F.explode(F.slice("listed", 1, F.col("take"))).alias("entry"))
        .select("entry.value", "id", "n_shingles", "shared"),
        "lists",
    )


def _central_pairs(members: DataFrame, distinct: DataFrame, min_percent: int) -> DataFrame:
    """Pairs ``(centre, id)`` of each list that their sketches let pass.

    The centre is the member with the most shared values: of edited copies,
    the one with the fewest edits.
    """
    centres = stage(
        members.groupBy("value")
        .agg(F.count("*").alias("members"), F.max(F.struct("shared", (-F.col("id")).alias("id"))).alias("best"))
        .filter("members > 1").select("value", (-F.col("best.id")).alias("centre")),
        "centres",
    )
    pairs = stage(members.join(centres, "value").filter("id != centre").select("centre", "id").distinct(), "pairs")
    left = distinct.select(F.col("id").alias("centre"), F.col("n_shingles").alias("n"), F.col("sketch").alias("other"))
    # The smallest values of the union, and how many of them both sides hold.
    union = F.slice(F.array_sort(F.array_union("sketch", "other")), 1, SKETCH_SIZE)
    both = F.size(F.array_intersect(union, F.array_intersect("sketch", "other")))
    return stage(
        pairs.join(distinct, "id").join(left, "centre")
        .filter(F.least("n", "n_shingles") * 100 >= F.greatest("n", "n_shingles") * min_percent)
        .filter(both * SKETCH_SIZE >= F.size(union) * _least_common(min_percent, SKETCH_SIZE))
        .select("centre", "id"),
        "likely-pairs",
    )


def _around_centre(pairs: DataFrame) -> DataFrame:
    """Blocks that compare each centre with its partners."""
    counts = stage(pairs.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "centre-blocks")
    key = lambda block: F.xxhash64("centre", block)
    centres = counts.select(
        "centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    ).select(key(F.col("block")).alias("block"), F.lit(0).alias("side"), F.col("centre").alias("id"), F.col("centre").alias("group"))
    partners = pairs.join(counts, "centre").select(
        key(F.pmod(F.xxhash64("id"), "blocks")).alias("block"), F.lit(1).alias("side"), "id", F.col("id").alias("group")
    )
    return centres.union(partners)


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of lists with the ``group`` that each belongs to so far."""
    return stage(
        members.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component"), "placed"
    )


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Ids in lists of several groups whose members have not all been compared."""
    placed = _placed(members, groups)
    several = placed.groupBy("value").agg(
        F.count("*").alias("members"), F.min("group").alias("least"), F.max("group").alias("most")
    ).filter("members > 2 AND least != most").select("value")
    return placed.join(several, "value", "left_semi").select("id").distinct()


def _outsiders(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks that compare what shares a list but not yet a group.

    Per list, the group that most central members belong to is the home;
    members of other groups are its outsiders.  All outsiders of a home are
    compared with its members and with each other, among similar sizes only.
    """
    placed = _placed(members, groups)
    homes = stage(
        placed.groupBy("value").agg(
            F.min("group").alias("least"), F.max("group").alias("most"),
            F.max(F.struct("shared", (-F.col("id")).alias("id"), "group")).alias("best"),
        )
        .filter("least != most").select("value", F.col("best.group").alias("home")),
        "homes",
    )
    step = math.log(1.25)
    graded = lambda df: df.withColumn("grade", F.floor(F.log("n_shingles") / step).cast("int"))
    outside = stage(
        graded(placed.join(homes, "value").filter("group != home").select("home", "id", "group", "n_shingles").distinct()),
        "outsiders",
    )
    inside = graded(
        placed.select("id", "group", "n_shingles").distinct()
        .join(outside.select(F.col("home").alias("group")).distinct(), "group", "left_semi")
    ).withColumn("home", F.col("group"))
    targets = stage(outside.unionByName(inside), "targets")
    # Blocks of longer documents hold fewer of them.
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK), F.floor(F.lit(500_000) / F.pow(F.lit(1.25), F.col("grade") + 1))))
    columns = stage(
        targets.groupBy("home", "grade").agg(F.count("*").alias("number"))
        .select("home", "grade", F.ceil(F.col("number") / room).alias("columns")),
        "target-blocks",
    )
    rows = stage(outside.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("rows")), "query-blocks")
    key = F.xxhash64("home", "grade", "column", "row").alias("block")
    upto = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    held = (
        targets.join(columns, ["home", "grade"]).join(rows, "home")
        .withColumn("column", F.pmod(F.xxhash64("id"), "columns")).withColumn("row", upto("rows"))
        .select(key, F.lit(0).alias("side"), "id", "group")
    )
    asked = (
        outside.join(rows, "home").withColumn("row", F.pmod(F.xxhash64("id", F.lit(1)), "rows"))
        .withColumn("grade", F.explode(F.array(*(F.col("grade") + d for d in (-1, 0, 1)))))
        .join(columns, ["home", "grade"]).withColumn("column", upto("columns"))
        .select(key, F.lit(1).alias("side"), "id", "group")
    )
    return held.union(asked)


def _compare(blocks: DataFrame, texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Links ``(a, b)`` between the two sides of each block, by full shingle sets.

    One link from a document to each group of the other side is enough.
    """
    return (
        blocks.join(texts, "id")
        .repartition(F.col("block")).sortWithinPartitions("block", "side")
        .mapInArrow(lambda batches: _linked(batches, width, min_percent), "a long, b long")
    )


class _Held:
    """The documents of one block's first side, indexed by shingle."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.groups: list[int] = []
        self.sets: list[np.ndarray] = []
        self.values: np.ndarray | None = None

    def add(self, doc: int, group: int, shingles: np.ndarray) -> None:
        self.ids.append(doc)
        self.groups.append(group)
        self.sets.append(shingles)
        self.values = None

    def linked(self, doc: int, group: int, shingles: np.ndarray, min_percent: int) -> list[int]:
        if not self.ids:
            return []
        if self.values is None:
            self.sizes = np.array([len(x) for x in self.sets])
            values = np.concatenate(self.sets)
            order = np.argsort(values, kind="stable")
            self.values, self.owners = values[order], np.repeat(np.arange(len(self.ids)), self.sizes)[order]
        low = np.searchsorted(self.values, shingles, "left")
        found = np.searchsorted(self.values, shingles, "right") - low
        at = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        common = np.bincount(self.owners[at], minlength=len(self.ids))
        alike = np.flatnonzero(100 * common >= min_percent * (self.sizes + len(shingles) - common))
        partners = {self.groups[i]: self.ids[i] for i in alike}
        partners.pop(group, None)
        return list(partners.values())


def _linked(batches: Iterator[pa.RecordBatch], width: int, min_percent: int) -> Iterator[pa.RecordBatch]:
    block, held = None, _Held()
    for batch in batches:
        a: list[int] = []
        b: list[int] = []
        for part in pieces(batch, "text"):
            sets = shingle_sets(part["text"], width)
            columns = (part[name].to_pylist() for name in ("block", "side", "id", "group"))
            for key, side, doc, group, shingles in zip(*columns, sets, strict=True):
                if key != block:
                    block, held = key, _Held()
                if side == 0:
                    held.add(doc, group, shingles)
                    continue
                partners = held.linked(doc, group, shingles, min_percent)
                a += [doc] * len(partners)
                b += partners
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
