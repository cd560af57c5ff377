"""Rank documents for short query texts by the terms they share.

Only terms of the queries can score, so each document shrinks to how often it
holds them, and to its length in coarse steps.  Documents alike in both score
alike: they form a class, which is scored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hashing import IS_PUNCTUATION, pieces, word_hashes
from .staging import stage

# Distinct (item, term) pairs sent to the tasks at once; more items are searched in several turns.
PAIRS_PER_TURN = 1_000_000
# Entries of the matrices that a task multiplies.
_CELLS = 4_000_000


def search(
    docs: DataFrame, items: DataFrame, top: int = 50, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """The ``top`` best documents for each item, as ``(item_id, rank, doc_id, score)``.

    A term is a run of letters, digits and non-ASCII characters; only A-Z are
    lower-cased.  Rare terms weigh more; further occurrences in a document, and
    occurrences in a long one, count less.  All of it is in whole numbers, so
    equal documents tie exactly; ties go by ascending id (an integer; null first).

    Items with the same id are searched as one, with the terms of all their
    texts.  Null or empty texts have no terms, and items that no document
    matches give no rows.  Each repeated row of ``docs`` is a document.
    """
    pairs = stage(_item_terms(items.select(F.col(item_id_column).alias("item_id"), F.col(item_text_column).alias("text"))), "item-terms")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    turns = max(1, -(-pairs.count() // PAIRS_PER_TURN))
    turn = F.pmod(F.xxhash64("item_id"), F.lit(turns))
    found = [_search(docs, pairs.filter(turn == i), top) for i in range(turns)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def _item_terms(items: DataFrame) -> DataFrame:
    """Each item's distinct terms, as hashes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, bounds = word_hashes(batch["text"], IS_PUNCTUATION)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(rows)), pa.array(terms.view(np.int64))], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(hashed, f"item_id {kind}, term long").distinct()


def _search(docs: DataFrame, pairs: DataFrame, top: int) -> DataFrame:
    """The result for the items in ``pairs``, which fit into memory."""
    known = pairs.orderBy("item_id", "term").toArrow()
    terms, column = np.unique(known["term"].to_numpy(), return_inverse=True)
    ids = known["item_id"].combine_chunks().dictionary_encode("encode")
    item, ids = ids.indices.to_numpy(), ids.dictionary

    bags = stage(_bags(docs, terms), "bags")
    total, length = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for row in bags.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in holding.tolist()], float)
    classes = _classes(bags, total, length, top)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``top`` best classes of this task for each item."""
        leaders: dict[int, list[tuple[int, int, list]]] = {}
        per_block = max(1, _CELLS // max(len(terms), 1))
        for batch in batches:
            for at in range(0, batch.num_rows, per_block):
                block = batch.slice(at, per_block)
                gains = _gains(block, len(terms))
                first = pa.compute.list_element(block["members"], 0).fill_null(-(2**63)).to_numpy(zero_copy_only=False)
                for low in range(0, len(ids), per_block):
                    here = (item >= low) & (item < low + per_block)
                    matrix = np.zeros((len(terms), min(per_block, len(ids) - low)))
                    matrix[column[here], item[here] - low] = weights[column[here]]
                    # Whole numbers below 2^53 for items of up to 300,000 terms, so the sums are exact.
                    scores = (gains @ matrix).astype(np.int64)
                    for i, score in enumerate(scores.T, low):
                        held = leaders.setdefault(i, [])
                        least = max(held[-1][0], 1) if len(held) == top else 1
                        rows = np.flatnonzero(score >= least)
                        rows = rows[np.lexsort((first[rows], -score[rows]))[:top]]
                        held += [(int(score[r]), int(first[r]), block["members"][int(r)].as_py()) for r in rows]
                        held.sort(key=lambda leader: (-leader[0], leader[1]))
                        del held[top:]
        found = [(i, score, members) for i, held in leaders.items() for score, _, members in held]
        yield pa.RecordBatch.from_arrays(
            [
                ids.take(pa.array([i for i, _, _ in found], pa.int32())),
                pa.array([score for _, score, _ in found], pa.int64()),
                pa.array([members for _, _, members in found], pa.list_(pa.int64())),
            ],
            ["item_id", "score", "members"],
        )

    kind = pairs.schema["item_id"].dataType.simpleString()
    found = classes.mapInArrow(best, f"item_id {kind}, score long, members array<long>")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        found.select("item_id", "score", F.explode("members").alias("doc_id"))
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        .select("item_id", "rank", "doc_id", "score")
    )


def _bags(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Each document's length ``n``, and which of the ``known`` terms it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, bounds = word_hashes(piece["text"], IS_PUNCTUATION)
                hashes = hashes.view(np.int64)
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hits = np.flatnonzero(known[place] == hashes) if len(known) else np.zeros(0, np.int64)
                row = np.searchsorted(bounds, hits, side="right") - 1
                both, times = np.unique(row * max(len(known), 1) + place[hits], return_counts=True)
                row, term = np.divmod(both, max(len(known), 1))
                ends = pa.array(np.searchsorted(row, np.arange(piece.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        piece["doc_id"], pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                    ],
                    ["doc_id", "n", "terms", "times"],
                )

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


def _classes(bags: DataFrame, total: int, length: int, top: int) -> DataFrame:
    """Documents that must score alike, as one row with the ``top`` smallest ids.

    Rows meet by a hash of length step, terms and counts; the grouping compares
    the values themselves.  A class may hold most documents: each task passes on
    only its ``top`` smallest ids of it.
    """
    alike = ["m", "terms", "times"]
    by_id = Window.partitionBy(*alike).orderBy("doc_id")
    return (
        bags.filter(F.size("terms") > 0)
        .withColumn("m", F.expr(f"50 + (CAST(50 * n AS DECIMAL(20, 0)) * {total}BD) div {max(length, 1)}BD"))
        .withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= top)
        .groupBy(*alike).agg(F.sort_array(F.collect_list(F.struct("place", "doc_id"))).alias("members"))
        .withColumn("members", F.col("members.doc_id"))
    )


def _gains(classes: pa.RecordBatch, width: int) -> np.ndarray:
    """What each term adds to the score of each class, before its weight."""
    times, m = classes["times"], classes["m"].to_numpy()
    row = np.repeat(np.arange(len(m)), pa.compute.list_value_length(times).to_numpy())
    tf = times.flatten().to_numpy().astype(np.int64)
    gains = np.zeros((len(m), width))
    gains[row, classes["terms"].flatten().to_numpy()] = (1_000_000_000 * tf) // (1000 * tf + 20 * m[row])
    return gains
