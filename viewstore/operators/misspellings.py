"""Misspelt titles and the much more viewed pages that readers meant.

Two names within two edits of each other become equal when up to two characters
are taken out of each.  Every name is therefore indexed under the hashes of all
such remainders, and only names that share one are compared.  Their number grows
with the square of the name's length, so long names are found by pieces instead:
of three pieces of a name, two edits leave at least one whole.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstore.operators.joins import materialize
from viewstore.operators.ranking import page_totals

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDITS = 2
# Names up to this length are found by remainders, pairs of longer ones by pieces.
SHORT = 30

_BASE = 0x9E3779B97F4A7C15
_SHIFT = np.uint64(pow(_BASE, -1, 2**64))


def misspelt_titles(store: DataFrame, least_length: int = 6, times_views: int = 10) -> DataFrame:
    """Pages with a similar title in their language that has ``times_views`` times the views.

    Returns ``lang, name, intended, distance, views, intended_views``.  The
    nearest such page is the intended one; of equally near ones the most viewed,
    then the first by name.  Names of fewer than ``least_length`` characters and
    pages without views are left out.
    """
    pages = materialize(
        page_totals(store).where((F.col("views") > 0) & (F.char_length("name") >= least_length))
        .withColumns({"page": F.monotonically_increasing_id(), "length": F.char_length("name")})
    )
    # An intended page has at least this many views, which most pages lack.
    meant = pages.where(F.col("views") >= times_views)
    pairs = _by_remainders(pages, meant, times_views).unionByName(_by_pieces(pages, meant, times_views)).distinct()
    side = lambda key, *columns: pages.select(F.col("page").alias(key), *columns)
    compared = (
        pairs.join(side("page", "lang", "name", "views"), "page")
        .join(side("other", F.col("name").alias("intended"), F.col("views").alias("intended_views")), "other")
        .withColumn("distance", F.levenshtein("name", "intended", EDITS)).where("distance >= 0")
    )
    nearest = F.min(F.struct("distance", (-F.col("intended_views")).alias("order"), "intended", "intended_views")).alias("best")
    return compared.groupBy("lang", "name", "views").agg(nearest).select(
        "lang", "name", "best.intended", "best.distance", "views", "best.intended_views"
    )


def _meeting(left: DataFrame, right: DataFrame, keys: list[str], times_views: int) -> DataFrame:
    right = right.withColumnsRenamed({"page": "other", "views": "other_views"})
    return left.join(right, keys).where(F.col("other_views") >= times_views * F.col("views")).select("page", "other").distinct()


def _by_remainders(pages: DataFrame, meant: DataFrame, times_views: int) -> DataFrame:
    """Pairs of pages of which at least one has a short name."""
    index = lambda side: (
        side.where(F.col("length") <= SHORT + EDITS).select("page", "lang", "views", "name")
        .mapInArrow(_remainders, "page long, lang string, views long, remainder long")
    )
    return _meeting(index(pages), index(meant), ["lang", "remainder"], times_views)


def _remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each distinct remainder of each name, for all names of one length at a time."""
    for batch in batches:
        lengths = pa.compute.utf8_length(batch["name"]).to_numpy()
        for length in np.unique(lengths).tolist():
            some = batch.filter(pa.array(lengths == length))
            text = "".join(some["name"].to_pylist()).encode("utf-32-le")
            letters = np.frombuffer(text, np.uint32).reshape(-1, length).astype(np.uint64) + np.uint64(1)
            # Sums over the letters before each place; letters after a gap move down by one power.
            powers = np.cumprod(np.full(length, _BASE, np.uint64))
            sums = np.concatenate([np.zeros((len(letters), 1), np.uint64), np.cumsum(letters * letters * powers, axis=1)], axis=1)
            i, j = np.triu_indices(length, 1)
            whole = sums[:, -1:]
            one = sums[:, :-1] + _SHIFT * (whole - sums[:, 1:])
            two = sums[:, i] + _SHIFT * (sums[:, j] - sums[:, i + 1] + _SHIFT * (whole - sums[:, j + 1]))
            found = np.sort(np.concatenate([whole, one, two], axis=1).view(np.int64), axis=1)
            fresh = np.concatenate([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
            rows = pa.array(np.nonzero(fresh)[0])
            yield pa.RecordBatch.from_arrays(
                [*(some[column].take(rows) for column in ("page", "lang", "views")), pa.array(found[fresh])],
                ["page", "lang", "views", "remainder"],
            )


def _by_pieces(pages: DataFrame, meant: DataFrame, times_views: int) -> DataFrame:
    """Pairs of pages that both have long names.

    A piece may have moved, by no more than the edits before it; the edits after
    it must make up the rest of the difference in length.
    """
    parts = EDITS + 1
    keys = ["lang", "full", "part", "piece"]

    def pieces(side: DataFrame, grown: int, moves: range) -> DataFrame:
        """Pieces as a name that is ``grown`` characters longer is cut."""
        full = F.col("length") + grown
        start = lambda part: F.floor(full * part / parts).cast("int")
        cut = [
            F.struct(full.alias("full"), F.lit(part).alias("part"),
                     F.substr("name", start(part) + move + 1, start(part + 1) - start(part)).alias("piece"))
            for part in range(parts) for move in moves if part or move >= 0
        ]
        return side.where(F.col("length") > SHORT).select("page", "lang", "views", F.explode(F.array(*cut)).alias("cut")).select(
            "page", "lang", "views", "cut.*"
        )

    probes = None
    for grown in range(-EDITS, EDITS + 1):
        moves = [move for move in range(-EDITS, EDITS + 1) if abs(move) + abs(-grown - move) <= EDITS]
        probe = pieces(pages, grown, range(moves[0], moves[-1] + 1))
        probes = probe if probes is None else probes.unionByName(probe)
    return _meeting(probes.distinct(), pieces(meant, 0, range(1)), keys, times_views)
