"""Title beginnings that hold much of a language's traffic (hierarchical heavy hitters)."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstore.operators.joins import join_small, materialize
from viewstore.operators.ranking import page_totals

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Beginnings are added up to these lengths in turn, then in full.
_STEPS = (4, 16, 64)
_FAMILIES = "lang string, beginning string, own_views long, all_views long, pages long"


def title_families(store: DataFrame, one_in: int = 100) -> DataFrame:
    """Beginnings of titles whose own views are at least one ``one_in``-th of the language's.

    From the longest beginning to the shortest, each gets the views of all pages
    whose names start with it, save those under a longer one that was reported.
    Pages without views are left out.

    Only beginnings that reach the share with all their pages can be reported, at
    most ``one_in`` of each length.  Longer beginnings are looked at only below
    those, so most names are soon done with.
    """
    pages = materialize(page_totals(store).where("views > 0"))
    totals = materialize(pages.groupBy("lang").agg(F.sum("views").alias("total")))
    heavy, done = None, 0
    for limit in (*_STEPS, None):
        upto = F.char_length("name") if limit is None else F.least(F.char_length("name"), F.lit(limit))
        lengths = F.explode(F.sequence(F.lit(done + 1), upto)).alias("length")
        sums = (
            pages.where(F.char_length("name") > done).select("lang", "name", "views", lengths)
            .groupBy("lang", F.substring("name", F.lit(1), F.col("length")).alias("beginning"))
            .agg(F.sum("views").alias("all_views"), F.count("*").alias("pages"))
        )
        found = materialize(join_small(sums, totals, "lang").where(F.col("all_views") * one_in >= F.col("total")))
        heavy = found if heavy is None else heavy.unionByName(found)
        if limit is not None:
            below = found.where(F.char_length("beginning") == limit).select("lang", "beginning")
            longer = pages.where(F.char_length("name") > limit).withColumn("beginning", F.substring("name", 1, limit))
            pages, done = materialize(join_small(longer, below, ["lang", "beginning"], "left_semi").drop("beginning")), limit
    return heavy.groupBy("lang").applyInPandas(_reporter(one_in), _FAMILIES)


def _reporter(one_in: int):
    """Choose among one language's heavy beginnings, of which there are ``one_in`` of each length at most."""

    def report(heavy: pd.DataFrame) -> pd.DataFrame:
        taken: dict[str, int] = {}
        rows = []
        for row in sorted(heavy.itertuples(index=False), key=lambda row: -len(row.beginning)):
            below = taken.pop(row.beginning, 0)
            own = row.all_views - below
            if own * one_in >= row.total:
                rows.append((row.lang, row.beginning, own, row.all_views, row.pages))
                below = row.all_views
            shorter = row.beginning[:-1]
            taken[shorter] = taken.get(shorter, 0) + below
        return pd.DataFrame(rows, columns=["lang", "beginning", "own_views", "all_views", "pages"])

    return report
