"""Keep or reject documents by a table of thresholds.

The table is compiled into one projection: every measure is a column
expression over the text, every rule a comparison of two measures.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import SPACE_RUN, let, runs, trimmed, words


class Rule(NamedTuple):
    """``least * per <= measure <= most * per``; a null bound is open."""

    name: str
    measure: str
    per: str
    least: float | None
    most: float | None


RULES = (
    Rule("word length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("capitals", "n_capitals", "word_chars", None, 0.4),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 0.5),
    Rule("repeated words", "n_repeat_words", "n_words", None, 0.3),
    Rule("stop words", "n_stop_words", "n_words", 0.05, None),
)

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for as with was on be by are this not or from at which "
    "le la les de des et en un une du que qui dans pour par sur au est pas il avec "
    "der die das und zu den von mit ist im ein eine nicht auf für sich dem des auch "
    "el los las y se del una por con no para es al lo como más su"
)


def quality(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: tuple[Rule, ...] = RULES,
    stop_words: str = STOP_WORDS,
) -> DataFrame:
    """Return every row's id, its measures and the verdict.

    ``base_failed`` marks texts of fewer than 50 words, and those with over
    half of the words in three-word runs that occur more than once; ``kept``
    is false for them and for texts that break a rule, named in
    ``broken_rules``.  A null text counts as empty and fails.  Rows stay as
    they are: repeated and null ids are judged row by row.
    """
    # As a generated row the measures are computed once; the optimizer would copy
    # projected ones into every condition of a filter on the verdict.
    measured = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).select("doc_id", F.inline(F.array(let(F.col("text"), lambda text: _measures(text, stop_words)))))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    broken = F.array_compact(F.array(*(F.when(~_holds(rule), F.lit(rule.name)) for rule in rules)))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(broken) == 0)).alias("kept"),
        broken.alias("broken_rules"),
    )


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that pass, judged where they are, without a join."""
    row = F.struct(*(F.col(name) for name in docs.columns))
    text = F.col(options.pop("text_column", "text"))
    judged = quality(docs.select(row.alias("row"), text.alias("text")), id_column="row", **options)
    return judged.filter("kept").select("doc_id.*")


def _holds(rule: Rule) -> Column:
    measure, per = F.col(rule.measure), F.col(rule.per)
    held = F.lit(True)
    if rule.least is not None:
        held &= measure >= rule.least * per
    if rule.most is not None:
        held &= measure <= rule.most * per
    return held


def _measures(text: Column, stop_words: str) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: trimmed(line) != "")
    only = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", ""))
    stops = stop_words.split()
    named = {
        "word_chars": F.length(F.regexp_replace(text, SPACE_RUN, "")),
        "n_symbols": only("#*$%&|<>"),
        "n_capitals": only("\\p{Lu}"),
    }
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")
    ))
    of_words = let(words(text), lambda x: F.struct(
        F.size(x).alias("n_words"),
        _repeated(x).alias("n_repeat_words"),
        F.size(F.filter(x, lambda word: F.lower(word).isin(stops))).alias("n_stop_words"),
    ))
    return let(F.struct(of_lines.alias("l"), of_words.alias("w")), lambda x: F.struct(
        *(value.cast("long").alias(name) for name, value in named.items()),
        *(x["l"][name].cast("long").alias(name) for name in ("n_lines", "n_dup_lines")),
        *(x["w"][name].cast("long").alias(name) for name in ("n_words", "n_repeat_words", "n_stop_words")),
    ))


def _repeated(items: Column, width: int = 3) -> Column:
    """How many words lie in runs of ``width`` words that occur twice or more."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda run, other: F.coalesce(run["h"] == other["h"], F.lit(False))
        starts = let(placed, lambda p: F.array_sort(F.transform(
            F.filter(p, lambda run, i: again(run, F.get(p, i - 1)) | again(run, F.get(p, i + 1))), lambda run: run["i"]
        )))
        # A run adds what the next one doesn't cover.
        added = let(starts, lambda s: F.transform(
            s, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(s, i + 1) - at, F.lit(width)))
        ))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    return F.when(F.size(items) < width, 0).otherwise(let(
        runs(items, width),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)),
    ))
