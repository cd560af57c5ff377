"""Remove passages that repeat, line by line, anywhere in a corpus.

Every run of three consecutive lines is hashed, and every shorter run that
holds many words.  A run that occurs more than once keeps its first place, by
document id and position; the lines that its later places cover are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stage
from .text import SPACE_RUN, let, trimmed, unused

WINDOW = 3
# Fewer lines are a passage of their own if they hold so many words.
LONG_PASSAGE = 50


def drop_repeated_lines(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut from the text, and how many as ``n_removed_lines``.

    Lines are compared without surrounding white space; lines without words
    belong to no run and stay.  Null texts and rows without an id pass as they
    are.  Rows that repeat an id and a text count as one document; other rows
    with the same id are documents of their own.  A text can end up
    empty when all its lines are found elsewhere.  If ``docs`` has a column
    ``n_removed_lines`` already, it stays, and the new one gets a ``_`` more.
    """
    runs = stage(
        docs.filter(F.col(id_column).isNotNull())
        .select(_document(F.col(id_column), F.col(text_column)).alias("doc"), F.explode(_runs(F.col(text_column))).alias("run"))
        .select("doc", "run.*"),
        "line-runs",
    )
    first = stage(
        runs.groupBy("run").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("places")).filter("places > 1"),
        "repeated-runs",
    )
    later = (
        runs.join(first, "run").filter(F.struct("doc", "at") != F.col("first"))
        .groupBy("doc").agg(F.collect_set(F.struct("at", "lines")).alias("cut"))
        .select(F.col("doc.id").alias("cut_id"), F.col("doc.text_hash").alias("cut_hash"), "cut")
    )
    # The rows travel as one value, so that no column of theirs can clash.
    rows = docs.select(F.struct(*(F.col(name) for name in docs.columns)).alias("row"))
    # The cuts grow with the corpus, so they are never broadcast.
    cuts = stage(later, "cuts").hint("merge")
    text = F.col("row")[text_column]
    own = _document(F.col("row")[id_column], text)
    kept = rows.join(cuts, (own["id"] == F.col("cut_id")) & (own["text_hash"] == F.col("cut_hash")), "left")
    cleaned = F.when(F.col("cut").isNull(), F.struct(text.alias("text"), F.lit(0).alias("removed"))).otherwise(
        _without(text, F.col("cut"))
    )
    columns = [F.col("cleaned.text").alias(name) if name == text_column else F.col("row")[name].alias(name) for name in docs.columns]
    return kept.select("row", cleaned.alias("cleaned")).select(
        *columns, F.col("cleaned.removed").cast("long").alias(unused("n_removed_lines", docs.columns))
    )


def _document(id_: Column, text: Column) -> Column:
    """What tells a document apart, in the order in which documents come first."""
    return F.struct(id_.alias("id"), F.xxhash64(text).alias("text_hash"))


def _worded(text: Column) -> Column:
    """The lines with words, as ``(line, i)``."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(trimmed(line).alias("line"), i.alias("i")))
    return F.filter(lines, lambda x: x["line"] != "")


def _runs(text: Column) -> Column:
    """``(run, at, lines)`` for every window; ``at`` counts lines with words."""

    def windows(lines: Column) -> Column:
        def of(width: int) -> Column:
            """Every run of ``width`` lines; of fewer than a window, those with many words."""

            def run(x: Column, i: Column) -> Column:
                own = [x, *(F.get(lines, i + step) for step in range(1, width))]
                hashed = F.struct(F.xxhash64(*(y["line"] for y in own)).alias("run"), i.alias("at"), F.lit(width).alias("lines"))
                return hashed if width == WINDOW else F.when(sum(y["words"] for y in own) >= LONG_PASSAGE, hashed)

            return F.slice(F.transform(lines, run), F.lit(1), F.greatest(F.size(lines) - (width - 1), F.lit(0)))

        return F.array_compact(F.concat(*(of(width) for width in range(WINDOW, 0, -1))))

    counted = F.transform(_worded(text), lambda x: F.struct(x["line"], F.size(F.split(x["line"], SPACE_RUN)).alias("words")))
    return let(counted, windows)


def _without(text: Column, cut: Column) -> Column:
    """The text without the lines that any of the cuts covers, and their number."""
    covered = F.array_distinct(F.flatten(F.transform(cut, lambda c: F.sequence(c["at"], c["at"] + c["lines"] - 1))))
    worded = F.transform(_worded(text), lambda x: x["i"])
    gone = let(worded, lambda places: F.transform(covered, lambda at: F.get(places, at)))
    join = lambda lines, g: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), g), lambda i: F.get(lines, i)), "\n"
    )
    return let(gone, lambda g: F.struct(
        let(F.split(text, "\n"), lambda lines: join(lines, g)).alias("text"), F.size(g).alias("removed")
    ))
