"""Page totals by what their titles say."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstore.functions.predicates import has_colon


def decoded_title(name):
    """A title with ``%XX`` escapes replaced by their bytes, in one pass.

    Other percent signs and plus signs stay.  If the bytes are no valid UTF-8,
    the title stays as it is.
    """
    escaped = F.regexp_replace(F.regexp_replace(name, "%(?![0-9A-Fa-f]{2})", "%25"), "[+]", "%2B")
    decoded = F.url_decode(escaped)
    # Decoding puts U+FFFD in place of invalid bytes; one may also have been there.
    replaced = F.regexp_count(decoded, F.lit("�"))
    known = F.regexp_count(name, F.lit("�|(?i:%EF%BF%BD)"))
    return F.when(~F.contains(name, F.lit("%")) | (replaced > known), name).otherwise(decoded)


def decoded_page_totals(store: DataFrame) -> DataFrame:
    """Views per page with the spellings of a title added up, namespace pages dropped."""
    spellings = store.groupBy("lang", "name").agg(F.sum("views").alias("views"))
    titled = spellings.select("lang", decoded_title(F.col("name")).alias("title"), "views")
    return (
        titled.where(~has_colon(F.col("title")))
        .groupBy("lang", "title").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("spellings"))
    )


def title_suggestions(totals: DataFrame, letters: int = 8, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages for every beginning of up to ``letters`` characters."""
    lower = F.lower("name")
    lengths = F.sequence(F.lit(1), F.least(F.length(lower), F.lit(letters)))
    begun = totals.where(F.length(lower) > 0).select(
        "lang", F.explode(F.transform(lengths, lambda n: F.substring(lower, F.lit(1), n))).alias("prefix"), "name", "views"
    )
    best = Window.partitionBy("lang", "prefix").orderBy(F.col("views").desc(), F.col("name").asc())
    ranked = begun.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("lang", "prefix", F.col("rank").cast("int").alias("rank"), "name", "views")


def working_set(totals: DataFrame) -> DataFrame:
    """Per language, the fewest pages that make up half and nine tenths of its views.

    Pages with equal totals are counted, not listed, so a language's running
    sums cover only its distinct totals.
    """
    levels = totals.where("views > 0").groupBy("lang", "views").agg(F.count(F.lit(1)).alias("n"))
    language = Window.partitionBy("lang")
    above = language.orderBy(F.col("views").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = levels.select(
        "lang", "n", "views", F.sum(F.col("n") * F.col("views")).over(language).alias("all_views"),
        F.coalesce(F.sum(F.col("n") * F.col("views")).over(above), F.lit(0)).alias("views_above"),
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("pages_above"),
    )

    def fewest(tenths: int):
        missing = tenths * F.col("all_views") - 10 * F.col("views_above")
        needed = F.call_function("div", missing + 10 * F.col("views") - 1, 10 * F.col("views"))
        return F.min(F.when((missing > 0) & (needed <= F.col("n")), F.col("pages_above") + needed))

    return sums.groupBy("lang").agg(
        F.sum("n").alias("pages"), F.first("all_views").alias("views"), fewest(5).alias("pages_50"), fewest(9).alias("pages_90")
    )
