"""Find benchmark items inside documents.

Windows of a document as long as a benchmark item get a SimHash, weighted by
shingle length.  Splitting fingerprints into one block more than the radius
guarantees that any two within it agree on a block, so equal blocks find every
candidate; the weighted overlap of the shingles themselves then decides.

A window without any item's shingle has similarity zero, so only windows in
which a shingle stands where some item has it are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstore.operators.joins import join_small

from .staging import stage
from .text import let, runs, words

BITS = 64
# Two windows at the least similarity of 0.8 differ in 13 bits on average;
# three standard deviations more leave about one in a thousand outside.
RADIUS = 23


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    shingle_words: int = 5,
    least_similarity: float = 0.8,
) -> DataFrame:
    """Return ``(doc_id, item_id, start_word, n_words, similarity)``, the best place per pair.

    Words are compared in lower case.  ``similarity`` is twice the weight of
    the common shingles over the weight of both sides; an item shorter than a
    shingle counts whole.  Null or wordless texts match nothing, nor do rows
    without an id; repeated rows give one result.
    """
    read = lambda df, key, text: df.select(F.col(key).alias("id"), words(F.lower(F.col(text))).alias("words"))
    items = stage(
        read(benchmark, item_column, item_text_column).filter("id IS NOT NULL AND size(words) > 0").distinct()
        .select(F.col("id").alias("item_id"), F.size("words").alias("n_words"), _shingles(F.col("words"), shingle_words).alias("own"))
        .withColumn("own_print", _simhash(F.col("own"))),
        "items",
    )
    short = items.filter(F.col("n_words") < shingle_words)
    items = items.filter(F.col("n_words") >= shingle_words)
    places = items.select("n_words", F.posexplode("own").alias("offset", "shingle")).select(
        "n_words", "offset", F.col("shingle.h").alias("h")
    ).distinct()
    texts = docs.filter(F.col(id_column).isNotNull())
    found = read(texts, id_column, text_column).select("id", F.posexplode(runs(F.col("words"), shingle_words)).alias("at", "h"))
    windows = stage(
        join_small(found, places, "h").select("id", F.struct((F.col("at") - F.col("offset")).alias("start"), "n_words").alias("window"))
        .distinct().groupBy("id").agg(F.collect_list("window").alias("windows")),
        "windows",
    )
    cut = lambda w: F.slice("shingles", F.greatest(w["start"], F.lit(0)) + 1, F.greatest(
        w["n_words"] - (shingle_words - 1) + F.least(w["start"], F.lit(0)), F.lit(1)
    ))
    printed = stage(
        read(texts, id_column, text_column).join(windows, "id").dropDuplicates(["id"])
        .select("id", "windows", _shingles(F.col("words"), shingle_words).alias("shingles"))
        .select("id", F.explode(F.transform("windows", lambda w: F.struct(w.alias("window"), cut(w).alias("shingles")))).alias("x"))
        .select("id", "x.window.*", "x.shingles").withColumn("print", _simhash(F.col("shingles"))),
        "window-prints",
    )
    agree = ["n_words", "block", "bits"]
    pairs = join_small(
        printed.select("id", "start", "n_words", "print", F.explode(_blocks(F.col("print"))).alias("b")).select("*", "b.*"),
        items.select("item_id", "n_words", "own_print", F.explode(_blocks(F.col("own_print"))).alias("b"))
        .select("item_id", "n_words", "own_print", "b.*"),
        agree,
    ).filter(F.bit_count(F.col("print").bitwiseXOR(F.col("own_print"))) <= RADIUS)
    pairs = pairs.select("id", "start", "n_words", "item_id").distinct()
    verified = join_small(
        pairs.join(printed, ["id", "start", "n_words"]), items.select("item_id", "own"), "item_id"
    ).select("id", "item_id", "start", "n_words", _similarity(F.col("shingles"), F.col("own")).alias("similarity"))
    widths = [row.n_words for row in short.select("n_words").distinct().collect()]
    if widths:
        verified = verified.unionByName(_whole(read(texts, id_column, text_column), short, widths))
    return (
        verified.filter(F.col("similarity") >= least_similarity).groupBy("id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"), "n_words")).alias("best"))
        .select(
            F.col("id").alias("doc_id"), "item_id", F.greatest(-F.col("best.start"), F.lit(0)).alias("start_word"),
            "best.n_words", "best.similarity",
        )
    )


def _whole(texts: DataFrame, short: DataFrame, widths: list[int]) -> DataFrame:
    """Every place of the items that are shorter than a shingle, which match whole or not at all."""
    of = lambda width: F.transform(
        runs(F.col("words"), width), lambda h, at: F.struct(h.alias("h"), at.alias("start"), F.lit(width).alias("n_words"))
    )
    found = texts.select("id", F.explode(F.concat(*map(of, widths))).alias("run")).select("id", "run.*")
    whole = short.select("item_id", "n_words", F.get("own", F.lit(0))["h"].alias("h"))
    return join_small(found, whole, ["h", "n_words"]).select("id", "item_id", "start", "n_words", F.lit(1.0).alias("similarity"))


def _shingles(items: Column, width: int) -> Column:
    """Every shingle's hash ``h`` and weight ``w``, the letters it holds."""
    return runs(items, width, lambda *parts: F.struct(
        F.xxhash64(*parts).alias("h"), F.length(F.concat_ws("", *parts)).alias("w")
    ))


def _simhash(shingles: Column) -> Column:
    leaning = lambda b: F.aggregate(
        shingles, F.lit(0), lambda total, s: total + F.when(F.getbit(s["h"], b) == 1, s["w"]).otherwise(-s["w"])
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"),
        lambda print_, b: F.when(leaning(b) > 0, print_.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(print_),
    )


def _blocks(print_: Column) -> Column:
    """``RADIUS + 1`` pieces of a fingerprint, with their numbers."""
    edges = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(print_, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ))


def _similarity(left: Column, right: Column) -> Column:
    weight = lambda shingles: F.aggregate(shingles, F.lit(0), lambda total, s: total + s["w"])
    both = weight(F.array_distinct(left)) + weight(F.array_distinct(right))
    return 2 * weight(F.array_intersect(left, right)) / both
