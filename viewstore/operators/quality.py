"""Data-quality checks over dumps, deliveries and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstore.functions.hours import clock_hour_ntz, dump_base_name, hour_labels_from_name, hour_start_utc
from viewstore.functions.predicates import has_colon, has_namespace_prefix
from viewstore.operators.joins import join_small
from viewstore.schema import HOUR_COLUMNS, NAMESPACE_PREFIXES, STORE_COLUMNS
from viewstore.sources.deliveries import delivery_cluster, first_and_latest_per_path
from viewstore.sources.dumps import parse_lines, valid_lines

_HOUR = 3_600_000_000  # one hour in microseconds


def bad_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every line that fails parsing, with its delivery, path and reason."""
    bad = parse_lines(lines, "line", keep=("line_id", "file_id", "line")).where(F.col("reason").isNotNull())
    paths = deliveries.select("file_id", "path")
    return join_small(bad, paths, "file_id", "left").select("line_id", "file_id", "path", "line", "reason")


def file_audit(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery: lines, invalid, colon, kept and views kept.

    Lines are reduced to one row per file before meeting the listing, so the
    join is between two tables of file size.
    """
    parsed = parse_lines(lines, "line", keep=("file_id",))
    valid = F.col("reason").isNull()
    colon = valid & has_colon(F.col("name"))
    kept = valid & ~has_colon(F.col("name"))
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(colon).alias("colon"),
        F.count_if(kept).alias("kept"),
        F.sum(F.when(kept, F.col("views"))).alias("views"),
    )
    audit = deliveries.join(per_file, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    return audit.select(
        "file_id",
        "path",
        "delivered_at",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("lines", "invalid", "colon", "kept", "views")],
    )


def duplicate_pages_in_file(lines: DataFrame) -> DataFrame:
    """Pages listed two or more times within one delivery."""
    return (
        valid_lines(lines, "line", keep=("file_id",))
        .groupBy("file_id", "lang", "name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("views").alias("views"),
            F.min("views").alias("min_views"),
            F.max("views").alias("max_views"),
        )
        .where(F.col("lines") >= 2)
    )


def filter_disagreement(lines: DataFrame) -> DataFrame:
    """Pages on which the colon filter and the prefix filter decide differently."""
    valid = valid_lines(lines, "line")
    colon_keeps = ~has_colon(F.col("name"))
    prefix_keeps = ~has_namespace_prefix(F.col("name"), NAMESPACE_PREFIXES)
    return (
        valid.where(colon_keeps != prefix_keeps)
        .groupBy("lang", "name")
        .agg(F.sum("views").alias("views"))
        .select(
            "lang",
            "name",
            (~has_colon(F.col("name"))).alias("colon_keeps"),
            (~has_namespace_prefix(F.col("name"), NAMESPACE_PREFIXES)).alias("prefix_keeps"),
            "views",
        )
    )


def namespace_views_share(lines: DataFrame) -> DataFrame:
    """Per language: raw views, views of colon titles, and their share."""
    sums = (
        valid_lines(lines, "line")
        .groupBy("lang")
        .agg(
            F.sum("views").alias("views"),
            F.coalesce(F.sum(F.when(has_colon(F.col("name")), F.col("views"))), F.lit(0).cast("bigint")).alias(
                "colon_views"
            ),
        )
    )
    share = F.when(F.col("views") > 0, F.col("colon_views").cast("double") / F.col("views"))
    return sums.withColumn("share", share)


def late_deliveries(deliveries: DataFrame, grace_hours: int = 1) -> DataFrame:
    """Deliveries that landed more than ``grace_hours`` after their hour ended."""
    labels = hour_labels_from_name(dump_base_name(F.col("path")))
    start = hour_start_utc(labels["year"], labels["month"], labels["day"], F.substring(labels["hour"], 1, 2))
    late = deliveries.withColumn("hour_start", start).withColumn(
        "_late", F.unix_micros("delivered_at") - F.unix_micros("hour_start") - F.lit(_HOUR)
    )
    return late.where(F.col("_late") > grace_hours * _HOUR).select(
        "file_id",
        "path",
        "hour_start",
        "delivered_at",
        F.floor(F.col("_late") / F.lit(60_000_000)).cast("bigint").alias("late_minutes"),
    )


def repeated_hour_loads(store: DataFrame) -> DataFrame:
    """Hours in which every distinct row occurs at least twice.

    Rows are counted per hour with null-safe grouping (a null ``bytes`` is
    equal to another null), then the smallest count per hour is ``copies``.
    """
    counted = store.groupBy(*STORE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_hour = counted.groupBy(*HOUR_COLUMNS).agg(
        F.min("_n").cast("int").alias("copies"), F.count(F.lit(1)).alias("rows")
    )
    return per_hour.where(F.col("copies") >= 2)


def _hour_grid(present: DataFrame, key_columns: list[str]) -> DataFrame:
    """Every clock hour from the earliest to the latest ``clock`` in ``present``,
    for each distinct ``key_columns`` value (with none, a single series).

    The span bounds are scalar subqueries, evaluated once and inlined; each
    key row then generates its own series, so no join multiplies the inputs.
    """
    lo = present.select(F.min("clock")).scalar()
    hi = present.select(F.max("clock")).scalar()
    series = F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("clock")
    if not key_columns:
        return present.sparkSession.range(1).select(series).where(F.col("clock").isNotNull())
    keys = present.select(*key_columns).distinct()
    return keys.select(*key_columns, series).where(F.col("clock").isNotNull())


def _split_clock(df: DataFrame, keep: list[str]) -> DataFrame:
    # Cut from the text: formatting would pass through the session's time zone.
    text = F.col("clock").cast("string")
    parts = {"year": (1, 4), "month": (6, 2), "day": (9, 2), "hh": (12, 2)}
    return df.select(*keep, *(F.substring(text, *place).alias(name) for name, place in parts.items()))


def missing_hours(store: DataFrame) -> DataFrame:
    """Clock hours between the first and last stored hour that hold no rows.

    An hour stored only under a label such as 040001 counts as present.
    """
    present = store.select(
        clock_hour_ntz(F.col("year"), F.col("month"), F.col("day"), F.substring("hour", 1, 2)).alias("clock")
    ).distinct()
    grid = _hour_grid(present, [])
    return _split_clock(grid.join(present, "clock", "left_anti"), [])


def missing_dump_files(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Cluster and clock hours in the delivery span without a non-empty dump."""
    labels = hour_labels_from_name(dump_base_name(F.col("path")))
    files = deliveries.select(
        "file_id",
        delivery_cluster(F.col("path")).alias("cluster"),
        clock_hour_ntz(labels["year"], labels["month"], labels["day"], F.substring(labels["hour"], 1, 2)).alias(
            "clock"
        ),
    )
    non_empty_ids = lines.select("file_id").distinct()
    non_empty = files.join(non_empty_ids, "file_id", "left_semi").select("cluster", "clock").distinct()
    grid = _hour_grid(files.select("cluster", "clock"), ["cluster"])
    return _split_clock(grid.join(non_empty, ["cluster", "clock"], "left_anti"), ["cluster"])


def redelivery_diff(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Pages whose summed views differ between a path's first and latest delivery."""
    pairs = first_and_latest_per_path(deliveries)
    sides = pairs.select("path", F.col("first_id").alias("file_id"), F.lit("old").alias("side")).unionByName(
        pairs.select("path", F.col("last_id").alias("file_id"), F.lit("new").alias("side"))
    )
    picked = join_small(lines.select("file_id", "line"), sides, "file_id")
    sums = (
        valid_lines(picked, "line", keep=("path", "side"))
        .groupBy("path", "lang", "name")
        .agg(
            F.sum(F.when(F.col("side") == "old", F.col("views"))).alias("old_views"),
            F.sum(F.when(F.col("side") == "new", F.col("views"))).alias("new_views"),
        )
    )
    return sums.where(~F.col("old_views").eqNullSafe(F.col("new_views")))
