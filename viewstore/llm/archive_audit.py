"""Find damaged records by comparing two copies of web archives.

Each archive gets a hash tree over its records: leaves cover ordered ranges of
offsets, every node hashes the nodes below it.  Copies with equal roots are
equal; below unequal ones only the branches that differ are followed, down to
the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

# Bytes of an archive that a leaf covers, and nodes below a node.
LEAF_BYTES, FANOUT = 1 << 18, 16
# Pages that make up an archive.
ARCHIVE_PAGES = 1_000


def warc_records(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Pages as WARC response records: ``(archive, offset, record)``.

    A thousand consecutive ids make an archive, their records following each
    other without gaps.  Null urls and pages are empty; rows without an id
    are spread over archives of their own.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    body = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), text(html_column))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), text(url_column),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"),
    )
    order = F.col(id_column).cast("long")
    size = F.octet_length("record").cast("long")
    archive = Window.partitionBy("archive").orderBy("order", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, 0)
    return pages.select(
        F.coalesce(
            F.floor(order / ARCHIVE_PAGES), -1 - F.pmod(F.xxhash64(url_column, html_column), F.lit(1_000_000))
        ).alias("archive"),
        order.alias("order"), F.concat(head, body, F.lit("\r\n\r\n")).alias("record"),
    ).select("archive", (F.sum(size).over(archive) - size).alias("offset"), "record")


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return ``(archive, offset, status)`` of every record that differs.

    Both sides have ``(archive, offset, record)``.  ``status`` is ``changed``,
    ``missing`` if only the first copy has the record, or ``added`` if only
    the second has.  Null records count as empty; rows without an archive or
    offset can't be placed and are ignored.  Records that repeat an offset
    belong together and differ if their number or any of them does.
    """
    sides = [stage(_leaves(side), "records") for side in (first, second)]
    furthest = max(side.agg(F.max("leaf")).first()[0] or 0 for side in sides)
    levels = [[_above(side, "digest", "offset", F.col("leaf")) for side in sides]]
    while furthest:
        furthest //= FANOUT
        levels.append([_above(side, "digest", "node", F.floor(F.col("node") / FANOUT)) for side in levels[-1]])
    differing = None
    for nodes in reversed(levels):
        if differing is not None:
            parents = differing.select("archive", F.col("node").alias("parent"))
            nodes = [
                side.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "left_semi").drop("parent")
                for side in nodes
            ]
        differing = stage(_unequal(*nodes, ["archive", "node"]), "differing")
    ranges = differing.select("archive", F.col("node").alias("leaf"))
    records = [side.join(ranges, ["archive", "leaf"], "left_semi").select("archive", "offset", "digest") for side in sides]
    return _unequal(*records, ["archive", "offset"])


def _leaves(records: DataFrame) -> DataFrame:
    """One digest per offset; repeated records are counted, not gathered."""
    hashed = records.filter("archive IS NOT NULL AND offset IS NOT NULL").select(
        "archive", "offset", F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest")
    )
    return (
        hashed.groupBy("archive", "offset", "digest").agg(F.count("*").alias("copies"))
        .groupBy("archive", "offset").agg(_together(F.struct("digest", "copies")).alias("digest"))
        .withColumn("leaf", F.floor(F.col("offset") / LEAF_BYTES))
    )


def _above(nodes: DataFrame, digest: str, place: str, parent: Column) -> DataFrame:
    return stage(
        nodes.select("archive", parent.alias("above"), F.struct(place, digest).alias("child"))
        .groupBy("archive", F.col("above").alias("node")).agg(_together(F.col("child")).alias("digest")),
        "nodes",
    )


def _together(items: Column) -> Column:
    return F.sha2(F.to_json(F.array_sort(F.collect_list(items))), 256)


def _unequal(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    both = first.withColumnRenamed("digest", "a").join(second.withColumnRenamed("digest", "b"), keys, "full")
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    return both.filter(~F.col("a").eqNullSafe(F.col("b"))).select(*keys, status.alias("status"))
