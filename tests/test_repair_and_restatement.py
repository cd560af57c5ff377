"""Repairing the store and restating published numbers, on made-up rows."""

import gzip
import os
from pathlib import Path

from pyspark.sql import functions as F

from viewstore.plans.restatement import restate_daily_top
from viewstore.schema import STORE_SCHEMA
from viewstore.sinks.repair import repair_store
from viewstore.sources.store import read_store
from viewstore.streaming.surge_alerts import start_surge_alerts, surge_alerts


def _store(spark, root, rows):
    """``rows`` are (name, views, bytes, hour)."""
    full = [("en", name, views, size, "2024", "03", "01", hour) for name, views, size, hour in rows]
    spark.createDataFrame(full, STORE_SCHEMA).write.partitionBy("year", "month", "day", "hour").parquet(root)


def _rows(spark, root):
    return sorted(tuple(r) for r in read_store(spark, root).select("hour", "name", "views").collect())


def test_repair_touches_only_damaged_hours(spark, tmp_path):
    root = str(tmp_path / "store")
    twice = [("A", 1, None, "000000"), ("B", 2, 1, "000000")] * 2 + [("B", 2, 1, "000000")]
    sound = [("A", 1, 1, "010000"), ("B", 1, 1, "010000"), ("B", 1, 1, "010000")]
    titled = [("X:Y", 5, 1, "020000"), ("X:Y", 5, 1, "020000"), ("X%3AY", 5, 1, "020000"), ("Z:Z", 1, 1, "030000")]
    _store(spark, root, twice + sound + titled)
    files = lambda: sorted(Path(root).glob("year=*/month=*/day=*/hour=010000/*.parquet"))
    before = files()
    assert {r.hour: r.copies for r in repair_store(spark, root).collect()} == {"000000": 2, "020000": 1, "030000": None}
    expected = [("000000", "A", 1), ("000000", "B", 2), ("000000", "B", 2),
                ("010000", "A", 1), ("010000", "B", 1), ("010000", "B", 1), ("020000", "X%3AY", 5)]
    assert _rows(spark, root) == expected
    assert files() == before
    assert repair_store(spark, root).isEmpty()
    assert _rows(spark, root) == expected


def _land(folder: Path, number: int, hour: str, text: str) -> str:
    target = folder / str(number) / "dumps" / "c1" / f"pagecounts-20240301-{hour}.gz"
    target.parent.mkdir(parents=True)
    with gzip.open(target, "wt") as file:
        file.write(text)
    os.utime(target, (1_709_300_000 + number, 1_709_300_000 + number))
    return str(target)


def test_restatement_lists_only_changes(spark, tmp_path):
    root = str(tmp_path / "store")
    _store(spark, root, [("A", 9, 1, "000000"), ("B", 5, 1, "000000"), ("C", 1, 1, "010000"), ("D", 1, 1, "010000")])
    location = _land(tmp_path, 1, "000000", "en B 5 1\nen New 7 1\nbroken\n")
    deliveries = spark.createDataFrame(
        [(1, "dumps/c1/pagecounts-20240301-000000.gz", 1, location)], "file_id long, path string, delivered_at int, location string"
    )
    landing = f"{tmp_path}/*/dumps/*"
    changes = restate_daily_top(spark, deliveries, landing, root, k=3)
    got = {r.name: (r.old_rank, r.new_rank, r.old_views, r.new_views) for r in changes.collect()}
    assert got == {"A": (1, None, 9, None), "New": (None, 1, None, 7)}
    assert restate_daily_top(spark, deliveries, landing, root, k=3).isEmpty()
    assert restate_daily_top(spark, deliveries.limit(0), landing, root).isEmpty()


def test_surge_alerts_follow_corrections(spark, tmp_path):
    root, out, progress = (str(tmp_path / name) for name in ("store", "alerts", "progress"))
    _store(spark, root, [("Usual", 100, 1, "000000"), ("Busy", 300, 1, "000000"), ("Usual", 100, 1, "010000")])
    landing = tmp_path / "landing"

    def alerts():
        query = start_surge_alerts(spark, f"{landing}/*/dumps/*/*", read_store(spark, root), out, progress, max_files_per_trigger=1)
        query.processAllAvailable()
        query.stop()
        found = surge_alerts(spark, out).select(F.unix_seconds("hour_start").alias("at"), "name", "views", "avg_views")
        return sorted((r.at % 86_400 // 3600, r.name, r.views, r.avg_views) for r in found.collect())

    _land(landing, 1, "050000", "en Usual 999 1\nen Busy 1400 1\nen New 600 1\nen New 400 1\nen X:Y 9999 1\n")
    _land(landing, 2, "060000", "en Usual 1000 1\n")
    assert alerts() == [(5, "New", 1000, 0.0), (6, "Usual", 1000, 100.0)]
    # Delivered again: one file corrected, the other empty.
    _land(landing, 3, "050000", "en Busy 1500 1\n")
    _land(landing, 4, "060000", "")
    assert alerts() == [(5, "Busy", 1500, 150.0)]
    assert alerts() == [(5, "Busy", 1500, 150.0)]
