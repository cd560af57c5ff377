"""Ingest into the partitioned store, reloads, pruning, reports and compaction."""

import gzip
import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from viewstore.sources.store import read_store

# Two made-up hourly dumps.
HOUR_0 = """en Main_Page 100 1000
en Spark 40 400
en Hadoop 40 380
en Special:Search 500 5000
en Star_Trek:_Voyager 60 600
en 404_error/ 70 700
en Special%3ARandom 5 50
de Spezial:Suche 90 900
de Berlin 30 300
de Main_Page 10 100
en.b Main_Page 7 70
"""
HOUR_1 = """en Main_Page 50 500
en Parquet 45 450
en Spark 5 50
de Berlin 1 10
de Hamburg 35 350
"""
EXPECTED_REPORT = """lang,name,views
de,Hamburg,35
de,Berlin,31
de,Main_Page,10
en,Main_Page,150
en,404_error/,70
en,Parquet,45
en,Spark,45
en,Hadoop,40
en,Special%3ARandom,5
en.b,Main_Page,7
"""


def _write_gz(path: Path, text: str) -> str:
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)
    return str(path)


@pytest.fixture()
def dumps(tmp_path):
    return [
        _write_gz(tmp_path / "pagecounts-20120101-000000.gz", HOUR_0),
        _write_gz(tmp_path / "pagecounts-20120101-010000.gz", HOUR_1),
    ]


def _main_page(spark, root):
    rows = read_store(spark, root).where("lang = 'en' AND name = 'Main_Page'").agg(F.sum("views")).first()
    return rows[0]


def _report_text(out: str) -> str:
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) == 1
    return (Path(out) / parts[0]).read_text(encoding="utf-8")


def test_period_lists_only_its_folders(spark, tmp_path):
    from viewstore.sources.store import period_folders

    root = str(tmp_path / "store")
    rows = [("en", "A", 1, 1, "2024", "03", d, "000000") for d in ("01", "02", "03")]
    spark.createDataFrame(rows, "lang string, name string, views long, bytes long, year string, month string, "
                                "day string, hour string").write.partitionBy("year", "month", "day", "hour").parquet(root)
    span = period_folders(spark, root, [None] * 4, "20240302000000", "20240303235959")
    assert [p.rsplit("/", 1)[-1] for p in span] == ["day=02", "day=03"]
    assert period_folders(spark, root, ["2024", "03", "01", None], None, None)[0].endswith("day=01")
    assert period_folders(spark, root, ["2023", None, None, None], None, None) == []
    assert read_store(spark, root, year="2023").count() == 0
    assert read_store(spark, root, first_hour="20240302000000", last_hour="20240303235959").count() == 2


def test_period_on_unpartitioned_table(spark, sf001):
    rows = read_store(spark, f"{sf001}/page_counts.parquet", year="2024", month="03", day="05")
    assert rows.count() > 0
    assert {r.day for r in rows.select("day").distinct().collect()} == {"05"}
    span = read_store(spark, f"{sf001}/page_counts.parquet", first_hour="20240305000000", last_hour="20240305015959")
    assert {r.hour[:2] for r in span.select("hour").distinct().collect()} <= {"00", "01"}
