"""Data-quality checks on small made-up tables with odd rows."""

import datetime as dt


from viewstore.operators.quality import late_deliveries, missing_dump_files, missing_hours, repeated_hour_loads

STORE = "lang string, name string, views long, bytes long, year string, month string, day string, hour string"


def test_missing_hours_counts_odd_labels(spark):
    rows = [
        ("en", "A", 1, 1, "2024", "02", "28", "230000"),
        ("en", "A", 1, 1, "2024", "02", "29", "010001"),
        ("en", "B", 1, None, "2024", "03", "01", "000000"),
    ]
    got = sorted(tuple(r) for r in missing_hours(spark.createDataFrame(rows, STORE)).collect())
    assert got == [("2024", "02", "29", "00")] + [("2024", "02", "29", f"{h:02d}") for h in range(2, 24)]


def test_repeated_hour_loads(spark):
    twice = [("en", "A", 1, None, "2024", "03", "01", "000000"), ("en", "B", 2, 5, "2024", "03", "01", "000000")] * 2
    mixed = [("en", "A", 1, 1, "2024", "03", "01", "010000")] * 2 + [("en", "C", 1, 1, "2024", "03", "01", "010000")]
    got = [tuple(r) for r in repeated_hour_loads(spark.createDataFrame(twice + mixed, STORE)).collect()]
    assert got == [("2024", "03", "01", "000000", 2, 2)]


def _deliveries(spark, rows):
    return spark.createDataFrame(
        [(i, p, dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc)) for i, p, t in rows],
        "file_id long, path string, delivered_at timestamp",
    )


def test_late_deliveries(spark):
    d = _deliveries(spark, [
        (1, "dumps/c1/2024/2024-03/pagecounts-20240301-000000.gz", "2024-03-01 02:00:00"),
        (2, "dumps/c1/2024/2024-03/pagecounts-20240301-000000.gz", "2024-03-01 02:00:01"),
        (3, "dumps/c1/2024/2024-03/pagecounts-20240301-010002", "2024-03-02 05:30:59"),
    ])
    got = sorted((r.file_id, r.late_minutes) for r in late_deliveries(d).collect())
    assert got == [(2, 60), (3, 1650)]


def test_missing_dump_files(spark):
    d = _deliveries(spark, [
        (1, "dumps/c1/pagecounts-20240301-000000.gz", "2024-03-01 01:00:00"),
        (2, "dumps/c1/pagecounts-20240301-020000.gz", "2024-03-01 03:00:00"),
        (3, "dumps/c2/pagecounts-20240301-000001.gz", "2024-03-01 03:00:00"),
        (4, "dumps/c2/pagecounts-20240301-010000.gz", "2024-03-01 03:00:00"),
    ])
    lines = spark.createDataFrame([(1, 1, "en A 1 1"), (2, 2, ""), (3, 3, "x")], "line_id long, file_id long, line string")
    got = sorted(tuple(r) for r in missing_dump_files(d, lines).collect())
    assert got == [("c1", "2024", "03", "01", "01"), ("c2", "2024", "03", "01", "01"), ("c2", "2024", "03", "01", "02")]
