"""Streaming jobs over made-up dump files, stopped and restarted from their checkpoints."""

import datetime as dt
import gzip
import os
from pathlib import Path

import pyarrow as pa

from viewstore.sources.store import read_store
from viewstore.streaming.fading_top import fading_top, start_fading_top
from viewstore.streaming.hourly_totals import _partial_sums, hourly_totals, start_language_hourly_stream
from viewstore.streaming.ingest_stream import start_ingest_stream
from viewstore.streaming.running_top import latest_snapshot, start_running_top

UTC = dt.timezone.utc


def _land(landing: Path, file_id: int, name: str, text: str, landed: dt.datetime) -> None:
    folder = landing / str(file_id)
    folder.mkdir(parents=True, exist_ok=True)
    target = folder / name
    if name.endswith(".gz"):
        with gzip.open(target, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        target.write_text(text, encoding="utf-8")
    stamp = landed.timestamp()
    os.utime(target, (stamp, stamp))


def _run(query) -> None:
    query.processAllAvailable()
    query.stop()


FILES = [
    (1, "pagecounts-20240301-000000.gz", "en A 10 1\nen B:x 5 1\nbad\nen C 3 1\n", dt.datetime(2024, 3, 1, 1, 20, tzinfo=UTC)),
    (2, "pagecounts-20240301-010000", "en A 7 1\nde D 4 1\n", dt.datetime(2024, 3, 1, 2, 10, tzinfo=UTC)),
    (3, "pagecounts-20240301-000000.gz", "en A 10 1\nen C 3 1\n", dt.datetime(2024, 3, 1, 9, 0, tzinfo=UTC)),
    (4, "pagecounts-20240301-020000.gz", "", dt.datetime(2024, 3, 1, 3, 5, tzinfo=UTC)),
    (5, "pagecounts-20240302-000000.gz", "en E 50 1\nde D 1 1\n", dt.datetime(2024, 3, 2, 1, 0, 1, tzinfo=UTC)),
    (6, "pagecounts-20240301-010000", "en Late 99 1\n", dt.datetime(2024, 3, 2, 2, 0, 1, tzinfo=UTC)),
    (7, "pagecounts-20240303-000000.gz", "fr F 2 1\n", dt.datetime(2024, 3, 3, 1, 0, tzinfo=UTC)),
]


def test_ingest_stream_resumes_exactly_once(spark, tmp_path):
    landing, root, ckpt = tmp_path / "landing", str(tmp_path / "store"), str(tmp_path / "ckpt")
    spark.createDataFrame([("en", "Old", 1, 1, "2024", "02", "29", "230000")],
                          "lang string, name string, views long, bytes long, year string, month string, "
                          "day string, hour string").write.partitionBy("year", "month", "day", "hour").parquet(root)
    for f in FILES[:3]:
        _land(landing, *f)
    _run(start_ingest_stream(spark, f"{landing}/*/*", root, ckpt, max_files_per_trigger=1))
    for f in FILES[3:]:
        _land(landing, *f)
    _run(start_ingest_stream(spark, f"{landing}/*/*", root, ckpt, max_files_per_trigger=2))
    _run(start_ingest_stream(spark, f"{landing}/*/*", root, ckpt))
    got = sorted((r.name, r.views, r.day, r.hour) for r in read_store(spark, root).collect())
    assert got == sorted([
        ("Old", 1, "29", "230000"),
        ("A", 10, "01", "000000"), ("C", 3, "01", "000000"),
        ("A", 7, "01", "010000"), ("D", 4, "01", "010000"),
        ("A", 10, "01", "000000"), ("C", 3, "01", "000000"),
        ("E", 50, "02", "000000"), ("D", 1, "02", "000000"),
        ("Late", 99, "01", "010000"),
        ("F", 2, "03", "000000"),
    ])


def test_running_top_resumes(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "top"), str(tmp_path / "ckpt")
    for f in FILES[:4]:
        _land(landing, *f)
    _run(start_running_top(spark, f"{landing}/*/*", out, ckpt, k=2, max_files_per_trigger=1))
    first = sorted(tuple(r) for r in latest_snapshot(spark, out).collect())
    assert first == [("de", "D", 4), ("en", "A", 27), ("en", "C", 6)]
    for f in FILES[4:]:
        _land(landing, *f)
    _run(start_running_top(spark, f"{landing}/*/*", out, ckpt, k=2, max_files_per_trigger=1))
    final = sorted(tuple(r) for r in latest_snapshot(spark, out).collect())
    assert final == [("de", "D", 5), ("en", "E", 50), ("en", "Late", 99), ("fr", "F", 2)]


def test_lines_are_summed_before_they_leave_their_task():
    landed = dt.datetime(2024, 3, 1, 1, tzinfo=UTC)
    rows = [{"year": "2024", "month": "03", "day": "01", "hour": "000000", "lang": lang, "views": views, "landed_at": landed}
            for lang, views in [("en", 2), ("de", 5), ("en", 3)]]
    (sums,) = _partial_sums([pa.RecordBatch.from_pylist(rows)])
    assert sorted((r["lang"], r["views"], r["lines"], r["landed_at"]) for r in sums.to_pylist()) == [
        ("de", 5, 1, landed), ("en", 5, 2, landed)]


def test_hourly_totals_close_and_drop_late(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    for f in FILES[:5]:
        _land(landing, *f)
    _run(start_language_hourly_stream(spark, f"{landing}/*/*", out, ckpt, max_files_per_trigger=1))
    # The fifth file lands after 2024-03-02 01:00, closing hour 00 of 03-01.
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("2024", "03", "01", "000000", "en", 31, 5)]
    for f in FILES[5:]:
        _land(landing, *f)
    _run(start_language_hourly_stream(spark, f"{landing}/*/*", out, ckpt, max_files_per_trigger=1))
    closed = sorted(tuple(r) for r in hourly_totals(spark, out, ckpt, include_open=False).collect())
    assert closed == [
        ("2024", "03", "01", "000000", "en", 31, 5),
        ("2024", "03", "01", "010000", "de", 4, 1),
        ("2024", "03", "01", "010000", "en", 7, 1),
    ]
    everything = sorted(tuple(r) for r in hourly_totals(spark, out, ckpt).collect())
    assert everything == closed + [
        ("2024", "03", "02", "000000", "de", 1, 1),
        ("2024", "03", "02", "000000", "en", 50, 1),
        ("2024", "03", "03", "000000", "fr", 2, 1),
    ]


def test_running_top_falls_back_when_a_leader_drops(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "top"), str(tmp_path / "ckpt")
    base = dt.datetime(2024, 3, 1, 1, tzinfo=UTC)
    _land(landing, 1, "pagecounts-20240301-000000.gz", "en X 10 1\nen Y 8 1\nen Z 7 1\nde Q 1 1\n", base)
    _run(start_running_top(spark, f"{landing}/*/*", out, ckpt, k=2, max_files_per_trigger=1))
    assert sorted(tuple(r) for r in latest_snapshot(spark, out).collect()) == [("de", "Q", 1), ("en", "X", 10), ("en", "Y", 8)]
    # Negative counts (valid lines) push X below Z, which is neither listed nor changed.
    _land(landing, 2, "pagecounts-20240301-010000.gz", "en X -1 1\nen X -1 1\nen X -1 1\nen X -1 1\n",
          base + dt.timedelta(hours=1))
    _run(start_running_top(spark, f"{landing}/*/*", out, ckpt, k=2, max_files_per_trigger=1))
    assert sorted(tuple(r) for r in latest_snapshot(spark, out).collect()) == [("de", "Q", 1), ("en", "Y", 8), ("en", "Z", 7)]


def test_fading_list_forgets_old_views(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    more = [
        (8, "pagecounts-20240304-020000", "en G 8 1\nen H 0 1\n", dt.datetime(2024, 3, 4, 3, 0, tzinfo=UTC)),
        # Lands last, but its views have expired.
        (9, "pagecounts-20240301-020000", "en Old 900 1\n", dt.datetime(2024, 3, 4, 4, 0, tzinfo=UTC)),
        (10, "pagecounts-20240304-010059", "en G 4 1\n", dt.datetime(2024, 3, 4, 5, 0, tzinfo=UTC)),
    ]
    for files, at_once in ((FILES[:4], 1), (FILES[4:], 2), (more, 1)):
        for file in files:
            _land(landing, *file)
        _run(start_fading_top(spark, f"{landing}/*/*", out, ckpt, max_files_per_trigger=at_once, state_partitions=2))
    got = {(r.lang, r.rank, r.name): r.score for r in fading_top(spark, out).collect()}
    fade = lambda views, age: views * 2 ** (-age / 12)
    want = {("en", 1, "G"): 8 + fade(4, 1), ("en", 2, "E"): fade(50, 50), ("en", 3, "H"): 0.0,
            ("de", 1, "D"): fade(1, 50), ("fr", 1, "F"): fade(2, 26)}
    assert got.keys() == want.keys() and all(abs(got[key] - want[key]) < 1e-9 for key in want)


def test_fading_list_keeps_only_hours_that_count(spark, tmp_path):
    landing, ckpt = tmp_path / "landing", tmp_path / "ckpt"
    for day, at_hour in ((1, 5), (3, 6), (4, 7)):
        landed = dt.datetime(2024, 3, day, at_hour, tzinfo=UTC)
        _land(landing, day, f"pagecounts-202403{day:02}-040000.gz", f"en P{day} 8 1\n", landed)
    _run(start_fading_top(spark, f"{landing}/*/*", str(tmp_path / "out"), str(ckpt), max_files_per_trigger=1))
    stored = {int(folder.parent.name.removeprefix("clock=")) for folder in ckpt.glob("hourly_sums/clock=*/batch_id=*")}
    hour = lambda day: int(dt.datetime(2024, 3, day, 4, tzinfo=UTC).timestamp()) // 3600
    assert stored == {hour(3), hour(4)}
    assert [(r.name, r.score) for r in fading_top(spark, str(tmp_path / "out")).orderBy("rank").collect()] == [("P4", 8.0), ("P3", 2.0)]
