"""Dump-line parsing, dump file names and reading dump files."""

import gzip

import pytest
from pyspark.sql import functions as F

from viewstore.functions.hours import hour_labels_from_name
from viewstore.sources.dumps import check_dump_file_names, parse_lines, read_dump_files

# Made-up dump lines covering each way a line can be malformed.
LINES = [
    ("en Good 3 30", None),
    ('en "Quoted" 4 40', None),
    ('en "Open 5 50', None),
    ('en Mid"dle 7 70', None),
    ("en Back\\slash 8 80", None),
    ("en Comma,_Inc 2 20", None),
    ("en Neg -1 1", None),
    ("en -007 0", "field_count"),
    ("en Zero -0 0", None),
    ("en Café_川 1 1", None),
    ("en a :b 1 1", None),
    ("", "blank"),
    ("en  9 90", "empty_field"),
    (" en 9 90", "empty_field"),
    ("en BadViews x 10", "bad_number"),
    ("en Plus +5 10", "bad_number"),
    ("en Dec 12.0 1", "bad_number"),
    ("en Short 2", "field_count"),
    ("en Extra 1 10 99", "field_count"),
    ("en Trail 1 10 ", "field_count"),
    ("en\tTab 1 10", "field_count"),
    ("en Two words 1 10", "field_count"),
    ("en Huge 99999999999999999999 1", "bad_number"),
    ("en Max 9223372036854775807 1", None),
    ("en Over 9223372036854775808 1", "bad_number"),
    ("en Min -9223372036854775808 1", None),
    ("   ", "empty_field"),
    ("a b c d", "bad_number"),
    ("  1 2", "empty_field"),
]


def test_reasons(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], "id long, line string")
    got = {r.id: r.reason for r in parse_lines(df, "line", keep=("id",)).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(LINES)}


def test_valid_fields(spark):
    df = spark.createDataFrame([("en Min -9223372036854775808 1",), ('en "Open 5 50',)], "line string")
    rows = parse_lines(df).collect()
    assert (rows[0].lang, rows[0].name, rows[0].views, rows[0].bytes) == ("en", "Min", -(2**63), 1)
    assert (rows[1].name, rows[1].views) == ('"Open', 5)


@pytest.mark.parametrize(
    "path,labels",
    [
        ("/data/pagecounts-20120101-000000.gz", ("2012", "01", "01", "000000")),
        ("pagecounts-20121231-230001", ("2012", "12", "31", "230001")),
        ("pagecounts-20121399-999999.bak", ("2012", "13", "99", "999999")),
    ],
)
def test_file_name_labels(spark, path, labels):
    check_dump_file_names([path])
    base = path.rsplit("/", 1)[-1]
    row = spark.range(1).select(*hour_labels_from_name(F.lit(base)).values()).first()
    assert tuple(row) == labels


@pytest.mark.parametrize(
    "path",
    [
        "old-pagecounts-20120101-000000.gz",
        "pagecounts-20120101-00.gz",
        "/pagecounts-20120101-000000/part.gz",
    ],
)
def test_bad_file_names(path):
    with pytest.raises(ValueError):
        check_dump_file_names([path])


def test_read_plain_and_gzip(spark, tmp_path):
    plain = tmp_path / "pagecounts-20240101-000000"
    plain.write_text("en A 1 10\nen B:x 2 20\nbroken line\n\n", encoding="utf-8")
    packed = tmp_path / "pagecounts-20240101-010000.gz"
    with gzip.open(packed, "wt", encoding="utf-8") as f:
        f.write("de C 3 30\nde D 4 x\n")
    rows = read_dump_files(spark, [str(plain), str(packed)]).orderBy("name").collect()
    assert [(r.lang, r.name, r.views, r.bytes, r.hour) for r in rows] == [
        ("en", "A", 1, 10, "000000"),
        ("en", "B:x", 2, 20, "000000"),
        ("de", "C", 3, 30, "010000"),
    ]
    assert {(r.year, r.month, r.day) for r in rows} == {("2024", "01", "01")}


def test_misnamed_file_fails(spark, tmp_path):
    bad = tmp_path / "counts-20240101-000000"
    bad.write_text("en A 1 10\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_dump_files(spark, [str(bad)])


def test_parse_plan_splits_once(spark):
    df = spark.createDataFrame([("en A:b 1 2",)], "line string")
    parsed = parse_lines(df).where(F.col("reason").isNull() & F.col("name").contains(":"))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
    assert "Generate" in plan


def test_stamp_hour(spark):
    from viewstore.sources.dumps import stamp_hour

    df = spark.createDataFrame([("en", "A", 1, 2)], "lang string, name string, views long, bytes long")
    row = stamp_hour(df, "2012", "01", "01", "000000").first()
    assert (row.year, row.month, row.day, row.hour) == ("2012", "01", "01", "000000")


def test_strict_read_fails_on_a_bad_line(spark, tmp_path):
    good = tmp_path / "pagecounts-20240101-000000"
    good.write_text("en A 1 10\nen B 2 20\n", encoding="utf-8")
    assert read_dump_files(spark, [str(good)], strict=True).count() == 2
    bad = tmp_path / "pagecounts-20240101-010000"
    bad.write_text("en A 1 10\nen B x 20\n", encoding="utf-8")
    with pytest.raises(Exception, match="malformed dump line"):
        read_dump_files(spark, [str(bad)], strict=True).collect()


def _expected_reason(line: str):
    """The validity rule written out in plain Python, for comparison."""
    if line == "":
        return "blank"
    fields = line.split(" ")
    if len(fields) != 4:
        return "field_count"
    if fields[0] == "" or fields[1] == "":
        return "empty_field"
    for text in fields[2:]:
        body = text[1:] if text.startswith("-") else text
        if not body or not all("0" <= c <= "9" for c in body) or not -(2**63) <= int(text) < 2**63:
            return "bad_number"
    return None


def test_reasons_match_plain_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("ab:\"\\,. -+\t0123456789") + ["9223372036854775808", " ", "é"])
    token = st.lists(alphabet, max_size=5).map("".join)
    shaped = st.lists(token, min_size=4, max_size=4).map(" ".join)
    line = st.one_of(st.lists(alphabet, max_size=14).map("".join), shaped)
    lines_strategy = st.lists(line, min_size=1, max_size=40)

    @settings(max_examples=20, deadline=None)
    @given(lines=lines_strategy)
    def check(lines):
        df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id long, line string")
        got = {r.id: r.reason for r in parse_lines(df, "line", keep=("id",)).collect()}
        assert got == {i: _expected_reason(line) for i, line in enumerate(lines)}

    check()


def test_misnamed_file_in_a_folder_fails(spark, tmp_path):
    (tmp_path / "pagecounts-20240101-000000").write_text("en A 1 10\n", encoding="utf-8")
    (tmp_path / "notes.txt").write_text("en B 1 10\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_dump_files(spark, [str(tmp_path)])


@pytest.mark.parametrize("line, expected", [
    ('en A 1 2', ("en", "A", 1, 2)),
    ('en "A B" 1 2', ("en", "A B", 1, 2)),
    ('"en" "A" "1" "2"', ("en", "A", 1, 2)),
    ('en "A"B 1 2', ("en", '"A"B', 1, 2)),
    ('en "A b"c 1 2', ("en", '"A b"c', 1, 2)),
    ('en A"b" 1 2', ("en", 'A"b"', 1, 2)),
    ('en A" 1 2', ("en", 'A"', 1, 2)),
    ('en "A 1 2', None),
    ('en "" 1 2', None),
    ('en "A B" 1 2 3', None),
    ('en  1 2', None),
    ('en "A" 1', None),
])
def test_quoted_fields(spark, line, expected):
    rows = parse_lines(spark.createDataFrame([(line,)], "line string"), quoted=True).where("reason IS NULL").drop("reason").collect()
    assert [tuple(r) for r in rows] == ([expected] if expected else [])
