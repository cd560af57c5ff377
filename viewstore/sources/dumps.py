"""Raw hourly dumps: reading files and parsing lines.

Files are plain text or gzip (the codec follows the extension).  Gzip cannot
be split, so read parallelism comes from the number of files: pass many hours
to one job instead of looping over them.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstore.functions.hours import hour_labels_from_name
from viewstore.functions.parsing import parse_dump_line, split_fields
from viewstore.schema import DUMP_FILE_NAME_PATTERN, HOUR_COLUMNS, RAW_COLUMNS

_NAME_RE = re.compile(DUMP_FILE_NAME_PATTERN)


def parse_lines(
    df: DataFrame, line: str | Column = "line", keep: Iterable[str] = (), quoted: bool = False
) -> DataFrame:
    """Parse a column of dump lines, keeping invalid lines with their reason.

    Returns ``keep`` columns, then ``lang, name, views, bytes, reason``.

    The line is split once in a projection, and the fields are unpacked by a
    generator.  The generator is a boundary the optimizer does not push
    filters through, so later filters on ``name`` or ``reason`` do not
    re-evaluate the split and the checks once per reference.
    """
    keep = list(keep)
    line_col = F.col(line) if isinstance(line, str) else line
    staged = df.select(*keep, line_col.alias("_line"), split_fields(line_col, quoted).alias("_fields"))
    parsed = parse_dump_line(F.col("_line"), F.col("_fields"))
    return staged.select(*keep, F.inline(F.array(parsed)))


def valid_lines(df: DataFrame, line: str | Column = "line", keep: Iterable[str] = ()) -> DataFrame:
    """Only the valid lines, as ``keep`` columns plus ``lang, name, views, bytes``."""
    return parse_lines(df, line, keep).where(F.col("reason").isNull()).drop("reason")


def stamp_hour(df: DataFrame, year: str, month: str, day: str, hour: str) -> DataFrame:
    """Add the four hour labels as constants, for rows of one known hour."""
    return df.withColumns({"year": F.lit(year), "month": F.lit(month), "day": F.lit(day), "hour": F.lit(hour)})


def check_dump_file_names(paths: Iterable[str]) -> None:
    """Fail before any job runs when a file is not named like an hourly dump."""
    bad = [p for p in paths if not _NAME_RE.fullmatch(posixpath.basename(p.rstrip("/")))]
    if bad:
        raise ValueError(f"not an hourly dump file name: {bad[0]} ({len(bad)} such files)")


def read_dump_files(
    spark: SparkSession,
    paths: str | list[str],
    with_hour: bool = True,
    keep_invalid: bool = False,
    strict: bool = False,
    quoted: bool = False,
    pick: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read hourly dump files into ``lang, name, views, bytes`` rows.

    Lines end at a line feed only and split on single spaces into the fixed
    four-column schema.  Quotes are plain characters; with ``quoted`` they
    enclose fields that may hold spaces (see ``split_fields``).  Malformed
    lines are skipped unless ``keep_invalid``, and with ``strict`` the first
    one fails the job.  ``pick`` narrows the lines down by their ``file_path``
    before they are parsed, where a folder or glob holds more than wanted.  With
    ``with_hour`` the four hour labels are taken from each file's base name
    and a file whose name does not match is an error.  The hidden
    ``_metadata`` columns of the file source supply the names.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths, lineSep="\n")
    if with_hour and pick is None:
        # Explicit file paths are checked as given; folders and globs are
        # checked on the listing the scan made.  Rows of any file that slips
        # through still fail on the per-row guard below.
        named = all(
            _NAME_RE.fullmatch(posixpath.basename(p.rstrip("/"))) and not any(c in p for c in "*?[{")
            for p in paths
        )
        check_dump_file_names(paths if named else raw.inputFiles())
    lines = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
    )
    if pick is not None:
        lines = pick(lines)
    parsed = parse_lines(lines, "line", keep=("line", "file_path", "file_name"), quoted=quoted)
    if strict:
        failure = F.raise_error(F.concat(F.lit("malformed dump line ("), F.col("reason"), F.lit(") in "),
                                         F.col("file_path"), F.lit(": "), F.col("line")))
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNull(), F.col("reason")).otherwise(
            failure.cast("string")))
    if not keep_invalid:
        parsed = parsed.where(F.col("reason").isNull())
    if with_hour:
        labels = hour_labels_from_name(F.col("file_name"))
        parsed = parsed.withColumns(labels)
    columns = list(RAW_COLUMNS) + (list(HOUR_COLUMNS) if with_hour else [])
    if keep_invalid:
        columns = ["line", "file_path", "reason"] + columns
    return parsed.select(*columns)
