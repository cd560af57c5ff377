"""Hour labels and clock hours.

An hourly dump is named ``pagecounts-YYYYMMDD-HHMMSS`` plus any suffix.  The
four groups of digits are the store's partition labels, kept as strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewstore.schema import DUMP_FILE_NAME_PATTERN, HOUR_COLUMNS

_FULL_NAME = rf"\A{DUMP_FILE_NAME_PATTERN}\z"
# First character and length of each label in such a name.
_LABEL_PLACES = ((12, 4), (16, 2), (18, 2), (21, 6))


def dump_base_name(path: Column) -> Column:
    """The last component of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def hour_labels_from_name(base_name: Column, strict: bool = True) -> dict[str, Column]:
    """``year, month, day, hour`` from a dump's base name.

    With ``strict`` a name that does not match raises an error when a row of
    that file is evaluated; otherwise the labels are null.  The labels are cut
    out by place, because this runs for every line of a dump.
    """
    matches = base_name.rlike(_FULL_NAME)
    labels = {}
    for column, (first, length) in zip(HOUR_COLUMNS, _LABEL_PLACES):
        value = F.substring(base_name, first, length)
        if strict:
            failure = F.raise_error(
                F.concat(F.lit("not an hourly dump file name: "), base_name)
            ).cast("string")
            labels[column] = F.when(matches, value).otherwise(failure)
        else:
            labels[column] = F.when(matches, value)
    return labels


def label_key(*columns: str) -> Column:
    """Concatenate label columns into one sortable string (e.g. YYYYMMDDHHMMSS)."""
    return F.concat(*[F.col(c) for c in columns])


def clock_hour_ntz(year: Column, month: Column, day: Column, hh: Column) -> Column:
    """The wall-clock hour as a TIMESTAMP_NTZ, independent of the session zone."""
    return F.make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), hh.cast("int"), F.lit(0), F.lit(0)
    )


def hour_start_utc(year: Column, month: Column, day: Column, hh: Column) -> Column:
    """The instant YYYY-MM-DD HH:00:00 UTC as a TIMESTAMP."""
    return F.make_timestamp(
        year.cast("int"),
        month.cast("int"),
        day.cast("int"),
        hh.cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
