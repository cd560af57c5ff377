"""Parsing one dump line into the fixed four-column schema.

A dump line is ``lang name views bytes`` separated by single spaces, with no
quoting at all: quotes, commas and backslashes are ordinary title characters.
A line is valid when it splits into exactly four fields, ``lang`` and ``name``
are non-empty, and both counts are base-10 integers (optional leading minus)
that fit in a signed 64-bit integer.

The split is done with native expressions rather than the CSV reader because
the CSV reader accepts ``+5`` as a number and folds some five-field lines into
four fields without flagging them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count is digits with an optional minus, nothing else (no plus sign, no
# spaces, no decimal point).  \A and \z anchor at the true string ends.
_INTEGER = r"\A-?[0-9]+\z"


# With quoting on, a field that starts with a quote runs to the next quote, and
# to the next space after it; any other field runs to the next space.
_QUOTED_FIELD = '("[^"]*"[^ ]*|(?!")[^ ]*)'
_QUOTED_LINE = rf"\A{' '.join([_QUOTED_FIELD] * 4)}\z"


def split_fields(line: Column, quoted: bool = False) -> Column:
    """The line's fields as an array.

    ``split`` takes a regex; a single space is literal.  The limit -1 keeps
    trailing empty fields, so ``"a b 1 2 "`` has five fields.

    With ``quoted`` a field wholly in double quotes loses them and may hold
    spaces.  If more text follows its second quote, the quotes are part of the
    field.  A line that doesn't come apart into four fields is returned whole.
    """
    plain = F.split(line, " ", -1)
    if not quoted:
        return plain
    fields = F.array(*(F.regexp_extract(line, _QUOTED_LINE, i) for i in range(1, 5)))
    bare = F.transform(fields, lambda field: F.regexp_replace(field, r'\A"([^"]*)"\z', "$1"))
    return (
        F.when(~(line.startswith('"') | line.contains(' "')), plain)
        .when(line.rlike(_QUOTED_LINE), bare)
        .otherwise(F.array(line))
    )


def _count(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_failure_reason(line: Column, fields: Column) -> Column:
    """Why a line cannot be parsed, or null when it is valid.

    Reasons are checked in order: ``blank`` (empty line), ``field_count``
    (not exactly four fields), ``empty_field`` (empty lang or name) and
    ``bad_number`` (a count that is not a 64-bit base-10 integer).
    """
    return (
        F.when(line == "", F.lit("blank"))
        .when(F.size(fields) != 4, F.lit("field_count"))
        .when((F.get(fields, 0) == "") | (F.get(fields, 1) == ""), F.lit("empty_field"))
        .when(_count(F.get(fields, 2)).isNull() | _count(F.get(fields, 3)).isNull(), F.lit("bad_number"))
    )


def parse_dump_line(line: Column, fields: Column) -> Column:
    """A struct of ``lang, name, views, bytes, reason`` for a line and its fields.

    The four values are only meaningful when ``reason`` is null.
    """
    return F.struct(
        F.get(fields, 0).alias("lang"),
        F.get(fields, 1).alias("name"),
        _count(F.get(fields, 2)).alias("views"),
        _count(F.get(fields, 3)).alias("bytes"),
        parse_failure_reason(line, fields).alias("reason"),
    )
