"""Column expressions over whole texts, shared by the native operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, \t, \n, \v, \f and \r end a word; nothing else does.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[ \\t-\\r]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACES))


def words(text: Column) -> Column:
    """The words of a text; none if it is null."""
    return let(
        trimmed(F.coalesce(text, F.lit(""))),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACE_RUN)),
    )


def runs(items: Column, width: int, hashed: Callable[..., Column] = F.xxhash64) -> Column:
    """``hashed`` of every run of ``width`` items; of all of them if they are fewer."""
    each = F.transform(items, lambda item, i: hashed(item, *(F.get(items, i + step) for step in range(1, width))))
    return F.slice(each, F.lit(1), F.greatest(F.size(items) - (width - 1), F.lit(1)))


def unused(name: str, columns: list[str]) -> str:
    """``name`` with as many ``_`` added as it takes to differ from all ``columns``."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name
