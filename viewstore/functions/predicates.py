"""Title predicates used by the page filters.

Each returns true for titles the corresponding filter *drops*.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_colon(name: Column) -> Column:
    """True when the title holds a ':' anywhere (``%3A`` is not a colon)."""
    return name.contains(":")


def whole_title_matches(name: Column, pattern: str) -> Column:
    """True when ``pattern`` matches the *whole* title.

    ``rlike`` searches, so the pattern is anchored.  Spark evaluates Java
    regular expressions, in which ``.`` does not match the line terminators
    LF, CR, U+0085, U+2028 and U+2029: a title with a terminator and a colon
    does not match ``.*:.*``.
    """
    return name.rlike(rf"\A(?:{pattern})\z")


def has_namespace_prefix(name: Column, prefixes: Iterable[str]) -> Column:
    """True when the title starts with one of ``prefixes``, case-sensitively.

    ``startswith`` compares literally; a LIKE pattern would read the ``_`` of
    ``404_error`` as a wildcard.
    """
    test = F.lit(False)
    for prefix in prefixes:
        test = test | name.startswith(prefix)
    return test
