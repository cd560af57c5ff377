"""Page filters: ``DataFrame -> DataFrame`` steps that compose with ``transform``.

The ingest job takes one of them as its ``page_filter``.  All are native
``Column`` predicates, so Catalyst pushes them into the scan.

* ``drop_namespaced`` drops any title with a colon.  It is the ingest default
  and cheap, but it also drops real titles such as ``Star_Trek:_Voyager``.
* ``drop_matching`` drops titles that a regular expression matches in full.
  With ``.*:.*`` it equals ``drop_namespaced`` except for titles holding a
  line terminator, which the dot does not cross.
* ``drop_prefixes`` drops titles starting with a known namespace prefix,
  case-sensitively; it keeps localized namespaces such as ``Spezial:``.
* ``keep_languages`` keeps whole, exact wiki codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstore.functions.predicates import has_colon, has_namespace_prefix, whole_title_matches
from viewstore.schema import COLON_TITLE_PATTERN, DEFAULT_LANGUAGES, NAMESPACE_PREFIXES

PageFilter = Callable[[DataFrame], DataFrame]


def drop_namespaced(df: DataFrame, column: str = "name") -> DataFrame:
    """Drop rows whose title contains ':'."""
    return df.where(~has_colon(F.col(column)))


def drop_matching(df: DataFrame, pattern: str = COLON_TITLE_PATTERN, column: str = "name") -> DataFrame:
    """Drop rows whose whole title matches ``pattern``."""
    return df.where(~whole_title_matches(F.col(column), pattern))


def drop_prefixes(
    df: DataFrame, prefixes: Iterable[str] = NAMESPACE_PREFIXES, column: str = "name"
) -> DataFrame:
    """Drop rows whose title starts with one of ``prefixes``."""
    return df.where(~has_namespace_prefix(F.col(column), prefixes))


def keep_languages(df: DataFrame, langs: Iterable[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Keep rows whose ``lang`` equals one of ``langs`` exactly."""
    return df.where(F.col("lang").isin(list(langs)))


def keep_all(df: DataFrame) -> DataFrame:
    """A page filter that keeps every row."""
    return df
