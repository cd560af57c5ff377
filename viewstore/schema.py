"""Schemas, column names and fixed values shared by every job.

The page-count data model is one flat table.  A raw dump line carries
``lang name views bytes``; the store adds the hour the dump covers as four
zero-padded string labels, which are also the store's partition columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one dump line, in file order.
RAW_COLUMNS = ("lang", "name", "views", "bytes")

# Partition labels of the store.  ``hour`` holds six digits (HHMMSS), so a
# dump named ...-040001 lands in its own partition next to ...-040000.
HOUR_COLUMNS = ("year", "month", "day", "hour")
DAY_COLUMNS = ("year", "month", "day")

STORE_COLUMNS = RAW_COLUMNS + HOUR_COLUMNS

RAW_SCHEMA = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)

# Reading the store with the labels typed as strings keeps leading zeros:
# without them in the schema, partition discovery would read 010000 as 10000.
STORE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in HOUR_COLUMNS]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("views", T.LongType()),
    ]
)

# Base name of an hourly dump: pagecounts-YYYYMMDD-HHMMSS followed by any
# suffix (.gz, nothing, .bak ...).  It must match the whole base name.
DUMP_FILE_NAME_PATTERN = r"pagecounts-(\d{4})(\d{2})(\d{2})-(\d{6}).*"

# Title prefixes of non-article pages for the prefix filter, case-sensitive.
# The last one has no colon on purpose: it removes the 404 error pages.
NAMESPACE_PREFIXES = (
    "Special:",
    "Image:",
    "Template:",
    "User:",
    "MediaWiki:",
    "File:",
    "Meta:",
    "Talk:",
    "Wikipedia:",
    "Wikinews:",
    "404_error",
)

# Languages kept by the language filter when none are given.
DEFAULT_LANGUAGES = ("en", "es", "af")

# Pattern of the regex title filter: any title holding a colon, where the dot
# does not cross a line terminator.
COLON_TITLE_PATTERN = ".*:.*"

# Page dropped before looking for titles popular across languages: every
# language has it and it tops nearly all of them.
MAIN_PAGE = "Main_Page"
