"""Column expressions: line parsing, title predicates and hour labels.

Everything here returns a native ``Column`` so that Catalyst can push it into
scans and keep it inside whole-stage code generation; no Python runs per row.
"""

from viewstore.functions.hours import (
    clock_hour_ntz,
    dump_base_name,
    hour_labels_from_name,
    hour_start_utc,
    label_key,
)
from viewstore.functions.parsing import parse_dump_line, parse_failure_reason, split_fields
from viewstore.functions.predicates import (
    has_colon,
    has_namespace_prefix,
    whole_title_matches,
)

__all__ = [
    "clock_hour_ntz",
    "dump_base_name",
    "has_colon",
    "has_namespace_prefix",
    "hour_labels_from_name",
    "hour_start_utc",
    "label_key",
    "parse_dump_line",
    "parse_failure_reason",
    "split_fields",
    "whole_title_matches",
]
