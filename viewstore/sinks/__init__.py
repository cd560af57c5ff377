"""Writers: the partitioned store, CSV reports and Parquet tables."""

from viewstore.sinks.repair import repair_store

__all__ = [
    "repair_store",
]
