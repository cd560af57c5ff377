"""Joining a large table with a table that is usually small.

A broadcast skips the shuffle of the large side, but only a side of known
size may be broadcast.  ``join_small`` materializes the small side once in the
checkpoint folder (so it is computed once and its lineage is cut), measures it,
and broadcasts it only under a bound on its rows and its text; above the bound the join is a
regular shuffle join that adaptive execution can still re-plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be broadcast; a few hundred thousand narrow rows
# stay well under the default broadcast size limit.
BROADCAST_ROW_LIMIT = 200_000
# Bytes of text that those rows may hold together.
BROADCAST_TEXT_LIMIT = 32_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when its size allows."""
    small = materialize(small)
    texts = [F.octet_length(name) for name, kind in small.dtypes if kind == "string"]
    size = sum((F.coalesce(text, F.lit(0)) for text in texts), F.lit(0))
    rows, text_bytes = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    if rows <= row_limit and text_bytes <= BROADCAST_TEXT_LIMIT:
        small = F.broadcast(small)
    return big.join(small, on, how)
