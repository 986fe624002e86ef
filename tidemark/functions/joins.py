"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is ever broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it holds at most ``max_rows``.

    Lookup tables such as the category translation are fixed in size, but a
    changed export must not turn into a multi-gigabyte broadcast: beyond the
    bound the join falls back to a shuffle join chosen by the planner.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
