"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task instead of
# shuffling the fact table.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check is a bounded scan (``limit(max_rows + 1)``), so it stays cheap
    even when the table turns out to be large; a large table is returned
    unmarked and joined with a shuffle.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
