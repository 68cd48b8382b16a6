"""Join helpers that broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor. Price and catalogue tables are
# keyed by token, so they stay far below this; anything larger is shuffled.
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when it has at most ``max_rows`` rows.

    Counting runs one cheap job. Beyond the bound the side is left to the
    planner, which shuffles both sides and lets adaptive execution split skew.
    """
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small
