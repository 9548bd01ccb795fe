"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast only after checking its size.

    Counting at most ``max_rows + 1`` rows is a cheap job on a small table.
    A larger dimension is returned unmarked, so Spark falls back to a
    shuffled join (and adaptive execution may still broadcast it at runtime).
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim
