"""Joins with a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table with more rows than this is taken for bad input.
MAX_BROADCAST_ROWS = 100_000


def join_small(
    big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left", max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join ``big`` to a lookup table by broadcast; a table of more than ``max_rows`` rows is an error."""
    if small.limit(max_rows + 1).count() > max_rows:
        raise ValueError(f"the lookup table by {', '.join(on)} has more than {max_rows} rows")
    return big.join(F.broadcast(small), list(on), how)
