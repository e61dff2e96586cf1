"""Join helpers: a broadcast behind a size check, and names that clash with no column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A zone dimension has a few hundred rows; anything past this is not a lookup.
DIMENSION_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows.  Past the bound the join
    falls back to a shuffle join, where adaptive execution splits skewed keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
