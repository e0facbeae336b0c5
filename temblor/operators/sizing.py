"""Size checks that gate broadcasts: a side is broadcast only under a proven bound."""

from __future__ import annotations

from pyspark.sql import DataFrame


def small_enough_to_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows
