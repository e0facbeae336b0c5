"""Region of an event: the text after the last comma of its place, trimmed and
NFC-normalised; a null place, an empty result or the text None give null.

Normalisation runs in Python (Spark has no Unicode normaliser), so it is applied
to the distinct place tails only — a set bounded by the number of region names —
and joined back, never per event row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import place_tail, region_from_tail
from .sizing import small_enough_to_broadcast

# Up to this many distinct place tails are broadcast to the join; beyond it, the join shuffles.
BROADCAST_TAILS = 200_000


def with_region(df: DataFrame, place_col: str = "place", region_col: str = "region") -> DataFrame:
    """``df`` with a ``region`` column."""
    tailed = df.withColumn("_tail", place_tail(F.col(place_col)))
    mapping = (
        tailed.select("_tail").where(F.col("_tail").isNotNull()).distinct()
        .withColumn(region_col, region_from_tail(F.col("_tail")))
    )
    if small_enough_to_broadcast(mapping, BROADCAST_TAILS):
        mapping = F.broadcast(mapping)
    return tailed.join(mapping, "_tail", "left").drop("_tail")


def regrouped_by_region(partials: DataFrame, tail_col: str = "_tail") -> DataFrame:
    """Map pre-aggregated rows keyed by place tail to their region (the Python step then
    sees one row per tail)."""
    return partials.withColumn("region", region_from_tail(F.col(tail_col))).drop(tail_col)
